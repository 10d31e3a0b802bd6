"""Fragments for the DuckDB statements that state what each operator returns.

Spark rounds a double half up on its decimal form; in DuckDB the same is written by going
through the text form of the double.
"""


def round_half_up(expr: str, places: int) -> str:
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


def half_even_cents(num_cents: str, den: str) -> str:
    """``num_cents / den`` rounded half to even to a whole number of cents, as DECIMAL(14,2)."""
    n, d = f"({num_cents})", f"({den})"
    q = f"(CAST(abs({n}) AS HUGEINT) // {d})"
    r = f"(CAST(abs({n}) AS HUGEINT) % {d})"
    units = f"(sign({n}) * ({q} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END))"
    return f"CAST(CAST({units} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(14,2))"


def exact_mean_cents(col: str) -> str:
    """Mean of a DECIMAL(14,2) column over non-null values, half to even; null if none."""
    return (
        f"CASE WHEN count({col}) = 0 THEN NULL ELSE "
        f"{half_even_cents(f'CAST(sum({col}) * 100 AS HUGEINT)', f'count({col})')} END"
    )
