"""Rounding rules.

Job figures are doubles rounded half up, as Spark's ``round`` does. Money and ROI are decimals
rounded half to even from their exact value. The helpers here do that with an integer quotient
and an exact remainder, so nothing is rounded twice and results do not depend on partitioning.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def half_up(col: Column, places: int) -> Column:
    """Spark's ``round``: half up, on the decimal form of the value."""
    return F.round(col, places)


def half_even_integer(num: Column, den: Column) -> Column:
    """Exact ``num / den`` rounded half to even to a whole number (LONG); null if ``den`` is 0 or null."""
    d = F.nullif(den, F.lit(0))
    q = F.call_function("div", num, d)
    r = num - q * d
    twice = F.abs(r) * 2
    bump = (twice > F.abs(d)) | ((twice == F.abs(d)) & (q % 2 != 0))
    direction = F.when((num < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return q + F.when(bump, direction).otherwise(F.lit(0))


def half_even_ratio(num: Column, den: Column, places: int, precision: int = 14) -> Column:
    """Exact ``num / den`` rounded half to even to ``places`` decimals, as DECIMAL(precision, places)."""
    units = half_even_integer(num * F.lit(10**places), den)
    step = F.lit(Decimal(1).scaleb(-places))
    return (units.cast(DecimalType(38, 0)) * step).cast(DecimalType(precision, places))


def exact_mean(col: str, places: int = 2, precision: int = 14) -> Column:
    """Aggregate: mean of the non-null decimals of ``col``, exact, then half to even; null if none."""
    return half_even_ratio(F.sum(col), F.count(col), places, precision)


def money_sum(col: str) -> Column:
    """Aggregate: sum of the non-null values, 0 if there are none (DECIMAL(p + 10, s))."""
    return F.coalesce(F.sum(col), F.lit(Decimal("0.00")))


def to_money(col: Column, precision: int = 14) -> Column:
    """Round a decimal half to even to cents."""
    return F.bround(col, 2).cast(DecimalType(precision, 2))
