"""Run status predicates. Statuses match exactly: case and white space count, null never matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCEEDED = "Succeeded"
FAILED = "Failed"
VALID_STATUSES = (SUCCEEDED, FAILED)


def is_status(status: str, col: str = "status") -> Column:
    """True where the status equals ``status`` exactly; null where the status is null."""
    return F.col(col) == F.lit(status)


def is_failed(col: str = "status") -> Column:
    return is_status(FAILED, col)


def is_succeeded(col: str = "status") -> Column:
    return is_status(SUCCEEDED, col)


def is_valid_status(col: str = "status") -> Column:
    """True for exactly 'Succeeded' or 'Failed', false otherwise (null included)."""
    return F.coalesce(F.col(col).isin(*VALID_STATUSES), F.lit(False))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; 0 over no rows."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
