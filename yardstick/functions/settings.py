"""Session settings that hold for one step only."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Rows of a few kinds go to one open file for each kind. Without this, every task first sorts all its rows by kind.
FEW_PARTITIONS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold ``settings`` in the session while the block runs, then put back what was there."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
