"""Joins against dimension tables (catalogs, factor lists, schedules)."""

from pyspark.sql import DataFrame


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join ``fact`` to a dimension whose key is unique.

    Spark broadcasts the dimension if its size in bytes allows (``spark.sql.autoBroadcastJoinThreshold``)
    and otherwise joins by shuffle, splitting skewed keys.
    """
    return fact.join(dim, on=on, how=how)
