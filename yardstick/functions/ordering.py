"""The row before each row, without a window over all rows of a key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, keys: list[str], order: list[str], part: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the row before, by ``order``, among the rows with equal ``keys``; null for the first one.

    ``part`` cuts a key's rows into consecutive stretches, such as days. Rows are only ordered within a stretch. The first
    row of each takes the last value of the stretch before, from a table with one row per key and stretch. Keys are never
    null, nor is ``value``, which may be a struct that holds nulls.
    """
    rows = rows.withColumns({"_part": part, "_value": value})
    own = Window.partitionBy(*keys, "_part").orderBy(*order)
    last = rows.groupBy(*keys, "_part").agg(F.max_by("_value", F.struct(*order)).alias("_last"))
    carried = last.select(*keys, "_part", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_part")).alias("_carried"))
    return (
        rows.withColumn("_before", F.lag("_value").over(own))
        .join(carried, [*keys, "_part"])
        .withColumn(name, F.coalesce("_before", "_carried"))
        .drop("_part", "_value", "_before", "_carried")
    )
