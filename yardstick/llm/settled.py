"""Intermediate tables kept in the cluster's shared folder, so that a lost executor costs no earlier work."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from yardstick.plans.workspace import new_output_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back: the lineage ends there.

    Spark removes the shuffle files of the write as soon as it is done, as nothing reads them again.
    """
    return _stored(df, new_output_dir(df.sparkSession, purpose))


@contextmanager
def settled_for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """As ``settle``, for a table that nothing reads after the ``with`` block: its folder is removed there."""
    path = new_output_dir(df.sparkSession, purpose)
    yield _stored(df, path)
    folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def _stored(df: DataFrame, path: str) -> DataFrame:
    with _shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
