"""Continuous ingest of exported history files as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick import schemas
from yardstick.functions.settings import FEW_PARTITIONS, session_settings
from yardstick.sources.history import parsed_lines
from yardstick.streaming.sinks import EPOCH, run_available


def history_writer(table_path: str):
    """A ``foreachBatch`` function parsing a batch of lines in one pass into the history table,
    partitioned by batch id and line kind (``data`` rows are the typed runs, ``malformed`` the
    quarantine), so a replayed batch replaces exactly its own rows."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        with session_settings(batch.sparkSession, FEW_PARTITIONS):
            (
                parsed_lines(batch)
                .withColumn(EPOCH, F.lit(epoch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(EPOCH, "kind")
                .parquet(table_path)
            )

    return write


def run_history_ingest(spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_path: str,
                       max_files_per_trigger: int = 1000) -> DataFrame:
    """Ingest every landed history file once; return the typed runs."""
    lines = spark.readStream.schema(schemas.HISTORY_LINES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    query = (
        lines.writeStream.foreachBatch(history_writer(table_path))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return typed_runs(spark, table_path)


def typed_runs(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).filter(F.col("kind") == "data").select(
        *[f.name for f in schemas.TYPED_HISTORY.fields]
    )


def quarantined_lines(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).filter(F.col("kind") == "malformed").select("file_name", "line_no", "text")
