"""Streams of delivered run records: hourly failure counts, de-duplication, daily trend with a lateness limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick import schemas
from yardstick.functions.clock import epoch_micros
from yardstick.functions.settings import session_settings
from yardstick.functions.status import count_where, is_failed
from yardstick.operators.job_reports import JOB_COLUMNS
from yardstick.streaming.sinks import epoch_writer, latest_by_key, run_available

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_STATE_STORE = "spark.sql.streaming.stateStore"
# State that grows with the history is kept on disk, with a fixed share of memory, and each batch saves only what it changed.
STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_runs_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    return (
        spark.readStream.schema(schemas.JOB_RUNS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def hourly_failure_counts(runs: DataFrame) -> DataFrame:
    """Per (job, clock hour of the run start): rows and 'Failed' rows. No watermark: a late record
    updates its old window, so state holds one entry per job and hour seen."""
    return runs.groupBy("job_id", F.window("run_datetime", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("runs"), count_where(is_failed()).alias("failures")
    )


def run_failure_counts(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
                       max_files_per_trigger: int = 1000) -> DataFrame:
    """Process the landed runs into hourly counts per job and return the counts so far."""
    counts = hourly_failure_counts(read_runs_stream(spark, landing_dir, max_files_per_trigger))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(epoch_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return latest_by_key(spark, output_dir, ["job_id", "window_start"])


def run_dedup(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
              max_files_per_trigger: int = 1000) -> DataFrame:
    """Emit each run id once, however late a copy arrives; the seen ids live in the stream's state, on disk,
    and the file sink's log makes every emitted row land exactly once."""
    unique = read_runs_stream(spark, landing_dir, max_files_per_trigger).dropDuplicates(["run_id"])
    with session_settings(spark, STATE_ON_DISK):
        query = (
            unique.select(*JOB_COLUMNS)
            .writeStream.outputMode("append")
            .format("parquet")
            .option("path", output_dir)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    run_available(query)
    return spark.read.schema(schemas.JOB_RUNS).parquet(output_dir)


def daily_trend_with_lateness(runs: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Daily runs and failures by run start, discarding records that arrive more than ``lateness``
    behind the latest start seen. The wall-clock time is read as UTC for event time, so days
    follow the wall clock whatever the session zone."""
    event_time = F.timestamp_micros(epoch_micros("run_datetime"))
    windows = (
        runs.withColumn("_event_time", event_time)
        .withWatermark("_event_time", lateness)
        .groupBy(F.window("_event_time", "1 day").alias("_w"))
        .agg(F.count(F.lit(1)).alias("runs"), count_where(is_failed()).alias("failures"))
    )
    day_start = F.timestamp_add("MICROSECOND", F.unix_micros(F.col("_w.start")), F.expr(_EPOCH_NTZ))
    return windows.select(F.to_date(day_start).alias("run_day"), "runs", "failures")


def run_daily_trend_with_lateness(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str,
                                  lateness: str = "1 day", max_files_per_trigger: int = 1000) -> DataFrame:
    trend = daily_trend_with_lateness(read_runs_stream(spark, landing_dir, max_files_per_trigger), lateness)
    query = (
        trend.writeStream.outputMode("update")
        .foreachBatch(epoch_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return latest_by_key(spark, output_dir, ["run_day"])
