"""Totals behind the category, hour and day reports, kept current by applying each day's deliveries once.

A batch is all that was delivered on one day. It owns a partition of the table, which holds the ids of the runs it brought first and
what they add to the totals. Applying a batch replaces its partition as a whole, so a repeat, or a new try after a stop, ends in
the same table.
"""

import uuid
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardstick.functions.clock import calendar_day, hour_of_day
from yardstick.functions.status import count_where, is_failed, is_succeeded
from yardstick.operators.job_patterns import DISTINCT_RUNS_SQL, distinct_runs
from yardstick.plans.snapshots import path_exists, remove_folder

COUNTED = ["run_date", "category", "run_datetime", "status", "duration_seconds"]
GROUPS = ["run_date", "category", "hour"]
MEASURES = ["runs", "successes", "failures", "timed_runs", "total_duration"]
STORED = "run_id long, run_date date, category string, hour int, " + ", ".join(f"{name} long" for name in MEASURES) + ", batch_day date"


def _brought_first(runs: DataFrame, batch_day: date, path: str) -> DataFrame:
    """Those of ``runs`` that no batch but that of ``batch_day`` has brought.

    The ids are merged in the executors: files of ids look small enough to be gathered in the driver long after they are not.
    """
    spark = runs.sparkSession
    if not path_exists(spark, path):
        return runs
    known = spark.read.schema(STORED).parquet(path).where(F.col("run_id").isNotNull() & (F.col("batch_day") != F.lit(batch_day)))
    return runs.join(known.select("run_id").hint("merge"), "run_id", "left_anti")


def apply_delivery(records: DataFrame, batch_day: date, path: str, all_new: bool = False) -> None:
    """Add what was delivered on ``batch_day`` to the table at ``path``. Runs that another batch brought are ignored.

    ``all_new`` says that the records are distinct runs which no other batch brought, so the table need not be searched for them.
    """
    fresh = records if all_new else _brought_first(distinct_runs(records, COUNTED), batch_day, path)
    totals = fresh.groupBy("run_date", "category", hour_of_day("run_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("runs"),
        count_where(is_succeeded()).alias("successes"),
        count_where(is_failed()).alias("failures"),
        F.count("duration_seconds").alias("timed_runs"),
        F.coalesce(F.sum("duration_seconds"), F.lit(0)).alias("total_duration"),
    )
    (
        fresh.select("run_id").unionByName(totals, allowMissingColumns=True)
        .withColumn("batch_day", F.lit(batch_day))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_day").parquet(path)
    )


def current_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals of all runs applied so far, by stored run date, stored category and hour."""
    added = spark.read.schema(STORED).parquet(path).where("runs is not null")
    return added.groupBy(*GROUPS).agg(*[F.sum(name).alias(name) for name in MEASURES])


def _delivered_on(day: date) -> Column:
    start, end = (F.lit(d.isoformat()).cast("timestamp_ntz") for d in (day, day + timedelta(days=1)))
    return (F.col("ingested_at") >= start) & (F.col("ingested_at") < end)


def refresh_totals(runs: DataFrame, path: str) -> DataFrame:
    """Apply the deliveries in ``runs`` day by day, from the latest day that the table knows on; return the totals.

    Which day brought a run first is found once for all days, so the work for a day does not grow with the runs of the days before.
    """
    spark = runs.sparkSession
    latest = None
    if path_exists(spark, path):
        latest = spark.read.schema(STORED).parquet(path).agg(F.max("batch_day")).first()[0]
        if latest:
            runs = runs.where(F.col("ingested_at") >= F.lit(latest.isoformat()).cast("timestamp_ntz"))
    first = runs.groupBy("run_id").agg(F.min_by(F.struct("ingested_at", *COUNTED), "ingested_at").alias("run")).select("run_id", "run.*")
    if latest:
        first = _brought_first(first, latest, path)
    first = first.withColumn("day", calendar_day("ingested_at"))
    backlog = f"{path}-backlog-{uuid.uuid4().hex[:12]}"
    try:
        first.repartitionByRange("day", "run_id").write.partitionBy("day").parquet(backlog)
        deliveries = spark.read.schema(first.schema).parquet(backlog)
        for row in deliveries.select("day").distinct().orderBy("day").collect():
            delivered = deliveries.where((F.col("day") == F.lit(row.day)) & _delivered_on(row.day))
            apply_delivery(delivered.select("run_id", *COUNTED), row.day, path, all_new=True)
    finally:
        remove_folder(spark, backlog)
    return current_totals(spark, path) if path_exists(spark, path) else spark.createDataFrame([], STORED).select(*GROUPS, *MEASURES)


REPORT_TOTALS_SQL = f"""
SELECT run_date, category, CAST(hour(run_datetime) AS INTEGER) AS hour, count(*) AS runs,
       count(*) FILTER (WHERE status = 'Succeeded') AS successes, count(*) FILTER (WHERE status = 'Failed') AS failures,
       count(duration_seconds) AS timed_runs, CAST(coalesce(sum(duration_seconds), 0) AS BIGINT) AS total_duration
FROM {DISTINCT_RUNS_SQL} GROUP BY ALL
"""
