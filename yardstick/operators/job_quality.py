"""Data-quality checks on delivered run records: copies, catalog drift, lateness, timestamps, quarantine."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.functions.clock import MICROS_PER_SECOND, calendar_day, micros_between, plus_seconds, time_text
from yardstick.functions.joins import join_dimension
from yardstick.functions.status import count_where
from yardstick.operators.job_patterns import DISTINCT_RUNS_SQL, distinct_runs
from yardstick.operators.job_reports import JOB_COLUMNS

_COLS = ", ".join(JOB_COLUMNS)


def dedup_job_runs(runs: DataFrame) -> DataFrame:
    """Drop re-delivered copies: one row per ``run_id``, all columns unchanged."""
    return distinct_runs(runs.select(*JOB_COLUMNS))


DEDUP_JOB_RUNS_SQL = f"SELECT {_COLS} FROM {DISTINCT_RUNS_SQL}"


def job_catalog_drift(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct runs whose job id is unknown, or whose name or category differ from the catalog's.

    Names and categories compare exactly and null-safely. One row per (job id, name, category, kind).
    """
    cat = catalog.select(
        "job_id",
        F.col("job_name").alias("_cat_name"),
        F.col("category").alias("_cat_category"),
        F.lit(True).alias("_known"),
    )
    joined = join_dimension(distinct_runs(runs, ["job_id", "job_name", "category"]), cat, "job_id")
    name_differs = ~F.col("job_name").eqNullSafe(F.col("_cat_name"))
    category_differs = ~F.col("category").eqNullSafe(F.col("_cat_category"))
    kind = (
        F.when(F.col("_known").isNull(), "unknown_job")
        .when(name_differs & category_differs, "both_mismatch")
        .when(name_differs, "name_mismatch")
        .when(category_differs, "category_mismatch")
    )
    return (
        joined.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .groupBy("job_id", "job_name", "category", "kind")
        .agg(F.count(F.lit(1)).alias("runs"))
    )


JOB_CATALOG_DRIFT_SQL = f"""
WITH j AS (
  SELECT r.job_id, r.job_name, r.category,
         CASE WHEN c.job_id IS NULL THEN 'unknown_job'
              WHEN r.job_name IS DISTINCT FROM c.job_name AND r.category IS DISTINCT FROM c.category THEN 'both_mismatch'
              WHEN r.job_name IS DISTINCT FROM c.job_name THEN 'name_mismatch'
              WHEN r.category IS DISTINCT FROM c.category THEN 'category_mismatch' END AS kind
  FROM {DISTINCT_RUNS_SQL} r LEFT JOIN job_catalog c ON r.job_id = c.job_id)
SELECT job_id, job_name, category, kind, count(*) AS runs FROM j WHERE kind IS NOT NULL GROUP BY ALL
"""


def late_arrivals(runs: DataFrame, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per calendar day of the run start: distinct runs, those that arrived more than ``threshold``
    after the run ended, and the greatest such delay in whole seconds."""
    limit_us = int(threshold / timedelta(microseconds=1))
    duration = F.greatest(F.coalesce(F.col("duration_seconds"), F.lit(0)), F.lit(0))
    ended = plus_seconds("run_datetime", duration)
    delay_us = micros_between(ended, F.col("ingested_at"))
    late = delay_us > F.lit(limit_us)
    return (
        distinct_runs(runs, ["run_datetime", "duration_seconds", "ingested_at"])
        .groupBy(calendar_day("run_datetime").alias("run_day"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            count_where(late).alias("late_runs"),
            F.max(F.when(late, delay_us)).alias("_max_delay_us"),
        )
        .withColumn("max_delay_seconds", F.call_function("div", F.col("_max_delay_us"), F.lit(MICROS_PER_SECOND)))
        .drop("_max_delay_us")
    )


LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT CAST(run_datetime AS DATE) AS run_day,
                  date_diff('microsecond', run_datetime + to_seconds(greatest(coalesce(duration_seconds, 0), 0)), ingested_at) AS delay
           FROM {DISTINCT_RUNS_SQL})
SELECT run_day, count(*) AS runs, count(*) FILTER (WHERE delay > 3600000000) AS late_runs,
       CAST(max(delay) FILTER (WHERE delay > 3600000000) // 1000000 AS BIGINT) AS max_delay_seconds
FROM d GROUP BY run_day
"""


def run_timestamp_mismatch(runs: DataFrame) -> DataFrame:
    """Distinct runs whose stored date or time text disagrees with the run timestamp (null is not ok)."""
    date_ok = F.coalesce(F.col("run_date") == calendar_day("run_datetime"), F.lit(False))
    time_ok = F.coalesce(F.col("run_time") == time_text("run_datetime"), F.lit(False))
    return (
        distinct_runs(runs, ["run_datetime", "run_date", "run_time"])
        .withColumns({"date_ok": date_ok, "time_ok": time_ok})
        .filter(~(F.col("date_ok") & F.col("time_ok")))
        .select("run_id", "run_datetime", "run_date", "run_time", "date_ok", "time_ok")
    )


RUN_TIMESTAMP_MISMATCH_SQL = f"""
WITH c AS (SELECT run_id, run_datetime, run_date, run_time,
                  coalesce(run_date = CAST(run_datetime AS DATE), false) AS date_ok,
                  coalesce(run_time = strftime(run_datetime, '%H:%M:%S'), false) AS time_ok
           FROM {DISTINCT_RUNS_SQL})
SELECT * FROM c WHERE NOT (date_ok AND time_ok)
"""

# Reason codes of quarantined runs, in the order they are listed.
REASON_CODES = ("invalid_status", "negative_duration", "null_job_name", "null_status")


def quality_reasons(runs: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted array of the row's failing checks (empty when the row is clean)."""
    status = F.col("status")
    checks = [
        F.when(F.col("job_name").isNull(), F.lit("null_job_name")),
        F.when(status.isNull(), F.lit("null_status")),
        F.when(status.isNotNull() & ~status.isin("Succeeded", "Failed"), F.lit("invalid_status")),
        F.when(F.col("duration_seconds") < 0, F.lit("negative_duration")),
    ]
    return runs.withColumn("reasons", F.array_sort(F.array_compact(F.array(*checks))))


def split_quarantine(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with ``run_id``, ``ingested_at`` and ``reasons``)."""
    tagged = quality_reasons(runs)
    has_reason = F.size("reasons") > 0
    clean = tagged.filter(~has_reason).drop("reasons")
    quarantined = tagged.filter(has_reason).select("run_id", "ingested_at", "reasons")
    return clean, quarantined


QUARANTINE_BAD_RUNS_SQL = """
WITH r AS (SELECT run_id, ingested_at,
  list_sort(list_filter([CASE WHEN job_name IS NULL THEN 'null_job_name' END,
                         CASE WHEN status IS NULL THEN 'null_status' END,
                         CASE WHEN status IS NOT NULL AND status NOT IN ('Succeeded', 'Failed') THEN 'invalid_status' END,
                         CASE WHEN duration_seconds < 0 THEN 'negative_duration' END], lambda x: x IS NOT NULL)) AS reasons
  FROM job_runs)
SELECT run_id, ingested_at, reasons FROM r WHERE len(reasons) > 0
"""


def redelivery_by_day(runs: DataFrame) -> DataFrame:
    """Per calendar day of arrival: records received, runs delivered for the first time, and
    repeat deliveries (copies of runs already delivered that day or earlier).

    Copies are first counted per (run, day), which collapses a heavily repeated run before the
    shuffle; the window then spans only the distinct arrival days of one run.
    """
    per_run_day = runs.groupBy("run_id", calendar_day("ingested_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("_records")
    )
    first_day = F.min("arrival_day").over(Window.partitionBy("run_id"))
    return (
        per_run_day.withColumn("_first", first_day)
        .groupBy("arrival_day")
        .agg(
            F.sum("_records").alias("records"),
            F.count_if(F.col("arrival_day") == F.col("_first")).alias("new_runs"),
        )
        .withColumn("repeat_records", F.col("records") - F.col("new_runs"))
    )


REDELIVERY_BY_DAY_SQL = """
WITH f AS (SELECT run_id, min(CAST(ingested_at AS DATE)) AS first_day FROM job_runs GROUP BY run_id)
SELECT CAST(r.ingested_at AS DATE) AS arrival_day, count(*) AS records,
       count(DISTINCT r.run_id) FILTER (WHERE CAST(r.ingested_at AS DATE) = f.first_day) AS new_runs,
       count(*) - count(DISTINCT r.run_id) FILTER (WHERE CAST(r.ingested_at AS DATE) = f.first_day) AS repeat_records
FROM job_runs r JOIN f ON r.run_id = f.run_id GROUP BY 1
"""
