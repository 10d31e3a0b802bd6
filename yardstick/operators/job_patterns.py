"""Reliability patterns over job runs: by category and hour, per job, per week, rolling, error texts.

Operators that speak of *distinct runs* drop re-delivered copies by ``run_id``. That is one
hash aggregation whose partial step removes copies on each partition before the shuffle, so a
record delivered many times costs no more than one. Copies are identical, so row filters are
applied before it, where they reach the Parquet scan. Per-job statistics are aggregations, never
windows over a whole job, so a job holding a third of the runs is still split across tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.functions.clock import MICROS_PER_HOUR, calendar_day, hour_of_day, micros_between, week_start
from yardstick.functions.joins import join_dimension
from yardstick.functions.rounding import half_up
from yardstick.functions.status import count_where, is_failed, is_succeeded
from yardstick.operators.sqltext import round_half_up as _r


def distinct_runs(runs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``run_id``: copies of a run are identical, so any one of them stands for it."""
    if columns is not None:
        keep = ["run_id"] + [c for c in columns if c != "run_id"]
        runs = runs.select(*keep)
    return runs.dropDuplicates(["run_id"])


DISTINCT_RUNS_SQL = "(SELECT * FROM job_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)"


def daily_trend_by_category(runs: DataFrame) -> DataFrame:
    """Per (stored run date, stored category): runs, failures, mean duration (half up, 1 place)."""
    return runs.groupBy("run_date", "category").agg(
        F.count(F.lit(1)).alias("runs"),
        count_where(is_failed()).alias("failures"),
        half_up(F.avg("duration_seconds"), 1).alias("avg_duration"),
    )


DAILY_TREND_BY_CATEGORY_SQL = f"""
SELECT run_date, category, count(*) AS runs, count(*) FILTER (WHERE status = 'Failed') AS failures,
       {_r("avg(duration_seconds)", 1)} AS avg_duration
FROM job_runs GROUP BY run_date, category
"""


def hourly_failures_by_category(runs: DataFrame) -> DataFrame:
    """Per (stored category, wall-clock hour): runs, failures and failure rate."""
    return (
        runs.groupBy("category", hour_of_day("run_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("total_runs"), count_where(is_failed()).alias("failures"))
        .withColumn("failure_rate_pct", half_up(F.try_divide(F.col("failures"), F.col("total_runs")) * 100, 1))
    )


HOURLY_FAILURES_BY_CATEGORY_SQL = f"""
SELECT category, CAST(hour(run_datetime) AS INTEGER) AS hour, count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'Failed') AS failures,
       {_r("(count(*) FILTER (WHERE status = 'Failed')) / count(*) * 100", 1)} AS failure_rate_pct
FROM job_runs GROUP BY 1, 2
"""


def catalog_category_performance(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Category reliability where each run takes its category from the job catalog, not its own record."""
    cats = catalog.select("job_id", F.col("category").alias("_catalog_category"))
    joined = join_dimension(runs.select("job_id", "status", "duration_seconds"), cats, "job_id")
    return (
        joined.groupBy(F.col("_catalog_category").alias("category"))
        .agg(
            F.count(F.lit(1)).alias("total_runs"),
            count_where(is_failed()).alias("failures"),
            half_up(F.try_divide(count_where(is_succeeded()), F.count(F.lit(1))) * 100, 1).alias("success_rate_pct"),
            half_up(F.avg("duration_seconds"), 1).alias("avg_duration_sec"),
        )
        .orderBy(F.desc("total_runs"), F.asc_nulls_first("category"))
    )


CATALOG_CATEGORY_PERFORMANCE_SQL = f"""
SELECT c.category, count(*) AS total_runs, count(*) FILTER (WHERE r.status = 'Failed') AS failures,
       {_r("(count(*) FILTER (WHERE r.status = 'Succeeded')) / count(*) * 100", 1)} AS success_rate_pct,
       {_r("avg(r.duration_seconds)", 1)} AS avg_duration_sec
FROM job_runs r LEFT JOIN job_catalog c ON r.job_id = c.job_id
GROUP BY c.category ORDER BY total_runs DESC, c.category ASC NULLS FIRST
"""


def job_reliability(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per job: distinct runs, successes, failures, failure rate, mean successful duration, last failure."""
    per_job = distinct_runs(runs, ["job_id", "status", "duration_seconds", "run_datetime"]).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        count_where(is_succeeded()).alias("successes"),
        count_where(is_failed()).alias("failures"),
        F.avg(F.when(is_succeeded(), F.col("duration_seconds"))).alias("avg_success_duration"),
        F.max(F.when(is_failed(), F.col("run_datetime"))).alias("last_failure_at"),
    )
    names = catalog.select("job_id", "job_name")
    return join_dimension(per_job, names, "job_id").select(
        "job_id",
        "job_name",
        "runs",
        "successes",
        "failures",
        (F.col("failures") / F.col("runs") * 100).alias("failure_rate_pct"),
        "avg_success_duration",
        "last_failure_at",
    )


JOB_RELIABILITY_SQL = f"""
SELECT r.job_id, c.job_name, count(*) AS runs,
       count(*) FILTER (WHERE status = 'Succeeded') AS successes,
       count(*) FILTER (WHERE status = 'Failed') AS failures,
       (count(*) FILTER (WHERE status = 'Failed')) / count(*) * 100 AS failure_rate_pct,
       avg(duration_seconds) FILTER (WHERE status = 'Succeeded') AS avg_success_duration,
       max(run_datetime) FILTER (WHERE status = 'Failed') AS last_failure_at
FROM {DISTINCT_RUNS_SQL} r LEFT JOIN job_catalog c ON r.job_id = c.job_id
GROUP BY r.job_id, c.job_name
"""


def retry_distribution(runs: DataFrame) -> DataFrame:
    """Per (category, retries) of distinct failed runs: count and share within the category.

    The share window runs over the aggregated pairs, a handful of rows per category.
    """
    pairs = (
        distinct_runs(runs.filter(is_failed()), ["category", "retries"])
        .groupBy("category", "retries")
        .agg(F.count(F.lit(1)).alias("failed_runs"))
    )
    in_category = F.sum("failed_runs").over(Window.partitionBy("category"))
    return pairs.withColumn("share_pct", F.col("failed_runs") / in_category * 100)


RETRY_DISTRIBUTION_SQL = f"""
SELECT category, retries, count(*) AS failed_runs,
       count(*) / sum(count(*)) OVER (PARTITION BY category) * 100 AS share_pct
FROM {DISTINCT_RUNS_SQL} WHERE status = 'Failed' GROUP BY category, retries
"""


def mean_time_between_failures(runs: DataFrame) -> DataFrame:
    """Per job with at least two distinct failed runs: count, first and last failure, mean hours between."""
    per_job = (
        distinct_runs(runs.filter(is_failed()), ["job_id", "run_datetime"])
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.min("run_datetime").alias("first_failure_at"),
            F.max("run_datetime").alias("last_failure_at"),
        )
        .filter(F.col("failures") >= 2)
    )
    span_hours = micros_between("first_failure_at", "last_failure_at") / F.lit(float(MICROS_PER_HOUR))
    return per_job.withColumn("mtbf_hours", span_hours / (F.col("failures") - 1))


MEAN_TIME_BETWEEN_FAILURES_SQL = f"""
SELECT job_id, count(*) AS failures, min(run_datetime) AS first_failure_at, max(run_datetime) AS last_failure_at,
       date_diff('microsecond', min(run_datetime), max(run_datetime)) / 3600000000.0 / (count(*) - 1) AS mtbf_hours
FROM {DISTINCT_RUNS_SQL} WHERE status = 'Failed' GROUP BY job_id HAVING count(*) >= 2
"""


def duration_outliers(runs: DataFrame, z: float = 3.0, min_runs: int = 10) -> DataFrame:
    """Successful runs longer than their job's mean plus ``z`` sample deviations (outliers included in the stats).

    Per-job statistics are one aggregation, one row per job, joined back to the runs; adaptive
    execution broadcasts them when their measured size allows and splits a hot job's partition
    otherwise.
    """
    ok = distinct_runs(
        runs.filter(is_succeeded() & F.col("duration_seconds").isNotNull()), ["job_id", "run_datetime", "duration_seconds"]
    )
    stats = (
        ok.groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("duration_seconds").alias("job_mean"),
            F.stddev_samp("duration_seconds").alias("job_stddev"),
        )
        .filter((F.col("_n") >= min_runs) & (F.col("job_stddev") > 0))
        .drop("_n")
    )
    return (
        ok.join(stats, "job_id")
        .filter(F.col("duration_seconds") > F.col("job_mean") + F.lit(float(z)) * F.col("job_stddev"))
        .select("run_id", "job_id", "run_datetime", "duration_seconds", "job_mean", "job_stddev")
    )


DURATION_OUTLIERS_SQL = f"""
WITH ok AS (SELECT * FROM {DISTINCT_RUNS_SQL} WHERE status = 'Succeeded' AND duration_seconds IS NOT NULL),
st AS (SELECT job_id, count(*) AS n, avg(duration_seconds) AS job_mean, stddev_samp(duration_seconds) AS job_stddev
       FROM ok GROUP BY job_id)
SELECT ok.run_id, ok.job_id, ok.run_datetime, ok.duration_seconds, st.job_mean, st.job_stddev
FROM ok JOIN st ON ok.job_id = st.job_id
WHERE st.n >= 10 AND st.job_stddev > 0 AND ok.duration_seconds > st.job_mean + 3 * st.job_stddev
"""


def weekly_failure_change(runs: DataFrame) -> DataFrame:
    """Per (job, Monday-started week with runs): runs, failures, the previous week's failures, the change."""
    weekly = (
        distinct_runs(runs, ["job_id", "status", "run_datetime"])
        .groupBy("job_id", week_start(calendar_day("run_datetime")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("runs"), count_where(is_failed()).alias("failures"))
    )
    previous = weekly.select(
        "job_id",
        F.date_add("week_start", 7).alias("week_start"),
        F.col("failures").alias("prev_failures"),
    )
    return (
        weekly.join(previous, ["job_id", "week_start"], "left")
        .withColumn("prev_failures", F.coalesce("prev_failures", F.lit(0).cast("long")))
        .withColumn("change", F.col("failures") - F.col("prev_failures"))
        .select("job_id", "week_start", "runs", "failures", "prev_failures", "change")
    )


WEEKLY_FAILURE_CHANGE_SQL = f"""
WITH w AS (
  SELECT job_id, CAST(date_trunc('week', CAST(run_datetime AS DATE)) AS DATE) AS week_start,
         count(*) AS runs, count(*) FILTER (WHERE status = 'Failed') AS failures
  FROM {DISTINCT_RUNS_SQL} GROUP BY 1, 2)
SELECT w.job_id, w.week_start, w.runs, w.failures, coalesce(p.failures, 0) AS prev_failures,
       w.failures - coalesce(p.failures, 0) AS change
FROM w LEFT JOIN w p ON p.job_id = w.job_id AND p.week_start = w.week_start - INTERVAL 7 DAY
"""


def rolling_failure_rate(runs: DataFrame, days: int = 7) -> DataFrame:
    """Per (category, day with runs): distinct runs and failures over the ``days`` calendar days ending that day.

    Each daily total is sent to the ``days`` days it counts toward and summed there: a bounded
    fan-out of the aggregated rows instead of a window over a whole category.
    """
    daily = (
        distinct_runs(runs, ["category", "status", "run_datetime"])
        .groupBy("category", calendar_day("run_datetime").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_runs"), count_where(is_failed()).alias("_failures"))
    )
    spread = daily.select(
        "category",
        "_runs",
        "_failures",
        F.posexplode(F.sequence(F.col("_day"), F.date_add("_day", days - 1))).alias("_offset", "day"),
    )
    return (
        spread.groupBy("category", "day")
        .agg(
            F.sum("_runs").alias("runs_7d"),
            F.sum("_failures").alias("failures_7d"),
            F.max(F.col("_offset") == 0).alias("_has_runs"),
        )
        .filter("_has_runs")
        .select(
            "category",
            "day",
            "runs_7d",
            "failures_7d",
            (F.col("failures_7d") / F.col("runs_7d") * 100).alias("failure_rate_pct_7d"),
        )
    )


ROLLING_FAILURE_RATE_SQL = f"""
WITH d AS (SELECT category, CAST(run_datetime AS DATE) AS day, count(*) AS runs,
                  count(*) FILTER (WHERE status = 'Failed') AS failures
           FROM {DISTINCT_RUNS_SQL} GROUP BY 1, 2)
SELECT a.category, a.day, sum(b.runs) AS runs_7d, sum(b.failures) AS failures_7d,
       sum(b.failures) / sum(b.runs) * 100 AS failure_rate_pct_7d
FROM d a JOIN d b ON a.category IS NOT DISTINCT FROM b.category AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.category, a.day
"""


def error_text(message: str = "message"):
    """A failure's error: its message up to the first line feed, white space trimmed at both ends."""
    first_line = F.substring_index(F.col(message), "\n", 1)
    return F.regexp_replace(first_line, r"^\s+|\s+$", "")


def top_error_messages(runs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent errors of distinct failed runs, with jobs hit and first and last seen."""
    errors = (
        distinct_runs(runs.filter(is_failed() & F.col("message").isNotNull()), ["message", "job_id", "run_datetime"])
        .withColumn("error", error_text())
        .filter(F.col("error") != "")
    )
    return (
        errors.groupBy("error")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct("job_id").alias("jobs"),
            F.min("run_datetime").alias("first_seen"),
            F.max("run_datetime").alias("last_seen"),
        )
        .orderBy(F.desc("failures"), F.asc("error"))
        .limit(k)
    )


TOP_ERROR_MESSAGES_SQL = f"""
WITH e AS (SELECT regexp_replace(split_part(message, chr(10), 1), '^\\s+|\\s+$', '', 'g') AS error, job_id, run_datetime
           FROM {DISTINCT_RUNS_SQL} WHERE status = 'Failed' AND message IS NOT NULL)
SELECT error, count(*) AS failures, count(DISTINCT job_id) AS jobs, min(run_datetime) AS first_seen,
       max(run_datetime) AS last_seen
FROM e WHERE error <> '' GROUP BY error ORDER BY failures DESC, error COLLATE "C" ASC LIMIT 20
"""


def weekly_duration_trend(runs: DataFrame) -> DataFrame:
    """Per (job, Monday-started week): distinct successful runs with a duration, their mean duration,
    the previous week's mean and the change, to spot jobs that are slowing down."""
    weekly = (
        distinct_runs(runs.filter(is_succeeded() & F.col("duration_seconds").isNotNull()),
                      ["job_id", "run_datetime", "duration_seconds"])
        .groupBy("job_id", week_start(calendar_day("run_datetime")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("successes"), F.avg("duration_seconds").alias("avg_duration"))
    )
    previous = weekly.select(
        "job_id", F.date_add("week_start", 7).alias("week_start"), F.col("avg_duration").alias("prev_avg_duration")
    )
    return (
        weekly.join(previous, ["job_id", "week_start"], "left")
        .withColumn("duration_change", F.col("avg_duration") - F.col("prev_avg_duration"))
        .select("job_id", "week_start", "successes", "avg_duration", "prev_avg_duration", "duration_change")
    )


WEEKLY_DURATION_TREND_SQL = f"""
WITH w AS (
  SELECT job_id, CAST(date_trunc('week', CAST(run_datetime AS DATE)) AS DATE) AS week_start,
         count(*) AS successes, avg(duration_seconds) AS avg_duration
  FROM {DISTINCT_RUNS_SQL} WHERE status = 'Succeeded' AND duration_seconds IS NOT NULL GROUP BY 1, 2)
SELECT w.job_id, w.week_start, w.successes, w.avg_duration, p.avg_duration AS prev_avg_duration,
       w.avg_duration - p.avg_duration AS duration_change
FROM w LEFT JOIN w p ON p.job_id = w.job_id AND p.week_start = w.week_start - INTERVAL 7 DAY
"""
