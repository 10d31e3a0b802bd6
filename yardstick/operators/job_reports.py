"""The job-run report: profile, quality, summary, and reliability by category, hour and day.

Every stored row counts here, re-delivered copies included, as in the report these figures come
from. Statuses match exactly; rates are doubles rounded half up, divided before multiplying.
Each summary is one aggregation, so Spark combines partial results on every partition before
the only shuffle, which also absorbs hot jobs and hot categories.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardstick.functions.clock import hour_of_day
from yardstick.functions.rounding import half_up
from yardstick.functions.status import FAILED, count_where, is_failed, is_status, is_succeeded, is_valid_status
from yardstick.operators.sqltext import round_half_up as _r

JOB_COLUMNS = [
    "run_id", "run_date", "run_time", "run_datetime", "job_id", "job_name",
    "category", "status", "duration_seconds", "retries", "message", "ingested_at",
]
_COLS = ", ".join(JOB_COLUMNS)


def _rate(part, whole):
    return F.try_divide(part, whole) * 100


def _profile_parts(runs: DataFrame):
    aggs = [
        F.count(F.lit(1)).alias("p_rows"),
        F.min("run_date").alias("p_first"),
        F.max("run_date").alias("p_last"),
        F.count_distinct(F.struct("job_name")).alias("p_jobs"),
    ]
    post = [
        F.col("p_rows").alias("row_count"),
        F.col("p_first").alias("first_date"),
        F.col("p_last").alias("last_date"),
        F.col("p_jobs").alias("unique_jobs"),
        F.lit(", ".join(runs.columns)).alias("column_names"),
    ]
    return aggs, post


def job_profile(runs: DataFrame) -> DataFrame:
    """One row: row count, first and last stored run date, distinct job names (null counts once), column names."""
    aggs, post = _profile_parts(runs)
    return runs.agg(*aggs).select(*post)


JOB_PROFILE_SQL = f"""
SELECT count(*) AS row_count, min(run_date) AS first_date, max(run_date) AS last_date,
       count(DISTINCT job_name) + coalesce(max(CASE WHEN job_name IS NULL THEN 1 ELSE 0 END), 0) AS unique_jobs,
       '{", ".join(JOB_COLUMNS)}' AS column_names
FROM job_runs
"""


def _quality_parts(runs: DataFrame):
    aggs = [
        count_where(F.col("job_name").isNull()).alias("q_null_names"),
        count_where(F.col("status").isNull()).alias("q_null_statuses"),
        count_where(F.col("duration_seconds") < 0).alias("q_negative"),
        count_where(is_valid_status()).alias("q_valid"),
        F.count(F.lit(1)).alias("q_rows"),
    ]
    passed = (
        (F.col("q_null_names") == 0)
        & (F.col("q_null_statuses") == 0)
        & (F.col("q_negative") == 0)
        & (F.col("q_valid") == F.col("q_rows"))
    )
    post = [
        F.col("q_null_names").alias("null_job_names"),
        F.col("q_null_statuses").alias("null_statuses"),
        F.col("q_negative").alias("negative_durations"),
        F.col("q_valid").alias("valid_statuses"),
        passed.alias("passed"),
    ]
    return aggs, post


def job_quality(runs: DataFrame) -> DataFrame:
    """One row of defect counts and a verdict that passes only when there are none."""
    aggs, post = _quality_parts(runs)
    return runs.agg(*aggs).select(*post)


JOB_QUALITY_SQL = """
SELECT count(*) FILTER (WHERE job_name IS NULL) AS null_job_names,
       count(*) FILTER (WHERE status IS NULL) AS null_statuses,
       count(*) FILTER (WHERE duration_seconds < 0) AS negative_durations,
       count(*) FILTER (WHERE status IN ('Succeeded', 'Failed')) AS valid_statuses,
       (count(*) FILTER (WHERE job_name IS NULL) = 0 AND count(*) FILTER (WHERE status IS NULL) = 0
        AND count(*) FILTER (WHERE duration_seconds < 0) = 0
        AND count(*) FILTER (WHERE status IN ('Succeeded', 'Failed')) = count(*)) AS passed
FROM job_runs
"""


def _summary_parts(runs: DataFrame):
    aggs = [
        F.count(F.lit(1)).alias("s_rows"),
        count_where(is_succeeded()).alias("s_ok"),
        count_where(is_failed()).alias("s_failed"),
        F.avg("duration_seconds").alias("s_avg_duration"),
        F.max("duration_seconds").alias("s_max_duration"),
        F.avg("retries").alias("s_avg_retries"),
    ]
    success = _rate(F.col("s_ok"), F.col("s_rows"))
    post = [
        F.col("s_rows").alias("total_runs"),
        F.col("s_ok").alias("successful_runs"),
        F.col("s_failed").alias("failed_runs"),
        half_up(F.col("s_avg_duration"), 2).alias("avg_duration_sec"),
        F.col("s_max_duration").alias("max_duration_sec"),
        half_up(F.col("s_avg_retries"), 2).alias("avg_retries"),
        half_up(success, 1).alias("success_rate_pct"),
        half_up(F.lit(100.0) - success, 1).alias("failure_rate_pct"),
    ]
    return aggs, post


def job_summary(runs: DataFrame) -> DataFrame:
    """One row of overall counts, means and rates; the failure rate is 100 minus the success rate."""
    aggs, post = _summary_parts(runs)
    return runs.agg(*aggs).select(*post)


JOB_SUMMARY_SQL = f"""
SELECT count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'Succeeded') AS successful_runs,
       count(*) FILTER (WHERE status = 'Failed') AS failed_runs,
       {_r("avg(duration_seconds)", 2)} AS avg_duration_sec,
       max(duration_seconds) AS max_duration_sec,
       {_r("avg(retries)", 2)} AS avg_retries,
       {_r("(count(*) FILTER (WHERE status = 'Succeeded')) / nullif(count(*), 0) * 100", 1)} AS success_rate_pct,
       {_r("100.0 - (count(*) FILTER (WHERE status = 'Succeeded')) / nullif(count(*), 0) * 100", 1)} AS failure_rate_pct
FROM job_runs
"""


def runs_with_status(runs: DataFrame, status: str = FAILED) -> DataFrame:
    """Rows whose status equals ``status`` exactly (case and white space count); a null status never matches."""
    return runs.filter(is_status(status))


def failed_runs(runs: DataFrame, status: str = FAILED) -> DataFrame:
    """Rows whose status equals ``status`` exactly; a null status never matches."""
    return runs_with_status(runs, status)


FAILED_RUNS_SQL = f"SELECT {_COLS} FROM job_runs WHERE status = 'Failed'"


def _failure_total_parts(runs: DataFrame):
    return [count_where(is_failed()).alias("f_failed")], [F.col("f_failed").alias("total_failures")]


def failure_total(runs: DataFrame) -> DataFrame:
    """One row: the number of runs whose status is exactly 'Failed' (0 over no rows)."""
    aggs, post = _failure_total_parts(runs)
    return runs.agg(*aggs).select(*post)


def overall_figures(runs: DataFrame) -> DataFrame:
    """Profile, quality, summary and failure total as one aggregation over one scan: one row with
    a struct column per figure set."""
    parts = {
        "job_profile": _profile_parts(runs),
        "job_quality": _quality_parts(runs),
        "job_summary": _summary_parts(runs),
        "failure_total": _failure_total_parts(runs),
    }
    aggs = [a for agg_list, _ in parts.values() for a in agg_list]
    return runs.agg(*aggs).select(*[F.struct(*post).alias(name) for name, (_, post) in parts.items()])


FAILURE_TOTAL_SQL = "SELECT count(*) FILTER (WHERE status = 'Failed') AS total_failures FROM job_runs"


def category_performance(runs: DataFrame) -> DataFrame:
    """Per stored category (null a group): runs, failures, success rate and mean duration, busiest first."""
    return (
        runs.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("total_runs"),
            count_where(is_failed()).alias("failures"),
            half_up(_rate(count_where(is_succeeded()), F.count(F.lit(1))), 1).alias("success_rate_pct"),
            half_up(F.avg("duration_seconds"), 1).alias("avg_duration_sec"),
        )
        .orderBy(F.desc("total_runs"), F.asc_nulls_first("category"))
    )


CATEGORY_PERFORMANCE_SQL = f"""
SELECT category, count(*) AS total_runs, count(*) FILTER (WHERE status = 'Failed') AS failures,
       {_r("(count(*) FILTER (WHERE status = 'Succeeded')) / count(*) * 100", 1)} AS success_rate_pct,
       {_r("avg(duration_seconds)", 1)} AS avg_duration_sec
FROM job_runs GROUP BY category ORDER BY total_runs DESC, category ASC NULLS FIRST
"""


def hourly_failures(runs: DataFrame) -> DataFrame:
    """Per wall-clock hour of the run start, across dates: runs, failures and failure rate."""
    return (
        runs.groupBy(hour_of_day("run_datetime").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("total_runs"),
            count_where(is_failed()).alias("failures"),
        )
        .withColumn("failure_rate_pct", half_up(_rate(F.col("failures"), F.col("total_runs")), 1))
        .orderBy("hour")
    )


HOURLY_FAILURES_SQL = f"""
SELECT CAST(hour(run_datetime) AS INTEGER) AS hour, count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'Failed') AS failures,
       {_r("(count(*) FILTER (WHERE status = 'Failed')) / count(*) * 100", 1)} AS failure_rate_pct
FROM job_runs GROUP BY 1 ORDER BY hour
"""


def daily_trend(runs: DataFrame) -> DataFrame:
    """Per stored run date (null a group, no gap filling): runs, failures, mean duration."""
    return (
        runs.groupBy("run_date")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            count_where(is_failed()).alias("failures"),
            half_up(F.avg("duration_seconds"), 1).alias("avg_duration"),
        )
        .orderBy(F.asc_nulls_first("run_date"))
    )


DAILY_TREND_SQL = f"""
SELECT run_date, count(*) AS runs, count(*) FILTER (WHERE status = 'Failed') AS failures,
       {_r("avg(duration_seconds)", 1)} AS avg_duration
FROM job_runs GROUP BY run_date ORDER BY run_date ASC NULLS FIRST
"""


def sample_daily_trend(runs: DataFrame, every: int = 5) -> DataFrame:
    """Rows 0, ``every``, 2 × ``every``, ... of the daily trend by position.

    The position window runs over the aggregated trend, one row per stored date, so its single
    partition holds as many rows as there are distinct dates, whatever the size of the history.
    """
    if every < 1:
        raise ValueError("every must be at least 1")
    position = F.row_number().over(Window.orderBy(F.asc_nulls_first("run_date"))) - 1
    return (
        daily_trend(runs)
        .withColumn("_pos", position)
        .filter(F.col("_pos") % every == 0)
        .drop("_pos")
        .orderBy(F.asc_nulls_first("run_date"))
    )


SAMPLE_DAILY_TREND_SQL = f"""
SELECT run_date, runs, failures, avg_duration FROM (
  SELECT *, row_number() OVER (ORDER BY run_date ASC NULLS FIRST) - 1 AS pos FROM ({DAILY_TREND_SQL})
) WHERE pos % 5 = 0 ORDER BY run_date ASC NULLS FIRST
"""


def runs_per_job(runs: DataFrame) -> DataFrame:
    """Run rows per stored job name, by name."""
    return runs.groupBy("job_name").count().orderBy(F.asc_nulls_first("job_name"))


RUNS_PER_JOB_SQL = 'SELECT job_name, count(*) AS "count" FROM job_runs GROUP BY job_name ORDER BY job_name ASC NULLS FIRST'


def top_failing_jobs(runs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (job name, category) groups with the most failed runs, with mean duration and retries when failing."""
    return (
        runs.filter(is_failed())
        .groupBy("job_name", "category")
        .agg(
            F.count(F.lit(1)).alias("failure_count"),
            half_up(F.avg("duration_seconds"), 1).alias("avg_duration"),
            half_up(F.avg("retries"), 1).alias("avg_retries"),
        )
        .orderBy(F.desc("failure_count"), F.asc_nulls_first("job_name"), F.asc_nulls_first("category"))
        .limit(k)
    )


TOP_FAILING_JOBS_SQL = f"""
SELECT job_name, category, count(*) AS failure_count,
       {_r("avg(duration_seconds)", 1)} AS avg_duration, {_r("avg(retries)", 1)} AS avg_retries
FROM job_runs WHERE status = 'Failed' GROUP BY job_name, category
ORDER BY failure_count DESC, job_name ASC NULLS FIRST, category ASC NULLS FIRST LIMIT 5
"""

VOLATILE_JOBS_QUERY = """
SELECT job_name,
       COUNT(*) AS runs,
       CAST(ROUND(AVG(duration_seconds), 2) AS DECIMAL(10,2)) AS avg_duration,
       MAX(duration_seconds) AS max_duration,
       MIN(duration_seconds) AS min_duration,
       CAST(ROUND(STDDEV_SAMP(duration_seconds), 2) AS DECIMAL(10,2)) AS std_dev
FROM {view}
WHERE status = 'Succeeded'
GROUP BY job_name
HAVING COUNT(*) >= {min_runs}
ORDER BY std_dev DESC NULLS LAST, job_name ASC NULLS FIRST
LIMIT {k}
"""


def query_job_runs(runs: DataFrame, sql: str, view: str = "job_runs") -> DataFrame:
    """Expose the typed runs to SQL as a temporary view and run a query on it."""
    runs.createOrReplaceTempView(view)
    return runs.sparkSession.sql(sql)


def volatile_jobs(runs: DataFrame, min_runs: int = 10, k: int = 5, view: str = "job_runs") -> DataFrame:
    """Jobs whose successful runs vary most in duration (sample deviation), as a SQL query over a view."""
    return query_job_runs(runs, VOLATILE_JOBS_QUERY.format(view=view, min_runs=int(min_runs), k=int(k)), view)


VOLATILE_JOBS_SQL = f"""
SELECT job_name, count(*) AS runs,
       CAST({_r("avg(duration_seconds)", 2)} AS DECIMAL(10,2)) AS avg_duration,
       max(duration_seconds) AS max_duration, min(duration_seconds) AS min_duration,
       CAST({_r("stddev_samp(duration_seconds)", 2)} AS DECIMAL(10,2)) AS std_dev
FROM job_runs WHERE status = 'Succeeded' GROUP BY job_name HAVING count(*) >= 10
ORDER BY std_dev DESC NULLS LAST, job_name ASC NULLS FIRST LIMIT 5
"""


def earliest_runs(runs: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` runs by start time, then job id and run id (a top-k, not a full sort)."""
    return runs.orderBy("run_datetime", "job_id", "run_id").limit(k).select(*JOB_COLUMNS)


EARLIEST_RUNS_SQL = f"SELECT {_COLS} FROM job_runs ORDER BY run_datetime, job_id, run_id LIMIT 5"


def runs_in_time_order(runs: DataFrame) -> DataFrame:
    """Every run by start time, then job id and run id; a range-partitioned global sort."""
    return runs.select(*JOB_COLUMNS).orderBy("run_datetime", "job_id", "run_id")


def chronological_runs(runs: DataFrame, k: int | None = None) -> DataFrame:
    """Runs in start-time order (then job id and run id); only the first ``k`` when ``k`` is given."""
    return runs_in_time_order(runs) if k is None else earliest_runs(runs, k)


RUNS_IN_TIME_ORDER_SQL = f"SELECT {_COLS} FROM job_runs ORDER BY run_datetime, job_id, run_id"


def status_value_counts(runs: DataFrame) -> DataFrame:
    """Each raw status value as stored (null one value): rows, share of all rows, and whether it is valid."""
    total = runs.select(F.count(F.lit(1))).scalar()
    return runs.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
        "status",
        "rows",
        (F.col("rows") / total * 100).alias("share_pct"),
        is_valid_status().alias("valid"),
    )


STATUS_VALUE_COUNTS_SQL = """
SELECT status, count(*) AS rows, count(*) / (SELECT count(*) FROM job_runs) * 100 AS share_pct,
       coalesce(status IN ('Succeeded', 'Failed'), false) AS valid
FROM job_runs GROUP BY status
"""
