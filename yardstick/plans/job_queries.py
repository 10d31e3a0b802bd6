"""Job-run queries as runnable jobs: each reads its tables from ``tables_dir`` and returns a DataFrame."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from yardstick.operators import agents, failures, job_changes
from yardstick.operators import job_patterns as jp
from yardstick.operators import job_quality as jq
from yardstick.operators import job_reports as jr
from yardstick.operators import modeling
from yardstick.operators import run_prep as rp
from yardstick.operators import schedule as sched
from yardstick.operators import sequences as seq
from yardstick.operators import sketches as sk
from yardstick.plans.workspace import shared_dir
from yardstick.sources.tables import read_table


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_runs")


def job_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.job_profile(_runs(spark, tables_dir))


def job_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.job_quality(_runs(spark, tables_dir))


def job_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.job_summary(_runs(spark, tables_dir))


def failure_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.failure_total(_runs(spark, tables_dir))


def failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.failed_runs(_runs(spark, tables_dir))


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.category_performance(_runs(spark, tables_dir))


def hourly_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.hourly_failures(_runs(spark, tables_dir))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.daily_trend(_runs(spark, tables_dir))


def sample_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.sample_daily_trend(_runs(spark, tables_dir))


def runs_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.runs_per_job(_runs(spark, tables_dir))


def top_failing_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.top_failing_jobs(_runs(spark, tables_dir))


def volatile_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.volatile_jobs(_runs(spark, tables_dir))


def earliest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.earliest_runs(_runs(spark, tables_dir))


def runs_in_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.runs_in_time_order(_runs(spark, tables_dir))


def status_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jr.status_value_counts(_runs(spark, tables_dir))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_catalog")


def daily_trend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jp.daily_trend_by_category(_runs(spark, tables_dir))


def hourly_failures_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jp.hourly_failures_by_category(_runs(spark, tables_dir))


def catalog_category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jp.catalog_category_performance(_runs(spark, tables_dir), _catalog(spark, tables_dir))


def job_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jp.job_reliability(_runs(spark, tables_dir), _catalog(spark, tables_dir))


def retry_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jp.retry_distribution(_runs(spark, tables_dir))


def mean_time_between_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jp.mean_time_between_failures(_runs(spark, tables_dir))


def duration_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jp.duration_outliers(_runs(spark, tables_dir))


def weekly_failure_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jp.weekly_failure_change(_runs(spark, tables_dir))


def rolling_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jp.rolling_failure_rate(_runs(spark, tables_dir))


def top_error_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jp.top_error_messages(_runs(spark, tables_dir))


def job_catalog_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jq.job_catalog_drift(_runs(spark, tables_dir), _catalog(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jq.late_arrivals(_runs(spark, tables_dir))


def run_timestamp_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jq.run_timestamp_mismatch(_runs(spark, tables_dir))


def split_run_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.split_run_timestamp(_runs(spark, tables_dir)).select("run_id", "run_datetime", "run_date", "run_time")


def label_run_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical labels from a success flag read off each run's exact status."""
    flagged = rp.success_flag_from_status(_runs(spark, tables_dir), "_succeeded")
    return rp.label_outcome(flagged, "_succeeded").select("run_id", "status", "message", "retries")


# Window of the schedule reports: the quarter the run history covers.
SCHEDULE_START = date(2026, 10, 1)
SCHEDULE_END = date(2026, 12, 31)


def schedule_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sched.expand_schedule(
        _catalog(spark, tables_dir), read_table(spark, tables_dir, "job_schedule"), SCHEDULE_END, lookback_days=30
    )


def schedule_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sched.schedule_adherence(
        _runs(spark, tables_dir), _catalog(spark, tables_dir), read_table(spark, tables_dir, "job_schedule"),
        SCHEDULE_START, SCHEDULE_END,
    )


def approx_daily_distinct_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.approx_daily_distinct_jobs(_runs(spark, tables_dir))


def duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.duration_quantiles(_runs(spark, tables_dir))


def heavy_failing_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sk.heavy_failing_jobs(_runs(spark, tables_dir))


def failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq.failure_streaks(_runs(spark, tables_dir))


def concurrent_runs_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seq.concurrent_runs_peak(_runs(spark, tables_dir))


def job_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modeling.job_profile_clusters(_runs(spark, tables_dir))


def failure_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return modeling.failure_risk_model(_runs(spark, tables_dir))


def weekly_duration_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jp.weekly_duration_trend(_runs(spark, tables_dir))


def redelivery_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jq.redelivery_by_day(_runs(spark, tables_dir))


def job_dependency_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agents.job_dependency_delays(_runs(spark, tables_dir), read_table(spark, tables_dir, "run_plan"))


def agent_busy_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agents.agent_busy_hours(_runs(spark, tables_dir), read_table(spark, tables_dir, "run_plan"))


def failure_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.failure_anomalies(_runs(spark, tables_dir))


def job_recovery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failures.job_recovery_times(_runs(spark, tables_dir))


# The last two weeks of the history and the day after it.
FORECAST_FIRST = date(2026, 12, 18)
FORECAST_LAST = date(2027, 1, 1)


def job_failure_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's expected failures for every day of the forecast period, from the days before it."""
    return failures.job_failure_forecast(_runs(spark, tables_dir), FORECAST_FIRST, FORECAST_LAST)


def failure_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_changes.failure_incidents(_runs(spark, tables_dir), read_table(spark, tables_dir, "run_plan"))


# The end of the history.
HISTORY_END = datetime(2027, 1, 1)


def job_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_changes.job_silences(_runs(spark, tables_dir), HISTORY_END)


def job_duration_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_changes.job_duration_shifts(_runs(spark, tables_dir))
