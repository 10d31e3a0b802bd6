import pytest

from oracle import assert_same, duck
from yardstick.operators import agents, failures, job_changes
from yardstick.operators import job_patterns as jp
from yardstick.operators import job_quality as jq
from yardstick.operators import run_prep as rp
from yardstick.plans import job_queries as q

CASES = [
    ("daily_trend_by_category", jp.DAILY_TREND_BY_CATEGORY_SQL, False),
    ("hourly_failures_by_category", jp.HOURLY_FAILURES_BY_CATEGORY_SQL, False),
    ("catalog_category_performance", jp.CATALOG_CATEGORY_PERFORMANCE_SQL, True),
    ("job_reliability", jp.JOB_RELIABILITY_SQL, False),
    ("retry_distribution", jp.RETRY_DISTRIBUTION_SQL, False),
    ("mean_time_between_failures", jp.MEAN_TIME_BETWEEN_FAILURES_SQL, False),
    ("duration_outliers", jp.DURATION_OUTLIERS_SQL, False),
    ("weekly_failure_change", jp.WEEKLY_FAILURE_CHANGE_SQL, False),
    ("rolling_failure_rate", jp.ROLLING_FAILURE_RATE_SQL, False),
    ("top_error_messages", jp.TOP_ERROR_MESSAGES_SQL, True),
    ("job_catalog_drift", jq.JOB_CATALOG_DRIFT_SQL, False),
    ("late_arrivals", jq.LATE_ARRIVALS_SQL, False),
    ("run_timestamp_mismatch", jq.RUN_TIMESTAMP_MISMATCH_SQL, False),
    ("split_run_timestamp", rp.SPLIT_RUN_TIMESTAMP_SQL, False),
    ("label_run_outcome", rp.LABEL_RUN_OUTCOME_SQL, False),
    ("weekly_duration_trend", jp.WEEKLY_DURATION_TREND_SQL, False),
    ("redelivery_by_day", jq.REDELIVERY_BY_DAY_SQL, False),
    ("job_dependency_delays", agents.JOB_DEPENDENCY_DELAYS_SQL, False),
    ("agent_busy_hours", agents.AGENT_BUSY_HOURS_SQL, False),
    ("failure_anomalies", failures.FAILURE_ANOMALIES_SQL, False),
    ("job_recovery_times", failures.JOB_RECOVERY_TIMES_SQL, False),
    ("failure_incidents", job_changes.FAILURE_INCIDENTS_SQL, False),
    ("job_silences", job_changes.JOB_SILENCES_SQL, False),
    ("job_duration_shifts", job_changes.JOB_DURATION_SHIFTS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, sql, ordered):
    df = getattr(q, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql, ordered=ordered)
