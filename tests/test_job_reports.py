import pytest

from oracle import assert_same, duck
from yardstick.operators import job_reports as jr
from yardstick.plans import job_queries as q

CASES = [
    ("job_profile", jr.JOB_PROFILE_SQL, False),
    ("job_quality", jr.JOB_QUALITY_SQL, False),
    ("job_summary", jr.JOB_SUMMARY_SQL, False),
    ("failure_total", jr.FAILURE_TOTAL_SQL, False),
    ("failed_runs", jr.FAILED_RUNS_SQL, False),
    ("category_performance", jr.CATEGORY_PERFORMANCE_SQL, True),
    ("hourly_failures", jr.HOURLY_FAILURES_SQL, True),
    ("daily_trend", jr.DAILY_TREND_SQL, True),
    ("sample_daily_trend", jr.SAMPLE_DAILY_TREND_SQL, True),
    ("runs_per_job", jr.RUNS_PER_JOB_SQL, True),
    ("top_failing_jobs", jr.TOP_FAILING_JOBS_SQL, True),
    ("volatile_jobs", jr.VOLATILE_JOBS_SQL, True),
    ("earliest_runs", jr.EARLIEST_RUNS_SQL, True),
    ("runs_in_time_order", jr.RUNS_IN_TIME_ORDER_SQL, False),
    ("status_value_counts", jr.STATUS_VALUE_COUNTS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables_dir, name, sql, ordered):
    df = getattr(q, name)(spark, tables_dir)
    assert_same(df, duck(tables_dir), sql, ordered=ordered)
