"""The failure forecast against what happened, and against changes that it must not know of."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from oracle import duck
from yardstick.operators.failures import job_failure_forecast
from yardstick.operators.job_patterns import DISTINCT_RUNS_SQL
from yardstick.sources.tables import read_table

FIRST, LAST = date(2026, 12, 18), date(2027, 1, 1)


@pytest.fixture(scope="module")
def forecast(spark, data_root):
    runs = read_table(spark, os.path.join(data_root, "sf0.01"), "job_runs")
    return runs, {(row.job_id, row.forecast_day): row.expected_failures for row in job_failure_forecast(runs, FIRST, LAST).collect()}


def test_forecast_misses_little_more_than_a_four_week_mean(forecast, data_root):
    expected = forecast[1]
    daily = {(job, day): n for job, day, n in duck(os.path.join(data_root, "sf0.01")).execute(
        f"SELECT job_id, CAST(run_datetime AS DATE), count(*) FILTER (WHERE status = 'Failed') FROM {DISTINCT_RUNS_SQL} GROUP BY ALL").fetchall()}
    since = {}
    for job, day in sorted(daily, key=lambda key: key[1]):
        since.setdefault(job, day)
    days = [date.fromordinal(day) for day in range(FIRST.toordinal(), LAST.toordinal() + 1)]
    assert set(expected) == {(job, day) for job in since for day in days if since[job] < day} and min(expected.values()) >= 0
    assert sum(n for (_, day), n in daily.items() if day >= FIRST) >= 200
    own = plain = 0
    for (job, day), failures in expected.items():
        if day < LAST:
            actual = daily.get((job, day), 0)
            month = sum(daily.get((job, date.fromordinal(day.toordinal() - back)), 0) for back in range(1, 29)) / 28
            own, plain = own + (failures - actual)**2, plain + (month - actual)**2
    assert own <= 1.05 * plain


def test_later_runs_change_no_earlier_forecast(forecast):
    runs, expected = forecast
    day = date(2026, 12, 24)
    changed = runs.withColumn("status", F.when(F.to_date("run_datetime") >= F.lit(day), F.lit("Failed")).otherwise(F.col("status")))
    again = {(row.job_id, row.forecast_day): row.expected_failures for row in job_failure_forecast(changed, FIRST, LAST).collect()}
    assert {key: n for key, n in again.items() if key[1] <= day} == {key: n for key, n in expected.items() if key[1] <= day}
    assert again != expected
