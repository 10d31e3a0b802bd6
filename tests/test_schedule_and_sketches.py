import math
from datetime import date

import pytest

from oracle import assert_same, duck
from yardstick.operators import schedule as sched
from yardstick.plans import auction_queries as aq
from yardstick.plans import job_queries as q


def test_schedule_expansion_matches_sql(spark, tables_dir):
    assert_same(q.schedule_expansion(spark, tables_dir), duck(tables_dir), sched.SCHEDULE_EXPANSION_SQL)


def test_schedule_adherence_matches_sql(spark, tables_dir):
    assert_same(q.schedule_adherence(spark, tables_dir), duck(tables_dir), sched.SCHEDULE_ADHERENCE_SQL)


def test_four_category_catalog_expands_to_868_slots(spark):
    jobs = spark.createDataFrame(
        [(i, f"job{i}", c) for i, c in enumerate(["Maintenance"] * 4 + ["ETL"] * 2 + ["Health", "Optimization"], 1)],
        "job_id long, job_name string, category string",
    )
    hours = spark.createDataFrame(
        [("Maintenance", [2, 6, 14, 22]), ("ETL", [1, 7, 13, 19]), ("Health", [3, 15])], "category string, hours array<int>"
    )
    slots = sched.expand_schedule(jobs, hours, date(2024, 1, 31))
    assert slots.count() == 868
    unknown = spark.createDataFrame([(9, "x", None)], "job_id long, job_name string, category string")
    assert sched.expand_schedule(unknown, hours, date(2024, 1, 31)).count() == 62
    with pytest.raises(ValueError):
        sched.expand_schedule(jobs, hours, date(2024, 1, 31), lookback_days=-1)


def test_approx_daily_distinct_jobs_within_bound(spark, tables_dir):
    got = {r.run_day: (r.runs, r.jobs_estimate) for r in q.approx_daily_distinct_jobs(spark, tables_dir).collect()}
    exact = duck(tables_dir).execute(
        "SELECT CAST(run_datetime AS DATE), count(*), count(DISTINCT job_id) FROM job_runs GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, runs, jobs in exact:
        assert got[day][0] == runs
        assert abs(got[day][1] - jobs) <= max(2, 0.05 * jobs)


def _rank_ok(values: list, v, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = values.index(v) + 1
    hi = n - values[::-1].index(v)
    tol = max(1, 0.01 * n)
    return lo - tol <= target <= hi + tol


def test_duration_quantiles_within_rank_bound(spark, tables_dir):
    con = duck(tables_dir)
    rows = con.execute(
        "SELECT job_id, list(duration_seconds) FROM (SELECT DISTINCT ON (run_id) * FROM job_runs) "
        "WHERE status = 'Succeeded' AND duration_seconds IS NOT NULL GROUP BY job_id"
    ).fetchall()
    durations = dict(rows)
    got = q.duration_quantiles(spark, tables_dir).collect()
    assert len(got) == len(durations)
    for r in got:
        vals = durations[r.job_id]
        assert r.n == len(vals)
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, qq), (r.job_id, qq)


def test_roi_median_within_rank_bound(spark, tables_dir):
    rows = duck(tables_dir).execute(
        "SELECT vehicle_type, list(roi_percent) FROM auction_results WHERE vehicle_type IS NOT NULL "
        "AND roi_percent IS NOT NULL GROUP BY 1"
    ).fetchall()
    values = dict(rows)
    got = aq.roi_median_by_type(spark, tables_dir).collect()
    assert len(got) == len(values)
    for r in got:
        assert r.lots == len(values[r.vehicle_type])
        assert _rank_ok(values[r.vehicle_type], r.median_roi_pct, 0.5)


def test_heavy_failing_jobs_bounds(spark, tables_dir):
    con = duck(tables_dir)
    counts = dict(con.execute("SELECT job_id, count(*) FROM job_runs WHERE status = 'Failed' GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.job_id: r.failures_estimate for r in q.heavy_failing_jobs(spark, tables_dir).collect()}
    for job, f in counts.items():
        if f >= 0.01 * total:
            assert job in got
        if f < 0.01 * total / 2:
            assert job not in got
    for job, est in got.items():
        assert abs(est - counts[job]) <= 0.001 * total
