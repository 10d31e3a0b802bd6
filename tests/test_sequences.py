from datetime import datetime

from oracle import assert_same, duck
from yardstick.operators import sequences as seq
from yardstick.plans import job_queries as q
from yardstick.schemas import JOB_RUNS


def test_failure_streaks_matches_sql(spark, tables_dir):
    assert_same(q.failure_streaks(spark, tables_dir), duck(tables_dir), seq.FAILURE_STREAKS_SQL)


def test_concurrent_runs_peak_matches_sql(spark, tables_dir):
    assert_same(q.concurrent_runs_peak(spark, tables_dir), duck(tables_dir), seq.CONCURRENT_RUNS_PEAK_SQL)


def _runs(spark, rows):
    full = [(i, None, None, t, j, None, None, s, d, 0, None, t) for i, (j, t, s, d) in enumerate(rows, 1)]
    return spark.createDataFrame(full, JOB_RUNS)


def test_streak_crossing_buckets_and_ties(spark):
    def t(h, m):
        return datetime(2026, 10, 1, h, m)

    rows = [
        (1, t(0, 10), "Failed", 5), (1, t(0, 50), "Failed", 5),       # streak of 4 across hours 0-1
        (1, t(1, 5), "Failed", 5), (1, t(1, 6), "Failed", 5),
        (1, t(1, 7), "Succeeded", 5),
        (1, t(3, 0), "Failed", 5), (1, t(3, 1), "Failed", 5),        # later streak of 4, not chosen
        (1, t(4, 0), "Failed", 5), (1, t(5, 0), "Failed", 5),
        (1, t(6, 0), None, 5),
        (2, t(2, 0), "Succeeded", 5),
    ]
    # several ranges force streaks to cross task boundaries
    got = {r.job_id: r for r in seq.failure_streaks(_runs(spark, rows), partitions=5).collect()}
    assert (got[1].runs, got[1].longest_streak, got[1].streak_start, got[1].streak_end) == (10, 4, t(0, 10), t(1, 6))
    assert (got[2].longest_streak, got[2].streak_start) == (0, None)


def test_concurrency_half_open_and_carry_in(spark):
    def t(d, h, m):
        return datetime(2026, 10, d, h, m)

    rows = [
        (1, t(1, 23, 0), "Succeeded", 3 * 3600),   # runs into day 2
        (2, t(2, 1, 0), "Succeeded", 600),         # overlaps the first at 01:00
        (3, t(2, 1, 10), "Succeeded", 60),         # starts when the second ends: no overlap with it
        (4, t(2, 5, 0), "Succeeded", 0),           # ignored
    ]
    got = {r.run_day.day: (r.peak_concurrent, r.peak_at) for r in seq.concurrent_runs_peak(_runs(spark, rows), partitions=3).collect()}
    assert got[1] == (1, t(1, 23, 0))
    assert got[2] == (2, t(2, 1, 0))


def test_results_do_not_depend_on_range_count(spark, tables_dir):
    from yardstick.sources.tables import read_table

    runs = read_table(spark, tables_dir, "job_runs")
    base = sorted(seq.failure_streaks(runs, partitions=1).collect())
    assert sorted(seq.failure_streaks(runs, partitions=13).collect()) == base
    peak = sorted(seq.concurrent_runs_peak(runs, partitions=1).collect())
    assert sorted(seq.concurrent_runs_peak(runs, partitions=11).collect()) == peak
