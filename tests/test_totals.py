"""Report totals that are refreshed by batch, against the totals of the whole history."""

import os
from datetime import date, datetime

import pytest

from oracle import assert_same, duck
from yardstick.plans import totals
from yardstick.schemas import JOB_RUNS
from yardstick.sources.tables import read_table


@pytest.fixture(scope="module")
def refreshed(spark, data_root, tmp_path_factory):
    """A refresh that had stopped after some days, then went on."""
    folder = os.path.join(data_root, "sf0.001")
    runs, path = read_table(spark, folder, "job_runs"), f"{tmp_path_factory.mktemp('totals')}/totals"
    totals.refresh_totals(runs.where("ingested_at < timestamp_ntz'2026-12-20 00:00:00' and ingested_at >= timestamp_ntz'2026-12-10 00:00:00'"), path)
    late = runs.where("ingested_at >= timestamp_ntz'2026-12-10 00:00:00'")
    return late, path, totals.refresh_totals(late, path)


def test_totals_equal_those_of_all_deliveries(refreshed, data_root):
    con = duck(os.path.join(data_root, "sf0.001"))
    con.execute("CREATE OR REPLACE TEMP VIEW job_runs AS SELECT * FROM read_parquet('" + os.path.join(data_root, "sf0.001", "job_runs.parquet")
                + "') WHERE ingested_at >= '2026-12-10'")
    assert_same(refreshed[2], con, totals.REPORT_TOTALS_SQL)


def test_a_batch_applied_again_changes_nothing(spark, refreshed):
    late, path, found = refreshed
    before = sorted(found.collect(), key=str)
    for day in (date(2026, 12, 12), date(2026, 12, 30)):
        totals.apply_delivery(late.where(totals._delivered_on(day)), day, path)
    assert sorted(totals.current_totals(spark, path).collect(), key=str) == before


def test_late_and_repeated_records_and_nulls(spark, tmp_path):
    def run(i, status, seconds, arrived, category="a"):
        return (i, date(2026, 10, 1), None, datetime(2026, 10, 1, 5), 1, None, category, status, seconds, 0, None, datetime(2026, 10, arrived))

    rows = [run(1, "Failed", None, 1), run(1, "Failed", None, 1), run(1, "Failed", None, 3), run(2, "Succeeded", -5, 3), run(3, None, 7, 2, None)]
    found = totals.refresh_totals(spark.createDataFrame(rows, JOB_RUNS), f"{tmp_path}/totals").collect()
    assert sorted((tuple(row[1:]) for row in found), key=str) == [("a", 5, 2, 1, 1, 1, -5), (None, 5, 1, 0, 0, 1, 7)]
    assert totals.refresh_totals(spark.createDataFrame([], JOB_RUNS), f"{tmp_path}/none").count() == 0


def test_known_runs_are_not_gathered_in_the_driver(spark, tmp_path, capsys):
    run = (1, date(2026, 10, 1), None, datetime(2026, 10, 1, 5), 1, None, "a", "Failed", 3, 0, None, datetime(2026, 10, 1))
    runs = spark.createDataFrame([run], JOB_RUNS)
    totals.refresh_totals(runs, f"{tmp_path}/totals")
    totals._brought_first(runs, date(2026, 10, 2), f"{tmp_path}/totals").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert os.listdir(tmp_path) == ["totals"]
