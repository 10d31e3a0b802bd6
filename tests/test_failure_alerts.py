"""Alerts against a plain loop over all runs in order of arrival, for several cuts into deliveries."""

import os
import random
from datetime import datetime, timedelta

import pytest

from yardstick import schemas
from yardstick.plans.workspace import new_output_dir
from yardstick.sources.tables import read_table
from yardstick.streaming.alerts import run_failure_alerts


def _plain(runs, n=3):
    seen, streaks, alerts = set(), {}, []
    for run in sorted(runs, key=lambda run: (run["ingested_at"], run["run_id"])):
        if run["run_id"] in seen:
            continue
        seen.add(run["run_id"])
        length, began = streaks.get(run["job_id"], (0, None))
        streaks[run["job_id"]] = length, began = (length + 1, began or run["ingested_at"]) if run["status"] == "Failed" else (0, None)
        if length == n:
            alerts.append((run["run_id"], run["job_id"], run["ingested_at"], began, run["message"]))
    return sorted(alerts)


def _streamed(spark, runs, cuts):
    """Land ``runs`` in ``cuts`` deliveries, each in several files, with a new start of the stream for each."""
    base, runs = new_output_dir(spark, "alerts"), sorted(runs, key=lambda run: run["ingested_at"])
    bounds = [len(runs) * i // cuts for i in range(cuts + 1)]
    for low, high in zip(bounds, bounds[1:]):
        # Runs that arrive at the same instant are one delivery.
        while 0 < low < len(runs) and runs[low]["ingested_at"] == runs[low - 1]["ingested_at"]:
            low += 1
        while high < len(runs) and runs[high]["ingested_at"] == runs[high - 1]["ingested_at"]:
            high += 1
        spark.createDataFrame(runs[low:high], schemas.JOB_RUNS).repartition(2).write.mode("append").parquet(f"{base}/landing")
        alerts = run_failure_alerts(spark, f"{base}/landing", f"{base}/checkpoint", f"{base}/alerts")
    return sorted(map(tuple, alerts.collect()))


@pytest.fixture(scope="module")
def made():
    rng = random.Random(6)
    runs = [dict.fromkeys(schemas.JOB_RUNS.names) | {
        "run_id": i, "job_id": rng.choice([1, 1, 1, 2, 3]), "status": rng.choice(["Failed"] * 5 + ["Succeeded", "failed", None]),
        "message": rng.choice(["down", None]), "run_datetime": datetime(2026, 10, 1),
        "ingested_at": datetime(2026, 10, 1) + timedelta(seconds=rng.randint(0, 200), microseconds=i % 3)} for i in range(400)]
    return runs + rng.sample(runs, 40)


@pytest.mark.parametrize("cuts", [1, 4])
def test_any_cut_gives_the_alerts_of_a_plain_loop(spark, made, cuts):
    assert _streamed(spark, made, cuts) == _plain(made) != []


def test_given_runs(spark, data_root):
    runs = [row.asDict() for row in read_table(spark, os.path.join(data_root, "sf0.001"), "job_runs").collect()]
    assert _streamed(spark, runs, 2) == _plain(runs) != []
