"""Alerts on jobs that keep failing, raised while run records arrive."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from yardstick import schemas
from yardstick.functions.status import is_failed
from yardstick.streaming.sinks import run_available

ALERTS = "run_id long, job_id long, alerted_at timestamp_ntz, streak_began_at timestamp_ntz, message string"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FailureStreaks(StatefulProcessor):
    """Keeps each job's running streak of failures: its length, and the arrival of its first run in microseconds."""

    def __init__(self, failures: int):
        self.failures = failures

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.streak = handle.getValueState("streak", "length long, began_at long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        runs = pd.concat(list(rows)).sort_values(["ingested_at", "run_id"])
        length, began_at = self.streak.get() if self.streak.exists() else (0, 0)
        failed = runs["failed"].to_numpy(dtype=bool)
        arrived = runs["ingested_at"].to_numpy().astype("datetime64[us]").astype(np.int64)
        # A streak begins behind the last run that did not fail; before the first such run the stored one goes on.
        at = np.arange(len(runs))
        ended = np.maximum.accumulate(np.where(failed, -1, at))
        lengths = at - ended + np.where(ended < 0, length, 0)
        began = np.where((ended < 0) & (length > 0), began_at, arrived[np.minimum(ended + 1, at)])
        self.streak.update((int(lengths[-1]), int(began[-1])))
        raised = failed & (lengths == self.failures)
        alerts = runs.loc[raised, ["run_id", "ingested_at", "message"]].rename(columns={"ingested_at": "alerted_at"})
        alerts.insert(1, "job_id", key[0])
        alerts.insert(3, "streak_began_at", began[raised].astype("datetime64[us]"))
        yield alerts

    def close(self) -> None:
        pass


def failure_alerts(runs: DataFrame, failures: int = 3) -> DataFrame:
    """One row for each run with which a job's latest ``failures`` reported runs have all failed.

    ``runs`` is a stream. A record whose run id arrived before is ignored. Runs count in order of arrival (then run id), and
    a longer streak raises no further alert. Both the known run ids and the streaks are state of the stream.
    """
    reported = runs.select(
        "run_id", "job_id", "ingested_at", F.coalesce(is_failed(), F.lit(False)).alias("failed"), F.when(is_failed(), F.col("message")).alias("message"))
    return reported.dropDuplicates(["run_id"]).groupBy("job_id").transformWithStateInPandas(
        statefulProcessor=FailureStreaks(failures), outputStructType=ALERTS, outputMode="Append", timeMode="None")


def run_failure_alerts(spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_dir: str, failures: int = 3) -> DataFrame:
    """Append the alerts of all newly landed runs to the alerts table, each once, and return the table.

    Everything that has landed is one batch, and only a batch can be put in order of arrival: runs must land in that order,
    but the files of one delivery may hold theirs in any. The state is kept in RocksDB, which Spark asks for here.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            failure_alerts(spark.readStream.schema(schemas.JOB_RUNS).parquet(landing_dir), failures)
            .writeStream.outputMode("append")
            .format("parquet")
            .option("path", output_dir)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        run_available(query)
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
    return spark.read.schema(ALERTS).parquet(output_dir)
