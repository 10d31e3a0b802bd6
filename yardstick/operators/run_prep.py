"""Preparing run records: date and time text from the timestamp, canonical outcome labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.functions.clock import calendar_day, time_text
from yardstick.functions.status import FAILED, SUCCEEDED

# Canonical outcome messages written for a successful and a failed run.
SUCCESS_MESSAGE = "Job completed successfully"
FAILURE_MESSAGE = "Error: timeout or data validation failure"


def split_run_timestamp(runs: DataFrame, ts: str = "run_datetime") -> DataFrame:
    """Replace ``run_date`` and ``run_time`` with the calendar date and ``HH:mm:ss`` of the wall-clock timestamp."""
    return runs.withColumns({"run_date": calendar_day(ts), "run_time": time_text(ts)})


SPLIT_RUN_TIMESTAMP_SQL = """
SELECT run_id, run_datetime, CAST(run_datetime AS DATE) AS run_date, strftime(run_datetime, '%H:%M:%S') AS run_time
FROM job_runs
"""


def label_outcome(runs: DataFrame, success_col: str, success_message: str = SUCCESS_MESSAGE,
                  failure_message: str = FAILURE_MESSAGE) -> DataFrame:
    """Turn a boolean success flag into ``status`` and ``message``; retries become 0 on success.

    A null flag gives null labels and keeps the stored retries.
    """
    ok = F.col(success_col)
    return runs.withColumns(
        {
            "status": F.when(ok, F.lit(SUCCEEDED)).when(~ok, F.lit(FAILED)),
            "message": F.when(ok, F.lit(success_message)).when(~ok, F.lit(failure_message)),
            "retries": F.when(ok, F.lit(0)).otherwise(F.col("retries")),
        }
    )


def success_flag_from_status(runs: DataFrame, name: str = "succeeded") -> DataFrame:
    """Add a success flag read from an exact status: true for 'Succeeded', false for 'Failed', else null."""
    status = F.col("status")
    return runs.withColumn(name, F.when(status == SUCCEEDED, True).when(status == FAILED, False))


LABEL_RUN_OUTCOME_SQL = f"""
SELECT run_id,
       CASE status WHEN 'Succeeded' THEN 'Succeeded' WHEN 'Failed' THEN 'Failed' END AS status,
       CASE status WHEN 'Succeeded' THEN '{SUCCESS_MESSAGE}' WHEN 'Failed' THEN '{FAILURE_MESSAGE}' END AS message,
       CASE WHEN status = 'Succeeded' THEN 0 ELSE retries END AS retries
FROM job_runs
"""
