"""Approximate figures that stay cheap at any scale: distinct counts, quantiles, heavy hitters.

All are mergeable aggregates (HyperLogLog++ and quantile summaries) that Spark combines
partially per partition before the shuffle; exact counts are computed alongside.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.functions.clock import calendar_day
from yardstick.functions.status import count_where, is_failed, is_succeeded
from yardstick.operators.job_patterns import distinct_runs

QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_jobs(runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar day of the run start: exact rows and an estimate of distinct job ids."""
    return runs.groupBy(calendar_day("run_datetime").alias("run_day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.approx_count_distinct("job_id", rsd).alias("jobs_estimate"),
    )


def duration_quantiles(runs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per job: count and approximate 50th, 90th and 99th percentile of successful distinct-run durations."""
    ok = distinct_runs(runs.filter(is_succeeded() & F.col("duration_seconds").isNotNull()), ["job_id", "duration_seconds"])
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return ok.groupBy("job_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "job_id",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def roi_median_by_type(lots: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per vehicle type: lots with an ROI, and an approximate median ROI that is one of the stored values."""
    return (
        lots.filter(F.col("vehicle_type").isNotNull() & F.col("roi_percent").isNotNull())
        .groupBy("vehicle_type")
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.percentile_approx("roi_percent", 0.5, accuracy).alias("median_roi_pct"),
        )
    )


def heavy_failing_jobs(runs: DataFrame, share: float = 0.01) -> DataFrame:
    """Jobs with at least ``share`` of all failed rows, with their failure counts.

    Counts per job are exact; the per-job aggregate is tiny next to the runs, and the overall
    total is a scalar subquery rather than a join.
    """
    failures = runs.filter(is_failed()).select("job_id")
    per_job = failures.groupBy("job_id").agg(F.count(F.lit(1)).alias("failures_estimate"))
    total = runs.select(count_where(is_failed())).scalar()
    return per_job.filter(F.col("failures_estimate") >= F.lit(float(share)) * total)
