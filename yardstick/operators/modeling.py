"""Learning from run history with Spark ML: job behaviour clusters and a failure-risk model.

Features are built with aggregations and joins; training runs on Spark ML, whose iterations are
distributed aggregations, so no run history is collected to the driver.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.functions.clock import hour_of_day
from yardstick.functions.status import FAILED, SUCCEEDED, count_where, is_failed, is_succeeded
from yardstick.operators.job_patterns import distinct_runs
from yardstick.plans.workspace import new_output_dir


def job_behaviour(runs: DataFrame, min_runs: int = 20) -> DataFrame:
    """Per job with at least ``min_runs`` labelled runs and one timed success: mean log duration of
    successes and failure rate among labelled runs."""
    labelled = distinct_runs(runs.filter(F.col("status").isin(SUCCEEDED, FAILED)), ["job_id", "status", "duration_seconds"])
    timed_success = is_succeeded() & (F.col("duration_seconds") >= 0)
    return (
        labelled.groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("_labelled"),
            count_where(is_failed()).alias("_failed"),
            F.avg(F.when(timed_success, F.log1p(F.col("duration_seconds").cast("double")))).alias("mean_log_duration"),
            count_where(timed_success).alias("_timed"),
        )
        .filter((F.col("_labelled") >= min_runs) & (F.col("_timed") > 0))
        .withColumn("failure_rate", F.col("_failed") / F.col("_labelled"))
        .select("job_id", "mean_log_duration", "failure_rate")
    )


def standardize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``z_<col>``: centred and divided by the population deviation (0 where the deviation is 0)."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    out = df
    for c in cols:
        mean = stats.select(f"m_{c}").scalar()
        sd = stats.select(f"s_{c}").scalar()
        out = out.withColumn(f"z_{c}", F.when(sd > 0, (F.col(c) - mean) / sd).otherwise(F.lit(0.0)))
    return out


def job_profile_clusters(runs: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 200) -> DataFrame:
    """Label each qualifying job with one of ``k`` k-means clusters of its standardised features,
    run until assignments no longer change (a fixed point of Lloyd's iteration).

    Raises ValueError if no start leads to ``k`` settled clusters with jobs in each, as with fewer than
    ``k`` different jobs."""
    feats = standardize(job_behaviour(runs), ["mean_log_duration", "failure_rate"])
    vectors = VectorAssembler(inputCols=["z_mean_log_duration", "z_failure_rate"], outputCol="features").transform(feats)
    # An initialisation can leave a cluster empty; another seed is tried before giving up.
    for attempt in range(10):
        model = KMeans(k=k, seed=seed + attempt, maxIter=max_iter, tol=0.0, featuresCol="features").fit(vectors)
        sizes = model.summary.clusterSizes
        if len(sizes) == k and min(sizes) > 0 and model.summary.numIter < max_iter:
            break
    else:
        raise ValueError(f"the jobs do not settle into {k} clusters")
    return model.transform(vectors).select(
        "job_id", "mean_log_duration", "failure_rate", F.col("prediction").cast("int").alias("cluster")
    )


# Runs starting on or after this instant are scored; earlier labelled runs train the model.
RISK_CUTOFF = datetime(2026, 12, 15)


def risk_features(runs: DataFrame) -> DataFrame:
    """Labelled distinct runs with the facts known before each starts: job, category, hour, weekday."""
    labelled = distinct_runs(runs.filter(F.col("status").isin(SUCCEEDED, FAILED)), ["job_id", "category", "status", "run_datetime"])
    return labelled.select(
        "run_id",
        "run_datetime",
        F.col("job_id").cast("string").alias("job_key"),
        F.coalesce("category", F.lit("(none)")).alias("category_key"),
        hour_of_day("run_datetime").cast("string").alias("hour_key"),
        F.dayofweek("run_datetime").cast("string").alias("weekday_key"),
        F.when(is_failed(), 1.0).otherwise(0.0).alias("label"),
    )


def _outcome_weights(features: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse labelled runs to one row per (feature values, label) weighted by its run count.

    The logistic likelihood of the weighted rows equals that of the runs themselves, and their
    number is bounded by the distinct feature combinations, not by the length of the history.
    """
    return features.groupBy(*keys, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def failure_risk_model(runs: DataFrame, cutoff: datetime = RISK_CUTOFF, reg: float = 0.001) -> DataFrame:
    """Train a logistic model of failure on labelled runs before ``cutoff``; score those from it on.

    Keys seen only after the cutoff fall into an unseen-key bucket, so every scored run gets a
    probability. The fitted model and its training table go to the shared folder (``spark.checkpoint.dir``).
    """
    keys = ["job_key", "category_key", "hour_key", "weekday_key"]
    # As text first: a datetime literal would be an instant, and the split would follow the session's zone.
    before = F.col("run_datetime") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    # Copies share their start time, so the split comes before de-duplication and reaches the scan.
    # The weighted table is small; checkpointing it once keeps every fitting pass from re-reading the runs.
    train = _outcome_weights(risk_features(runs.filter(before)), keys).checkpoint()
    score = risk_features(runs.filter(~before))
    stages = [StringIndexer(inputCols=keys, outputCols=[f"{c}_i" for c in keys], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in keys], outputCols=[f"{c}_v" for c in keys], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in keys], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg, maxIter=20, tol=1e-6))
    # A fitted model keeps its training summary, and with it the session, which can't be sent to tasks once it
    # has observed metrics. The stored model has no summary.
    path = new_output_dir(runs.sparkSession, "failure_risk_model")
    Pipeline(stages=stages).fit(train).write().save(path)
    model = PipelineModel.load(path)
    return model.transform(score).select("run_id", vector_to_array("probability")[1].alias("p_fail"))
