import os

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from yardstick.operators import modeling
from yardstick.sources.tables import read_table


@pytest.fixture(scope="module")
def runs01(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "job_runs")


def test_clusters_are_a_kmeans_fixed_point(runs01):
    out = modeling.job_profile_clusters(runs01).toPandas()
    x = out[["mean_log_duration", "failure_rate"]].to_numpy()
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    labels = out["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    centres = np.array([z[labels == c].mean(axis=0) for c in range(4)])
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), labels]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_risk_model_scores_every_later_labelled_run(runs01):
    scored = modeling.failure_risk_model(runs01)
    later = (
        runs01.dropDuplicates(["run_id"])
        .filter(F.col("status").isin("Succeeded", "Failed") & (F.col("run_datetime") >= F.lit("2026-12-15 00:00:00").cast("timestamp_ntz")))
    )
    assert scored.count() == later.count()
    assert scored.filter((F.col("p_fail") < 0) | (F.col("p_fail") > 1) | F.col("p_fail").isNull()).count() == 0
    labelled = scored.join(later.select("run_id", F.when(F.col("status") == "Failed", 1.0).otherwise(0.0).alias("y")), "run_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_fail", labelCol="y").evaluate(labelled)
    assert auc >= 0.62


def test_risk_model_scores_after_metrics_were_observed(spark, runs01):
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get["n"] == 3
    assert modeling.failure_risk_model(runs01).agg(F.min("p_fail"), F.max("p_fail")).first()[1] <= 1
