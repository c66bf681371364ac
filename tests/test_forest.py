"""Forests grow whole trees, whatever their depth, in a few passes over the rows."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.operators import models

COLUMNS = ["a", "b", "c"]


@pytest.fixture
def rows(spark):
    return spark.range(3_000).selectExpr("id", "double(id * 7919 % 251) a", "double(id * 104729 % 241) b", "double(id % 3) c").withColumn(
        "y", F.col("a") * 2 + F.when(F.col("b") > 100, 300).otherwise(0) + F.col("c")).persist()


def fit(df, **params):
    return models.fit_model(models.ModelSpec("forest", "random_forest", {"n_estimators": 20, "random_state": 1, **params}), df, COLUMNS, "y")


def error(scored):
    return scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("y")) ** 2))).first()[0]


def test_trees_are_as_deep_as_the_target_needs(spark):
    # every cut splits off the largest value only, so that a whole tree has a level per value
    df = spark.range(6_000).selectExpr("id", "double(id % 60) a", "0D b", "0D c", "pow(3D, id % 60) y")
    scored = fit(df).transform(df).groupBy("a").agg(F.max("prediction").alias("p"), F.max("y").alias("y")).orderBy("a").toPandas()
    assert np.allclose(scored["p"], scored["y"], rtol=1e-6, atol=scored["y"].max() * 1e-12)


def test_stages_do_not_grow_with_depth(spark, rows):
    spark.sparkContext.setJobGroup("forest", "forest")
    fit(rows)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    assert len({s for job in tracker.getJobIdsForGroup("forest") for s in tracker.getJobInfo(job).stageIds}) < 20


def test_saved_forest_predicts_the_same_and_keeps_all_rows(spark, rows, tmp_path):
    model = fit(rows.where("id % 2 = 0"), max_depth=4, min_samples_leaf=5)
    model.write().overwrite().save(str(tmp_path / "model"))
    odd = rows.unionByName(rows.limit(5)).withColumn("a", F.when(F.col("id") != 3, F.col("a")))  # repeats and a missing value
    first, second = (m.transform(odd).orderBy("id").toPandas()["prediction"] for m in (model, PipelineModel.load(str(tmp_path / "model"))))
    assert len(first) == 3_005 and first.notna().all() and np.allclose(first, second)
