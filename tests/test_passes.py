"""Fits that pass over their rows many times start few tasks in each pass, however many partitions the table has."""

from tessera.operators import models

PARTITIONS = 40


def stages_over_all_partitions(spark, group, fit):
    """How many stages ``fit`` ran with a task per partition of a table, and how many in all."""
    df = spark.range(4_000).selectExpr("id", "double(id % 17) a", "double(id % 5) b", "double(id % 3) y").repartition(PARTITIONS).persist()
    df.count()
    spark.sparkContext.setJobGroup(group, group)
    fit(df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    tasks = [info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info]  # none where a stage was skipped
    return sum(n >= PARTITIONS for n in tasks), sum(n > 0 for n in tasks)


def test_boosted_trees(spark):
    spec = models.ModelSpec("trees", "gbm", {"n_estimators": 4, "max_depth": 2})
    wide, every = stages_over_all_partitions(spark, "trees", lambda df: models.fit_model(spec, df, ["a", "b"], "y"))
    assert wide <= 3 < every
