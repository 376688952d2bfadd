"""A visit that holds a third of all rows is split over several tasks by the joins' own plans."""

import pytest
from pyspark.sql import functions as F


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_adaptive_execution_splits_a_hot_visit(spark, how):
    # Made-up rows: every third child belongs to visit 0; visits are unique.
    children = spark.range(300_000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("parent"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    visits = spark.range(0 if how == "inner" else 1, 300_000, 2).select(F.col("id").alias("visit"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = children.join(visits, F.col("parent") == F.col("visit"), how)
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
