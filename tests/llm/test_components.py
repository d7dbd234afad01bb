"""Tests for union-find on skewed data, where one component contains most of the nodes."""

from pyspark.sql import functions as F

from gleanery.llm.components import with_root
from gleanery.sources.workspace import stage


def test_skewed_root_join_is_split_across_tasks(spark, as_if_large, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    nodes_df = spark.range(1, 80_001, numPartitions=8)
    forest_df = stage(
        nodes_df.selectExpr("id AS node", "if(id % 10 = 0, -id, 0) AS root")
    )
    joined_df = with_root(forest_df, forest_df, "root", "above")
    tasks_df = stage(joined_df.withColumn("task", F.spark_partition_id())).filter(
        "above = root"
    )
    rows_per_task = [count for _, count in tasks_df.groupBy("task").count().collect()]
    assert sum(rows_per_task) == 80_000 and max(rows_per_task) < 20_000
