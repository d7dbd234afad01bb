"""Partitioning helpers for distributing work across the cluster."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources import storage

# Below this input size, a single task is faster than a shuffle.
MIN_REPARTITION_BYTES = 512 * 2**10
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_BATCH_BYTES = 4 * 2**20


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages that are compute-heavy relative to their input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a medium-sized scan across all cores before expensive per-row processing.

    Markup and JSON compress so well that a single input split can be expensive to process. Scans
    with at least one partition per core are returned unchanged to avoid shuffling large inputs.
    """
    spark = scan_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if scan_df.isStreaming or scan_df.rdd.getNumPartitions() >= num_cores:
        return scan_df
    input_bytes = sum(
        storage.size_in_bytes(spark, unquote(uri)) for uri in scan_df.inputFiles()
    )
    return (
        scan_df.repartition(num_cores)
        if input_bytes >= MIN_REPARTITION_BYTES
        else scan_df
    )


def repartition_pages(scan_df: DataFrame) -> DataFrame:
    """Apply `repartition_scan` to full pages and limit Arrow batches to a few megabytes.

    Decoding and parsing a batch takes many times its size in worker memory, and Spark's default
    limit allows thousands of pages per batch. Spark only reads the limit when an action runs, so it
    is left set on the session. An explicitly configured limit is not overridden.
    """
    conf = scan_df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, PAGE_BATCH_BYTES)
    return repartition_scan(scan_df)
