"""Scratch space in the shared folder named by `spark.checkpoint.dir`.

Intermediate results go here rather than into executor memory or onto local disks, so losing an
executor never loses them.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from gleanery.sources import storage

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
_SCRATCH_FOLDER_KEY = "gleanery.scratchFolder"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return root or _get_local_root(spark.sparkContext)


@cache
def _get_local_root(context: SparkContext) -> str:
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    return tempfile.mkdtemp(prefix="gleanery-")


@cache
def _get_session_folder(context: SparkContext, root: str) -> str:
    """Get or create a per-session folder that is deleted when the session's JVM exits."""
    folder = f"{root.rstrip('/')}/gleanery-{uuid.uuid4().hex}"
    file_system, hadoop_path = storage.resolve_hadoop_path(context, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder. `prefix` is only a human-readable label."""
    context = spark.sparkContext
    folder = context.getLocalProperty(_SCRATCH_FOLDER_KEY) or _get_session_folder(
        context, get_shared_root(spark)
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a dedicated folder that is deleted on exit.

    A stream stages tables in every batch, and would otherwise fill the shared folder.
    """
    context = spark.sparkContext
    folder = new_scratch_path(spark, "scope")
    previous_folder = context.getLocalProperty(_SCRATCH_FOLDER_KEY)
    context.setLocalProperty(_SCRATCH_FOLDER_KEY, folder)
    try:
        yield
    finally:
        context.setLocalProperty(_SCRATCH_FOLDER_KEY, previous_folder)
        file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up a query's shuffle files when it ends, rather than at a later garbage collection.

    Use this for steps that stage their results, whose shuffle output is never read again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` and truncate its lineage, preserving partitioning and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_root(spark))
    return df.checkpoint()


def stage(df: DataFrame, dictionaries: bool = True) -> DataFrame:
    """Materialize `df` as a scratch Parquet table and read it back.

    Unlike a checkpoint, this allows column pruning and gives the optimizer accurate size statistics,
    which matters in loops and before joins. Disable `dictionaries` to speed up writes of
    high-cardinality values such as hashes, where Parquet would build a dictionary only to discard it.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
