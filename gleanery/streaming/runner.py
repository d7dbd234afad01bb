"""Helpers for reading tables as streams and running checkpointed streaming queries."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gleanery.sources import storage
from gleanery.sources.sinks import replace_partitions
from gleanery.sources.tables import (
    SCHEMAS,
    configure_session,
    read_parquet_or_empty,
    read_table,
    resolve_table_path,
)
from gleanery.sources.workspace import scratch_scope

# With the default trigger, the file backlog is processed in this many batches, or more if large.
DEFAULT_BATCHES = 3
MAX_FILES_PER_BATCH = 1000
_REPLAY_FILE_BYTES = 2**20

# Deduplication keys never expire, so state is stored on disk rather than on the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a stream.

    With an `interval` such as `"1 minute"`, the stream polls for new files until it is stopped.
    Without one, it processes the available files and returns.
    """

    files_per_batch: int | None = None
    interval: str | None = None


class TableStream:
    """An input table read as a stream, checkpointed in the job's output folder.

    A folder-backed table is monitored for new files. A single-file table can't grow, so it is
    replayed: split once into consecutive files, which are then read in micro-batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        name: str,
        output: str,
        pace: TriggerConfig,
    ):
        configure_session(spark)
        self.spark = spark
        self.output = output
        self.pace = pace
        folder = resolve_table_path(source, name)
        if storage.is_file(spark, folder):
            folder = _prepare_replay_folder(spark, source, name, f"{output}/replay")
        max_files = pace.files_per_batch or _files_per_batch(
            storage.count_files(spark, folder), pace
        )
        reader = spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", max_files
        )
        # By default Spark would skip files that are a week older than the newest one.
        self.rows = reader.option("maxFileAge", "36500d").parquet(folder)

    def append_to(self, rows: DataFrame, path: str) -> DataFrame:
        """Append every row exactly once to a Parquet table, and return that table."""
        self._run(rows.writeStream.format("parquet").option("path", path))
        return read_parquet_or_empty(self.spark, path, rows.schema)

    def for_each_batch(
        self,
        rows: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call `handler` with each batch and its id. The last batch may be replayed on restart."""

        def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                handler(batch_df, batch_id)

        self._run(rows.writeStream.outputMode(mode).foreachBatch(handle_with_cleanup))

    def _run(self, writer: DataStreamWriter) -> None:
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = writer.option("checkpointLocation", f"{self.output}/progress").trigger(
            **trigger
        )
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with _apply_default_conf(
            self.spark,
            {**_STATE_STORE_CONF, "spark.sql.shuffle.partitions": parallelism},
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, no matter how late the duplicates arrive.

    Streaming `dropDuplicates` shuffles all rows for a key to one task, so duplicates within each
    Arrow batch are dropped before the shuffle. Only the key column leaves the JVM for that step.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_first = np.zeros(len(keys), bool)
        is_first[np.unique(codes, return_index=True)[1]] = True
        return pa.array(is_first)

    # The result depends on other rows in the batch, so the optimizer must not move or repeat the UDF.
    return rows.filter(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within a batch. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def save_batch(
    rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write a batch idempotently to its own partitions, which a replayed batch overwrites."""
    replace_partitions(
        rows.withColumn("batch", F.lit(batch_id)), path, [*partition_by, "batch"]
    )


def _files_per_batch(n_files: int, pace: TriggerConfig) -> int:
    if pace.interval or not n_files:
        return MAX_FILES_PER_BATCH
    return min(math.ceil(n_files / DEFAULT_BATCHES), MAX_FILES_PER_BATCH)


def _prepare_replay_folder(
    spark: SparkSession, source: str, name: str, folder: str
) -> str:
    marker = f"{folder}/_COMPLETE"
    if not storage.exists(spark, marker):
        df = read_table(spark, source, name)
        size = storage.size_in_bytes(spark, resolve_table_path(source, name))
        files_per_batch = min(
            math.ceil(size / _REPLAY_FILE_BYTES), spark.sparkContext.defaultParallelism
        )
        rows_per_file = math.ceil(df.count() / (DEFAULT_BATCHES * files_per_batch))
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(
            folder
        )
        storage.write_json(spark, marker, {"table": name})
    return folder


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the user left unset. A query keeps the settings it starts with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
