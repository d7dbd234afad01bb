"""Read whole files into DataFrame rows and write rows out as individually named files."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gleanery.functions.paths import matches_glob
from gleanery.operators.partitioning import get_task_count
from gleanery.sources import storage
from gleanery.sources.folders import to_arrow_uri, list_files, write_verified
from gleanery.sources.tables import SCHEMAS, read_table, resolve_table_path

BYTES_PER_TASK = 128 * 2**20
_BYTES_PER_BATCH = 16 * 2**20
_WRITE_RESULT_SCHEMA = pa.schema(
    [("n_bytes", pa.int64()), ("sha256", pa.string()), ("failure", pa.string())]
)


def read_inbox(
    spark: SparkSession, source: str, pattern: str | None = None, ending: str = ""
) -> DataFrame:
    """Read the inbox files whose path ends with `ending` and fully matches the glob `pattern`.

    `source` either contains the `inbox_files` table or is a directory of raw files. Raw files use
    a hash of their path as the ID and have no page count or stored response.
    """
    path = F.col("file_path")
    path_filter = path.endswith(ending) & (
        matches_glob(path, pattern) if pattern else F.lit(True)
    )
    if storage.exists(spark, resolve_table_path(source, "inbox_files")):
        return read_table(spark, source, "inbox_files").where(path_filter)
    files_df = with_contents(
        list_files(spark, source, pattern).where(path_filter), source
    )
    with_id_df = files_df.withColumn("file_id", F.xxhash64(path))
    return with_id_df.to(StructType.fromDDL(SCHEMAS["inbox_files"]))


def with_contents(files_df: DataFrame, directory: str) -> DataFrame:
    """Add a `content` column to a file listing, reading in partitions of roughly equal size."""
    spark = files_df.sparkSession
    uri = to_arrow_uri(spark, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)

        def read_file(path: str) -> bytes:
            with file_system.open_input_file(f"{base_path}/{path}") as stream:
                return stream.read()

        for batch in batches:
            step = max(_BYTES_PER_BATCH // max(*batch["size"].to_pylist(), 1), 1)
            for chunk in (
                batch.slice(start, step) for start in range(0, len(batch), step)
            ):
                contents = pa.array(
                    map(read_file, chunk["file_path"].to_pylist()), pa.binary()
                )
                yield chunk.append_column("content", contents)

    total_bytes = files_df.agg(F.sum("size")).first()[0] or 0
    repartitioned_df = files_df.repartition(
        max(get_task_count(spark), total_bytes // BYTES_PER_TASK), "file_path"
    )
    return repartitioned_df.mapInArrow(
        read_partition, StructType([*files_df.schema]).add("content", "binary")
    )


def write_files(
    files_df: DataFrame, root: str, key_col: str, content_col: str
) -> DataFrame:
    """Write each row's bytes to `root/<key>` on the executors and return one result per row.

    Each result has every input column except `content_col`, plus the `n_bytes` and `sha256` of the
    file as read back, or a `failure` if the key is not a valid file path under `root`. Writes are
    atomic, so retries are safe. Rows with null content write no file. Writing is lazy and happens
    when the results are evaluated, so save the results before using them.
    """
    uri = to_arrow_uri(files_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            pairs = zip(batch[key_col].to_pylist(), batch[content_col])
            results = [
                (
                    write_verified(file_system, base_path, key, [data.as_buffer()])
                    if data.is_valid
                    else {}
                )
                for key, data in pairs
            ]
            passthrough = batch.drop_columns(content_col)
            columns = (
                passthrough.columns
                + pa.RecordBatch.from_pylist(results, _WRITE_RESULT_SCHEMA).columns
            )
            yield pa.record_batch(
                columns, passthrough.schema.names + _WRITE_RESULT_SCHEMA.names
            )

    schema = StructType(
        files_df.drop(content_col).schema.fields
        + from_arrow_schema(_WRITE_RESULT_SCHEMA).fields
    )
    return files_df.withColumn(
        content_col, F.col(content_col).cast("binary")
    ).mapInArrow(write_partition, schema)
