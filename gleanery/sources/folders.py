"""List directories and write files from Spark tasks using Arrow file systems."""

import errno
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gleanery.functions.paths import matches_glob
from gleanery.operators.partitioning import get_task_count
from gleanery.sources import storage
from gleanery.sources.workspace import stage

PIECE_BYTES = 4 * 2**20
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_file": pa.bool_(),
        "size": pa.int64(),
        "mtime_ns": pa.int64(),
    }
)
# Error codes for paths that the file system rejects permanently, so retrying the task won't help.
_PATH_ERRNOS = {
    errno.EEXIST,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.ENOTEMPTY,
}


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve a Spark path to a URI that tasks can pass to `FileSystem.from_uri`."""
    return re.sub(
        "^s3[an]:",
        "s3:",
        storage.resolve_hadoop_path(spark, path)[1].toUri().toASCIIString(),
    )


def list_files(
    spark: SparkSession, directory: str, pattern: str | None = None
) -> DataFrame:
    """Recursively list files, returning their relative `file_path`, `modified_at` and `size`.

    Executors list one directory level at a time and prune directories that cannot contain a match
    for `pattern`. Unlike Spark's readers, this includes empty files and names like `_x` and `.x`.
    """
    uri = to_arrow_uri(spark, directory)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        for parent in (name for batch in batches for name in batch[0].to_pylist()):
            entries = [
                (
                    posixpath.join(parent, entry.base_name),
                    entry.is_file,
                    entry.size,
                    entry.mtime_ns,
                )
                for entry in file_system.get_file_info(
                    FileSelector(f"{base_path}/{parent}")
                )
                if entry.type in (FileType.File, FileType.Directory)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_ENTRY_SCHEMA))
            )

    def list_recursively(dirs_df: DataFrame, depth: int) -> DataFrame:
        should_descend = ~F.col("is_file")
        if pattern:
            should_descend &= matches_glob(
                F.col("file_path"), "/".join(pattern.split("/")[:-1][:depth])
            )
        observation = Observation()
        entries_df = dirs_df.mapInArrow(list_entries, from_arrow_schema(_ENTRY_SCHEMA))
        entries_df = stage(
            entries_df.observe(observation, F.count_if(should_descend).alias("folders"))
        )
        if not (
            num_partitions := min(observation.get["folders"], get_task_count(spark))
        ):
            return entries_df
        subdirs_df = (
            entries_df.where(should_descend)
            .select("file_path")
            .repartition(num_partitions)
        )
        return entries_df.unionByName(list_recursively(subdirs_df, depth + 1))

    files_df = list_recursively(spark.sql("SELECT '' AS file_path"), 1).where("is_file")
    modified_at = F.expr("timestamp_micros(mtime_ns div 1000)").cast("timestamp_ntz")
    return files_df.select("file_path", modified_at.alias("modified_at"), "size")


@contextmanager
def drafted(file_system: FileSystem, target: str) -> Iterator[str]:
    """Yield a hidden temporary path that is renamed to `target` only if the block succeeds."""
    temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.part"
    file_system.create_dir(posixpath.dirname(target))
    try:
        yield temp_path
        file_system.move(temp_path, target)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def write_verified(
    file_system: FileSystem, root: str, key: str, chunks: Iterable[bytes]
) -> dict:
    """Stream `chunks` to `root/key` and return the `n_bytes` and `sha256` of the file as read back.

    The file is committed only if its checksum matches that of the input. If `key` is not a valid
    file path under `root`, return a `failure` instead.
    """
    segments = key.split("/")
    if (
        ".." in segments
        or segments[0] == ""
        or segments[-1] in ("", ".")
        or "\0" in key
    ):
        return {"failure": "unsafe_key"}
    source_hash = hashlib.sha256()
    written_hash = hashlib.sha256()
    n_bytes = 0
    try:
        with drafted(file_system, posixpath.normpath(f"{root}/{key}")) as temp_path:
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                for chunk in chunks:
                    source_hash.update(chunk)
                    stream.write(chunk)
            with file_system.open_input_file(temp_path) as written_file:
                while chunk := written_file.read(
                    min(PIECE_BYTES, written_file.size() - n_bytes)
                ):
                    written_hash.update(chunk)
                    n_bytes += len(chunk)
            if written_hash.digest() != source_hash.digest():
                raise OSError(errno.EIO, f"the copy of {key} differs from its source")
    except OSError as error:
        if error.errno not in _PATH_ERRNOS:
            raise
        return {"failure": "unusable_name"}
    return {"n_bytes": n_bytes, "sha256": written_hash.hexdigest()}
