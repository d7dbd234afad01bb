"""Read large CSV files in parallel, including files with multiline fields.

A line's bytes alone don't show whether it starts inside or outside a quoted field, so each byte
range is first scanned under both assumptions. This determines whether the range preserves, toggles
or resets the quote state, and a running parity over the ranges gives each one's actual state. The
file is then split at the first record boundary in each range. Only complete records are decoded,
using their `Dialect`.
"""

import math
import posixpath
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gleanery.functions.paths import has_suffix, matches_glob
from gleanery.sources import storage
from gleanery.sources.csv_dialects import Dialect
from gleanery.sources.folders import PIECE_BYTES, to_arrow_uri, list_files
from gleanery.sources.workspace import stage

SPLIT_BYTES_CONF_KEY = "spark.gleanery.csv.splitBytes"
DEFAULT_SPLIT_BYTES = 64 * 2**20
# A longer record fails the job, since it most likely comes from an unclosed quote.
MAX_RECORD_BYTES = 512 * 2**20
# Above this limit, each task reads multiple splits.
MAX_TASKS = 100_000
# These files are decompressed on read and are not splittable.
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".lz4", ".zst")

# Non-data files left by writers: success markers, checksums and uncommitted output.
_IGNORED_PATH_PATTERN = (
    r"(^|/)(_temporary/|(_SUCCESS|\.[^/]+\.crc|\.[0-9a-f]{32}\.part)\z)"
)
_PEEK_BYTES = 2**16
_FILES_PER_TASK = 1000
_LINE_BREAK = re.compile(rb"[\r\n]")

_RANGE_METADATA_SCHEMA = pa.schema(
    {"file_path": pa.string(), "encoding": pa.string(), "names": pa.list_(pa.string())}
    | dict.fromkeys(
        ("offset", "header_end", "first_if_outside", "first_if_inside"), pa.int64()
    )
    | dict.fromkeys(("open_if_outside", "open_if_inside"), pa.bool_())
)
_RECORD_SCHEMA = pa.schema(
    {"record": pa.binary(), "cells": pa.list_(pa.string()), "reason": pa.string()}
)


class CsvSplits:
    """Input splits for the CSV files at a path, aligned to record boundaries.

    The path can be a file, a glob with `*`, or a directory, whose files are read regardless of
    name. `table` has one row per split, with its `file_path` and that file's header `names`.
    Duplicate names get a numeric suffix, as in `a`, `a.1`. Files with no records have no rows. The
    target split size is `split_bytes`, which defaults to `spark.gleanery.csv.splitBytes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        split_bytes: int | None = None,
        dialect: Dialect = Dialect(),
    ):
        folder, files_df = _resolve_files(spark, path)
        self._uri = to_arrow_uri(spark, folder)
        self._delimiter = dialect.delimiter
        split_size = split_bytes or int(
            spark.conf.get(SPLIT_BYTES_CONF_KEY, str(DEFAULT_SPLIT_BYTES))
        )
        is_compressed = has_suffix(F.col("file_path"), *COMPRESSED_EXTENSIONS)
        last_byte = (
            F.when(is_compressed, 0).otherwise(F.col("size") - 1).alias("last_byte")
        )
        offset = F.explode(F.sequence(F.lit(0), "last_byte", F.lit(split_size))).alias(
            "offset"
        )
        ranges_df = (
            files_df.where("size > 0")
            .select("file_path", "size", last_byte)
            .select("*", offset)
        )
        n_ranges, total_bytes = ranges_df.agg(
            F.count("*"), F.expr("sum(if(offset = 0, size, 0))")
        ).first()
        estimated_tasks = math.ceil(
            (total_bytes or 0) / split_size + n_ranges / _FILES_PER_TASK
        )
        self._tasks = min(
            max(estimated_tasks, spark.sparkContext.defaultParallelism),
            n_ranges or 1,
            MAX_TASKS,
        )
        metadata_df = _inspect_ranges(
            ranges_df.repartition(self._tasks), self._uri, split_size, dialect
        )
        self.table = stage(_align_splits_to_records(metadata_df))

    def records(self, *columns: Column) -> DataFrame:
        """Return one row per data record, with `file_path`, raw `record` bytes and parsed `cells`.

        For malformed records, `reason` is `unclosed_quote`, `wrong_field_count` or an
        encoding-specific value such as `not_utf8`. `columns` are evaluated against `table` once
        per split and repeated for each record.
        """
        uri, delimiter = self._uri, self._delimiter
        split_schema = self.table.select("file_path", *columns).schema

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, base_path = FileSystem.from_uri(uri)
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                (split,) = row.to_pylist()
                path = f"{base_path}/{split['file_path']}"
                dialect = Dialect(delimiter, split["encoding"])
                with _open_range(
                    file_system, path, split["start"], split["end"]
                ) as stream:
                    for records in _iter_record_batches(stream, path, dialect):
                        split_values = row.select(split_schema.names).take(
                            np.zeros(len(records), np.int32)
                        )
                        record_columns = _parse_records(
                            records, split["width"], dialect
                        )
                        yield pa.record_batch(
                            split_values.columns + record_columns,
                            split_schema.names + _RECORD_SCHEMA.names,
                        )

        n_fields = F.size("names").alias("width")
        splits_df = self.table.select(
            "file_path", "encoding", "start", "end", n_fields, *columns
        )
        schema = StructType([*split_schema, *from_arrow_schema(_RECORD_SCHEMA)])
        return splits_df.repartition(self._tasks).mapInArrow(read_splits, schema)


def _resolve_files(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Resolve `path` to a base folder and the relative `file_path` and `size` of matching files."""
    if storage.is_file(spark, path):
        folder, name = posixpath.split(path)
        file_info = [name, storage.size_in_bytes(spark, path)]
        return folder or ".", spark.sql(
            "SELECT ? AS file_path, bigint(?) AS size", file_info
        )
    folder, pattern = path, None
    path_filter = ~F.col("file_path").rlike(_IGNORED_PATH_PATTERN)
    if "*" in path:
        prefix = posixpath.dirname(path.partition("*")[0])
        folder = prefix or "."
        pattern = path.removeprefix(prefix).lstrip("/")
        path_filter &= matches_glob(F.col("file_path"), pattern)
    if not storage.exists(spark, folder):
        raise FileNotFoundError(path)
    return folder, list_files(spark, folder, pattern).where(path_filter)


def _inspect_ranges(
    ranges_df: DataFrame, uri: str, split_size: int, dialect: Dialect
) -> DataFrame:
    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        for rows in (batch.to_pylist() for batch in batches):
            for row in rows:
                path = f"{base_path}/{row['file_path']}"
                if row["last_byte"] >= split_size:
                    with file_system.open_input_file(path) as file:
                        row |= _scan_quote_states(
                            *_read_lines_in_range(file, row["offset"], split_size),
                            dialect,
                        )
                if row["offset"] == 0:
                    with file_system.open_input_stream(path) as stream:
                        row |= {"first_if_outside": 0, **_read_header(stream, dialect)}
            yield pa.RecordBatch.from_pylist(rows, _RANGE_METADATA_SCHEMA)

    return ranges_df.mapInArrow(
        inspect_batches, from_arrow_schema(_RANGE_METADATA_SCHEMA)
    )


def _align_splits_to_records(ranges_df: DataFrame) -> DataFrame:
    """Compute each split's `start` and `end` (null at EOF). Windows hold one row per byte range."""
    file_window = Window.partitionBy("file_path").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    open_count = F.count_if("open_if_outside").over(preceding_window)
    # The parity resets after a range that ends in the same quote state under both assumptions.
    count_at_reset = F.max(
        F.expr("if(open_if_outside = open_if_inside, opened, 0)")
    ).over(preceding_window)
    in_quotes = (F.col("opened") - count_at_reset) % 2 == 1
    record_start = F.when(in_quotes, F.col("first_if_inside")).otherwise(
        F.col("first_if_outside")
    )
    header = {
        name: F.first(name).over(file_window)
        for name in ("encoding", "names", "header_end")
    }
    return (
        ranges_df.withColumns({"opened": open_count, **header})
        .withColumn("first", record_start)
        .dropna(subset=["names", "first"])
        .withColumn("start", F.greatest("first", "header_end"))
        .select(
            "file_path",
            "encoding",
            "names",
            "start",
            F.lead("start").over(file_window).alias("end"),
        )
    )


def _read_lines_in_range(
    file: pa.NativeFile, offset: int, length: int
) -> tuple[int, bytes]:
    """Return the start offset and contents of the complete lines that begin in a byte range."""

    def find_line_start(position: int, limit: int) -> int:
        for chunk_offset in range(position - 1, limit, _PEEK_BYTES):
            if match := _LINE_BREAK.search(file.read_at(_PEEK_BYTES, chunk_offset)):
                return chunk_offset + match.end()
        return file.size()

    limit = min(offset + length, file.size())
    start = find_line_start(offset, limit) if offset else 0
    if start >= limit:
        return start, b""
    end = find_line_start(limit, file.size())
    if end - limit > MAX_RECORD_BYTES:
        raise ValueError(f"a CSV file has a line of more than {MAX_RECORD_BYTES} bytes")
    lines = file.read_at(end - start, start)
    return start, lines if start else lines.removeprefix(BOM_UTF8)


def _scan_quote_states(start: int, lines: bytes, dialect: Dialect) -> dict:
    """Return the first record offset and final quote state for each initial quote state."""
    if not lines:
        return {}
    quoted_lines = b'"' + lines
    continuation_length = dialect.record.match(quoted_lines).end() - 1
    return {
        "first_if_outside": start,
        "first_if_inside": (
            start + continuation_length if continuation_length < len(lines) else None
        ),
        "open_if_outside": dialect.leaves_quote_open(lines),
        "open_if_inside": dialect.leaves_quote_open(quoted_lines),
    }


def _read_header(stream: pa.NativeFile, dialect: Dialect) -> dict:
    """Parse a possibly multiline header and return its `encoding`, `names` and `header_end`."""
    buffer, record = b"", None
    while len(buffer) <= MAX_RECORD_BYTES and (
        chunk := stream.read(max(_PEEK_BYTES, len(buffer)))
    ):
        buffer += chunk
        # Replace the BOM with empty lines to preserve byte offsets.
        record = dialect.record.search(
            buffer.removeprefix(BOM_UTF8).rjust(len(buffer), b"\n")
        )
        if record and record.end() < len(buffer):
            break
    if not record:
        return {}
    encoding = "utf-8" if buffer.startswith(BOM_UTF8) else dialect.encoding
    raw_names = dialect.cells(record[0].decode(encoding, "replace"))
    names, reserved_names = {}, set(raw_names)
    for name in raw_names:
        unique_name, suffix = name, 0
        while unique_name in names or (suffix and unique_name in reserved_names):
            suffix += 1
            unique_name = f"{name}.{suffix}"
        names[unique_name] = name
    return {"encoding": encoding, "names": list(names), "header_end": record.end()}


def _open_range(
    file_system: FileSystem, path: str, start: int, end: int | None
) -> pa.NativeFile:
    if path.endswith(COMPRESSED_EXTENSIONS):
        stream = file_system.open_input_stream(path)
        stream.read(start)
        return stream
    file = file_system.open_input_file(path)
    return file.get_stream(start, (file.size() if end is None else end) - start)


def _iter_record_batches(
    stream: pa.NativeFile, path: str, dialect: Dialect = Dialect()
) -> Iterator[list[bytes]]:
    """Yield records from a stream in batches of a few megabytes."""
    partial_record = b""
    while chunk := stream.read(max(PIECE_BYTES, len(partial_record))):
        buffer = partial_record + chunk
        records = dialect.record.findall(buffer)
        partial_record = (
            records.pop() if records and buffer.endswith(records[-1]) else b""
        )
        if len(partial_record) > MAX_RECORD_BYTES:
            raise ValueError(
                f"{path} has a record of more than {MAX_RECORD_BYTES} bytes"
            )
        if records:
            yield records
    if partial_record:
        yield [partial_record]


def _parse_records(
    records: list[bytes], n_fields: int, dialect: Dialect
) -> list[pa.Array]:
    """Parse records into `_RECORD_SCHEMA` columns, vectorizing the common case without quotes."""
    raw = pa.array(records, pa.binary())
    reasons = np.full(len(records), None)
    texts, has_decode_error = dialect.decoded(raw)
    quoted_indices = np.flatnonzero(pc.match_substring(texts, '"'))
    parsed_quoted = pa.array(
        map(dialect.cells, texts.take(quoted_indices).to_pylist()),
        pa.list_(pa.string()),
    )
    take_indices = np.arange(len(records))
    take_indices[quoted_indices] = len(records) + np.arange(len(quoted_indices))
    cells = pa.concat_arrays(
        [pc.split_pattern(texts, dialect.delimiter), parsed_quoted]
    ).take(take_indices)
    reasons[pc.list_value_length(cells).to_numpy() != n_fields] = "wrong_field_count"
    reasons[has_decode_error] = dialect.undecodable
    if dialect.leaves_quote_open(records[-1]):
        reasons[-1] = "unclosed_quote"
    return [raw, cells, pa.array(reasons, pa.string())]
