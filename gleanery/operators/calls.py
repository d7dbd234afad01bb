"""Call a remote service for each DataFrame row, persisting responses to avoid duplicate calls.

A *transport* is either a `Caller`, which runs a regular Python client in long-lived tasks, or a
function that maps a DataFrame of requests to their responses, such as a join with recorded data.
"""

import time
import uuid
from collections import OrderedDict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.sources.folders import to_arrow_uri, drafted
from gleanery.sources.tables import read_parquet_or_empty
from gleanery.sources.workspace import stage

Client = Callable[[Mapping[str, Any]], Mapping[str, Any]]

CHUNK_SIZE = 200
_BYTES_PER_ROW_GROUP = 16 * 2**20


@dataclass(frozen=True)
class Caller:
    """A transport that runs `concurrency` tasks, each making one call at a time.

    Each task calls `connect` once. The client takes a request dict and returns the response
    columns. Client exceptions are stored in the response's `error` and do not fail the job.
    `per_second` is a per-host rate limit across all tasks, based on each request's `url`. If a
    response includes `retry_after`, the task backs off from that host for that many seconds.
    """

    connect: Callable[[], Client]
    concurrency: int = 8
    per_second: float | None = None


Transport = Caller | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AnswerLog:
    """A Parquet table of responses. The first column of `schema` is the request key.

    Other columns come from the response, falling back to the request. `error` names the error
    message column, and `answered_at` names an optional column for the UTC completion timestamp.
    """

    path: str
    schema: str
    error: str = "error"
    answered_at: str = "answered_at"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed responses."""
        return read_parquet_or_empty(spark, self.path, self.schema)


class HostRateLimiter:
    """Enforce a single task's share of a per-host rate limit.

    Each host's requests are distributed across all tasks, so tasks need no coordination and a
    high-traffic host does not become a hot key. The first call is staggered across tasks.
    """

    def __init__(self, per_second: float | None, task: int, tasks: int):
        global_interval = 1 / per_second if per_second else 0
        self._interval = global_interval * tasks
        self._opens = time.monotonic() + global_interval * task
        self._due: OrderedDict[str | None, float] = OrderedDict()

    def wait(self, url: str | None) -> None:
        """Sleep until a call to the host of `url` is allowed, then evict expired host entries."""
        host = urlsplit(url or "").hostname
        time.sleep(max(self._due.pop(host, self._opens) - time.monotonic(), 0))
        now = time.monotonic()
        while self._due and next(iter(self._due.values())) <= now:
            self._due.popitem(last=False)
        self._due[host] = now + self._interval

    def hold(self, url: str | None, seconds: float) -> None:
        """Delay the next call to the host of `url` to respect its requested backoff."""
        host = urlsplit(url or "").hostname
        resume_at = time.monotonic() + seconds
        self._due[host] = max(self._due.pop(host, resume_at), resume_at)


def ask_missing(
    requests_df: DataFrame,
    transport: Transport,
    log: AnswerLog,
    retry_errors: bool = False,
    chunk_size: int = CHUNK_SIZE,
) -> int:
    """Fetch and append responses missing from `log`, and return the number of requests sent.

    Requests are deduplicated by key, and the Spark job count is independent of the request count.
    `Caller` tasks commit their own responses in chunks of `chunk_size`. An interrupted run or a
    lost executor therefore repeats at most one chunk per task, so calls must be idempotent.
    """
    existing_df = log.read(requests_df.sparkSession)
    key = existing_df.columns[0]
    completed_df = (
        existing_df.where(F.isnull(log.error)) if retry_errors else existing_df
    )
    missing_df = requests_df.dropDuplicates([key]).join(
        completed_df.select(key), key, "left_anti"
    )
    observation = Observation()
    pending_df = stage(missing_df.observe(observation, F.count("*").alias("requests")))
    if count := observation.get["requests"]:
        if isinstance(transport, Caller):
            _call_in_tasks(pending_df, transport, log, chunk_size)
        else:
            _to_log_schema(pending_df, transport(pending_df), log).write.mode(
                "append"
            ).parquet(log.path)
    return count


def format_error(error: Exception) -> str:
    """Format an exception's type and message for storage."""
    return f"{type(error).__name__}: {error}"


def _to_log_schema(
    requests_df: DataFrame, responses_df: DataFrame, log: AnswerLog
) -> DataFrame:
    schema = StructType.fromDDL(log.schema)
    key, *value_cols = schema.names
    if (
        request_cols := set(value_cols)
        .intersection(requests_df.columns)
        .difference(responses_df.columns)
    ):
        responses_df = requests_df.select(key, *sorted(request_cols)).join(
            responses_df, key, "left"
        )
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    return (
        responses_df.withColumnRenamed("error", log.error)
        .withColumn(log.answered_at, now)
        .to(schema)
    )


def _call_in_tasks(
    requests_df: DataFrame, caller: Caller, log: AnswerLog, chunk_size: int
) -> None:
    """Send requests from Spark tasks and commit the responses in chunks.

    Each task processes its requests in a deterministic order and names files by chunk index. A
    retried task therefore skips existing chunks, and concurrent attempts can only overwrite a
    chunk with responses to the same requests.
    """
    uri = to_arrow_uri(requests_df.sparkSession, log.path)
    run_id = uuid.uuid4().hex[:12]
    schema = to_arrow_schema(StructType.fromDDL(log.schema))
    key = schema.names[0]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_system, log_dir = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        limiter = HostRateLimiter(caller.per_second, partition_id, caller.concurrency)
        client = caller.connect()

        def send_request(request: dict) -> dict:
            try:
                limiter.wait(request.get("url"))
                response = client(request)
                if retry_after := response.get("retry_after"):
                    limiter.hold(request.get("url"), retry_after)
            except Exception as error:
                response = {"error": format_error(error)}
            metadata = {
                log.error: response.get("error"),
                log.answered_at: datetime.now(UTC),
            }
            return {**request, **response, **metadata, key: request[key]}

        indexed_rows = enumerate(
            row for batch in batches for row in batch.to_struct_array()
        )
        for chunk_idx, chunk in groupby(
            indexed_rows, lambda item: item[0] // chunk_size
        ):
            target = f"{log_dir}/{run_id}-{partition_id:05d}-{chunk_idx:08d}.parquet"
            if not file_system.get_file_info(target).is_file:
                _commit(
                    file_system,
                    target,
                    schema,
                    (send_request(row.as_py()) for _, row in chunk),
                )
        yield from ()

    sorted_df = requests_df.repartition(caller.concurrency, key).sortWithinPartitions(
        key
    )
    sorted_df.mapInArrow(process_partition, "nothing int").collect()


def _commit(
    file_system: FileSystem, target: str, schema: pa.Schema, rows: Iterable[dict]
) -> None:
    """Atomically write rows to one Parquet file, flushing row groups to limit memory usage."""
    with (
        drafted(file_system, target) as temp_path,
        pq.ParquetWriter(temp_path, schema, filesystem=file_system) as writer,
    ):
        buffer, buffer_size = [], 0
        for row in rows:
            if buffer_size >= _BYTES_PER_ROW_GROUP:
                writer.write_table(pa.Table.from_pylist(buffer, schema))
                buffer, buffer_size = [], 0
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row.values() if isinstance(value, str | bytes)
            )
        writer.write_table(pa.Table.from_pylist(buffer, schema))
