"""Land byte-for-byte copies of files in shared storage, from the inbox or directly from URLs.

Each copy is read back and verified against its source before it is renamed to its final path, so a
failed write leaves any existing copy intact.
"""

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.json import to_compact_json
from gleanery.functions.paths import is_normalized_path
from gleanery.operators.calls import AnswerLog, Caller, Client, ask_missing
from gleanery.operators.lookup import Lookup
from gleanery.operators.partitioning import repartition_scan
from gleanery.operators.ranking import last_per_key
from gleanery.session import run_concurrently
from gleanery.sources.files import read_inbox, write_files
from gleanery.sources.folders import to_arrow_uri
from gleanery.sources.saved_parts import PART_BYTES, DownloadPartStore
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.transfers import (
    FileTransport,
    RetryPolicy,
    http_file_transport,
    download_file,
)
from gleanery.sources.workspace import new_scratch_path, stage

# Downloads are slow, so their results are committed more often than those of other requests.
RECEIPTS_PER_CHUNK = 16
ATTEMPT_SCHEMA = """
    request_id string, failure string, error string, resumed_at bigint, n_bytes bigint,
    sha256 string, answered_at timestamp_ntz"""


def csv_raw_landing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    prefix: str = "data/",
) -> DataFrame:
    """Copy each CSV file byte for byte to `<prefix><file_path>` under the landing root `output`.

    `manifest` records the size and hash of each copy. A file is rejected and listed in `quarantine`
    if its path has an empty, `.` or `..` segment, or if a file with a lower id has the same path.
    """
    output = output or new_scratch_path(spark, "csv_raw_landing")
    object_key = F.concat(F.lit(prefix), "file_path").alias("object_key")
    files = read_inbox(spark, source, ending=".csv").select(
        "file_id", object_key, "content"
    )
    validated = _with_rejection_reason(
        repartition_scan(files), _find_conflicting_keys(files, "file_id"), "file_id"
    )
    accepted = validated.withColumn(
        "content", F.when(F.isnull("refusal"), F.col("content"))
    )
    failure_metrics = Observation()
    write_results = write_files(accepted, output, "object_key", "content")
    write_results = write_results.observe(
        failure_metrics, F.count("failure").alias("count")
    )
    write_results = write_results.withColumn(
        "failure", F.coalesce("refusal", "failure")
    ).drop("refusal")

    def write_quarantine(df: DataFrame, reason_column: str) -> None:
        rejected = df.select(
            "file_id", "object_key", F.col(reason_column).alias("reason")
        )
        write_table(rejected.dropna(subset="reason"), f"{output}/quarantine")

    manifest, _ = run_concurrently(
        spark,
        lambda: write_table(write_results, f"{output}/manifest"),
        lambda: write_quarantine(validated, "refusal"),
    )
    # Keys rejected by the storage layer are only known after the write.
    if failure_metrics.get["count"]:
        write_quarantine(manifest, "failure")
    return manifest.drop("failure")


def download_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    transport: FileTransport | None = None,
    timeout: float = 120.0,
    concurrency: int = 8,
    per_second: float | None = 10.0,
    patience: RetryPolicy = RetryPolicy(),
    chunk_size: int = RECEIPTS_PER_CHUNK,
    parts_folder: str | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Stream each `url` in the `downloads` table to its `object_key` under `output`.

    Files may be far larger than memory, and interrupted transfers resume at the first missing byte.
    The default `transport` sends HTTP GET requests. At most `concurrency` downloads run at a time,
    and at most `per_second` start per host each second.

    Completed parts are checkpointed to shared storage, so losing an executor loses at most about
    `part_bytes` per download. Reuse the same `parts_folder` to resume in a later run as well.
    """
    output = output or new_scratch_path(spark, "download_files")
    downloads = read_table(spark, source, "downloads")
    transport = transport or http_file_transport(timeout)
    limits = {
        "concurrency": concurrency,
        "per_second": per_second,
        "chunk_size": chunk_size,
    }
    part_options = {"parts_folder": parts_folder, "part_bytes": part_bytes}
    return land_downloads(
        downloads, output, transport, patience, **limits, **part_options
    )


def land_downloads(
    downloads: DataFrame,
    root: str,
    transport: FileTransport,
    patience: RetryPolicy = RetryPolicy(),
    concurrency: int = 8,
    per_second: float | None = None,
    chunk_size: int = RECEIPTS_PER_CHUNK,
    parts_folder: str | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Download each distinct (`url`, `object_key`) pair, then write and return the `manifest`.

    `resumed_at` is the offset at which an interrupted transfer first resumed. `failure` is `http`
    for an error status, `transport` for a stalled download, or the reason the key was rejected.
    If several URLs share a key, only the one that sorts first is downloaded. Tasks append results
    to `attempts` incrementally, and a rerun skips downloads that have already succeeded.
    """
    spark = downloads.sparkSession
    pairs = downloads.select("url", "object_key").distinct()
    is_reserved = F.substring_index("object_key", "/", 1).isin("attempts", "manifest")
    validated = _with_rejection_reason(
        pairs, _find_conflicting_keys(pairs, "url"), "url", is_reserved
    )
    request_id = F.sha2(to_compact_json(F.array("url", "object_key")), 256)
    requests = stage(validated.withColumn("request_id", request_id))
    root_uri = to_arrow_uri(spark, root)
    parts_uri = to_arrow_uri(spark, parts_folder or new_scratch_path(spark, "parts"))

    def create_client() -> Client:
        target_location = FileSystem.from_uri(root_uri)
        parts_location = FileSystem.from_uri(parts_uri)

        def download(request: dict) -> dict:
            part_store = DownloadPartStore(
                *parts_location, request["request_id"], part_bytes
            )
            return download_file(
                transport,
                request["url"],
                *target_location,
                request["object_key"],
                patience,
                part_store,
            )

        return download

    attempt_log = AnswerLog(f"{root}/attempts", ATTEMPT_SCHEMA)
    valid_requests = requests.filter(F.isnull("refusal"))
    caller = Caller(create_client, concurrency, per_second)
    ask_missing(
        valid_requests, caller, attempt_log, retry_errors=True, chunk_size=chunk_size
    )
    latest_attempts = last_per_key(
        attempt_log.read(spark), ["request_id"], ["answered_at"]
    )
    results = requests.join(latest_attempts, "request_id", "left")
    failure = F.coalesce("refusal", "failure", F.when(F.isnotnull("error"), "storage"))
    columns = [
        "url",
        "object_key",
        failure.alias("failure"),
        "resumed_at",
        "n_bytes",
        "sha256",
    ]
    return write_table(results.select(columns), f"{root}/manifest")


def _find_conflicting_keys(files: DataFrame, id_column: str) -> DataFrame:
    """Return each duplicated `object_key` with its lowest `id_column` value as `first`."""
    key_counts = files.groupBy("object_key").agg(
        F.min(id_column).alias("first"), F.count("*").alias("n")
    )
    return key_counts.filter("n > 1").drop("n")


def _with_rejection_reason(
    files: DataFrame,
    conflicting_keys: DataFrame,
    id_column: str,
    is_reserved: Column | bool = False,
) -> DataFrame:
    """Add a `refusal` reason for unsafe or duplicate keys, skipping the join if none conflict."""
    is_unsafe = (
        ~F.coalesce(is_normalized_path(F.col("object_key")), F.lit(False)) | is_reserved
    )
    df = files
    reason = F.when(is_unsafe, "unsafe_key")
    if not conflicting_keys.isEmpty():
        df = Lookup(conflicting_keys, ["object_key"]).join(files, [id_column])
        reason = reason.when(F.col(id_column) > F.col("first"), "duplicate_key")
    return df.select(*files.columns, reason.alias("refusal"))
