"""Ingestion from parameterised JSON API requests into a response log for downstream jobs."""

from urllib.request import Request

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.json import to_compact_json
from gleanery.functions.urls import build_request_url
from gleanery.operators.calls import (
    CHUNK_SIZE,
    AnswerLog,
    Caller,
    Client,
    Transport,
    ask_missing,
)
from gleanery.operators.ordering import with_row_number
from gleanery.operators.ranking import last_per_key, top_per_key
from gleanery.plans.web.fetching import requests_to_retry
from gleanery.sources.credentials import Services, with_api_keys
from gleanery.sources.http import parse_retry_after, fetch_text
from gleanery.sources.responses import is_complete_response, with_document
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import SCHEMAS, read_table, resolve_table_path
from gleanery.sources.workspace import new_scratch_path, stage

REQUEST_KEY = ["service", "url"]
LOG_SCHEMA = f"request_id string, url string, attempt int, {SCHEMAS['api_responses']}"


def api_harvest_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    attempts: int = 3,
    only_failed: bool = False,
    transport: Transport | None = None,
    live: bool = False,
    services: Services | None = None,
    timeout: float = 30.0,
    concurrency: int = 8,
    per_second: float | None = 1.0,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Send each distinct request up to `attempts` times, retrying while its response is invalid.

    `source` is a response log, or a Parquet table with only `service`, `endpoint`, `params` and
    `search_term`. With `only_failed`, only the log's `requests_to_retry` are sent. By default, the
    logged responses are replayed, oldest first. With `live`, GET requests are sent over the
    network, rate-limited to `per_second` per host. A custom `transport` can also be passed.
    Requests to any of `services` include its API key, which is never persisted, and setting
    `services` disables redirects.

    Tasks incrementally append every attempt to `api_responses.parquet` under `output`, so `output`
    can be another job's `source` and a restart skips stored attempts. Requests that still have no
    valid response are written to `unanswered`. Returns one row per attempt.
    """
    output = output or new_scratch_path(spark, "api_harvest_job")
    url = build_request_url(F.col("endpoint"), F.col("params"))
    inputs = read_table(spark, source, "api_responses").withColumn("url", url)
    if only_failed:
        inputs = inputs.join(requests_to_retry(spark, source), REQUEST_KEY, "left_semi")
    if services:
        inputs = inputs.withColumn(
            "params", _params_without_api_keys(services)
        ).withColumn("url", url)
    detail_cols = ["search_term", "endpoint", "params"]
    requests = last_per_key(
        inputs.select(*REQUEST_KEY, *detail_cols), REQUEST_KEY, detail_cols
    )

    if transport is None and live:
        client = json_client(timeout, follow=not services)
        transport = Caller(lambda: client, concurrency, per_second)
    if isinstance(transport, Caller):
        transport = with_api_keys(transport, services or {})
    transport = transport or make_replay_transport(inputs, attempts)
    log = harvest(
        requests,
        resolve_table_path(output, "api_responses"),
        transport,
        attempts,
        chunk_size,
    )
    latest = last_per_key(
        log.select(*REQUEST_KEY, "attempt", "reason", "failure"),
        REQUEST_KEY,
        ["attempt"],
    )
    write_table(latest.dropna(subset="reason"), f"{output}/unanswered")
    return log.select(
        *REQUEST_KEY,
        "attempt",
        "status",
        "body",
        is_complete_response().alias("usable"),
    )


def json_client(timeout: float, follow: bool) -> Client:
    """Create a client that sends a GET request to each `url`, with a `timeout` in seconds."""

    def get(request: dict) -> dict:
        status, headers, body = fetch_text(Request(request["url"]), timeout, follow)
        return {
            "status": status,
            "body": body,
            "retry_after": parse_retry_after(status, headers),
        }

    return get


def harvest(
    requests: DataFrame, path: str, transport: Transport, attempts: int, chunk_size: int
) -> DataFrame:
    """Run the attempts missing from the log at `path` and return the log with a `reason` column.

    `requests` must already be deduplicated.
    """
    spark = requests.sparkSession
    log = AnswerLog(path, LOG_SCHEMA, "failure", "fetched_at")
    pending = requests = stage(requests)
    logged = log.read(spark)
    for attempt in range(1, attempts + 1):
        request_id = F.sha2(to_compact_json(F.struct(*REQUEST_KEY, "attempt")), 256)
        batch = pending.withColumn("attempt", F.lit(attempt)).withColumn(
            "request_id", request_id
        )
        next_id = (logged.agg(F.max("response_id")).first()[0] or 0) + 1
        numbered = with_row_number(batch, ["request_id"], "response_id", next_id)
        ask_missing(numbered, transport, log, chunk_size=chunk_size)
        logged = log.read(spark)
        if attempt < attempts:
            responses = with_document(logged.filter(F.col("attempt") == attempt))
            pending = stage(
                requests.join(
                    responses.filter(~is_complete_response()), REQUEST_KEY, "left_semi"
                )
            )
    return with_document(logged)


def _params_without_api_keys(services: Services) -> Column:
    """Remove the API key from a request's `params`, since older logs may still contain it."""
    pairs = [(name, service.key_parameter) for name, service in services.items()]
    key_parameter_by_service = F.create_map(
        *[F.lit(text) for pair in pairs for text in pair]
    )
    key_parameter = F.try_element_at(key_parameter_by_service, F.col("service"))
    return F.filter("params", lambda param: ~param["name"].eqNullSafe(key_parameter))


def make_replay_transport(responses: DataFrame, attempts: int) -> Transport:
    """Create a transport that replays a request's k-th logged response on its k-th attempt.

    Falls back to the last response if fewer than k were logged.
    """
    deduplicated = responses.dropDuplicates(["response_id"])
    earliest = top_per_key(
        deduplicated, REQUEST_KEY, ["fetched_at", "response_id"], attempts
    )
    recorded = stage(
        earliest.select(*REQUEST_KEY, "position", "status", "body", "failure")
    )

    def replay(requests: DataFrame) -> DataFrame:
        candidates = requests.join(recorded, REQUEST_KEY).filter("position <= attempt")
        no_status = F.isnull("status")
        return last_per_key(candidates, ["request_id"], ["position"]).select(
            "request_id",
            "status",
            F.when(~no_status, F.col("body")).alias("body"),
            F.when(
                no_status, F.coalesce("failure", F.lit("no answer was recorded"))
            ).alias("error"),
        )

    return replay
