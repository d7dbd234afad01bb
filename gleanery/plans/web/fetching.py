"""Request URL construction and HTTP fetching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.urls import build_request_url
from gleanery.operators.calls import CHUNK_SIZE, Transport
from gleanery.sources.http import (
    MAX_REDIRECTS,
    fetch_urls,
    network_transport,
    recorded_transport,
)
from gleanery.sources.responses import with_document
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path


def request_urls(spark: SparkSession, source: str) -> DataFrame:
    """Build the full, encoded URL of every logged request from its endpoint and parameters."""
    url = build_request_url(F.col("endpoint"), F.col("params"))
    requests = read_table(spark, source, "api_responses")
    return requests.select("response_id", url.alias("url")).distinct()


def requests_to_retry(spark: SparkSession, source: str) -> DataFrame:
    """Return the request URLs whose latest attempt did not produce a valid response.

    Each row has the reason and time of the last failure, and the time of the last success, if any.
    """
    url = build_request_url(F.col("endpoint"), F.col("params"))
    attempts = with_document(read_table(spark, source, "api_responses"))
    requests = attempts.groupBy("service", url.alias("url")).agg(
        F.max_by("reason", F.struct("fetched_at", "response_id")).alias("reason"),
        F.max("fetched_at").alias("failed_at"),
        F.max(F.when(F.isnull("reason"), F.col("fetched_at"))).alias("last_success_at"),
    )
    return requests.dropna(subset="reason")


def http_fetch(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    transport: Transport | None = None,
    live: bool = False,
    timeout: float = 30.0,
    concurrency: int = 8,
    per_second: float | None = 1.0,
    max_redirects: int = MAX_REDIRECTS,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Fetch every listing URL, following redirects and recording failures as rows.

    By default, responses are replayed from the page log. With `live`, GET requests are sent over
    the network, rate-limited to `per_second` per host. A custom `transport` can also be passed.
    Each task appends its response bodies to `responses` every `chunk_size` requests, and a rerun
    with the same `output` fetches only the missing URLs.
    """
    output = output or new_scratch_path(spark, "http_fetch")
    pages = read_table(spark, source, "listing_pages")
    if transport is None and not live:
        transport = recorded_transport(pages)
    transport = transport or network_transport(timeout, concurrency, per_second)
    return fetch_urls(
        pages, transport, f"{output}/responses", max_redirects, chunk_size
    )
