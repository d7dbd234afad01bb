"""Send JSON payloads in bulk to a remote model or solver and cache the responses."""

import os
import time
from dataclasses import dataclass
from urllib.request import Request

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.calls import (
    CHUNK_SIZE,
    AnswerLog,
    Caller,
    Client,
    Transport,
    ask_missing,
)
from gleanery.operators.lookup import Lookup
from gleanery.operators.ranking import first_per_key
from gleanery.sources.http import RETRYABLE_STATUSES, parse_retry_after, fetch_text

SERVICE_RESPONSE_SCHEMA = "request_id string, response string, error string"


@dataclass(frozen=True)
class Endpoint:
    """An HTTP endpoint to POST payloads to, optionally limited to `per_second` requests per second.

    `token_variable` names an executor environment variable that holds a bearer token. This keeps
    the token itself out of query plans and logs.
    """

    url: str
    token_variable: str | None = None
    timeout: float = 120.0
    concurrency: int = 8
    attempts: int = 4
    first_pause: float = 1.0
    per_second: float | None = None

    def connect(self) -> Client:
        """Create a per-task client that retries transient HTTP errors with exponential backoff."""
        headers = {"Content-Type": "application/json"}
        if self.token_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.token_variable]}"

        def post(request: dict) -> dict:
            http_request = Request(
                self.url, request["payload"].encode(), headers, method="POST"
            )
            status, response_headers, body = fetch_text(http_request, self.timeout)
            for retry in range(self.attempts - 1):
                if status in RETRYABLE_STATUSES:
                    time.sleep(
                        max(
                            self.first_pause * 2**retry,
                            parse_retry_after(status, response_headers),
                        )
                    )
                    status, response_headers, body = fetch_text(
                        http_request, self.timeout
                    )
            return (
                {"response": body}
                if status == 200
                else {"error": f"HTTP {status}: {body}"}
            )

        return post


Service = Endpoint | Transport


def replay(recorded_df: DataFrame) -> Transport:
    """Build a transport that replays recorded `payload` and `response` pairs.

    Unrecorded payloads get an error. Replaying first seeds a job's response log, so a later run
    against the live service sends only the remaining requests.
    """
    grouped = recorded_df.dropna(subset="response").groupBy(_request_id())
    responses_df = grouped.agg(F.max("response").alias("response"))

    def transport(requests_df: DataFrame) -> DataFrame:
        joined_df = requests_df.select("request_id").join(
            responses_df, "request_id", "left"
        )
        return joined_df.withColumn(
            "error", F.when(F.isnull("response"), "not recorded")
        )

    return transport


def with_responses(
    requests_df: DataFrame,
    service: Service,
    log_path: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Replace each row's `payload` with the service's `response` or an `error`.

    Identical payloads are sent once. Each task appends its responses to the table at `log_path`
    every `chunk_size` calls, so a rerun sends only failed or missing requests.
    """
    if isinstance(service, Endpoint):
        service = Caller(service.connect, service.concurrency, service.per_second)
    with_id_df = requests_df.withColumn("request_id", _request_id())
    payloads_df = with_id_df.select("request_id", "payload")
    log = AnswerLog(log_path, SERVICE_RESPONSE_SCHEMA)
    ask_missing(payloads_df, service, log, retry_errors=True, chunk_size=chunk_size)
    attempts_df = log.read(requests_df.sparkSession)
    response_lookup = Lookup(
        first_per_key(attempts_df, ["request_id"], ["error"]), ["request_id"]
    )
    passthrough_df = with_id_df.drop("payload")
    passthrough_cols = passthrough_df.drop("request_id").columns
    return response_lookup.join(passthrough_df, passthrough_cols).select(
        *passthrough_cols, "response", "error"
    )


def encode_base64(content: Column) -> Column:
    """Encode bytes as base64 without line breaks, for use in a payload."""
    return F.replace(F.base64(content), F.lit("\r\n"), F.lit(""))


def _request_id() -> Column:
    return F.sha2("payload", 256).alias("request_id")
