"""Fetch a DataFrame of URLs, following redirects and persisting each response before use."""

import time
from email.message import Message
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPResponse
from urllib.error import HTTPError
from urllib.parse import urljoin, urlsplit
from urllib.request import HTTPRedirectHandler, Request, build_opener

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.charsets import decode_page
from gleanery.operators.calls import (
    CHUNK_SIZE,
    AnswerLog,
    Caller,
    Transport,
    ask_missing,
)
from gleanery.operators.lookup import Lookup
from gleanery.operators.ranking import last_per_key
from gleanery.sources.workspace import stage

# `content` holds the raw bytes, or null if they are identical to the UTF-8 encoded `body`.
RESPONSE_SCHEMA = """
    url string, status int, redirect_url string, body string, error string, content_type string,
    content binary"""
REDIRECT_STATUSES = [301, 302, 303, 307, 308]
# Status codes for transient failures, where the same request may succeed on retry.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
MAX_REDIRECTS = 30
# Cap `Retry-After` delays so that a single response cannot stall a job.
MAX_RETRY_DELAY_SECONDS = 300


class _NoRedirectHandler(HTTPRedirectHandler):
    def redirect_request(self, *_) -> None:
        return None


def open_response(
    request: Request, timeout: float, follow: bool
) -> HTTPResponse | HTTPError:
    """Open an HTTP response. Error statuses and unfollowed redirects are returned, not raised."""
    if urlsplit(request.full_url).scheme not in ("http", "https"):
        raise ValueError("only http and https URLs are fetched")
    opener = build_opener() if follow else build_opener(_NoRedirectHandler)
    try:
        return opener.open(request, timeout=timeout)
    except HTTPError as error_response:
        return error_response


def send(
    request: Request, timeout: float, follow: bool = False
) -> tuple[int, Message, bytes]:
    """Send a request and return the status, headers and raw body. Interrupted transfers raise."""
    with open_response(request, timeout, follow) as response:
        return response.status, response.headers, response.read()


def fetch_text(
    request: Request, timeout: float, follow: bool = False
) -> tuple[int, Message, str]:
    """Like `send`, but decode the body using the charset declared in the body or headers."""
    status, headers, content = send(request, timeout, follow)
    return status, headers, decode_page(content, headers["Content-Type"]).text


def parse_retry_after(status: int, headers: Message) -> float:
    """Parse `Retry-After`, given as seconds or an HTTP date, into a capped delay in seconds.

    Return 0 if the status is not retryable or the header is missing or invalid.
    """
    if status not in RETRYABLE_STATUSES:
        return 0
    value = str(headers.get("Retry-After", "")).strip()
    try:
        seconds = (
            int(value)
            if value.isdigit()
            else mktime_tz(parsedate_tz(value)) - time.time()
        )
    except (OverflowError, TypeError, ValueError):
        return 0
    return min(max(seconds, 0), MAX_RETRY_DELAY_SECONDS)


def network_transport(
    timeout: float = 30.0, concurrency: int = 8, per_second: float | None = None
) -> Caller:
    """Build a `Caller` for GET requests with the given limits and a `timeout` in seconds."""

    def get(request: dict) -> dict:
        status, headers, content = send(Request(request["url"]), timeout)
        body = decode_page(content, headers["Content-Type"]).text
        return {
            "status": status,
            "redirect_url": headers["Location"]
            and urljoin(request["url"], headers["Location"]),
            "body": body,
            "content_type": headers["Content-Type"],
            "content": None if content == body.encode() else content,
            "retry_after": parse_retry_after(status, headers),
        }

    return Caller(lambda: get, concurrency, per_second)


def recorded_transport(pages: DataFrame) -> Transport:
    """Build a transport that replays each URL's latest recorded fetch, or 404 if there is none."""
    fetches_df = pages.select(
        "url", "fetched_at", "page_id", "status", "redirect_url", "html"
    )
    latest_df = stage(last_per_key(fetches_df, ["url"], ["fetched_at", "page_id"]))

    def transport(requests_df: DataFrame) -> DataFrame:
        status = F.when(F.col("page_id").isNull(), 404).otherwise(F.col("status"))
        return requests_df.join(latest_df, "url", "left").select(
            "url",
            status.alias("status"),
            "redirect_url",
            F.when(status.isNotNull(), F.col("html")).alias("body"),
            F.when(status.isNull(), "no answer was recorded").alias("error"),
        )

    return transport


def fetch_urls(
    urls: DataFrame,
    transport: Transport,
    log_path: str,
    max_redirects: int = MAX_REDIRECTS,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Fetch each distinct `url` and return its final URL, redirect count and outcome.

    Responses, including bodies, are appended to the log at `log_path`. URLs already in the log are
    not refetched, whether they came from an earlier run or another redirect. `failure` is
    `transport` if the last request got no response, or `redirects` if `max_redirects` was exceeded.
    """
    log = AnswerLog(log_path, RESPONSE_SCHEMA)
    requested_df = stage(urls.select("url").dropna().distinct())
    frontier_df = visited_df = requested_df
    for hops in range(max_redirects + 1):
        ask_missing(frontier_df, transport, log, chunk_size=chunk_size)
        responses_df = log.read(urls.sparkSession)
        redirects_df = responses_df.filter(_is_redirect())
        targets_df = redirects_df.join(frontier_df, "url", "left_semi").selectExpr(
            "redirect_url AS url"
        )
        frontier_df = stage(targets_df.distinct().join(visited_df, "url", "left_anti"))
        if hops == max_redirects or frontier_df.isEmpty():
            break
        visited_df = visited_df.unionByName(frontier_df)

    final_urls_df = requested_df.join(
        _resolve_redirect_paths(redirects_df, max_redirects), "url", "left"
    ).select(
        "url",
        F.coalesce(F.try_element_at("path", F.lit(-1)), "url").alias("final_url"),
        F.coalesce(F.array_size("path"), F.lit(0)).alias("redirects"),
    )
    failure = F.when(F.col("status").isNull(), "transport").when(
        _is_redirect(), "redirects"
    )
    outcomes_df = responses_df.select(
        F.col("url").alias("final_url"),
        F.when(failure.isNull(), F.col("status")).alias("status"),
        F.when(failure.isNull(), F.length("body")).alias("body_chars"),
        failure.alias("failure"),
    )
    fetched_df = Lookup(outcomes_df, ["final_url"]).join(final_urls_df, ["url"])
    return fetched_df.select(
        "url", "final_url", "redirects", "status", "body_chars", "failure"
    )


def _is_redirect() -> Column:
    return F.col("status").isin(REDIRECT_STATUSES) & F.col("redirect_url").isNotNull()


def _resolve_redirect_paths(redirects_df: DataFrame, max_redirects: int) -> DataFrame:
    """Resolve each URL's redirect chain. Each self-join doubles the number of hops covered."""
    paths_df = redirects_df.select("url", F.array("redirect_url").alias("path"))
    for _ in range(max(max_redirects - 1, 0).bit_length()):
        suffix_lookup = Lookup(paths_df.toDF("end", "onward"), ["end"])
        prefixes_df = suffix_lookup.table.toDF("url", "path").withColumn(
            "end", F.element_at("path", -1)
        )
        extended_path = F.concat("path", F.coalesce("onward", F.array()))
        paths_df = suffix_lookup.join(prefixes_df, ["url"]).select(
            "url", extended_path.alias("path")
        )
    return paths_df.withColumn("path", F.slice("path", 1, max_redirects))
