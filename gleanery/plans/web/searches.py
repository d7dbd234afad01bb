"""Batch keyword searches against services that require an API key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.urls import build_request_url
from gleanery.operators.calls import CHUNK_SIZE, Caller, Client
from gleanery.operators.ranking import last_per_key
from gleanery.plans.web.harvest import REQUEST_KEY, harvest, json_client
from gleanery.sources.credentials import (
    KEYWORD_PLACEHOLDER,
    ApiKeyService,
    Services,
    with_api_keys,
)
from gleanery.sources.responses import record_count
from gleanery.sources.tables import read_table, resolve_table_path
from gleanery.sources.workspace import new_scratch_path


def search_services(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    services: Services,
    transport: Client | None = None,
    attempts: int = 1,
    timeout: float = 30.0,
    concurrency: int = 8,
    per_second: float | None = 1.0,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Send each distinct search to its service, using an API key that is never persisted.

    `source` is a response log, or a Parquet table with only `service` and `search_term`. `services`
    defines each service's endpoint, parameters and key source. A missing key fails the job before
    any request is sent. Without a `transport`, GET requests are sent over the network, rate-limited
    to `per_second` per host. Redirects are not followed because they could leak the key.

    Responses are appended to `api_responses.parquet` under `output`, with keys redacted as `***`,
    so `output` can be another job's `source`. A restart skips stored searches, even with new keys.
    Returns the latest response to each search: its status, and its error or record count.
    """
    output = output or new_scratch_path(spark, "search_services")
    client = transport or json_client(timeout, follow=False)
    caller = with_api_keys(Caller(lambda: client, concurrency, per_second), services)
    requests = build_search_requests(
        read_table(spark, source, "api_responses"), services
    )
    log = harvest(
        requests,
        resolve_table_path(output, "api_responses"),
        caller,
        attempts,
        chunk_size,
    )
    error = F.when(~F.col("status").eqNullSafe(200), F.coalesce("body", "failure"))
    result_cols = [
        "search_term",
        "status",
        error.alias("error"),
        record_count().alias("n_records"),
    ]
    latest = last_per_key(
        log.select(*REQUEST_KEY, "attempt", *result_cols), REQUEST_KEY, ["attempt"]
    )
    return latest.select(
        "service", "search_term", "url", "status", "error", "n_records"
    )


def build_search_requests(searches: DataFrame, services: Services) -> DataFrame:
    """Build the `endpoint`, `params` and `url` of each distinct search against `services`.

    API keys are not included.
    """
    if not services or any(
        KEYWORD_PLACEHOLDER not in svc.params.values() for svc in services.values()
    ):
        raise ValueError(
            f"each service needs a parameter with the value {KEYWORD_PLACEHOLDER}"
        )
    supported = searches.select("service", "search_term").filter(
        F.col("service").isin(list(services))
    )
    templates = [
        F.when(F.col("service") == name, _request_template(svc))
        for name, svc in services.items()
    ]
    rendered = supported.dropna().distinct().withColumn("form", F.coalesce(*templates))
    requests = rendered.select("service", "search_term", "form.*")
    return requests.withColumn(
        "url", build_request_url(F.col("endpoint"), F.col("params"))
    )


def _request_template(service: ApiKeyService) -> Column:
    def build_param(name: str, value: object) -> Column:
        value_col = (
            F.col("search_term") if value == KEYWORD_PLACEHOLDER else F.lit(str(value))
        )
        return F.struct(F.lit(name).alias("name"), value_col.alias("value"))

    params = F.array(
        *[build_param(name, value) for name, value in service.params.items()]
    )
    return F.struct(F.lit(service.endpoint).alias("endpoint"), params.alias("params"))
