"""Per-service record schemas and parsing for stored JSON API responses."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.json import (
    INTEGER,
    MAX_SAFE_BYTES,
    NUMBER,
    OPTIONAL_STRING,
    STRING,
    Fields,
    length_at,
    parse_document,
    records_at,
    value_at,
    nullify_long_strings,
)
from gleanery.operators.nesting import unnest
from gleanery.operators.partitioning import repartition_scan
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import stage

# Sorting by these columns puts the latest occurrence of a record last.
RECENCY_COLUMNS = ("fetched_at", "response_id", "pos")


@dataclass(frozen=True)
class Service:
    """A service's response schema: its records array and any response-level fields."""

    name: str
    records_path: str
    fields: Fields
    wrapper: str | None = None
    body_fields: Fields = field(default_factory=dict)

    def only(self, *names: str) -> "Service":
        """Return a copy with only the named record fields, to avoid decoding the others."""
        return replace(self, fields={name: self.fields[name] for name in names})

    def records(self, document: Column) -> Column:
        """Extract typed records from a parsed body, or null if it has no records array."""
        prefix = f"{self.wrapper}." if self.wrapper else ""
        fields = {
            name: (prefix + path, json_type)
            for name, (path, json_type) in self.fields.items()
        }
        return records_at(document, self.records_path, fields)


PRODUCT = Service(
    "product",
    "$.Items",
    wrapper="Item",
    fields={
        "item_code": ("itemCode", STRING),
        "item_name": ("itemName", STRING),
        "price": ("itemPrice", INTEGER),
        "item_url": ("itemUrl", STRING),
        "availability": ("availability", INTEGER),
        "catchcopy": ("catchcopy", STRING),
        "item_caption": ("itemCaption", STRING),
        "review_average": ("reviewAverage", NUMBER),
        "review_count": ("reviewCount", INTEGER),
        "shop_code": ("shopCode", STRING),
        "shop_name": ("shopName", STRING),
        "shop_url": ("shopUrl", STRING),
    },
)
RESTAURANT = Service(
    "restaurant",
    "$.results.shop",
    fields={
        "restaurant_id": ("id", STRING),
        "name": ("name", STRING),
        "address": ("address", STRING),
        "wifi": ("wifi", STRING),
    },
)
CRM = Service(
    "crm",
    "$.records",
    fields={
        "account_id": ("Id", STRING),
        "account_name": ("Name", OPTIONAL_STRING),
        "phone": ("Phone", OPTIONAL_STRING),
        "billing_state": ("BillingState", OPTIONAL_STRING),
    },
)
ROUTE = Service(
    "route",
    "$.routes",
    fields={
        "geometry": ("geometry", STRING),
        "distance_m": ("summary.distance", NUMBER),
        "duration_s": ("summary.duration", NUMBER),
    },
)
POSTAL = Service(
    "postal",
    "$.results",
    fields={name: (name, STRING) for name in ("address1", "address2", "address3")},
    body_fields={"body_status": ("$.status", INTEGER)},
)
POSTS = Service(
    "posts",
    "$",
    fields={
        "id": ("id", INTEGER),
        "title": ("title", STRING),
        "body": ("body", STRING),
    },
)
SERVICES: Mapping[str, Service] = {
    service.name: service
    for service in (PRODUCT, RESTAURANT, CRM, ROUTE, POSTAL, POSTS)
}


def with_document(responses: DataFrame) -> DataFrame:
    """Add the parsed body as `document`, or a `reason` and `rejected_body` for invalid responses.

    A response is valid if its status is 200 and its entire body is valid JSON. Strings too long
    for Spark are read as null without invalidating the response, but `rejected_body` is also set.
    An unparseable body is marked `too_large` if it is enclosed in brackets or braces and still
    exceeds `MAX_SAFE_BYTES` with those strings nulled. Otherwise it is marked `bad_json`.
    """
    status = F.col("status")
    body = F.col("body")
    is_unparsed = F.isnull("document")
    sanitized_body = nullify_long_strings(body)
    parsed_df = repartition_scan(responses).withColumn(
        "document", F.when(status == 200, parse_document(sanitized_body))
    )
    is_enclosed = body.rlike(r"(?s)\A\s*+(\[.*\]|\{.*\})\s*+\z")
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(
            is_unparsed
            & (F.octet_length(sanitized_body) > MAX_SAFE_BYTES)
            & is_enclosed,
            "too_large",
        )
        .when(is_unparsed, "bad_json")
    )
    rejected_body = F.when(
        is_unparsed | (F.octet_length(sanitized_body) < F.octet_length(body)), body
    )
    return parsed_df.withColumns({"reason": reason, "rejected_body": rejected_body})


def is_complete_response() -> Column:
    """Return whether the response is valid or merely `too_large`. Use after `with_document`."""
    return F.isnull("reason") | (F.col("reason") == "too_large")


def record_count() -> Column:
    """Return the length of the records array, or null if absent. Use after `with_document`."""
    lengths = [
        F.when(
            F.col("service") == name, length_at(F.col("document"), service.records_path)
        )
        for name, service in SERVICES.items()
    ]
    return F.coalesce(*lengths)


def parse_responses(responses: DataFrame, service: Service) -> DataFrame:
    """Parse one service's responses, replacing valid bodies with typed `records`.

    Duplicates are kept. Parsing runs before any shuffle so that only declared fields are shuffled.
    """
    document = F.col("document")
    return with_document(responses.filter(F.col("service") == service.name)).select(
        "response_id",
        "fetched_at",
        "search_term",
        "reason",
        "rejected_body",
        service.records(document).alias("records"),
        *[
            value_at(document, *spec).alias(name)
            for name, spec in service.body_fields.items()
        ],
    )


def read_responses(spark: SparkSession, source: str, service: Service) -> DataFrame:
    """Read the `api_responses` table and apply `parse_responses`."""
    return parse_responses(read_table(spark, source, "api_responses"), service)


def filter_valid_responses(
    parsed_df: DataFrame, quarantine: str | None = None
) -> DataFrame:
    """Return the valid responses, deduplicated by `response_id`.

    If `quarantine` is set, invalid responses are written to that table with their reason. Valid
    responses with an oversized string read as null are returned and also quarantined with their
    full body as `long_string`.
    """
    deduplicated_df = parsed_df.dropDuplicates(["response_id"])
    if quarantine:
        deduplicated_df = stage(deduplicated_df)
        rejected_df = deduplicated_df.dropna("all", subset=["reason", "rejected_body"])
        rejected_df = rejected_df.fillna({"reason": "long_string"})
        body = F.col("rejected_body").alias("body")
        write_table(
            rejected_df.select("response_id", "fetched_at", "reason", body), quarantine
        )
    return deduplicated_df.filter(F.col("reason").isNull()).drop(
        "reason", "rejected_body"
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode `records` into one row per record, with its index `pos` and response metadata."""
    records_df = unnest(parsed_df, "records", "_pos", "record")
    return records_df.select("response_id", "fetched_at", "search_term", "record.*")


def read_records(
    spark: SparkSession, source: str, service: Service, keep_copies: bool = False
) -> DataFrame:
    """Read the records from a service's valid responses.

    Set `keep_copies` to skip deduplication and avoid a shuffle when duplicates cannot affect the
    result, such as when only the latest occurrence of each record is used.
    """
    parsed_df = read_responses(spark, source, service)
    return explode_records(
        parsed_df if keep_copies else parsed_df.dropDuplicates(["response_id"])
    )
