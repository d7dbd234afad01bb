"""Compute the address or purchase total displayed for each form submission."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import concat_parts, typed_integer
from gleanery.operators.lookup import Lookup
from gleanery.operators.ranking import last_per_key
from gleanery.sources.responses import POSTAL, read_responses
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path

# Display strings for the forms, and the unit price in yen of the only product.
LOOKUP_FAILED = "住所の取得に失敗"
AMOUNT_PREFIX = "金額："
UNIT_PRICE = 150


def build_address_lookup(spark: SparkSession, source: str) -> Lookup:
    """Map each postal code to the first address in its latest successful response."""
    record = F.get("records", 0)
    address = F.when(
        record.isNotNull(), concat_parts(*[record[field] for field in POSTAL.fields])
    )
    responses = read_responses(spark, source, POSTAL).select(
        F.col("search_term").alias("zipcode"),
        F.col("body_status").eqNullSafe(200).alias("succeeded"),
        "fetched_at",
        "response_id",
        address.alias("address"),
    )
    # Rank by success first instead of pre-filtering on it, which would parse every body twice.
    latest = last_per_key(
        responses, ["zipcode"], ["succeeded", "fetched_at", "response_id"]
    )
    return Lookup(
        latest.filter("succeeded").select("zipcode", "address").dropna(), ["zipcode"]
    )


def resolve_addresses(submissions: DataFrame, address_lookup: Lookup) -> DataFrame:
    """Deduplicate postal submissions and resolve each to its address or the failure message."""
    zipcodes = submissions.filter(F.col("form") == "postal").select(
        "submit_id", concat_parts("number1", "number2").alias("zipcode")
    )
    return address_lookup.join(zipcodes.distinct(), ["submit_id"]).select(
        "submit_id",
        "zipcode",
        F.col("address").isNotNull().alias("found"),
        F.coalesce("address", F.lit(LOOKUP_FAILED)).alias("address"),
    )


def price_purchases(submissions: DataFrame, unit_price: int = UNIT_PRICE) -> DataFrame:
    """Deduplicate purchase submissions and compute totals. Non-integer quantities yield nulls."""
    purchases = (
        submissions.filter(F.col("form") == "purchase")
        .select("submit_id", "quantity")
        .distinct()
    )
    return (
        purchases.withColumn("units", typed_integer(F.col("quantity")))
        .withColumn("total", F.try_multiply("units", F.lit(unit_price)))
        .withColumn(
            "label", F.concat(F.lit(AMOUNT_PREFIX), F.col("total").cast("string"))
        )
    )


def postal_lookup(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resolve submitted postal codes against the stored API responses and write `addresses`."""
    output = output or new_scratch_path(spark, "postal_lookup")
    submissions = read_table(spark, source, "form_submits")
    addresses = resolve_addresses(submissions, build_address_lookup(spark, source))
    return write_table(addresses, f"{output}/addresses")


def purchase_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    unit_price: int = UNIT_PRICE,
) -> DataFrame:
    """Compute purchase totals and write `purchases`. Invalid quantities also go to `quarantine`."""
    output = output or new_scratch_path(spark, "purchase_totals")
    submissions = read_table(spark, source, "form_submits")
    purchases = write_table(
        price_purchases(submissions, unit_price), f"{output}/purchases"
    )
    invalid_df = purchases.filter(F.col("total").isNull()).select(
        "submit_id", "quantity"
    )
    write_table(
        invalid_df.withColumn("reason", F.lit("invalid_quantity")),
        f"{output}/quarantine",
    )
    return purchases.drop("quantity")
