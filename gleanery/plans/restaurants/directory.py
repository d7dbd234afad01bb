"""Exports and reports built from restaurant search results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.ranking import last_per_key
from gleanery.operators.search import match_keywords
from gleanery.sources import storage
from gleanery.sources.csv_files import read_by_position
from gleanery.sources.responses import (
    RECENCY_COLUMNS,
    RESTAURANT,
    explode_records,
    read_records,
    read_responses,
    filter_valid_responses,
)
from gleanery.sources.sinks import write_csv
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path

EXPORT_FIELDS = ("name", "address", "wifi")
# Wi-Fi values returned by the API: yes, no and unconfirmed.
WIFI_ANSWERS = {"n_yes": "あり", "n_no": "なし", "n_unconfirmed": "未確認"}
# Prefecture names end in one of these suffixes. Only names ending in 県 can exceed 3 characters.
PREFECTURE_SUFFIXES = ["都", "道", "府", "県"]


def read_latest_restaurants(
    spark: SparkSession, source: str, *fields: str
) -> DataFrame:
    """Read the latest record for each restaurant, dropping records with a null ID."""
    service = RESTAURANT.only("restaurant_id", *fields)
    records = read_records(spark, source, service, keep_copies=True).drop("search_term")
    latest = last_per_key(
        records.dropna(subset="restaurant_id"), ["restaurant_id"], RECENCY_COLUMNS
    )
    return latest.select(*service.fields)


def extract_prefecture(address: Column) -> Column:
    """Extract the prefecture from the start of an address, defaulting to `unknown`."""
    return (
        F.when(address.substr(3, 1).isin(PREFECTURE_SUFFIXES), address.substr(1, 3))
        .when(address.substr(4, 1) == "県", address.substr(1, 4))
        .otherwise("unknown")
    )


def restaurant_csv_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keyword: str = "沖縄",
) -> DataFrame:
    """Export the name, address and Wi-Fi status of every restaurant returned for a keyword.

    Writes `restaurants` as CSV, the row count to `summary.json` and the keyword's invalid
    responses to `quarantine`. Returns the exported rows, read back from the CSV.
    """
    output = output or new_scratch_path(spark, "restaurant_csv_export")
    parsed = read_responses(spark, source, RESTAURANT.only(*EXPORT_FIELDS))
    valid = filter_valid_responses(
        parsed.filter(F.col("search_term") == keyword), f"{output}/quarantine"
    )
    restaurants = explode_records(valid).select(*EXPORT_FIELDS)
    n_written = write_csv(restaurants, f"{output}/restaurants")
    storage.write_json(spark, f"{output}/summary.json", {"records_written": n_written})
    return read_by_position(spark, f"{output}/restaurants", restaurants.schema)


def restaurant_keyword_search(spark: SparkSession, source: str) -> DataFrame:
    """Match every logged search keyword against the name and address of every restaurant."""
    searches = read_table(spark, source, "api_responses").filter(
        F.col("service") == RESTAURANT.name
    )
    keywords = searches.select(F.col("search_term").alias("keyword"))
    text_columns = ["name", "address"]
    restaurants = read_latest_restaurants(spark, source, *text_columns)
    matches = match_keywords(restaurants, ["restaurant_id"], text_columns, keywords)
    match_flags = [
        F.contains(c, "keyword").eqNullSafe(True).alias(f"in_{c}") for c in text_columns
    ]
    return matches.select("keyword", "restaurant_id", "name", *match_flags)


def restaurant_wifi_by_prefecture(spark: SparkSession, source: str) -> DataFrame:
    """Count each prefecture's restaurants by Wi-Fi status."""
    wifi = F.coalesce("wifi", F.lit(""))
    restaurants = read_latest_restaurants(spark, source, "address", "wifi")
    counts = restaurants.groupBy(
        extract_prefecture(F.col("address")).alias("prefecture")
    ).agg(
        F.count("*").alias("n_restaurants"),
        *[
            F.count_if(wifi == value).alias(name)
            for name, value in WIFI_ANSWERS.items()
        ],
        F.count_if(~wifi.isin(*WIFI_ANSWERS.values())).alias("n_other"),
    )
    return counts.withColumn("wifi_share", F.col("n_yes") / F.col("n_restaurants"))
