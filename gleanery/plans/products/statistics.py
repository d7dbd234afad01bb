"""Exact and approximate statistics for product search results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.operators.ranking import last_per_key
from gleanery.operators.statistics import QUARTILES, describe, describe_groups
from gleanery.sources.responses import PRODUCT, RECENCY_COLUMNS, read_records

# Items with more reviews than this are considered frequently reviewed.
REVIEW_THRESHOLD = 20
NUMERIC_FIELDS = {
    "price": "itemPrice",
    "availability": "availability",
    "review_average": "reviewAverage",
    "review_count": "reviewCount",
}


def product_describe(spark: SparkSession, source: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric item field."""
    return describe(
        read_records(spark, source, PRODUCT.only(*NUMERIC_FIELDS)), NUMERIC_FIELDS
    )


def shop_price_describe(
    spark: SparkSession, source: str, *, review_threshold: int = REVIEW_THRESHOLD
) -> DataFrame:
    """Compute price statistics per shop from the latest observation of each item."""
    service = PRODUCT.only("item_code", "shop_code", "price", "review_count")
    observations = read_records(spark, source, service, keep_copies=True).drop(
        "search_term"
    )
    items = last_per_key(
        observations.dropna(subset="item_code"), ["item_code"], RECENCY_COLUMNS
    )
    counts = {
        "n_items": F.lit(1),
        "n_reviewed": F.when(F.col("review_count") > review_threshold, 1).otherwise(0),
    }
    return describe_groups(
        items.dropna(subset="shop_code"), ["shop_code"], "price", counts
    ).select(
        "shop_code",
        *counts,
        "mean",
        "std",
        F.col("min_value").alias("min_price"),
        *QUARTILES,
        F.col("max_value").alias("max_price"),
    )


def product_describe_approx(
    spark: SparkSession, source: str, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate price quartiles per keyword with a mergeable sketch (rank error `1 / accuracy`)."""
    prices = read_records(spark, source, PRODUCT.only("price"))
    quartiles = F.percentile_approx("price", list(QUARTILES.values()), accuracy)
    return (
        prices.dropna(subset=["search_term", "price"])
        .groupBy("search_term")
        .agg(
            F.count("*").alias("n"),
            F.min("price").alias("min_price"),
            *[quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
            F.max("price").alias("max_price"),
        )
    )


def distinct_items_approx(
    spark: SparkSession, source: str, *, sketch_bits: int = 14
) -> DataFrame:
    """Estimate daily and cumulative distinct item counts.

    Each day is reduced to one HyperLogLog sketch, so the cumulative union reads one row per day.
    """
    items = read_records(spark, source, PRODUCT.only("item_code")).dropna(
        subset="item_code"
    )
    daily_sketches = items.groupBy(F.col("fetched_at").cast("date").alias("day")).agg(
        F.count("*").alias("n_sightings"),
        F.hll_sketch_agg(F.xxhash64("item_code"), sketch_bits).alias("sketch"),
    )
    cumulative_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily_sketches.select(
        "day",
        "n_sightings",
        F.hll_sketch_estimate("sketch").alias("items_today"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "items_so_far"
        ),
    )
