"""Track the current state and price history of each item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.ordering import slice_by_range, with_previous
from gleanery.operators.upsert import merge_loads, split_by_time
from gleanery.sources.responses import PRODUCT, RECENCY_COLUMNS, read_records
from gleanery.sources.sinks import append_missing
from gleanery.sources.versions import MergedTable
from gleanery.sources.workspace import new_scratch_path, stage

CATALOG_FIELDS = ("item_name", "shop_code", "price", "review_count")


def merge_items(rows: DataFrame) -> DataFrame:
    """Return the latest observation of each item, with its earliest `first_seen`."""
    recency_columns = ("last_seen", "response_id", "pos")
    latest = F.max_by(
        F.struct(*CATALOG_FIELDS, *recency_columns), F.struct(*recency_columns)
    )
    merged = rows.groupBy("item_code").agg(
        latest.alias("newest"), F.min("first_seen").alias("first_seen")
    )
    return merged.select("item_code", "newest.*", "first_seen")


def product_catalog_upsert(
    spark: SparkSession, source: str, output: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Upsert product responses into `catalog`, which holds one current row per item.

    Run on each week's responses with the same `output`. The input is committed in `loads`
    time-based batches. Rows track their source observation, so late-arriving data never overwrites
    newer data. Items with a null `item_code` are appended to `quarantine`.
    """
    output = output or new_scratch_path(spark, "product_catalog_upsert")
    service = PRODUCT.only("item_code", *CATALOG_FIELDS)
    items = stage(
        read_records(spark, source, service, keep_copies=True).drop("search_term")
    )
    null_key_items = items.filter(F.col("item_code").isNull()).distinct()
    rejected = null_key_items.withColumn("reason", F.lit("no_item_code"))
    append_missing(rejected, f"{output}/quarantine", ["response_id", "pos"])

    observations = (
        items.dropna(subset="item_code")
        .withColumnRenamed("fetched_at", "last_seen")
        .withColumn("first_seen", F.col("last_seen"))
    )
    table = MergedTable(
        spark, f"{output}/catalog", observations.schema, "item_code", merge_items
    )
    catalog = merge_loads(table, split_by_time(observations, "last_seen", loads))
    return catalog.select("item_code", *CATALOG_FIELDS, "first_seen", "last_seen")


def product_price_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the observations where an item's price differs from its previous observation.

    Best-sellers appear in a large share of searches, so history is range-partitioned to avoid skew.
    """
    items = read_records(spark, source, PRODUCT.only("item_code", "price"))
    priced_items = items.drop("search_term").dropna(subset=["item_code", "price"])
    partitioned = slice_by_range(priced_items, ["item_code", *RECENCY_COLUMNS])
    with_old_price = with_previous(
        partitioned, ["item_code"], RECENCY_COLUMNS, "price", "old_price"
    )
    return with_old_price.filter(F.col("price") != F.col("old_price")).select(
        "response_id",
        "pos",
        "item_code",
        F.col("fetched_at").alias("changed_at"),
        "old_price",
        F.col("price").alias("new_price"),
    )
