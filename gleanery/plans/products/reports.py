"""Item-level reports on product search results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import any_contains
from gleanery.operators.ordering import with_row_number
from gleanery.operators.ranking import last_per_key, top_per_key
from gleanery.operators.search import require_columns
from gleanery.operators.statistics import describe
from gleanery.plans.products.statistics import NUMERIC_FIELDS, REVIEW_THRESHOLD
from gleanery.session import run_concurrently
from gleanery.sources.responses import (
    PRODUCT,
    RECENCY_COLUMNS,
    explode_records,
    read_records,
    read_responses,
    filter_valid_responses,
)
from gleanery.sources.sinks import write_csv, write_table
from gleanery.sources.workspace import new_scratch_path, stage

# Report columns in output order, mapped to the headers that consumers expect.
REPORT_HEADERS = {
    "item_code": "商品コード",
    "item_name": "商品名",
    "price": "価格",
    "item_url": "商品URL",
    "availability": "availability",
    "catchcopy": "catchcopy",
    "item_caption": "itemCaption",
    "review_average": "レビュー平均点",
    "review_count": "レビュー数",
    "shop_code": "shopCode",
    "shop_name": "shopName",
    "shop_url": "shopUrl",
}
SEARCHED_FIELDS = ("item_name", "catchcopy", "item_caption")


def product_search_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    keyword: str = "バスローブ",
    min_price: int = 10_000,
    review_threshold: int = REVIEW_THRESHOLD,
    headers: Mapping[str, str] = REPORT_HEADERS,
) -> DataFrame:
    """Report items that match `keyword`, meet `min_price` and exceed `review_threshold` reviews.

    Returns one row per observation. Writes `report` as CSV with `headers`, the `statistics` of
    all matches before the review filter, and invalid responses to `quarantine`.
    """
    require_columns(headers, PRODUCT.fields)
    output = output or new_scratch_path(spark, "product_search_report")

    def is_match(item: Column) -> Column:
        text_columns = [item[name] for name in SEARCHED_FIELDS]
        return (item["price"] >= min_price) & any_contains(text_columns, keyword)

    # Filter each response's array first, so deduplication shuffles only the matching items.
    parsed = read_responses(spark, source, PRODUCT)
    filtered = parsed.withColumn("records", F.filter("records", is_match))
    matches = explode_records(filter_valid_responses(filtered, f"{output}/quarantine"))
    report = matches.filter(F.col("review_count") > review_threshold)
    run_concurrently(
        spark,
        lambda: write_table(describe(matches, NUMERIC_FIELDS), f"{output}/statistics"),
        lambda: write_csv(report, f"{output}/report", headers),
    )
    return report.select("response_id", "pos", *PRODUCT.fields)


def product_price_order(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sort all observations by price, nulls last, and assign row numbers starting at 1.

    Reading the `items` files in filename order preserves the sort order.
    """
    output = output or new_scratch_path(spark, "product_price_order")
    items = read_records(spark, source, PRODUCT.only("item_code", "price"))
    sort_keys = [F.asc_nulls_last("price"), "response_id", "pos"]
    prices = items.select("response_id", "pos", "item_code", "price")
    numbered = with_row_number(prices, sort_keys, "position", start=1, stay_sorted=True)
    return write_table(numbered, f"{output}/items")


def product_preview(spark: SparkSession, source: str, *, count: int = 3) -> DataFrame:
    """Return the first `count` items of each response, flagging the first `count` overall."""
    parsed = read_responses(
        spark, source, PRODUCT.only("item_code", "item_name", "price")
    )
    first_items = parsed.select("response_id", F.inline(F.slice("records", 1, count)))
    preview = stage(first_items.distinct())
    sort_key = F.struct("response_id", "pos")
    cutoff = preview.orderBy("response_id", "pos").limit(count).agg(F.max(sort_key))
    return preview.withColumn("overall_first", sort_key <= cutoff.scalar())


def cheapest_per_keyword(
    spark: SparkSession,
    source: str,
    *,
    count: int = 3,
    review_threshold: int = REVIEW_THRESHOLD,
) -> DataFrame:
    """Return the `count` cheapest items per keyword with more than `review_threshold` reviews.

    Uses the latest observation of each keyword and item pair.
    """
    service = PRODUCT.only("item_code", "item_name", "price", "review_count")
    keys = ["search_term", "item_code"]
    observations = read_records(spark, source, service, keep_copies=True).dropna(
        subset=keys
    )
    offers = last_per_key(observations, keys, RECENCY_COLUMNS).filter(
        F.col("price").isNotNull() & (F.col("review_count") > review_threshold)
    )
    cheapest = top_per_key(offers, ["search_term"], ["price", "item_code"], count)
    return cheapest.select("search_term", "position", *service.fields)
