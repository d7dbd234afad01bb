"""Streaming jobs that ingest pages, forms and scans into append-only tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.plans.forms.answers import (
    UNIT_PRICE,
    build_address_lookup,
    price_purchases,
    resolve_addresses,
)
from gleanery.plans.inbox.scans import document_texts
from gleanery.plans.listings.scraping import (
    SITE_ORIGIN,
    explode_rooms,
    failed_fetches,
    scrape_pages,
)
from gleanery.session import run_concurrently
from gleanery.sources.tables import read_parquet_or_empty
from gleanery.sources.workspace import new_scratch_path
from gleanery.streaming.runner import (
    TriggerConfig,
    TableStream,
    deduplicate_stream,
    reused,
    save_batch,
)

HISTORY_FIELDS = ("address", "rent", "layout", "floor_area")


def listing_history_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    origin: str = SITE_ORIGIN,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each incoming page's rooms exactly once to `history`, partitioned by run date.

    Fetches that returned no page are written to `failed_fetches`.
    """
    output = output or new_scratch_path(spark, "listing_history_stream")
    stream = TableStream(spark, source, "listing_pages", output, pace)
    pages = deduplicate_stream(
        scrape_pages(stream.rows, [*HISTORY_FIELDS, "link"]), "page_id"
    )

    def extract_rooms(scraped_pages: DataFrame) -> DataFrame:
        columns = ["page_id", "room_pos", "run_date", *HISTORY_FIELDS, "detail_url"]
        return explode_rooms(scraped_pages, origin).select(*columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            rooms = extract_rooms(batch_df).hint("rebalance", "run_date")
            run_concurrently(
                spark,
                lambda: save_batch(rooms, f"{output}/history", batch_id, ["run_date"]),
                lambda: save_batch(
                    failed_fetches(batch_df), f"{output}/failed_fetches", batch_id
                ),
            )

    stream.for_each_batch(pages, process_batch)
    return read_parquet_or_empty(
        spark, f"{output}/history", extract_rooms(pages).schema
    )


def form_answers_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    unit_price: int = UNIT_PRICE,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each submission's display text (an address or an amount) to `answers`, exactly once.

    Addresses are resolved from the lookup responses available when the job starts.
    """
    output = output or new_scratch_path(spark, "form_answers_stream")
    address_lookup = build_address_lookup(spark, source)
    stream = TableStream(spark, source, "form_submits", output, pace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with reused(batch_df):
            addresses = resolve_addresses(batch_df, address_lookup).select(
                "submit_id",
                F.lit("postal").alias("form"),
                F.col("address").alias("answer"),
            )
            amounts = price_purchases(batch_df, unit_price).select(
                "submit_id",
                F.lit("purchase").alias("form"),
                F.col("label").alias("answer"),
            )
            save_batch(addresses.unionByName(amounts), f"{output}/answers", batch_id)

    stream.for_each_batch(
        deduplicate_stream(stream.rows.drop("submitted_at"), "submit_id"), process_batch
    )
    return read_parquet_or_empty(
        spark, f"{output}/answers", "submit_id bigint, form string, answer string"
    )


def ocr_inbox_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append the full OCR text of each new scan to `documents`, exactly once."""
    output = output or new_scratch_path(spark, "ocr_inbox_stream")
    stream = TableStream(spark, source, "inbox_files", output, pace)
    return stream.append_to(document_texts(stream.rows), f"{output}/documents")
