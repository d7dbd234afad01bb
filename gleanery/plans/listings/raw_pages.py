"""Extract rooms from pages fetched as raw bytes, handling each site's character encoding."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.charsets import decoded_page
from gleanery.operators.partitioning import repartition_pages
from gleanery.plans.listings.scraping import (
    SITE_ORIGIN,
    explode_rooms,
    in_sheet_form,
    extract_rooms,
)
from gleanery.session import run_concurrently
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path, stage


def raw_page_scrape(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    origin: str = SITE_ORIGIN,
    selectors: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract one row per room from the `raw_pages` table, detecting the charset of each page.

    Detection tries the byte-order mark, the `content_type` header and the first `meta` tag in order,
    then falls back to UTF-8. Writes the unmodified `pages` and the extracted `rooms`. Pages with an
    unknown charset or undecodable bytes are listed in `doubtful_pages` but are still scraped.
    """
    output = output or new_scratch_path(spark, "raw_page_scrape")
    return scrape_raw_pages(
        read_table(spark, source, "raw_pages"), output, origin, selectors
    )


def scrape_raw_pages(
    pages: DataFrame,
    output: str,
    origin: str = SITE_ORIGIN,
    selectors: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scrape a DataFrame of raw pages, deduplicating by `page_id`. See `raw_page_scrape`."""
    saved_pages = repartition_pages(write_table(pages, f"{output}/pages"))
    page = decoded_page(F.col("content"), F.col("content_type"))
    decoded = (
        saved_pages.withColumn("page", page)
        .drop("content")
        .select("*", "page.*")
        .drop("page")
    )
    scraped = decoded.withColumn(
        "rooms", extract_rooms(F.col("text"), selectors=selectors)
    )
    deduplicated = stage(scraped.drop("text").dropDuplicates(["page_id"]))
    rooms = in_sheet_form(explode_rooms(deduplicated, origin, "charset"), "charset")
    decode_errors = deduplicated.dropna(subset="problem").drop("rooms")
    saved_rooms, _ = run_concurrently(
        pages.sparkSession,
        lambda: write_table(rooms, f"{output}/rooms"),
        lambda: write_table(decode_errors, f"{output}/doubtful_pages"),
    )
    return saved_rooms
