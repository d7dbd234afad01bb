"""Extract room listings from fetched rental search pages."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import format_date, image_formula
from gleanery.operators.html import html_records
from gleanery.operators.nesting import unnest
from gleanery.operators.partitioning import repartition_pages
from gleanery.operators.search import require_columns
from gleanery.session import run_concurrently
from gleanery.sources.sinks import write_csv, write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path, stage

SITE_ORIGIN = "https://rooms.example"

# Selectors for the site's building and room blocks, followed by the fields inside each block.
BLOCK_SELECTORS = {"building": "div.cassetteitem", "room": "tr.js-cassette_link"}
BUILDING_SELECTORS = {
    "building_image": "img.js-linkImage@rel",
    "address": "li.cassetteitem_detail-col1",
    "station_walk": "div.cassetteitem_detail-text",
    "building_age": "li.cassetteitem_detail-col3 div[0]",
    "floors": "li.cassetteitem_detail-col3 div[1]",
}
ROOM_SELECTORS = {
    "floor_plan_image": "img@rel",
    "rent": "span.cassetteitem_other-emphasis",
    "admin_fee": "span.cassetteitem_price--administration",
    "deposit": "span.cassetteitem_price--deposit",
    "key_money": "span.cassetteitem_price--gratuity",
    "layout": "span.cassetteitem_madori",
    "floor_area": "span.cassetteitem_menseki",
    "link": "a.js-cassette_link_href@href",
}
FIELDS = (*BUILDING_SELECTORS, *ROOM_SELECTORS)

# Listing sheet columns in output order, mapped to their headers.
SHEET_HEADERS = {
    "updated_on": "更新日",
    "building_image": "家の写真",
    "address": "住所",
    "station_walk": "駅徒歩",
    "building_age": "築年数",
    "floors": "階層",
    "floor_plan_image": "間取り図",
    "rent": "賃料",
    "admin_fee": "管理費",
    "deposit": "敷金",
    "key_money": "礼金",
    "layout": "間取り",
    "floor_area": "占有面積",
    "detail_url": "詳細リンク",
    "favorite": "お気に入り",
}


def extract_rooms(
    html: Column,
    fields: Collection[str] = FIELDS,
    selectors: Mapping[str, str] | None = None,
) -> Column:
    """Parse a page into an array of rooms with only `fields`. `selectors` overrides defaults."""
    site_selectors = {**BLOCK_SELECTORS, **BUILDING_SELECTORS, **ROOM_SELECTORS}
    require_columns(selectors or {}, site_selectors)
    site_selectors.update(selectors or {})
    return html_records(
        html,
        site_selectors["building"],
        site_selectors["room"],
        {name: site_selectors[name] for name in BUILDING_SELECTORS if name in fields},
        {name: site_selectors[name] for name in ROOM_SELECTORS if name in fields},
    )


def scrape_pages(
    pages: DataFrame,
    fields: Collection[str] = FIELDS,
    selectors: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace each page's HTML with a parsed `rooms` array. Failed fetches yield no rooms.

    Duplicate pages are kept: deduplicating after parsing shuffles a few fields, not the full HTML.
    """
    rooms = extract_rooms(
        F.when(F.col("status") == 200, F.col("html")), fields, selectors
    )
    return repartition_pages(pages).withColumn("rooms", rooms).drop("html")


def explode_rooms(
    scraped_pages: DataFrame, origin: str = SITE_ORIGIN, *columns: str
) -> DataFrame:
    """Return one row per room with its index `room_pos`, `detail_url` and the page's `columns`."""
    page_columns = ["page_id", "run_date", "fetched_at", *columns]
    rooms = unnest(scraped_pages, "rooms", "room_pos", "room")
    detail_url = F.concat(F.lit(origin), "room.link").alias("detail_url")
    return rooms.select(*page_columns, "room_pos", "room.*", detail_url).drop("link")


def in_sheet_form(rooms: DataFrame, *columns: str) -> DataFrame:
    """Format rooms as sheet rows with an update date, image formulas and `favorite` as false."""
    sheet_columns = {
        "updated_on": format_date(F.col("run_date")),
        "building_image": image_formula(F.col("building_image")),
        "floor_plan_image": image_formula(F.col("floor_plan_image")),
        "favorite": F.lit(False),
    }
    key_columns = ["run_date", "page_id", "room_pos"]
    return rooms.withColumns(sheet_columns).select(
        *key_columns, *columns, *SHEET_HEADERS
    )


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Return the distinct fetches whose HTTP status is null or not 200."""
    failed = pages.filter(~F.col("status").eqNullSafe(200))
    return failed.select(
        "page_id", "run_date", "fetched_at", "url", "status"
    ).distinct()


def listing_scrape(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    origin: str = SITE_ORIGIN,
    selectors: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract one row per room from fetched search pages, with the sheet's fifteen columns.

    Writes `rooms` as CSV and failures to `failed_fetches`. Fields missing from a page are null.
    """
    output = output or new_scratch_path(spark, "listing_scrape")
    pages = read_table(spark, source, "listing_pages")
    scraped_pages = scrape_pages(pages, selectors=selectors).dropDuplicates(["page_id"])
    rooms, _ = run_concurrently(
        spark,
        lambda: stage(
            in_sheet_form(explode_rooms(scraped_pages, origin)).drop("run_date")
        ),
        lambda: write_table(failed_fetches(pages), f"{output}/failed_fetches"),
    )
    write_csv(rooms, f"{output}/rooms", SHEET_HEADERS)
    return rooms
