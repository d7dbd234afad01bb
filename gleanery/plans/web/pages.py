"""Field and link extraction from any corpus of raw HTML pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.urls import absolute_url, origin_of
from gleanery.operators.html import extract_html_fields, html_records
from gleanery.operators.partitioning import repartition_pages
from gleanery.sources.tables import read_table

PAGE_FIELDS = {
    "title": "title",
    "heading": "article h1",
    "ad_text": "div.ad",
    "footer": "footer",
    "lang": "html@lang",
    "second_link": "nav a[1]@href",
}


def html_page_fields(
    spark: SparkSession, source: str, *, fields: Mapping[str, str] = PAGE_FIELDS
) -> DataFrame:
    """Return one row per page with a column per selector in `fields`, null if it has no match."""
    pages = repartition_pages(read_table(spark, source, "pages"))
    extracted = pages.select(
        "page_id", extract_html_fields(F.col("html"), fields).alias("fields")
    )
    return extracted.select("page_id", "fields.*")


def html_page_links(
    spark: SparkSession, source: str, *, container: str = "nav"
) -> DataFrame:
    """Return one row per link inside a page's `container` elements, with its absolute URL."""
    pages = repartition_pages(read_table(spark, source, "pages"))
    links = html_records(
        F.col("html"), container, "a", {}, {"link_text": "", "href": "@href"}
    )
    page_links = pages.withColumn("origin", origin_of(F.col("url"))).select(
        "page_id", "origin", F.posexplode(links).alias("link_pos", "link")
    )
    resolved_url = absolute_url(F.col("origin"), F.col("link.href"))
    return page_links.select(
        "page_id", "link_pos", "link.*", resolved_url.alias("absolute_url")
    )
