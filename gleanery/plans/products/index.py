"""Search collected products through a persisted text index, without reparsing responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.ranking import last_per_key
from gleanery.operators.text_index import TextIndex
from gleanery.operators.upsert import split_by_time
from gleanery.plans.products.reports import SEARCHED_FIELDS
from gleanery.sources.responses import PRODUCT, RECENCY_COLUMNS, read_records
from gleanery.sources.tables import create_local_table, read_table
from gleanery.sources.workspace import new_scratch_path, stage

HIT_COLUMNS = ("keyword", "item_code", "item_name", "price")


def build_product_index(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Index the name, catch copy and caption of each item's latest observation in `output`.

    Any existing index keeps serving searches until the new one is complete. Returns the document
    frequency of each character unigram and bigram.
    """
    items = last_per_key(
        _read_item_observations(spark, source), ["item_code"], RECENCY_COLUMNS
    )
    return TextIndex(spark, output).build(items, SEARCHED_FIELDS)


def update_product_index(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Incrementally update the index in `output`, without rereading earlier responses.

    Returns new items and those with a newer observation. Late data never overwrites newer data.
    """
    observations = _read_item_observations(spark, source)
    return TextIndex(spark, output).update(
        observations, SEARCHED_FIELDS, "item_code", RECENCY_COLUMNS
    )


def search_product_index(
    spark: SparkSession, source: str, *, keywords: Sequence[str]
) -> DataFrame:
    """Find the items that contain every word of a keyword, using only the index in `source`.

    Each word must be an exact substring of a single field. Word order is ignored.
    """
    queries = create_local_table(spark, zip(keywords), "keyword string")
    return TextIndex(spark, source).search(queries).select(*HIT_COLUMNS)


def product_index_search(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rebuild the product index in `output` and search it for every logged keyword.

    Each keyword returns all matching items, regardless of which search originally fetched them.
    """
    output = output or new_scratch_path(spark, "product_index_search")
    build_product_index(spark, source, output)
    return _search_logged_keywords(TextIndex(spark, output), source)


def product_index_refresh(
    spark: SparkSession, source: str, output: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Add responses to the product index in `output` and search it for their keywords.

    Commits in `loads` time-based batches, so rerunning an interrupted job indexes only the rest.
    """
    index = TextIndex(spark, output or new_scratch_path(spark, "product_index_refresh"))
    for batch in split_by_time(
        stage(_read_item_observations(spark, source)), "fetched_at", loads
    ):
        index.update(batch, SEARCHED_FIELDS, "item_code", RECENCY_COLUMNS)
    return _search_logged_keywords(index, source)


def _read_item_observations(spark: SparkSession, source: str) -> DataFrame:
    fields = ("item_code", "price", *SEARCHED_FIELDS)
    records = read_records(spark, source, PRODUCT.only(*fields), keep_copies=True)
    return records.dropna(subset="item_code").select(*fields, *RECENCY_COLUMNS)


def _search_logged_keywords(index: TextIndex, source: str) -> DataFrame:
    responses = read_table(index.spark, source, "api_responses")
    searches = responses.filter(F.col("service") == PRODUCT.name)
    return index.search(searches.selectExpr("search_term AS keyword")).select(
        *HIT_COLUMNS
    )
