"""Streaming aggregations over JSON API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.plans.products.statistics import REVIEW_THRESHOLD
from gleanery.sources.responses import (
    PRODUCT,
    explode_records,
    is_complete_response,
    parse_responses,
    with_document,
)
from gleanery.sources.versions import VersionedTable
from gleanery.sources.workspace import new_scratch_path
from gleanery.streaming.runner import TriggerConfig, TableStream, deduplicate_stream


def product_stats_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    review_threshold: int = REVIEW_THRESHOLD,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain price `statistics` per search term as product responses arrive."""
    output = output or new_scratch_path(spark, "product_stats_stream")
    stream = TableStream(spark, source, "api_responses", output, pace)
    searches = stream.rows.filter(
        F.col("search_term").isNotNull() & (F.col("status") == 200)
    )
    parsed = parse_responses(searches, PRODUCT.only("price", "review_count"))
    items = explode_records(
        deduplicate_stream(parsed.drop("rejected_body"), "response_id")
    )
    statistics = items.groupBy("search_term").agg(
        F.count("*").alias("n_items"),
        F.count_if(F.col("review_count") > review_threshold).alias("n_reviewed"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("std_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return _publish(stream, statistics, f"{output}/statistics")


def fetch_health_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain `hourly_counts` of each service's requests and its failures by reason."""
    output = output or new_scratch_path(spark, "fetch_health_stream")
    stream = TableStream(spark, source, "api_responses", output, pace)
    responses = with_document(stream.rows).select(
        "response_id", "service", "fetched_at", "reason"
    )
    failure_reasons = ("no_answer", "http_error", "bad_json")
    counts = {
        "n_requests": F.count("*"),
        **{
            f"n_{reason}": F.count_if(F.col("reason") == reason)
            for reason in failure_reasons
        },
        "n_usable": F.count_if(is_complete_response()),
    }
    hourly_counts = (
        deduplicate_stream(responses, "response_id")
        .groupBy("service", F.window("fetched_at", "1 hour"))
        .agg(*[count.alias(name) for name, count in counts.items()])
        .select("service", F.col("window.start").alias("hour_start"), *counts)
    )
    return _publish(stream, hourly_counts, f"{output}/hourly_counts")


def _publish(stream: TableStream, agg_df: DataFrame, path: str) -> DataFrame:
    """Commit the complete aggregation result after every batch and return the latest snapshot."""
    table = VersionedTable(stream.spark, path, agg_df.schema)
    stream.for_each_batch(
        agg_df, lambda batch_df, _: table.write(batch_df), mode="complete"
    )
    return table.read()
