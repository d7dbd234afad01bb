"""Validation of stored responses and parsing of post feeds."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gleanery.sources import storage
from gleanery.sources.responses import (
    POSTS,
    read_responses,
    record_count,
    filter_valid_responses,
    with_document,
)
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path


def response_validation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate each response and report its rejection reason or record count.

    A single write routes every distinct response, with its outcome and original body, to exactly
    one partition of `responses`: `shelf=<service>` if accepted, otherwise `shelf=quarantine`. The
    counts are written to `summary.json`.
    """
    output = output or new_scratch_path(spark, "response_validation")
    responses = read_table(spark, source, "api_responses")
    is_valid = F.col("n_records").isNotNull()
    validated = (
        with_document(responses)
        .withColumn("n_records", record_count())
        .withColumn(
            "outcome",
            F.coalesce("reason", F.when(is_valid, "ok").otherwise("no_records")),
        )
        .select(*responses.columns, "outcome", "n_records")
        .dropDuplicates(["response_id"])
        .withColumn("shelf", F.when(is_valid, F.col("service")).otherwise("quarantine"))
    )
    metrics = Observation()
    observed = validated.observe(
        metrics,
        F.count("*").alias("responses"),
        F.count_if(is_valid).alias("accepted"),
        F.count_if(~is_valid).alias("quarantined"),
    )
    saved = write_table(observed, f"{output}/responses", partition_by=["shelf"])
    storage.write_json(spark, f"{output}/summary.json", metrics.get)
    return saved.select("response_id", "service", "outcome", "n_records")


def post_feed_titles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each feed's post count, its first post and the title of the requested post.

    Invalid responses are written to `quarantine`.
    """
    output = output or new_scratch_path(spark, "post_feed_titles")
    parsed = read_responses(spark, source, POSTS.only("id", "title"))
    first_post = F.get("records", 0)
    requested = F.filter(
        "records", lambda post: post["id"].cast("string") == F.col("search_term")
    )
    return filter_valid_responses(parsed, f"{output}/quarantine").select(
        "response_id",
        F.coalesce(F.array_size("records"), F.lit(0)).alias("n_posts"),
        first_post["id"].alias("first_id"),
        first_post["title"].alias("first_title"),
        F.get(requested, 0)["title"].alias("requested_title"),
    )
