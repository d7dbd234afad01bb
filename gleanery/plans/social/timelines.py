"""Home timelines: the latest posts by each user and the accounts they follow."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.lookup import Lookup
from gleanery.operators.ranking import top_per_key
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path

TIMELINE_LENGTH = 20


def read_subscriptions(spark: SparkSession, source: str) -> DataFrame:
    """Read the distinct (`reader_id`, `author_id`) pairs for readers that have a profile.

    Each reader is subscribed to themselves and to the accounts they follow.
    """
    readers = read_table(spark, source, "social_users").selectExpr(
        "user_id AS reader_id"
    )
    follows = read_table(spark, source, "social_follows").selectExpr(
        "follower_id AS reader_id", "followee_id AS author_id"
    )
    edges = Lookup(readers, ["reader_id"]).join(
        follows.distinct(), ["author_id"], "left_semi"
    )
    non_self_edges = edges.filter(F.col("reader_id") != F.col("author_id"))
    return non_self_edges.unionByName(
        readers.withColumn("author_id", F.col("reader_id"))
    )


def get_recent_posts(posts: DataFrame, length: int) -> DataFrame:
    """Return each author's latest `length` distinct posts. Older posts cannot be on a timeline."""
    deduplicated = posts.withColumnRenamed("user_id", "author_id").distinct()
    newest_first = [F.desc("created_at"), F.desc("post_id")]
    return top_per_key(deduplicated, ["author_id"], newest_first, length).drop(
        "position"
    )


def take_latest_entries(entries: Column, length: int) -> Column:
    """Return the latest `length` entries from an array of (`created_at`, `post_id`) structs."""
    return F.slice(F.sort_array(entries, asc=False), 1, length)


def build_timeline_entries(
    posts: DataFrame, subscriptions: DataFrame, length: int
) -> DataFrame:
    """Build each reader's `entries`, newest first, from the output of `get_recent_posts`.

    Only the `length` authors who posted most recently can contribute to a timeline, so at most
    `length` squared entries are merged per reader, regardless of how many accounts they follow.
    """
    entries = take_latest_entries(
        F.collect_list(F.struct("created_at", "post_id")), length
    )
    by_author = Lookup(
        posts.groupBy("author_id").agg(entries.alias("entries")), ["author_id"]
    )
    candidates = by_author.join(subscriptions, ["reader_id"], "inner")
    latest_entry = F.col("entries")[0]
    newest_first = [latest_entry["created_at"].desc(), latest_entry["post_id"].desc()]
    top_authors = top_per_key(candidates, ["reader_id"], newest_first, length)
    merged = take_latest_entries(F.flatten(F.collect_list("entries")), length)
    return top_authors.groupBy("reader_id").agg(merged.alias("entries"))


def home_timeline(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    length: int = TIMELINE_LENGTH,
) -> DataFrame:
    """For each user, write the latest `length` posts by them or their followees to `timelines`.

    Posts are ranked using only timestamp and ID. Text is joined last, for the selected posts only.
    """
    output = output or new_scratch_path(spark, "home_timeline")
    posts = Lookup(
        get_recent_posts(read_table(spark, source, "social_posts"), length), ["post_id"]
    )
    timelines = build_timeline_entries(
        posts.table, read_subscriptions(spark, source), length
    )
    entries = timelines.select(
        "reader_id", F.posexplode("entries.post_id").alias("pos", "post_id")
    )
    timeline_posts = posts.join(entries, ["reader_id"], "inner").selectExpr(
        "reader_id", "pos + 1 AS position", "post_id", "author_id", "created_at", "text"
    )
    return write_table(timeline_posts, f"{output}/timelines")
