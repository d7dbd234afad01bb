"""Home timelines maintained incrementally from a stream of posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.plans.social.timelines import (
    TIMELINE_LENGTH,
    take_latest_entries,
    read_subscriptions,
    get_recent_posts,
    build_timeline_entries,
)
from gleanery.sources.versions import MergedTable
from gleanery.sources.workspace import new_scratch_path, stage
from gleanery.streaming.runner import TriggerConfig, TableStream

TIMELINE_SCHEMA = """
    reader_id bigint, entries array<struct<created_at: timestamp_ntz, post_id: bigint>>"""


def get_timelines_table(
    spark: SparkSession, output: str, length: int = TIMELINE_LENGTH
) -> MergedTable:
    """Return the table that `home_timeline_stream` maintains under `output`."""

    def merge_timelines(df: DataFrame) -> DataFrame:
        candidates = F.array_distinct(F.flatten(F.collect_list("entries")))
        return df.groupBy("reader_id").agg(
            take_latest_entries(candidates, length).alias("entries")
        )

    return MergedTable(
        spark, f"{output}/timelines", TIMELINE_SCHEMA, "reader_id", merge_timelines
    )


def home_timeline_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    length: int = TIMELINE_LENGTH,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the latest `length` posts per reader in `timelines`, using follows as of job start.

    Each batch writes its latest posts only for the affected readers. Posts are merged as a set, so
    duplicates and replayed batches have no effect, and no deduplication state is needed.
    """
    output = output or new_scratch_path(spark, "home_timeline_stream")
    subscriptions = stage(read_subscriptions(spark, source))
    stream = TableStream(spark, source, "social_posts", output, pace)
    table = get_timelines_table(spark, output, length)

    def fan_out_posts(posts: DataFrame, _: int) -> None:
        table.append(
            build_timeline_entries(
                get_recent_posts(posts, length), subscriptions, length
            )
        )

    stream.for_each_batch(stream.rows.drop("text"), fan_out_posts)
    return table.read().selectExpr(
        "reader_id", "entries.post_id AS post_ids", "entries[0].created_at AS newest_at"
    )
