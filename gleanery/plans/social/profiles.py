"""Profile lookups and profile link extraction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.json import STRING, parse_document, records_at
from gleanery.operators.lookup import Lookup
from gleanery.operators.ranking import first_per_key, last_per_key
from gleanery.sources.tables import read_table

HANDLE_CHARACTER = "[A-Za-z0-9_]"
# An `@` preceded by a handle character is part of an email address, not a mention.
MENTION = f"@(?<!{HANDLE_CHARACTER}@)({HANDLE_CHARACTER}+)"
LINK_SECTIONS = ("url", "description")
LINK_FIELDS = {"url": ("url", STRING), "expanded_url": ("expanded_url", STRING)}


def handle_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each handle mentioned in a post to a profile, ignoring ASCII case.

    If profiles share a handle, the lowest user ID is used. Unmatched handles are kept with null
    profile columns.
    """
    posts = read_table(spark, source, "social_posts").filter(
        F.col("text").contains("@")
    )
    handle = F.explode(F.regexp_extract_all("text", F.lit(MENTION), 1)).alias("handle")
    mentions = (
        posts.select("post_id", handle)
        .withColumn("handle", F.lower("handle"))
        .distinct()
    )
    users = read_table(spark, source, "social_users")
    # Filter out invalid handles first, because lowercasing maps some non-ASCII letters to ASCII.
    mentionable = users.filter(F.col("screen_name").rlike(rf"\A{HANDLE_CHARACTER}+\z"))
    handles = mentionable.select(
        F.lower("screen_name").alias("handle"), "user_id", "entities"
    )
    profiles = Lookup(first_per_key(handles, ["handle"], ["user_id"]), ["handle"])
    return profiles.join(mentions, ["post_id"]).select(
        "post_id", "handle", "user_id", "entities"
    )


def first_followee(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's most recently followed account and that account's creation time.

    A null `followed_at` sorts as oldest, and ties are broken by the highest followee ID.
    """
    users = read_table(spark, source, "social_users")
    follows = read_table(spark, source, "social_follows")
    latest_follows = last_per_key(
        follows, ["follower_id"], ["followed_at", "followee_id"]
    )
    latest_edges = latest_follows.selectExpr("follower_id AS user_id", "followee_id")
    creation_times = users.selectExpr(
        "user_id AS followee_id", "created_at AS followee_created_at"
    )
    followees = Lookup(creation_times, ["followee_id"]).join(latest_edges, ["user_id"])
    return users.select("user_id").join(followees, "user_id", "left")


def user_entity_urls(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per link in each profile's `entities` JSON."""

    def extract_section(name: str) -> Column:
        links = records_at(F.col("document"), f"$.{name}.urls", LINK_FIELDS)
        return F.struct(F.lit(name).alias("section"), links.alias("links"))

    return (
        read_table(spark, source, "social_users")
        .withColumn("document", parse_document(F.col("entities")))
        .select(
            "user_id",
            "screen_name",
            F.inline(F.array(*map(extract_section, LINK_SECTIONS))),
        )
        .select("user_id", "screen_name", "section", F.inline("links"))
        .select("user_id", "section", "pos", "screen_name", *LINK_FIELDS)
    )
