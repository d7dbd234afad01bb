"""Audience estimates and shortest paths in the follow graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.hops import compute_min_hops
from gleanery.operators.lookup import Lookup
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import stage


def read_follow_edges(spark: SparkSession, source: str) -> DataFrame:
    """Read the distinct (follower, followee) edges, excluding self-follows."""
    follows = read_table(spark, source, "social_follows").select(
        "follower_id", "followee_id"
    )
    return follows.filter(F.col("follower_id") != F.col("followee_id")).distinct()


def follow_hops(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's shortest-path distance and next hop to the most followed account.

    `via_id` is the lowest followee ID that is one hop closer. `hops` and `via_id` are both null
    if no path exists.
    """
    edges = stage(read_follow_edges(spark, source).toDF("origin", "node"))
    target = edges.groupBy("node").count().orderBy(F.desc("count"), "node").limit(1)
    distances = Lookup(compute_min_hops(edges, target.select("node")), ["node"])
    by_user = distances.join(edges, ["origin"], "inner").groupBy(
        F.col("origin").alias("user_id")
    )
    next_hops = by_user.agg(F.min_by("node", F.struct("hops", "node")).alias("via_id"))
    return (
        read_table(spark, source, "social_users")
        .join(distances.table.withColumnRenamed("node", "user_id"), "user_id", "left")
        .join(next_hops, "user_id", "left")
        .select(
            "user_id",
            "hops",
            F.when(F.col("hops") > 0, F.col("via_id")).alias("via_id"),
        )
    )


def follow_audience_approx(
    spark: SparkSession, source: str, *, sketch_bits: int = 12
) -> DataFrame:
    """Estimate each user's audience size: the user plus their first- and second-degree followers.

    Enumerating second-degree followers is quadratic for popular accounts. Instead, each account
    propagates one HyperLogLog sketch of its followers to every account it follows.
    """
    edges = stage(read_follow_edges(spark, source))
    sketches = edges.groupBy(F.col("followee_id").alias("user_id")).agg(
        F.count("*").alias("n_followers"),
        F.hll_union(
            F.hll_sketch_agg("follower_id", sketch_bits),
            F.hll_sketch_agg("followee_id", sketch_bits),
        ).alias("circle"),
    )
    sketch_lookup = Lookup(sketches, ["user_id"])
    joined = sketch_lookup.join(
        edges.toDF("user_id", "followee_id"), ["followee_id"], "inner"
    )
    propagated = joined.selectExpr(
        "followee_id AS user_id", "0L AS n_followers", "circle"
    )
    audiences = (
        sketch_lookup.table.unionByName(propagated)
        .groupBy("user_id")
        .agg(
            F.sum("n_followers").alias("n_followers"),
            F.hll_sketch_estimate(F.hll_union_agg("circle")).alias("audience"),
        )
    )
    users = read_table(spark, source, "social_users").select("user_id")
    user_counts = users.join(audiences, "user_id", "left").fillna({"n_followers": 0})
    return user_counts.withColumn(
        "audience", F.greatest("audience", F.col("n_followers") + 1)
    )
