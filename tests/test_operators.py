"""Test operators against reference implementations on skewed data."""

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gleanery.operators.lookup import BROADCAST_SETTING, Lookup
from gleanery.operators.ordering import (
    SLICE_COLUMN,
    slice_by_range,
    with_row_number,
    with_previous,
    with_running_totals,
)
from gleanery.operators.search import filter_rows, match_keywords
from gleanery.operators.statistics import describe, describe_groups
from gleanery.sources.tables import create_local_table
from tests.comparing import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    keys = ["hot"] * 20 + [None] * 8 + list("abcdefghijkl")
    values = [None, *range(-5, 200)]
    rows = [(i, rng.choice(keys), rng.choice(values)) for i in range(600)]
    rng.shuffle(rows)
    return create_local_table(spark, rows, "id bigint, key string, value bigint")


def test_row_numbers_are_consecutive_across_partitions(skewed, as_if_large):
    order_by = [F.desc_nulls_last("value"), "id"]
    numbered = with_row_number(skewed, order_by, "position", start=1, stay_sorted=True)
    assert numbered.rdd.getNumPartitions() > 1
    expected = skewed.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )
    assert numbered.collect() == expected.collect()


def test_hot_key_is_split_across_slices(skewed, as_if_large):
    sliced = slice_by_range(skewed, ["key", "id"])
    assert sliced.where("key = 'hot'").select(SLICE_COLUMN).distinct().count() >= 3


def test_running_totals_match_window_sum(skewed, as_if_large):
    sliced = slice_by_range(skewed, ["key", "id"])
    value = F.col("value")
    totals = with_running_totals(
        sliced, ["key"], ["id"], {"so_far": value}, {"all": value}
    )
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*", F.sum(value).over(window.orderBy("id")), F.sum(value).over(window)
    )
    assert_same_rows(totals.drop(SLICE_COLUMN), expected)


def test_previous_values_match_window_lag(skewed, as_if_large):
    actual = with_previous(
        slice_by_range(skewed, ["key", "id"]), ["key"], ["id"], "value", "old"
    )
    expected = skewed.select(
        "*", F.lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(actual.drop(SLICE_COLUMN), expected)


def test_group_statistics_match_pandas(skewed, as_if_large):
    keyed_df = skewed.dropna(subset="key")
    pandas_df = pd.DataFrame(keyed_df.collect(), columns=keyed_df.columns)
    stats = pandas_df.groupby("key")["value"].describe()
    expected = stats.astype({"count": int, "min": int, "max": int})
    assert_same_rows(describe_groups(keyed_df, ["key"], "value"), expected.itertuples())


def test_describe_interpolates_and_skips_missing_values(spark):
    rows = [(1.0, None, 5), (2.0, None, None), (3.0, None, None), (4.0, None, None)]
    df = create_local_table(
        spark, [*rows, (float("nan"), None, None)], "a double, b int, c int"
    )
    expected = [
        ("four", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
        ("none", 0, *[None] * 7),
        ("one", 1, 5.0, None, *[5.0] * 5),
    ]
    assert_same_rows(describe(df, {"a": "four", "b": "none", "c": "one"}), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_salts_hot_keys_and_matches_unsalted_join(
    spark, skewed, as_if_large, how
):
    lookup_df = create_local_table(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, n int"
    )
    joined = Lookup(lookup_df, ["key"]).join(skewed, ["id"], how)
    assert "_salt" in get_physical_plan(joined)
    assert_same_rows(joined, skewed.join(lookup_df, "key", how))


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed):
    lookup = Lookup(
        create_local_table(spark, [("hot", 1)], "key string, n int"), ["key"]
    )
    plan = get_physical_plan(lookup.join(skewed, ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_compressible_lookup_is_not_broadcast(spark, skewed, settings):
    settings({BROADCAST_SETTING: "1000000"})
    df = spark.range(500).selectExpr(
        "id", "array(struct(repeat('x', 4000) AS text)) AS nested"
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        Lookup(df, ["id"]).join(skewed, ["key"])
    )


def test_filter_bounds_are_inclusive_and_exclude_nulls(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "a"), (None, "a")]
    df = create_local_table(spark, rows, "n int, k string")
    assert filter_rows(df, {"n": (None, 2)}, {"k": ["a"]}).collect() == [
        (1, "a"),
        (2, "a"),
    ]


def test_keyword_search_matches_brute_force(spark):
    rng = random.Random(5)

    def make_word(length):
        return "".join(rng.choices("ab.\n🙂", k=length))

    rows = [(i, make_word(30), rng.choice([None, "", make_word(4)])) for i in range(40)]
    long_keywords = [rows[0][1], rows[1][1][:20], rows[1][1][:19] + "x"]
    keywords = [
        None,
        "",
        *long_keywords,
        *(make_word(length) for length in (1, 2, 3, 4, 5) * 4),
    ]
    matches = match_keywords(
        create_local_table(spark, rows, "id int, a string, b string"),
        ["id"],
        ["a", "b"],
        create_local_table(
            spark, [(keyword,) for keyword in keywords], "keyword string"
        ),
    )
    expected = {
        (i, k) for i, a, b in rows for k in keywords if k and (k in a or k in (b or ""))
    }
    assert_same_rows(matches.select("id", "keyword"), expected)
