"""Column validation, row filtering and keyword matching for search queries."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import any_contains
from gleanery.operators.lookup import Lookup

# Each keyword is indexed by a prefix (its anchor), using the longest of these lengths that fits.
# Prefix matches are then verified against the full keyword.
ANCHOR_LENGTHS = (16, 8, 4, 2, 1)


def require_columns(required: Iterable[str], available: Collection[str]) -> None:
    """Fail fast with a ValueError that lists any missing required columns."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"unknown columns {missing}; choose from {list(available)}")


def filter_rows(
    df: DataFrame,
    bounds: Mapping[str, tuple[float | None, float | None]] | None = None,
    allowed_values: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Filter rows by inclusive `bounds`, where None means unbounded, and by `allowed_values`."""
    for name, values in (allowed_values or {}).items():
        df = df.filter(F.col(name).isin(list(values)))
    for name, (low, high) in (bounds or {}).items():
        df = df if low is None else df.filter(F.col(name) >= low)
        df = df if high is None else df.filter(F.col(name) <= high)
    return df


def match_keywords(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], keywords: DataFrame
) -> DataFrame:
    """Return one row per input row and `keyword` found in any of its text `columns`.

    To avoid a cross join, the text is split into character n-grams of a few lengths, which are
    equi-joined to the keyword prefixes.
    """
    distinct_keywords = (
        keywords.select("keyword").filter(F.col("keyword") != "").distinct()
    )
    prefix_length = F.coalesce(
        *[F.when(F.length("keyword") >= n, n) for n in ANCHOR_LENGTHS]
    )
    prefix = F.substring("keyword", 1, prefix_length)
    index = Lookup(distinct_keywords.withColumn("_anchor", prefix), ["_anchor"])
    lengths = index.table.agg(F.collect_set(F.length("_anchor"))).first()[0] or [1]
    ngrams = [
        char_ngrams(F.col(name), length)
        for name in columns
        for length in sorted(lengths)
    ]
    exploded = df.withColumn("_anchor", F.explode(F.array_distinct(F.concat(*ngrams))))
    candidates = index.join(exploded, id_cols, "inner").drop("_anchor")
    return candidates.filter(
        any_contains([F.col(name) for name in columns], F.col("keyword"))
    )


def char_ngrams(text: Column, length: int) -> Column:
    """Return all character n-grams of size `length` in order, or an empty array for null text."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"(?s)(?=(.{{{length}}})).")
    )
