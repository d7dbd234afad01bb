"""Exact-size data splits that depend only on keys and a seed, not on row order or partitioning."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.ordering import with_row_number

# Each pass resolves this many hex digits of the cutoff, collecting at most 16 ** 3 counts.
_DIGITS_PER_PASS = 3
_HASH_DIGITS = 32
_HASH_UPPER_BOUND = "g"


def shuffle_key(key: str, seed: int) -> Column:
    """Return the hex MD5 of `<seed>:<key>`. Sorting by it gives a reproducible random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def with_test_flag(
    df: DataFrame, key: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add `is_test`, which is true for the first `ceil(n * test_fraction)` rows in hash order.

    The rows are neither sorted nor shuffled. Counting them by progressively longer hash prefixes
    finds the test set's cutoff, and the flag compares each row's hash with that cutoff.
    """
    if not 0 <= test_fraction <= 1:
        raise ValueError("the test fraction must lie from 0 to 1")
    key_hash = shuffle_key(key, seed)
    cutoff, remaining = "", None
    while remaining != 0 and len(cutoff) < _HASH_DIGITS:
        prefix = F.substring(key_hash, 1, len(cutoff) + _DIGITS_PER_PASS)
        counts = sorted(
            df.filter(key_hash.startswith(cutoff)).groupBy(prefix).count().collect()
        )
        if remaining is None:
            remaining = math.ceil(
                sum(count for _, count in counts) * Fraction(str(test_fraction))
            )
        cutoff, remaining = _find_cutoff_prefix(counts, remaining)
    return df.withColumn("is_test", key_hash < cutoff)


def assign_folds(df: DataFrame, key: str, num_folds: int, seed: int) -> DataFrame:
    """Assign rows to folds round-robin in hash order, so that fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    numbered = with_row_number(
        df.withColumn("_hash", shuffle_key(key, seed)), ["_hash"], "fold"
    )
    return numbered.withColumn("fold", (F.col("fold") % num_folds).cast("int")).drop(
        "_hash"
    )


def _find_cutoff_prefix(
    counts: list[tuple[str, int]], remaining: int
) -> tuple[str, int]:
    """Return the first prefix that overflows the test set, and the number of rows needed from it."""
    for prefix, count in counts:
        if count > remaining:
            return prefix, remaining
        remaining -= count
    return _HASH_UPPER_BOUND, 0
