"""Character shingles, MinHash LSH bands and Jaccard similarity, as Spark SQL expressions.

A shingle is an n-gram of code points, represented by its 64-bit hash. A string shorter than the
shingle length is treated as a single shingle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A fixed-width encoding gives constant-time access to a shingle, regardless of line length.
# Similarity uses full code points; signatures only generate candidates and use the low 16 bits.
CHAR_BYTES, NARROW_BYTES = 4, 2
# Number of shingles reduced within each row before aggregation. Must be a power of two.
SHINGLES_PER_ROW = 32
# Number of permutations derived from one hash by shifting. The largest shift still leaves 25 bits.
ORDERS_PER_HASH = 40
BITMAP_COLUMNS = [f"bits_{word}" for word in range(16)]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and expressions for comparing lines.

    A pair with similarity s shares a bucket with probability `1 - (1 - s ** rows) ** bands`, by
    default 99.5% at the threshold and 99.94% at 0.85.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 10
    rows: int = 4

    def with_buckets(
        self,
        lines: DataFrame,
        passthrough_cols: Sequence[str],
        key_cols: Sequence[str] = ("line_id",),
    ) -> DataFrame:
        """Compute the LSH buckets of each `line`. Rows must be unique on `key_cols`.

        Returns `key_cols`, the numeric `passthrough_cols` and `buckets`. No shuffle is needed if
        the lines are already partitioned by `key_cols`.
        """
        encoded = _encode_16_bit(lines)
        encoded = encoded.withColumn(
            "last", self._last_start(F.col("line"), NARROW_BYTES)
        )
        chunk_starts = F.sequence(
            F.lit(1), "last", F.lit(NARROW_BYTES * SHINGLES_PER_ROW)
        )
        # These bits of `at` are all zero, so bitwise OR adds the offset without an overflow check.
        starts = [
            F.col("at").bitwiseOR(NARROW_BYTES * i) for i in range(SHINGLES_PER_ROW)
        ]
        hashes = {
            f"hash_{i}": self._hash_at(
                F.col("line"), F.least(start, "last"), NARROW_BYTES
            )
            for i, start in enumerate(starts)
        }
        # Plain columns are copied to every aggregate, whereas a common subexpression is stored
        # once. So the hashes are complemented here and restored inside the aggregation.
        complements = {name: F.bitwise_not(value) for name, value in hashes.items()}
        hashed = encoded.withColumn("at", F.explode(chunk_starts)).withColumns(
            complements
        )
        hash_exprs = [f"~{name}" for name in complements]
        signature = [
            _min_permuted_hash(hash_exprs, permutation)
            for permutation in range(self.bands * self.rows)
        ]
        buckets = [
            F.xxhash64(F.lit(i), *signature[i :: self.bands]) for i in range(self.bands)
        ]
        passthrough_aggs = [F.max(name).alias(name) for name in passthrough_cols]
        return hashed.groupBy(*key_cols).agg(
            *passthrough_aggs, F.array(*buckets).alias("buckets")
        )

    def shingles(self, line: Column | str) -> Column:
        """Return the distinct shingle hashes of a line."""

        def hash_shingles(encoded: Column) -> Column:
            starts = F.sequence(F.lit(1), self._last_start(encoded), F.lit(CHAR_BYTES))
            return F.transform(starts, lambda start: self._hash_at(encoded, start))

        # Bind the encoded line to a lambda argument so it isn't recomputed or copied per shingle.
        return F.array_distinct(
            F.transform(F.array(F.encode(line, "UTF-32")), hash_shingles)[0]
        )

    def with_similarity(self, pairs: DataFrame, left: str, right: str) -> DataFrame:
        """Replace two columns of `shingles` with their exact Jaccard `similarity`."""
        # For similar lines the set difference is small, and much faster to build than the intersection.
        with_overlap = pairs.withColumn(
            "common", F.size(left) - F.size(F.array_except(left, right))
        )
        union_size = F.size(left) + F.size(right) - F.col("common")
        return with_overlap.withColumn("similarity", F.col("common") / union_size).drop(
            left, right, "common"
        )

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        """Compute `n_shingles` and `BITMAP_COLUMNS` per `line_id`. Each shingle flips one bit."""
        shingle = F.col("shingle")
        word_index = F.shiftright(shingle, 6).bitwiseAND(len(BITMAP_COLUMNS) - 1)
        bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
        xor_aggs = [
            F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
            for i in range(len(BITMAP_COLUMNS))
        ]
        # Shingle sets are never empty. A plain explode would compute each twice, once to check that.
        return (
            lines.withColumn("shingles", self.shingles("line"))
            .select("line_id", F.explode_outer("shingles").alias("shingle"))
            .groupBy("line_id")
            .agg(
                F.count("*").alias("n_shingles"),
                *[agg.alias(name) for agg, name in zip(xor_aggs, BITMAP_COLUMNS)],
            )
        )

    def may_match(self, left: str, right: str) -> Column:
        """Build a predicate that is false only if two lines cannot meet the similarity threshold.

        `left` and `right` are aliases of `bitmaps` results. Each bit in which the bitmaps differ
        implies a shingle that occurs in only one of the lines.
        """
        hamming_distance = sum(
            F.expr(f"bit_count({left}.{name} ^ {right}.{name})")
            for name in BITMAP_COLUMNS
        )
        total_shingles = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
        # The 0.5 tolerance stops rounding errors from rejecting a pair exactly at the threshold.
        return (
            hamming_distance
            <= total_shingles * ((1 - self.threshold) / (1 + self.threshold)) + 0.5
        )

    def _last_start(self, encoded: Column, char_bytes: int = CHAR_BYTES) -> Column:
        return F.greatest(
            F.length(encoded) - char_bytes * self.shingle_chars + 1, F.lit(1)
        )

    def _hash_at(
        self, encoded: Column, start: Column, char_bytes: int = CHAR_BYTES
    ) -> Column:
        return F.xxhash64(F.substring(encoded, start, char_bytes * self.shingle_chars))


def _encode_16_bit(lines: DataFrame) -> DataFrame:
    """Encode each `line` as the low 16 bits of its code points, using UTF-16 as a fast path."""
    line = F.col("line")
    n_units = F.length("units") / NARROW_BYTES
    low_bits = F.unhex(
        F.regexp_replace(F.hex(F.encode(line, "UTF-32")), "....(....)", "$1")
    )
    # Checking the byte length first avoids counting the characters of ASCII lines.
    is_bmp = (n_units == F.octet_length(line)) | (n_units == F.length(line))
    encoded = lines.withColumn("units", F.encode(line, "UTF-16BE"))
    return encoded.withColumn(
        "line", F.when(is_bmp, F.col("units")).otherwise(low_bits)
    )


def _min_permuted_hash(hash_exprs: Sequence[str], permutation: int) -> Column:
    """Aggregate `hash_exprs` to their minimum under the given permutation.

    Each permutation shifts the hashes one bit further. The smallest signed value starts with a one
    followed by zeros, a pattern that can't overlap itself, so adjacent permutations select
    different shingles.

    Values are reduced pairwise, and each round's results are complemented. This lets the JVM select
    them without branching, which it won't do for a value fed directly into the next comparison.
    """
    seed, shift = divmod(permutation, ORDERS_PER_HASH)
    values = [f"xxhash64({expr}, {seed})" if seed else expr for expr in hash_exprs]
    values, is_complemented = [
        f"shiftleft({value}, {shift})" for value in values
    ], False
    while len(values) > 1:
        reducer = "greatest" if is_complemented else "least"
        values = [f"~{reducer}({a}, {b})" for a, b in batched(values, 2)]
        is_complemented = not is_complemented
    return F.expr(f"~max({values[0]})" if is_complemented else f"min({values[0]})")
