"""Multi-index hashing as an equi-join between query probes and postings of code substrings.

Each row has one posting per substring, regardless of the number of queries, and a query is compared
only with the rows in the hash slots it probes. Only ids and codes are shuffled.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.lookup import Lookup
from gleanery.operators.partitioning import get_task_count
from gleanery.sources.tables import create_local_table

WORD_BITS = 32
# A query's bit-flip masks are broadcast, so substring widths that need more probes are skipped.
MAX_PROBES = 2**16
# Costs relative to shuffling one row: comparing two codes in a join, and fetching a pair's vectors.
COMPARISON_COST, FETCH_COST = 0.02, 20


@dataclass(frozen=True)
class Probing:
    """A strategy for finding all codes within Hamming `radius` via substrings of `substring_bits`."""

    code_bits: int
    substring_bits: int
    radius: int

    @classmethod
    def choices(cls, code_bits: int, radius: int) -> list["Probing"]:
        """Return the 8-bit strategy and any wider ones that need at most `MAX_PROBES` probes."""
        narrow, *wider = (cls(code_bits, bits, radius) for bits in (8, 16, WORD_BITS))
        return [
            narrow,
            *(probing for probing in wider if probing.n_probes <= MAX_PROBES),
        ]

    @property
    def reaches(self) -> list[int]:
        """The search radius per table. A code that exceeds it in every table is outside `radius`."""
        n_tables = self.code_bits // self.substring_bits
        per_table, remainder = divmod(self.radius, n_tables)
        return [per_table - (table > remainder) for table in range(n_tables)]

    @property
    def n_probes(self) -> int:
        """The number of slots probed per query."""
        return sum(
            comb(self.substring_bits, n)
            for radius in self.reaches
            for n in range(radius + 1)
        )

    def cost(
        self, row_codes: np.ndarray, query_codes: np.ndarray, n_rows: int
    ) -> float:
        """Estimate the cost of one query against `n_rows` rows from sampled row and query codes."""
        n_candidates = n_matches = 0
        for code in query_codes:
            distances = np.bitwise_count(
                (row_codes ^ code).view(f"<u{self.substring_bits // 8}")
            )
            n_candidates += np.count_nonzero(distances <= np.array(self.reaches))
            n_matches += np.count_nonzero(distances.sum(axis=1) <= self.radius)
        per_pair = (n_candidates * COMPARISON_COST + n_matches * FETCH_COST) / max(
            len(row_codes) * len(query_codes), 1
        )
        return self.n_probes + n_rows * per_pair

    def pairs(
        self, rows: DataFrame, queries: DataFrame, max_slot_rows: int
    ) -> DataFrame:
        """Return each (`query_id`, `vec_id`) pair within the radius exactly once.

        Both inputs must have `vec_id` and `code` columns. A slot with more than `max_slot_rows`
        postings is salted into several parts, and its probes are replicated to each part.
        """
        spark = rows.sparkSession
        postings = self._slots(rows).drop("table")
        n_parts = F.ceil(F.count("*") / max_slot_rows).alias("parts")
        slot_lookup = Lookup(postings.groupBy("slot").agg(n_parts), ["slot"])
        postings = slot_lookup.join(postings, ["vec_id"], "inner")
        postings = postings.withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), "parts")
        ).drop("parts")

        flip_masks = F.broadcast(
            create_local_table(spark, self._flips(), "table int, flip bigint")
        )
        query_slots = self._slots(queries).withColumnsRenamed(
            {"vec_id": "query_id", "words": "asked"}
        )
        probes = (
            query_slots.join(flip_masks, "table")
            .withColumn("slot", F.expr("slot ^ flip"))
            .drop("flip")
        )
        probes = slot_lookup.join(probes, ["query_id"], "inner")
        probes = probes.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )

        join_keys = ["slot", "part"]
        n_partitions = get_task_count(spark)
        candidates = probes.repartition(n_partitions, *join_keys).join(
            postings.hint("merge"), join_keys
        )
        word_indexes = range(self.code_bits // WORD_BITS)
        diff_bits = [
            F.col("words")[i].bitwiseXOR(F.col("asked")[i]) for i in word_indexes
        ]
        table_diffs = enumerate(zip(self._substrings(diff_bits), self.reaches))
        first_table = F.coalesce(
            *[F.when(F.bit_count(bits) <= n, i) for i, (bits, n) in table_diffs]
        )
        within_radius = sum(map(F.bit_count, diff_bits)) <= self.radius
        return candidates.filter(
            within_radius & (F.col("table") == first_table)
        ).select("query_id", "vec_id")

    def _slots(self, codes: DataFrame) -> DataFrame:
        """Return one row per code and `table`, with a `slot` encoding the table and the substring."""
        word_bytes = WORD_BITS // 8
        starts = range(1, self.code_bits // 8, word_bytes)
        words = F.array(
            *[
                F.conv(F.hex(F.substring("code", start, word_bytes)), 16, 10)
                for start in starts
            ]
        )
        with_words = codes.select("vec_id", words.cast("array<bigint>").alias("words"))
        substrings = self._substrings([F.col("words")[i] for i in range(len(starts))])
        slots = F.array(
            *[bits + (table << WORD_BITS) for table, bits in enumerate(substrings)]
        )
        return with_words.select("*", F.posexplode(slots).alias("table", "slot"))

    def _substrings(self, words: list[Column]) -> list[Column]:
        mask = 2**self.substring_bits - 1
        shifts = range(0, WORD_BITS, self.substring_bits)
        return [
            F.shiftright(word, shift).bitwiseAND(mask)
            for word in words
            for shift in shifts
        ]

    def _flips(self) -> list[tuple[int, int]]:
        return [
            (table, sum(1 << bit for bit in bits))
            for table, radius in enumerate(self.reaches)
            for n_flips in range(radius + 1)
            for bits in combinations(range(self.substring_bits), n_flips)
        ]
