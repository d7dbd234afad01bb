"""Pack document pieces into training sequences using shortest-pack-first histogram packing.

The packing plan needs only the number of pieces of each length, so its size depends on the
sequence capacity rather than the corpus size. Pieces are assigned to sequences by joining them to
the plan on their rank. See Krell et al., "Efficient Sequence Packing without Cross-contamination"
(2021).
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.rows import PASSTHROUGH_COLUMN, pack_passthrough, unpack_passthrough
from gleanery.llm.tokenizing import ID_TYPE
from gleanery.operators.ordering import with_row_number
from gleanery.sources.tables import create_local_table
from gleanery.sources.workspace import stage


class Run(NamedTuple):
    """Equal-length pieces with consecutive ranks, assigned to consecutive sequences, `copies` each."""

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    copies: int
    first_offset: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `start` and `length`.

    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps. Each row is
    assigned exactly once, including duplicates and rows with a null id. Pieces of equal length are
    ranked by id and start. A length outside 1 to `capacity` raises `ValueError`. Other columns are
    passed through, unless a new column of the same name replaces them. Empty input returns an
    empty DataFrame.
    """
    spark = pieces.sparkSession
    numbered = pieces.select(
        pack_passthrough(pieces), F.monotonically_increasing_id().alias("row_no")
    )
    staged = stage(numbered).withColumn("length", F.col(PASSTHROUGH_COLUMN)["length"])
    runs = plan_runs(dict(staged.groupBy("length").count().collect()), capacity)
    sort_keys = [
        F.desc("length"),
        f"{PASSTHROUGH_COLUMN}.doc_id",
        f"{PASSTHROUGH_COLUMN}.start",
        "row_no",
    ]
    ranked = with_row_number(staged, sort_keys, "rank")

    # Bucket the ranks, using as many buckets as runs, to turn the range join into an equi-join.
    n_pieces = sum(run.n_sequences * run.copies for run in runs)
    bucket_width = n_pieces // max(len(runs), 1) + 1
    plan = create_local_table(
        spark, runs, ", ".join(f"{name} bigint" for name in Run._fields)
    )
    plan = plan.withColumn("last_rank", F.expr("first_rank + n_sequences * copies - 1"))
    buckets = F.expr(
        f"sequence(first_rank div {bucket_width}, last_rank div {bucket_width})"
    )
    assigned = (
        ranked.withColumn("stretch", F.expr(f"rank div {bucket_width}"))
        .join(
            F.broadcast(plan.withColumn("stretch", F.explode(buckets))),
            ["length", "stretch"],
        )
        .filter("rank BETWEEN first_rank AND last_rank")
    )
    return unpack_passthrough(
        assigned.selectExpr(
            PASSTHROUGH_COLUMN,
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Assign pieces, longest first, to the shortest pack, or to a new pack if they do not fit.

    Packs with the same pattern of lengths share one row holding the first sequence id, the pack
    count and the remaining capacity. Each length adds at most two patterns, and a pattern has fewer
    than `sqrt(2 * capacity)` distinct lengths. This bounds the plan size, for example to 740,000
    runs at a capacity of 4,096.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    patterns = np.empty((0, 3), np.int64)
    runs, rank = [], 0
    for length in sorted(histogram, reverse=True):
        first_ids, counts, free, copies = _distribute_pieces(
            patterns, length, histogram[length], capacity
        ).T
        assignments = np.column_stack([first_ids, counts, copies, capacity - free])[
            copies > 0
        ]
        for first_sequence, n_sequences, n_copies, offset in assignments.tolist():
            runs.append(
                Run(length, rank, first_sequence, n_sequences, n_copies, offset)
            )
            rank += n_sequences * n_copies
        patterns = np.column_stack([first_ids, counts, free - copies * length])
    return runs


def _distribute_pieces(
    patterns: np.ndarray, length: int, n_pieces: int, capacity: int
) -> np.ndarray:
    """Return the patterns, split or extended as needed, with the number of new pieces per pack."""
    _, counts, free = patterns.T

    def count_copies(min_free: int) -> np.ndarray:
        """Count the pieces each pack receives if filled while it has at least `min_free` tokens free."""
        return np.maximum((free - min_free) // length + 1, 0)

    if (overflow := n_pieces - counts @ count_copies(length)) >= 0:
        n_packs = counts.sum()
        per_pack = capacity // length
        n_full, remainder = divmod(overflow, per_pack)
        allocation = np.column_stack([patterns, count_copies(length)])
        new_rows = [
            [n_packs, n_full, capacity, per_pack],
            [n_packs + n_full, min(remainder, 1), capacity, remainder],
        ]
    else:
        low, high = length, capacity
        while high - low > 1:
            mid = (low + high) // 2
            has_surplus = counts @ count_copies(mid) > n_pieces
            low, high = (mid, high) if has_surplus else (low, mid)
        copies = count_copies(high)
        # The pieces run out among the packs with exactly `low` tokens free, within a single pattern.
        tied = np.flatnonzero(count_copies(low) > copies)
        surplus = np.cumsum(counts[tied]) - (n_pieces - counts @ copies)
        split_idx = np.argmax(surplus > 0)
        allocation = np.column_stack([patterns, copies])
        first_id, size, n_free, n_copies = allocation[tied[split_idx]]
        new_rows = [
            [first_id + size - surplus[split_idx], surplus[split_idx], n_free, n_copies]
        ]
        allocation[tied[: split_idx + 1], 3] += 1
        allocation[tied[split_idx], 1] -= surplus[split_idx]
    allocation = np.vstack([allocation, new_rows])
    return allocation[allocation[:, 1] > 0]


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: `sequence_id`, `n_tokens`, `pieces`, `ids`.

    `pieces` gives the boundaries for attention masks. The ids are padded to `capacity`, unless the
    token count is a power of two, which already batches efficiently.

    Duplicate rows are treated as separate pieces. If any piece has null `ids`, the `ids` of its
    sequence are null. Empty input returns an empty DataFrame.
    """
    piece_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    n_tokens = F.col("n_tokens")
    padded_bytes = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        F.rpad(token_ids, padded_bytes.cast("int"), padding).alias("ids"),
    )
