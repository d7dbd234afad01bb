"""Hamming-distance range join of 64-bit fingerprints using per-segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

The axes are assigned round-robin to `max_distance // 2 + 1` grids of unit cells. Points within
`max_distance` cannot be two steps apart in every grid, so in at least one grid they fall in the
same or adjacent cells. Only those cells are joined.

Each popcount is unary-encoded in the bits of its own segment. A point therefore fits in one
integer, and the Manhattan distance between two points is the popcount of their XOR.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.lookup import Lookup
from gleanery.sources.workspace import stage

COMPARISONS_PER_BATCH = 2**20


@dataclass(frozen=True)
class PopcountGrid:
    """Range join settings. `segment_bits` and `block_size` affect performance but not the result.

    Popcounts of wide segments concentrate around their mean. At a distance of 3, two-bit segments
    put about 7 per million unrelated pairs in adjacent cells, and four-bit segments about 850.
    """

    max_distance: int = 3
    segment_bits: int = 2
    block_size: int = 512

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")
        if not 0 <= self.max_distance // 2 < 64 // self.segment_bits:
            raise ValueError(
                "max_distance must be from 0 to below twice the number of segments"
            )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) between distinct `fingerprint` values.

        The edges form the same connected components as all pairs within `max_distance` would.
        Skewed cells are split into blocks of about `block_size`, and block pairs (tiles) are
        distributed across the cluster. Tasks return a spanning forest of the pairs they verify.
        """
        blocks = stage(self._blocks(fingerprints))
        neighbor_cell = F.explode(self._same_and_higher_cells()).alias("other_cell")
        probes = blocks.select(
            "grid", "cell", "block", F.size("members").alias("size"), neighbor_cell
        )
        targets = blocks.toDF("grid", "other_cell", "other_block", "other_members")
        tiles = probes.join(
            targets.drop("other_members"), ["grid", "other_cell"]
        ).filter(
            "cell != other_cell OR block < other_block OR block = other_block AND size > 1"
        )
        tiles = tiles.join(blocks, ["grid", "cell", "block"])
        tiles = tiles.join(targets, ["grid", "other_cell", "other_block"])
        verify = partial(_verify_pairs, max_distance=self.max_distance)
        return tiles.select("members", "other_members").mapInArrow(
            verify, "a bigint, b bigint"
        )

    def embed(self, fingerprint: Column) -> Column:
        """Embed a fingerprint as a point by unary-encoding each segment's popcount in its low bits."""
        coordinates = []
        for shift in range(0, 64, self.segment_bits):
            popcount = F.bit_count(fingerprint.bitwiseAND(self._mask([shift])))
            unary = F.call_function("shiftleft", F.lit(1).cast("bigint"), popcount) - 1
            coordinates.append(F.shiftleft(unary, shift))
        return reduce(
            lambda point, coordinate: point.bitwiseOR(coordinate), coordinates
        )

    def _grids(self) -> list[range]:
        """Return, for each grid, the bit offsets of the segments that form its axes."""
        n_grids = self.max_distance // 2 + 1
        width = self.segment_bits
        return [range(grid * width, 64, n_grids * width) for grid in range(n_grids)]

    def _mask(self, shifts: range | list[int]) -> Column:
        bits = sum((2**self.segment_bits - 1) << shift for shift in shifts)
        return F.lit(int(np.uint64(bits).view(np.int64))).cast("bigint")

    def _blocks(self, fingerprints: DataFrame) -> DataFrame:
        points = fingerprints.withColumn("point", self.embed(F.col("fingerprint")))
        cells = F.array(
            *[F.col("point").bitwiseAND(self._mask(axes)) for axes in self._grids()]
        )
        assignments = points.select("*", F.posexplode(cells).alias("grid", "cell"))
        n_blocks = F.ceil(F.count("*") / self.block_size).alias("n_blocks")
        skewed_cells = (
            assignments.groupBy("grid", "cell").agg(n_blocks).filter("n_blocks > 1")
        )
        block = F.pmod(F.xxhash64("fingerprint"), F.coalesce("n_blocks", F.lit(1)))
        return (
            Lookup(skewed_cells, ["grid", "cell"])
            .join(assignments, ["fingerprint"])
            .groupBy("grid", "cell", block.alias("block"))
            .agg(F.collect_list(F.struct("point", "fingerprint")).alias("members"))
        )

    def _same_and_higher_cells(self) -> Column:
        """Return a row's cell and those one step up each axis, so adjacent cells are joined once."""
        cell = F.col("cell")

        def increment_axis(shift: int) -> Column:
            low_bit = F.shiftleft(F.lit(1).cast("bigint"), shift)
            incremented = F.shiftleft(cell, 1).bitwiseOR(low_bit)
            return cell.bitwiseOR(incremented.bitwiseAND(self._mask([shift])))

        cells_by_grid = [
            F.array(cell, *map(increment_axis, axes)) for axes in self._grids()
        ]
        return F.array_distinct(F.array(*cells_by_grid)[F.col("grid")])


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Prefilter each tile's pairs by the Manhattan bound, then verify them by Hamming distance."""
    for batch in batches:
        sides = [column.values for column in batch.columns]
        left_points, right_points = (
            side.field("point").to_numpy().view(np.uint64) for side in sides
        )
        left_fingerprints, right_fingerprints = (
            side.field("fingerprint").to_numpy() for side in sides
        )
        for left, right in _stack_tiles(*batch.columns):
            diff_bits = left_points[left][:, :, None] ^ right_points[right][:, None, :]
            tile, i, j = np.nonzero(np.bitwise_count(diff_bits) <= max_distance)
            a = left_fingerprints[left[tile, i]]
            b = right_fingerprints[right[tile, j]]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                _build_spanning_forest(a[is_match], b[is_match]), ["a", "b"]
            )


def _stack_tiles(*sides: pa.ListArray) -> Iterator[list[np.ndarray]]:
    """Yield batches of similarly sized tiles, as one matrix of member indexes per side.

    Each block is padded to a power of two by repeating its last member, which adds no new pairs.
    """
    offsets = [side.offsets.to_numpy() for side in sides]
    shapes = 2 ** np.ceil(np.log2(np.diff(offsets))).astype(np.int64).T
    for shape in np.unique(shapes, axis=0):
        tiles = np.flatnonzero((shapes == shape).all(axis=1))
        batch_size = max(COMPARISONS_PER_BATCH // shape.prod(), 1)
        for batch in np.split(
            tiles[:, None], range(batch_size, len(tiles), batch_size)
        ):
            yield [
                np.minimum(starts[batch] + np.arange(width), starts[batch + 1] - 1)
                for starts, width in zip(offsets, shape)
            ]


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_child = nodes[roots] != nodes
    return [nodes[is_child], nodes[roots[is_child]]]
