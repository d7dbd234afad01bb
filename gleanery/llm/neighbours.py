"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Every row is encoded as a learned binary code. A query probes substring tables for all codes within
a Hamming radius, and the candidates are reranked by exact inner product. The radius is calibrated
to the smallest value that reaches the target recall on a sample of the queries.

Two execution plans give the same result. When the radius is selective, the tables are distributed
and probes are joined to their postings, so cost scales with the rows plus the candidate pairs.
Otherwise, as with uniform vectors, the pairs would be larger than the vectors themselves. In that
case each bounded-size shard builds its own tables, and queries are sent to every shard in bounded
blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.binary_codes import Coder, MultiIndex, as_matrix, hamming_distances
from gleanery.llm.postings import Probing
from gleanery.llm.rows import stage_and_count
from gleanery.llm.sampling import bounded_sample
from gleanery.operators.lookup import Lookup
from gleanery.operators.partitioning import get_task_count
from gleanery.operators.ranking import top_per_key
from gleanery.sources.workspace import stage

HITS_SCHEMA = "query_id bigint, vec_id bigint, score double, distance int"
# Cost of searching one shard for one query, relative to shuffling one row.
VISIT_COST = 100


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters, and sample size limits for fitting and calibration.

    `join_postings` forces a plan. By default, the plan that is cheaper on the samples is used.
    """

    code_bits: int = 128
    substring_bits: int = 8
    shard_rows: int = 8192
    block_queries: int = 8192
    max_fit_rows: int = 5000
    max_calibration_queries: int = 256
    target_recall: float = 0.97
    seed: int = 0
    join_postings: bool | None = None

    def __post_init__(self):
        if self.code_bits % 64 or self.substring_bits not in (8, 16):
            raise ValueError("codes take a multiple of 64 bits, and substrings 8 or 16")


class VectorIndex:
    """An index over rows of `vec_id` and `embedding`, staged in the shared directory.

    A vector is excluded from both indexing and querying if it or its id is null, if it is all zeros
    or if it contains a null or non-finite value. Shorter vectors are zero-padded. For duplicate
    ids, the vector that sorts last is used. Other columns are ignored.
    """

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        self.settings = settings
        valid_vectors, self.size = stage_and_count(_get_valid_vectors(vectors))
        self.n_shards = max(ceil(self.size / settings.shard_rows), 1)
        dim = valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
        sample = bounded_sample(
            valid_vectors, settings.max_fit_rows, settings.seed
        ).toArrow()
        sample_matrix = as_matrix(sample.sort_by("vec_id")["embedding"], dim)
        sample_matrix = sample_matrix if len(sample_matrix) else np.zeros((1, dim))
        self.coder = Coder.fit(sample_matrix, settings.code_bits, settings.seed)
        self.rows = self._coded(valid_vectors, self.coder.encode_rows)
        self._sample_codes = self.coder.encode_rows(sample_matrix)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        The row with the query's own id is excluded. The score is the exact inner product, and ties
        go to the smaller id. Queries with fewer than `k` matches are retried with a larger radius,
        so fewer results occur only if the index is too small. The result is empty if there are no
        queries or the index is empty.
        """
        pending, n_pending = stage_and_count(_get_valid_vectors(queries))
        code_bits, results = self.settings.code_bits, None
        radius = self.calibrated_radius(pending, k)
        step = code_bits // 16
        while True:
            if probing := self.planned_probing(pending, radius):
                hits = stage(self._nearest_by_postings(pending, k, probing))
            else:
                hits = stage(self._nearest(pending, n_pending, k, radius))
            if radius < code_bits:
                completed_ids = hits.filter(F.col("rank") == k).select("query_id")
                hits = hits.join(completed_ids, "query_id", "semi")
                incomplete = pending.join(
                    completed_ids.toDF("vec_id"), "vec_id", "anti"
                )
                pending, n_pending = stage_and_count(incomplete)
            results = hits if results is None else results.unionByName(hits)
            if radius >= code_bits or not n_pending:
                return results.select("query_id", "rank", "vec_id", "score")
            radius = min(radius + step, code_bits)
            step = 2 * step

    def brute_force(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top `k`, with the same columns as `search` plus Hamming `distance`."""
        return self._nearest(
            *stage_and_count(_get_valid_vectors(queries)), k, radius=None
        )

    def calibrated_radius(self, queries: DataFrame, k: int) -> int:
        """Return the smallest radius that meets the target recall against brute force on a sample."""
        settings = self.settings
        if self.size <= k + 1:
            return settings.code_bits
        sample = bounded_sample(
            queries, settings.max_calibration_queries, settings.seed
        )
        distances = (
            self.brute_force(sample, k).select("distance").toArrow()[0].to_numpy()
        )
        if not len(distances):
            return settings.code_bits
        return int(
            np.quantile(distances, settings.target_recall, method="inverted_cdf")
        )

    def planned_probing(self, queries: DataFrame, radius: int) -> Probing | None:
        """Return the cheapest postings join for valid queries, or None to use the sharded search."""
        settings = self.settings
        shard_search_cost = self.n_shards * VISIT_COST
        cost_limit = {None: shard_search_cost, True: np.inf, False: 0}[
            settings.join_postings
        ]
        plans = Probing.choices(settings.code_bits, radius)
        if all(plan.n_probes >= cost_limit for plan in plans):
            return None
        sample = bounded_sample(
            queries, settings.max_calibration_queries, settings.seed
        ).toArrow()
        query_codes = self.coder.encode_queries(
            as_matrix(sample["embedding"], len(self.coder.centre))
        )
        costs = {
            plan: plan.cost(self._sample_codes, query_codes, self.size)
            for plan in plans
        }
        best_plan = min(costs, key=costs.get)
        return best_plan if costs[best_plan] < cost_limit else None

    @cached_property
    def _vectors(self) -> Lookup:
        return Lookup(self.rows.select("vec_id", "embedding"), ["vec_id"])

    def _coded(
        self, vectors: DataFrame, encode: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        dim = len(self.coder.centre)

        @F.arrow_udf("binary")
        def encode_embeddings(embeddings: pa.Array) -> pa.Array:
            return pa.array(map(bytes, encode(as_matrix(embeddings, dim))), pa.binary())

        return stage(vectors.withColumn("code", encode_embeddings("embedding")))

    def _nearest_by_postings(
        self, queries: DataFrame, k: int, probing: Probing
    ) -> DataFrame:
        dim = len(self.coder.centre)
        encoded_queries = self._coded(queries, self.coder.encode_queries)

        @F.arrow_udf("double")
        def inner_product(rows: pa.Array, query_vectors: pa.Array) -> pa.Array:
            return pa.array(
                np.einsum(
                    "ij,ij->i", as_matrix(rows, dim), as_matrix(query_vectors, dim)
                )
            )

        pairs = probing.pairs(self.rows, encoded_queries, self.settings.shard_rows)
        query_lookup = Lookup(queries.toDF("query_id", "asked"), ["query_id"])
        candidates = self._vectors.join(
            pairs.filter("query_id != vec_id"), ["query_id"], "inner"
        )
        joined = query_lookup.join(candidates, ["vec_id"], "inner")
        hits = joined.select(
            "query_id", "vec_id", inner_product("embedding", "asked").alias("score")
        )
        return top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")

    def _nearest(
        self, queries: DataFrame, n_queries: int, k: int, radius: int | None
    ) -> DataFrame:
        tile_counts = {
            "shard": self.n_shards,
            "block": max(ceil(n_queries / self.settings.block_queries), 1),
        }

        def group_by_tile(vectors: DataFrame, hash_col: str, replica_col: str):
            replica_ids = F.sequence(F.lit(0), F.lit(tile_counts[replica_col] - 1))
            assigned = vectors.withColumn(
                hash_col, F.pmod(F.hash("vec_id"), F.lit(tile_counts[hash_col]))
            )
            assigned = assigned.withColumn(replica_col, F.explode(replica_ids))
            return assigned.repartition(
                get_task_count(queries.sparkSession), *tile_counts
            ).groupBy(*tile_counts)

        search_fn = partial(
            _search_tile, self.coder, self.settings.substring_bits, radius, k
        )
        tiles = group_by_tile(self.rows, "shard", "block").cogroup(
            group_by_tile(queries, "block", "shard")
        )
        hits = tiles.applyInArrow(
            lambda rows, block: search_fn(rows, block), HITS_SCHEMA
        )
        return top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true (`query_id`, `vec_id`) pairs retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.join(
        retrieved.select(*join_keys, F.lit(True).alias("found")), join_keys, "left"
    )
    n_hits, n_total = joined.agg(F.count("found"), F.count("*")).first()
    return n_hits / n_total if n_total else 1.0


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    valid_vectors = vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding"))


def _search_tile(
    coder: Coder,
    substring_bits: int,
    radius: int | None,
    k: int,
    rows: pa.Table,
    block: pa.Table,
) -> pa.Table:
    """Return a shard's top `k` rows for each query in a block. Scan all rows if `radius` is None."""
    hits = [
        [np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64, np.int32)]
    ]
    if len(rows) and len(block):
        rows = rows.sort_by("vec_id")
        dim = len(coder.centre)
        ids = rows["vec_id"].to_numpy()
        vectors = as_matrix(rows["embedding"], dim)
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(
            len(rows), -1
        )
        index = None if radius is None else MultiIndex(codes, substring_bits, radius)
        queries = as_matrix(block["embedding"], dim)
        encoded_queries = zip(
            block["vec_id"].to_numpy(), queries, coder.encode_queries(queries)
        )
        for query_id, query, query_code in encoded_queries:
            candidates = (
                index.within_radius(query_code) if index else np.arange(len(ids))
            )
            candidates = candidates[ids[candidates] != query_id]
            scores = np.einsum("ij,j->i", vectors[candidates], query)
            order = np.argsort(-scores, kind="stable")[:k]
            top_k = candidates[order]
            query_ids = np.full(len(top_k), query_id)
            hits.append(
                [
                    query_ids,
                    ids[top_k],
                    scores[order],
                    hamming_distances(codes, top_k, query_code),
                ]
            )
    columns = [np.concatenate(column) for column in zip(*hits)]
    return pa.table(columns, ["query_id", "vec_id", "score", "distance"])
