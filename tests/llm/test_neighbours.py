"""Tests for multi-index hashing against brute-force nearest neighbour search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from gleanery.llm import queries
from gleanery.llm.binary_codes import MultiIndex
from gleanery.llm.neighbours import IndexSettings, VectorIndex, recall
from gleanery.llm.postings import Probing
from gleanery.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def reference_neighbours(vectors, k, query_stride):
    ids, embeddings = zip(*sorted(vectors["vec_id", "embedding"].collect()))
    matrix, neighbours = np.array(embeddings), []
    for query_id, query in zip(ids, matrix):
        if query_id % query_stride == 0:
            ranked = sorted(
                (-s, i) for s, i in zip((matrix @ query).tolist(), ids) if i != query_id
            )
            neighbours += [
                (query_id, rank, i, -s) for rank, (s, i) in enumerate(ranked[:k], 1)
            ]
    return neighbours


def assert_recall(actual, expected, min_recall):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    hits = [(scores[q, v], score) for q, _, v, score in expected if (q, v) in scores]
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert len(hits) >= min_recall * len(expected)
    assert all(math.isclose(*pair, rel_tol=1e-12) for pair in hits)


@pytest.mark.parametrize("substring_bits", [8, 16])
def test_probing_returns_exactly_the_codes_within_radius(substring_bits):
    rng = np.random.default_rng(0)
    bits = (rng.random((3000, 128)) < rng.random((3000, 1))) ^ (rng.random(128) < 0.5)
    codes = np.packbits(bits, axis=1)
    for radius in (0, 1, 7, 15, 16, 17, 40, 128):
        index = MultiIndex(codes, substring_bits, radius)
        for query_id in range(0, 3000, 100):
            expected = np.flatnonzero((bits ^ bits[query_id]).sum(axis=1) <= radius)
            assert np.array_equal(index.within_radius(codes[query_id]), expected)


def test_job_reaches_90_percent_recall(spark, data):
    expected = reference_neighbours(
        queries.read_corpus_table(spark, data, "embeddings"), 20, 20
    )
    assert_recall(queries.nearest_vectors(spark, data).collect(), expected, 0.9)


def test_searches_clusters_with_varying_norms_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(1, 1, (30, 24))[rng.integers(0, 30, 3000)]
    points = rng.normal(centroids, 0.3) * rng.lognormal(0, 0.4, (3000, 1))
    vectors = create_local_table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index_settings = IndexSettings(
        shard_rows=700, block_queries=90, max_fit_rows=500, max_calibration_queries=80
    )
    index = VectorIndex(vectors, index_settings)
    query_vectors = vectors.filter("vec_id % 10 = 0")
    approximate = index.search(query_vectors, 10)
    exact = index.brute_force(query_vectors, 10)
    expected = reference_neighbours(vectors, 10, 10)
    assert_same_rows(exact["query_id", "rank", "vec_id", "score"], expected)
    assert_recall(approximate.collect(), expected, 0.9)
    assert 0.9 <= recall(approximate, exact) <= 1


@pytest.mark.parametrize("join_postings", [None, True])
def test_handles_edge_case_rows_ties_and_conflicting_columns(spark, join_postings):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (2, [0.0, 9.0]),
    ]
    rows += [
        (1, [-4.0]),
        (None, [5.0, 5.0]),
        *zip(range(20, 140, 20), invalid_embeddings),
    ]
    vectors = with_conflicting_columns(create_local_table(spark, rows, VECTOR_SCHEMA))
    index = VectorIndex(vectors, IndexSettings(join_postings=join_postings))
    result = index.search(vectors.filter("vec_id % 20 = 0"), 20)
    assert_same_rows(result, [(0, 1, 2, 3.0), (0, 2, 3, 3.0), (0, 3, 1, -4.0)])


def test_radius_expands_until_each_query_has_k_neighbours(spark, monkeypatch):
    points = np.random.default_rng(2).normal(size=(60, 8)).tolist()
    vectors = create_local_table(spark, enumerate(points), VECTOR_SCHEMA)
    index = VectorIndex(vectors)
    monkeypatch.setattr(index, "calibrated_radius", lambda *_: 30)
    neighbour_counts = (
        index.search(vectors.filter("vec_id < 9"), 5).groupBy("query_id").count()
    )
    assert_same_rows(neighbour_counts, [(query_id, 5) for query_id in range(9)])


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = create_local_table(spark, [], VECTOR_SCHEMA)
    vectors = create_local_table(
        spark, [(i, [1.0, float(i)]) for i in range(9)], VECTOR_SCHEMA
    )
    assert VectorIndex(empty_df).search(vectors, 3).collect() == []
    assert VectorIndex(vectors).search(empty_df, 3).collect() == []


def make_clustered_codes(spark, n_rows, copies=0):
    """Generate random binary codes in clusters of 20, with the first `copies` rows identical."""
    rng = np.random.default_rng(3)
    centroids = np.repeat(rng.random((n_rows // 20, 128)) < 0.5, 20, axis=0)
    bits = centroids ^ (rng.random((n_rows, 128)) < 0.03)
    bits[:copies] = bits[0]
    rows = enumerate(map(bytes, np.packbits(bits, axis=1)))
    return bits, create_local_table(spark, rows, "vec_id bigint, code binary")


@pytest.mark.parametrize("substring_bits, radius", [(8, 52), (16, 6), (32, 9)])
def test_posting_join_returns_each_pair_within_radius_once(
    spark, substring_bits, radius
):
    bits, codes_df = make_clustered_codes(spark, 600, copies=200)
    pairs = Probing(128, substring_bits, radius).pairs(
        codes_df, codes_df.filter("vec_id % 30 = 0"), 16
    )
    distances = (bits[::30, None] ^ bits).sum(axis=2)
    assert_same_rows(pairs, (np.argwhere(distances <= radius) * [30, 1]).tolist())


def test_query_cost_is_stable_as_cluster_count_grows(spark):
    def estimate_min_cost(n_rows):
        codes = np.packbits(make_clustered_codes(spark, n_rows)[0], axis=1)
        return min(
            probing.cost(codes, codes[::100], n_rows)
            for probing in Probing.choices(128, 12)
        )

    assert estimate_min_cost(16_000) == pytest.approx(estimate_min_cost(4000), rel=0.1)


def test_clustered_vectors_use_posting_join_without_changing_results(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(np.repeat(rng.normal(size=(100, 32)), 12, axis=0), 0.05)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = create_local_table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    index = VectorIndex(vectors, IndexSettings(shard_rows=100))
    assert index.planned_probing(query_vectors, 24) and not index.planned_probing(
        query_vectors, 60
    )
    join_results = index.search(query_vectors, 5).collect()
    assert "_vectors" in vars(index)
    assert_recall(join_results, reference_neighbours(vectors, 5, 20), 0.9)
    index.settings = replace(index.settings, join_postings=False)
    assert_same_rows(index.search(query_vectors, 5), join_results)
