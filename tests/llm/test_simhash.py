"""Tests for SimHash grouping, the grid join and union-find against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from gleanery.llm import queries
from gleanery.llm.components import union_find
from gleanery.llm.popcount_grid import PopcountGrid
from gleanery.llm.simhash import drop_near_duplicates, simhash_components
from gleanery.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    reference_connected_components,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_roots(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return reference_connected_components(fingerprints, edges)


def expected_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    roots = reference_component_roots([bits for _, bits in fingerprints], 3)
    min_doc_ids = {}
    for doc_id, bits in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(roots[bits], doc_id)
    return [
        (doc_id, f"{bits:016x}", min_doc_ids.get(roots[bits]))
        for doc_id, bits in fingerprints
    ]


def test_job_matches_all_pairs_reference(spark, data):
    rows = queries.read_documents(spark, data).collect()
    assert_same_rows(queries.near_duplicate_groups(spark, data), expected_groups(rows))


@pytest.mark.parametrize(
    "grid",
    [
        PopcountGrid(),
        PopcountGrid(3, 2, 4),
        PopcountGrid(1, 16, 16),
        PopcountGrid(6, 4),
    ],
)
def test_grid_join_components_match_reference(spark, grid):
    rng = random.Random(grid.block_size)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    for _ in range(900):
        bits_to_flip = rng.sample(
            rng.choice([range(64), range(55, 64)]), rng.randint(1, 7)
        )
        fingerprints.append(
            rng.choice(rng.choice([fingerprints, fingerprints[:3]]))
            ^ sum(1 << b for b in bits_to_flip)
        )
    signed = {(bits + 2**63) % 2**64 - 2**63 for bits in fingerprints}
    edges = grid.links(
        create_local_table(spark, zip(signed), "fingerprint bigint")
    ).collect()
    assert reference_connected_components(signed, edges) == reference_component_roots(
        signed, grid.max_distance
    )


def test_union_find_merges_chains_stars_and_incremental_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    rng.shuffle(edges)
    batches = edges[:200], edges[200:]
    initial_edges, new_edges = (
        create_local_table(spark, batch, "a bigint, b bigint") for batch in batches
    )
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(union_find(new_edges, union_find(initial_edges)), expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    assert_same_rows(simhash_components(docs), expected_groups(make_edge_case_rows()))
    assert simhash_components(make_documents(spark, [])).collect() == []


def test_keeps_exactly_one_row_per_duplicate_group(spark, as_if_large):
    generator = TextGenerator(2)
    original = generator.text(3000)
    near_duplicates = [
        (i, original.upper() if i % 2 else generator.edited(original, 1))
        for i in range(10, 40)
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark, [*near_duplicates, (None, original), *make_edge_case_rows()]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [10, 900, 903, 904, 905, 905, None, -(2**63), 2**63 - 1]
    assert_same_rows(deduplicated.select("doc_id"), zip(expected))
