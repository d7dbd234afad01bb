"""Tests for fuzzy line deduplication against an all-pairs reference implementation."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gleanery.llm import queries
from gleanery.llm.line_dedup import _join_buckets, dedup_lines
from gleanery.llm.minhash import MinHash
from gleanery.sources.tables import create_local_table
from gleanery.sources.workspace import stage
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    uses_python_workers,
    reference_connected_components,
    with_conflicting_columns,
)


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def compute_buckets(spark, lines):
    lines_df = create_local_table(
        spark, enumerate(lines), "line_id bigint, line string"
    )
    return {
        lines[i]: set(buckets)
        for i, buckets in MinHash().with_buckets(lines_df, []).collect()
    }


def reference_buckets(line, n_bands=10, rows_per_band=4):
    """Hash each band's index and minima by chaining XXH64, as Spark does for multiple columns."""
    encoded_shingles = (
        np.array([ord(char) % 2**16 for char in shingle], ">u2")
        for shingle in shingles(line)
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.tobytes(), 42) for shingle in encoded_shingles],
        np.uint64,
    )
    buckets = [xxh64_intdigest(np.int32(band).tobytes(), 42) for band in range(n_bands)]
    for shift in range(n_bands * rows_per_band):
        min_hash = (hashes << shift).view(np.int64).min()
        buckets[shift % n_bands] = xxh64_intdigest(
            min_hash.tobytes(), buckets[shift % n_bands]
        )
    return set(np.array(buckets, np.uint64).view(np.int64).tolist())


def find_similar_pairs(lines):
    """Return all pairs of lines with a Jaccard similarity of at least 0.8.

    Uses prefix filtering: such lines must share one of the rarest 20% of their shingles.
    """
    shingle_sets = {line: shingles(line) for line in lines}
    frequency = Counter(s for shingle_set in shingle_sets.values() for s in shingle_set)
    postings = defaultdict(list)
    for line, shingle_set in shingle_sets.items():
        for shingle in sorted(shingle_set, key=lambda s: (frequency[s], s))[
            : len(shingle_set) // 5 + 1
        ]:
            postings[shingle].append(line)
    candidates = {
        pair
        for posting_list in postings.values()
        for pair in combinations(posting_list, 2)
    }
    return [
        (a, b)
        for a, b in candidates
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]


def expected_texts(spark, rows):
    """Return the deduplicated rows expected from linking every similar pair that shares a bucket.

    Also asserts that at least 99% of similar pairs share a bucket.
    """
    lines = sorted(
        {line for _, text in rows for line in text.split("\n") if line.strip()}
    )
    buckets = compute_buckets(spark, lines)
    similar_pairs = find_similar_pairs(lines)
    edges = [(a, b) for a, b in similar_pairs if buckets[a] & buckets[b]]
    assert len(edges) >= 0.99 * len(similar_pairs) > 0
    roots = reference_connected_components(lines, edges)
    first_seen = {}
    result = []
    for doc_id, text in sorted(rows):
        occurrences = [(line, (doc_id, i)) for i, line in enumerate(text.split("\n"))]
        retained_lines = [
            x
            for x, pos in occurrences
            if not x.strip() or first_seen.setdefault(roots[x], pos) == pos
        ]
        result.append(
            (doc_id, "\n".join(retained_lines), len(occurrences) - len(retained_lines))
        )
    return result


def test_job_matches_reference_without_python_workers(spark, data):
    rows = queries.read_documents(spark, data)["doc_id", "text"].collect()
    result = queries.without_repeated_lines(spark, data)
    assert_same_rows(result, expected_texts(spark, rows))
    assert not uses_python_workers(result)


def test_large_buckets_preserve_edges_between_outliers(spark, as_if_large):
    generator = TextGenerator(4)
    lines = [generator.text(30), generator.text(45)]
    for _ in range(500):
        parent = generator.random.choice(generator.random.choice([lines, lines[:2]]))
        lines.append(generator.edited(parent, generator.random.randint(0, 3)))
    lines += [
        phrase * repeats
        for phrase in ("spam ", "buy it now ")
        for repeats in (5, 200, 900)
    ]
    generator.random.shuffle(lines)
    rows = [(i, "\n".join(lines[i : i + 3])) for i in range(0, len(lines), 3)]
    result = dedup_lines(make_documents(spark, rows)["doc_id", "text"], tile_lines=16)
    assert_same_rows(result, expected_texts(spark, rows))


def test_keeps_unrelated_lines_on_64_bit_hash_collision(spark):
    first = "an ordinary line"
    second = "wyzosaxe9EtVI9nx"
    assert xxh64_intdigest(first.encode(), 42) == xxh64_intdigest(second.encode(), 42)
    docs = make_documents(
        spark, [(1, first), (2, second), (3, f"{second}\n{first}\nend")]
    )
    expected = [(1, first, 0), (2, second, 0), (3, "end", 2)]
    assert_same_rows(dedup_lines(docs["doc_id", "text"]), expected)


def test_skewed_bucket_join_is_spread_across_partitions(spark, as_if_large):
    members = spark.range(8000).selectExpr(
        "xxhash64(id) AS line_id", "7 AS bucket", "8000 AS size"
    )
    buckets = create_local_table(
        spark, [(7, 8000, -1)], "bucket int, size int, pivot bigint"
    )
    joined = _join_buckets(stage(members), buckets, tile_lines=100)
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


def test_banding_has_high_recall_at_threshold(spark):
    generator, pairs = TextGenerator(5), []
    while len(pairs) < 1500:
        line = generator.text(generator.random.randint(15, 80))
        edited_line = generator.edited(line, len(line) // 130 + 1)
        if 0.8 <= jaccard(shingles(line), shingles(edited_line)) < 0.83:
            pairs.append((line, edited_line))
    buckets = compute_buckets(spark, [line for pair in pairs for line in pair])
    assert sum(bool(buckets[a] & buckets[b]) for a, b in pairs) >= 0.99 * len(pairs)


def test_signatures_match_reference_across_lengths_and_unicode_planes(spark):
    text = TextGenerator(3).text(400)
    lines = [text[:length] for length in range(1, 110)]
    lines += [text, f"{text} 🙂", "東京 é" * 30, "🙂𠮷\x00" * 20, "🙂"]
    assert compute_buckets(spark, lines) == {
        line: reference_buckets(line) for line in lines
    }


def test_signature_encodes_each_line_once(spark, capsys):
    lines = spark.range(3).selectExpr("id AS line_id", "repeat(string(id), 50) AS line")
    MinHash().with_buckets(lines, []).explain()
    assert capsys.readouterr().out.count("UTF-16BE") == 1


def test_min_aggregates_share_hashes_in_generated_code(spark, settings, capsys):
    settings({"spark.sql.adaptive.enabled": "false"})
    lines = spark.range(3).selectExpr("id AS line_id", "repeat(string(id), 50) AS line")
    MinHash().with_buckets(lines, []).explain("codegen")
    param_lists = re.findall(
        r"void \w+_doAggregate_m\w+\((.*)\)", capsys.readouterr().out
    )
    assert (
        len(param_lists) >= 40
        and max(params.count("long ") for params in param_lists) <= 1
    )


def test_banding_has_high_recall_for_short_lines_at_threshold(spark):
    generator = TextGenerator(2)
    texts = [(generator.text(25), 1 + i % 8) for i in range(4000)]
    pairs = [(text[: 5 * n + 7], text[: 4 * n + 7]) for text, n in texts]
    buckets = compute_buckets(spark, [line for pair in pairs for line in pair])
    assert sum(bool(buckets[a] & buckets[b]) for a, b in pairs) >= 0.99 * len(pairs)


def test_similarity_is_exact_and_counts_code_points(spark):
    pairs = [
        ("abcdefghijkl", "abcdefghijk"),
        ("🙂é東京🙂é東京xy", "🙂é東京🙂é東京xz"),
        ("ab", "abc"),
    ]
    pairs_df = create_local_table(spark, pairs, "x string, y string").withColumn(
        "line", F.col("x")
    )
    pairs_df = pairs_df.withColumns({name: MinHash().shingles(name) for name in "xy"})
    expected = [(a, jaccard(shingles(a), shingles(b))) for a, b in pairs]
    assert_same_rows(MinHash().with_similarity(pairs_df, "x", "y"), expected)


def test_bitmap_filter_accepts_pairs_at_threshold_and_rejects_unrelated_pairs(spark):
    text = "".join(map(chr, range(0x4E00, 0x5200)))
    similar_pairs = [(text[: 5 * n + 7], text[: 4 * n + 7]) for n in range(1, 60)]
    assert {jaccard(shingles(a), shingles(b)) for a, b in similar_pairs} == {0.8}
    left, right = (
        MinHash().bitmaps(
            create_local_table(spark, enumerate(lines), "line_id bigint, line string")
        )
        for lines in zip(*similar_pairs, (text[:100], text[100:200]))
    )
    candidates = (
        left.alias("x")
        .join(right.alias("y"), "line_id")
        .filter(MinHash().may_match("x", "y"))
    )
    assert_same_rows(
        candidates.select("line_id"), [(i,) for i in range(len(similar_pairs))]
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_line = TextGenerator(6).text(60_000)
    rows = [
        (None, "menu"),
        (2, f"menu\n\n \nbody\nmenu\n{long_line}!\n"),
        (1, f"menu\n\n{long_line}"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, *make_edge_case_rows()])
    )
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_removed_lines"]
    unchanged_rows = {(doc_id, text, 0) for doc_id, text, *_ in make_edge_case_rows()}
    expected = [
        (None, "", 1),
        (2, "\n \nbody\n", 3),
        (1, rows[2][1], 0),
        *unchanged_rows,
    ]
    assert_same_rows(result["doc_id", "text", "n_removed_lines"], expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []
