"""Tests for the source divergence audit against a reference that sums over every term."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np

from gleanery.llm import divergence, queries, sql
from gleanery.llm.count_trees import CountTrees
from gleanery.llm.divergence import audit_sources
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def reference_audit(rows, top_terms=200):
    counts_by_lang = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        lowered = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts_by_lang[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_frequencies(counts, vocab):
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    def chi_square_term(p, q, term):
        return (p[term] - q[term]) ** 2 // q[term]

    for lang, counts_by_source in counts_by_lang.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= 3]
        lang_freqs = smoothed_frequencies(
            sum(counts_by_source.values(), Counter()), vocab
        )
        source_freqs = {
            source: smoothed_frequencies(counts, vocab)
            for source, counts in counts_by_source.items()
        }
        for source, p in source_freqs.items():
            pairs = {
                o: sum(chi_square_term(p, q, t) for t in vocab)
                for o, q in source_freqs.items()
                if o != source
            }
            terms = {
                t: chi_square_term(p, lang_freqs, t)
                for t in vocab
                if counts_by_source[source][t] and p[t] > lang_freqs[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted((-value, item) for item, value in values.items())[
                    :limit
                ]
                for rank, (value, item) in enumerate(ranked, 1):
                    yield lang, source, part, item, -value, rank


def test_audit_matches_reference_sql(spark, data):
    assert_matches_sql(
        queries.source_divergence(spark, data), sql.SOURCE_DIVERGENCE, data
    )


def test_audit_matches_reference_with_many_blocks_source_groups_and_skew(
    spark, as_if_large
):
    text_gen = TextGenerator(1, "abcÄäß東", size=300)
    rows = [
        (i, text_gen.text(40), "xy"[i % 7 == 0], f"s{i % 3 and i % 11}")
        for i in range(300)
    ]
    audit_df = audit_sources(
        make_documents(spark, rows), 3, 9, terms_per_block=16, sources_per_team=4
    )
    assert_same_rows(audit_df, reference_audit(rows, top_terms=9))


def test_source_with_distinct_vocabulary_ranks_most_divergent(spark):
    text_gen = TextGenerator(2)
    rows = [(i, text_gen.text(200), "en", f"s{i % 4}") for i in range(80)]
    rows += [
        (100 + i, text_gen.text(200) + " JACKPOT!" * 30, "en", "spam")
        for i in range(20)
    ]
    top_rows = audit_sources(make_documents(spark, rows)).filter("rank = 1").collect()
    top_items = {(row.source, row.part): row.item for row in top_rows}
    assert top_items["spam", "term"] == "jackpot"
    assert {top_items[f"s{i}", "pair"] for i in range(4)} == {"spam"}


def test_count_trees_deduplicate_subtrees_and_aggregate_equal_pairs():
    counts = np.tile(np.random.default_rng(0).poisson(0.4, (5, 8)), 1000)[:, :-3]
    trees = CountTrees(counts)
    assert sum(len(children) for children, _ in trees.levels) < 200
    for left_row, right_row in permutations(range(5), 2):
        pair_counts = [
            ((left, right), n)
            for left, right, n in zip(*trees.meetings(left_row, right_row))
        ]
        assert pair_counts == sorted(
            Counter(filter(any, zip(counts[left_row], counts[right_row]))).items()
        )


def test_smoothed_frequencies_avoid_int64_overflow(spark):
    count, total = 7 * 10**12 + 1, 3 * 10**13 + 7
    df = spark.sql(f"SELECT {count} AS n, {total} AS total")
    expected = 1 + 10**9 * (count + 1) // total
    assert (
        df.select(divergence._smoothed_frequency("n", "total")).first()[0] == expected
    )
    assert divergence._smoothed_frequencies(np.array([count]), total).tolist() == [
        expected
    ]


def test_handles_edge_cases_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "12 34", "de", None),
        (2, "İx ÄB a_b", "en", "new"),
    ]
    rows += [(3, "tie İx ÄB", "en", "twin"), (3, "tie İx ÄB", "en", "twin too")] * 2
    audit_df = audit_sources(with_conflicting_columns(make_documents(spark, rows)))
    assert_same_rows(audit_df, reference_audit(rows))


def test_empty_input_returns_no_rows_and_empty_vocabulary_has_zero_divergence(spark):
    assert audit_sources(make_documents(spark, [])).collect() == []
    audit_df = audit_sources(
        make_documents(spark, [(1, None, None, "a"), (2, "", "", None)])
    )
    assert_same_rows(
        audit_df, [("", "a", "pair", "", 0, 1), ("", "", "pair", "a", 0, 1)]
    )
