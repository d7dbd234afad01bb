"""Tests for document quality rules and host blocking."""

import re
from collections import Counter
from fractions import Fraction
from statistics import mean, pvariance

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import queries, sql
from gleanery.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    fit_beta_prior,
    compute_text_counts,
)
from gleanery.llm.words import Words
from gleanery.sources.tables import create_local_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        len(lines),
    )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.text("aab  \n\n\r\x0b#<é\u00a0\x1c🙂", max_size=60), min_size=1, max_size=6
    )
)
def test_text_counts_match_reference(texts):
    counts = compute_text_counts(Words(pa.array(texts)))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_job_matches_reference_sql(spark, data):
    assert_matches_sql(
        queries.host_quality_rules(spark, data), sql.QUALITY_VERDICTS, data
    )


def test_high_failure_rate_blocks_large_host_but_not_small_host(spark, as_if_large):
    generator = TextGenerator(1)
    host_counts = {f"good{i}": (i % 4, 20) for i in range(40)} | {
        "farm": (50, 60),
        "tiny": (2, 3),
    }
    pages = [
        ("too short" if page < n_failed else generator.text(60), "en", host)
        for host, (n_failed, n_docs) in host_counts.items()
        for page in range(n_docs)
    ]
    rows = apply_quality_rules(
        make_documents(spark, [(i, *p) for i, p in enumerate(pages)])
    ).collect()
    assert {row.source for row in rows if row.host_blocked} == {"farm"}
    assert all(
        row.kept == (not row.base_failed and row.source != "farm") for row in rows
    )
    rates = {row.source: row.host_failure_rate for row in rows}
    assert 0 < rates["good0"] < rates["tiny"] < 0.5 < rates["farm"] < 50 / 60


def test_host_rates_match_exact_method_of_moments(spark):
    host_counts = {"a": (1, 10), "b": (6, 12), "c": (2, 4), "d": (1, 20)}
    valid_text = TextGenerator(5).text(60)
    pages = [
        (i < n_failed, host)
        for host, (n_failed, n_docs) in host_counts.items()
        for i in range(n_docs)
    ]
    docs = make_documents(
        spark,
        [(0, "short" if failed else valid_text, "en", host) for failed, host in pages],
    )

    rates = [Fraction(*counts) for counts in host_counts.values()]
    mean_rate = mean(rates)
    mean_inverse_size = mean(Fraction(1, n_docs) for _, n_docs in host_counts.values())
    correlation = (
        pvariance(rates) / (mean_rate * (1 - mean_rate)) - mean_inverse_size
    ) / (1 - mean_inverse_size)
    concentration = 1 / correlation - 1
    expected = [
        (n_failed + mean_rate * concentration) / (n_docs + concentration)
        for n_failed, n_docs in host_counts.values()
    ]
    actual = apply_quality_rules(docs)["source", "host_failure_rate"].distinct()
    assert_same_rows(actual, zip(host_counts, map(float, expected)))


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 40, 20_000)
    n_failed = rng.binomial(n_docs, rng.beta(2, 8, len(n_docs)))
    hosts = create_local_table(
        spark, zip(n_docs.tolist(), n_failed.tolist()), "n_docs long, n_failed long"
    )
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.1)


def test_values_exactly_at_threshold_pass(spark):
    unique_words = [f"word{i}" for i in range(50)]
    word_lists = [
        unique_words[:49],
        unique_words,
        unique_words[:25] + ["echo"] * 25,
        unique_words[:24] + ["echo"] * 26,
    ]
    docs = make_documents(
        spark, [(i, " ".join(words), "en", None) for i, words in enumerate(word_lists)]
    )
    result = apply_quality_rules(docs)["doc_id", "base_failed", "kept"]
    expected = [(0, True, False), (1, False, True), (2, False, True), (3, True, False)]
    assert_same_rows(result, expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    result = apply_quality_rules(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    )
    expected = [
        (doc_id, *plain_counts(text), "theirs")
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(result.select("doc_id", *COUNT_COLUMNS, "`a.b`"), expected)
    for row in result.drop("text").collect():
        assert row.kept is (not row.failed_rules and not row.host_blocked)
        assert (row.host_failure_rate is None) == (row.source is None)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents(spark, [])).collect() == []
