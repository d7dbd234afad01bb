"""Tests for language identification and its underlying classifier and sampler."""

import math
from collections import Counter
from dataclasses import replace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gleanery.llm import language_id, queries
from gleanery.llm.language_id import (
    CharNgrams,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from gleanery.llm.linear import FtrlSettings, compute_logits, softmax
from gleanery.llm.sampling import bounded_sample, is_held_out
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_held_out_predictions_are_accurate_without_label_leakage(spark, data, tmp_path):
    docs_df = queries.read_corpus_table(spark, data, "documents")
    masked_lang = F.when(is_held_out("doc_id"), "xx").otherwise(F.col("lang"))
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = (
        queries.document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .collect()
    )
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99
    assert all(row.lang_pred != "xx" and 0 <= row.score <= 1 for row in rows)


def test_temperature_scaling_calibrates_confidence_to_label_noise(spark):
    generators = {
        "ab": TextGenerator(1, "abcdefgh"),
        "ελ": TextGenerator(2, "αβγδεζηθ"),
    }
    langs = list(generators)
    # Deliberately mislabel 20% of the rows.
    rows = [
        (i, generators[langs[i % 2]].text(40), langs[(i + (i % 5 == 0)) % 2])
        for i in range(3000)
    ]
    model = fit_language_model(
        make_documents(spark, rows), ftrl=FtrlSettings(l1=0.05, shard_rows=800)
    )
    unseen_texts = pa.array([generators["ab"].text(40) for _ in range(200)])
    probabilities = softmax(
        compute_logits(unseen_texts, model.grams, model.weights) / model.temperature
    )
    assert probabilities[:, 0].mean() == pytest.approx(0.8, abs=0.05)
    seen_mask = model.grams.idf < model.grams.idf.max()
    assert 0 < np.count_nonzero(model.weights[seen_mask, 0]) < seen_mask.sum()


def test_idf_uses_all_documents_and_rare_language_is_learned(spark):
    common_gen = TextGenerator(1)
    rare_gen = TextGenerator(2, "あいうえおかきくけこ")
    rows = [
        *((i, common_gen.text(30), "en") for i in range(300)),
        (300, rare_gen.text(30), "ja"),
    ]
    model = fit_language_model(make_documents(spark, rows), max_rows_per_language=10)
    feature_indices = np.concatenate(
        [CharNgrams().count(text)[0] for _, text, _ in rows]
    )
    doc_freqs = np.bincount(feature_indices, minlength=2**16)
    assert model.grams.idf == pytest.approx(1 + np.log(302 / (1 + doc_freqs)), rel=1e-5)
    mixed_text = f"{common_gen.text(300)} {rare_gen.text(30_000)}"
    test_df = make_documents(
        spark, enumerate([common_gen.text(20), rare_gen.text(20), mixed_text])
    )
    predictions_df = identify_languages(test_df, model)["doc_id", "lang_pred"]
    assert_same_rows(predictions_df, [(0, "en"), (1, "ja"), (2, "ja")])


def test_chunking_long_text_preserves_ngram_counts(monkeypatch):
    text = TextGenerator(1).text(200)
    unchunked = CharNgrams().count(text)
    monkeypatch.setattr(language_id, "CHARS_AT_ONCE", 7)
    assert np.array_equal(CharNgrams().count(text), unchunked)
    assert unchunked[1].sum() == 3 * (len(text) + 2) - 3


def test_sample_fills_quota_and_is_deterministic_and_deduplicated(spark):
    df = spark.range(9000).selectExpr("greatest(id, 3000) AS x", "id > 8990 AS rare")
    sample_df = bounded_sample(df, 100, seed=1, by="rare")
    sizes = dict(sample_df.groupBy("rare").agg(F.count_distinct("x")).collect())
    assert sizes == {True: 9, False: 100} and sample_df.count() == 109
    assert_same_rows(
        bounded_sample(df.repartition(7), 100, 1, "rare"), sample_df.collect()
    )


def test_sample_counts_heavily_duplicated_row_once(spark):
    df = spark.range(1_001_000).selectExpr("least(id, 1000) AS x")
    assert bounded_sample(df, 5000, seed=0).count() == 1001
    distinct_sample_df = bounded_sample(df.distinct(), 50, seed=0).select("x")
    assert_same_rows(bounded_sample(df, 50, seed=0).select("x"), distinct_sample_df)


def test_learns_language_from_few_heavily_duplicated_texts(spark):
    common_gen = TextGenerator(1)
    rare_gen = TextGenerator(2, "あいうえおかきくけこ")
    rare_df = make_documents(spark, [(i, rare_gen.text(8), "ja") for i in range(5)])
    duplicates_df = rare_df.withColumn(
        "doc_id", F.expr("explode(sequence(1L, 20000L))")
    )
    docs_df = make_documents(
        spark, [(i, common_gen.text(30)) for i in range(300)]
    ).union(duplicates_df)
    model = fit_language_model(docs_df, max_rows_per_language=20)
    assert {row.lang_pred for row in identify_languages(rare_df, model).collect()} == {
        "ja"
    }


def test_scores_match_reference_and_ties_break_by_language_name(spark):
    def hash_ngram(ngram):
        value = 0
        for character in ngram:
            value = (value ^ value >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
        return value >> 16

    rng = np.random.default_rng(0)
    texts = ["a", "Aa aa İx", TextGenerator(1, "aßç東").text(300)]
    idf = rng.uniform(1, 5, 2**16)
    weights = rng.normal(size=(2**16, 3))
    model = LanguageModel(
        ["de", "en", "ja"], CharNgrams(idf=idf), weights, temperature=0.7
    )
    for row in identify_languages(
        make_documents(spark, enumerate(texts)), model
    ).collect():
        text = f" {row.text.lower()} "
        counts = Counter(
            hash_ngram(text[i : i + n])
            for n in (1, 2, 3)
            for i in range(len(text) - n + 1)
        )
        tfidf = {
            bucket: (1 + math.log(count)) * idf[bucket]
            for bucket, count in counts.items()
        }
        scores = sum(value * weights[bucket] for bucket, value in tfidf.items())
        exp_logits = np.exp(scores / math.hypot(*tfidf.values()) / 0.7)
        assert row.lang_pred == model.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-5)
    tied_df = identify_languages(
        make_documents(spark, [(1, "a")]), replace(model, weights=0 * weights)
    )
    assert tied_df.first().lang_pred == "de"


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*make_edge_case_rows(), (1, "12 ½ 🙂 _", "xx")])
    )
    rows = identify_languages(docs_df, fit_language_model(docs_df)).collect()
    assert len(rows) == len(make_edge_case_rows()) + 1 and all(
        row.target == "theirs" for row in rows
    )
    for row in rows:
        if any(character.isalpha() for character in row.text or ""):
            assert row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_model(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), model).collect() == []
    assert (
        identify_languages(make_documents(spark, [(1, "words")]), model)
        .first()
        .lang_pred
        == "und"
    )
