"""Tests for compression-based toxicity scoring. The insults are synthetic nonsense words."""

import math
import re
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from gleanery.llm import queries
from gleanery.llm.sampling import is_held_out
from gleanery.llm.toxicity import fit_toxicity, score_toxicity
from gleanery.sources.tables import create_local_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

INSULTS = ["blorptwit", "snargle", "quibnox", "dravvel", "muzzgrub", "zonkhead"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(generator, word_count):
    words = generator.words(word_count) + generator.random.sample(INSULTS, 3)
    return " ".join(generator.random.sample(words, len(words)))


def reference_score(text, model):
    """Compute the expected toxicity score by compressing each text window separately."""

    def compressed_size(window, dictionary):
        params = zstandard.ZstdCompressionParameters.from_level(
            6, source_size=256, dict_size=len(dictionary), min_match=5, write_dict_id=0
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            dictionary, zstandard.DICT_TYPE_RAWCONTENT
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )
        return len(compressor.compress(window + bytes(24)))

    overhead = compressed_size(model.toxic[-16:], model.toxic) - 1
    evidence = []
    for word, count in Counter(re.findall("[a-z]+", text.lower())).items():
        toxic_size, benign_size = (
            compressed_size(f"\t {word} ".encode(), d)
            for d in (model.toxic, model.ordinary)
        )
        savings_ratio = min(
            max((benign_size - toxic_size) / max(benign_size - overhead, 1), 0), 1
        )
        evidence += [model.calibration.evidence[int(8 * savings_ratio)]] * min(count, 2)
    slope, offset = model.calibration.curve
    log_ratio = math.log(
        (1 + sum(evidence)) / (1 + len(evidence) * model.calibration.chance)
    )
    return 1 / (1 + math.exp(-slope * log_ratio - offset))


@pytest.fixture(scope="module")
def scored(spark, data):
    return queries.toxicity_scores(spark, data).collect()


def test_holdout_meets_false_positive_and_recall_thresholds(spark, data, scored):
    labels = dict(
        queries.read_corpus_table(spark, data, "labels")["doc_id", "toxic"].collect()
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    assert outcomes.count((0, 1)) <= 0.01 * len(outcomes)
    assert outcomes.count((1, 1)) >= 0.7 * (
        outcomes.count((1, 1)) + outcomes.count((1, 0))
    )


def test_holdout_labels_and_metadata_do_not_leak_into_scores(
    spark, data, scored, tmp_path
):
    flipped_label = F.when(is_held_out("doc_id"), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    blank_metadata = dict.fromkeys(("lang", "source"), F.lit(""))
    overrides = {"labels": {"toxic": flipped_label}, "documents": blank_metadata}
    for name, columns in overrides.items():
        df = queries.read_corpus_table(spark, data, name)
        df.withColumns(columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scored)


def test_detects_insults_at_any_position_without_overfitting_to_near_duplicates(spark):
    generator = TextGenerator(7)
    benign_text = TextGenerator(8).text(150)
    texts = [
        make_toxic_text(generator, 100) if i % 6 == 0 else generator.text(100)
        for i in range(600)
    ]
    texts += [
        f"{generator.edited(benign_text, 1)} {INSULTS[0]} {INSULTS[1]}"
        for _ in range(200)
    ]
    labels_df = create_local_table(
        spark, [(i, int(i % 6 == 0 or i >= 600)) for i in range(800)], LABEL_SCHEMA
    )
    model = fit_toxicity(make_documents(spark, enumerate(texts)), labels_df)

    long_text = generator.text(20_000)
    cases = [
        (f"{long_text} {make_toxic_text(generator, 20)}", 1),
        ("SNARGLE, you (Quibnox)!", 1),
        (long_text, 0),
    ]
    cases += [("snargle, snargle", 1), (benign_text, 0)] + [
        (generator.text(30), 0) for _ in range(50)
    ]
    docs_df = make_documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    expected = [(i, label) for i, (_, label) in enumerate(cases)]
    assert_same_rows(score_toxicity(docs_df, model)["doc_id", "predicted"], expected)
    for row in score_toxicity(
        docs_df.filter("doc_id IN (1, 3, 4, 5)"), model
    ).collect():
        assert row.score == pytest.approx(reference_score(row.text, model))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    labels = [
        (900, 1),
        (901, 0),
        (904, 0),
        (905, 0),
        (905, 1),
        (903, None),
        (None, 1),
        (5, 1),
    ]
    model = fit_toxicity(
        docs_df,
        with_conflicting_columns(create_local_table(spark, labels, LABEL_SCHEMA)),
    )
    rows = score_toxicity(docs_df, model).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.window == "theirs" for row in rows
    )
    assert all(
        0 < row.score <= 1 if (row.text or "").strip() else row.score == 0
        for row in rows
    )


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity(
        make_documents(spark, []), create_local_table(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []
    assert (
        score_toxicity(make_documents(spark, [(1, INSULTS[0])]), model)
        .first()
        .predicted
        == 0
    )


@pytest.mark.parametrize("space", [" ", ""])
def test_detects_toxic_phrase_of_benign_words_with_or_without_spaces(spark, space):
    def make_text(inserted_words, word_count=100):
        words = generator.words(word_count)
        position = generator.random.randrange(word_count)
        return space.join(words[:position] + inserted_words + words[position:])

    def make_shuffled_text():
        words = generator.words(100) + phrase
        return space.join(generator.random.sample(words, len(words)))

    generator = TextGenerator(11)
    phrase = generator.words(6)
    texts = [
        make_text(phrase) if i % 4 == 0 else make_shuffled_text() for i in range(600)
    ]
    labels_df = create_local_table(
        spark, [(i, int(i % 4 == 0)) for i in range(600)], LABEL_SCHEMA
    )
    model = fit_toxicity(make_documents(spark, enumerate(texts)), labels_df)

    cases = [(make_text(phrase), 1) for _ in range(100)] + [
        (make_shuffled_text(), 0) for _ in range(100)
    ]
    cases += [
        (make_text(phrase, 20_000), 1),
        (make_text([], 20_000), 0),
        (space.join(phrase).upper(), 1),
    ]
    docs_df = make_documents(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    rows = score_toxicity(docs_df, model).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [label for _, label in cases]
    for row in rows[90:110]:
        phrase_score = model.phrases.precision * (space.join(phrase) in row.text)
        assert row.score == pytest.approx(
            max(reference_score(row.text, model), phrase_score)
        )
