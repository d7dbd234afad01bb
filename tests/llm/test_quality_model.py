"""Tests for the weakly supervised quality classifier."""

import math
import re
from zlib import crc32

import numpy as np
import pytest

from gleanery.llm import queries
from gleanery.llm.quality_model import (
    ABSTAIN,
    fit_label_model,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_label_model_recovers_accuracies_from_vote_agreement():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    coverage = np.array([0.5, 0.9, 1, 0.8, 1])
    labels = (rng.random((50_000, 1)) < 0.7).astype(int)
    votes = np.where(rng.random((50_000, 5)) < accuracies, labels, 1 - labels)
    votes = np.where(rng.random(votes.shape) < coverage, votes, ABSTAIN)

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.prior == pytest.approx([0.3, 0.7], abs=0.02)
    majority_vote = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    predictions = model.posterior(votes).argmax(axis=1)
    assert (predictions == labels[:, 0]).mean() > (
        majority_vote == labels[:, 0]
    ).mean() + 0.03


def test_scores_agree_with_held_out_labels(spark, data):
    labels = queries.read_corpus_table(spark, data, "labels")
    scored = queries.weak_label_quality(spark, data).join(labels, "doc_id").toPandas()
    keep_rates = scored.groupby("quality").kept.mean()
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.05


def test_label_model_is_fixed_point_of_reference_em_step():
    rows = [(0, 0, 2)] * 30 + [(1, 1, 1)] * 50 + [(1, 0, 1), (2, 1, 0), (0, 2, 0)] * 7
    model = fit_label_model(*np.unique(rows, axis=0, return_counts=True))

    def compute_posterior(votes, label):
        likelihoods = [
            [model.chances[h, vote, c] for h, vote in enumerate(votes)] for c in (0, 1)
        ]
        joint = [
            prior * math.prod(vote_probs)
            for prior, vote_probs in zip(model.prior, likelihoods)
        ]
        return joint[label] / sum(joint)

    for (heuristic, vote, label), probability in np.ndenumerate(model.chances):
        label_count = sum(compute_posterior(votes, label) for votes in rows)
        vote_count = sum(
            compute_posterior(votes, label)
            for votes in rows
            if votes[heuristic] == vote
        )
        pseudocount = {label: 1.0, ABSTAIN: 0.5}.get(vote, 0.1)
        assert probability == pytest.approx(
            (vote_count + pseudocount) / (label_count + 1.6)
        )
        assert model.prior[label] == pytest.approx((label_count + 1) / (len(rows) + 2))


def test_scorer_learns_to_reject_short_spam_and_matches_reference(spark):
    generator = TextGenerator(4)
    spam = [
        f"{word} " * count
        for word in ("$$$", "buy now", "CLICK")
        for count in range(5, 10)
    ]
    docs = make_documents(
        spark, enumerate(spam + [generator.text(3 + i % 15) for i in range(100)])
    )
    model = fit_quality_model(docs)
    for row in score_quality(docs, model).collect():
        words, logits = row.text.split(), 0
        for i, word in enumerate(words):
            shape = re.sub("[A-Z]+", "A", re.sub("[a-z]+", "a", word))
            repeat_mask = sum(
                lag for lag in (1, 2) if i >= lag and words[i - lag] == word
            )
            feature_indices = [
                crc32(word.encode(), 1) % 2**18,
                crc32(shape.encode(), 2) % 2**18,
                repeat_mask,
            ]
            logits += model.weights[feature_indices].sum(axis=0) / len(words)
        assert row.score == pytest.approx(
            1 / (1 + math.exp(logits[0] - logits[1])), rel=1e-4
        )
        assert row.kept == (row.doc_id >= len(spam))


def test_keeps_all_documents_in_clean_corpus(spark):
    generator = TextGenerator(3)
    docs = make_documents(spark, [(i, generator.text(60 + i)) for i in range(200)])
    model = fit_quality_model(docs, max_training_rows=100)
    assert score_quality(docs, model).where("kept").count() == 200


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    rows = score_quality(docs, fit_quality_model(docs)).collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        row["x`y"] == "theirs" for row in rows
    )
    assert all(
        0 < row.score <= 1 if (row.text or "").strip() else row.score == 0
        for row in rows
    )
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_empty_input_returns_neutral_model_and_no_rows(spark):
    model = fit_quality_model(make_documents(spark, []))
    assert score_quality(make_documents(spark, []), model).collect() == []
    assert (
        score_quality(make_documents(spark, [(1, "any text")]), model).first().score
        == 0.5
    )
