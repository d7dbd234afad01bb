"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics each vote clean or junk on a document, or abstain. Expectation-maximisation
estimates the reliability of each heuristic from their agreement across the corpus (Dawid and Skene,
1979). The resulting posterior labels train a linear classifier on hashed features, which can also
score texts on which all heuristics abstain.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.linear import FtrlSettings, fit_linear, compute_logits, softmax
from gleanery.llm.quality_rules import compute_text_counts
from gleanery.llm.rows import pack_passthrough, unpack_passthrough
from gleanery.llm.sampling import bounded_sample
from gleanery.llm.words import Words, map_texts

JUNK, CLEAN, ABSTAIN = range(3)
N_FEATURES = 2**18
# Pseudocount of neutral words used to smooth each text's ratios, so that shorter texts need
# stronger evidence to trigger a vote.
NEUTRAL_WORDS = 8


class Heuristic(NamedTuple):
    """The ratio ranges that vote junk or clean, and a `neutral` smoothing prior outside both."""

    neutral: float
    junk: tuple[float, float]
    clean: tuple[float, float] = (inf, inf)

    def vote(self, ratios: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return `JUNK`, `CLEAN` or `ABSTAIN` for each text based on its smoothed ratio."""
        smoothed = (n_words * ratios + NEUTRAL_WORDS * self.neutral) / (
            n_words + NEUTRAL_WORDS
        )
        in_range = [
            (low <= smoothed) & (smoothed <= high)
            for low, high in (self.junk, self.clean)
        ]
        return np.select(in_range, [JUNK, CLEAN], ABSTAIN)


# The absence of one specific defect is weak evidence, so detectors of such defects never vote
# clean. Otherwise, their combined votes would outweigh the evidence of any other defect.
HEURISTICS = {
    "symbols": Heuristic(0, junk=(0.25, inf)),
    "letters": Heuristic(0.95, junk=(0, 0.8)),
    "capitals": Heuristic(0, junk=(0.5, 1)),
    "plain_words": Heuristic(0.8, junk=(0, 0.55)),
    "stutter": Heuristic(0, junk=(0.2, 1)),
    "full_stops": Heuristic(0.045, junk=(0, 0.02), clean=(0.05, 1)),
    "repeated_phrases": Heuristic(0.2, junk=(0.5, 1), clean=(0, 0.15)),
    "commonest_word": Heuristic(0.11, junk=(0.25, 1), clean=(0, 0.1)),
}


@dataclass(frozen=True)
class LabelModel:
    """Class priors and class-conditional vote probabilities, `chances[heuristic, vote, class]`."""

    prior: np.ndarray
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probabilities of junk and clean for each row of votes."""
        log_likelihood = np.log(self.chances[np.arange(votes.shape[1]), votes]).sum(
            axis=1
        )
        return softmax(np.log(self.prior) + log_likelihood)

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each heuristic when it does not abstain."""
        joint_probs = (self.chances * self.prior)[:, [JUNK, CLEAN]]
        return np.trace(joint_probs, axis1=1, axis2=2) / joint_probs.sum(axis=(1, 2))


@dataclass(frozen=True)
class QualityModel:
    """The parameters learned by `fit_quality_model`. Model size is independent of corpus size."""

    labels: LabelModel
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    max_training_rows: int = 20_000,
    ftrl: FtrlSettings = FtrlSettings(),
    seed: int = 0,
) -> QualityModel:
    """Fit a model that classifies documents as clean or junk using only their `text`.

    The label model is fitted to the votes on all documents, aggregated to one count per vote
    pattern. The classifier is fitted to at most `max_training_rows` distinct, untruncated texts.
    Both ignore texts on which all heuristics abstain, such as null and empty ones. If no other
    texts remain, all scores are 0.5.
    """
    patterns = (
        docs.select(_votes_column("text").alias("votes"))
        .groupBy("votes")
        .count()
        .toArrow()
    )
    votes = np.array(patterns["votes"].to_pylist(), np.int64).reshape(
        -1, len(HEURISTICS)
    )
    label_model = fit_label_model(votes, patterns["count"].to_numpy())

    def compute_posteriors(texts: pa.Array) -> pa.Array:
        batch_votes = compute_heuristic_votes(texts)
        all_abstain = (batch_votes == ABSTAIN).all(axis=1)
        return pa.array(
            label_model.posterior(batch_votes).tolist(),
            pa.list_(pa.float64()),
            mask=all_abstain,
        )

    sample = bounded_sample(docs.select("text"), max_training_rows, seed)
    examples = sample.withColumn(
        "target", map_texts(compute_posteriors, "array<double>", "text")
    )
    weights = fit_linear(
        examples.filter(F.isnotnull("target")), word_features, N_FEATURES, 2, ftrl
    )
    return QualityModel(label_model, weights)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `score`, the probability that the full `text` is clean, and `kept` (`score >= min_score`).

    Returns one row per input row with the `keep` columns (all by default), without a shuffle.
    Null texts and texts without words score 0. Identical texts get identical scores. Output columns
    replace input columns of the same name. Empty input returns an empty DataFrame.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> pa.Array:
        has_words = np.asarray(pc.not_equal(pc.ascii_ltrim_whitespace(texts), ""))
        return pa.array(
            softmax(compute_logits(texts, word_features, weights.value))[:, CLEAN]
            * has_words
        )

    scored = docs.select(
        pack_passthrough(docs, keep),
        map_texts(score_batch, "double", "text").alias("score"),
    )
    return unpack_passthrough(scored.withColumn("kept", F.col("score") >= min_score))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9, max_iter: int = 500
) -> LabelModel:
    """Run expectation-maximisation on vote patterns and their counts, initialised by majority vote.

    Each heuristic gets a pseudocount of one correct vote per class. This prevents label switching
    and keeps all probabilities above zero, even in a corpus without junk.
    """
    one_hot = np.eye(3)[votes]
    class_votes = one_hot[:, :, [JUNK, CLEAN]].sum(axis=1)
    counts = np.where(class_votes.any(axis=1), counts, 0)
    posterior = softmax(class_votes)
    pseudocounts = np.array([[1.0, 0.1], [0.1, 1.0], [0.5, 0.5]])
    for _ in range(max_iter):
        class_counts = posterior * counts[:, None]
        vote_counts = np.einsum("phv,pc->hvc", one_hot, class_counts) + pseudocounts
        prior = (class_counts.sum(axis=0) + 1) / (class_counts.sum() + 2)
        model = LabelModel(prior, vote_counts / vote_counts.sum(axis=1, keepdims=True))
        previous = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - previous).max(initial=0) < tolerance:
            break
    return model


def compute_heuristic_votes(texts: pa.Array) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per entry in `HEURISTICS`."""
    words = Words(texts)
    counts = compute_text_counts(words)
    letter_counts = pc.utf8_length(
        pc.replace_substring_regex(words.distinct, r"\PL+", "")
    )
    rows, _, frequencies = words.frequencies()
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, rows, frequencies)
    heuristic_counts = {
        "symbols": counts["n_symbols"],
        "capitals": words.total(pc.utf8_is_upper(words.distinct)),
        "plain_words": words.total(pc.utf8_is_alpha(words.distinct)),
        "full_stops": words.total(pc.ends_with(words.distinct, ".")),
        "repeated_phrases": counts["n_repeat_words"],
        "stutter": words.per_text(words.rows[1:][np.diff(words.keys()) == 0]),
        "commonest_word": max_frequencies,
    }
    ratios = {
        name: count / np.maximum(words.counts, 1)
        for name, count in heuristic_counts.items()
    }
    ratios["letters"] = words.total(letter_counts) / np.maximum(counts["word_chars"], 1)
    votes = [
        heuristic.vote(ratios[name], words.counts)
        for name, heuristic in HEURISTICS.items()
    ]
    return np.column_stack(votes)


def word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse vector of feature indexes and relative frequencies for each text.

    The features are hashed words, hashed word shapes and repeats of the previous two words.
    """
    words = Words(texts)
    shapes = words.distinct
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0")):
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    keys = np.concatenate([[-1, -1], words.keys()])
    repeat_flags = (keys[2:] == keys[1:-1]) + 2 * (keys[2:] == keys[:-2])
    features = np.column_stack(
        [
            _hashes(words.distinct, 1)[words.codes],
            _hashes(shapes.dictionary, 2)[shapes.indices.to_numpy()][words.codes],
            repeat_flags,
        ]
    )
    for text_features in np.split(features, np.cumsum(words.counts)[:-1]):
        indexes, counts = np.unique(text_features, return_counts=True)
        yield indexes, (counts / max(len(text_features), 1)).astype(np.float32)


def _hashes(strings: pa.Array, seed: int) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array([crc32(string, seed) for string in encoded], np.int64) % N_FEATURES


def _votes_column(text_col: str) -> Column:
    def compute_votes(texts: pa.Array) -> pa.Array:
        return pa.array(compute_heuristic_votes(texts).tolist(), pa.list_(pa.int8()))

    return map_texts(compute_votes, "array<tinyint>", text_col)
