"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a
document is compressed with both. Its *gain* is the size reduction from the toxic dictionary, in
eighths of its size under the non-toxic one. Gains above a calibrated threshold contribute to an
evidence score, which a calibrated logistic curve maps to a probability.

Most of the text in a toxic document is non-toxic, and labels don't locate the toxic spans. The
toxic dictionary is therefore trained only on windows that are far more frequent in toxic documents.

There are two window sizes, each with its own dictionaries: single words here, and multi-word spans
in `phrases`. A document's score is the higher of the two probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.compression import (
    compute_compression_gains,
    train_dictionary,
    train_contrastive_dictionary,
)
from gleanery.llm.phrases import FOLDS, PhraseModel, split_into_windows
from gleanery.llm.rows import pack_passthrough, uniform, unpack_passthrough
from gleanery.llm.sampling import bounded_sample
from gleanery.llm.words import Words, map_texts, sanitize_text
from gleanery.operators.partitioning import get_task_count
from gleanery.operators.ranking import top_per_key
from gleanery.sources.workspace import stage

MAX_GAIN = 8
CALIBRATION_FRACTION = 0.3
PRIOR_COEFFICIENTS = (2.5, -4.0)
# A window counts as toxic if it, or a prefix of one of these lengths, is at least MIN_LIFT times as
# frequent in toxic documents, with a log-likelihood ratio of at least MIN_SURPRISE.
STEM_LENGTHS = range(3, 8)
MIN_LIFT = 40
MIN_SURPRISE = 7.5


@dataclass(frozen=True)
class ToxicitySettings:
    """Training sample limits and the target false positive rate for non-toxic windows."""

    max_rows_per_label: int = 8000
    max_dictionary_windows: int = 100_000
    max_running_windows: int = 20_000
    false_alarm_rate: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class Calibration:
    """The `evidence` per gain, its mean over non-toxic windows (`chance`) and a logistic `curve`."""

    evidence: np.ndarray
    chance: float
    curve: np.ndarray

    def features(self, counts: np.ndarray) -> np.ndarray:
        """Return each text's log ratio of observed to expected evidence, plus an intercept column."""
        excess = np.log1p(counts @ self.evidence) - np.log1p(
            counts.sum(axis=1) * self.chance
        )
        return np.column_stack([excess, np.ones(len(counts))])

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return each text's toxicity probability from its gain counts, or 0 if it has no windows."""
        return _sigmoid(self.features(counts) @ self.curve) * counts.any(axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """The model fitted by `fit_toxicity`. Its size is independent of the corpus size."""

    toxic: bytes
    ordinary: bytes
    calibration: Calibration | None = None
    phrases: PhraseModel = PhraseModel()

    def gain_counts(self, texts: pa.Array) -> np.ndarray:
        """Return a histogram of window gains, from 0 to `MAX_GAIN`, for each text.

        Identical windows count at most twice, so a repeated spurious match can't inflate the score.
        """
        rows, codes, occurrences, windows = _count_windows(texts)
        gains = (
            compute_compression_gains(
                _add_delimiters(windows), self.toxic, self.ordinary
            )
            * MAX_GAIN
        )
        bins = rows * (MAX_GAIN + 1) + gains.astype(np.int64)[codes]
        counts = np.bincount(
            bins, np.minimum(occurrences, 2), len(texts) * (MAX_GAIN + 1)
        )
        return counts.astype(np.int64).reshape(len(texts), -1)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        word_scores = self.calibration.probability(self.gain_counts(texts))
        return pa.array(np.maximum(word_scores, self.phrases.probability(texts)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a classifier on the `text` of `docs`, joined on `doc_id` to `toxic` labels of 0 or 1.

    Samples at most `max_rows_per_label` whole documents per label and removes near-duplicates.
    The threshold and curve are calibrated on a holdout set, then the word dictionaries are
    retrained on the full sample. Null ids and labels are ignored, and a document with both labels
    is treated as toxic. With no training examples, every score is low.
    """
    labels_df = labels.filter(
        F.isnotnull("doc_id") & F.col("toxic").cast("int").isin(0, 1)
    )
    labels_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = bounded_sample(
        labels_df, settings.max_rows_per_label, settings.seed, by="toxic"
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    sample = stage(
        _deduplicate_sample(texts.join(F.broadcast(sampled_labels), "doc_id"))
    )
    is_holdout = F.col("draw") < CALIBRATION_FRACTION

    windows = F.explode(
        map_texts(_extract_window_lists, "array<string>", "text")
    ).alias("window")
    windows_df = sample.select("toxic", is_holdout.alias("aside"), windows)
    counts = stage(windows_df.groupBy("window", "toxic", "aside").count())
    model = _train_dictionaries(counts.filter("NOT aside"), settings)
    phrases = _train_phrase_model(sample.filter(~is_holdout), settings)
    model = _calibrate_model(
        replace(model, phrases=phrases), sample.filter(is_holdout), settings
    )
    final_model = _train_dictionaries(counts, settings)
    return replace(final_model, calibration=model.calibration, phrases=model.phrases)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    min_score: float = 0.7,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a toxicity `score` for each full `text`, and `predicted`, 1 if `score >= min_score`.

    Returns one row per input row with the `keep` columns (all by default), without a shuffle.
    Scores depend only on the text, and a null text or one without words scores 0. Output columns
    replace input columns of the same name. Empty input produces empty output.
    """
    score = map_texts(model.scores, "double", "text").alias("score")
    scored = docs.select(pack_passthrough(docs, keep), score)
    return unpack_passthrough(
        scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))
    )


def _count_windows(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the row, code and count of each text's distinct windows, plus the window vocabulary.

    A window is a whitespace-delimited token, lowercased and with punctuation replaced by spaces. In
    a wider window, spurious matches in nearby words would mask the few bytes saved on one insult.
    """
    words = Words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+", " "
    )
    windows = pc.ascii_trim_whitespace(normalized).dictionary_encode()
    vocab_size = max(len(windows.dictionary), 1)
    codes = windows.indices.to_numpy()[words.codes]
    keys, occurrences = np.unique(words.rows * vocab_size + codes, return_counts=True)
    return *np.divmod(keys, vocab_size), occurrences, windows.dictionary


def _extract_window_lists(texts: pa.Array) -> pa.Array:
    rows, codes, _, windows = _count_windows(texts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets, windows.take(codes))


def _add_delimiters(windows: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Wrap each window in delimiters. The longer leading one gives prefix matches more weight."""
    encoded = windows.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [b"\t %b " % text for text in encoded]


def _deduplicate_sample(sample: DataFrame, num_hashes: int = 4) -> DataFrame:
    """Drop near-duplicates: texts that share most of their five-word shingles with an earlier text.

    Otherwise every word of a heavily duplicated toxic document would look toxic. For each seed, a
    text is compared with the first text in its MinHash bucket.
    """

    def build_shingles(text_col: str) -> Column:
        def hash_shingles(words: Column) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
            return F.transform(
                starts, lambda start: F.xxhash64(F.slice(words, start, 5))
            )

        # Bind the words to a lambda argument so the text is split once, not once per shingle.
        return F.array_distinct(
            F.transform(F.array(F.split(text_col, r"\s+")), hash_shingles)[0]
        )

    sample = stage(top_per_key(sample, ["doc_id"], ["text"], 1).drop("position"))
    seeds = F.sequence(F.lit(1), F.lit(num_hashes))
    minhashes = F.transform(
        seeds,
        lambda seed: F.array_min(
            F.transform("own", lambda shingle: F.xxhash64(seed, shingle))
        ),
    )
    shingled = sample.withColumn("own", build_shingles("text"))
    buckets = stage(shingled.select("doc_id", F.explode_outer(minhashes).alias("key")))
    first_docs = buckets.groupBy("key").agg(
        F.min_by("doc_id", uniform(0, "doc_id")).alias("first")
    )
    pairs = (
        buckets.join(first_docs, "key").filter("doc_id != first").drop("key").distinct()
    )
    earlier_docs = sample.selectExpr("doc_id AS first", "text AS earlier").hint("merge")
    candidates = sample.join(F.broadcast(pairs), "doc_id").join(earlier_docs, "first")
    candidates = candidates.withColumn("own", build_shingles("text"))
    overlap = F.size(F.array_intersect("own", build_shingles("earlier"))) / F.size(
        "own"
    )
    duplicates = (
        candidates.groupBy("doc_id")
        .agg(F.max(overlap).alias("share"))
        .filter("share > 0.5")
    )
    deduplicated = sample.join(F.broadcast(stage(duplicates)), "doc_id", "anti")
    return deduplicated.repartition(get_task_count(sample.sparkSession), "doc_id")


def _train_dictionaries(counts: DataFrame, settings: ToxicitySettings) -> ToxicityModel:
    """Train both dictionaries from each window's document frequency per label."""
    n_pos = F.col("hits")
    n_neg = F.col("misses")
    count = F.col("count")
    label_counts = [
        F.sum(F.when(F.col("toxic") == label, count).otherwise(0)).alias(name)
        for label, name in ((True, "hits"), (False, "misses"))
    ]
    total_pos, total_neg = (
        (total or 0) + 1 for total in counts.agg(*label_counts).first()
    )
    pos_rate = total_pos / (total_pos + total_neg)
    llr = sum(
        F.coalesce(
            observed * F.log(observed / ((n_pos + n_neg) * expected_rate)), F.lit(0.0)
        )
        for observed, expected_rate in ((n_pos, pos_rate), (n_neg, 1 - pos_rate))
    )
    is_toxic_stem = (n_pos / total_pos >= MIN_LIFT * n_neg / total_neg) & (
        llr >= MIN_SURPRISE
    )
    padded = F.concat("window", F.lit(" "))
    stems = F.array_distinct(
        F.array(padded, *[F.substring(padded, 1, n) for n in STEM_LENGTHS])
    )
    stemmed = counts.withColumn("stem", F.explode(stems))
    toxic_stems = (
        stemmed.groupBy("stem").agg(*label_counts).filter(is_toxic_stem).select("stem")
    )
    toxic_df = (
        stemmed.filter("toxic").join(stage(toxic_stems), "stem").drop("stem").distinct()
    )

    def collect_top_windows(windows: DataFrame) -> list[bytes]:
        totals = windows.groupBy("window").agg(F.sum(count).alias("count"))
        top_windows = totals.orderBy(count.desc(), "window").limit(
            settings.max_dictionary_windows
        )
        return _add_delimiters(top_windows.toArrow()["window"])

    toxic = collect_top_windows(toxic_df)
    non_toxic = collect_top_windows(counts.filter("NOT toxic"))
    toxic_dict = train_dictionary(toxic)
    toxic_set = set(toxic)
    non_toxic_dict = train_contrastive_dictionary(
        [w for w in non_toxic if w not in toxic_set], toxic_dict
    )
    return ToxicityModel(toxic_dict, non_toxic_dict)


def _train_phrase_model(sample: DataFrame, settings: ToxicitySettings) -> PhraseModel:
    """Train on at most `max_running_windows` windows per label, assigning folds by document."""

    def extract_windows(texts: pa.Array) -> pa.Array:
        return pa.array(split_into_windows(texts), pa.list_(pa.binary()))

    fold = F.when(F.col("toxic"), F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS))).otherwise(
        FOLDS
    )
    window = F.explode(map_texts(extract_windows, "array<binary>", "text"))
    windows = sample.select("toxic", fold.alias("fold"), window.alias("window"))
    sampled_windows = bounded_sample(
        windows, settings.max_running_windows, settings.seed, by="toxic"
    )
    table = sampled_windows.toArrow().sort_by("draw")
    *toxic_folds, non_toxic = (
        table.filter(pc.field("fold") == fold_id)["window"].to_pylist()
        for fold_id in range(FOLDS + 1)
    )
    return PhraseModel.trained(toxic_folds, non_toxic)


def _calibrate_model(
    model: ToxicityModel, examples: DataFrame, settings: ToxicitySettings
) -> ToxicityModel:
    """Choose the gain threshold that meets `false_alarm_rate`, and fit the logistic curve.

    At or above the threshold, a gain's evidence is the log ratio of its toxic to non-toxic frequency.
    """

    def compute_gain_stats(texts: pa.Array) -> pa.Array:
        gain_stats = np.column_stack(
            [model.gain_counts(texts), model.phrases.highest_gains(texts)]
        )
        return pa.array(gain_stats.tolist(), pa.list_(pa.int64()))

    stats_df = examples.withColumn(
        "text", map_texts(compute_gain_stats, "array<bigint>", "text")
    )
    table = stats_df.toArrow().sort_by("doc_id")
    gain_stats = np.array(table["text"].to_pylist(), np.int64).reshape(-1, MAX_GAIN + 2)
    counts = gain_stats[:, :-1]
    phrase_gains = gain_stats[:, -1]
    is_toxic = table["toxic"].to_numpy()
    false_alarm_rate = settings.false_alarm_rate

    def estimate_gain_rates(histograms: np.ndarray) -> np.ndarray:
        """Return smoothed gain frequencies. An unseen gain gets the same rate under both labels."""
        return histograms.sum(axis=0) / max(histograms.sum(), 1) + 0.5 / max(
            counts.sum(), 1
        )

    non_toxic_rates = estimate_gain_rates(counts[~is_toxic])
    tail_probs = non_toxic_rates[::-1].cumsum()[::-1]
    log_ratios = np.maximum(
        np.log(estimate_gain_rates(counts[is_toxic]) / non_toxic_rates), 0
    )
    evidence = np.maximum.accumulate(
        np.where(tail_probs <= false_alarm_rate, log_ratios, 0)
    )
    initial = Calibration(
        evidence, non_toxic_rates @ evidence, np.array(PRIOR_COEFFICIENTS)
    )
    # The sample is stratified by label, so reweight rows to the true class proportions.
    weights = table["population"].to_numpy() / np.where(
        is_toxic, is_toxic.sum(), (~is_toxic).sum()
    )
    weights *= len(weights) / max(weights.sum(), 1)
    fitted = replace(
        initial, curve=_fit_logistic_curve(initial.features(counts), is_toxic, weights)
    )
    phrases = model.phrases.calibrated(
        phrase_gains, is_toxic, weights, false_alarm_rate
    )
    return replace(model, calibration=fitted, phrases=phrases)


def _fit_logistic_curve(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, regularised towards a conservative prior for small samples."""
    prior = np.array(PRIOR_COEFFICIENTS)
    l2_penalty = 0.5
    # This upper bound on the Hessian guarantees descent, even if the classes are separable.
    inverse_hessian = np.linalg.inv(
        features.T * weights @ features / 4 + l2_penalty * np.eye(2)
    )
    coefficients = prior.copy()
    for _ in range(2000):
        errors = weights * (_sigmoid(features @ coefficients) - labels)
        coefficients -= inverse_hessian @ (
            features.T @ errors + l2_penalty * (coefficients - prior)
        )
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
