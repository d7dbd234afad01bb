"""Language identification: logistic regression on TF-IDF character n-grams with temperature scaling."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.linear import FtrlSettings, fit_linear, compute_logits, softmax
from gleanery.llm.rows import PASSTHROUGH_COLUMN, pack_passthrough, unpack_passthrough
from gleanery.llm.sampling import bounded_sample, aggregate_per_class
from gleanery.llm.words import as_struct, map_texts, sanitize_text
from gleanery.ml.moments import collect_model_rows

UNDETERMINED = "und"
CHARS_AT_ONCE = 2**20
CALIBRATION_FRACTION = 0.2
TEMPERATURES = np.geomspace(0.05, 20, 241)
# Fibonacci hashing multiplier: 2 ** 32 divided by the golden ratio.
GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgrams:
    """Hashed character n-grams (lengths 1 to `longest`) of lower-cased text, weighted by `idf`."""

    longest: int = 3
    hash_bits: int = 16
    idf: np.ndarray | None = None

    def __call__(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's L2-normalized TF-IDF vector, using sublinear term frequencies."""
        for text in texts:
            indices, counts = self.count(text.as_py())
            values = (1 + np.log(counts.astype(np.float32))) * self.idf[indices]
            yield indices, values / np.linalg.norm(values)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes of the full text and their counts."""
        padded = f" {text.lower()} "
        if len(padded) <= CHARS_AT_ONCE:
            return np.unique(self._hashes(padded), return_counts=True)
        counts = np.zeros(2**self.hash_bits, np.int64)
        for start in range(0, len(padded), CHARS_AT_ONCE):
            hashes = self._hashes(padded[start : start + CHARS_AT_ONCE + self.longest])
            counts += np.bincount(hashes, minlength=len(counts))
        return np.flatnonzero(counts), counts[counts > 0]

    def _hashes(self, text: str) -> np.ndarray:
        """Hash the n-grams that start within the first `CHARS_AT_ONCE` characters."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        rolling_hash = np.zeros(len(code_points), np.uint32)
        hashes = []
        for offset in range(min(self.longest, len(code_points))):
            rolling_hash = rolling_hash[: len(code_points) - offset]
            rolling_hash = (
                rolling_hash ^ (rolling_hash >> 15) ^ code_points[offset:]
            ) * GOLDEN_RATIO_MULTIPLIER
            hashes.append(rolling_hash[:CHARS_AT_ONCE])
        return np.concatenate(hashes) >> (32 - self.hash_bits)


@dataclass(frozen=True)
class LanguageModel:
    """Model trained by `fit_language_model`. Its size is independent of the corpus size."""

    languages: list[str]
    grams: CharNgrams
    weights: np.ndarray
    temperature: float


def fit_language_model(
    examples_df: DataFrame,
    max_rows_per_language: int = 5000,
    vectorizer: CharNgrams = CharNgrams(),
    ftrl: FtrlSettings = FtrlSettings(),
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on rows of `text` and `lang`.

    Document frequencies are computed over all examples. The classifier is trained on a sample of at
    most `max_rows_per_language` distinct, untruncated texts per language, with 20% held out to
    calibrate the temperature. Rows with a null language or no letters are ignored; if no rows
    remain, the model has no languages.
    """
    valid_df = examples_df.select("text", "lang").filter(
        F.isnotnull("lang") & _has_letter("text")
    )
    n_features = 2**vectorizer.hash_bits
    sample_df = bounded_sample(valid_df, max_rows_per_language, seed, by="lang")
    languages = sorted(
        row.lang for row in collect_model_rows(sample_df.select("lang").distinct())
    )
    vectorizer = CharNgrams(
        vectorizer.longest, vectorizer.hash_bits, compute_idf(valid_df, vectorizer)
    )
    if not languages:
        return LanguageModel([], vectorizer, np.zeros((n_features, 1), np.float32), 1.0)

    one_hot_target = F.array(
        *[(F.col("lang") == language).cast("double") for language in languages]
    )
    sample_df = sample_df.withColumn("target", one_hot_target)
    # Keep each language's first example in the training set so even the rarest language is learned.
    min_draw = aggregate_per_class(sample_df, "lang", F.min("draw"))
    is_holdout = F.col("draw") > F.greatest(min_draw, F.lit(1 - CALIBRATION_FRACTION))
    weights = fit_linear(
        sample_df.filter(~is_holdout), vectorizer, n_features, len(languages), ftrl
    )
    temperature = _fit_temperature(sample_df.filter(is_holdout), vectorizer, weights)
    return LanguageModel(languages, vectorizer, weights, temperature)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score`, based only on each row's full `text`.

    Returns one row per input row, with the `keep` columns (all by default), without a shuffle.
    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    has no languages. Ties are broken by ascending language name. Result columns replace input
    columns of the same name. Empty input produces empty output.
    """
    broadcast_params = docs_df.sparkSession.sparkContext.broadcast(
        (model.grams.idf, model.weights)
    )
    max_n = model.grams.longest
    hash_bits = model.grams.hash_bits
    temperature = model.temperature

    def predict_language(texts: pa.Array) -> pa.Array:
        idf, weights = broadcast_params.value
        probs = softmax(
            compute_logits(texts, CharNgrams(max_n, hash_bits, idf), weights)
            / temperature
        )
        return as_struct({"place": probs.argmax(axis=1), "chance": probs.max(axis=1)})

    scored_df = docs_df.select(
        pack_passthrough(docs_df, keep),
        (_has_letter("text") & F.lit(bool(model.languages))).alias("known"),
        map_texts(predict_language, "place bigint, chance double", "text").alias(
            "best"
        ),
    )
    language = F.get(
        F.lit(model.languages).cast("array<string>"), F.col("best.place").cast("int")
    )
    return unpack_passthrough(
        scored_df.select(
            PASSTHROUGH_COLUMN,
            F.when(F.col("known"), language).otherwise(UNDETERMINED).alias("lang_pred"),
            F.when(F.col("known"), F.col("best.chance")).otherwise(0.0).alias("score"),
        )
    )


def compute_idf(docs_df: DataFrame, vectorizer: CharNgrams) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each hashed n-gram over all texts."""
    n_features = 2**vectorizer.hash_bits

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the document count.
        counts = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for text in batch[0]:
                counts[vectorizer.count(text.as_py())[0]] += 1
        yield pa.record_batch({"gram": np.flatnonzero(counts), "n": counts[counts > 0]})

    subtotals_df = docs_df.select(sanitize_text("text").alias("text")).mapInArrow(
        count_doc_frequencies, "gram long, n long"
    )
    totals = subtotals_df.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_features + 1)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def _fit_temperature(
    holdout_df: DataFrame, vectorizer: CharNgrams, weights: np.ndarray
) -> float:
    """Return the temperature that minimizes log loss on the holdout set.

    Applies label smoothing as if one additional example had been misclassified, so that perfect
    accuracy does not drive the temperature to zero.
    """
    n_examples = holdout_df.count()
    if not n_examples:
        return 1.0
    smoothing = 1 / (n_examples + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = compute_logits(batch["text"], vectorizer, weights)
            targets = (
                np.array(batch["target"].to_pylist()) * (1 - smoothing)
                + smoothing / logits.shape[1]
            )
            losses = [
                -(targets * np.log(softmax(logits / t) + 1e-300)).sum()
                for t in TEMPERATURES
            ]
            yield pa.record_batch({"temperature": TEMPERATURES, "loss": losses})

    sanitized_df = holdout_df.select(sanitize_text("text").alias("text"), "target")
    grouped_losses = sanitized_df.mapInArrow(
        compute_losses, "temperature double, loss double"
    ).groupBy("temperature")
    return min(
        grouped_losses.sum("loss").collect(), key=lambda row: row[::-1]
    ).temperature
