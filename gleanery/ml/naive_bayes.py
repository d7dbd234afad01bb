"""Gaussian naive Bayes. Fitting takes a single aggregation, and scoring needs no shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.ml.moments import Moments, pool_moments
from gleanery.ml.scaling import Scaler
from gleanery.sources import storage
from gleanery.sources.tables import create_local_table

# Fraction of the largest feature variance added to every variance, so that none is zero.
VARIANCE_SMOOTHING = 1e-9
# Maximum number of terms (classes * features) for which scoring compiles to one JVM expression.
MAX_INLINE_TERMS = 12


@dataclass(frozen=True)
class GaussianNB:
    """A fitted model holding each class's row count and feature distributions, in label order.

    With a `scaler`, the distributions are standardised and raw features are scaled when scoring.
    A model without classes predicts null.
    """

    label_type: str
    labels: list
    counts: list[int]
    means: list[list[float]]
    variances: list[list[float]]
    scaler: Scaler | None = None

    @classmethod
    def fit(
        cls,
        class_moments: Mapping[object, Moments],
        label_type: str,
        scaled: bool = False,
    ) -> "GaussianNB":
        """Fit the model from per-class moments. If `scaled` is true, also fit a scaler."""
        if not class_moments:
            return cls(label_type, [], [], [], [])
        labels = sorted(class_moments)
        groups = [class_moments[label] for label in labels]
        scaler = Scaler.fit(pool_moments(groups)) if scaled else None
        if scaler:
            groups = [scaler.scale_moments(group) for group in groups]
        smoothing = VARIANCE_SMOOTHING * (pool_moments(groups).variance.max() or 1.0)
        return cls(
            label_type,
            labels,
            [group.n for group in groups],
            [group.mean.tolist() for group in groups],
            [(group.variance + smoothing).tolist() for group in groups],
            scaler,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GaussianNB":
        """Load a model written by `save`."""
        params = storage.read_json(spark, path)
        return cls(
            **{**params, "scaler": params["scaler"] and Scaler(**params["scaler"])}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and scaler to a single JSON file at full precision."""
        storage.write_json(spark, path, asdict(self))

    def as_table(
        self, spark: SparkSession, label_col: str, feature_names: Sequence[str]
    ) -> DataFrame:
        """Return one row per class and feature, with `n_rows`, `prior`, `mean` and `variance`."""
        total = sum(self.counts)
        rows = [
            (label, feature, n, n / total, mean, variance)
            for label, n, *moments in zip(
                self.labels, self.counts, self.means, self.variances
            )
            for feature, mean, variance in zip(feature_names, *moments)
        ]
        schema = (
            "feature string, n_rows bigint, prior double, mean double, variance double"
        )
        return create_local_table(
            spark, rows, f"{label_col} {self.label_type}, {schema}"
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely class as `predicted`, and its posterior as `probability`.

        Ties go to the smaller label. Both columns are null where `features` is null.
        """
        prediction = self.classify(F.col("features"))
        return df.withColumns(
            {name: prediction[name] for name in ("predicted", "probability")}
        )

    def classify(self, features: Column) -> Column:
        """Return a struct of `predicted` and `probability` for an array of raw features."""
        scaled = self.scaler.scale(features) if self.scaler else features
        if not self.labels:
            best = F.lit(None).cast("struct<index: int, probability: double>")
        elif np.size(self.means) <= MAX_INLINE_TERMS:
            best = self._best_inline(scaled)
        else:
            best = self._best_in_batches(scaled)
        predicted = F.get(
            F.lit(self.labels).cast(f"array<{self.label_type}>"), best["index"]
        )
        return F.struct(
            predicted.alias("predicted"), best["probability"].alias("probability")
        )

    def log_weights(self) -> np.ndarray:
        """Return each class's joint log probability, evaluated at the class mean."""
        priors = np.array(self.counts) / sum(self.counts)
        return np.log(priors) - 0.5 * np.log(2 * np.pi * np.array(self.variances)).sum(
            axis=1
        )

    def _best_inline(self, features: Column) -> Column:
        """Score with a single Spark expression that inlines the model parameters as literals."""

        def score_class(
            log_weight: float, means: list[float], variances: list[float]
        ) -> Column:
            deltas = [features[i] - mean for i, mean in enumerate(means)]
            sq_distances = [
                delta * delta / var for delta, var in zip(deltas, variances)
            ]
            return log_weight - 0.5 * reduce(add, sq_distances)

        def compute_max_posterior(scores: Column) -> Column:
            top = F.array_max(scores)
            odds = F.transform(
                scores, lambda s: F.when(s == top, 1.0).otherwise(F.exp(s - top))
            )
            return 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)

        scores = F.array(
            *map(score_class, self.log_weights().tolist(), self.means, self.variances)
        )
        index = F.array_position(scores, F.array_max(scores)).cast("int") - 1
        # Bind the scores to a lambda argument so they are evaluated only once.
        probability = F.transform(F.array(scores), compute_max_posterior)[0]
        return F.struct(index.alias("index"), probability.alias("probability"))

    def _best_in_batches(self, features: Column) -> Column:
        """Score with NumPy in an Arrow UDF, for models too large to inline."""
        means = np.array(self.means)
        variances = np.array(self.variances)
        log_weights = self.log_weights()

        def predict_batch(vectors: pa.Array) -> pa.Array:
            x = np.full((len(vectors), means.shape[1]), np.nan)
            values = vectors.flatten().to_numpy(zero_copy_only=False)
            x[vectors.is_valid().to_numpy(zero_copy_only=False)] = values.reshape(
                -1, x.shape[1]
            )
            sq_distances = [
                np.square(x - mean) @ (1 / var) for mean, var in zip(means, variances)
            ]
            scores = log_weights - 0.5 * np.column_stack(sq_distances)
            top = scores.max(axis=1, keepdims=True)
            odds = np.exp(np.where(scores == top, 0.0, scores - top))
            columns = [scores.argmax(axis=1).astype(np.int32), 1 / odds.sum(axis=1)]
            null_mask = pa.array(np.isnan(x).any(axis=1))
            return pa.StructArray.from_arrays(
                columns, ["index", "probability"], mask=null_mask
            )

        return F.arrow_udf(predict_batch, "index int, probability double")(features)
