"""Sparse multinomial logistic regression on hashed text features.

Training uses follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., "Ad
Click Prediction: a View from the Trenches", 2013). In each epoch, every shard of the examples
trains from the same starting state in its own task, and the shards' updates are averaged.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.rows import stage_and_count, uniform
from gleanery.llm.words import CHUNK_BYTES, chunk_bounds, sanitize_text
from gleanery.sources.workspace import short_lived_shuffles

# Yields a sparse feature vector for each text, as distinct indexes and their values.
Featurizer = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]
# Limits the size of the model state that is collected to the driver and broadcast.
MAX_WEIGHTS = 2**24


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The learning rate is `alpha / (beta + sqrt(squared gradient sum))`."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01
    epochs: int = 3
    shard_rows: int = 2500

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from accumulated gradients and squared gradients; many are exactly 0."""
        z, grad_sq_sum = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def fit_linear(
    examples: DataFrame,
    featurize: Featurizer,
    n_features: int,
    n_classes: int,
    ftrl: FtrlSettings,
) -> np.ndarray:
    """Fit a feature-by-class weight matrix to rows of `text` and `target` (class probabilities)."""
    if n_features * n_classes > MAX_WEIGHTS:
        raise ValueError(f"{n_classes} classes need fewer than {n_features} features")
    shuffle_key = uniform(0, "text", "target").alias("draw")
    staged, n_examples = stage_and_count(
        examples.select(sanitize_text("text").alias("text"), "target", shuffle_key)
    )
    n_shards = max(ceil(n_examples / ftrl.shard_rows), 1)
    shards = staged.repartitionById(n_shards, (F.col("draw") * n_shards).cast("int"))
    state = np.zeros((2, n_features, n_classes), np.float32)
    for epoch in range(ftrl.epochs):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
        train_fn = partial(
            _train_partition, featurize=featurize, start=broadcast_state, ftrl=ftrl
        )
        shuffled = shards.sortWithinPartitions(uniform(epoch, "draw"))
        deltas = shuffled.mapInArrow(train_fn, "cell bigint, change double")
        with short_lived_shuffles(examples.sparkSession):
            delta_sums = (
                deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
            )
        broadcast_state.unpersist()
        state.reshape(-1)[delta_sums["cell"].to_numpy()] += (
            delta_sums["change"].to_numpy() / n_shards
        )
    return ftrl.weights(state)


def compute_logits(
    texts: pa.Array, featurize: Featurizer, weights: np.ndarray
) -> np.ndarray:
    """Return the per-class logits for each text."""
    logits = [values @ weights[indexes] for indexes, values in featurize(texts)]
    return np.array(logits, np.float64).reshape(len(texts), weights.shape[1])


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    featurize: Featurizer,
    start: Broadcast,
    ftrl: FtrlSettings,
) -> Iterator[pa.RecordBatch]:
    state = start.value.copy()
    for batch in batches:
        for begin, end in chunk_bounds(batch["text"], CHUNK_BYTES):
            targets = batch["target"][begin:end].to_pylist()
            for (indexes, values), target in zip(
                featurize(batch["text"][begin:end]), targets
            ):
                z, grad_sq_sum = active_state = state[:, indexes]
                weights = ftrl.weights(active_state)
                gradient = np.outer(values, softmax(values @ weights) - target)
                new_grad_sq_sum = grad_sq_sum + gradient**2
                sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / ftrl.alpha
                state[:, indexes] = z + gradient - sigma * weights, new_grad_sq_sum
    delta = (state - start.value).reshape(-1)
    changed_indexes = np.flatnonzero(delta)
    yield pa.record_batch(
        {"cell": changed_indexes, "change": delta[changed_indexes].astype(np.float64)}
    )
