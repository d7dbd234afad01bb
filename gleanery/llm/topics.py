"""Unsupervised topic clustering with spherical k-means on hashed TF-IDF vectors.

Each full text is reduced once to a *sketch* of `SKETCH_DIM` signed bytes, and clustering reads only
the sketches. Each language's mean direction is projected out, since the clusters would otherwise
just reproduce the languages. All sums are over integers, so topic assignments are deterministic
regardless of partitioning or task retries.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.sampling import bounded_sample
from gleanery.llm.words import (
    CHUNK_BYTES,
    Words,
    as_struct,
    chunk_bounds,
    map_texts,
    sanitize_text,
)

# Hash bucket counts for words and languages, which bound the model size for any corpus.
N_TERMS, N_STRATA = 2**18, 2**10
SKETCH_DIM = 256
SKETCH_NORM, POINT_NORM = 127, 4096
# Number of sketches upcast to float64 at a time, regardless of batch size.
SLICE_ROWS = 1024


@dataclass(frozen=True)
class ClusteringSettings:
    """Settings for k-means initialisation and refinement.

    The initial centroids are the best of `restarts` runs on at most `max_seed_rows` sketches.
    They are then refined on the full dataset for up to `passes` iterations.
    """

    max_seed_rows: int = 2000
    restarts: int = 8
    seed_passes: int = 12
    passes: int = 3


@dataclass(frozen=True)
class TopicModel:
    """The mean direction of each stratum (`shared`) and the topic centroids (`centres`)."""

    shared: np.ndarray
    centres: np.ndarray

    def points(self, sketches: pa.Array, strata: pa.Array) -> np.ndarray:
        """Project out each sketch's stratum direction and scale the residual to `POINT_NORM`."""
        vectors = _as_matrix(sketches)
        directions = self.shared[strata.to_numpy()].astype(np.float64)
        coeffs = (vectors * directions).sum(axis=1) / np.maximum(
            (directions**2).sum(axis=1), 1
        )
        return _scale_to_norm(vectors - coeffs[:, None] * directions, POINT_NORM)

    def topic(self, sketch: Column | str, stratum: Column | str) -> Column:
        """Return the nearest centroid's index, or the lowest on ties (e.g. texts with no words)."""

        @F.arrow_udf("int")
        def assign_topics(sketches: pa.Array, strata: pa.Array) -> pa.Array:
            slices = _slice_batch(
                pa.record_batch([sketches, strata], ["sketch", "stratum"])
            )
            topics = [
                _nearest(self.points(*chunk.columns), self.centres) for chunk in slices
            ]
            return pa.array(np.concatenate(topics), pa.int32())

        return assign_topics.asNondeterministic()(sketch, stratum)


def stratum_of(language: Column) -> Column:
    """Hash a language to its stratum. A null language is treated as the empty string."""
    name = F.coalesce(language.cast("string"), F.lit(""))
    return F.pmod(F.xxhash64(name), F.lit(N_STRATA)).alias("stratum")


def text_profile(docs: DataFrame) -> Column:
    """Compute `n_tokens` and `sketch` for `text`, with IDF weights fitted on all of `docs`.

    Case and the punctuation around a word are ignored. A null text is treated as empty.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        texts = batch["text"]
        counts = np.zeros(N_TERMS + 1, np.int64)
        for start, end in chunk_bounds(texts, CHUNK_BYTES):
            counts += np.bincount(
                _count_terms(Words(texts[start:end]))[1], minlength=len(counts)
            )
        counts[-1] = len(texts)
        return counts

    counts = _sum_over_batches(
        docs.select(sanitize_text("text").alias("text")),
        count_doc_frequencies,
        (N_TERMS + 1,),
    )
    idf = np.log((counts[-1] + 1) / (counts[:-1] + 0.5)).astype(np.float32)
    return map_texts(
        partial(_compute_profiles, idf), "n_tokens bigint, sketch binary", "text"
    )


def fit_topics(
    df: DataFrame,
    n_topics: int,
    seed: int = 0,
    clustering: ClusteringSettings = ClusteringSettings(),
) -> TopicModel:
    """Cluster materialised `sketch` and `stratum` rows. Too few rows leave some topics empty."""
    df = df.select("sketch", "stratum")

    def sum_by_stratum(batch: pa.RecordBatch) -> np.ndarray:
        return _sum_by_group(
            _as_matrix(batch["sketch"]), batch["stratum"].to_numpy(), N_STRATA
        )

    def sum_by_topic(model: TopicModel, batch: pa.RecordBatch) -> np.ndarray:
        points = model.points(*batch.columns)
        return _sum_by_group(points, _nearest(points, model.centres), n_topics)

    directions = _scale_to_norm(
        _sum_over_batches(df, sum_by_stratum, (N_STRATA, SKETCH_DIM)), POINT_NORM
    ).astype(np.int16)
    model = TopicModel(directions, np.zeros((n_topics, SKETCH_DIM)))
    sample = (
        bounded_sample(df, clustering.max_seed_rows, seed).toArrow().sort_by("draw")
    )
    points = model.points(sample["sketch"], sample["stratum"])
    if not points.any():
        return model
    initial_centroids = _init_centroids(
        points[points.any(axis=1)], n_topics, seed, clustering
    )
    model = replace(model, centres=initial_centroids)
    for _ in range(clustering.passes):
        new_centroids = _scale_to_norm(
            _sum_over_batches(
                df, partial(sum_by_topic, model), initial_centroids.shape
            ),
            POINT_NORM,
        )
        if np.array_equal(new_centroids, model.centres):
            break
        model = replace(model, centres=new_centroids)
    return model


def _count_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hashed term id and frequency of each distinct term in each text."""
    normalised = pc.utf8_trim(pc.utf8_lower(words.distinct), string.punctuation).cast(
        pa.large_binary()
    )
    hashes = map(xxhash.xxh32_intdigest, normalised.to_numpy(zero_copy_only=False))
    terms = np.fromiter(hashes, np.int64, len(normalised)) % N_TERMS
    keys, counts = np.unique(
        words.rows * N_TERMS + terms[words.codes], return_counts=True
    )
    return *np.divmod(keys, N_TERMS), counts


def _compute_profiles(rarity: np.ndarray, texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    rows, terms, counts = _count_terms(words)
    # Signed feature hashing lets colliding terms cancel out instead of accumulating.
    signs = 1 - 2 * (terms // SKETCH_DIM % 2)
    weights = np.rint((1 + np.log(counts)) * rarity[terms] * 64) * signs
    vectors = np.bincount(
        rows * SKETCH_DIM + terms % SKETCH_DIM, weights, len(texts) * SKETCH_DIM
    )
    sketches = _scale_to_norm(vectors.reshape(-1, SKETCH_DIM), SKETCH_NORM).astype(
        np.int8
    )
    packed = pa.array(map(bytes, sketches), pa.binary())
    return as_struct({"n_tokens": words.counts, "sketch": packed})


def _init_centroids(
    points: np.ndarray, n_clusters: int, seed: int, clustering: ClusteringSettings
) -> np.ndarray:
    """Run k-means++ several times and return the centroids with the highest total similarity."""
    rng = np.random.default_rng(seed % 2**64)

    def run_kmeans() -> np.ndarray:
        sq_distances = np.full(len(points), (2.0 * POINT_NORM) ** 2)
        seed_indices = []
        for _ in range(n_clusters):
            seed_indices.append(
                rng.choice(len(points), p=sq_distances / sq_distances.sum())
            )
            sq_distances = np.minimum(
                sq_distances,
                ((points - points[seed_indices[-1]]) ** 2).sum(axis=1) + 1e-9,
            )
        centroids = points[seed_indices]
        for _ in range(clustering.seed_passes):
            centroids = _scale_to_norm(
                _sum_by_group(points, _nearest(points, centroids), n_clusters),
                POINT_NORM,
            )
        return centroids

    runs = (run_kmeans() for _ in range(clustering.restarts))
    return max(runs, key=lambda centroids: (points @ centroids.T).max(axis=1).sum())


def _sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the integer arrays from `batch_fn` over all batches, pre-aggregating per partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            batch_fn(chunk) for batch in batches for chunk in _slice_batch(batch)
        )
        partition_sum = sum(partial_sums, np.zeros(shape, np.int64)).reshape(-1)
        indices = np.flatnonzero(partition_sum)
        yield pa.record_batch([indices, partition_sum[indices]], ["place", "value"])

    sums_df = (
        df.mapInArrow(sum_partition, "place bigint, value bigint")
        .groupBy("place")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in sums_df.toArrow().columns)
    total = np.zeros(shape, np.int64)
    total.flat[indices] = values
    return total


def _slice_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    return [
        batch.slice(start, SLICE_ROWS)
        for start in range(0, max(len(batch), 1), SLICE_ROWS)
    ]


def _as_matrix(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    buffer = b"".join(sketches.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.int8).reshape(-1, SKETCH_DIM).astype(np.float64)


def _scale_to_norm(vectors: np.ndarray, target_norm: int) -> np.ndarray:
    """Scale each row to L2 norm `target_norm` and round to integers. Zero rows are unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.rint(vectors * (target_norm / np.maximum(norms, 1)))


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T).argmax(axis=1)


def _sum_by_group(points: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    sums = np.zeros((n_groups, SKETCH_DIM), np.int64)
    for group in np.unique(groups):
        sums[group] = points[groups == group].sum(axis=0)
    return sums
