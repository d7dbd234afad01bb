"""Tests for TF-IDF sketches and topic clustering against reference implementations."""

import math
import string
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gleanery.llm.topics import ClusteringSettings, fit_topics, stratum_of, text_profile
from gleanery.sources.workspace import stage
from tests.llm.corpus import TextGenerator, make_documents, make_edge_case_rows


def compute_sketches(docs):
    profile = text_profile(docs).alias("profile")
    profiles_df = docs.select("text", stratum_of(F.col("lang")), profile)
    return stage(profiles_df.select("text", "stratum", "profile.*"))


def l2_normalize(vectors):
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def test_sketch_matches_feature_hashed_tf_idf_of_full_text(spark):
    def count_terms(text):
        words = (
            word.decode().lower().strip(string.punctuation)
            for word in text.encode().split()
        )
        return Counter(xxhash.xxh32_intdigest(word.encode()) % 2**18 for word in words)

    generator = TextGenerator(1)
    rows = [(i, generator.text(40)) for i in range(50)] + [
        row for row in make_edge_case_rows() if row[0] != 903
    ]
    doc_frequency = Counter(term for row in rows for term in count_terms(row[1] or ""))
    for row in compute_sketches(make_documents(spark, rows).repartition(3)).collect():
        vector = np.zeros(256)
        term_counts = count_terms(row.text or "")
        for term, count in term_counts.items():
            weight = (1 + math.log(count)) * math.log(
                (len(rows) + 1) / (doc_frequency[term] + 0.5)
            )
            vector[term % 256] += -weight if term & 256 else weight
        assert row.n_tokens == term_counts.total()
        assert np.frombuffer(row.sketch, np.int8) == pytest.approx(
            127 * l2_normalize(vector), abs=0.7
        )


def test_centroids_use_all_rows_despite_small_seed_sample(spark):
    topic_generators = [TextGenerator(seed, size=200) for seed in range(3)]
    sketches = compute_sketches(
        make_documents(
            spark, [(i, topic_generators[i % 3].text(80)) for i in range(600)]
        )
    )
    model = fit_topics(sketches, 3, clustering=ClusteringSettings(max_seed_rows=40))
    pdf = sketches.withColumn("topic", model.topic("sketch", "stratum")).toPandas()
    vectors = np.array([np.frombuffer(sketch, np.int8) for sketch in pdf.sketch], float)
    mean_direction = l2_normalize(vectors.sum(axis=0))
    points = l2_normalize(vectors - np.outer(vectors @ mean_direction, mean_direction))
    centroids = l2_normalize(
        np.array([points[pdf.topic == topic].sum(axis=0) for topic in range(3)])
    )
    assert l2_normalize(model.centres) == pytest.approx(centroids, abs=0.003)
    assert list((points @ centroids.T).argmax(axis=1)) == list(pdf.topic)
    assert list(pdf.topic.value_counts()) == [200] * 3
