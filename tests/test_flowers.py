"""Tests for train/test splitting, feature encoding and random forests."""

import hashlib
import math

import numpy as np
import pytest

from gleanery.ml.features import prepare_labelled_examples
from gleanery.ml.splitting import with_test_flag
from gleanery.plans.flowers import sql
from tests.comparing import run_reference_sql

# A small forest runs faster without making the accuracy checks easier to pass.
NUM_TREES = 12


COLORS = [None, "", "a", "A", "a ", "🙂", "\uffff"]


@pytest.fixture(scope="module")
def split(data):
    return run_reference_sql(
        sql.TRAIN_TEST_SPLIT, data, ["sample_id", "species", "is_test"]
    )


def compute_accuracy(rows):
    return np.mean([row.actual == row.predicted for row in rows])


@pytest.mark.parametrize(
    "count, fraction, size",
    [(150, 0.2, 30), (100, 0.07, 7), (50_001, 0.25, 12_501), (9, 0, 0), (9, 1, 9)],
)
def test_holdout_is_exact_prefix_of_seeded_hash_order(spark, count, fraction, size):
    flagged_df = with_test_flag(
        spark.range(count, numPartitions=3), "id", fraction, seed=5
    )
    shuffled_ids = sorted(
        range(count), key=lambda i: hashlib.md5(f"5:{i}".encode()).hexdigest()
    )
    assert {row.id for row in flagged_df.filter("is_test").collect()} == set(
        shuffled_ids[:size]
    )


def test_rejects_key_column_as_feature(spark):
    with pytest.raises(ValueError, match="neither the key"):
        prepare_labelled_examples(spark.range(1), "id", ["id"], "label")
