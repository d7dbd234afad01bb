"""Tests for feature scaling and Gaussian naive Bayes against SQL and NumPy references."""

import hashlib
import json
import math
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest

from gleanery.ml.moments import collect_class_moments
from gleanery.ml.naive_bayes import GaussianNB
from gleanery.ml.surface import Axis, grid_points, grid_runs
from gleanery.plans import adverts, vectors
from gleanery.plans.adverts import sql
from gleanery.sources.sinks import write_csv
from gleanery.sources.tables import create_local_table, read_table
from tests.building import read_rows
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    job_names,
    get_physical_plan,
)

SQL_CASES = [
    (adverts.ad_naive_bayes_job, sql.TEST_PREDICTIONS),
    (adverts.standard_scale, sql.SCALED_VIEWERS),
    (adverts.gaussian_nb_fit, sql.MODEL_TABLE),
    (adverts.confusion_matrix, sql.CONFUSION_MATRIX),
    (adverts.nb_cross_validation, sql.FOLD_ACCURACIES),
]


def make_viewers(*rows):
    columns = ("viewer_id", "age", "salary", "purchased")
    return [dict(zip(columns, (i, *row))) for i, row in enumerate(rows)]


# Covers a constant feature, labels other than 0 and 1, a single-row class, and invalid rows.
EDGE_CASE_VIEWERS = make_viewers(
    *[(0.1, float(i % 11 + 6 * (i % 2)), 3 + 4 * (i % 2)) for i in range(41)],
    *[
        (0.1, 50.0, -1),
        (math.nan, 1.0, 3),
        (1.0, math.inf, 3),
        (None, 1.0, 3),
        (1.0, 1.0, None),
    ],
)


def reference_train_test_split(rows, key):
    ordered = sorted(
        rows, key=lambda row: hashlib.md5(f"0:{row[key]}".encode()).hexdigest()
    )
    return ordered[math.ceil(len(rows) / 4) :], ordered[: math.ceil(len(rows) / 4)]


def reference_posteriors(x, y, points):
    labels, log_scores = np.unique(y), []
    for label in labels:
        x_class = x[y == label]
        variance = x_class.var(axis=0) + 1e-9 * x.var(axis=0).max()
        log_pdf = (
            -(
                np.log(2 * np.pi * variance)
                + (points - x_class.mean(axis=0)) ** 2 / variance
            )
            / 2
        )
        log_scores.append(math.log(len(x_class) / len(x)) + log_pdf.sum(axis=1))
    odds = np.exp(log_scores - np.max(log_scores, axis=0))
    return labels[odds.argmax(axis=0)].tolist(), (1 / odds.sum(axis=0)).tolist()


@pytest.mark.parametrize("job, statement", SQL_CASES, ids=job_names(SQL_CASES))
def test_results_match_reference_sql(spark, data, tables, job, statement):
    for input_dir in (data, tables(ad_viewers=EDGE_CASE_VIEWERS)):
        assert_matches_sql(job(spark, input_dir), statement, input_dir)


def test_empty_training_set_yields_empty_results(spark, tables):
    source = tables(ad_viewers=make_viewers((30.0, 1.0, 1)))
    for job in (*dict(SQL_CASES), adverts.decision_surface):
        assert job(spark, source).isEmpty(), job.__name__


def test_job_reads_csv_and_saved_model_reproduces_predictions(
    spark, data, tmp_path, output
):
    source = str(tmp_path / "viewers.csv")
    viewers_df = read_table(spark, data, "ad_viewers")
    write_csv(viewers_df, source)
    predictions_df = adverts.ad_naive_bayes_job(spark, source, output)
    assert_matches_sql(predictions_df, sql.TEST_PREDICTIONS, data)
    assert_matches_sql(
        spark.read.parquet(f"{output}/confusion_matrix"), sql.CONFUSION_MATRIX, data
    )

    features_df = viewers_df.selectExpr("viewer_id", "array(age, salary) AS features")
    rescored_df = GaussianNB.load(spark, f"{output}/model.json").predict(features_df)
    assert "Exchange" not in get_physical_plan(
        rescored_df
    ) and "Python" not in get_physical_plan(rescored_df)
    assert (
        predictions_df.drop("actual")
        .subtract(rescored_df.select("viewer_id", "predicted"))
        .isEmpty()
    )
    example = json.loads(Path(output, "example.json").read_text())
    assert example["features"] == [30, 87000] and example["predicted"] == 0
    reasons_df = spark.read.parquet(f"{output}/quarantine").select("reason").distinct()
    assert_same_rows(reasons_df, [("no_label",), ("unusable_feature",)])


@pytest.mark.parametrize("width", [1, 40])
def test_ties_resolve_to_smallest_label_and_probabilities_stay_finite(spark, width):
    schema = "label int, features array<double>"
    rows = [(label, [x] * width) for label in (7, 3) for x in (-1.0, 1.0)]
    model = GaussianNB.fit(
        collect_class_moments(create_local_table(spark, rows, schema), "label"), "int"
    )
    test_df = create_local_table(
        spark, [(0, [0.5] * width), (0, [1e200] * width), (0, None)], schema
    )
    predictions_df = model.predict(test_df).select("predicted", "probability")
    assert_same_rows(predictions_df, [(3, 0.5), (3, 0.5), (None, None)])


def test_high_dimensional_predictions_match_numpy_reference(spark, data, tables):
    rows = read_rows(data, "embeddings")
    invalid_vectors = [None, [1.0] * 63, [None] * 64, [math.nan] * 64]
    invalid_rows = [
        {"vec_id": -i, "embedding": vector, "label": 1}
        for i, vector in enumerate(invalid_vectors, 1)
    ]
    train, test = reference_train_test_split(rows, "vec_id")
    x_train, x_test = (
        np.array([row["embedding"] for row in split]) for split in (train, test)
    )
    predictions = reference_posteriors(
        x_train, np.array([row["label"] for row in train]), x_test
    )
    expected = [
        (row["vec_id"], row["label"], *pred) for row, *pred in zip(test, *predictions)
    ]
    assert_same_rows(
        vectors.gaussian_nb_wide(spark, tables(embeddings=rows + invalid_rows)),
        expected,
    )


def run_length_encode(labels, values):
    runs = [
        list(run) for _, run in groupby(zip(labels, values), key=lambda pair: pair[0])
    ]
    return [(run[0][0], run[0][1], run[-1][1], len(run)) for run in runs]


def test_decision_surface_matches_brute_force_classification(spark, data):
    rows = [row for row in read_rows(data, "ad_viewers") if None not in row.values()]
    valid_rows = [row for row in rows if math.isfinite(row["age"] + row["salary"])]
    splits = reference_train_test_split(valid_rows, "viewer_id")
    train, test = (np.array([list(row.values()) for row in split]) for split in splits)
    mean = train[:, 1:3].mean(axis=0)
    stddev = train[:, 1:3].std(axis=0)
    surface = sorted(adverts.decision_surface(spark, data).collect())
    for extent, split in (("train", train), ("test", test)):
        ages = np.arange(split[:, 1].min() - 10, split[:, 1].max() + 10, 0.25)
        salaries = np.arange(split[:, 2].min() - 1000, split[:, 2].max() + 1000, 0.25)
        extent_rows = [row for row in surface if row.extent == extent]
        assert [row.age for row in extent_rows if row.run_no == 0] == ages.tolist()
        for age in ages[::40]:
            x_grid = (
                np.column_stack([np.full_like(salaries, age), salaries]) - mean
            ) / stddev
            labels, _ = reference_posteriors(
                (train[:, 1:3] - mean) / stddev, train[:, 3], x_grid
            )
            assert [
                row[4:] for row in extent_rows if row.age == age
            ] == run_length_encode(labels, salaries)


def test_decision_surface_optionally_returns_grid_points(spark, data):
    grid_options = {
        "age_step": 5,
        "salary_step": 7000,
        "age_padding": 0,
        "salary_padding": 500,
    }
    points_df = adverts.decision_surface(spark, data, points=True, **grid_options)
    runs_df = adverts.decision_surface(spark, data, **grid_options)
    group_cols = ["extent", "age_no", "age", "predicted"]
    assert_same_rows(
        points_df.groupBy(*group_cols).count(),
        runs_df.groupBy(*group_cols).sum("n_points"),
    )


@pytest.mark.parametrize(
    "means, variances",
    [
        ([[0, 0], [1, 2], [-2, 1]], [[1, 4], [2, 0.1], [1, 1]]),
        ([[0, -1], [0, 1]], [[1, 1], [1, 1]]),
        ([[0, 0], [1, 0]], [[1, 1], [1, 1]]),
        ([[0, 0], [1, 1.5]], [[1, 1], [1e-9, 1e-9]]),
        ([[0, 0]], [[1, 1]]),
    ],
    ids=[
        "three classes",
        "equal variances",
        "no second feature",
        "a single point",
        "one class",
    ],
)
def test_grid_runs_match_run_length_encoded_grid_points(spark, means, variances):
    model = GaussianNB(
        "int", list(range(len(means))), [1] * len(means), means, variances
    )
    x_axis = Axis.around(-3, 3, 0, 0.5)
    y_axis = Axis.around(-4, 4, 1, 0.125)
    points = sorted(grid_points(spark, model, x_axis, y_axis).collect())
    assert len(points) == 12 * 80
    expected = []
    for (i, x), grid_line in groupby(points, key=lambda point: (point.i, point.x)):
        runs = run_length_encode(
            *zip(*((point.predicted, point.y) for point in grid_line))
        )
        expected += [(i, run_no, x, *run) for run_no, run in enumerate(runs)]
    assert_same_rows(grid_runs(spark, model, x_axis, y_axis), expected)
