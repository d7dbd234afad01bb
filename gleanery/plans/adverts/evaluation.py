"""Evaluate the advert classifier and compute its decision surface."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.ml.metrics import confusion_counts, fold_accuracies
from gleanery.ml.moments import collect_moments, aggregate_moments, pool_moments
from gleanery.ml.naive_bayes import GaussianNB
from gleanery.ml.splitting import assign_folds, with_test_flag
from gleanery.ml.surface import Axis, grid_points, grid_runs
from gleanery.plans.adverts.training import (
    FEATURES,
    SEED,
    TEST_FRACTION,
    fit_classifier,
    predict_holdout,
    read_viewers,
)


def confusion_matrix(
    spark: SparkSession,
    source: str,
    *,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Count test set viewers by actual and predicted label, including zero counts."""
    split_df = with_test_flag(
        read_viewers(spark, source), "viewer_id", test_fraction, seed
    )
    model = fit_classifier(split_df.filter("NOT is_test"))
    return confusion_counts(predict_holdout(model, split_df).dropna(subset="predicted"))


def nb_cross_validation(
    spark: SparkSession, source: str, *, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Return each fold's accuracy, using a scaler and model fitted on the other folds.

    Moments are additive, so one pass fits every fold's model and a second pass scores all folds.
    """
    viewers = read_viewers(spark, source).select("viewer_id", "features", "purchased")
    folds_df = assign_folds(
        viewers.withColumnRenamed("purchased", "actual"), "viewer_id", folds, seed
    )
    moments = collect_moments(
        aggregate_moments(folds_df, ["fold", "actual"]), ["fold", "actual"]
    )

    def predict_fold(test_fold: int) -> Column:
        train_moments = defaultdict(list)
        for (fold, label), fold_moments in moments.items():
            if fold != test_fold:
                train_moments[label].append(fold_moments)
        class_moments = {
            label: pool_moments(groups) for label, groups in train_moments.items()
        }
        model = GaussianNB.fit(class_moments, "int", scaled=True)
        return F.when(
            F.col("fold") == test_fold, model.classify(F.col("features"))["predicted"]
        )

    predicted = F.coalesce(*map(predict_fold, range(folds)))
    return fold_accuracies(folds_df.withColumn("predicted", predicted))


def decision_surface(
    spark: SparkSession,
    source: str,
    *,
    age_step: float = 0.25,
    salary_step: float = 0.25,
    age_padding: float = 10.0,
    salary_padding: float = 1000.0,
    points: bool = False,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Classify a padded age-salary grid for each of the training and test sets.

    Returns, for each age, the contiguous salary ranges with the same predicted class. If `points`
    is true, returns one row per grid point instead.
    """
    split_df = with_test_flag(
        read_viewers(spark, source), "viewer_id", test_fraction, seed
    )
    model = fit_classifier(split_df.filter("NOT is_test"))
    ranges = [F.array(F.min(name), F.max(name)).alias(name) for name in FEATURES]
    bounds = {
        row.is_test: row for row in split_df.groupBy("is_test").agg(*ranges).collect()
    }
    classify_grid = grid_points if points else grid_runs

    def build_surface(is_test: bool) -> DataFrame:
        age_axis = salary_axis = Axis(0.0, 1.0, 0)
        if model.labels and is_test in bounds:
            age_axis = Axis.around(*bounds[is_test].age, age_padding, age_step)
            salary_axis = Axis.around(
                *bounds[is_test].salary, salary_padding, salary_step
            )
        extent = F.lit("test" if is_test else "train").alias("extent")
        return classify_grid(spark, model, age_axis, salary_axis).select(extent, "*")

    surfaces = build_surface(is_test=False).unionByName(build_surface(is_test=True))
    axis_names = {
        "x": "age",
        "y": "salary",
        "y_from": "salary_from",
        "y_to": "salary_to",
    }
    index_names = {"i": "age_no", "j": "salary_no"}
    return surfaces.withColumn("i", F.col("i").cast("int")).withColumnsRenamed(
        axis_names | index_names
    )
