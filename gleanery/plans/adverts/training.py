"""Train/test splitting, feature scaling and model training for the advert classifier."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.ml.features import prepare_labelled_examples
from gleanery.ml.metrics import confusion_counts
from gleanery.ml.moments import collect_class_moments, pool_moments
from gleanery.ml.naive_bayes import GaussianNB
from gleanery.ml.scaling import Scaler
from gleanery.ml.splitting import with_test_flag
from gleanery.sources import storage
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import create_local_table, read_table
from gleanery.sources.workspace import new_scratch_path

FEATURES = ("age", "salary")
TEST_FRACTION = 0.25
SEED = 0


def read_viewers(
    spark: SparkSession, source: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read viewers with a valid age, salary and purchase label from a table or CSV file."""
    viewers = read_table(spark, source, "ad_viewers")
    return prepare_labelled_examples(
        viewers, "viewer_id", FEATURES, "purchased", quarantine_path
    )


def fit_classifier(viewers: DataFrame) -> GaussianNB:
    """Fit the scaler and the model in a single pass over the given viewers."""
    return GaussianNB.fit(
        collect_class_moments(viewers, "purchased"), "int", scaled=True
    )


def predict_holdout(model: GaussianNB, split_df: DataFrame) -> DataFrame:
    """Return the predicted and actual label for each viewer in the test set."""
    predictions = model.predict(split_df.filter("is_test"))
    return predictions.select(
        "viewer_id", "predicted", F.col("purchased").alias("actual")
    )


def ad_naive_bayes_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
    example_age: float = 30.0,
    example_salary: float = 87_000.0,
) -> DataFrame:
    """Train and evaluate the classifier on scaled features, and return the test set predictions.

    Writes `model.json`, `predictions`, `confusion_matrix` (including accuracy) and `example.json`
    (the prediction for one new viewer). Invalid rows go to `quarantine`.
    """
    output = output or new_scratch_path(spark, "ad_naive_bayes_job")
    viewers = read_viewers(spark, source, f"{output}/quarantine")
    split_df = with_test_flag(viewers, "viewer_id", test_fraction, seed)
    fit_classifier(split_df.filter("NOT is_test")).save(spark, f"{output}/model.json")
    model = GaussianNB.load(spark, f"{output}/model.json")

    predictions = predict_holdout(model, split_df).dropna(subset="predicted")
    predictions = write_table(predictions, f"{output}/predictions")
    write_table(confusion_counts(predictions), f"{output}/confusion_matrix")
    example = create_local_table(
        spark, [([example_age, example_salary],)], "features array<double>"
    )
    storage.write_json(
        spark, f"{output}/example.json", model.predict(example).first().asDict()
    )
    return predictions


def standard_scale(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Standardise the training and test sets using only the training set's statistics.

    Also returns the inverse transform. Saves the means and standard deviations to `scaler.json`.
    """
    output = output or new_scratch_path(spark, "standard_scale")
    split_df = with_test_flag(
        read_viewers(spark, source), "viewer_id", test_fraction, seed
    )
    class_moments = collect_class_moments(split_df.filter("NOT is_test"), "purchased")
    if class_moments:
        scaler = Scaler.fit(pool_moments(class_moments.values()))
    else:
        scaler, split_df = Scaler.identity(len(FEATURES)), split_df.filter(F.lit(False))
    storage.write_json(spark, f"{output}/scaler.json", asdict(scaler))
    scaled = scaler.scale(F.col("features"))
    return split_df.select(
        "viewer_id",
        "is_test",
        *[scaled[i].alias(f"{name}_z") for i, name in enumerate(FEATURES)],
        *[
            scaler.restore(scaled)[i].alias(f"{name}_back")
            for i, name in enumerate(FEATURES)
        ],
    )


def gaussian_nb_fit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Fit the classifier on the scaled training set and write it to the `model` table."""
    output = output or new_scratch_path(spark, "gaussian_nb_fit")
    split_df = with_test_flag(
        read_viewers(spark, source), "viewer_id", test_fraction, seed
    )
    model = fit_classifier(split_df.filter("NOT is_test"))
    return write_table(model.as_table(spark, "label", FEATURES), f"{output}/model")
