"""Streaming naive Bayes: scoring with a saved model, and incremental training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.ml.features import all_finite, feature_array
from gleanery.ml.moments import collect_moments, aggregate_moments
from gleanery.ml.naive_bayes import GaussianNB
from gleanery.plans.adverts.training import FEATURES, fit_classifier, read_viewers
from gleanery.plans.flowers.preparation import MEASUREMENTS, known_flowers
from gleanery.sources import storage
from gleanery.sources.versions import VersionedTable
from gleanery.sources.workspace import new_scratch_path
from gleanery.streaming.runner import TriggerConfig, TableStream


def nb_scoring_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append a prediction for each incoming unlabelled viewer to `scores`, exactly once.

    Loads the scaler and model from the path `model`. If it is omitted, the first run fits
    `model.json` on all labelled viewers and later runs reuse it. Invalid features produce nulls.
    """
    output = output or new_scratch_path(spark, "nb_scoring_stream")
    if model is None:
        model = f"{output}/model.json"
        if not storage.exists(spark, model):
            fit_classifier(read_viewers(spark, source)).save(spark, model)
    stream = TableStream(spark, source, "ad_viewers", output, pace)
    features = F.when(all_finite(FEATURES), feature_array(FEATURES))
    unlabelled = stream.rows.filter(F.col("purchased").isNull()).withColumn(
        "features", features
    )
    predictions = GaussianNB.load(spark, model).predict(unlabelled)
    scores = predictions.select("viewer_id", "predicted", "probability")
    return stream.append_to(scores, f"{output}/scores")


def nb_incremental_fit_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally train a naive Bayes `model` of flower species without rereading earlier rows.

    The stream's state is a count, mean and variance per species and feature, which merge exactly.
    """
    output = output or new_scratch_path(spark, "nb_incremental_fit_stream")
    stream = TableStream(spark, source, "flower_samples", output, pace)

    def build_model_df(class_moments: dict) -> DataFrame:
        return GaussianNB.fit(class_moments, "string").as_table(
            spark, "species", MEASUREMENTS
        )

    def publish_model(moments: DataFrame, _: int) -> None:
        by_species = collect_moments(moments, ["species"])
        table.write(
            build_model_df({species: stats for (species,), stats in by_species.items()})
        )

    table = VersionedTable(spark, f"{output}/model", build_model_df({}).schema)
    running_moments = aggregate_moments(known_flowers(stream.rows), ["species"])
    stream.for_each_batch(running_moments, publish_model, mode="complete")
    return table.read()
