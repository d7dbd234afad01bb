"""Gaussian naive Bayes with many features and many classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.ml.features import is_finite
from gleanery.ml.moments import collect_class_moments
from gleanery.ml.naive_bayes import GaussianNB
from gleanery.ml.splitting import with_test_flag
from gleanery.sources.tables import read_table


def gaussian_nb_wide(
    spark: SparkSession,
    source: str,
    *,
    dimensions: int = 64,
    test_fraction: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Fit on unscaled training vectors and predict each test vector's class and its posterior.

    Only labelled vectors with exactly `dimensions` finite values are used.
    """
    is_valid = (F.array_size("embedding") == dimensions) & F.forall(
        "embedding", is_finite
    )
    vectors = read_table(spark, source, "embeddings").filter(
        F.col("label").isNotNull() & is_valid
    )
    examples = vectors.selectExpr(
        "vec_id", "label AS actual", "CAST(embedding AS array<double>) AS features"
    )
    split = with_test_flag(examples, "vec_id", test_fraction, seed)
    model = GaussianNB.fit(
        collect_class_moments(split.filter("NOT is_test"), "actual"), "int"
    )
    predictions = model.predict(
        split.filter(F.col("is_test") & F.lit(bool(model.labels)))
    )
    return predictions.select("vec_id", "actual", "predicted", "probability")
