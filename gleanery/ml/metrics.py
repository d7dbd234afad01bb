"""Evaluation metrics for predictions, given as rows with an `actual` and a `predicted` label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.ml.features import is_finite
from gleanery.sources.tables import create_local_table
from gleanery.sources.workspace import checkpoint


def accuracy(predictions: DataFrame, *group_by: str) -> DataFrame:
    """Compute the row count `n_test`, correct count `n_correct` and `accuracy` per group."""
    counts = predictions.groupBy(*group_by).agg(
        F.count("*").alias("n_test"),
        F.count_if(F.col("actual") == F.col("predicted")).alias("n_correct"),
    )
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_test"))


def fold_accuracies(predictions: DataFrame) -> DataFrame:
    """Compute `accuracy` for each `fold` with predictions, and the unweighted `mean_accuracy`."""
    fold_metrics = checkpoint(accuracy(predictions.dropna(subset="predicted"), "fold"))
    return fold_metrics.withColumn(
        "mean_accuracy", fold_metrics.agg(F.avg("accuracy")).scalar()
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return the confusion matrix as `n_rows` per label pair, with the overall `accuracy`.

    Covers every label seen in `actual` or `predicted`. Zero-count cells are filled in after
    aggregation, once the data is down to one row per non-empty cell.
    """
    counts = checkpoint(
        predictions.groupBy("actual", "predicted").agg(F.count("*").alias("n_rows"))
    )
    n_correct = F.sum(
        F.when(F.col("actual") == F.col("predicted"), F.col("n_rows")).otherwise(0)
    )
    summary = counts.agg(
        F.array_union(F.collect_set("actual"), F.collect_set("predicted")).alias(
            "labels"
        ),
        (n_correct / F.sum("n_rows")).alias("accuracy"),
    )
    actual_labels = summary.withColumn("actual", F.explode("labels"))
    label_pairs = actual_labels.withColumn("predicted", F.explode("labels"))
    return label_pairs.join(counts, ["actual", "predicted"], "left").select(
        "actual",
        "predicted",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "accuracy",
    )


def variance_explained_by_label(
    df: DataFrame, candidates: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the ratio of between-class to total variance for each numeric candidate column.

    A ratio near 1 for a column that shouldn't be predictive, such as an id, indicates target leakage.
    `explained` is null for a candidate with fewer than two distinct finite values.
    """
    labelled = df.dropna(subset=label_col)
    # Keep integers exact until the minimum is subtracted; doubles lose precision on large ids.
    values = {
        name: (
            F.col(name).cast("decimal(20, 0)")
            if dtype in ("int", "bigint")
            else F.when(is_finite(F.col(name)), F.col(name))
        )
        for name, dtype in labelled.select(*candidates).dtypes
    }
    ranges = labelled.agg(
        *[F.array(F.min(x), F.max(x)) for x in values.values()]
    ).first()
    structs = []
    for (name, x), (low, high) in zip(values.items(), ranges):
        span = float(high - low) if low != high else 1.0
        scaled = (x - F.lit(low)).cast("double") / span
        structs.append(F.struct(F.lit(name).alias("candidate"), scaled.alias("x")))

    n, mean = F.col("n"), F.col("mean")
    class_stats = (
        labelled.select(label_col, F.inline(F.array(*structs)))
        .groupBy("candidate", label_col)
        .agg(
            F.count("x").alias("n"),
            F.avg("x").alias("mean"),
            F.var_pop("x").alias("variance"),
        )
    )
    # Add a zero-count class per candidate so each gets an output row even if the input is empty.
    placeholders = [(name, 0) for name in candidates]
    placeholder_df = create_local_table(
        df.sparkSession, placeholders, "candidate string, n bigint"
    )
    sum_squares = F.sum(n * mean * mean) - F.try_divide(F.sum(n * mean) ** 2, F.sum(n))
    between = F.greatest(sum_squares, F.lit(0.0))
    within = F.sum(n * F.col("variance"))
    return (
        class_stats.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("candidate")
        .agg(
            F.sum(n).alias("n_rows"),
            F.try_divide(between, between + within).alias("explained"),
        )
    )
