"""Feature counts, means and variances: the sufficient statistics for scaling and naive Bayes."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

MAX_MODEL_ROWS = 1_000_000


@dataclass(frozen=True)
class Moments:
    """A row count with the mean and population variance of each feature."""

    n: int
    mean: np.ndarray
    variance: np.ndarray


def pool_moments(groups: Iterable[Moments]) -> Moments:
    """Combine per-group moments into the moments of all their rows."""
    groups = list(groups)
    sizes = np.array([group.n for group in groups])
    weights = sizes / sizes.sum()
    means = np.array([group.mean for group in groups])
    # Averaging differences keeps a constant feature's mean exact, so its variance stays zero.
    mean = means[0] + weights @ (means - means[0])
    squared_deviations = (
        np.array([group.variance for group in groups]) + (means - mean) ** 2
    )
    return Moments(int(sizes.sum()), mean, weights @ squared_deviations)


def aggregate_moments(examples: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute moments per group and `feature` index in one streaming-compatible aggregation."""
    values = examples.select(*group_by, F.posexplode("features").alias("feature", "x"))
    is_constant = F.min("x") == F.max("x")
    return values.groupBy(*group_by, "feature").agg(
        F.count("*").alias("n"),
        F.when(is_constant, F.min("x")).otherwise(F.avg("x")).alias("mean"),
        F.when(is_constant, 0.0).otherwise(F.var_pop("x")).alias("variance"),
    )


def collect_moments(
    moments_df: DataFrame, group_by: Sequence[str]
) -> dict[tuple, Moments]:
    """Collect the output of `aggregate_moments` into a dict keyed by group."""
    rows_by_group = defaultdict(list)
    for row in sorted(collect_model_rows(moments_df), key=lambda row: row.feature):
        rows_by_group[tuple(row[name] for name in group_by)].append(row)
    return {
        group: Moments(
            n=rows[0].n,
            mean=np.array([row.mean for row in rows]),
            variance=np.array([row.variance for row in rows]),
        )
        for group, rows in rows_by_group.items()
    }


def collect_class_moments(examples: DataFrame, label_col: str) -> dict:
    """Compute the moments of each class in a single pass over the examples."""
    by_class = collect_moments(aggregate_moments(examples, [label_col]), [label_col])
    return {label: moments for (label,), moments in by_class.items()}


def collect_model_rows(df: DataFrame) -> list[Row]:
    """Collect a per-class table to the driver, raising if it exceeds `MAX_MODEL_ROWS` rows."""
    rows = df.take(MAX_MODEL_ROWS + 1)
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(
            "there are too many classes; is the label column really a category?"
        )
    return rows
