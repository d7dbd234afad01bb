"""Compute the decision surface of a two-feature naive Bayes model on a dense grid."""

import json
import math
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.ml.naive_bayes import GaussianNB
from gleanery.ml.scaling import Scaler


@dataclass(frozen=True)
class Axis:
    """A grid axis with `count` evenly spaced values."""

    start: float
    step: float
    count: int

    @classmethod
    def around(cls, low: float, high: float, padding: float, step: float) -> "Axis":
        """Create an axis from `low - padding` (inclusive) to `high + padding` (exclusive)."""
        if step <= 0:
            raise ValueError("an axis needs a positive step")
        start = low - padding
        return cls(start, step, max(math.ceil((high + padding - start) / step), 0))

    def at(self, index: Column) -> Column:
        """Return the axis value at `index`."""
        return self.start + index * float(self.step)


def grid_points(
    spark: SparkSession, model: GaussianNB, first: Axis, second: Axis
) -> DataFrame:
    """Return each grid point's indexes (`i`, `j`), coordinates (`x`, `y`) and `predicted` class."""
    points_df = spark.range(first.count * second.count)
    indexed_df = points_df.selectExpr(
        f"id div {second.count} AS i", f"id % {second.count} AS j"
    )
    return _classify_grid_points(indexed_df, model, first, second)


def grid_runs(
    spark: SparkSession, model: GaussianNB, first: Axis, second: Axis
) -> DataFrame:
    """Run-length encode predictions along the second axis, numbering runs per `i` with `run_no`.

    The score difference between two classes is quadratic along that axis, so the prediction can
    only change at its roots. Only grid points near the roots are classified, regardless of the
    axis length and resolution.
    """
    lines_df = spark.range(first.count if second.count else 0).toDF("i")
    crossings_df = _with_boundary_crossings(
        lines_df.withColumn("x", first.at(F.col("i"))), model
    )
    # Map missing crossings to the start of the axis, which must be classified anyway.
    steps = F.nanvl((F.col("crossing") - second.start) / second.step, F.lit(0.0))
    j = F.floor(F.least(F.greatest(steps, F.lit(0.0)), F.lit(float(second.count))))
    candidates_df = crossings_df.select(
        "i", F.explode(F.sequence(j - 1, j + 2)).alias("j")
    )
    in_bounds_df = candidates_df.filter(F.col("j").between(0, second.count - 1))

    window = Window.partitionBy("i").orderBy("j")
    same_class = F.lag("predicted").over(window).eqNullSafe(F.col("predicted"))
    classified_df = _classify_grid_points(
        in_bounds_df, model, first, second
    ).withColumn("continues", same_class)
    run_end = F.coalesce(F.lead("j").over(window), F.lit(second.count))
    return classified_df.filter(~F.col("continues")).select(
        "i",
        (F.row_number().over(window) - 1).alias("run_no"),
        "x",
        "predicted",
        F.col("y").alias("y_from"),
        second.at(run_end - 1).alias("y_to"),
        (run_end - F.col("j")).alias("n_points"),
    )


def _classify_grid_points(
    indexed_df: DataFrame, model: GaussianNB, first: Axis, second: Axis
) -> DataFrame:
    points_df = indexed_df.withColumns(
        {"x": first.at(F.col("i")), "y": second.at(F.col("j"))}
    )
    predictions_df = model.predict(points_df.withColumn("features", F.array("x", "y")))
    return predictions_df.select("i", "j", "x", "y", "predicted")


def _with_boundary_crossings(lines_df: DataFrame, model: GaussianNB) -> DataFrame:
    """Return the candidate decision boundary crossings for each `x`, including a null crossing.

    A `crossing` is a second-axis value where two classes have equal or nearly equal scores.
    """
    scaler = model.scaler or Scaler.identity(2)
    score_diffs = [
        _build_score_diff(model, *pair)
        for pair in combinations(range(len(model.labels)), 2)
    ]
    fields = ", ".join(f"{name}: double" for name in _QuadraticScoreDiff._fields)
    diff_array = F.from_json(
        F.lit(json.dumps([d._asdict() for d in score_diffs])),
        f"array<struct<{fields}>>",
    )

    z = (F.col("x") - scaler.means[0]) / scaler.deviations[0]
    sq_dist, other_sq_dist = (
        (z - F.col(f"{k}_mean")) ** 2 / F.col(f"{k}_variance") for k in ("one", "other")
    )
    a = F.col("a")
    b = F.col("b")
    c = F.col("lead") + (other_sq_dist - sq_dist) / 2
    # This form of the quadratic formula is numerically stable when `a` is close to zero.
    sqrt_discriminant = F.sqrt(F.greatest(b * b - 4 * a * c, F.lit(0.0)))
    q = -(b + F.when(b < 0, -sqrt_discriminant).otherwise(sqrt_discriminant)) / 2
    offset = F.explode(F.array(F.try_divide(q, a), F.try_divide(c, q), F.lit(None)))
    crossing = (F.col("centre") + F.col("t")) * scaler.deviations[1] + scaler.means[1]
    offsets_df = lines_df.select("*", F.inline_outer(diff_array)).withColumn(
        "t", offset
    )
    return offsets_df.select(*lines_df.columns, crossing.alias("crossing"))


class _QuadraticScoreDiff(NamedTuple):
    """The score difference between two classes, expressed as `a * t ** 2 + b * t + c`.

    `t` is the second feature minus `centre`. `c` is `lead` plus a term for the first feature,
    computed from each class's mean and variance for that feature.
    """

    centre: float
    a: float
    b: float
    lead: float
    one_mean: float
    one_variance: float
    other_mean: float
    other_variance: float


def _build_score_diff(
    model: GaussianNB, class_idx: int, other_idx: int
) -> _QuadraticScoreDiff:
    (x_mean, y_mean), (other_x_mean, other_y_mean) = (
        model.means[class_idx],
        model.means[other_idx],
    )
    x_var, y_var = model.variances[class_idx]
    other_x_var, other_y_var = model.variances[other_idx]
    log_weights = model.log_weights()
    mean_diff = y_mean - other_y_mean
    a = 0.5 / other_y_var - 0.5 / y_var
    b = mean_diff / other_y_var
    intercept = (
        float(log_weights[class_idx] - log_weights[other_idx]) + b * mean_diff / 2
    )
    return _QuadraticScoreDiff(
        y_mean, a, b, intercept, x_mean, x_var, other_x_mean, other_x_var
    )
