"""Explode expensive array columns without recomputing them.

For a plain `explode`, Spark infers a non-empty array filter and pushes it below the projection that
computes the column, so the expression is evaluated up to three times. Using an outer explode and
filtering out the empty rows afterwards evaluates it only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unnest(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Replace `array_col` with one row per element, along with its zero-based position."""
    exploded_df = df.select(
        "*", F.posexplode_outer(array_col).alias(position_col, element_col)
    )
    return exploded_df.filter(F.col(position_col).isNotNull()).drop(array_col)
