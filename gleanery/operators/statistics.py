"""Descriptive statistics with exact quartiles, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.ordering import slice_by_range, with_running_totals
from gleanery.sources.tables import create_local_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_groups(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return `n`, `mean`, sample `std`, `min_value`, `p25`, `p50`, `p75` and `max_value` per group.

    Nulls are ignored and quartiles are linearly interpolated. `sums` maps output names to extra
    expressions to sum over all rows of the group in the same pass.

    Spark's `percentile` holds all of a group's distinct values in one buffer. This function instead
    counts them, ranks them in range partitions, and selects only the two around each quartile.
    """
    sums = sums or {}
    x = F.col(value_col)
    frequency = F.col("_times")
    n = F.col("_n")
    histogram = df.groupBy(*group_by, value_col).agg(
        F.count(value_col).alias("_times"),
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
    )
    ranked = with_running_totals(
        slice_by_range(histogram, [*group_by, value_col]),
        group_by,
        [value_col],
        running={"_upto": frequency},
        overall={"_n": frequency, "_sum": frequency * x.cast("double")},
    )
    mean = F.try_divide(F.col("_sum"), n)

    def get_value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, x)).cast("double")

    def compute_quantile(q: float) -> Column:
        rank = (n - 1) * q
        lower = get_value_at(F.floor(rank))
        upper = get_value_at(F.ceil(rank))
        return F.when(upper == lower, lower).otherwise(
            lower + (upper - lower) * F.max(rank - F.floor(rank))
        )

    return ranked.groupBy(*group_by).agg(
        F.sum(frequency).alias("n"),
        F.max(mean).alias("mean"),
        F.sqrt(
            F.try_divide(F.sum(frequency * (x - mean) ** 2), F.sum(frequency) - 1)
        ).alias("std"),
        F.min(x).alias("min_value"),
        *[compute_quantile(q).alias(name) for name, q in QUARTILES.items()],
        F.max(x).alias("max_value"),
        *[F.sum(name).alias(name) for name in sums],
    )


def describe(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Return one row of statistics per numeric column, ignoring null and NaN.

    `fields` maps each column name to its label in the result's `field` column.
    """
    structs = [
        F.struct(
            F.lit(label).alias("field"),
            F.nanvl(F.col(name).cast("double"), F.lit(None)).alias("value"),
        )
        for name, label in fields.items()
    ]
    unpivoted = df.select(F.inline(F.array(*structs)))
    # Add one null per field so that every field has an output row even if the input is empty.
    null_rows = [(label, None) for label in fields.values()]
    padded = unpivoted.unionByName(
        create_local_table(df.sparkSession, null_rows, unpivoted.schema).coalesce(1)
    )
    return describe_groups(padded, ["field"], "value")
