"""Select the first, last or top N rows per key, reducing map-side to minimise the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row that sorts last for each key. Nulls sort first."""
    return _select_row_per_key(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row that sorts first for each key."""
    return _select_row_per_key(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by))
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows for each key, numbered from 1 in `rank_col`.

    Spark applies the limit in every input partition before the shuffle, as long as `limit` is at
    most `spark.sql.optimizer.windowGroupLimitThreshold`, which is 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*[name for name in df.columns if name not in keys])


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")
