"""Profile a table's columns in a single pass, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gleanery.sources.tables import create_local_table

_COLUMN_SCHEMA = "column int, column_name string, data_type string"


def profile_columns(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return each column's type, exact non-null, null and distinct counts, and numeric min and max.

    `names` overrides the column names in the result. Values are counted before the shuffle, so a
    heavily skewed value, such as null, is shuffled only once per task.
    """
    dtypes = [field.dataType for field in df.schema]
    value_cols = {f"value_{i}": dtype for i, dtype in enumerate(dict.fromkeys(dtypes))}
    structs = [
        F.struct(
            F.lit(index).alias("column"),
            *[
                (
                    F.col(f"cell_{index}")
                    if dtype == col_type
                    else F.lit(None).cast(dtype)
                ).alias(name)
                for name, dtype in value_cols.items()
            ],
        )
        for index, col_type in enumerate(dtypes)
    ]
    renamed = df.toDF(*[f"cell_{index}" for index in range(len(dtypes))])
    histogram = (
        renamed.select(F.inline(F.array(*structs)))
        .groupBy("column", *value_cols)
        .count()
    )

    is_not_null = F.array_contains(F.array(*map(F.isnotnull, value_cols)), True)
    numeric_cols = [
        name for name, dtype in value_cols.items() if isinstance(dtype, NumericType)
    ]
    numeric_value = F.coalesce(
        *[F.col(name).cast("double") for name in numeric_cols], F.expr("double(NULL)")
    )
    counts = {
        "n_values": F.sum(F.when(is_not_null, F.col("count"))),
        "n_null": F.sum(F.when(~is_not_null, F.col("count"))),
        "n_distinct": F.count_if(is_not_null),
    }
    metrics = counts | {
        "min_value": F.min(numeric_value),
        "max_value": F.max(numeric_value),
    }
    stats = histogram.groupBy("column").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    metadata = zip(
        range(len(dtypes)),
        names or df.columns,
        (dtype.simpleString() for dtype in dtypes),
    )
    metadata_df = create_local_table(df.sparkSession, metadata, _COLUMN_SCHEMA)
    return (
        metadata_df.join(stats, "column", "left").drop("column").fillna(0, list(counts))
    )
