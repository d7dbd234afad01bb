"""Categorical feature encoding.

MLlib's StringIndexer collects all categories to the driver. Here they stay in a table, so any
cardinality is supported.
"""

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.lookup import Lookup
from gleanery.operators.ordering import with_row_number
from gleanery.sources.tables import create_local_table


def build_category_codes(df: DataFrame, column: str, path: str | None = None) -> Lookup:
    """Map a column's distinct non-null values to a zero-based `<column>_code` in code point order.

    The lookup table is saved at `path` so that codes can be decoded later.
    """
    code_col = f"{column}_code"
    numbered = with_row_number(
        df.select(column).dropna().distinct(), [column], code_col
    )
    return Lookup(
        numbered.withColumn(code_col, F.col(code_col).cast("int")), [column], path
    )


def one_hot(code: Column, size: int) -> Column:
    """One-hot encode `code` as an array of length `size`. A null code gives all zeros."""
    encoded = F.concat(_zeros(code), F.array(F.lit(1)), _zeros(size - 1 - code))
    return F.coalesce(encoded, _zeros(F.lit(size)))


def with_sparse_features(
    df: DataFrame, numeric_cols: Sequence[str], code_col: str, size: int
) -> DataFrame:
    """Assemble a `features` vector from `numeric_cols` and a sparse one-hot encoding of `code_col`."""
    max_code_df = create_local_table(df.sparkSession, [(size - 1,)], f"{code_col} int")
    encoder = OneHotEncoder(inputCol=code_col, outputCol="_flags", dropLast=False).fit(
        max_code_df
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "_flags"], outputCol="features"
    )
    return assembler.transform(encoder.transform(df.drop("features"))).drop("_flags")


def _zeros(count: Column) -> Column:
    return F.array_repeat(F.lit(0), count)
