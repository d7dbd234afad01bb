"""Row validation and feature assembly for labelled examples."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.sources.sinks import write_table


def is_finite(value: Column) -> Column:
    """Check that `value` is not null, NaN or infinite. The result is never null."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def all_finite(columns: Sequence[str]) -> Column:
    """Check that every named column holds a finite number."""
    return reduce(and_, (is_finite(F.col(name)) for name in columns))


def feature_array(columns: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return F.array(*[F.col(name).cast("double") for name in columns])


def prepare_labelled_examples(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    label_col: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Return valid rows with a `features` array. Write invalid rows to `quarantine_path`, if given.

    The key can't be a feature: tables are often sorted by label, so it would cause target leakage.
    """
    if key in columns or label_col in columns:
        raise ValueError("neither the key nor the label may be a feature")
    checks = {
        "no_key": F.col(key).isNotNull(),
        "unusable_feature": all_finite(columns),
        "no_label": F.col(label_col).isNotNull(),
    }
    is_valid = reduce(and_, checks.values())
    if quarantine_path:
        reason = F.coalesce(*[F.when(~passed, name) for name, passed in checks.items()])
        write_table(df.filter(~is_valid).withColumn("reason", reason), quarantine_path)
    return df.filter(is_valid).withColumn("features", feature_array(columns))
