"""Bounded, deterministic training samples and the holdout split reserved for evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.rows import uniform
from gleanery.ml.moments import collect_model_rows
from gleanery.sources.workspace import stage

# The approximate pre-filter oversamples so that it rarely needs a retry.
OVERDRAW, SPARE_ROWS = 1.25, 16


def is_held_out(row_id: Column | str) -> Column:
    """Return true for the fixed third of ids reserved for evaluation, or null for a null id."""
    row_id = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.crc32(row_id.cast("string").cast("binary")) % 3 == 1


def bounded_sample(
    df: DataFrame, limit: int, seed: int, by: str | None = None
) -> DataFrame:
    """Sample the `limit` distinct rows with the smallest hashes, per non-null `by` value if given.

    Adds `draw`, a value in [0, 1) for ordering or splitting the sample, and `population`, the
    total row count of the row's class. Identical rows count once, so duplicates neither dominate
    the sample nor reduce its size. Only the counts and about `limit` rows per class are shuffled.
    """
    class_sizes = _collect_class_aggregates(df, by, F.count("*"))
    hashed_df = df.withColumn("pick", uniform(seed, *df.columns))
    target_size = OVERDRAW * limit + SPARE_ROWS
    rates = {name: target_size / size for name, size in class_sizes.items()}
    while True:
        candidates_df = stage(
            hashed_df.filter(F.col("pick") < _lookup_class_value(rates, by)).distinct()
        )
        counts = dict.fromkeys(rates, 0) | _collect_class_aggregates(
            candidates_df, by, F.count("*")
        )
        # An undersampled class has many duplicates. Scale up its rate using the observed count.
        undersampled = [
            name for name, rate in rates.items() if rate < 1 and counts[name] < limit
        ]
        if not undersampled:
            break
        rates |= {
            name: rates[name] * target_size / (counts[name] + 1)
            for name in undersampled
        }
    cutoff = F.array_max(F.slice(F.sort_array(F.collect_list("pick")), 1, limit))
    sample_df = candidates_df.filter(
        F.col("pick") <= aggregate_per_class(candidates_df, by, cutoff)
    )
    population = _lookup_class_value(class_sizes, by).alias("population")
    return sample_df.select(
        *df.columns, uniform(seed, "pick").alias("draw"), population
    )


def aggregate_per_class(df: DataFrame, by: str | None, agg_expr: Column) -> Column:
    """Collect `agg_expr` per class into a literal lookup. Raises if there are too many classes."""
    return _lookup_class_value(_collect_class_aggregates(df, by, agg_expr), by)


def _class_name(by: str | None) -> Column:
    return F.col(by).cast("string") if by else F.lit("")


def _collect_class_aggregates(
    df: DataFrame, by: str | None, agg_expr: Column
) -> dict[str, float]:
    aggregated_df = df.groupBy(_class_name(by).alias("name")).agg(
        agg_expr.alias("value")
    )
    return dict(collect_model_rows(aggregated_df.dropna()))


def _lookup_class_value(values: dict[str, float], by: str | None) -> Column:
    lookup_map = F.create_map(
        *[F.lit(item) for entry in values.items() for item in entry]
    )
    return F.try_element_at(lookup_map.cast("map<string, double>"), _class_name(by))
