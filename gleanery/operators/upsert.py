"""Upsert batches into a persisted table that has one current row per key."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.sources.versions import MergedTable


def merge_loads(table: MergedTable, batches: Iterable[DataFrame]) -> DataFrame:
    """Commit each batch as one version and return the merged table.

    The cost of a commit depends only on its batch. If the table's merge uses only min and max
    aggregates, the result is the same however the batches are split, ordered or replayed.
    """
    for batch in batches:
        table.append(table.merge(batch))
    return table.read()


def split_by_time(df: DataFrame, time_col: str, n_batches: int) -> list[DataFrame]:
    """Split rows into consecutive, equal time intervals. Stage `df` first if it is expensive."""
    if n_batches < 1:
        raise ValueError("there must be at least one load")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", epoch, F.col(time_col).cast("timestamp_ntz"))
    start, end = (
        bound or 0 for bound in df.agg(F.min(seconds), F.max(seconds)).first()
    )
    batch_index = F.floor((seconds - start) * n_batches / (end - start + 1))
    return [df.filter(batch_index == i) for i in range(n_batches)]
