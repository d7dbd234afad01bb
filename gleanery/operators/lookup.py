"""Skew-aware joins against lookup tables of any size with few rows per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gleanery.sources.sinks import write_table
from gleanery.sources.tables import create_local_table
from gleanery.sources.workspace import new_scratch_path, stage

BROADCAST_SETTING = "spark.gleanery.lookup.broadcastBytes"
HOT_KEY_SETTING = "spark.gleanery.lookup.rowsPerKey"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
DEFAULT_ROWS_PER_KEY = 250_000
# Salt only the most frequent keys. Any other key accounts for less than 0.01% of the rows.
MAX_SALTED_KEYS = 10_000


class Lookup:
    """A lookup table that is materialized and sized once, then reused across joins.

    The table is broadcast if its estimated size is within `spark.gleanery.lookup.broadcastBytes`.
    Otherwise, the other side is staged and counted by key before a shuffle join. Keys with more
    than `spark.gleanery.lookup.rowsPerKey` rows are salted across as many tasks as needed.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], path: str | None = None):
        spark = table.sparkSession
        path = path or new_scratch_path(spark, "lookup")
        self.keys = list(keys)
        # Estimate the size from the rows, since compressed files can be a thousand times smaller.
        observation = Observation()
        size_bytes = F.sum(_estimate_size_bytes(F.struct("*"), table.schema)).alias(
            "bytes"
        )
        self.table = write_table(table.observe(observation, size_bytes), path)
        broadcast_threshold = int(
            spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.is_small = (observation.get["bytes"] or 0) <= broadcast_threshold

    @property
    def side(self) -> DataFrame:
        """The table for an unsalted join, hinted for broadcast if small or sort-merge otherwise."""
        return F.broadcast(self.table) if self.is_small else self.table.hint("merge")

    def join(
        self, df: DataFrame, row_id_cols: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join `df` to the table. `row_id_cols` identify rows within a join key, for salting."""
        if self.is_small:
            return df.join(self.side, self.keys, how)
        df = stage(df)
        hot_keys_df = self._hot_keys(df)
        if hot_keys_df is None:
            return df.join(self.side, self.keys, how)
        num_salts = F.coalesce("_salts", F.lit(1))
        left_df = df.join(F.broadcast(hot_keys_df), self.keys, "left")
        left_df = left_df.withColumn(
            "_salt", F.pmod(F.xxhash64(*row_id_cols), num_salts)
        ).drop("_salts")
        right_df = self.table.join(F.broadcast(hot_keys_df), self.keys, "left")
        right_df = right_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ).drop("_salts")
        return left_df.join(right_df.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def _hot_keys(self, df: DataFrame) -> DataFrame | None:
        spark = df.sparkSession
        rows_per_key = int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY)))
        salt_counts_df = df.groupBy(*self.keys).agg(
            F.ceil(F.count("*") / rows_per_key).alias("_salts")
        )
        hot_keys = (
            salt_counts_df.filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .take(MAX_SALTED_KEYS)
        )
        return (
            create_local_table(spark, hot_keys, salt_counts_df.schema)
            if hot_keys
            else None
        )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-row size as one 8-byte word plus any nested or variable-length data."""
    word_size = F.lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return F.coalesce(total, word_size)
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(word_size + F.octet_length(value), word_size)
    return word_size
