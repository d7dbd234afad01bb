"""Idempotent writers that make jobs safe to rerun."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gleanery.sources.csv_files import CSV_DIALECT
from gleanery.sources.tables import read_parquet_or_empty


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return saved_df.select(*rows.columns) if partition_by else saved_df


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `rows`, committing after all are written."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def append_missing(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows whose keys are not already in the Parquet table."""
    existing_df = read_parquet_or_empty(rows.sparkSession, path, rows.schema)
    rows.join(existing_df, list(keys), "left_anti").write.mode("append").parquet(path)


def write_csv(
    rows: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> int:
    """Write UTF-8 CSV with a header in every file, and return the number of records.

    `headers` selects the columns and maps each to its header name. Strings are preserved exactly,
    nulls and empty strings both become empty fields, and nested values are serialized as JSON.
    """
    dtypes = dict(rows.dtypes)
    columns = [
        (F.to_json(name) if dtypes[name].endswith(">") else F.col(name)).alias(header)
        for name, header in (headers or {name: name for name in rows.columns}).items()
    ]
    observation = Observation()
    observed_df = rows.select(*columns).observe(
        observation, F.count("*").alias("records")
    )
    observed_df.write.csv(
        path, mode="overwrite", emptyValue="", lineSep="\n", **CSV_DIALECT
    )
    return observation.get["records"]


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write one compact JSON object per row, including null fields."""
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)


def write_lines(rows: DataFrame, column: str, path: str) -> None:
    """Write each value of a string column as one line."""
    rows.select(column).write.mode("overwrite").text(path)
