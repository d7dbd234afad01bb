"""Discover downloaded files and load them into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.csv import (
    split_csv_fields,
    split_csv_records,
    decimal_number,
    quotes_are_closed,
    unquote,
)
from gleanery.functions.paths import file_name
from gleanery.functions.text import non_empty
from gleanery.operators.partitioning import repartition_scan
from gleanery.operators.profiles import profile_columns
from gleanery.session import run_concurrently
from gleanery.sources.csv_dialects import Dialect
from gleanery.sources.csv_files import HEADING, read_csv, read_inferred_csv
from gleanery.sources.files import read_inbox
from gleanery.sources.sinks import write_table
from gleanery.sources.workspace import new_scratch_path, stage

# Columns of a downloaded map points file, in order, mapped to their parsers.
POINT_COLUMNS = {"pref_name": non_empty, "lat": decimal_number, "lon": decimal_number}


def binary_glob_scan(
    spark: SparkSession, source: str, *, pattern: str = "scans/*/*.pdf"
) -> DataFrame:
    """Return the size and SHA-256 of each file whose path matches the glob `pattern`.

    `*` does not match `/`. `source` is a directory containing either the inbox table or raw files.
    """
    return read_inbox(spark, source, pattern).select(
        "file_path",
        file_name(F.col("file_path")).alias("file_name"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def combine_csv_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    columns: str,
    optional: Sequence[str] = (),
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Combine the CSV files in `source`, whose layouts may differ, into one typed `table`.

    `columns` is a DDL schema such as `"id bigint, name string"`. Columns are matched against each
    file's header, which is stored as `header`. The job fails before writing if a file is missing a
    column not listed in `optional`. Malformed records and records with type mismatches go to
    `quarantine`. `dialect` sets the `delimiter` and `encoding`.
    """
    output = output or new_scratch_path(spark, "combine_csv_files")
    options = {
        "header_as": "header",
        "quarantine": f"{output}/quarantine",
        "dialect": dialect,
    }
    return write_table(
        read_csv(spark, source, columns, optional, **options), f"{output}/table"
    )


def infer_csv_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Load the CSV files in the `source` directory into one `table` with an inferred schema.

    Columns are matched by name and typed as the first of bigint, double and string that fits every
    value across all files. Malformed records go to `quarantine`. Returns one profile row per saved
    column, with its type, counts, min and max. `dialect` sets the `delimiter` and `encoding`.
    """
    output = output or new_scratch_path(spark, "infer_csv_table")
    df = read_inferred_csv(spark, source, f"{output}/quarantine", dialect)
    headers = [field.metadata[HEADING] for field in df.schema]
    return profile_columns(write_table(df, f"{output}/table"), headers)


def csv_typed_scan(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read all downloaded map points files into one typed table.

    Writes valid records to `points`. Invalid records, and files with invalid UTF-8, an unclosed
    quote or an unexpected header, go to `quarantine` with their file path.
    """
    output = output or new_scratch_path(spark, "csv_typed_scan")
    parsed_df = stage(
        _parse_records(
            _split_into_records(
                repartition_scan(read_inbox(spark, source, ending=".csv"))
            )
        )
    )
    is_valid = F.col("reason").isNull()
    valid_df = parsed_df.filter(is_valid).select("file_path", *POINT_COLUMNS)
    invalid_df = parsed_df.filter(~is_valid).select("file_path", "reason", "bad_record")
    run_concurrently(
        spark,
        lambda: write_table(valid_df, f"{output}/points"),
        lambda: write_table(invalid_df, f"{output}/quarantine"),
    )
    records = parsed_df.filter(is_valid | F.col("bad_record").isNotNull())
    return records.select("file_path", is_valid.alias("is_valid"), *POINT_COLUMNS)


def _split_into_records(files: DataFrame) -> DataFrame:
    """Explode each file into one row per data `record`, or one row with a `reason` if invalid."""
    text, records = F.col("text"), F.col("records")
    header = F.transform(split_csv_fields(F.get(records, 0)), unquote)
    reason = (
        F.when(text.isNull(), "not_utf8")
        .when(records.isNull(), "unclosed_quote")
        .when(~header.eqNullSafe(F.lit(list(POINT_COLUMNS))), "wrong_header")
    )
    data_records = F.slice(records, 2, F.array_size(records))
    rows = F.when(F.col("reason").isNull(), data_records).otherwise(F.lit([None]))
    return (
        files.withColumn("text", F.try_validate_utf8(F.col("content").cast("string")))
        .withColumn("records", F.when(quotes_are_closed(text), split_csv_records(text)))
        .withColumn("reason", reason)
        .select("file_path", "reason", F.explode(rows).alias("record"))
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse records into typed columns, keeping the raw text and a `reason` for invalid ones."""
    cells = {
        f"{name}_cell": unquote(F.get("fields", i))
        for i, name in enumerate(POINT_COLUMNS)
    }
    values = {
        name: parser(F.col(f"{name}_cell")) for name, parser in POINT_COLUMNS.items()
    }
    parse_errors = [
        F.when(F.isnull(name) & (F.col(f"{name}_cell") != ""), f"bad_{name}")
        for name in values
    ]
    field_count_error = F.when(
        F.array_size("fields") != len(POINT_COLUMNS), "wrong_field_count"
    )
    is_valid = F.col("reason").isNull()
    return (
        records.withColumn("fields", split_csv_fields(F.col("record")))
        .withColumns(cells)
        .withColumns(values)
        .withColumn("reason", F.coalesce("reason", field_count_error, *parse_errors))
        .select(
            "file_path",
            "reason",
            F.when(~is_valid, F.col("record")).alias("bad_record"),
            *[F.when(is_valid, F.col(name)).alias(name) for name in values],
        )
    )
