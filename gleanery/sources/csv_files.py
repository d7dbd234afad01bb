"""Read CSV files with headers into typed DataFrames, using an explicit or inferred schema."""

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.functions.csv import DECIMAL_NUMBER
from gleanery.functions.text import non_empty
from gleanery.sources.csv_dialects import Dialect
from gleanery.sources.csv_splits import CsvSplits
from gleanery.sources.workspace import stage

# Standard CSV: a header row, doubled quotes, literal backslashes and no whitespace trimming.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Ordered from narrowest to widest. A column gets the widest type that any of its values needs.
TYPE_LATTICE = ("bigint", "double", "string")
ALL_NULL_COLUMN_TYPE = "double"
# Exceeding this is an error: it indicates headerless files whose first rows are read as names.
MAX_INFERRED_COLUMNS = 10_000
HEADING = "heading"

_QUARANTINE_COLUMNS = ["file_path", "reason", "record"]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    optional: Sequence[str] = (),
    aliases: Mapping[str, Sequence[str]] | None = None,
    header_as: str | None = None,
    quarantine: str | None = None,
    lenient: bool = False,
    split_bytes: int | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read the columns of `schema` from CSV files, matching each file's header by exact name.

    Extra columns are ignored. A missing column is an error unless it is listed in `optional`.
    Missing and empty values are null. `aliases` maps columns to alternative header names, and
    `header_as` names an extra column holding each record's header. Files larger than `split_bytes`
    are read by multiple tasks, regardless of field contents or `dialect`.

    Records that are malformed or fail a type cast are written to the `quarantine` table with their
    file path and rejection reason. Without a quarantine table they raise an error, unless `lenient`
    is set: then they are kept with null for unparseable values, and a warning reports their count.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def find_index(column: str) -> Column:
        candidate_names = [column, *(aliases or {}).get(column, ())]
        matches = [
            F.nullif(F.array_position("names", name), F.lit(0))
            for name in candidate_names
        ]
        return F.coalesce(*matches).cast("int") - 1

    splits = CsvSplits(spark, path, split_bytes, dialect)
    missing = [
        F.when(find_index(name).isNull(), name)
        for name in schema.names
        if name not in optional
    ]
    missing_message = F.concat(
        "file_path", F.lit(" has no column "), F.coalesce(*missing, F.lit(None))
    )
    if schema_error := splits.table.agg(F.min(missing_message)).first()[0]:
        raise ValueError(schema_error)

    header = [F.array_join("names", ",").alias("header")] if header_as else []
    records_df = splits.records(
        F.array(*map(find_index, schema.names)).alias("places"), *header
    )
    values = [
        _cell_value(i).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    cast_errors = [
        F.when(_cell_value(i).isNotNull() & value.isNull(), f"bad_{name}")
        for i, (name, value) in enumerate(zip(schema.names, values))
    ]
    row = F.struct(*values, *[F.col("header").alias(header_as) for _ in header])
    parsed_df = records_df.withColumns(
        {"row": row, "reason": F.coalesce("reason", *cast_errors)}
    )
    if quarantine:
        return _quarantine_invalid_records(
            stage(_with_quarantine_columns(parsed_df, "row")), quarantine
        ).select("row.*")
    record_text = F.make_valid_utf8(F.col("record").cast("string"))
    error_message = F.format_string(
        "%s: %s in record %.200s", "file_path", "reason", record_text
    )
    if lenient:
        observation = Observation()
        sample_error = F.min(F.when(F.isnotnull("reason"), error_message)).alias(
            "first"
        )
        result_df = stage(
            parsed_df.observe(
                observation, F.count("reason").alias("count"), sample_error
            ).select("row.*")
        )
        if observation.get["count"]:
            warnings.warn(
                "{count} bad CSV records, as {first}".format(**observation.get),
                stacklevel=2,
            )
        return result_df
    validated_row = F.when(F.isnull("reason"), F.col("row")).otherwise(
        F.raise_error(error_message)
    )
    # Use a generator so downstream filters don't repeat the validation for each referenced column.
    return parsed_df.select(F.inline(F.array(validated_row)))


def read_inferred_csv(
    spark: SparkSession, path: str, quarantine: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read CSV files with the union of their columns, inferring types from all values.

    Columns are matched by exact name. Missing and empty values are null; no others are. Names that
    are empty or collide case-insensitively get a numeric suffix, and every column keeps its
    original name in its `heading` metadata. Malformed records are written to `quarantine`.
    """
    splits = CsvSplits(spark, path, dialect=dialect)
    headings = _collect_header_names(splits.table)
    indices = F.transform(
        F.lit(headings), lambda heading: F.array_position("names", heading) - 1
    )
    records_df = splits.records(indices.cast("array<int>").alias("places"))
    cells = {
        f"cell_{i}": F.when(F.isnull("reason"), _cell_value(i))
        for i in range(len(headings))
    }
    # Infer types during the parsing pass so the files are read only once.
    observation = Observation()
    type_metrics = [F.max(_infer_type_index(F.col(name))).alias(name) for name in cells]
    parsed_df = stage(
        _with_quarantine_columns(records_df.withColumns(cells), *cells).observe(
            observation, *type_metrics
        )
    )
    type_indices = map(observation.get.get, cells)
    data_types = [
        ALL_NULL_COLUMN_TYPE if i is None else TYPE_LATTICE[i] for i in type_indices
    ]
    columns = [
        F.col(cell).cast(data_type).alias(name, metadata={HEADING: heading})
        for cell, data_type, name, heading in zip(
            cells, data_types, _to_column_names(headings), headings
        )
    ]
    return _quarantine_invalid_records(parsed_df, quarantine).select(*columns)


def read_by_position(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read `write_csv` output by column position, one file per task, ignoring the headers."""
    return spark.read.csv(path, schema, multiLine=True, lineSep="\n", **CSV_DIALECT)


def _cell_value(column_index: int) -> Column:
    return non_empty(F.get("cells", F.col("places")[column_index]))


def _with_quarantine_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the quarantine columns, which are null for valid records."""
    quarantine_cols = [
        F.when(F.isnotnull("reason"), F.col(name)).alias(name)
        for name in _QUARANTINE_COLUMNS
    ]
    return df.select(*columns, *quarantine_cols)


def _quarantine_invalid_records(df: DataFrame, quarantine: str) -> DataFrame:
    df.dropna(subset="reason").select(_QUARANTINE_COLUMNS).write.mode(
        "overwrite"
    ).parquet(quarantine)
    return df.filter(F.isnull("reason"))


def _collect_header_names(splits_df: DataFrame) -> list[str]:
    """Collect the distinct header names in order of first appearance, with files sorted by path."""
    names_df = splits_df.select(
        "file_path", F.posexplode("names").alias("place", "name")
    )
    first_seen_df = names_df.groupBy("name").agg(
        F.min(F.struct("file_path", "place")).alias("first")
    )
    headings = [
        row.name
        for row in first_seen_df.orderBy("first").take(MAX_INFERRED_COLUMNS + 1)
    ]
    if not 0 < len(headings) <= MAX_INFERRED_COLUMNS:
        raise ValueError(
            f"the files' headers must name from 1 to {MAX_INFERRED_COLUMNS} columns"
        )
    return headings


def _infer_type_index(cell: Column) -> Column:
    """Return the `TYPE_LATTICE` index of the narrowest type for `cell`, or null if it is null."""
    is_integer = cell.rlike(r"\A[+-]?[0-9]++\z") & cell.try_cast("bigint").isNotNull()
    is_number = cell.rlike(rf"\A{DECIMAL_NUMBER}\z")
    return F.when(is_integer, 0).when(is_number, 1).when(cell.isNotNull(), 2)


def _to_column_names(headings: Sequence[str]) -> list[str]:
    names, used_names = [], {""}
    for i, name in enumerate(headings):
        while name.lower() in used_names:
            name += f"_{i}"
        names.append(name)
        used_names.add(name.lower())
    return names
