"""Versioned change log for the listing sheet, where users favorite and annotate rooms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.sources.change_log import ChangeLog
from gleanery.sources.tables import resolve_table_path
from gleanery.sources.workspace import new_scratch_path

EDIT_REPORT_COLUMNS = ("detail_url", "favorite", "memo")


def get_sheet_log(spark: SparkSession, output: str) -> ChangeLog:
    """Return the sheet's change log under `output`. Use its `read` to load any saved version."""
    return ChangeLog(spark, f"{output}/sheet_changes", "sheet_row")


def save_sheet_version(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    version: int | None = None,
) -> DataFrame:
    """Commit the current listing sheet to `sheet_changes` and return the full edit history.

    Writes only inserted and updated rows, in full, plus a tombstone for each deleted row.
    User-added columns are tracked too. If `version` is omitted, a changed sheet gets the next
    version number. Saving is idempotent.
    """
    change_log = get_sheet_log(
        spark, output or new_scratch_path(spark, "save_sheet_version")
    )
    change_log.save(
        spark.read.parquet(resolve_table_path(source, "listing_sheet")), version
    )
    return get_sheet_edits(change_log)


def snapshot_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Merge `sheet_changes` under the `source` directory into a snapshot and return the sheet.

    Later saves and reads start from the snapshot instead of the first version. History is retained.
    """
    change_log = get_sheet_log(spark, source)
    return change_log.read(change_log.snapshot())


def get_sheet_edits(change_log: ChangeLog) -> DataFrame:
    """Return one row per change, with the updated columns and the new URL, favorite and memo."""
    values = [
        F.try_element_at("cells", F.lit(name)).alias(name)
        for name in EDIT_REPORT_COLUMNS
    ]
    sheet_row = F.col("key").alias("sheet_row")
    return change_log.changes().select(
        "version", sheet_row, "change", "changed_columns", *values
    )
