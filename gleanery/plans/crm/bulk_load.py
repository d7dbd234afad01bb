"""Batch rows into size-limited JSON payloads for a bulk API."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.json import to_compact_json
from gleanery.operators.ordering import with_row_number
from gleanery.operators.search import require_columns
from gleanery.sources.sinks import write_lines
from gleanery.sources.tables import read_table
from gleanery.sources.workspace import new_scratch_path, stage

# Source customer columns mapped to their target account fields.
CUSTOMER_FIELDS = {
    "c_custkey": "AccountNumber",
    "c_name": "Name",
    "c_mktsegment": "Industry",
}
BATCH_SIZE = 200


def build_batch_payloads(
    df: DataFrame, fields: Mapping[str, str], batch_size: int
) -> DataFrame:
    """Batch rows into JSON arrays by their gapless `row_no`. Only the last batch can be partial."""
    if batch_size < 1:
        raise ValueError("a batch must hold at least one record")
    record = to_compact_json(
        F.struct(*[F.col(name).alias(key) for name, key in fields.items()])
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("row_no", record.alias("json"))))
    return df.groupBy(F.expr(f"row_no div {batch_size:d}").alias("batch_no")).agg(
        F.count("*").alias("n_records"),
        F.concat(F.lit("["), F.array_join(sorted_rows["json"], ","), F.lit("]")).alias(
            "payload"
        ),
    )


def bulk_load_batches(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
    fields: Mapping[str, str] = CUSTOMER_FIELDS,
) -> DataFrame:
    """Serialise all customers as accounts, in key order, and write `payloads`, one per line."""
    output = output or new_scratch_path(spark, "bulk_load_batches")
    customers = read_table(spark, source, "customer")
    require_columns(fields, customers.columns)
    projected_df = customers.select(*dict.fromkeys(["c_custkey", *fields]))
    numbered_df = with_row_number(projected_df, ["c_custkey"], "row_no")
    batches = stage(build_batch_payloads(numbered_df, fields, batch_size))
    write_lines(batches, "payload", f"{output}/payloads")
    return batches


def sandbox_account_batches(
    spark: SparkSession,
    output: str | None = None,
    *,
    count: int = 55_000,
    billing_state: str = "GA",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Generate numbered accounts for load-testing a sandbox, and write them as `payloads`."""
    output = output or new_scratch_path(spark, "sandbox_account_batches")
    accounts = spark.range(count).select(
        F.col("id").alias("row_no"),
        F.format_string("test account %d", "id").alias("name"),
        F.lit(billing_state).alias("state"),
    )
    batches = build_batch_payloads(
        accounts, {"name": "Name", "state": "BillingState"}, batch_size
    )
    write_lines(batches, "payload", f"{output}/payloads")
    return batches
