"""Export and upsert accounts from stored CRM query results."""

import json
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.upsert import merge_loads, split_by_time
from gleanery.sources import storage
from gleanery.sources.responses import (
    CRM,
    RECENCY_COLUMNS,
    read_records,
    filter_valid_responses,
    with_document,
)
from gleanery.sources.sinks import write_csv
from gleanery.sources.tables import read_table
from gleanery.sources.versions import MergedTable
from gleanery.sources.workspace import new_scratch_path, stage

# Export columns mapped to their CSV headers, in output order.
EXPORT_HEADERS = {
    "attributes": "属性",
    "account_id": "ID",
    "account_name": "名前",
    "phone": "電話",
}
ACCOUNT_FIELDS = ("account_name", "phone", "billing_state")


def _extract_leading_values(bodies: pa.Array) -> pa.Array:
    """Extract each record's leading values from the response bodies as strings, in document order.

    This needs a Python UDF: Spark's variant type sorts keys, and other readers escape characters.
    """
    encode_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode

    def to_utf8(value: object) -> bytes | None:
        if value is None:
            return None
        return (value if isinstance(value, str) else encode_json(value)).encode(
            errors="replace"
        )

    def parse_body(body: str | None) -> list:
        document = json.loads(body or "null")
        records = document.get("records") if isinstance(document, dict) else None
        return records if isinstance(records, list) else []

    def extract_values(record: object) -> list:
        values = record.values() if isinstance(record, dict) else ()
        return [to_utf8(value) for value in islice(values, len(EXPORT_HEADERS))]

    rows = [
        [extract_values(record) for record in parse_body(body)]
        for body in bodies.to_pylist()
    ]
    return pa.array(rows, pa.list_(pa.list_(pa.string())))


def crm_account_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each record's first four values, regardless of their keys, as a four-column CSV.

    Writes the CSV to `accounts`, its row count to `summary.json` and bad responses to `quarantine`.
    """
    output = output or new_scratch_path(spark, "crm_account_export")
    responses = read_table(spark, source, "api_responses").filter(
        F.col("service") == CRM.name
    )
    leading_values_udf = F.arrow_udf(_extract_leading_values, "array<array<string>>")
    valid_body = F.when(F.col("reason").isNull(), F.col("body"))
    parsed_responses = with_document(responses).select(
        "response_id",
        "fetched_at",
        "reason",
        "rejected_body",
        leading_values_udf(valid_body).alias("records"),
    )
    valid_responses = filter_valid_responses(parsed_responses, f"{output}/quarantine")
    records = valid_responses.select(
        "response_id", F.posexplode("records").alias("pos", "values")
    )
    export_columns = [
        F.get("values", i).alias(name) for i, name in enumerate(EXPORT_HEADERS)
    ]
    accounts = records.select("response_id", "pos", *export_columns)
    rows_written = write_csv(accounts, f"{output}/accounts", EXPORT_HEADERS)
    storage.write_json(
        spark, f"{output}/summary.json", {"accounts_written": rows_written}
    )
    return accounts


def merge_accounts(rows: DataFrame) -> DataFrame:
    """Merge to one row per account, taking each field from the latest record that includes it."""
    return rows.groupBy("account_id").agg(
        *[F.max_by(name, f"{name}_sent").alias(name) for name in ACCOUNT_FIELDS],
        *[F.max(f"{name}_sent").alias(f"{name}_sent") for name in ACCOUNT_FIELDS],
        F.max("last_seen").alias("last_seen"),
    )


def crm_account_upsert(
    spark: SparkSession, source: str, output: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Upsert query results that select different fields into `accounts` as partial updates.

    A missing field keeps its existing value, while an explicit null clears it. The table tracks
    each field's source record, so loads can arrive out of order. The input is split by time and
    committed in `loads` batches.
    """
    output = output or new_scratch_path(spark, "crm_account_upsert")
    records = stage(
        read_records(spark, source, CRM, keep_copies=True).dropna(subset="account_id")
    )
    version = F.struct(*RECENCY_COLUMNS)
    changes = records.select(
        "account_id",
        *[F.col(f"{name}.value").alias(name) for name in ACCOUNT_FIELDS],
        *[
            F.when(F.col(name).isNotNull(), version).alias(f"{name}_sent")
            for name in ACCOUNT_FIELDS
        ],
        F.col("fetched_at").alias("last_seen"),
    )
    table = MergedTable(
        spark, f"{output}/accounts", changes.schema, "account_id", merge_accounts
    )
    accounts = merge_loads(table, split_by_time(changes, "last_seen", loads))
    return accounts.select("account_id", *ACCOUNT_FIELDS, "last_seen")
