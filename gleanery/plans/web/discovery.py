"""Schema inference and flattening for each service's JSON records."""

import re
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from gleanery.functions.json import INTEGER_CODE, raw_at, type_code, type_name
from gleanery.session import run_concurrently
from gleanery.sources.responses import SERVICES, Service, with_document
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import create_local_table, read_table
from gleanery.sources.workspace import new_scratch_path, stage

VALUE_TYPES = ("array", "boolean", "number", "object", "string")
# Columns that trace a record back to its source response and position.
LINEAGE_COLUMNS = {"_response_id": "response_id", "_pos": "pos"}


def json_record_columns(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Profile each service's record keys: their JSON types and non-null, null and absent counts.

    Also writes `records/<service>`, with one column for every key, however rare. Column names are
    sanitized keys, made unique ignoring case. The `columns` table maps each column back to its
    original key.
    """
    output = output or new_scratch_path(spark, "json_record_columns")
    objects = extract_object_records(read_table(spark, source, "api_responses"))
    records = write_table(
        objects, new_scratch_path(spark, "records"), partition_by=["service"]
    )
    profile = stage(profile_keys(records))
    keys = sorted(profile.collect(), key=lambda key: (key.n_absent, key.field))
    columns = {
        name: assign_column_names([k for k in keys if k.service == name])
        for name in SERVICES
    }
    mapping = [
        (k.service, k.field, name)
        for cols in columns.values()
        for name, k in cols.items()
    ]
    schema = "service string, field string, column string"
    write_table(create_local_table(spark, mapping, schema), f"{output}/columns")

    def write_service(name: str) -> None:
        table = flatten_records(records.filter(F.col("service") == name), columns[name])
        write_table(table, f"{output}/records/{name}")

    run_concurrently(spark, *[partial(write_service, name) for name in SERVICES])
    return profile.drop("all_integers")


def extract_object_records(responses: DataFrame) -> DataFrame:
    """Extract the JSON object records from valid responses into a variant `record` column."""

    def get_records(service: Service) -> Column:
        read_as = partial(raw_at, F.col("document"), service.records_path)
        if service.wrapper:
            return read_as(f"array<struct<{service.wrapper}: variant>>")[
                service.wrapper
            ]
        return read_as("array<variant>")

    successful = responses.filter(
        F.col("service").isin(*SERVICES) & (F.col("status") == 200)
    )
    records = [
        F.when(F.col("service") == name, get_records(svc))
        for name, svc in SERVICES.items()
    ]
    return (
        with_document(successful)
        .select("service", "response_id", "document")
        .dropDuplicates(["response_id"])
        .select(
            "service",
            "response_id",
            F.posexplode(F.coalesce(*records)).alias("pos", "record"),
        )
        .filter(F.col("record").try_cast("struct<>").isNotNull())
    )


def profile_keys(records: DataFrame) -> DataFrame:
    """Compute the counts and observed JSON types for each service and key."""
    entries = F.explode(F.col("record").cast("map<string, variant>")).alias(
        "field", "value"
    )
    type_counts = (
        records.select("service", entries)
        .groupBy("service", "field", type_code(F.col("value")).alias("code"))
        .count()
    )
    json_type = type_name(F.col("code"))
    count = F.col("count")
    observed_types = [
        F.when(F.bool_or(json_type == name), name) for name in VALUE_TYPES
    ]
    key_stats = type_counts.groupBy("service", "field").agg(
        F.sum(F.when(json_type != "null", count).otherwise(0)).alias("n_values"),
        F.sum(F.when(json_type == "null", count).otherwise(0)).alias("n_null"),
        F.concat_ws(",", *observed_types).alias("json_types"),
        F.bool_and((json_type == "null") | (F.col("code") == INTEGER_CODE)).alias(
            "all_integers"
        ),
    )
    service_counts = F.broadcast(records.groupBy("service").count())
    return (
        key_stats.join(service_counts, "service")
        .withColumn("n_absent", count - F.col("n_values") - F.col("n_null"))
        .select(
            "service",
            "field",
            "n_values",
            "n_null",
            "n_absent",
            "json_types",
            "all_integers",
        )
    )


def assign_column_names(keys: Sequence[Row]) -> dict[str, Row]:
    """Map sanitized column names to profiled keys, adding a numeric suffix to later duplicates."""
    columns, used_names = {}, set(LINEAGE_COLUMNS)
    for index, key in enumerate(keys):
        name = re.sub(r"\W", "_", key.field) or "_"
        while name.lower() in used_names:
            name += f"_{index}"
        columns[name] = key
        used_names.add(name.lower())
    return columns


def flatten_records(records: DataFrame, columns: Mapping[str, Row]) -> DataFrame:
    """Flatten to a typed column per profiled key. Nested and mixed-type values become JSON text."""
    key_schema = StructType(
        [StructField(k.field, _infer_column_type(k)) for k in columns.values()]
    )
    schema = StructType(
        [StructField(name, key.dataType) for name, key in zip(columns, key_schema)]
    )
    lineage = [F.col(source).alias(name) for name, source in LINEAGE_COLUMNS.items()]
    df = records.select(
        *lineage, F.inline(F.array(F.col("record").cast(key_schema).cast(schema)))
    )
    variant_cols = [field.name for field in schema if field.dataType == VariantType()]
    return df.withColumns(
        {name: F.nullif(F.to_json(name), F.lit("null")) for name in variant_cols}
    )


def _infer_column_type(key: Row) -> DataType:
    if key.json_types == "number":
        return LongType() if key.all_integers else DoubleType()
    return {"boolean": BooleanType(), "string": StringType()}.get(
        key.json_types, VariantType()
    )
