"""Schemas and readers for the input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.sources import storage
from gleanery.sources.csv_files import read_csv

SCHEMAS = {
    "api_responses": """
        response_id bigint, service string, fetched_at timestamp_ntz, endpoint string,
        params array<struct<name: string, value: string>>, search_term string, status int,
        failure string, body string""",
    "listing_pages": """
        page_id bigint, run_date date, fetched_at timestamp_ntz, url string, status int,
        redirect_url string, html string""",
    "raw_pages": """
        page_id bigint, run_date date, fetched_at timestamp_ntz, url string, content_type string,
        content binary""",
    "listing_sheet": """
        sheet_row bigint, updated_on string, building_image string, address string,
        station_walk string, building_age string, floors string, floor_plan_image string,
        rent string, admin_fee string, deposit string, key_money string, layout string,
        floor_area string, detail_url string, favorite string, memo string""",
    "inbox_files": """
        file_id bigint, file_path string, modified_at timestamp_ntz, content binary,
        page_count int, response string""",
    "form_submits": """
        submit_id bigint, submitted_at timestamp_ntz, form string, number1 string, number2 string,
        quantity string""",
    "map_points": "point_id bigint, pref_name string, lat double, lon double",
    "chat_events": """
        conv_id bigint, turn int, sent_at timestamp_ntz, role string, text string,
        cleared boolean, model_choice string, temperature double""",
    "social_users": "user_id bigint, screen_name string, created_at timestamp_ntz, entities string",
    "social_follows": "follower_id bigint, followee_id bigint, followed_at timestamp_ntz",
    "social_posts": "post_id bigint, user_id bigint, created_at timestamp_ntz, text string",
    "ad_viewers": "viewer_id bigint, age double, salary double, purchased int",
    "flower_samples": """
        sample_id bigint, sepal_length double, sepal_width double, petal_length double,
        petal_width double, color string, species string""",
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string""",
    "downloads": "url string, object_key string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Config key for the directory where malformed CSV records are quarantined. If unset, a warning
# reports their count, and jobs treat unparseable fields as ordinary nulls.
QUARANTINE_CONF_KEY = "spark.gleanery.csv.quarantine"
# Columns that a CSV file may omit. All other table columns must appear in its header.
OPTIONAL_COLUMNS = {"flower_samples": ["color"], "listing_sheet": ["memo"]}
# Alternative header names commonly found in CSV exports.
COLUMN_ALIASES = {
    **dict.fromkeys(("point_id", "sample_id", "viewer_id"), ("id", "Id")),
    "pref_name": ["name"],
    "lat": ["latitude"],
    "lon": ["longitude"],
}


def configure_session(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def resolve_table_path(source: str, table_name: str) -> str:
    """Return `source` if it is a Parquet or CSV path, otherwise the table's path under it."""
    source = str(source).rstrip("/")
    return (
        source
        if source.endswith((".parquet", ".csv"))
        else f"{source}/{table_name}.parquet"
    )


def read_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, from Parquet or from CSV with a header.

    CSV headers may also use PascalCase, such as `SepalLength`, or any of the `COLUMN_ALIASES`.
    """
    configure_session(spark)
    path = resolve_table_path(source, table_name)
    if path.endswith(".csv"):
        schema = StructType.fromDDL(SCHEMAS[table_name])
        aliases = {
            column: [column.title().replace("_", ""), *COLUMN_ALIASES.get(column, ())]
            for column in schema.names
        }
        quarantine_dir = spark.conf.get(QUARANTINE_CONF_KEY, None)
        optional_cols = OPTIONAL_COLUMNS.get(table_name, [])
        quarantine_path = quarantine_dir and f"{quarantine_dir}/{table_name}"
        return read_csv(
            spark,
            path,
            schema,
            optional_cols,
            aliases,
            quarantine=quarantine_path,
            lenient=True,
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    """Read one JSON record per line. Without a schema, the columns are the union of all keys."""
    return spark.read.json(path, schema, allowSingleQuotes=False)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table from earlier runs, or return an empty DataFrame if it doesn't exist."""
    empty_df = create_local_table(spark, [], schema)
    if not storage.exists(spark, path):
        return empty_df
    return spark.read.schema(schema).parquet(path).to(empty_df.schema)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """A few rows as a table held in the query plan, without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    schema = schema.toNullable()
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
