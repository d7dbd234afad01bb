"""Change data capture for full table loads, storing only the changed rows of each version."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from gleanery.operators.lookup import Lookup
from gleanery.operators.ordering import with_row_number
from gleanery.operators.ranking import last_per_key
from gleanery.session import run_concurrently
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import create_local_table
from gleanery.sources.versions import VersionStore

# `cells` maps column names to values, so columns can be added or dropped between versions.
# Deletes have null `cells` and `row_hash`. Only the first version and snapshots set `position`.
LOG_SCHEMA = """
    version int, key bigint, change string, changed_columns array<string>, row_hash binary,
    cells map<string, string>, position bigint"""
_NO_CHANGED_COLUMNS = "CAST(array() AS array<string>) AS changed_columns"
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class ChangeLog(VersionStore):
    """A versioned table stored as row-level changes, keyed by the unique integer column `key`.

    Changes are detected with a SHA-256 hash per row, so only keys and hashes are shuffled, and
    values are fetched only for changed rows. Values are compared exactly, and a missing column is
    treated as null. Concurrent writers are not supported. An interrupted save is not visible to
    readers and can be retried.

    Saves and reads start from the latest `snapshot`, so their cost need not grow with history.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self.key = key
        self.snapshots = VersionStore(spark, f"{path}/snapshots")

    def save(self, df: DataFrame, version: int | None = None) -> int:
        """Save a full load of the table and return its version number.

        `version` defaults to the next number, in which case no version is created if nothing has
        changed. Saving an existing version with the same data is a no-op. Raises `ValueError` on
        an attempt to rewrite history, or on a null or duplicate key.
        """
        versions = self.versions()
        schema = df.schema.toNullable()
        latest_version = max(versions, default=-1)
        target_version = latest_version + 1 if version is None else version
        if target_version <= latest_version and target_version not in versions:
            raise ValueError(
                f"version {target_version} can't follow version {latest_version}"
            )
        changes_df = self._encoded(df)
        if versions:
            base_version = min(target_version, latest_version)
            log_df = self._entries(self._folders_of(base_version))
            base_schema = self._schema(base_version)
            changed_keys, change_types = _detect_changes(changes_df, log_df)
            if (
                not change_types
                and base_schema == schema
                and version in (base_version, None)
            ):
                return base_version
            if target_version in versions:
                raise ValueError(
                    f"version {target_version} was saved before, with other rows"
                )
            columns = list(dict.fromkeys([*schema.names, *base_schema.names]))
            changes_df = _build_log_entries(
                changed_keys, change_types, changes_df, log_df, columns
            )
        else:
            changes_df = with_row_number(changes_df, ["key"], "position")

        versioned_df = changes_df.withColumn("version", F.lit(target_version)).to(
            StructType.fromDDL(LOG_SCHEMA)
        )
        write_changes = partial(write_table, versioned_df, self.folder(target_version))
        run_concurrently(
            self.spark, write_changes, partial(self._require_unique_keys, df)
        )
        self._mark(target_version, schema=schema.jsonValue())
        return target_version

    def changes(self, up_to: int | None = None) -> DataFrame:
        """Return the log entries (`LOG_SCHEMA`) through version `up_to`, or all by default."""
        folders = [
            self.folder(v) for v in self.versions() if up_to is None or v <= up_to
        ]
        return self._entries(folders)

    def snapshot(self) -> int:
        """Write a compacted, row-numbered snapshot of the latest version and return that version.

        The log is left intact, so earlier versions remain readable. An interrupted snapshot is not
        visible to readers. Nothing is written if the version is already stored in full.
        """
        version = self.version()
        folders = self._folders_of(version)
        if len(folders) > 1:
            snapshot_df = with_row_number(
                _get_current_entries(self._entries(folders)), ["key"], "position"
            )
            write_table(snapshot_df, self.snapshots.folder(version))
            self.snapshots._mark(version)
        return version

    def read(
        self, version: int | None = None, position: str | None = None
    ) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest.

        `position` names an extra column of zero-based row numbers, ordered by key. This requires a
        sort, except for the first version and snapshots, which already store their row numbers.
        """
        version = self.version() if version is None else version
        folders = self._folders_of(version)
        df = self._entries(folders)
        if len(folders) > 1:
            df = _get_current_entries(df.select("key", "version", "cells"))
            df = with_row_number(df, ["key"], "position") if position else df

        def decode_field(field: StructField) -> Column:
            if field.name == self.key:
                return F.col("key").cast(field.dataType)
            return _deserialize(
                F.try_element_at("cells", F.lit(field.name)), field.dataType
            )

        columns = [
            decode_field(field).alias(field.name) for field in self._schema(version)
        ]
        return df.select(
            *columns, *([F.col("position").alias(position)] if position else [])
        )

    def _folders_of(self, version: int) -> list[str]:
        """Return the folders that make up `version`: its latest full copy and subsequent deltas."""
        versions = self.versions()
        if version not in versions:
            raise LookupError(f"{self.path} has no version {version}")
        snapshot_version = max(
            (v for v in self.snapshots.versions() if v <= version), default=-1
        )
        deltas = [self.folder(v) for v in versions if snapshot_version < v <= version]
        return (
            deltas
            if snapshot_version < 0
            else [self.snapshots.folder(snapshot_version), *deltas]
        )

    def _entries(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_table(self.spark, [], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(*folders)

    def _schema(self, version: int) -> StructType:
        return StructType.fromJson(self._details(version)["schema"])

    def _require_unique_keys(self, df: DataFrame) -> None:
        key_counts_df = df.groupBy(F.col(self.key).alias("key")).count()
        if not key_counts_df.filter("key IS NULL OR count > 1").isEmpty():
            raise ValueError(f"{self.key} must be unique and never null")

    def _encoded(self, df: DataFrame) -> DataFrame:
        """Encode each row as an insert, hashing the name, length and text of its non-null cells."""
        renamed_df = df.toDF(*[f"cell_{i}" for i in range(len(df.columns))])
        fields = dict(sorted(zip(df.columns, renamed_df.schema)))
        key = fields.pop(self.key).name
        value_exprs = {name: _serialize_sql(field) for name, field in fields.items()}
        cells = F.expr(
            f"CAST(array({', '.join(value_exprs.values())}) AS array<string>)"
        )
        hash_args = "".join(
            f", concat('{name.encode().hex()}:', octet_length({expr}), ':', {expr})"
            for name, expr in value_exprs.items()
        )
        return renamed_df.select(
            F.col(key).cast("bigint").alias("key"),
            F.lit("insert").alias("change"),
            F.expr(_NO_CHANGED_COLUMNS),
            F.expr(f"unhex(sha2(concat_ws(''{hash_args}), 256)) AS row_hash"),
            F.map_from_arrays(
                F.lit(list(value_exprs)).cast("array<string>"), cells
            ).alias("cells"),
        )


def _get_current_entries(log_df: DataFrame) -> DataFrame:
    """Return the latest log entry for each key, excluding deleted keys."""
    return last_per_key(log_df.drop("position"), ["key"], ["version"]).dropna(
        subset="cells"
    )


def _detect_changes(
    encoded_df: DataFrame, log_df: DataFrame
) -> tuple[Lookup, set[str]]:
    """Return each changed `key` with its `change` and last saved `version`, and the change types."""
    incoming_df = encoded_df.selectExpr("key", "int(NULL) AS version", "row_hash")
    combined_df = log_df.select(*incoming_df.columns).unionByName(incoming_df)
    hashes_df = combined_df.groupBy("key").agg(
        F.max(F.when(F.isnull("version"), F.col("row_hash"))).alias("given"),
        F.max_by("row_hash", "version").alias("saved"),
        F.max("version").alias("version"),
        F.count_if(F.isnull("version")).alias("n_given"),
    )
    change = F.when(F.isnull("saved"), "insert").when(F.isnull("given"), "delete")
    # Treat duplicate keys as changed, so `save` reaches the uniqueness check and rejects them.
    changed_df = hashes_df.filter(
        ~F.equal_null("given", "saved") | (F.col("n_given") > 1)
    )
    changed_df = changed_df.select(
        "key", change.otherwise("update").alias("change"), "version"
    )
    observation = Observation()
    change_types = ("insert", "update", "delete")
    counts = [F.count_if(F.col("change") == name).alias(name) for name in change_types]
    return Lookup(changed_df.observe(observation, *counts), ["key"]), set(
        filter(observation.get.get, change_types)
    )


def _build_log_entries(
    changed_keys: Lookup,
    change_types: set[str],
    encoded_df: DataFrame,
    log_df: DataFrame,
    columns: list[str],
) -> DataFrame:
    """Build log entries for the changed keys, reading new and old values only when needed."""
    deletes_df = changed_keys.table.filter("change = 'delete'").selectExpr(
        "*", _NO_CHANGED_COLUMNS
    )
    if change_types <= {"delete"}:
        return deletes_df
    upserts_df = encoded_df.drop("change").join(changed_keys.side, "key")
    if "update" in change_types:
        previous_df = log_df.drop("change").join(changed_keys.side, ["key", "version"])
        old_values = Lookup(
            previous_df.filter("change = 'update'").selectExpr("key", "cells AS old"),
            ["key"],
        )

        def has_changed(name: Column) -> Column:
            is_same = F.equal_null(
                F.try_element_at("cells", name), F.try_element_at("old", name)
            )
            return F.isnotnull("old") & ~is_same

        upserts_df = upserts_df.join(old_values.side, "key", "left")
        upserts_df = upserts_df.withColumn(
            "changed_columns", F.filter(F.lit(columns), has_changed)
        )
    return upserts_df.unionByName(deletes_df, allowMissingColumns=True)


def _serialize_sql(field: StructField) -> str:
    """Build SQL to serialize a column: strings as is, other types as a one-element JSON array."""
    if isinstance(field.dataType, StringType):
        return field.name
    options = ", ".join(
        repr(part) for option in _JSON_TIMESTAMP_OPTIONS.items() for part in option
    )
    return f"nvl2({field.name}, to_json(array({field.name}), map({options})), NULL)"


def _deserialize(serialized: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return serialized
    return F.from_json(serialized, ArrayType(data_type), _JSON_TIMESTAMP_OPTIONS)[0]
