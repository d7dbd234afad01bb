"""Versioned Parquet tables, where each update writes a new version alongside the current one."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.session import run_concurrently
from gleanery.sources import storage
from gleanery.sources.sinks import write_table
from gleanery.sources.tables import create_local_table

COMMIT_MARKER = "_COMMITTED"
MAX_PARTS = 8
MAX_LISTED_KEYS = 1000
KEY_BITS_PER_RUN = 12
NUM_BUCKETS = 256

Action = Callable[[], object]


class VersionStore:
    """Numbered version folders under a path, each committed by a marker file written last."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def versions(self) -> list[int]:
        """Return all committed version numbers, oldest first."""
        markers = storage.glob(self.spark, f"{self.path}/v[0-9]*/{COMMIT_MARKER}")
        return sorted(int(marker.split("/")[-2][1:]) for marker in markers)

    def version(self) -> int:
        """Return the current version number, or -1 if nothing has been committed."""
        return max(self.versions(), default=-1)

    def folder(self, version: int) -> str:
        """Return the path of a version's folder."""
        return f"{self.path}/v{version:08d}"

    def _mark(self, version: int, **metadata) -> None:
        marker = f"{self.folder(version)}/{COMMIT_MARKER}"
        storage.publish_json(self.spark, marker, {"version": version, **metadata})

    def _details(self, version: int) -> dict:
        return storage.read_json(self.spark, f"{self.folder(version)}/{COMMIT_MARKER}")


class VersionedTable(VersionStore):
    """A table whose readers see the latest committed version.

    An interrupted update is invisible to readers and safe to rerun. Only one writer is supported
    at a time. It deletes its own versions once neither the current nor the previous version
    references them, so a long-running stream does not exhaust storage. Versions from earlier
    writers are never deleted.
    """

    # The data layout within a version's folder. A table with a different layout is rejected.
    layout: str | None = None

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = schema
        self._written: list[int] = []

    def version(self) -> int:
        """Return the current version number, or -1 if nothing has been committed."""
        return self._written[-1] if self._written else super().version()

    def parts(self) -> list[int]:
        """Return the versions that make up the current snapshot, oldest first."""
        if (version := self.version()) < 0:
            return []
        metadata = self._details(version)
        if metadata.get("layout") != self.layout:
            raise ValueError(f"{self.path} was written with another layout")
        return metadata.get("parts", [version])

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first commit."""
        return self._rows_of(self.parts())

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Commit `df`, which may be derived from `read()`, as the given or the next version."""
        self._commit(df, [], version)

    def _rows_of(self, parts: Sequence[int]) -> DataFrame:
        return self._rows_in([self.folder(part) for part in parts])

    def _rows_in(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _save(self, df: DataFrame, folder: str) -> None:
        write_table(df, folder)

    def _commit(
        self,
        df: DataFrame,
        retained_parts: Sequence[int],
        version: int | None,
        *actions: Action,
    ) -> None:
        previous_parts = self.parts()
        version = self.version() + 1 if version is None else version
        run_concurrently(
            df.sparkSession, lambda: self._save(df, self.folder(version)), *actions
        )
        self._mark(version, parts=[*retained_parts, version], layout=self.layout)
        for expired in set(self._written) - {*previous_parts, version}:
            file_system, hadoop_path = storage.resolve_hadoop_path(
                self.spark, self.folder(expired)
            )
            file_system.delete(hadoop_path, True)
        self._written = [part for part in self._written if part in previous_parts] + [
            version
        ]


class MergedTable(VersionedTable):
    """A merge-on-read versioned table, where each update appends only its changes as a new part.

    `merge` reduces the rows of any consecutive parts to their current state. It runs on read, and
    to compact the newest parts once there are `MAX_PARTS`. Compaction skips a part that is larger
    than all later parts combined, so small updates do not rewrite a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self.key, self.merge = key, merge

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first commit."""
        parts = self.parts()
        return (
            self.merge(self._rows_of(parts)) if len(parts) > 1 else self._rows_of(parts)
        )

    def append(
        self, changes: DataFrame, version: int | None = None, *actions: Action
    ) -> None:
        """Commit `changes`, which must already be merged, as the given or the next version.

        `actions` run concurrently with the write and must succeed before the version is committed.
        """
        parts = self.parts()
        n_retained = len(parts)
        if n_retained >= MAX_PARTS:
            sizes = [
                storage.size_in_bytes(self.spark, self.folder(part)) for part in parts
            ]
            n_retained = next(
                (i for i in range(n_retained) if sizes[i] <= sum(sizes[i + 1 :])),
                n_retained - 1,
            )
            changes = self.merge(self._rows_of(parts[n_retained:]).unionByName(changes))
        self._commit(changes, parts[:n_retained], version, *actions)

    def _save(self, df: DataFrame, folder: str) -> None:
        write_table(df.sortWithinPartitions(self.key), folder)


class BucketedTable(MergedTable):
    """A merge-on-read table with integer keys, whose parts are partitioned by key bucket.

    Ranges of consecutive keys are assigned to buckets round-robin. Ids that increase over time keep
    the active keys in a few buckets, while any set of ids produces at most `NUM_BUCKETS` folders.
    """

    layout = f"runs of {2**KEY_BITS_PER_RUN} keys in {NUM_BUCKETS} buckets"

    def stored_near(self, keys_df: DataFrame) -> DataFrame:
        """Read the unmerged rows for at least the keys in `keys_df`, listing only their buckets.

        Files are sorted by key, so for a small key set the scan also skips most of each bucket.
        """
        key_rows = (
            keys_df.select(self.key, self._bucket())
            .coalesce(1)
            .take(MAX_LISTED_KEYS + 1)
        )
        use_key_filter = len(key_rows) <= MAX_LISTED_KEYS
        bucket_rows = (
            key_rows
            if use_key_filter
            else keys_df.select(self._bucket()).distinct().collect()
        )
        bucket_ids = ",".join({str(row.bucket) for row in bucket_rows})
        patterns = [
            f"{self.folder(part)}/bucket={{{bucket_ids}}}" for part in self.parts()
        ]
        folders = [
            folder
            for pattern in patterns
            for folder in storage.glob(self.spark, pattern)
        ]
        df = self._rows_in(folders)
        return (
            df.filter(F.col(self.key).isin([key for key, _ in key_rows]))
            if use_key_filter
            else df
        )

    def _bucket(self) -> Column:
        return F.pmod(
            F.shiftright(self.key, KEY_BITS_PER_RUN), F.lit(NUM_BUCKETS)
        ).alias("bucket")

    def _save(self, df: DataFrame, folder: str) -> None:
        # Rebalance to write one file per small bucket and split a skewed bucket across tasks.
        bucketed = df.select("*", self._bucket()).hint("rebalance", "bucket")
        writer = bucketed.sortWithinPartitions("bucket", self.key).write.partitionBy(
            "bucket"
        )
        writer.option("partitionOverwriteMode", "static").parquet(folder, "overwrite")
