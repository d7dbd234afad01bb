"""Helpers for paths and small metadata files, using the same Hadoop file systems as Spark."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession | SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system for `path` and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the non-hidden entries in a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{folder}/[^_.]*")
    return len(file_system.globStatus(hadoop_path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value, such as job metrics or model parameters, to a single JSON file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value, ensure_ascii=False, indent=2).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Like `write_json`, but write atomically. `path` must not already exist."""
    write_json(spark, f"{path}.draft", value)
    file_system, temp_path = resolve_hadoop_path(spark, f"{path}.draft")
    if not file_system.rename(temp_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"{path} could not be written")


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a value saved by `write_json`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
