"""Shared fixtures for a local SparkSession, sample data, and per-test input tables."""

import os
from collections.abc import Callable, Iterator
from types import ModuleType

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gleanery.operators.lookup import BROADCAST_SETTING, HOT_KEY_SETTING
from gleanery.session import build_session
from tests.building import write_rows


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data() -> str:
    """Return the directory containing the medium-sized sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def output(tmp_path) -> str:
    """Return a per-test output directory path."""
    return str(tmp_path / "output")


@pytest.fixture
def tables(spark, tmp_path) -> Callable[..., str]:
    """Provide a function that overwrites input tables from lists of dicts and returns their directory."""

    def write_tables(**rows_by_table: list[dict]) -> str:
        for name, rows in rows_by_table.items():
            write_rows(tmp_path / "source" / f"{name}.parquet", name, rows)
        return str(tmp_path / "source")

    return write_tables


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings) -> None:
    """Force large-input code paths: salted keys, no broadcast joins, and no partition coalescing."""
    settings(
        {
            BROADCAST_SETTING: "0",
            HOT_KEY_SETTING: "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def refuse_large_batches(spark, monkeypatch) -> Callable[[ModuleType, str, str], None]:
    """Patch a module's column function to fail if an Arrow batch of input pages exceeds 5 MiB."""
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")

    def patch_with_size_check(
        module: ModuleType, func_name: str, page_type: str
    ) -> None:
        @F.arrow_udf(page_type)
        def check_batch_size(pages: pa.Array) -> pa.Array:
            if pages.nbytes > 5 * 2**20:
                raise ValueError(f"a batch of {pages.nbytes} bytes")
            return pages

        original_func = getattr(module, func_name)
        monkeypatch.setattr(
            module,
            func_name,
            lambda pages, *args: original_func(check_batch_size(pages), *args),
        )

    return patch_with_size_check
