"""Tests for storing table versions as a change log. All rows are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from gleanery.plans.listings.sheet import get_sheet_log, snapshot_sheet
from gleanery.sources import storage
from gleanery.sources.change_log import ChangeLog
from gleanery.sources.tables import create_local_table
from tests.comparing import assert_same_rows, get_physical_plan


def reference_changes(version, old, new):
    for key in old.keys() | new.keys():
        if key not in old or key not in new:
            yield version, key, "insert" if key in new else "delete", []
        elif changed_columns := [
            name for name, x, y in zip("ba", old[key], new[key]) if x != y
        ]:
            yield version, key, "update", changed_columns


def test_log_matches_reference_diff_and_reconstructs_every_version(
    spark, output, as_if_large
):
    rng = random.Random(4)
    log = ChangeLog(spark, output, "id")
    states, expected = {0: {}}, []
    for version in (1, 2, 3):
        keys = rng.sample(range(-50, 150), 150)
        states[version] = {
            key: rng.choices([None, "", "null", "x"], k=2) for key in keys
        }
        rows = [(*values, key) for key, values in states[version].items()]
        log.save(create_local_table(spark, rows, "b string, a string, id int"), version)
        expected += reference_changes(version, states[version - 1], states[version])
    assert_same_rows(
        log.changes()["version", "key", "change", "changed_columns"], expected
    )
    for version in (1, 2, 3):
        assert_same_rows(
            log.read(version), [(*row, key) for key, row in states[version].items()]
        )


def test_schema_evolution_adds_drops_and_reorders_columns_of_any_type(spark, output):
    log = ChangeLog(spark, output, "id")
    log.save(
        create_local_table(
            spark, [(1, "a", "b"), (2, None, "b")], "id int, old string, k string"
        )
    )
    schema = """
        `seen on 2.2.` date, x double, n decimal(20, 2), t timestamp_ntz, raw binary,
        tags array<string>, k string, id int"""
    timestamp = datetime(2024, 2, 5, 1, 2, 3, 456789)
    values = (
        date(2024, 2, 2),
        float("nan"),
        Decimal("0.10"),
        timestamp,
        b"\xff",
        ["", None],
    )
    rows = [(*values, "b", 1), (*[None] * 6, "b", 2)]
    assert log.save(create_local_table(spark, rows, schema)) == 1
    assert_same_rows(log.read(), rows)
    changed_columns = ["seen on 2.2.", "x", "n", "t", "raw", "tags", "old"]
    assert log.changes().filter("version = 1")["key", "changed_columns"].collect() == [
        (1, changed_columns)
    ]


def test_save_is_atomic_and_idempotent(spark, output, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped halfway")

    log = ChangeLog(spark, output, "id")
    log.save(spark.range(3), 5)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped halfway"
    ):
        patch.setattr(storage, "publish_json", fail_publish)
        log.save(spark.range(100), 6)
    assert log.read().count() == 3
    assert [log.save(spark.range(n), v) for n, v in ((2, 6), (3, 5), (2, None))] == [
        6,
        5,
        6,
    ]
    assert (log.versions(), log.changes().count(), log.read().count()) == ([5, 6], 4, 2)

    invalid_cases = [
        (spark.range(9), 5, "with other rows"),
        (spark.range(2), 4, "can't follow"),
    ]
    invalid_cases += [
        (spark.range(2).union(spark.range(1)), version, "unique")
        for version in (7, None)
    ]
    for df, version, error_pattern in invalid_cases:
        with pytest.raises(ValueError, match=error_pattern):
            log.save(df, version)


def test_snapshot_avoids_reading_earlier_versions(spark, output):
    def save(*rows):
        return log.save(create_local_table(spark, rows, "sheet_row int, memo string"))

    log = get_sheet_log(spark, output)
    with pytest.raises(LookupError):
        log.snapshot()
    save((1, "a"), (2, "b"), (3, "c"))
    save((2, "B"), (3, "c"), (4, None))
    assert_same_rows(snapshot_sheet(spark, output), [(2, "B"), (3, "c"), (4, None)])
    indexed_df = log.read(log.snapshot(), "place")
    assert_same_rows(indexed_df["sheet_row", "place"], [(2, 0), (3, 1), (4, 2)])
    assert "Exchange" not in get_physical_plan(indexed_df)
    assert_same_rows(log.read(0), [(1, "a"), (2, "b"), (3, "c")])

    # Deliberately corrupt the earlier versions so that any attempt to read them fails.
    for file in Path(log.path).glob("v*/*.parquet"):
        file.write_bytes(b"unreadable")
    assert save((1, "a"), (2, "B"), (3, "C")) == 2
    changes_df = spark.read.parquet(log.folder(2))["key", "change", "changed_columns"]
    assert_same_rows(
        changes_df, [(1, "insert", []), (3, "update", ["memo"]), (4, "delete", [])]
    )
    assert_same_rows(
        log.read(position="place"), [(1, "a", 0), (2, "B", 1), (3, "C", 2)]
    )
