"""Tests for readers, writers and the shared workspace. Edge-case strings are synthetic."""

import hashlib
import random
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest

from gleanery.session import run_concurrently
from gleanery.sources import storage, workspace
from gleanery.sources.csv_files import read_csv
from gleanery.sources.files import read_inbox, write_files
from gleanery.sources.sinks import write_csv, write_json_lines
from gleanery.sources.tables import (
    QUARANTINE_CONF_KEY,
    create_local_table,
    read_json_lines,
    read_parquet_or_empty,
    read_table,
)
from gleanery.sources.versions import (
    MAX_PARTS,
    BucketedTable,
    MergedTable,
    VersionedTable,
)
from tests.comparing import assert_same_rows, read_csv_records


def test_csv_round_trip_preserves_special_characters(spark, output):
    chars = [
        "",
        "a",
        " ",
        "　",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "#",
        "\t",
        "\0",
        "🙂",
        "\ufeff",
    ]
    texts = sorted({"".join(parts) for parts in product(chars, repeat=3)})
    rng = random.Random(2)
    rows = [(text, rng.choice(texts), rng.choice(texts)) for text in texts]
    rows += [(None, None, None), (" ", None, None), ("x" * 100_000, "null", "NaN")]
    df = create_local_table(spark, rows, "a string, b string, c string")

    assert write_csv(df, output, {"a": "名前", "b": "b", "c": "c"}) == len(rows)
    headers, records = read_csv_records(output)
    assert headers == {("名前", "b", "c")}
    assert_same_rows(records, [[cell or "" for cell in row] for row in rows])
    reloaded_df = read_csv(spark, output, "`名前` string, b string, c string")
    assert_same_rows(reloaded_df, [[cell or None for cell in row] for row in rows])


def test_csv_columns_are_resolved_by_header_per_file(spark, tmp_path, settings, output):
    csv_dir = tmp_path / "points.csv"
    csv_dir.mkdir()
    (csv_dir / "a").write_text(
        '\ufeff"lon",x,lat,pref_name,point_id\r\n139,?,35,"a,b",1\r\n'
    )
    (csv_dir / "b c").write_text("point_id,pref_name,lat,lon\n2,,NaN,east\n3,short\n")
    expected = [
        (1, "a,b", 35.0, 139.0),
        (2, None, float("nan"), None),
        (3, "short", None, None),
    ]
    with pytest.warns(
        UserWarning, match="2 bad CSV records, as b c: bad_lon in record 2,,NaN"
    ):
        assert_same_rows(read_table(spark, str(csv_dir), "map_points"), expected)
    with pytest.raises(Exception, match="b c: bad_lon in record 2,,NaN,east"):
        read_csv(spark, str(csv_dir), "lon double").collect()

    settings({QUARANTINE_CONF_KEY: output})
    assert_same_rows(read_table(spark, str(csv_dir), "map_points"), expected[:1])
    rejected = [
        ("b c", "bad_lon", b"2,,NaN,east"),
        ("b c", "wrong_field_count", b"3,short"),
    ]
    assert_same_rows(spark.read.parquet(f"{output}/map_points"), rejected)

    (csv_dir / "lacking").write_text("point_id,pref_name,LAT,lon\n")
    with pytest.raises(ValueError, match="lacking has no column lat"):
        read_table(spark, str(csv_dir), "map_points")


def test_flower_csv_allows_missing_color_and_column_aliases(spark, tmp_path):
    path = tmp_path / "flowers.csv"
    path.write_text(
        "Id,SepalLength,SepalWidth,PetalLength,PetalWidth,Species\n1,2,3,4,5,rose\n"
    )
    flowers = read_table(spark, str(path), "flower_samples")
    assert_same_rows(flowers, [(1, 2.0, 3.0, 4.0, 5.0, None, "rose")])


def test_csv_writes_nested_columns_as_json(spark, output):
    write_csv(
        create_local_table(spark, [([1, 2], True)], "a array<int>, b boolean"), output
    )
    assert read_csv_records(output)[1] == [["[1,2]", "true"]]


def test_json_lines_schema_is_union_of_keys(spark, output):
    write_json_lines(
        create_local_table(spark, [("沖縄", None)], "a string, b string"), output
    )
    Path(output, "more.json").write_text('{"c": 1}\n')
    df = read_json_lines(spark, output, None)
    assert df.columns == ["a", "b", "c"]
    assert_same_rows(df, [("沖縄", None, None), (None, None, 1)])


def test_missing_table_reads_as_empty(spark, output):
    assert read_parquet_or_empty(spark, output, "a int").collect() == []


def test_failed_update_leaves_previous_version_readable(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    assert table.read().isEmpty()
    table.write(spark.range(3))
    with pytest.raises(Exception, match="stopped halfway"):
        table.write(
            spark.range(100).filter("assert_true(id < 99, 'stopped halfway') IS NULL")
        )
    assert table.read().count() == 3
    table.write(table.read().union(spark.range(2)))
    assert (table.version(), table.read().count()) == (1, 5)


def test_small_appends_avoid_full_rewrite_and_limit_retained_versions(spark, output):
    def open_table():
        return MergedTable(spark, output, "id bigint", "id", lambda df: df.distinct())

    open_table().append(spark.range(200_000))
    writer = open_table()
    for i in range(2 * MAX_PARTS + 1):
        writer.append(create_local_table(spark, [(-i,), (7,)], "id bigint"))
        assert (
            writer.parts()[0] == 0
            and len(list(Path(output).iterdir())) <= MAX_PARTS + 1
        )
    assert open_table().read().count() == 200_000 + 2 * MAX_PARTS

    for _ in range(3):
        writer.write(spark.range(1))
    assert len(list(Path(output).iterdir())) == 3 and Path(writer.folder(0)).exists()


def test_bucketed_table_prunes_buckets_by_lookup_key(spark, output):
    table = BucketedTable(spark, output, "id bigint", "id", lambda df: df.distinct())
    table.append(spark.range(-100_000, 100_000))
    table.append(spark.range(9, 10))
    assert_same_rows(table.stored_near(spark.range(8, 10)), [(8,), (9,), (9,)])
    assert table.stored_near(spark.range(0)).isEmpty()

    keys_df = spark.range(-100_000, -97_500).union(spark.range(97_500, 100_000))
    pruned_df = table.stored_near(keys_df)
    assert keys_df.subtract(pruned_df).isEmpty()
    assert (len(pruned_df.inputFiles()), len(table.read().inputFiles())) == (4, 51)


def test_files_are_written_only_inside_root(spark, tmp_path):
    expected_failures = {
        "a b/é&%41.gz": None,
        "../outside": "unsafe_key",
        "a/../../outside": "unsafe_key",
        "/absolute": "unsafe_key",
        "x" * 300 + "/name": "unusable_name",
    }
    files = create_local_table(
        spark,
        [(key, b"\x00\xff") for key in expected_failures],
        "key string, data binary",
    )
    root = tmp_path / "the root"
    results = {
        row.key: row for row in write_files(files, str(root), "key", "data").collect()
    }
    assert {key: result.failure for key, result in results.items()} == expected_failures
    assert results["a b/é&%41.gz"].sha256 == hashlib.sha256(b"\x00\xff").hexdigest()
    written = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    assert written == {root / "a b/é&%41.gz": b"\x00\xff"}


def test_reads_directory_as_inbox_table(spark, tmp_path):
    root = tmp_path / "in [box]"
    files = {
        "s/a b/é+%41.pdf": b"1",
        "s/k=v/empty.pdf": b"",
        "s/d.pdf/deep.txt": b"2",
        "top": b"3",
    }
    files |= {
        "_x": b"4",
        ".x": b"",
        "_dir/x": b"5",
        "s/.old/_y.pdf": b"6",
        "a.gz": b"not packed",
    }
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)

    def read_files(pattern):
        return dict(
            read_inbox(spark, str(root), pattern)
            .select("file_path", "content")
            .collect()
        )

    assert read_files(None) == files
    assert read_files("s/*/*.pdf") == {
        name: data for name, data in files.items() if name[-4:] == ".pdf"
    }
    assert read_files("s/*.pdf") == read_files("nothing/*") == {}


def test_scratch_path_is_under_configured_root(spark):
    assert workspace.new_scratch_path(spark, "x").startswith(
        workspace.get_shared_root(spark)
    )
    session = Mock(**{"conf.get.return_value": "hdfs://shared/checkpoints"})
    assert workspace.get_shared_root(session) == "hdfs://shared/checkpoints"


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    before = workspace.stage(spark.range(1))
    with workspace.scratch_scope(spark):
        (inside,) = run_concurrently(spark, lambda: workspace.stage(spark.range(1)))
    after = workspace.stage(spark.range(1))
    files_exist = [
        storage.exists(spark, df.inputFiles()[0]) for df in (before, inside, after)
    ]
    assert files_exist == [True, False, True]


def test_cluster_requires_checkpoint_directory():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(session)
