"""Tests for reading CSV files in splits, with and without a schema. The edge-case files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from gleanery.plans import inbox
from gleanery.sources import csv_splits
from gleanery.sources.csv_dialects import Dialect
from gleanery.sources.csv_files import read_csv
from gleanery.sources.csv_splits import SPLIT_BYTES_CONF_KEY, CsvSplits
from tests.comparing import assert_same_rows


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes a {name: content} mapping as files and returns their directory."""

    def write_files(files):
        for name, content in files.items():
            path = tmp_path / "files" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
        return str(tmp_path / "files")

    return write_files


def test_large_file_with_quoted_newlines_is_read_in_parallel(spark, folder, settings):
    rng, buffer = random.Random(1), io.StringIO()
    # Some fields look like complete records, and one spans several splits.
    notes = ["plain", "a\nb", '1,"x"\r\n2,y\n', '"', ",", "東京\r", '""\n""']
    rows = [
        (i, "7,x\n" * 9000 if i == 500 else rng.choice(notes)) for i in range(20_000)
    ]
    csv.writer(buffer).writerows([("id", "the\nnote"), *rows])
    settings({SPLIT_BYTES_CONF_KEY: "10000"})
    path = folder({"large.csv": buffer.getvalue()}) + "/large.csv"
    df = read_csv(
        spark, path, "id bigint, note string", aliases={"note": ["the\nnote"]}
    )
    actual = df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len({row.task for row in actual}) > 20
    assert_same_rows([row[:2] for row in actual], rows)


def test_random_text_matches_stdlib_csv_at_any_split_boundary(
    spark, folder, settings, monkeypatch
):
    monkeypatch.setattr(csv_splits, "MAX_TASKS", 8)
    rng = random.Random(2)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "a",
        "é",
        "\ufeff",
        "\0",
        "long cell " * 3,
    ]
    files = {f"{i}.csv": "".join(rng.choices(tokens, k=i)) for i in range(150)}
    expected = []
    for name, text in files.items():
        records = filter(
            None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        )
        expected += [(name, fields) for fields in list(records)[1:]]
    for split_bytes in (2, 23):
        settings({SPLIT_BYTES_CONF_KEY: str(split_bytes)})
        assert_same_rows(
            CsvSplits(spark, folder(files)).records()["file_path", "cells"], expected
        )


@pytest.mark.parametrize(
    "dialect", [Dialect(";", "cp932"), Dialect("\t", "euc-jp")], ids=str
)
def test_custom_dialects_match_stdlib_csv_at_any_split_boundary(
    spark, folder, monkeypatch, dialect
):
    monkeypatch.setattr(csv_splits, "MAX_TASKS", 8)
    # In cp932, the double-byte characters below end in the ASCII bytes for backslash and pipe.
    tokens = ['"', '"', '""', ",", ";", "\t", "\n", "\r\n", "a", "表", "ポ", "ｱ"]
    rng, files, expected = random.Random(3), {}, []
    for size in range(100):
        name, text = f"{size}.csv", "".join(rng.choices(tokens, k=size))
        records = filter(
            None, csv.reader(io.StringIO(text, ""), delimiter=dialect.delimiter)
        )
        expected += [(name, fields) for fields in list(records)[1:]]
        files[name] = text.encode(dialect.encoding)
    splits = CsvSplits(spark, folder(files), 3, dialect)
    assert_same_rows(splits.records()["file_path", "cells"], expected)


def test_bom_overrides_encoding_and_undecodable_records_are_quarantined(
    spark, folder, output
):
    files = {"old.csv": '県;数\n"東京;都";1\n'.encode("cp932") + b"\x82;2\n"}
    source = folder({**files, "new.csv": "\ufeff数;県\n3;大阪府\n"})
    profile_df = inbox.infer_csv_table(
        spark, source, output, dialect=Dialect(";", "cp932")
    )
    assert_same_rows(
        profile_df["column_name", "data_type"], [("数", "bigint"), ("県", "string")]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/table"), [(1, "東京;都"), (3, "大阪府")]
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_same_rows(quarantine_df, [("old.csv", "not_cp932", b"\x82;2")])


@pytest.mark.parametrize(
    "delimiter, encoding", [("|", "cp932"), (",", "utf-16"), ("", "utf-8")]
)
def test_rejects_dialects_that_are_unsafe_to_split(delimiter, encoding):
    with pytest.raises(ValueError):
        Dialect(delimiter, encoding)


def test_records_are_reassembled_across_stream_chunks(monkeypatch):
    monkeypatch.setattr(csv_splits, "PIECE_BYTES", 3)
    records = [b'a,"b\n\n""c"', b'""', b'x"y,"\r"z', b'"open\n']
    batches = csv_splits._iter_record_batches(
        io.BytesIO(b"\r\n\n".join(records)), "a.csv"
    )
    assert [record for batch in batches for record in batch] == records

    monkeypatch.setattr(csv_splits, "MAX_RECORD_BYTES", 50)
    with pytest.raises(ValueError, match="a.csv has a record of more than 50 bytes"):
        list(
            csv_splits._iter_record_batches(
                io.BytesIO(b'"' + b"never closed\n" * 20), "a.csv"
            )
        )


def test_reads_data_files_regardless_of_name(spark, folder, output):
    names = ["a.csv", "_b.csv", ".c.csv", "_old/d.csv", "k=v/e f.txt"]
    files = {name: f"id\n{i}\n" for i, name in enumerate(names)}
    files |= {
        "packed.csv.gz": gzip.compress(b"\xef\xbb\xbfid\n5\n"),
        "empty": "",
        "head": "id",
    }
    files |= {
        "_SUCCESS": "{}",
        ".a.csv.crc": b"crc\0\xff",
        "_temporary/0/part.csv": "id\n9\n",
    }
    source = folder(files)
    combined_df = inbox.combine_csv_files(spark, source, output, columns="id int")
    assert_same_rows(combined_df, [(i, "id") for i in range(6)])
    assert_same_rows(read_csv(spark, f"{source}/*.csv", "id int"), [(0,), (1,), (2,)])


def test_malformed_records_are_quarantined_as_raw_bytes(spark, folder, output):
    malformed_records = {
        "bad_lat": b"2,abc",
        "bad_id": b"2.5,1",
        "wrong_field_count": b"3,1,1",
        "not_utf8": b"4,\xff",
        "unclosed_quote": b'5,"1\n6,1\n',
    }
    source = folder(
        {"a.csv": b"\n".join([b"id,lat", b"1,", *malformed_records.values()])}
    )
    combined_df = inbox.combine_csv_files(
        spark, source, output, columns="id int, lat double"
    )
    assert combined_df.collect() == [(1, None, "id,lat")]
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_same_rows(
        quarantine_df, [("a.csv", *record) for record in malformed_records.items()]
    )


def test_schema_inference_widens_types_for_late_values_without_nulling_them(
    spark, folder, settings, output
):
    integer_csv = "".join(f"{i},{i},{i},{i % 2},\n" for i in range(3000))
    widening_csv = f'code,age,big,Age,\n"1 ",30.5,{2**63},+7,"a\nb"\nshort\n'
    source = folder(
        {"a.csv": f"id,age,code,big,blank\n{integer_csv}", "z/late.csv": widening_csv}
    )
    settings({SPLIT_BYTES_CONF_KEY: "10000"})
    assert_same_rows(
        inbox.infer_csv_table(spark, source, output),
        [
            ("id", "bigint", 3000, 1, 3000, 0.0, 2999.0),
            ("age", "double", 3001, 0, 3001, 0.0, 2999.0),
            ("code", "string", 3001, 0, 3001, None, None),
            ("big", "double", 3001, 0, 3, 0.0, float(2**63)),
            ("blank", "double", 0, 3001, 0, None, None),
            ("Age", "bigint", 1, 3000, 1, 7.0, 7.0),
            ("", "string", 1, 3000, 1, None, None),
        ],
    )
    table_df = spark.read.parquet(f"{output}/table")
    assert table_df.columns == ["id", "age", "code", "big", "blank", "Age_5", "_6"]
    assert table_df.filter("id IS NULL").collect() == [
        (None, 30.5, "1 ", 2.0**63, None, 7, "a\nb")
    ]
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_same_rows(quarantine_df, [("z/late.csv", "wrong_field_count", b"short")])


def test_duplicate_headers_preserve_values_and_rerun_overwrites_table(
    spark, folder, output
):
    inbox.infer_csv_table(spark, folder({"a.csv": "old\n1\n"}), output)
    profile_df = inbox.infer_csv_table(
        spark, folder({"a.csv": "a,a,a.1\n1e3,NaN,0x1\n"}), output
    )
    expected = [("a", "double"), ("a.2", "string"), ("a.1", "string")]
    assert_same_rows(profile_df["column_name", "data_type"], expected)
    assert spark.read.parquet(f"{output}/table").collect() == [(1000.0, "NaN", "0x1")]
