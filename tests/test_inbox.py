"""Tests for inbox jobs (CSV, scans, audio, notes). Malformed files and responses are synthetic."""

import csv
import io
import json
import re
import zlib
from functools import partial
from pathlib import Path

import pytest

from gleanery.plans import inbox
from gleanery.plans.inbox import sql
from tests.building import make_inbox_file, read_rows
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    job_names,
    get_physical_plan,
)

SQL_CASES = [
    (inbox.binary_glob_scan, sql.MATCHING_FILES),
    (inbox.csv_raw_landing, sql.LANDING_MANIFEST),
    (inbox.ocr_page_text, sql.PAGE_TEXTS),
    (inbox.ocr_text_export, sql.FIRST_PAGE_TEXTS),
    (inbox.pdf_page_names, sql.PAGE_NAMES),
    (inbox.transcript_export, sql.TRANSCRIPTS),
    (inbox.document_summary_job, sql.NOTE_SUMMARIES),
    (inbox.model_response_text, sql.RESPONSE_TEXTS),
    (inbox.summary_requests, sql.SUMMARY_REQUESTS),
]


def make_ocr_page(text):
    return {"full_text_annotation": {"text": text}}


def make_pdf_response(*pages):
    return {"responses": [{"responses": pages}]}


THREE_PAGE_RESPONSE = make_pdf_response(make_ocr_page("one\r\n"), {}, make_ocr_page(""))
EDGE_CASE_FILES = [
    make_inbox_file(1, "scans/x/a.b.pdf", b"", THREE_PAGE_RESPONSE, page_count=2),
    make_inbox_file(2, "scans/x/a.b.png", b"", make_ocr_page("loses the name")),
    make_inbox_file(
        3,
        "scans/x/c.pdf",
        b"",
        make_pdf_response(make_ocr_page(5), make_ocr_page("second")),
        page_count=-1,
    ),
    make_inbox_file(4, "d.jpg", b"", make_ocr_page("")),
    make_inbox_file(5, "e.png", b"", '{"full_text_annotation": {"text": "cut'),
    make_inbox_file(6, "f.png", b"", "null"),
    make_inbox_file(7, "g.pdf"),
    make_inbox_file(8, "h.wav", b"", {"text": "", "segments": [{"text": "ignored"}]}),
    make_inbox_file(
        9, "i.txt", b"a\r\nb", {"choices": [{"message": {"content": "short"}}]}
    ),
    make_inbox_file(10, "j.txt", b"", {"choices": []}),
    make_inbox_file(11, "k.txt", b"\xff"),
    make_inbox_file(12, "l/m n.csv", b"\xef\xbb\xbf\xff\r\n"),
    make_inbox_file(13, "empty.csv"),
]


@pytest.mark.parametrize("job, statement", SQL_CASES, ids=job_names(SQL_CASES))
def test_results_match_reference_sql(spark, data, tables, job, statement):
    for input_dir in (data, tables(inbox_files=EDGE_CASE_FILES)):
        assert_matches_sql(job(spark, input_dir), statement, input_dir)


def read_files_recursively(directory):
    paths = [path for path in Path(directory).rglob("*") if path.is_file()]
    return {str(path.relative_to(directory)): path.read_bytes() for path in paths}


def test_landing_copies_raw_bytes_and_rerun_restores_corrupt_files(
    spark, tables, output
):
    source = tables(inbox_files=EDGE_CASE_FILES)
    inbox.csv_raw_landing(spark, source, output)
    Path(output, "data/empty.csv").write_text("damaged")
    inbox.csv_raw_landing(spark, source, output)
    assert read_files_recursively(f"{output}/data") == {
        "l/m n.csv": b"\xef\xbb\xbf\xff\r\n",
        "empty.csv": b"",
    }


def test_landing_quarantines_invalid_and_duplicate_paths(spark, tables, output):
    paths = [
        "a.csv",
        "a.csv",
        "x//b.csv",
        "./c.csv",
        "../d.csv",
        "/e.csv",
        "f" * 300 + ".csv",
    ]
    source = tables(
        inbox_files=[
            make_inbox_file(i, path, b"%d" % i) for i, path in enumerate(paths)
        ]
    )
    sizes = dict(
        inbox.csv_raw_landing(spark, source, output)["file_id", "n_bytes"].collect()
    )
    assert sizes == {0: 1} | dict.fromkeys(range(1, 7))
    assert read_files_recursively(f"{output}/data") == {"a.csv": b"0"}
    reasons = dict(
        spark.read.parquet(f"{output}/quarantine")["file_id", "reason"].collect()
    )
    unsafe = dict.fromkeys(range(2, 6), "unsafe_key")
    assert reasons == {1: "duplicate_key", **unsafe, 6: "unusable_name"}


def test_combine_csv_files_fails_before_writing_on_missing_column(
    spark, tmp_path, output
):
    (input_dir := tmp_path / "files").mkdir()
    (input_dir / "a.csv").write_text("name,id\nx,1\n")
    (input_dir / "b.csv").write_text("id,note\n2,y\n")
    combine = partial(
        inbox.combine_csv_files, spark, str(input_dir), columns="id int, name string"
    )
    with pytest.raises(ValueError, match="b.csv has no column name"):
        combine(output)
    assert not Path(output).exists()
    combined_df = combine(output, optional=["name"])
    assert_same_rows(combined_df, [(1, "x", "name,id"), (2, None, "id,note")])


def test_ocr_export_writes_text_files_and_quarantines_failures(spark, tables, output):
    inbox.ocr_text_export(spark, tables(inbox_files=EDGE_CASE_FILES), output)
    assert read_files_recursively(f"{output}/output") == {
        "scans/x/a.b.txt": b"one\r\n",
        "d.txt": b"",
    }
    reasons = dict(
        spark.read.parquet(f"{output}/quarantine")["file_id", "reason"].collect()
    )
    assert reasons == {3: "no_text", 5: "bad_json", 6: "no_text", 7: "no_response"}


def test_ocr_page_text_prunes_content_column(spark, data):
    assert "content" not in get_physical_plan(inbox.ocr_page_text(spark, data))


def test_summary_job_writes_requests_summaries_pending_and_quarantine(
    spark, tables, output
):
    source = tables(inbox_files=EDGE_CASE_FILES)
    inbox.document_summary_job(spark, source, output, model="m", template="<{text}>")
    lines = spark.read.text(f"{output}/requests").collect()
    request = min(
        (json.loads(line.value) for line in lines), key=lambda r: r["file_id"]
    )
    assert (len(lines), request["model"]) == (2, "m")
    assert request["messages"][1] == {"role": "user", "content": "<a\nb>"}
    assert read_files_recursively(f"{output}/summaries") == {"i.txt": b"short"}
    assert spark.read.parquet(f"{output}/pending").collect() == [(10, "j.txt")]
    assert spark.read.parquet(f"{output}/quarantine").collect() == [
        (11, "k.txt", "not_utf8")
    ]


def test_typed_scan_matches_stdlib_csv_reader(spark, data):
    expected = []
    for file in read_rows(data, "inbox_files"):
        if file["file_path"].endswith(".csv"):
            buffer = io.StringIO(file["content"].decode("utf-8-sig"), newline="")
            for name, *numbers in list(filter(None, csv.reader(buffer)))[1:]:
                if len(numbers) == 2 and all(
                    re.fullmatch(r"(-?[0-9.]+)?", n) for n in numbers
                ):
                    values = (
                        True,
                        name or None,
                        *(float(n) if n else None for n in numbers),
                    )
                else:
                    values = (False, None, None, None)
                expected.append((file["file_path"], *values))
    assert_same_rows(inbox.csv_typed_scan(spark, data), expected)


def test_malformed_records_and_files_are_quarantined(spark, tables, output):
    contents = [
        b'"pref_name",lat,lon\n a ,"+1e1",""\nb,1 ,2\nc,1,NaN\nd,1\n',
        b"lat,lon,pref_name\n1,2,a",
        b"",
        b"pref_name,lat,lon\n\xff,1,2",
        b'pref_name,lat,lon\na,1,2\n"b,1,2',
    ]
    files = [
        make_inbox_file(i, f"{i}.csv", content) for i, content in enumerate(contents)
    ]
    source = tables(inbox_files=files)
    invalid = ("0.csv", False, None, None, None)
    parsed_df = inbox.csv_typed_scan(spark, source, output)
    assert_same_rows(
        parsed_df, [("0.csv", True, " a ", 10.0, None), invalid, invalid, invalid]
    )
    assert spark.read.parquet(f"{output}/points").count() == 1
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine"),
        [
            ("0.csv", "bad_lat", "b,1 ,2"),
            ("0.csv", "bad_lon", "c,1,NaN"),
            ("0.csv", "wrong_field_count", "d,1"),
            ("1.csv", "wrong_header", None),
            ("2.csv", "wrong_header", None),
            ("3.csv", "not_utf8", None),
            ("4.csv", "unclosed_quote", None),
        ],
    )


def read_pdf_objects_via_xref(pdf):
    """Return PDF objects by number, resolved through the `startxref` table as in a PDF viewer."""
    xref = pdf[int(re.search(rb"startxref\n(\d+)\n%%EOF\n\Z", pdf)[1]) :]
    assert xref.startswith(b"xref\n")
    entries = [
        (int(n), int(offset))
        for n, offset in re.findall(rb"(\d+) 1\n(\d{10}) 00000 n \n", xref)
    ]
    end_offsets = [offset for _, offset in entries[1:]] + [len(pdf) - len(xref)]
    objects = {
        obj_no: pdf[offset:end] for (obj_no, offset), end in zip(entries, end_offsets)
    }
    assert all(obj.startswith(b"%d 0 obj" % obj_no) for obj_no, obj in objects.items())
    return objects


def test_pdf_split_matches_page_names_and_source_content(spark, data, output):
    manifest_df = inbox.pdf_page_split(spark, data, output).select(
        "file_id", "page_no", "page_path"
    )
    assert_same_rows(manifest_df, inbox.pdf_page_names(spark, data).drop("folder"))
    originals = {
        file["file_id"]: file["content"] for file in read_rows(data, "inbox_files")
    }
    find_streams = re.compile(rb"\nstream\n(.*?)endstream", re.DOTALL).findall
    for file_id, page_no, path in manifest_df.collect():
        objects = read_pdf_objects_via_xref(Path(output, "pages", path).read_bytes())
        assert find_streams(b"".join(objects.values())) == [
            find_streams(originals[file_id])[page_no]
        ]


def test_pdf_split_copies_referenced_objects_and_inherited_resources(
    spark, tables, output
):
    object_stream = zlib.compress(b"7 0 6 14 <</Type/Font>><</Font<</F 7 0 R>>>>")
    bodies = [
        (1, b"<</Type/Catalog/Pages 2 0 R>>"),
        (2, b"<</Type /Pages /Kids [3 0 R 4 0 R] /Count 2 /Resources 6 0 R>>"),
        (3, b"<</Type/Pages/Parent 2 0 R/Count 1/Kids[5 0 R 2 0 R]>>"),
        (4, b"<</Type/Page/Parent 2 0 R>>"),
        (5, b"<</Type/Page/Parent 3 0 R/Contents 8 0 R/Annots[<</Dest[4 0 R]>>]>>"),
        (7, b"<</Outdated true>>"),
        (8, b"<</Length 15>>stream\n\xff\x00 endobj 4 0 R\nendstream"),
        (
            9,
            b"<</Type/ObjStm/N 2/First 9/Filter/FlateDecode>>stream\n%s\nendstream"
            % object_stream,
        ),
        (10, b"<</Type/ObjStm/N 1/First 4>>stream\ndamaged\nendstream"),
    ]
    pdf = b"".join(b"%d 0 obj\n%s\nendobj\n" % body for body in bodies)
    pdf = b"%PDF-1.4\n" + pdf + b"trailer<</Root 1 0 R>>\n%%EOF"
    source = tables(
        inbox_files=[
            make_inbox_file(1, "a.pdf", pdf),
            make_inbox_file(2, "cut.pdf", pdf[:99]),
        ]
    )
    inbox.pdf_page_split(spark, source, output)

    pages = read_files_recursively(f"{output}/pages")
    first, second = (
        read_pdf_objects_via_xref(pages[f"a/a.pdf_00{n}.pdf"]) for n in (0, 1)
    )
    assert (len(pages), list(first), list(second)) == (
        2,
        [1, 2, 3, 5, 6, 7, 8],
        [1, 2, 4, 6, 7],
    )
    assert b"/Kids[4 0 R] /Count 1 " in second[2]
    assert second[7] == b"7 0 obj\n<</Type/Font>>\nendobj\n"
    assert dict(bodies)[8] in first[8]
    assert spark.read.parquet(f"{output}/quarantine").first().file_path == "cut.pdf"


def test_pdf_split_quarantines_files_with_unresolved_pages(spark, tables, output):
    # The first two pages are referenced through a /Kids array stored as an indirect object.
    bodies = [
        b"<</Type/Catalog/Pages 2 0 R>>",
        b"<</Type/Pages/Kids[3 0 R 7 0 R]/Count 3>>",
    ]
    bodies += [
        b"<</Type/Pages/Kids 4 0 R/Count 2>>",
        b"[5 0 R 6 0 R]",
        *[b"<</Type/Page>>"] * 3,
    ]
    pdf = b"".join(b"%d 0 obj\n%s\nendobj\n" % body for body in enumerate(bodies, 1))
    pdf = b"%PDF-1.4\n" + pdf + b"trailer<</Root 1 0 R>>\n%%EOF"
    files = [
        make_inbox_file(1, "a.pdf", pdf),
        make_inbox_file(2, "b.pdf", pdf, page_count=3),
    ]
    assert inbox.pdf_page_split(spark, tables(inbox_files=files), output).isEmpty()
    assert spark.read.parquet(f"{output}/quarantine").count() == 2
