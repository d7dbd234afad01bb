"""Tests for decoding non-UTF-8 pages. The small and corrupt pages are synthetic."""

from codecs import BOM_UTF8
from email.message import Message
from operator import itemgetter

import pytest

from gleanery.functions.charsets import decode_page, decoded_page
from gleanery.operators.html import extract_html_fields
from gleanery.plans import listings
from gleanery.plans.listings.scraping import SHEET_HEADERS
from gleanery.sources import http
from gleanery.sources.tables import create_local_table
from tests.building import make_listing_html, make_listing_page, read_rows
from tests.comparing import assert_same_rows
from tests.trees import scrape_rooms

HTTP_EQUIV_META_TAG = (
    '<META CONTENT="text/html; Charset=EUC-JP" HTTP-EQUIV=Content-Type>'
)


@pytest.mark.parametrize(
    "start, header, charset",
    [
        ("", None, "utf-8"),
        ("", 'text/html; CHARSET="x-sjis"', "shift_jis"),
        ("<meta charset=utf-8>", "text/html;charset=euc-jp", "euc-jp"),
        ("<meta charset='SHIFT-JIS'/><meta charset=utf-8>", "text/html", "shift_jis"),
        (
            f'<meta name=a content="charset=sjis>"><!-- <meta charset=sjis> -->{HTTP_EQUIV_META_TAG}',
            "",
            "euc-jp",
        ),
        (" " * 1004 + "<meta charset=sjis/>", None, "shift_jis"),
        (" " * 1024 + "<meta charset=sjis>", None, "utf-8"),
        ("<meta charset=utf-16>", None, "utf-8"),
        ('["<meta charset=sjis>', "application/json", "utf-8"),
    ],
)
def test_header_charset_takes_precedence_over_first_meta_tag(start, header, charset):
    text = f"{start}東京都の表〜"
    assert decode_page(text.encode(charset), header) == (text, charset, None)


def test_bom_takes_precedence_and_is_stripped():
    for charset in ("utf-8", "utf-16-le", "utf-16-be"):
        content = f"\ufeff{HTTP_EQUIV_META_TAG}駅".encode(charset)
        assert decode_page(content, "text/html; charset=sjis") == (
            f"{HTTP_EQUIV_META_TAG}駅",
            charset,
            None,
        )


def test_decodes_vendor_extensions_and_reports_decoding_errors():
    assert decode_page("①25㎡".encode("cp932"), "charset=Shift_JIS") == (
        "①25㎡",
        "shift_jis",
        None,
    )
    assert decode_page(b"a\xff", None) == ("a\ufffd", "utf-8", "undecodable_bytes")
    for charset in ("klingon", "zlib", "unicode_escape", "a\0b"):
        page = decode_page(
            f"{HTTP_EQUIV_META_TAG}駅".encode("euc-jp"), f"text/html; charset={charset}"
        )
        assert page == (f"{HTTP_EQUIV_META_TAG}駅", "euc-jp", "unknown_charset")


def test_scraped_rooms_are_independent_of_charset(spark, data, tables, output):
    def encode_page(page):
        charset = charsets[page["page_id"] % 3]
        prefix = (
            BOM_UTF8 if charset == "utf-8" else f"<meta charset={charset}>".encode()
        )
        return {
            **page,
            "content": prefix + page["html"].encode(charset, "xmlcharrefreplace"),
        }

    charsets = ["utf-8", "shift_jis", "euc-jp"]
    pages = [
        p for p in read_rows(data, "listing_pages") if p["status"] == 200 and p["html"]
    ]
    raw_pages = [encode_page(page) for page in pages]
    rooms_df = listings.raw_page_scrape(spark, tables(raw_pages=raw_pages), output)
    get_fields = itemgetter("page_id", "room_pos", *SHEET_HEADERS)
    expected = [
        (charsets[room["page_id"] % 3], *get_fields(room))
        for room in scrape_rooms(pages)
    ]
    assert_same_rows(
        rooms_df["charset", "page_id", "room_pos", *SHEET_HEADERS], expected
    )
    stored_df = spark.read.parquet(f"{output}/pages")["page_id", "content"]
    assert_same_rows(stored_df, map(itemgetter("page_id", "content"), raw_pages))


def test_pages_with_decoding_errors_are_scraped_and_reported(spark, tables, output):
    html = make_listing_html(("/a", "5万円")).encode()
    contents = [
        (html, "text/html; charset=nonsense"),
        (html + b"\xff", None),
        (None, None),
    ] * 2
    pages = [
        make_listing_page(i % 3, 5, None, content=content, content_type=header)
        for i, (content, header) in enumerate(contents)
    ]
    rooms_df = listings.raw_page_scrape(spark, tables(raw_pages=pages), output)
    assert_same_rows(rooms_df["page_id", "rent"], [(0, "5万円"), (1, "5万円")])
    errors_df = spark.read.parquet(f"{output}/doubtful_pages")["page_id", "problem"]
    assert_same_rows(errors_df, [(0, "unknown_charset"), (1, "undecodable_bytes")])


def test_pages_are_decoded_in_size_limited_batches(spark, tables, refuse_large_batches):
    refuse_large_batches(listings.raw_pages, "decoded_page", "binary")
    content = make_listing_html(("/a", "5万円")).ljust(100_000).encode()
    source = tables(
        raw_pages=[make_listing_page(i, 5, None, content=content) for i in range(120)]
    )
    rooms_df = listings.raw_page_scrape(spark, source)
    assert_same_rows(rooms_df["page_id", "rent"], [(i, "5万円") for i in range(120)])


def test_page_exceeding_batch_size_is_not_truncated(spark, tables):
    content = make_listing_html(("/a", "5万円")).rjust(6 * 2**20).encode()
    source = tables(
        raw_pages=[make_listing_page(i, 5, None, content=content) for i in range(2)]
    )
    rooms_df = listings.raw_page_scrape(spark, source)
    assert_same_rows(rooms_df["page_id", "rent"], [(0, "5万円"), (1, "5万円")])


def test_extracts_html_fields_from_binary_column(spark):
    rows = [
        (f"{HTTP_EQUIV_META_TAG}<title>駅</title>".encode("euc-jp"), None),
        (None, None),
    ]
    pages_df = create_local_table(spark, rows, "content binary, header string")
    fields = extract_html_fields(
        decoded_page(pages_df.content, pages_df.header).text, {"title": "title"}
    )
    assert_same_rows(pages_df.select(fields.title), [("駅",), (None,)])


def test_network_transport_uses_meta_charset_and_preserves_raw_bytes(monkeypatch):
    text = "<meta charset=Shift_JIS>賃料"
    monkeypatch.setattr(
        http, "send", lambda *_: (200, Message(), text.encode("shift_jis"))
    )
    response = http.network_transport().connect()({"url": "https://rooms.example"})
    assert (response["body"], response["content"]) == (text, text.encode("shift_jis"))
