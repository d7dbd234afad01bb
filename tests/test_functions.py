"""Unit tests for column functions. Malformed and edge-case inputs are synthetic."""

import csv
import io
import random
from datetime import date
from urllib.parse import urlencode

import pytest
from pyspark.sql import functions as F

from gleanery.functions import chat, display, geo, json, paths, text, urls
from gleanery.functions.csv import (
    split_csv_fields,
    split_csv_records,
    quotes_are_closed,
    unquote,
)
from gleanery.sources.tables import create_local_table, configure_session


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against an {input: expected} dict."""
    configure_session(spark)

    def assert_cases(function, cases: dict, input_type: str = "string") -> None:
        df = create_local_table(spark, [(value,) for value in cases], f"x {input_type}")
        results = [row[0] for row in df.select(function(F.col("x"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_document_requires_exactly_one_json_value(check):
    valid = ['{"a": 1}', " [1]\n", "null", "12", '"x"', '{"a": 1, "a": 2}']
    trailing = ['{"a": 1} x', "{}{}", "{}}", "{}]", "1,2", "1,4]", "{},"]
    malformed = [
        None,
        "",
        " ",
        "{'a': 1}",
        '{"a": NaN}',
        "[1,]",
        '{"a": [1',
        '"a\tb"',
        "<html>",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(trailing + malformed, False)
    check(lambda body: json.parse_document(body).isNotNull(), cases)


@pytest.mark.parametrize(
    "json_type, accepted",
    [
        (json.STRING, {'"12"': "12", '""': "", '"\\u3042\\/"': "あ/"}),
        (json.INTEGER, {"12": 12}),
        (
            json.NUMBER,
            {"12": 12.0, "12.0": 12.0, "1e2": 100.0, str(2**70): float(2**70)},
        ),
    ],
)
def test_value_at_returns_null_on_type_mismatch(check, json_type, accepted):
    def extract_field(value):
        document = json.parse_document(F.format_string('{"a": %s}', value))
        return json.value_at(document, "$.a", json_type)

    values = [
        '"12"',
        "12",
        "12.0",
        "1e2",
        str(2**70),
        "true",
        "null",
        "[1]",
        '{"a": 1}',
    ]
    check(extract_field, dict.fromkeys(values) | accepted)


def test_records_at_preserves_positions_in_mixed_type_arrays(check):
    def extract_records(body):
        return json.records_at(
            json.parse_document(body), "$.r", {"n": ("a.b", json.INTEGER)}
        )

    mixed = '{"r": [null, 5, {"a": {"b": 1, "b": 7}}, {"A": {"b": 1}}]}'
    expected = [(0, None), (1, None), (2, 7), (3, None)]
    check(
        extract_records,
        {mixed: expected, '{"r": []}': [], '{"r": {}}': None, '{"r": "[1]"}': None},
    )


def test_integer_parsing(check):
    valid = {"7": 7, "　１２ ": 12, "+007": 7, "-3": -3, "9" * 15: 10**15 - 1}
    invalid = [None, "", "1.0", "1e3", "3個", "9" * 16, "－3", "1 2", "5\n", "\t5"]
    check(text.typed_integer, valid | dict.fromkeys(invalid))


def test_boolean_parsing(check):
    invalid = dict.fromkeys([None, "", "true ", "yes", "1", "t", "falſe", "true\n"])
    check(text.typed_boolean, {"TRUE": True, "fAlSe": False} | invalid)


def test_date_parsing(check):
    invalid = dict.fromkeys(
        [None, "2023/02/29", "2024/2/9", "2024-02-09", "2024/02/09 "]
    )
    check(text.stamped_date, {"2024/02/29": date(2024, 2, 29)} | invalid)


def test_decode_text_normalizes_only_line_endings(check):
    cases = {
        b"a\r\nb\rc\n": "a\nb\nc\n",
        b"": "",
        b"\xef\xbb\xbfa": "\ufeffa",
        b"\xff": None,
    }
    check(text.decode_text, cases | {b"\xed\xa0\x80": None}, "binary")


def test_yen_amount_parsing(check):
    valid = {"7.5万円": 75000, "0.0001万円": 1, " ３０００円　": 3000, "-": 0, "－": 0}
    largest = {"999999999.9999万円": 9999999999999}
    invalid = [
        None,
        "",
        "7.55555万円",
        "1.5円",
        "応相談",
        "1,000円",
        "1000円\n",
        "1234567890円",
    ]
    check(display.yen, valid | largest | dict.fromkeys(invalid))


def test_area_age_and_station_walk_parsing(check):
    check(
        display.square_metres,
        {"45.25m2": 45.25, "４５m２": 45.0, "45㎡": None, ".5m2": None},
    )
    check(display.age_years, {"築12年": 12, "新築": 0, "築年": None})
    walk_cases = {
        "A線/B駅 歩５分": 5,
        "A線/B駅 バス5分 歩2分": None,
        "A/B/C 歩1分": None,
        "/B 歩1分": None,
    }
    check(display.walk_minutes, walk_cases)
    check(
        display.station,
        {cell: minutes and "B駅" for cell, minutes in walk_cases.items()},
    )


def test_query_encoding_matches_urlencode(check):
    def build_url(value):
        param = F.struct(value.alias("name"), value.alias("value"))
        return urls.build_request_url(
            F.lit("https://api.example?v=1"), F.array(param, F.lit(None), param)
        )

    values = ["", "".join(map(chr, range(1, 128))), "沖縄 🙂", "%7E"]
    cases = {
        v: "https://api.example?v=1&" + urlencode([(v, v), (v, v)]) for v in values
    }
    check(build_url, cases | {None: "https://api.example?v=1"})


def test_url_origin_extraction(check):
    cases = {
        "ftp://A.example:8/x": "ftp://A.example:8",
        "x://h?q=a://b": "x://h",
        "x://": "x://",
    }
    check(urls.origin_of, cases | {"h/x": None, None: None})


def test_glob_matches_full_path_without_crossing_directories(check):
    matching = ["s (1)/a/b.pdf", "s (1)//.pdf", "s (1)/a\nb/c d.pdf"]
    non_matching = [
        "s (1)/a/b/c.pdf",
        "s (1)/a/b.PDF",
        "s (1)/a/.pdf.bak",
        "s 1/a/b.pdf",
        "s (1)/a/xpdf",
    ]
    cases = dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)
    check(lambda path: paths.matches_glob(path, "s (1)/*/*.pdf"), cases)


def test_page_paths(check):
    folders = {
        "a.pdf/b.pdf.x.pdf": "a.pdf/b.x",
        "a.p.pdfdf.pdf": "a.pdf",
        "x/.pdf": "x/",
    }
    check(paths.page_folder, folders)
    pages = {0: "x/a/a.pdf_000.pdf", 1234: "x/a/a.pdf_1234.pdf"}
    check(lambda page_no: paths.page_path(F.lit("x/a.pdf"), page_no), pages, "int")


def test_csv_parsing_round_trips_stdlib_writer_output(check):
    def parse_csv(content):
        return F.transform(
            split_csv_records(content),
            lambda row: F.transform(split_csv_fields(row), unquote),
        )

    rng = random.Random(1)
    cases = {"": [], '\ufeff\n"a"\r\n\r\nb': [["a"], ["b"]]}
    for _ in range(200):
        rows = [
            ["".join(rng.choices('a,"\\ \r\n', k=rng.randrange(4))) for _ in range(3)]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"])).writerows(
            rows
        )
        cases[buffer.getvalue()] = rows
    check(parse_csv, cases)


def test_detects_unclosed_quotes_regardless_of_file_size(check):
    large_csv = '"a""b",c\n' * 50_000
    cases = {'a"b,c': True, '"a': False, '\ufeff"a': False, 'a,"b""': False}
    check(quotes_are_closed, cases | {large_csv: True, large_csv + '"': False})


def test_chat_settings_fall_back_to_defaults(check):
    models = {
        None: "gpt-3.5-turbo-0613",
        "GPT-3.5": "gpt-3.5-turbo-0613",
        "gpt-3.5": "gpt-4",
    }
    check(chat.chosen_model, models)
    temperatures = {2.0: 2.0, 2.1: 0.0, -0.1: 0.0, float("nan"): 0.0, None: 0.0}
    check(chat.chosen_temperature, temperatures, "double")


def test_prompt_template_requires_text_placeholder(spark):
    with pytest.raises(ValueError, match="must contain"):
        chat.build_summary_messages(F.lit("text"), "Summarise this.")


def test_valid_coordinates_must_be_finite_and_in_range(check):
    cases = {90.0: True, -90.0: True, 90.1: False, float("nan"): False, None: False}
    check(lambda lat: geo.is_valid_coordinate(lat, F.lit(180.0)), cases, "double")
