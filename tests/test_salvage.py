"""Tests for record recovery from truncated and oversized responses. Malformed bodies are synthetic."""

import json
import random

import pytest

from gleanery import streaming
from gleanery.operators.json_arrays import CUT_OFF, INVALID, WHOLE, find_elements
from gleanery.plans import products, web
from gleanery.sources import responses
from gleanery.sources.responses import SERVICES
from tests.building import make_product_response, make_response, read_rows
from tests.comparing import assert_same_rows

SCALARS = [None, True, False, 0, -12.5e-30, "", 'a"],\\', "東\n🙂"]
# Wherever valid JSON is truncated, one of these suffixes completes the partial value or member.
COMPLETION_SUFFIXES = [
    "",
    "0",
    ":0",
    '"":0',
    "rue",
    "ue",
    "e",
    "alse",
    "lse",
    "se",
    "ull",
    "ll",
    "l",
]
COMPLETION_SUFFIXES += [
    f'{escape}"{value}' for escape in ("0000", "n") for value in ("", ":0")
]


def make_random_value(rng, depth):
    if depth == 0 or rng.random() < 0.4:
        return rng.choice(SCALARS)
    children = [make_random_value(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    return children if rng.random() < 0.5 else dict(zip(("a", "b", "]"), children))


def is_json(text):
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def reference_state(text):
    """Classify JSON text by brute-force completion, assuming at most three open containers."""
    closers = ["", "]", "}", "]]", "]}", "}]", "}}"]
    closers += [closer + bracket for closer in closers[3:] for bracket in "]}"]
    is_prefix = any(
        is_json(text + suffix + closer)
        for suffix in COMPLETION_SUFFIXES
        for closer in closers
    )
    return WHOLE if is_json(text) else CUT_OFF if is_prefix else INVALID


def test_json_truncated_at_any_offset_yields_complete_elements():
    rng = random.Random(6)
    for _ in range(60):
        options = {"indent": rng.choice([None, 1]), "ensure_ascii": rng.random() < 0.5}
        unrelated, *elements = (
            json.dumps(make_random_value(rng, 3), **options) for _ in range(5)
        )
        text, end_offsets = (
            f'{{"b": [1], "x": {unrelated}, "a" : {{"x": {unrelated}, "b":[',
            [],
        )
        for element, delimiter in zip(elements, ",,,]"):
            text += f" {element}\r\n{delimiter}"
            end_offsets.append(len(text))
        text += f', "c": [{unrelated}]}}, "c": {{"b": [2]}}}}'
        for offset in range(len(text)):
            expected = [
                element for element, end in zip(elements, end_offsets) if end <= offset
            ]
            assert find_elements(text[:offset], ["a", "b"]) == (CUT_OFF, expected)
        assert find_elements(f"{text} ", ["a", "b"]) == (WHOLE, elements)


def test_only_valid_json_prefixes_are_classified_as_truncated():
    rng = random.Random(7)
    fragments = [*'[[]{},,:"0 1-.eE+\\\n', '"a"', '"a":', "true", "nul", "NaN", "\\u00"]
    for _ in range(4000):
        text = rng.choice(["", "[", '{"a":']) + "".join(
            rng.choices(fragments, k=rng.randint(0, 5))
        )
        if text.count("[") + text.count("{") <= 3:
            assert find_elements(text, [])[0] == reference_state(text), text


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"a": [1], "\\u0061": [2, 2]}', (WHOLE, ["2", "2"])),
        ('{"a": [1], "a": {"a": [2]}}', (WHOLE, [])),
        ('{"a": [1], "a": [2', (CUT_OFF, [])),
        ('[{"a": [1]}]', (WHOLE, [])),
        ('{"a": [1, [NaN]]}', (INVALID, [])),
        ('{"a": [1]} x', (INVALID, [])),
    ],
)
def test_last_duplicate_key_wins_and_invalid_json_yields_no_elements(text, expected):
    assert find_elements(text, ["a"]) == expected


def test_handles_deep_nesting_and_long_numbers():
    elements = ["[" * 100_000 + "]" * 100_000, f"[{'9' * 10_000}]", "null"]
    assert find_elements(f"[{','.join(elements)}]", []) == (WHOLE, elements)


def test_salvaged_records_match_standard_json_parser(spark, data, output):
    salvaged = {}
    for row in sorted(web.response_record_salvage(spark, data, output).collect()):
        assert row.n_chars == len(row.record) == len(row.record.strip())
        salvaged.setdefault((row.response_id, row.body_cut), []).append(
            json.loads(row.record)
        )
    malformed_df = spark.read.parquet(f"{output}/damaged_bodies")
    reasons = dict(malformed_df["response_id", "reason"].collect())
    responses_by_id = {
        row["response_id"]: row for row in read_rows(data, "api_responses")
    }
    for response_id, response in responses_by_id.items():
        if response["status"] == 200 and is_json(response["body"] or ""):
            value = json.loads(response["body"])
            for key in SERVICES[response["service"]].records_path.split(".")[1:]:
                value = value.get(key) if isinstance(value, dict) else None
            assert salvaged.pop((response_id, False), []) == (
                value if isinstance(value, list) else []
            )
        else:
            assert (response_id in reasons) == (response["status"] == 200)
    assert salvaged and all(
        truncated and reasons[response_id] == CUT_OFF
        for response_id, truncated in salvaged
    )


def test_oversized_record_is_nulled_and_quarantined_in_full(spark, tables, output):
    rows = [make_response(1, "posts", '["🙂🙂", "🙂🙂🙂", null, 1')] * 2 + [
        make_response(2, "posts", None)
    ]
    source = tables(api_responses=rows)
    salvaged = web.response_record_salvage(spark, source, output, max_record_chars=4)
    expected = [(0, '"🙂🙂"', 4, True), (1, None, 5, True), (2, "null", 4, True)]
    assert_same_rows(salvaged.drop("response_id", "service"), expected)
    assert spark.read.parquet(f"{output}/quarantine").collect() == [
        (1, 1, "posts", '"🙂🙂🙂"')
    ]
    expected_malformed = [(1, "posts", CUT_OFF, 3), (2, "posts", INVALID, 0)]
    assert_same_rows(spark.read.parquet(f"{output}/damaged_bodies"), expected_malformed)


def test_oversized_record_does_not_affect_other_records_in_response(
    spark, tables, output
):
    item = {
        "itemName": "バスローブ",
        "itemPrice": 20_000,
        "reviewCount": 30,
        "itemCaption": '"\\',
    }
    oversized = {**item, "itemCaption": "x" * 20_000_001}
    html_response = make_response(
        2, "product", f'<p class="a">{oversized["itemCaption"]}'
    )
    source = tables(
        api_responses=[make_product_response(1, item, oversized, item), html_response]
    )
    outcomes = web.response_validation(spark, source)["outcome", "n_records"]
    assert_same_rows(outcomes, [("ok", 3), ("bad_json", None)])
    report = products.product_search_report(spark, source, output)[
        "pos", "item_caption"
    ]
    assert_same_rows(report, [(0, '"\\'), (1, None), (2, '"\\')])
    quarantine = spark.read.parquet(f"{output}/quarantine").selectExpr(
        "reason", "length(body) > 2e7"
    )
    assert_same_rows(quarantine, [("long_string", True), ("bad_json", True)])
    salvaged = web.response_record_salvage(spark, source).selectExpr(
        "pos", "record IS NULL"
    )
    assert_same_rows(salvaged, [(0, False), (1, True), (2, False)])


def test_each_response_is_counted_in_exactly_one_hourly_category(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(responses, "MAX_SAFE_BYTES", 100)
    bodies = ["[]", "[" * 2000 + "]" * 2000, "<p>" * 2000, "[1," * 2000]
    source = tables(
        api_responses=[make_response(i, "posts", body) for i, body in enumerate(bodies)]
    )
    outcomes = [
        row.outcome for row in sorted(web.response_validation(spark, source).collect())
    ]
    assert outcomes == ["ok", "too_large", "bad_json", "bad_json"]
    assert streaming.fetch_health_stream(spark, source).first()[2:] == (4, 0, 0, 2, 2)
