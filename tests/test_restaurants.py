"""Tests for restaurant exports and reports."""

import json
from pathlib import Path

import pytest

from gleanery.plans import restaurants
from gleanery.plans.restaurants import sql
from tests.building import make_response
from tests.comparing import assert_matches_sql, read_csv_records, job_names

SQL_CASES = [
    (restaurants.restaurant_csv_export, sql.RESTAURANT_EXPORT),
    (restaurants.restaurant_keyword_search, sql.RESTAURANT_KEYWORD_MATCHES),
    (restaurants.restaurant_wifi_by_prefecture, sql.WIFI_BY_PREFECTURE),
]


def search(response_id, search_term, *shops, **kwargs):
    body = {"results": {"shop": shops}}
    return make_response(
        response_id, "restaurant", body, search_term=search_term, **kwargs
    )


# Synthetic restaurants with edge-case names and addresses.
SPECIAL_CHARS_RESTAURANT = {
    "id": "1",
    "name": ' a,"b"\\\r\n　',
    "address": "京都府",
    "wifi": "",
}
EDGE_CASE_RESPONSES = [
    *[search(1, "沖縄", SPECIAL_CHARS_RESTAURANT, None)] * 2,
    search(
        2, "都府", {"id": "2", "name": "沖", "address": "縄奈川県都府", "wifi": "あり "}
    ),
    search(
        3, "", {"id": "3", "name": None, "address": "沖縄県", "wifi": "あり"}, {"id": 4}
    ),
    search(4, "b", {"id": "3", "name": "b"}, status=500, hours=1),
]


@pytest.mark.parametrize("job, statement", SQL_CASES, ids=job_names(SQL_CASES))
def test_results_match_reference_sql(spark, data, tables, job, statement):
    for source in (data, tables(api_responses=EDGE_CASE_RESPONSES)):
        assert_matches_sql(job(spark, source), statement, source)


def test_export_reports_record_count_and_overwrites_on_rerun(
    spark, data, tables, output
):
    restaurants.restaurant_csv_export(spark, data, output)
    restaurants.restaurant_csv_export(
        spark, tables(api_responses=EDGE_CASE_RESPONSES), output
    )
    headers, records = read_csv_records(f"{output}/restaurants")
    assert headers == {("name", "address", "wifi")}
    assert sorted(records) == [["", "", ""], [' a,"b"\\\r\n　', "京都府", ""]]
    assert json.loads(Path(output, "summary.json").read_text()) == {
        "records_written": 2
    }
