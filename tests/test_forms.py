"""Tests for postal code lookups and purchase totals. The form submissions are synthetic."""

import pytest

from gleanery.plans import forms
from gleanery.plans.forms import sql
from tests.building import make_response
from tests.comparing import assert_matches_sql, assert_same_rows, job_names

SQL_CASES = [
    (forms.postal_lookup, sql.POSTAL_LOOKUP),
    (forms.purchase_totals, sql.PURCHASE_TOTALS),
]


@pytest.mark.parametrize("job, statement", SQL_CASES, ids=job_names(SQL_CASES))
def test_results_match_reference_sql(spark, data, job, statement):
    assert_matches_sql(job(spark, data), statement, data)


def test_postal_lookup_handles_skewed_key_without_broadcast(spark, data, as_if_large):
    assert_matches_sql(forms.postal_lookup(spark, data), sql.POSTAL_LOOKUP, data)


def test_postal_lookup_uses_latest_successful_response(spark, tables):
    def make_postal_response(response_id, postal_code, results, status=200):
        body = {"status": status, "results": results}
        return make_response(
            response_id, "postal", body, response_id, search_term=postal_code
        )

    responses = [
        make_postal_response(
            1, "01", [{"address1": "A", "address3": "C"}, {"address1": "second"}]
        ),
        make_postal_response(2, "01", [{"address1": "failed"}], status="200"),
        make_postal_response(3, "02", [{"address1": "withdrawn"}]),
        make_postal_response(4, "02", None),
        make_postal_response(5, "0", [None]),
    ]
    code_suffixes = ["1", "2", None, "9"]
    submissions = [
        {"submit_id": i, "form": "postal", "number1": "0", "number2": suffix}
        for i, suffix in enumerate(code_suffixes)
    ]
    addresses_df = forms.postal_lookup(
        spark, tables(api_responses=responses, form_submits=submissions * 2)
    )
    failed = (False, "住所の取得に失敗")
    expected = [
        (0, "01", True, "AC"),
        (1, "02", *failed),
        (2, "0", True, ""),
        (3, "09", *failed),
    ]
    assert_same_rows(addresses_df, expected)


def test_rows_with_invalid_quantities_are_retained_and_quarantined(
    spark, tables, output
):
    raw_quantities = ["　-２ ", " 1.5"]
    submissions = [
        {"submit_id": i, "form": "purchase", "quantity": q}
        for i, q in enumerate(raw_quantities)
    ]
    totals_df = forms.purchase_totals(
        spark, tables(form_submits=submissions), output, unit_price=10
    )
    assert_same_rows(totals_df, [(0, -2, -20, "金額：-20"), (1, None, None, None)])
    assert spark.read.parquet(f"{output}/quarantine").collect() == [
        (1, " 1.5", "invalid_quantity")
    ]
