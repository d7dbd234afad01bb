"""Tests for CRM exports, account upserts and bulk loads. All accounts are synthetic."""

import json

import pytest

from gleanery.plans import crm
from gleanery.plans.crm import sql
from tests.building import at, make_response
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_records,
    job_names,
)

SQL_CASES = [
    (crm.crm_account_export, sql.ACCOUNT_EXPORT),
    (crm.crm_account_upsert, sql.CURRENT_ACCOUNTS),
    (crm.bulk_load_batches, sql.BULK_LOAD_BATCHES),
]


@pytest.mark.parametrize("job, statement", SQL_CASES, ids=job_names(SQL_CASES))
def test_results_match_reference_sql(spark, data, job, statement):
    assert_matches_sql(job(spark, data), statement, data)


def test_values_are_exported_by_position(spark, tables, output):
    first_record = {
        "z": {"url": "/🙂", "a": [1, None]},
        "Id": 7,
        "Phone": "{ }",
        "Name": None,
        "more": 1,
    }
    body = json.dumps(
        {"records": [first_record, {"Id": True}, [1], None]}, indent=2
    ).replace("/", "\\/")
    source = tables(
        api_responses=[
            make_response(1, "crm", body),
            make_response(2, "crm", body + "}"),
        ]
    )
    assert_same_rows(
        crm.crm_account_export(spark, source, output),
        [
            (1, 0, '{"url":"/🙂","a":[1,null]}', "7", "{ }", None),
            (1, 1, "true", None, None, None),
            (1, 2, None, None, None, None),
            (1, 3, None, None, None, None),
        ],
    )
    headers, records = read_csv_records(f"{output}/accounts")
    assert headers == {("属性", "ID", "名前", "電話")} and len(records) == 4
    assert spark.read.parquet(f"{output}/quarantine").first().body == body + "}"


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_preserves_omitted_fields_and_applies_explicit_nulls(
    spark, tables, output, order
):
    records = [
        {"Id": "a", "Name": "Old", "Phone": "000", "BillingState": "GA"},
        {"Id": "a", "Name": None, "BillingState": 5},
    ]
    for load_id in order:
        source = tables(
            api_responses=[
                make_response(load_id, "crm", {"records": [records[load_id]]}, load_id)
            ]
        )
        accounts_df = crm.crm_account_upsert(spark, source, output, loads=1)
    assert accounts_df.collect() == [("a", None, "000", None, at(1))]


def test_batches_are_filled_despite_key_gaps(spark, tables, output, as_if_large):
    names = [None, 'a"\\/\n\t', "é🙂", "", "e"]
    customers = [
        {"c_custkey": (i - 2) ** 3, "c_name": name} for i, name in enumerate(names)
    ]
    source = tables(customer=customers[::-1])
    batches_df = crm.bulk_load_batches(
        spark, source, output, batch_size=2, fields={"c_name": "N"}
    )
    payloads = [
        json.dumps(
            [{"N": n} for n in names[i : i + 2]],
            ensure_ascii=False,
            separators=(",", ":"),
        )
        for i in (0, 2, 4)
    ]
    assert_same_rows(batches_df, zip((0, 1, 2), (2, 2, 1), payloads))
    assert_same_rows(spark.read.text(f"{output}/payloads"), zip(payloads))


def test_sandbox_accounts_are_numbered_from_zero(spark):
    batches = sorted(crm.sandbox_account_batches(spark, count=450).collect())
    accounts = [account for batch in batches for account in json.loads(batch.payload)]
    assert [batch.n_records for batch in batches] == [200, 200, 50]
    assert accounts == [
        {"Name": f"test account {n}", "BillingState": "GA"} for n in range(450)
    ]
