"""Tests for product reports, statistics and the catalog."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gleanery.plans import products
from gleanery.plans.products import sql
from tests.building import at, make_product_response, make_response
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_records,
    job_names,
    run_reference_sql,
)

SQL_CASES = [
    (products.product_search_report, sql.PRODUCT_SEARCH_REPORT),
    (products.product_price_order, sql.PRODUCT_PRICE_ORDER),
    (products.product_preview, sql.PRODUCT_PREVIEW),
    (products.cheapest_per_keyword, sql.CHEAPEST_PER_KEYWORD),
    (products.product_describe, sql.PRODUCT_DESCRIBE),
    (products.shop_price_describe, sql.SHOP_PRICE_DESCRIBE),
    (products.product_catalog_upsert, sql.PRODUCT_CATALOG),
    (products.product_price_changes, sql.PRODUCT_PRICE_CHANGES),
    (products.product_index_search, sql.KEYWORD_HITS),
    (products.product_index_refresh, sql.KEYWORD_HITS),
]


def item(code, price, reviews=21, name="バスローブ"):
    fields = {
        "itemCode": code,
        "itemName": name,
        "itemPrice": price,
        "reviewCount": reviews,
    }
    return {**fields, "shopCode": "shop"}


# Synthetic responses, some deliberately malformed.
EDGE_CASE_RESPONSES = [
    make_product_response(
        1, item("a", 10000), None, item("a", 9999), item("b", "12000"), search_term="k"
    ),
    *[
        make_product_response(
            2, item("a", 10000, 20), item(None, 20000), hours=5, search_term="k"
        )
    ]
    * 3,
    make_product_response(
        3, item("c", 15000, None), item("d", 15000.0), item("e", 15000, name=7)
    ),
    make_product_response(4, item("a", 1), status=503, hours=9),
    make_response(5, "product", '{"Items": [{"Item": {"itemCode": "cut"}}'),
    make_response(6, "product", {"Items": {"Item": item("f", 1)}}),
    make_response(7, "product", None, status=None),
]


@pytest.mark.parametrize("job, statement", SQL_CASES, ids=job_names(SQL_CASES))
def test_results_match_reference_sql(spark, data, tables, job, statement):
    for source in (data, tables(api_responses=EDGE_CASE_RESPONSES)):
        assert_matches_sql(job(spark, source), statement, source)


def test_report_writes_outputs_and_overwrites_on_rerun(spark, tables, output):
    source = tables(api_responses=EDGE_CASE_RESPONSES)
    products.product_search_report(spark, source, output, min_price=0)
    products.product_search_report(spark, source, output)

    (header,), records = read_csv_records(f"{output}/report")
    assert (
        header[:5] == ("商品コード", "商品名", "価格", "商品URL", "availability")
        and len(header) == 12
    )
    assert sorted(record[2] for record in records) == ["10000", "20000"]
    price_stats = (
        spark.read.parquet(f"{output}/statistics").filter("field = 'itemPrice'").first()
    )
    assert (price_stats.n, price_stats.p50) == (4, 12500.0)
    quarantine = spark.read.parquet(f"{output}/quarantine").select(
        "response_id", "reason"
    )
    assert_same_rows(quarantine, [(4, "http_error"), (5, "bad_json"), (7, "no_answer")])


def test_unknown_report_column_fails_before_writing(spark, data, output):
    with pytest.raises(ValueError, match="review_averag"):
        products.product_search_report(
            spark, data, output, headers={"review_averag": "Stars"}
        )
    assert not Path(output).exists()


def test_output_is_globally_sorted_in_filename_order(spark, data, output, as_if_large):
    count = products.product_price_order(spark, data, output).count()
    files = sorted(Path(output, "items").glob("*.parquet"))
    positions = [
        n for file in files for n in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, count + 1))


def test_catalog_upsert_handles_late_and_duplicate_loads(spark, tables, output):
    newer = make_product_response(2, item("a", None), item(None, 2), hours=200)
    older = make_product_response(1, item("a", 100), item("b", 5), item(None, 1))
    for response in (newer, older, older):
        source = tables(api_responses=[response])
        catalog = products.product_catalog_upsert(spark, source, output, loads=1)
    assert_same_rows(
        catalog.select("item_code", "price", "first_seen", "last_seen"),
        [("a", None, at(0), at(200)), ("b", 5, at(0), at(0))],
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").select("price"), [(1,), (2,)]
    )


def test_approximate_quartile_rank_error_is_within_one_percent(spark, tables):
    prices = [i * 7919 % 10007 for i in range(6000)]
    responses = [
        make_product_response(
            i, *[item("x", price) for price in prices[i::60]], search_term="k"
        )
        for i in range(60)
    ]
    row = products.product_describe_approx(
        spark, tables(api_responses=responses * 2)
    ).first()
    assert (row.n, row.min_price, row.max_price) == (
        len(prices),
        min(prices),
        max(prices),
    )
    for quantile, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        assert sorted(prices).index(value) / len(prices) == pytest.approx(
            quantile, abs=0.01
        )


def test_distinct_item_estimates_are_within_tolerance(spark, data):
    statement = f"""WITH {sql.ITEMS_CTES}
        SELECT CAST(fetched_at AS DATE) AS day, item_code FROM items WHERE item_code IS NOT NULL"""
    observations = run_reference_sql(statement, data, ["day", "item_code"])
    estimates = products.distinct_items_approx(spark, data).collect()
    assert {row.day for row in estimates} == {day for day, _ in observations}
    for row in estimates:
        daily_codes = [code for day, code in observations if day == row.day]
        cumulative_codes = {code for day, code in observations if day <= row.day}
        assert row.n_sightings == len(daily_codes)
        assert row.items_today == pytest.approx(len(set(daily_codes)), rel=0.05, abs=2)
        assert row.items_so_far == pytest.approx(len(cumulative_codes), rel=0.05, abs=2)
