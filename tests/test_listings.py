"""Tests for rental listing scraping, history and analysis. Small HTML pages are synthetic."""

import json
import tracemalloc
from collections import defaultdict
from datetime import date
from itertools import pairwise
from operator import itemgetter
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gleanery.functions.display import yen
from gleanery.operators.html import extract_html_fields
from gleanery.plans import listings
from gleanery.plans.listings import history, scraping, sql
from gleanery.plans.listings.scraping import SHEET_HEADERS
from gleanery.sources.tables import create_local_table
from tests.building import make_listing_html, make_listing_page, read_rows
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_records,
    job_names,
)
from tests.trees import scrape_rooms

SQL_CASES = [
    (listings.listing_numeric_values, sql.NUMERIC_VALUES),
    (listings.listing_search, sql.SAVED_SEARCH),
    (listings.listing_rent_by_station, sql.RENT_BY_STATION),
]


@pytest.fixture(scope="module")
def rooms(data):
    """Return the room records scraped from the sample pages, oldest first."""
    records = scrape_rooms(read_rows(data, "listing_pages"))
    return sorted(
        records, key=itemgetter("run_date", "fetched_at", "page_id", "room_pos")
    )


@pytest.fixture(scope="module")
def sheet(data):
    """Return the sample sheet rows in order, with `favorite` parsed as a nullable boolean."""
    booleans = {"true": True, "false": False}
    rows = sorted(read_rows(data, "listing_sheet"), key=itemgetter("sheet_row"))
    return [
        {**row, "favorite": booleans.get((row["favorite"] or "").lower())}
        for row in rows
    ]


@pytest.mark.parametrize("job, statement", SQL_CASES, ids=job_names(SQL_CASES))
def test_results_match_reference_sql(spark, data, job, statement):
    assert_matches_sql(job(spark, data), statement, data)


def test_scrape_matches_reference_dom_traversal(spark, data, rooms, output):
    get_fields = itemgetter("page_id", "room_pos", *SHEET_HEADERS)
    assert_same_rows(
        listings.listing_scrape(spark, data, output), map(get_fields, rooms)
    )
    headers, records = read_csv_records(f"{output}/rooms")
    assert headers == {tuple(SHEET_HEADERS.values())} and len(records) == len(rooms)
    pages = read_rows(data, "listing_pages")
    failed = {
        (page["page_id"], page["status"]) for page in pages if page["status"] != 200
    }
    assert_same_rows(
        spark.read.parquet(f"{output}/failed_fetches")["page_id", "status"], failed
    )


def test_custom_selectors_assign_rooms_to_innermost_building(spark, tables):
    inner = "<section><b>inner</b><p></section>"
    html = f"<section><b>outer</b><p><a href=/1></p>{inner}<p></section><p>"
    selectors = {"building": "section", "room": "p", "address": "b", "link": "a@href"}
    source = tables(
        listing_pages=[make_listing_page(1, 5, html), make_listing_page(2, 5, None)]
    )
    scraped_df = listings.listing_scrape(
        spark, source, origin="x:", selectors=selectors
    )
    expected = [(0, "outer", "x:/1"), (1, "inner", None), (2, "outer", None)]
    assert_same_rows(scraped_df.select("room_pos", "address", "detail_url"), expected)


def test_history_orders_newest_rows_first(spark, data, rooms, sheet):
    scraped = sorted(
        rooms, key=lambda r: (-r["run_date"].toordinal(), r["page_id"], r["room_pos"])
    )
    expected = [
        (row_no, *(row.get(name) for name in [*SHEET_HEADERS, "memo"]))
        for row_no, row in enumerate(scraped + sheet)
    ]
    assert_same_rows(listings.listing_history_update(spark, data), expected)


def test_retry_overwrites_only_its_run_and_failure_preserves_history(
    spark, tables, output, monkeypatch
):
    def update_history(day, rent):
        pages = [
            make_listing_page(d, d, make_listing_html(("/a", rent))) for d in (5, 12)
        ]
        source = tables(listing_pages=pages)
        run_date = f"2024-02-{day:02d}"
        history_df = listings.listing_history_update(
            spark, source, output, run_date=run_date
        )
        return [row.rent for row in sorted(history_df.collect())]

    assert history.read_history(spark, output).isEmpty()
    assert update_history(5, "first") == ["first"]
    assert update_history(12, "second") == ["second", "first"]
    assert update_history(12, "retried") == ["retried", "first"]

    original_fn = history.in_sheet_form
    error_col = F.when(F.col("room_pos") >= 0, F.raise_error("stopped halfway")).cast(
        "string"
    )
    monkeypatch.setattr(
        history,
        "in_sheet_form",
        lambda df: original_fn(df).withColumn("rent", error_col),
    )
    with pytest.raises(Exception, match="stopped halfway"):
        update_history(12, "lost")
    rows_after_failure = sorted(history.read_history(spark, output).collect())
    assert [row.rent for row in rows_after_failure] == ["retried", "first"]


def test_empty_retry_clears_only_its_run(spark, tables, output):
    pages = [
        make_listing_page(day, day, make_listing_html(("/a", f"day {day}")))
        for day in (5, 12)
    ]
    listings.listing_history_update(spark, tables(listing_pages=pages), output)
    source = tables(listing_pages=[make_listing_page(12, 12, make_listing_html())])
    history_df = listings.listing_history_update(spark, source, output)
    assert [row.rent for row in history_df.collect()] == ["day 5"]


def test_history_preserves_user_added_columns(spark, tables):
    source = tables(
        listing_pages=[make_listing_page(1, 5, make_listing_html(("/a", "new")))]
    )
    edited_sheet = pa.table(
        {"seen on 2.2.": ["yes"], "rent": ["old"], "sheet_row": [7]}
    )
    pq.write_table(edited_sheet, f"{source}/listing_sheet.parquet")
    rows = sorted(listings.listing_history_update(spark, source).collect())
    assert [(row["rent"], row["seen on 2.2."]) for row in rows] == [
        ("new", None),
        ("old", "yes"),
    ]


def test_clearing_favorite_updates_history_and_writes_one_change_record(
    spark, tables, output
):
    rows = [{"sheet_row": i, "favorite": "TRUE", "memo": "call"} for i in range(100)]
    listings.save_sheet_version(
        spark, tables(listing_sheet=rows, listing_pages=[]), output
    )
    rows[7]["favorite"] = None
    history_df = listings.listing_history_update(
        spark, tables(listing_sheet=rows), output
    )
    assert history_df.filter("favorite IS NULL")["row_no", "memo"].collect() == [
        (7, "call")
    ]
    changes_df = listings.save_sheet_version(spark, tables(), output).filter(
        "version > 0"
    )
    assert changes_df.collect() == [(1, 7, "update", ["favorite"], None, None, "call")]


def test_run_changes_match_reference_diff(spark, data, rooms):
    rents_df = create_local_table(
        spark, {(room["rent"],) for room in rooms}, "rent string"
    )
    rent_to_yen = dict(rents_df.select("rent", yen(F.col("rent"))).collect())
    runs = defaultdict(dict)
    for room in rooms:
        if room["detail_url"]:
            runs[room["run_date"]][room["detail_url"]] = rent_to_yen[room["rent"]]
    expected = []
    for (_, old), (day, new) in pairwise(runs.items()):
        expected += [
            (day, url, "new", None, new[url]) for url in new.keys() - old.keys()
        ]
        expected += [
            (day, url, "gone", old[url], None) for url in old.keys() - new.keys()
        ]
        matched = [(url, old[url], new[url]) for url in old.keys() & new.keys()]
        non_null = [(url, a, b) for url, a, b in matched if None not in (a, b)]
        expected += [(day, url, "rent", a, b) for url, a, b in non_null if a != b]
    assert_same_rows(listings.listing_run_changes(spark, data), expected)


def test_run_changes_include_empty_runs_and_skip_failed_runs(spark, tables):
    html = make_listing_html(("/a", "1円"))
    pages = [make_listing_page(1, 1, html), make_listing_page(2, 2, html, status=500)]
    pages += [make_listing_page(3, 3, ""), make_listing_page(4, 4, html)]
    changes_df = listings.listing_run_changes(spark, tables(listing_pages=pages))
    expected = [(date(2024, 2, 3), "gone"), (date(2024, 2, 4), "new")]
    assert_same_rows(changes_df.select("run_date", "change"), expected)


def test_merge_preserves_user_annotations_and_is_idempotent(
    spark, data, rooms, sheet, output
):
    latest_by_url = {
        row["detail_url"]: row
        for row in [*reversed(sheet), *rooms]
        if row["detail_url"]
    }
    favorite_urls = {row["detail_url"] for row in sheet if row["favorite"]}
    memos = {row["detail_url"]: row["memo"] for row in reversed(sheet) if row["memo"]}
    get_fields = itemgetter("detail_url", "address", "rent", "layout")
    expected = [
        (*get_fields(row), row.get("run_date"), url in favorite_urls, memos.get(url))
        for url, row in latest_by_url.items()
    ]
    for _ in range(2):
        assert_same_rows(
            listings.listing_favorites_merge(spark, data, output), expected
        )


def test_merge_clears_favorite_removed_from_sheet(spark, tables, output):
    for favorite, pages in (
        ("TRUE", [make_listing_page(1, 5, make_listing_html(("/a", "new")))]),
        ("", []),
    ):
        row = {
            "sheet_row": 1,
            "detail_url": "https://rooms.example/a",
            "favorite": favorite,
        }
        source = tables(listing_pages=pages, listing_sheet=[{**row, "rent": "old"}])
        merged = listings.listing_favorites_merge(spark, source, output).first()
        assert (merged.rent, merged.favorite) == ("new", bool(favorite))


def test_pages_are_scraped_in_size_limited_batches(spark, tables, refuse_large_batches):
    refuse_large_batches(scraping, "html_records", "string")
    html = make_listing_html(("/a", "5万円")).ljust(100_000)
    pages = [make_listing_page(i, 5 + i // 119, html) for i in range(120)]
    merged_df = listings.listing_favorites_merge(
        spark, tables(listing_pages=pages, listing_sheet=[])
    )
    assert_same_rows(merged_df["rent", "last_scraped"], [("5万円", date(2024, 2, 6))])


def test_link_extraction_memory_stays_bounded_across_pages(monkeypatch):
    # Run the UDF in-process so tracemalloc can measure its memory usage.
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: func)
    pages = [
        make_listing_html(*[(f"/{i}/{room}", "1円") for room in range(50)])
        for i in range(600)
    ]
    batch = pa.array(pages)
    tracemalloc.start()
    try:
        extracted = extract_html_fields(batch, {"link": "a[49]@href"})
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert extracted.to_pylist() == [{"link": f"/{i}/49"} for i in range(600)]
    assert peak_bytes < 5 * 2**20


def test_unparseable_values_are_counted_per_column(spark, tables, output):
    rows = [
        {"sheet_row": 1, "rent": "5万円", "deposit": "-"},
        {"sheet_row": 2, "deposit": "1円"},
    ]
    listings.listing_numeric_values(spark, tables(listing_sheet=rows), output)
    counts = json.loads(Path(output, "unreadable_cells.json").read_text())
    assert (counts["rent"], counts["deposit"], counts["station_walk"]) == (1, 0, 2)


def test_random_forest_beats_mean_baseline_and_scores_listings(
    spark, data, rooms, output
):
    predictions_df = listings.listing_rent_forest(spark, data, output)
    assert_matches_sql(predictions_df.drop("predicted_yen"), sql.HELD_OUT_ROOMS, data)
    metrics = spark.read.parquet(f"{output}/errors").first()
    assert metrics.forest_mae <= 0.6 * metrics.training_mean_mae

    ratings = listings.listing_offer_ratings(
        spark, data, model=f"{output}/model"
    ).collect()
    last_seen = {room["detail_url"]: room["run_date"] for room in rooms}
    assert len({row.detail_url for row in ratings}) == len(ratings) > len(last_seen) / 2
    assert all(row.run_date == last_seen[row.detail_url] for row in ratings)
    assert all(row.ratio == row.rent_yen / row.usual_yen for row in ratings)
    mae = fmean(abs(row.rent_yen - row.usual_yen) for row in ratings)
    assert mae <= 0.6 * metrics.training_mean_mae


def test_out_of_order_runs_get_row_numbers_without_global_sort(spark, tables, output):
    links_by_day = {5: ["/a", "/b"], 12: ["/c"], 19: ["/d", "/e", "/f"]}
    pages = [
        make_listing_page(
            day, day, make_listing_html(*[(link, "1円") for link in links])
        )
        for day, links in links_by_day.items()
    ]
    source = tables(
        listing_pages=pages, listing_sheet=[{"sheet_row": 9, "detail_url": "/z"}]
    )
    listings.listing_history_update(spark, source, output, origin="")
    history_df = listings.listing_history_update(
        spark, source, output, run_date="2024-02-12", origin=""
    )
    expected = enumerate(["/d", "/e", "/f", "/c", "/a", "/b", "/z"])
    assert_same_rows(history_df["row_no", "detail_url"], expected)
    assert all(output in path for path in history_df.inputFiles())
    assert "Exchange" not in history_df._jdf.queryExecution().executedPlan().toString()
