"""Tests for final streaming results and checkpoint recovery. Small inputs are synthetic."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gleanery import streaming
from gleanery.plans.inbox.sql import DOCUMENT_TEXTS
from gleanery.sources import versions
from gleanery.sources.versions import MergedTable
from gleanery.sources.workspace import stage
from gleanery.streaming import chat, records, sql
from gleanery.streaming.chat import get_session_state_table
from gleanery.streaming.runner import TriggerConfig, deduplicate_stream
from gleanery.streaming.timelines import get_timelines_table
from tests.building import (
    at,
    make_chat_event,
    make_inbox_file,
    make_listing_html,
    make_listing_page,
    make_random_chat,
    make_response,
    read_rows,
    make_user,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows, job_names
from tests.trees import scrape_rooms

# Each case is (streaming job, reference SQL, source table, whether it may contain duplicates).
SQL_CASES = [
    (streaming.product_stats_stream, sql.KEYWORD_STATISTICS, "api_responses", True),
    (streaming.fetch_health_stream, sql.HOURLY_HEALTH, "api_responses", True),
    (streaming.form_answers_stream, sql.FORM_ANSWERS, "form_submits", True),
    (streaming.home_timeline_stream, sql.TIMELINE_LISTS, "social_posts", True),
    (streaming.chat_session_stream, sql.GAPLESS_CONTEXTS, "chat_events", True),
    (streaming.ocr_inbox_stream, DOCUMENT_TEXTS, "inbox_files", False),
    (streaming.nb_incremental_fit_stream, sql.SPECIES_MODEL, "flower_samples", False),
]
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends one file to a table and returns the source directory."""

    def append_file(table, rows):
        table_dir = tmp_path / "source" / f"{table}.parquet"
        temp_file = table_dir / "_draft"
        write_rows(temp_file, table, rows)
        temp_file.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")
        return str(table_dir.parent)

    return append_file


def fail_once_after(monkeypatch, target, name, call):
    """Patch a function to raise OSError after invocation number `call` (1-based) completes."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        original(*args, **kwargs)
        calls.append(name)
        if len(calls) == call:
            raise OSError("stopped halfway")

    monkeypatch.setattr(target, name, wrapper)


@pytest.mark.parametrize(
    "job, statement, table, has_copies", SQL_CASES, ids=job_names(SQL_CASES)
)
def test_results_match_reference_sql_with_late_data_duplicates_and_restarts(
    spark, data, deliver, output, job, statement, table, has_copies
):
    rows = read_rows(data, table)
    random.Random(1).shuffle(rows)
    early_rows = rows[: len(rows) // 2]
    late_rows = rows[len(rows) // 2 :]
    source = deliver(table, early_rows)
    for static_table in {"api_responses", "social_users", "social_follows"} - {table}:
        shutil.copyfile(
            f"{data}/{static_table}.parquet", f"{source}/{static_table}.parquet"
        )
    job(spark, source, output)
    deliver(table, late_rows + early_rows[::3] * has_copies)
    assert_matches_sql(job(spark, source, output), statement, data)


def test_single_file_is_replayed_in_batches_exactly_once(spark, data, output):
    for _ in range(2):
        scores = streaming.nb_scoring_stream(spark, data, output)
        assert_matches_sql(scores, sql.VIEWER_SCORES, data)
        assert len(list(Path(output, "progress/commits").glob("[0-9]*"))) == 3


def test_processing_time_trigger_runs_until_stopped(spark, deliver, output):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Path(output, f"progress/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    source = deliver("inbox_files", [make_inbox_file(1, "first.png")])
    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(interval="200 milliseconds")
        future = pool.submit(
            streaming.ocr_inbox_stream, spark, source, output, pace=trigger
        )
        try:
            wait_for_batch(0)
            deliver("inbox_files", [make_inbox_file(2, "second.png")])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result().select("file_id"), [(1,), (2,)])


def test_scoring_reuses_saved_model(spark, deliver, output):
    def make_viewer(viewer_id, age, purchased):
        return {
            "viewer_id": viewer_id,
            "age": age,
            "salary": 1.0,
            "purchased": purchased,
        }

    source = deliver(
        "ad_viewers",
        [make_viewer(1, 20.0, 0), make_viewer(2, 60.0, 1), make_viewer(3, None, None)],
    )
    streaming.nb_scoring_stream(spark, source, output)
    deliver("ad_viewers", [make_viewer(4, 21.0, 9), make_viewer(5, 21.0, None)])
    scores = streaming.nb_scoring_stream(spark, source, output)
    assert_same_rows(scores, [(3, None, None), (5, 0, 1.0)])


def test_each_submission_is_answered_once_across_batches(
    spark, deliver, tables, output
):
    def make_submission(submit_id, form, **fields):
        return {"submit_id": submit_id, "submitted_at": at(0), "form": form, **fields}

    def make_postal_response(response_id, town, status=200):
        results = [
            {"address1": "北県", "address2": town, "address3": None},
            {"address1": "南県"},
        ]
        body = {"status": status, "results": results}
        return make_response(
            response_id, "postal", body, hours=response_id, search_term="0010002"
        )

    tables(
        api_responses=[
            make_postal_response(1, "旧町"),
            make_postal_response(2, "新町"),
            make_postal_response(3, "誤町", status=400),
        ]
    )
    valid = make_submission(1, "postal", number1="001", number2="0002")
    padded = make_submission(2, "postal", number1="001 ", number2="0002")
    deliver(
        "form_submits",
        [valid, valid, padded, make_submission(3, "survey", quantity="1")],
    )
    quantities = {4: "\u3000１２ ", 5: "-3", 6: "1.5", 7: None}
    purchases = [
        make_submission(i, "purchase", quantity=value)
        for i, value in quantities.items()
    ]
    source = deliver(
        "form_submits",
        [*purchases, valid, make_submission(8, "postal", number2="0010002")],
    )
    answers = streaming.form_answers_stream(
        spark, source, output, pace=ONE_FILE_PER_BATCH
    )
    expected = {1: "北県新町", 2: "住所の取得に失敗", 8: "北県新町"}
    expected |= {4: "金額：1800", 5: "金額：-450", 6: None, 7: None}
    assert_same_rows(answers["submit_id", "answer"], expected.items())


def test_deduplication_sends_only_keys_to_python(spark):
    df = spark.range(30_000).selectExpr(
        "nullif(id % 3, 0) AS key", "string(id % 3) AS payload"
    )
    deduplicated_df = deduplicate_stream(df, "key")
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString().splitlines()
    (python_node,) = [line for line in plan if "Arrow" in line]
    assert "payload" not in python_node
    assert_same_rows(deduplicated_df, [(None, "0"), (1, "1"), (2, "2")])


def test_listing_history_matches_reference_scraper(spark, data):
    history = streaming.listing_history_stream(spark, data)
    rooms = scrape_rooms(read_rows(data, "listing_pages"))
    assert_same_rows(history, map(itemgetter(*history.columns), rooms))


def test_retried_batch_and_late_page_append_rooms_once(
    spark, deliver, output, monkeypatch
):
    first_page = make_listing_page(
        1, 5, make_listing_html(("/a", "1円"), ("/a", "1円"))
    )
    source = deliver(
        "listing_pages", [first_page, make_listing_page(2, 12, None, status=503)]
    )
    fail_once_after(monkeypatch, records, "save_batch", call=2)
    with pytest.raises(StreamingQueryException, match="stopped halfway"):
        streaming.listing_history_stream(spark, source, output)
    deliver(
        "listing_pages",
        [first_page, make_listing_page(3, 5, make_listing_html(("/b", "2円")))],
    )
    history = streaming.listing_history_stream(spark, source, output)
    assert_same_rows(history["page_id", "room_pos"], [(1, 0), (1, 1), (3, 0)])
    assert spark.read.parquet(f"{output}/history/run_date=2024-02-05").count() == 3
    failed_fetches = spark.read.parquet(f"{output}/failed_fetches")
    assert failed_fetches["page_id", "status"].collect() == [(2, 503)]


def test_long_chat_handles_out_of_order_events_and_restart(
    spark, deliver, output, monkeypatch, as_if_large
):
    long_chat = make_random_chat(1, range(-2, 700), clear_rate=0.02)
    chat_with_gap = make_random_chat(2, [0, 1, 2, 4, 5], clear_rate=0.5)
    deliver("chat_events", long_chat[:200] + long_chat[500:] + chat_with_gap[1:])
    deliver("chat_events", long_chat[100:400] + long_chat[550:600])
    source = deliver("chat_events", long_chat[:501] + chat_with_gap)
    monkeypatch.setattr(versions, "MAX_PARTS", 2)
    fail_once_after(monkeypatch, MergedTable, "append", call=2)
    with pytest.raises(StreamingQueryException, match="stopped halfway"):
        streaming.chat_session_stream(spark, source, output, pace=ONE_FILE_PER_BATCH)
    contexts = streaming.chat_session_stream(
        spark, source, output, pace=ONE_FILE_PER_BATCH
    )
    assert_matches_sql(contexts, sql.GAPLESS_CONTEXTS, source)

    last_clear = max(event["turn"] for event in long_chat if event["cleared"])
    state_df = get_session_state_table(spark, output).read().select("conv_id", "turn")
    assert_same_rows(
        state_df.filter("conv_id = 1"), [(1, turn) for turn in range(last_clear, 700)]
    )


def test_single_chat_event_batch_writes_one_state_row(spark, deliver, output):
    initial_events = [
        make_chat_event(i, turn, "user", "hi")
        for i in range(2000)
        for turn in (0, 1, 5)
    ]
    streaming.chat_session_stream(spark, deliver("chat_events", initial_events), output)
    source = deliver("chat_events", [make_chat_event(7, 2, "user", "more")])
    contexts = streaming.chat_session_stream(spark, source, output)
    assert contexts.filter("turn = 2")["conv_id", "n_messages"].collect() == [(7, 4)]
    written_df = spark.read.parquet(get_session_state_table(spark, output).folder(1))
    assert written_df["conv_id", "turn"].collect() == [(7, 2)]


def test_out_of_order_chats_with_gaps_and_late_duplicates_match_sql(
    spark, deliver, output
):
    rng = random.Random(3)
    events = [
        event
        for i in range(40)
        for event in make_random_chat(i, range(i), clear_rate=0.3)
    ]
    # Cover full slices with no clear event, a gap of exactly one slice, and the maximum turn value.
    events += make_random_chat(-1, range(600), clear_rate=0.002)
    events += make_random_chat(
        2**62, [*range(256), *range(512, 600), 2**31 - 1], clear_rate=0.05
    )
    events.sort(key=lambda event: event["turn"] * rng.uniform(0.7, 1.3))
    for start in range(0, len(events), 450):
        source = deliver("chat_events", events[start : start + 450] + events[:start:5])
    contexts = streaming.chat_session_stream(
        spark, source, output, pace=ONE_FILE_PER_BATCH
    )
    assert_matches_sql(contexts, sql.GAPLESS_CONTEXTS, source)


def test_large_batch_prunes_buckets_and_reads_state_once(
    spark, deliver, output, monkeypatch
):
    def corrupt_state(pattern):
        for file in Path(get_session_state_table(spark, output).folder(0)).glob(
            f"{pattern}/*.parquet"
        ):
            file.write_bytes(b"made unreadable for this test")

    def stage_and_corrupt_state(df):
        staged_df = stage(df)
        corrupt_state("*")
        return staged_df

    initial_events = [make_chat_event(i, 0, "user", "hi") for i in range(40_000)]
    streaming.chat_session_stream(spark, deliver("chat_events", initial_events), output)
    corrupt_state("bucket=[1-8]")
    monkeypatch.setattr(chat, "stage", stage_and_corrupt_state)
    updated_ids = [*range(2500), *range(37_500, 40_000)]
    source = deliver(
        "chat_events", [make_chat_event(i, 1, "user", "more") for i in updated_ids]
    )
    contexts = streaming.chat_session_stream(spark, source, output).filter("turn = 1")
    assert_same_rows(contexts["conv_id", "n_messages"], [(i, 3) for i in updated_ids])


def test_single_post_batch_writes_only_affected_timelines(
    spark, deliver, tables, output
):
    def make_post(post_id, author_id):
        return {"post_id": post_id, "user_id": author_id, "created_at": at(post_id)}

    follows = [{"follower_id": 1, "followee_id": 2}]
    tables(social_users=[make_user(i) for i in range(500)], social_follows=follows)
    for posts in ([make_post(i, i) for i in range(500)], [make_post(900, 2)]):
        timelines = streaming.home_timeline_stream(
            spark, deliver("social_posts", posts), output
        )
    assert timelines.count() == 500
    assert timelines.filter("reader_id = 1").first().post_ids == [900, 2, 1]
    written_df = spark.read.parquet(get_timelines_table(spark, output).folder(1))
    assert_same_rows(written_df.select("reader_id"), [(1,), (2,)])
