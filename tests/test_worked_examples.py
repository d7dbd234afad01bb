"""Tests comparing job output with hand-calculated results. All input rows are synthetic."""

import json
import math
from datetime import date
from pathlib import Path

import pytest

from gleanery import streaming
from gleanery.functions.chat import DEFAULT_CHAT_MODEL, GREETING, OTHER_CHAT_MODEL
from gleanery.plans import (
    adverts,
    chat,
    inbox,
    listings,
    maps,
    products,
    restaurants,
    social,
    web,
)
from tests.building import (
    at,
    make_chat_event,
    make_inbox_file,
    make_product_response,
    make_response,
    make_user,
)
from tests.comparing import assert_same_rows


def make_post(post_id, user_id, hours, text=None):
    return {
        "post_id": post_id,
        "user_id": user_id,
        "created_at": at(hours),
        "text": text,
    }


def make_follow(follower_id, followee_id, followed_at=None):
    return {
        "follower_id": follower_id,
        "followee_id": followee_id,
        "followed_at": followed_at,
    }


def item(code, price, reviews=21, shop="s"):
    return {
        "itemCode": code,
        "itemPrice": price,
        "reviewCount": reviews,
        "shopCode": shop,
    }


def make_room(sheet_row, url, rent, **overrides):
    defaults = {
        "updated_on": "2024/01/08",
        "admin_fee": "-",
        "floor_area": "50m2",
        "layout": "3DK",
    }
    required = {"sheet_row": sheet_row, "detail_url": url, "rent": rent}
    return {**defaults, "station_walk": "線/駅 歩15分", **required, **overrides}


def test_timeline_respects_length_and_breaks_ties_by_highest_post_id(spark, tables):
    source = tables(
        social_users=[make_user(1), make_user(3)],
        social_follows=[
            make_follow(1, 2),
            make_follow(1, 2),
            make_follow(1, 1),
            make_follow(9, 2),
        ],
        social_posts=[
            make_post(10, 1, 5),
            make_post(11, 2, 5),
            make_post(11, 2, 5),
            make_post(12, 2, 4),
        ],
    )
    timelines_df = social.home_timeline(spark, source, length=2)
    assert_same_rows(
        timelines_df["reader_id", "position", "post_id"], [(1, 1, 11), (1, 2, 10)]
    )


def test_latest_followee_is_retained_without_matching_profile(spark, tables):
    follows = [
        make_follow(1, 2, at(1)),
        make_follow(1, 7, at(1)),
        make_follow(1, 9),
        make_follow(2, 2),
    ]
    source = tables(
        social_users=[make_user(1), make_user(2), make_user(3)], social_follows=follows
    )
    expected = [(1, 7, None), (2, 2, at(-2)), (3, None, None)]
    assert_same_rows(social.first_followee(spark, source), expected)


def test_mentions_are_case_insensitive_and_exclude_email_addresses(spark, tables):
    posts = [make_post(1, 1, 0, "@ANN, @ann and @nobody; not me@ann.example")] * 2
    source = tables(
        social_users=[make_user(5, "ann"), make_user(4, "Ann", "{}")],
        social_posts=posts,
    )
    expected = [(1, "ann", 4, "{}"), (1, "nobody", None, None)]
    assert_same_rows(social.handle_lookup(spark, source), expected)


def test_profile_links_preserve_positions_and_skip_truncated_json(spark, tables):
    links = [{"url": 5}, {"url": "a", "expanded_url": "b"}]
    entities = json.dumps({"description": {"urls": links}})
    source = tables(
        social_users=[make_user(1, "x", entities), make_user(2, "y", entities[:-1])]
    )
    expected = [
        (1, "description", 0, "x", None, None),
        (1, "description", 1, "x", "a", "b"),
    ]
    assert_same_rows(social.user_entity_urls(spark, source), expected)


def test_empty_epoch_includes_greeting(spark, tables):
    events = [
        make_chat_event(1, 0, "User", "hi"),
        make_chat_event(1, 4, "user", None, cleared=True),
    ]
    greeting = (0, None, "system", GREETING)
    assert_same_rows(
        chat.session_epochs(spark, tables(chat_events=events * 2)).drop("conv_id"),
        [(0, *greeting), (0, 1, 0, "system", "hi"), (1, *greeting)],
    )


def test_transcript_keeps_duplicates_and_sorts_null_turns_last(spark, tables):
    turns = [
        (None, "user", "end"),
        (1, "assistant", "b"),
        (1, "assistant", "b"),
        (0, "tool", None),
    ]
    rows = [
        {"conv_id": 1, "turn": turn, "role": role, "text": text}
        for turn, role, text in turns
    ]
    transcript = "System message: \nassistant: b\nassistant: b\nuser: end"
    history_df = chat.conversation_history(spark, tables(conversations=rows))
    assert_same_rows(history_df, [(1, 4, transcript)])


def test_product_results_reflect_latest_record_per_item(spark, tables):
    first = make_product_response(
        1, item("a", 1), None, item("b", 2), item("c", 3), search_term="t"
    )
    later = make_product_response(0, item("a", 4, reviews=20), hours=1, search_term="t")
    source = tables(api_responses=[first, first, later])

    preview_df = products.product_preview(spark, source)[
        "response_id", "price", "overall_first"
    ]
    assert_same_rows(
        preview_df, [(0, 4, True), (1, 1, True), (1, None, True), (1, 2, False)]
    )
    cheapest_df = products.cheapest_per_keyword(spark, source)
    assert_same_rows(cheapest_df["position", "item_code"], [(1, "b"), (2, "c")])
    assert_same_rows(
        products.product_price_changes(spark, source), [(0, 0, "a", at(1), 1, 4)]
    )
    price_stats_df = products.product_describe(spark, source).filter(
        "field = 'itemPrice'"
    )
    assert_same_rows(
        price_stats_df,
        [("itemPrice", 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0)],
    )
    shop_stats_df = products.shop_price_describe(spark, source)
    assert_same_rows(shop_stats_df, [("s", 3, 2, 3.0, 1.0, 2, 2.5, 3.0, 3.5, 4)])


def test_restaurants_match_exact_keywords_and_count_by_prefecture(spark, tables):
    shops = [
        {"id": "1", "name": "Bar", "address": "神奈川県 bar", "wifi": "あり"},
        {"id": "2", "name": "bar", "wifi": "あり "},
        {"id": "3", "name": "b", "address": "神奈川県", "wifi": "なし"},
    ]
    response = make_response(
        1, "restaurant", {"results": {"shop": shops}}, search_term=""
    )
    source = tables(
        api_responses=[response, make_response(2, "restaurant", "", search_term="bar")]
    )
    matches = [("bar", "1", "Bar", False, True), ("bar", "2", "bar", True, False)]
    assert_same_rows(restaurants.restaurant_keyword_search(spark, source), matches)
    counts = [("神奈川県", 2, 1, 1, 0, 0, 0.5), ("unknown", 1, 0, 0, 0, 1, 0.0)]
    assert_same_rows(restaurants.restaurant_wifi_by_prefecture(spark, source), counts)


def test_listing_bounds_are_inclusive_and_superseded_rows_are_ignored(spark, tables):
    sheet = [
        make_room(1, "a", "10万円"),
        make_room(2, "b", "５万円", admin_fee=None),
        make_room(3, "b", "1万円"),
    ]
    source = tables(listing_sheet=sheet)
    matched_df = listings.listing_search(spark, source)
    assert_same_rows(matched_df, [("a", None, "3DK", 100_000, 50.0, 15)])
    assert listings.listing_search(spark, source, max_monthly_yen=99_999).isEmpty()
    station_rent_df = listings.listing_rent_by_station(spark, source)
    assert_same_rows(station_rent_df, [("駅", date(2024, 1, 8), 2, 75_000.0, 1500.0)])


def test_route_metrics_use_first_route_and_great_circle_distance(spark, tables):
    # The encoded polyline runs one degree north from (0, 0).
    routes = [
        {"geometry": "??_ibE?", "summary": {"distance": "far"}},
        {"summary": {"distance": 5}},
    ]
    responses = [
        make_response(1, "route", {"routes": routes}),
        make_response(2, "route", {}),
    ]
    source = tables(api_responses=responses)
    assert_same_rows(
        maps.route_summary(spark, source), [(1, 2, None, None), (2, 0, None, None)]
    )
    lengths_df = maps.route_length_check(spark, source)
    assert_same_rows(lengths_df, [(1, 2, 6_371_000 * math.pi / 180, None, None)])


def test_saved_scaler_and_model_use_population_stddev(spark, tables, output):
    viewers = enumerate([(20.0, 0), (20.0, 0), (40.0, 0), (40.0, 1)])
    rows = [
        {"viewer_id": i, "age": a, "salary": 5.0, "purchased": p}
        for i, (a, p) in viewers
    ]
    source = tables(ad_viewers=rows)
    scaled_df = adverts.standard_scale(spark, source, output, test_fraction=0)
    assert_same_rows(scaled_df["age_z", "salary_z"], [(-1.0, 0.0), (1.0, 0.0)] * 2)
    scaler = json.loads(Path(output, "scaler.json").read_text())
    assert scaler == {
        "means": pytest.approx([30, 5]),
        "deviations": pytest.approx([10, 1]),
    }
    model_df = adverts.gaussian_nb_fit(spark, source, test_fraction=0).filter(
        "feature = 'age'"
    )
    expected = [
        (0, "age", 3, 0.75, -1 / 3, 8 / 9 + 1e-9),
        (1, "age", 1, 0.25, 1.0, 1e-9),
    ]
    assert_same_rows(model_df, expected)


def test_glob_is_not_recursive_and_blank_ocr_pages_keep_their_index(spark, tables):
    pages = {
        "responses": [{"responses": [{}, {"full_text_annotation": {"text": "two"}}]}]
    }
    paths = ["x/a.pdf", "x/y/b.pdf", "x/c.PDF"]
    files = [
        make_inbox_file(i, path, b"abc", None if i else pages)
        for i, path in enumerate(paths)
    ]
    source = tables(inbox_files=files)
    matched_df = inbox.binary_glob_scan(spark, source, pattern="x/*.pdf")
    assert_same_rows(matched_df.drop("sha256"), [("x/a.pdf", "a.pdf", 3)])
    assert_same_rows(inbox.ocr_page_text(spark, source), [(0, 0, None), (0, 1, "two")])


def test_only_recordings_without_a_transcript_are_pending(spark, tables, output):
    files = [
        make_inbox_file(1, "a.wav", b"", {"text": ""}),
        make_inbox_file(2, "b.wav", b"", {"text": 5}),
    ]
    inbox.transcript_export(
        spark, tables(inbox_files=[*files, make_inbox_file(3, "c.txt")]), output
    )
    assert_same_rows(spark.read.parquet(f"{output}/pending"), [(2, "b.wav")])


@pytest.fixture
def feeds(tables):
    posts = [None, {"id": "5", "title": "text id"}, {"id": 5, "title": "asked"}]
    rows = [
        make_response(1, "posts", posts, search_term="5"),
        make_response(2, "posts", "[1] x", hours=0.99),
    ]
    rows += [
        make_response(3, "posts", "[]", 1, status=404),
        make_response(4, "posts", None, 1, status=None),
    ]
    return tables(api_responses=rows * 2)


def test_invalid_feeds_are_quarantined_with_response_bodies(spark, feeds, output):
    assert_same_rows(
        web.post_feed_titles(spark, feeds, output), [(1, 3, None, None, "asked")]
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine").drop("fetched_at")
    expected = [
        (2, "bad_json", "[1] x"),
        (3, "http_error", "[]"),
        (4, "no_answer", None),
    ]
    assert_same_rows(quarantine_df, expected)


def test_failures_are_counted_per_hourly_window(spark, feeds):
    expected = [("posts", at(0), 2, 0, 0, 1, 1), ("posts", at(1), 2, 1, 1, 0, 0)]
    assert_same_rows(streaming.fetch_health_stream(spark, feeds), expected)


def test_query_params_are_encoded_in_order_and_nulls_are_dropped(spark, tables):
    pairs = [("q", "a b*~é"), ("skipped", None), ("q", "")]
    params = [{"name": name, "value": value} for name, value in pairs]
    response = make_response(
        1, "posts", None, endpoint="https://x.example?v=1", params=params
    )
    urls_df = web.request_urls(spark, tables(api_responses=[response]))
    assert_same_rows(urls_df, [(1, "https://x.example?v=1&q=a+b%2A~%C3%A9&q=")])


def test_usage_per_request_includes_history_since_last_clear(spark, tables):
    events = [
        make_chat_event(1, 0, "user", "ab"),
        make_chat_event(1, 1, "assistant", "cde"),
        make_chat_event(1, 2, "user", "f"),
        make_chat_event(1, 3, "user", None, cleared=True),
        make_chat_event(1, 4, "user", "東京", model_choice="GPT-4", sent_at=at(24)),
    ]
    greeting_len = len(GREETING)
    expected = [
        (
            date(2024, 2, 5),
            DEFAULT_CHAT_MODEL,
            2,
            6,
            2 * greeting_len + 8,
            greeting_len + 6,
        ),
        (date(2024, 2, 6), OTHER_CHAT_MODEL, 1, 2, greeting_len + 2, greeting_len + 2),
    ]
    assert_same_rows(
        chat.chat_usage_by_model(spark, tables(chat_events=events * 2)), expected
    )


def test_cross_validation_misclassifies_single_sample_class(spark, tables):
    labeled = [
        (20.0, 0),
        (21.0, 0),
        (22.0, 0),
        (60.0, 1),
        (61.0, 1),
        (62.0, 1),
        (90.0, 2),
    ]
    viewers = [
        {"viewer_id": i, "age": age, "salary": 1.0, "purchased": purchased}
        for i, (age, purchased) in enumerate([*labeled, (math.nan, 0), (30.0, None)])
    ]
    folds_df = adverts.nb_cross_validation(spark, tables(ad_viewers=viewers), folds=7)
    assert_same_rows(
        folds_df.drop("fold"), [(1, 1, 1.0, 6 / 7)] * 6 + [(1, 0, 0.0, 6 / 7)]
    )


def test_price_stats_deduplicate_responses_and_count_items_with_null_price(
    spark, tables
):
    items = [item("a", 10), item("b", 20, reviews=20), item("c", 30), item("d", None)]
    responses = [
        *[make_product_response(1, *items, search_term="towel")] * 2,
        make_product_response(2, item("e", 999), search_term="towel", status=500),
        make_product_response(3, item("f", 999)),
        make_product_response(4, item("a", 7), search_term="soap"),
    ]
    assert_same_rows(
        streaming.product_stats_stream(spark, tables(api_responses=responses)),
        [("towel", 4, 3, 20.0, 10.0, 10, 30), ("soap", 1, 1, 7.0, None, 7, 7)],
    )


def test_incremental_model_merges_batches_and_skips_invalid_samples(spark, tables):
    constant_features = {"sepal_width": 1.0, "petal_length": 1.0, "petal_width": 1.0}
    measurements = [
        (1.0, "a"),
        (10.0, "b"),
        (5.0, None),
        (math.nan, "a"),
        (3.0, "a"),
        (14.0, "b"),
    ]
    samples = [
        {
            "sample_id": i,
            "sepal_length": length,
            "species": species,
            **constant_features,
        }
        for i, (length, species) in enumerate(measurements)
    ]
    model_df = streaming.nb_incremental_fit_stream(
        spark, tables(flower_samples=samples)
    )
    smoothing = 27.5e-9
    assert_same_rows(
        model_df.filter("feature = 'sepal_length'").drop("feature"),
        [("a", 2, 0.5, 2.0, 1 + smoothing), ("b", 2, 0.5, 12.0, 4 + smoothing)],
    )


def test_ocr_stream_concatenates_page_text_and_counts_blank_pages(spark, tables):
    first, last = (
        {"full_text_annotation": {"text": text}} for text in ("one", "three")
    )
    files = [
        make_inbox_file(
            1, "a.pdf", response={"responses": [{"responses": [first, {}, last]}]}
        ),
        make_inbox_file(2, "b.png", response=first),
        make_inbox_file(3, "c.txt", response=first),
    ]
    ocr_df = streaming.ocr_inbox_stream(spark, tables(inbox_files=files))
    assert_same_rows(
        ocr_df, [(1, "a.pdf", 3, 2, "one\nthree"), (2, "b.png", 1, 1, "one")]
    )
