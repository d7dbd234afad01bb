"""Tests for HTTP requests, stored responses and HTML parsing. Malformed inputs are synthetic."""

import io
import random
from email.message import Message
from itertools import pairwise
from urllib.error import HTTPError
from urllib.request import OpenerDirector, Request

import pytest

from gleanery.operators.calls import Caller
from gleanery.plans import web
from gleanery.plans.web import sql
from gleanery.sources import http
from tests import trees
from tests.building import make_listing_page, make_response, read_rows
from tests.comparing import assert_matches_sql, assert_same_rows, job_names

SQL_CASES = [
    (web.api_harvest_job, sql.HARVEST_ATTEMPTS),
    (web.request_urls, sql.REQUEST_URLS),
    (web.requests_to_retry, sql.REQUESTS_TO_RETRY),
    (web.response_validation, sql.RESPONSE_OUTCOMES),
    (web.json_record_columns, sql.RECORD_COLUMNS),
    (web.post_feed_titles, sql.POST_FEED_TITLES),
]

FEED = [None, {"id": 5}, {"id": 5, "title": "b", "Id": []}]
EDGE_CASE_RESPONSES = [
    *[make_response(1, "posts", FEED, search_term="5")] * 2,
    make_response(
        2,
        "posts",
        [{"id": "5", "title": None, "a.b": 1.5}],
        search_term="05",
        params=[],
    ),
    make_response(3, "posts", {"id": 1}, params=[None, {"name": "a", "value": None}]),
    make_response(
        4, "product", {"Items": [{"Item": {}}, {"Item": 1}, {"Item": {"k": True}}]}
    ),
    make_response(5, "unheard of", [1]),
    make_response(6, "route", "", status=200),
    make_response(7, "route", {"routes": []}, status=404),
]


@pytest.mark.parametrize("job, statement", SQL_CASES, ids=job_names(SQL_CASES))
def test_results_match_reference_sql(spark, data, tables, job, statement):
    for source in (data, tables(api_responses=EDGE_CASE_RESPONSES)):
        assert_matches_sql(job(spark, source), statement, source)


def test_every_response_is_either_accepted_or_quarantined(spark, tables, output):
    web.response_validation(spark, tables(api_responses=EDGE_CASE_RESPONSES), output)
    destinations = dict(
        spark.read.parquet(f"{output}/responses")["response_id", "shelf"].collect()
    )
    accepted = {1: "posts", 2: "posts", 4: "product"}
    assert destinations == accepted | dict.fromkeys([3, 5, 6, 7], "quarantine")


def test_record_columns_are_inferred_from_json_keys(spark, tables, output):
    source = tables(api_responses=EDGE_CASE_RESPONSES)
    web.json_record_columns(spark, source, output)
    posts_df = spark.read.parquet(f"{output}/records/posts").select(
        "id", "title", "Id_2", "a_b"
    )
    expected = [
        ("5", None, None, None),
        ("5", "b", "[]", None),
        ('"5"', None, None, 1.5),
    ]
    assert_same_rows(posts_df, expected)
    renamed_columns_df = spark.read.parquet(f"{output}/columns").filter(
        "field != column"
    )
    assert_same_rows(
        renamed_columns_df, [("posts", "Id", "Id_2"), ("posts", "a.b", "a_b")]
    )


def test_wide_records_have_a_column_for_every_key(spark, tables, output):
    record = {f"key{i}": i for i in range(1001)}
    web.json_record_columns(
        spark, tables(api_responses=[make_response(1, "posts", [record])]), output
    )
    saved = spark.read.parquet(f"{output}/records/posts").first().asDict()
    assert saved == {"_response_id": 1, "_pos": 0, **record}


def test_harvest_retries_failed_requests_and_resumes_from_log(spark, tables, output):
    def make_search_response(response_id, term, status):
        params = [{"name": "q", "value": term}]
        return make_response(
            response_id, "posts", [], status=status, params=params, search_term=term
        )

    sent = []

    def transport(pending_df):
        sent.extend(sorted(pending_df["search_term", "attempt"].collect()))
        if len(sent) == 4:
            raise ConnectionError("stopped halfway")
        status_expr = "if(url = 'https://api.example?q=flaky' AND attempt = 2, 200, 503) AS status"
        return pending_df.selectExpr(
            "request_id", status_expr, "'[1]' AS body", "string(NULL) AS error"
        )

    responses = [
        make_search_response(1, "fine", 200),
        make_search_response(2, "flaky", 500),
        make_search_response(3, "down", None),
    ]
    source = tables(api_responses=responses)
    with pytest.raises(ConnectionError):
        web.api_harvest_job(
            spark, source, output, only_failed=True, transport=transport
        )
    web.api_harvest_job(spark, source, output, only_failed=True, transport=transport)
    assert sent == [
        ("down", 1),
        ("flaky", 1),
        *[("down", 2), ("flaky", 2)] * 2,
        ("down", 3),
    ]
    outcomes_df = web.response_validation(spark, output).groupBy("outcome").count()
    assert_same_rows(outcomes_df, [("ok", 1), ("http_error", 4)])
    failed_df = spark.read.parquet(f"{output}/unanswered")["url", "attempt", "reason"]
    assert failed_df.collect() == [("https://api.example?q=down", 3, "http_error")]


def test_fetch_outcomes_match_reference_sql(spark, data, tables):
    redirects = pairwise(map(str, range(35)))
    chain = [
        make_listing_page(0, 5, "", url=u, status=307, redirect_url=v)
        for u, v in redirects
    ]
    source = tables(listing_pages=read_rows(data, "listing_pages") + chain)
    assert_matches_sql(web.http_fetch(spark, source), sql.FETCH_OUTCOMES, source)


def test_redirects_are_followed_up_to_the_limit(spark, tables):
    redirects = {
        "a": "b",
        "b": "c",
        "c": "d",
        "d": "end",
        "loop": "loop",
        "dead": "gone",
        "to": "mute",
    }
    pages = [
        make_listing_page(0, 5, "", url=u, status=301, redirect_url=v)
        for u, v in redirects.items()
    ]
    pages += [
        make_listing_page(1, 5, "old", url="end", status=500),
        make_listing_page(2, 5, "é🙂", url="end", redirect_url="a"),
        make_listing_page(3, 5, "ignored", url="mute", status=None),
        make_listing_page(4, 5, None, url="nowhere", status=302),
    ]
    assert_same_rows(
        web.http_fetch(spark, tables(listing_pages=pages), max_redirects=3),
        [
            ("a", "d", 3, None, None, "redirects"),
            *[
                (url, "end", n, 200, 2, None)
                for n, url in enumerate(["end", "d", "c", "b"])
            ],
            ("loop", "loop", 3, None, None, "redirects"),
            ("dead", "gone", 1, 404, None, None),
            ("to", "mute", 1, None, None, "transport"),
            ("mute", "mute", 0, None, None, "transport"),
            ("nowhere", "nowhere", 0, 302, None, None),
        ],
    )


def test_rerun_fetches_only_new_urls(spark, tables, output, tmp_path):
    request_log = tmp_path / "asked.txt"

    def fake_get(request):
        with request_log.open("a") as file:
            file.write(request["url"] + "\n")
        if request["url"] == "broken":
            raise TimeoutError("too slow")
        return {"status": 200, "body": "page"}

    transport = Caller(lambda: fake_get, concurrency=2)
    for urls in (["a", "a", "broken"], ["a", "broken", "b"]):
        source = tables(
            listing_pages=[
                make_listing_page(i, 5, None, url=u) for i, u in enumerate(urls)
            ]
        )
        fetched_df = web.http_fetch(spark, source, output, transport=transport)
    assert sorted(request_log.read_text().split()) == ["a", "b", "broken"]
    failures = dict(fetched_df.select("url", "failure").collect())
    assert failures == {"a": None, "b": None, "broken": "transport"}
    stored_df = spark.read.parquet(f"{output}/responses").select("body", "error")
    assert_same_rows(
        stored_df, [("page", None), ("page", None), (None, "TimeoutError: too slow")]
    )


def test_live_transport_rejects_non_http_urls(spark, tables):
    source = tables(
        listing_pages=[make_listing_page(1, 5, None, url=f"file://{__file__}")]
    )
    assert web.http_fetch(spark, source, live=True).first().failure == "transport"


def test_http_error_is_returned_as_response(monkeypatch):
    def raise_not_found(_, request, timeout):
        headers = Message()
        headers["Content-Type"] = "text/html; charset=shift_jis"
        raise HTTPError(
            request.full_url, 404, "", headers, io.BytesIO("なし".encode("shift_jis"))
        )

    monkeypatch.setattr(OpenerDirector, "open", raise_not_found)
    request = Request("https://site.example")
    assert http.send(request, timeout=1)[::2] == (404, "なし".encode("shift_jis"))
    assert http.fetch_text(request, timeout=1)[::2] == (404, "なし")


def make_malformed_pages(count):
    """Generate HTML pages with randomly nested, unclosed and unmatched tags."""
    tags = ["nav", "NAV", "a", "a", "article", "h1", "div", "footer", "p", "html"]
    attributes = ["", ' class="x ad"', " class=ads", ' lang="a>b"']
    attributes += [" href='/a?b=1&amp;c'", " HREF=x/"]
    fragments = [f"<{tag}{attribute}>" for tag in tags for attribute in attributes]
    fragments += [f"</{tag}>" for tag in tags] * 3
    fragments += [
        "text",
        " &lt;&#x41; ",
        "a < b",
        "<br>",
        "<img src=x/>",
        "<a/>",
        "<a href>",
    ] * 4
    fragments += [
        "<!-- <a> -->",
        "<script>'<nav><a>'</script>",
        "<style>a>b{}</style>",
    ] * 2
    rng = random.Random(8)
    pages = ["".join(rng.choices(fragments, k=40)) for _ in range(count)]
    return [
        {"page_id": i, "url": "https://x.example/y", "html": p}
        for i, p in enumerate(pages)
    ]


def test_page_fields_and_links_match_reference_parser(spark, data, tables):
    pages = [*make_malformed_pages(300), {"page_id": -1, "url": None, "html": None}]
    pages += [
        {**page, "page_id": page["page_id"] + 1000} for page in read_rows(data, "pages")
    ]
    expected_fields, expected_links = [], []
    for page in pages:
        root = trees.parse_html(page["html"])
        texts = [
            root.find("title"),
            root.find("article").find("h1"),
            root.find("div", "ad"),
        ]
        lang = root.find("html").attributes.get("lang")
        second_href = root.find("nav").find("a", index=1).attributes.get("href")
        texts = [element.text for element in [*texts, root.find("footer")]]
        expected_fields.append((page["page_id"], *texts, lang, second_href))
        nav_links = {link for nav in root.all("nav") for link in nav.all("a")}
        for pos, link in enumerate(link for link in root.all("a") if link in nav_links):
            href = link.attributes.get("href")
            origin = (
                "/".join(page["url"].split("/")[:3]) if href and href[0] == "/" else ""
            )
            expected_links.append(
                (page["page_id"], pos, link.text, href, href and origin + href)
            )
    source = tables(pages=pages)
    assert_same_rows(web.html_page_fields(spark, source), expected_fields)
    assert_same_rows(web.html_page_links(spark, source), expected_links)


def test_only_root_relative_links_require_an_origin(spark, tables):
    html = '<nav><a href="/a?x=1&copy=2&amp;y=3"></a><a href="b"></a><a></a></nav>'
    links_df = web.html_page_links(
        spark, tables(pages=[{"page_id": 1, "url": None, "html": html}])
    )
    expected = [("/a?x=1&copy=2&y=3", None), ("b", "b"), (None, None)]
    assert_same_rows(links_df["href", "absolute_url"], expected)


def test_unclosed_markup_is_closed_at_end_of_input(spark, tables):
    suffixes = ["", "<!-- <b>x", "<script>x", "</p", '<a title="a>b', "<div>" * 5000]
    pages = [
        {"page_id": i, "html": f"<p>kept{suffix}"} for i, suffix in enumerate(suffixes)
    ]
    text_df = web.html_page_fields(spark, tables(pages=pages), fields={"text": "p"})
    assert {row.text for row in text_df.collect()} == {"kept"}


def test_invalid_selector_fails_fast(spark, data):
    with pytest.raises(ValueError, match="no selector"):
        web.html_page_fields(spark, data, fields={"text": "div > p"})
