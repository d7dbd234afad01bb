"""Tests for API calls from Spark tasks: commits, rate limits and API keys. Services and keys are fake."""

import json
import subprocess
import sys
import time
from collections import Counter
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import parse_qs, urlsplit

import pyarrow.parquet as pq
import pytest

from gleanery.operators import calls
from gleanery.operators.calls import AnswerLog, Caller, HostRateLimiter, ask_missing
from gleanery.plans import products, web
from gleanery.sources import http
from gleanery.sources.credentials import ApiKeyService
from gleanery.sources.workspace import new_scratch_path, scratch_scope
from tests.building import make_response
from tests.comparing import assert_same_rows

SHOP_KEY = "made/up+key"
FOOD_KEY = "made-up-food-key"

# A job whose Python worker crashes once, in a session with task retries enabled.
CRASHING_JOB = """
import os, sys
from pyspark import TaskContext
from gleanery.operators.calls import AnswerLog, Caller, ask_missing
from gleanery.session import build_session

def call(request, folder=sys.argv[1]):
    with open(f"{folder}/asked", "a") as file:
        print(request["id"], file=file)
    if request["id"] == 64 and not TaskContext.get().attemptNumber():
        os._exit(1)
    return {}

spark = build_session("crash", {"spark.master": "local[1,2]", "spark.sql.shuffle.partitions": "1"})
log = AnswerLog(f"{sys.argv[1]}/log", "id bigint, error string")
ask_missing(spark.range(100), Caller(lambda: call, 1), log, chunk_size=10)
"""


def test_job_count_is_independent_of_request_count(spark, tmp_path):
    def count_jobs(num_requests):
        job_group = f"{tmp_path}/{num_requests}"
        log = AnswerLog(job_group, "id bigint, twice bigint")
        caller = Caller(
            lambda: lambda request: {"twice": 2 * request["id"]}, concurrency=4
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        assert ask_missing(spark.range(num_requests), caller, log) == num_requests
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        totals = log.read(spark).selectExpr("count(*)", "sum(twice)").first()
        assert totals == (num_requests, num_requests * (num_requests - 1))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(100_000) == count_jobs(10) < 5


def test_retried_task_skips_committed_chunks(tmp_path):
    command = [sys.executable, "-c", CRASHING_JOB, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    request_counts = Counter(map(int, (tmp_path / "asked").read_text().split()))
    assert request_counts == Counter([*range(100), *range(60, 65)])
    assert sorted(pq.read_table(tmp_path / "log")["id"].to_pylist()) == list(range(100))


def test_large_responses_are_flushed_before_chunk_completes(spark, output):
    caller = Caller(lambda: lambda request: {"body": "x" * 6_000_000}, concurrency=1)
    ask_missing(spark.range(7), caller, AnswerLog(output, "id bigint, body string"))
    (chunk_metadata,) = map(pq.read_metadata, Path(output).iterdir())
    assert (chunk_metadata.num_rows, chunk_metadata.num_row_groups) == (7, 3)


def test_per_host_rate_limit_applies_across_tasks(spark, output):
    urls_df = spark.range(90).selectExpr(
        "printf('https://h%d.example/%d', sign(id % 3)::int, id) url"
    )
    caller = Caller(
        lambda: lambda request: {"at": time.time()}, concurrency=3, per_second=30
    )
    log = AnswerLog(output, "url string, at double")
    ask_missing(urls_df, caller, log)
    for host, count in (("h0", 30), ("h1", 60)):
        timestamps = [row.at for row in log.read(spark).collect() if host in row.url]
        assert (
            len(timestamps) == count
            and max(timestamps) - min(timestamps) > 0.95 * (count - 3) / 30
        )


def test_throttling_one_host_does_not_block_others(monkeypatch):
    delays = []
    monkeypatch.setattr(
        calls, "time", Mock(monotonic=lambda: sum(delays), sleep=delays.append)
    )
    limiter = HostRateLimiter(per_second=2, task=1, tasks=4)
    for host in ("a", "b", "A:80", "c", "b", "a"):
        limiter.wait(f"https://{host}/")
    assert delays == [0.5, 0, 2, 0, 0, 2]


@pytest.mark.parametrize(
    "status, header, seconds",
    [
        (429, " 7", 7),
        (503, "Thu, 01 Jan 1970 00:02:00 GMT", 20),
        (503, "Thu, 01 Jan 1970 00:01:00 GMT", 0),
        (429, "86400", http.MAX_RETRY_DELAY_SECONDS),
        *[(429, invalid_header, 0) for invalid_header in ("", "soon", "-3", "²")],
        (200, "7", 0),
    ],
)
def test_parses_retry_after_header(monkeypatch, status, header, seconds):
    monkeypatch.setattr(http, "time", Mock(time=lambda: 100))
    assert http.parse_retry_after(status, {"Retry-After": header}) == seconds


def test_retry_after_delays_only_the_responding_host(spark, output):
    def call(request):
        return {"at": time.monotonic(), "retry_after": 2 * (request["id"] == 0)}

    requests_df = spark.range(3).selectExpr(
        "id", "if(id = 1, 'https://b/', 'https://a/') AS url"
    )
    log = AnswerLog(output, "id bigint, at double, error string")
    ask_missing(requests_df, Caller(lambda: call, concurrency=1), log)
    throttled_at, other_host_at, resumed_at = (
        row.at for row in sorted(log.read(spark).collect())
    )
    assert other_host_at - throttled_at < 2 <= resumed_at - throttled_at


@pytest.fixture
def keyed(tmp_path, monkeypatch):
    """Return two API key services, a fake echo client and a function listing the requested URLs."""
    request_log = tmp_path / "asked"
    key_file = tmp_path / "keys.json"
    key_file.write_text(json.dumps({"shop": SHOP_KEY}))
    monkeypatch.setenv("MADE_UP_FOOD_KEY", FOOD_KEY)
    params = {"q": "{keyword}", "count": 3}
    shop_service = ApiKeyService(
        "https://shop.example/s", "app", "shop", str(key_file), params
    )
    food_service = ApiKeyService(
        "https://food.example?v=2", "key", "MADE_UP_FOOD_KEY", params=params
    )
    services = {"product": shop_service, "restaurant": food_service}

    def client(request):
        url = request["url"]
        with request_log.open("a") as file:
            print(url, file=file)
        if "q=down" in url:
            raise ConnectionError(f"cannot reach {url}")
        echo_item = {
            "itemCode": "c",
            "itemName": next(iter(parse_qs(urlsplit(url).query).values()))[0],
        }
        body = json.dumps({"Items": [{"Item": echo_item}]}).replace("/", "\\/")
        return (
            {"status": 500, "body": url}
            if "q=bad" in url
            else {"status": 200, "body": body}
        )

    return services, client, lambda: sorted(request_log.read_text().split())


def read_saved_text(*directories):
    files = [
        file for directory in directories for file in Path(directory).rglob("*.parquet")
    ]
    return str([pq.read_table(file).to_pylist() for file in files if file.is_file()])


def test_api_keys_are_scoped_to_their_service_and_never_persisted(
    spark, tables, output, keyed
):
    services, client, get_requested_urls = keyed
    terms = [
        ("product", "a b"),
        ("product", "a b"),
        ("product", "down"),
        ("restaurant", "bad"),
    ]
    terms += [("product", None), ("postal", "0010002")]
    source = tables(
        api_responses=[make_response(1, name, None, search_term=q) for name, q in terms]
    )
    options = {"services": services, "transport": client, "per_second": None}
    with scratch_scope(spark):
        results = web.search_services(spark, source, output, **options).collect()
        assert "made" not in read_saved_text(
            output, Path(new_scratch_path(spark, "probe")).parent
        )

    shop_url = "https://shop.example/s?"
    food_url = "https://food.example?"
    assert get_requested_urls() == [
        f"{food_url}key={FOOD_KEY}&v=2&q=bad&count=3",
        f"{shop_url}app=made%2Fup%2Bkey&q=a+b&count=3",
        f"{shop_url}app=made%2Fup%2Bkey&q=down&count=3",
    ]
    connection_error = f"ConnectionError: cannot reach {shop_url}app=***&q=down&count=3"
    expected = [
        (f"{shop_url}q=a+b&count=3", 200, None, 1),
        (f"{shop_url}q=down&count=3", None, connection_error, None),
        (
            f"{food_url}v=2&q=bad&count=3",
            500,
            f"{food_url}key=***&v=2&q=bad&count=3",
            None,
        ),
    ]
    assert_same_rows([row[2:] for row in results], expected)
    assert products.product_preview(spark, output).first().item_name == "***"

    Path(services["product"].key_file).write_text('{"shop": "made-up-successor"}')
    assert_same_rows(web.search_services(spark, source, output, **options), results)
    assert len(get_requested_urls()) == 3


def test_missing_api_key_fails_before_any_request(
    spark, data, output, keyed, monkeypatch
):
    monkeypatch.delenv("MADE_UP_FOOD_KEY")
    with pytest.raises(
        LookupError, match="the environment has no key MADE_UP_FOOD_KEY"
    ):
        web.search_services(spark, data, output, services=keyed[0], transport=keyed[1])
    assert not Path(output).exists()


def test_harvest_replaces_logged_api_key_and_strips_it_for_other_endpoints(
    spark, tables, output, keyed
):
    services, client, get_requested_urls = keyed
    params = [{"name": "app", "value": "made-up-old-key"}, {"name": "q", "value": "x"}]
    endpoints = ["https://other.example", "https://shop.example/s"]
    responses = [
        make_response(1, "product", None, endpoint=url, params=params)
        for url in endpoints
    ]
    source = tables(api_responses=responses)
    transport = Caller(lambda: client, concurrency=1)
    web.api_harvest_job(
        spark, source, output, attempts=1, transport=transport, services=services
    )
    assert get_requested_urls() == [
        f"{endpoints[0]}?q=x",
        f"{endpoints[1]}?app=made%2Fup%2Bkey&q=x",
    ]
    assert "made" not in read_saved_text(output)
