"""Tests for timelines, profiles and the follow graph. All accounts and posts are synthetic."""

import random
from collections import defaultdict

import pytest

from gleanery.operators import hops
from gleanery.plans import social
from gleanery.plans.social import sql
from tests.building import at, read_rows, make_user
from tests.comparing import assert_matches_sql, assert_same_rows, job_names

SQL_CASES = [
    (social.home_timeline, sql.HOME_TIMELINES),
    (social.first_followee, sql.LATEST_FOLLOWEES),
    (social.handle_lookup, sql.MENTIONED_PROFILES),
    (social.user_entity_urls, sql.PROFILE_LINKS),
]


def make_follow(follower_id, followee_id, hours=None):
    return {
        "follower_id": follower_id,
        "followee_id": followee_id,
        "followed_at": hours and at(hours),
    }


def make_post(post_id, author_id, hours, text):
    return {
        "post_id": post_id,
        "user_id": author_id,
        "created_at": at(hours),
        "text": text,
    }


TEXTS = [None, "@Ann @ANN,@ann_ a@bob.example", "@@k é@bob @ann@bob ＠ann @", ""]
EDGE_CASE_TABLES = {
    "social_users": [
        make_user(
            1, "aNN", '{"url": {"urls": [null, {"url": 5, "expanded_url": "x"}]}}'
        ),
        make_user(2, "Ann", '{"url": {"urls": [{"url": "cut"}]}, "description":'),
        make_user(
            3,
            "\u212a",
            '{"url": [], "description": {"urls": [{"url": "a"}, {"url": "a"}]}}',
        ),
        make_user(400, "bob"),
    ],
    "social_follows": [
        *(make_follow(1, followee) for followee in range(1, 60)),
        *(
            make_follow(2, 1, 5),
            make_follow(2, 1, 5),
            make_follow(2, 99),
            make_follow(3, 3, 1),
            make_follow(77, 1, 1),
        ),
    ],
    "social_posts": [
        make_post(i, i % 90 if i % 3 else 1, i % 7, TEXTS[i % 4])
        for i in [*range(500), *range(0, 500, 2)]
    ],
}


@pytest.mark.parametrize("job, statement", SQL_CASES, ids=job_names(SQL_CASES))
def test_results_match_reference_sql(spark, data, job, statement):
    assert_matches_sql(job(spark, data), statement, data)


@pytest.mark.parametrize("job, statement", SQL_CASES, ids=job_names(SQL_CASES))
def test_edge_cases_and_hot_keys_match_reference_sql(
    spark, tables, as_if_large, job, statement
):
    source = tables(**EDGE_CASE_TABLES)
    assert_matches_sql(job(spark, source), statement, source)


def read_followers(source):
    followers = defaultdict(set)
    for row in read_rows(source, "social_follows"):
        if row["follower_id"] != row["followee_id"]:
            followers[row["followee_id"]].add(row["follower_id"])
    return followers


def reference_bfs(source):
    followers = read_followers(source)
    frontier = [min(followers, key=lambda account: (-len(followers[account]), account))]
    visited = {frontier[0]: (0, None)}
    while frontier:
        current_level, frontier = sorted(frontier), []
        for account in current_level:
            for follower in followers[account] - visited.keys():
                visited[follower] = (visited[account][0] + 1, account)
                frontier.append(follower)
    user_ids = [row["user_id"] for row in read_rows(source, "social_users")]
    return [(account, *visited.get(account, (None, None))) for account in user_ids]


def test_hops_match_reference_bfs(spark, data):
    assert_same_rows(social.follow_hops(spark, data), reference_bfs(data))


@pytest.mark.parametrize("length, budget", [(400, hops.MIN_EDGE_BUDGET), (12, 0)])
def test_long_chains_with_and_without_shortcut_edges(
    spark, tables, monkeypatch, length, budget
):
    monkeypatch.setattr(hops, "MIN_EDGE_BUDGET", budget)
    rng = random.Random(9)
    edges = [(-follower, 0) for follower in range(1, 6)] + [
        (1000, 1001),
        (1001, 1000),
        (5, 5),
    ]
    for account in range(1, length):
        edges += [(account, account - 1), (account - 1, account)]
        edges += [(account, max(account - rng.randrange(1, 4), 0))]
    source = tables(
        social_users=[make_user(account) for account in range(0, 1002, 2)],
        social_follows=[make_follow(*edge) for edge in edges],
    )
    assert_same_rows(social.follow_hops(spark, source), reference_bfs(source))


def test_audience_estimates_are_within_tolerance(spark, data):
    followers = read_followers(data)
    rows = social.follow_audience_approx(spark, data).collect()
    assert len(rows) == len(read_rows(data, "social_users"))
    for account, n_followers, audience in rows:
        direct = followers[account]
        exact = len(
            {account}.union(direct, *(followers[follower] for follower in direct))
        )
        assert n_followers == len(direct)
        assert audience == (pytest.approx(exact, rel=0.05, abs=2) if direct else 1)
