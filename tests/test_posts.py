"""Post operators: keyword rule, hashtags, languages, JSON lines, previews and the user join."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from feedlens.operators import joins, posts as ops
from feedlens.plans import posts as post_jobs
from feedlens.sources.tables import POSTS_SCHEMA, USER_LIST_SCHEMA
from tests.conftest import sorted_rows

T0 = dt.datetime(2026, 5, 14, 9, 0, 0)


def make_posts(spark, items):
    """items: (id, text, lang, name, handle); handles and texts are made up for the test."""
    rows = []
    for i, text, lang, name, handle in items:
        user = None if (lang, name, handle) == (None, None, None) else (lang, name, handle)
        rows.append((i, T0, T0 + dt.timedelta(seconds=i), text, user))
    return spark.createDataFrame(rows, POSTS_SCHEMA)


KEYWORD_CASES = [
    ("#BMW rocks", True), ("Audi, please", True), ("(audi)", True), ("bmw's new car", True),
    ("VolksWagen", True), ("audio gear", False), ("bmwfan here", False), ("audi_club", False),
    ("#bmw2", False), ("nothing", False), (None, False), ("", False), ("x\nbmw\ty", True),
]


def test_keyword_rule(spark):
    df = make_posts(spark, [(i, t, "en", "n", "h") for i, (t, _) in enumerate(KEYWORD_CASES)])
    kept = {r["id"] for r in ops.keyword_filter(df).collect()}
    assert kept == {i for i, (_, ok) in enumerate(KEYWORD_CASES) if ok}


def test_no_keywords_keep_everything(spark):
    df = make_posts(spark, [(1, None, "en", "n", "h"), (2, "x", "en", "n", "h")])
    assert ops.keyword_filter(df, []).count() == 2


def test_keywords_with_regex_characters_are_literal(spark):
    df = make_posts(spark, [(1, "c++ rules", "en", "n", "h"), (2, "cxx rules", "en", "n", "h")])
    assert [r["id"] for r in ops.keyword_filter(df, ["c++"]).collect()] == [1]


def test_hashtags_split_on_single_spaces(spark):
    df = make_posts(spark, [(1, "#a  #B, # ## x#y #a\t", "en", "n", "h"), (2, None, "en", "n", "h")])
    got = [(r["position"], r["tag"]) for r in ops.extract_hashtags(df).orderBy("position").collect()]
    assert got == [(0, "#a"), (2, "#B,"), (3, "#"), (4, "##"), (6, "#a\t")]


def test_language_counts_count_posts_and_keep_null_groups(spark):
    df = make_posts(spark, [(1, "x", "en", "a", "h"), (2, "y", "en", "a", "h"), (3, "z", None, "b", "g"),
                            (4, "w", None, None, None)])
    assert sorted_rows(ops.posts_per_language(df)) == sorted([("en", 2), (None, 2)], key=repr)


def test_top_languages_put_null_last_on_ties(spark):
    df = make_posts(spark, [(1, "x", None, "a", "h"), (2, "y", "de", "a", "h")])
    assert [tuple(r) for r in ops.top_languages(df).collect()] == [("de", 1), (None, 1)]


def test_json_lines_keep_nulls_and_round_trip(spark):
    df = make_posts(spark, [(7, None, None, "Zoë 🚗", "h"), (8, "t", None, None, None)])
    lines = {r["id"]: json.loads(r["json"]) for r in ops.encode_json(df).collect()}
    assert lines[7] == {"id": 7, "created_at": "2026-05-14T09:00:00.000000Z",
                        "received_at": "2026-05-14T09:00:07.000000Z", "text": None,
                        "user": {"lang": None, "name": "Zoë 🚗", "screenName": "h"}}
    assert lines[8]["user"] is None


def test_preview_takes_smallest_ids(spark):
    df = make_posts(spark, [(i, f"t{i}", "en", "n", "h") for i in range(150, 0, -1)])
    got = [r["id"] for r in ops.post_preview(df).collect()]
    assert sorted(got) == list(range(1, 101))


def test_hashtag_totals_count_occurrences_and_posts(spark):
    df = make_posts(spark, [(1, "bmw #x #x", "en", "n", "h"), (2, "audi #x", "en", "n", "h"),
                            (2, "audi #x", "en", "n", "h"), (3, "#x only", "en", "n", "h")])
    kept = ops.keyword_filter(df)
    assert sorted_rows(ops.hashtag_totals(kept)) == [("#x", 4, 2)]


def test_keyword_mention_counts_include_zeros(spark):
    df = make_posts(spark, [(1, "BMW and Audi", "en", "n", "h"), (2, "bmw", "en", "n", "h")])
    assert sorted_rows(ops.keyword_mention_counts(df)) == [("audi", 1), ("bmw", 2), ("volkswagen", 0)]


def test_hashtags_per_language_top_n(spark):
    items = [(i, f"bmw #t{i % 3}", "en" if i < 9 else "de", "n", "h") for i in range(12)]
    got = sorted_rows(ops.hashtags_per_language(ops.keyword_filter(make_posts(spark, items)), n=2))
    assert got == sorted([("de", "#t0", 1), ("de", "#t1", 1), ("en", "#t0", 3), ("en", "#t1", 3)], key=repr)


@pytest.fixture(scope="module")
def users_and_posts(spark):
    users = spark.createDataFrame(
        [("alice", "Alice A"), ("bob", None), (None, "Nobody"), ("Carol", "C"), ("dave", "D")],
        USER_LIST_SCHEMA,
    )
    posts = make_posts(spark, [(1, "a1", "en", "A", "alice"), (2, "a2", "en", "A", "alice"),
                               (3, "c", "en", "C", "carol"), (4, "z", "en", "Z", "zed"),
                               (5, "n", "en", "N", None)])
    return users, posts


def test_users_with_posts_is_a_left_outer_join(users_and_posts):
    users, posts = users_and_posts
    got = joins.users_with_posts(users, posts)
    assert got.columns == ["screenName", "realName", "id", "created_at", "received_at", "text", "user"]
    pairs = sorted_rows(got.select("screenName", "id"))
    assert pairs == sorted([("alice", 1), ("alice", 2), ("bob", None), (None, None), ("Carol", None),
                            ("dave", None)], key=repr)
    expected = users.join(posts, users["screenName"] == posts["user.screenName"], "left")
    assert sorted_rows(got) == sorted_rows(expected)


def test_user_post_counts_give_zero_to_silent_users(users_and_posts):
    users, posts = users_and_posts
    got = sorted_rows(joins.user_post_counts(users, posts))
    assert got == [("Carol", 0, 0), ("alice", 2, 2), ("bob", 0, 0), ("dave", 0, 0)]


def test_keyword_plan_has_no_python(spark):
    df = make_posts(spark, [(1, "bmw", "en", "n", "h")])
    plan = ops.hashtag_totals(ops.keyword_filter(df))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_users_with_posts_reports_its_schema(spark, users_and_posts, tmp_path):
    for name, table in zip(("user_list", "posts"), users_and_posts):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = post_jobs.users_with_posts(spark, str(tmp_path), output_dir=str(tmp_path / "out"))
    assert got.count() == 6
    schema = {r["path"]: r["type"] for r in spark.read.parquet(str(tmp_path / "out/schema")).collect()}
    assert schema["id"] == "bigint" and schema["user"] == "struct" and schema["user.lang"] == "string"
