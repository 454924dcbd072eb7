"""Streams equal batch: running reports across a restart, windows, archive replays, bounds.

Every input here is small and made up for the test, with invalid lines, repeated rows and
null fields mixed in.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from feedlens.operators import logs, posts as post_ops
from feedlens.plans import streams
from feedlens.sources.tables import ACCESS_LINES_SCHEMA, POSTS_SCHEMA
from feedlens.streaming.archive import ArchiveSink, read_archive
from tests.conftest import sorted_rows

T0 = dt.datetime(2026, 5, 14, 9, 0, 0)


def log_lines():
    rows = []
    for i in range(400):
        host = "198.51.100.23" if i % 3 == 0 else f"10.0.0.{i % 17}"
        target = "/healthz" if i % 3 == 0 else f"/p{i % 23}?q={i % 5}"
        line = f'{host} - - [14/May/2026:9:{i % 60:02d}:00 +0000] "GET {target} HTTP/1.1" {200 + (i % 4) * 100} {i * 7}'
        if i % 29 == 0:
            line = line.rsplit(" ", 1)[0] + " -"
        if i % 31 == 0:
            line = ""
        rows.append((i, T0 + dt.timedelta(seconds=20 * i), line))
    rows += rows[:10]  # re-shipped copies with the same line_id
    return rows


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("logs")
    spark.createDataFrame(log_lines(), ACCESS_LINES_SCHEMA).coalesce(1).write.parquet(str(d / "access_lines.parquet"))
    return str(d)


def test_running_reports_across_a_restart_equal_the_batch_report(spark, log_dir, tmp_path):
    got = streams.restart_running_reports(spark, log_dir, output_dir=str(tmp_path / "run"))
    lines = spark.read.schema(ACCESS_LINES_SCHEMA).parquet(f"{log_dir}/access_lines.parquet")
    assert sorted_rows(got) == sorted_rows(logs.log_report(logs.parse_access_log(lines)))


def test_ingest_is_exactly_once_across_a_restart(spark, log_dir, tmp_path):
    root = str(tmp_path / "ingest")
    typed = streams.ingest_access_log(spark, log_dir, output_dir=root)
    lines = spark.read.schema(ACCESS_LINES_SCHEMA).parquet(f"{log_dir}/access_lines.parquet")
    assert sorted_rows(typed) == sorted_rows(logs.parse_access_log(lines))
    from feedlens.streaming import ingest
    assert sorted_rows(ingest.quarantined_lines(spark, f"{root}/typed")) == sorted_rows(logs.rejected_lines(lines))


def test_running_client_table_is_the_all_time_count(spark, log_dir, tmp_path):
    got = streams.running_client_counts(spark, log_dir, output_dir=str(tmp_path / "clients"))
    lines = spark.read.schema(ACCESS_LINES_SCHEMA).parquet(f"{log_dir}/access_lines.parquet")
    assert sorted_rows(got) == sorted_rows(logs.client_request_counts(logs.parse_access_log(lines)))


def test_approx_running_top_endpoints_bounds(spark, log_dir, tmp_path):
    got = streams.approx_running_top_endpoints(spark, log_dir, output_dir=str(tmp_path / "approx"))
    lines = spark.read.schema(ACCESS_LINES_SCHEMA).parquet(f"{log_dir}/access_lines.parquet")
    exact = {r[0]: r[1] for r in logs.endpoint_request_counts(logs.parse_access_log(lines)).collect()}
    n = sum(exact.values())
    rows = got.collect()
    assert 0 < len(rows) <= 10
    for r in rows:
        assert exact[r["endpoint"]] <= r["requests"] <= exact[r["endpoint"]] + n / 1000
    assert rows[0]["endpoint"] == "/healthz"


# --- posts -------------------------------------------------------------------------------

TAGS = ["#BMW", "#audi", "#launch", "#", "##", "#x,", "#Ü"]


def post_rows():
    rows = []
    for i in range(300):
        tags = " ".join(TAGS[(i * j) % len(TAGS)] for j in range(1, 1 + i % 4))
        brand = ["bmw", "Audi,", "(volkswagen)", "audio", "bmwfan"][i % 5]
        text = None if i % 37 == 0 else f"{brand} {tags}  end"
        user = None if i % 41 == 0 else ("en" if i % 2 else None, "Name", f"h{i % 7}")
        received = T0 + dt.timedelta(seconds=7 * i)
        rows.append((i, received - dt.timedelta(seconds=i % 50), received, text, user))
    rows += rows[5:15]  # delivered twice
    return rows


@pytest.fixture(scope="module")
def post_dir(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("posts")
    spark.createDataFrame(post_rows(), POSTS_SCHEMA).coalesce(1).write.parquet(str(d / "posts.parquet"))
    return str(d)


def brute_force_windows(spark, post_dir):
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{post_dir}/posts.parquet")
    occ = post_ops.extract_hashtags(post_ops.keyword_filter(posts), keep=("received_at",)).collect()
    counts = Counter()
    for r in occ:
        secs = int(r["received_at"].replace(tzinfo=dt.timezone.utc).timestamp())
        last = secs - secs % 30
        for k in range(10):
            start = last - 30 * k
            counts[(start, r["tag"])] += 1
    return counts, len(occ)


def as_key(row):
    return int(row["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()), row["tag"]


def test_sliding_counts_place_each_occurrence_in_ten_windows(spark, post_dir, tmp_path):
    got = streams.sliding_hashtag_counts(spark, post_dir, output_dir=str(tmp_path / "sliding"))
    counts, occurrences = brute_force_windows(spark, post_dir)
    rows = got.collect()
    assert sum(r["occurrences"] for r in rows) == 10 * occurrences
    assert {as_key(r): r["occurrences"] for r in rows} == dict(counts)
    assert all(r["window_end"] - r["window_start"] == dt.timedelta(minutes=5) for r in rows)


def expected_top(counts, n=10):
    by_window = {}
    for (start, tag), c in counts.items():
        by_window.setdefault(start, []).append((-c, tag))
    out = {}
    for start, items in by_window.items():
        for c, tag in sorted(items)[:n]:
            out[(start, tag)] = -c
    return out


def test_trending_after_a_restart_is_the_batch_top_ten(spark, post_dir, tmp_path):
    got = streams.restart_trending_hashtags(spark, post_dir, output_dir=str(tmp_path / "trend"))
    counts, _ = brute_force_windows(spark, post_dir)
    assert {as_key(r): r["occurrences"] for r in got.collect()} == expected_top(counts)


def test_approx_trending_bounds(spark, post_dir, tmp_path):
    got = streams.approx_trending_hashtags(spark, post_dir, output_dir=str(tmp_path / "approx"))
    counts, _ = brute_force_windows(spark, post_dir)
    totals = Counter()
    for (start, _), c in counts.items():
        totals[start] += c
    rows = got.collect()
    per_window = Counter(as_key(r)[0] for r in rows)
    assert set(per_window) == set(totals) and max(per_window.values()) <= 10
    for r in rows:
        c = counts[as_key(r)]
        assert c <= r["occurrences"] <= c + totals[as_key(r)[0]] / 100


def test_archive_holds_each_kept_row_once_and_parses_back(spark, post_dir, tmp_path):
    got = streams.restart_post_archive(spark, post_dir, output_dir=str(tmp_path / "archive"))
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{post_dir}/posts.parquet")
    expected = sorted_rows(post_ops.encode_json(post_ops.keyword_filter(posts)))
    assert sorted_rows(got) == expected
    row = json.loads(got.where("id = 6").first()["json"])
    assert set(row) == {"id", "created_at", "received_at", "text", "user"}


def test_replayed_batch_replaces_its_folder_and_empty_batch_writes_none(spark, post_dir, tmp_path):
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{post_dir}/posts.parquet")
    sink = ArchiveSink(str(tmp_path / "a"))
    sink(posts.limit(20), 0)
    sink(posts.limit(20), 0)
    sink(posts.limit(0), 1)
    assert read_archive(spark, sink.archive).count() == 20
    assert sorted(os.listdir(sink.archive)) == ["batch_id=0"]


def test_collection_stops_after_the_batch_that_crosses_the_limit(spark, post_dir, tmp_path):
    root = str(tmp_path / "collect")
    got = streams.collect_post_archive(spark, post_dir, output_dir=root, limit=50)
    counts = [r["posts"] for r in spark.read.parquet(f"{root}/archive/counts").orderBy("batch_id").collect()]
    assert sum(counts[:-1]) <= 50 < sum(counts)
    assert got.count() == sum(counts)
    kept = post_ops.keyword_filter(spark.read.schema(POSTS_SCHEMA).parquet(f"{post_dir}/posts.parquet")).count()
    assert got.count() < kept
