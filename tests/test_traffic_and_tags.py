"""Visits, folder reports, tag pairs, late posts, feed merging and cluster jobs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import clustering, logs, tags, traffic
from feedlens.plans import clustering as cluster_jobs
from feedlens.plans import streams
from feedlens.plans import traffic as traffic_jobs
from feedlens.sources import POSTS_SCHEMA
from feedlens.streaming import labels, runner
from tests.conftest import sorted_rows

START = dt.datetime(2026, 5, 14, 9, tzinfo=dt.timezone.utc)


def line(ip, seconds, endpoint, size=10, tail="", code=200):
    at = START + dt.timedelta(seconds=seconds)
    return f'{ip} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {endpoint} HTTP/1.1" {code} {size}{tail}'


def typed(spark, values):
    rows = [(i, START, v) for i, v in enumerate(values)]
    return logs.parse_access_log(spark.createDataFrame(rows, "line_id long, arrived_at timestamp, value string"))


@pytest.mark.parametrize("gap", [0, 7, 1800])
def test_visits_match_a_plain_pass(spark, gap):
    rng = random.Random(gap)
    events = [(f"10.0.0.{rng.randrange(4)}", rng.randrange(max(60, 40 * gap)), f"/{i}") for i in range(150)]
    want = []
    for ip in {e[0] for e in events}:
        last = None
        for t, i, endpoint in sorted((t, i, e) for i, (a, t, e) in enumerate(events) if a == ip):
            if last is None or t - last > gap:
                want.append([ip, t, t, 0, 0, endpoint, endpoint])
            last = t
            want[-1][2:5] = [t, want[-1][3] + 1, want[-1][4] + 10]
            want[-1][6] = endpoint
    found = traffic.client_visits(typed(spark, [line(*e) for e in events]), gap)
    base = int(START.timestamp())
    found = found.withColumns({c: F.unix_seconds(c) - base for c in ("visit_start", "visit_end")})
    assert sorted_rows(found) == sorted(map(tuple, want), key=repr)


def test_a_busy_client_is_summed_up_before_the_shuffle(spark):
    busy = typed(spark, [line("10.0.0.1", i % 3600, "/healthz") for i in range(3000)])
    (visit,) = traffic.client_visits(busy).collect()
    assert (visit.requests, visit.total_size) == (3000, 30_000)


def test_sources_keep_escapes(spark):
    tails = [r' "a\"b" "c \\" more', ' "" "x"', ' "open "x"', ' "a" "b', "", ' "a"  "b"']
    rows = spark.createDataFrame([(line("h", i, "/", 1, t),) for i, t in enumerate(tails)], "value string")
    found = {(r.kind, r.source): r.requests for r in traffic.traffic_sources(rows).collect()}
    assert found == {("referrer", r'a\"b'): 1, ("agent", r"c \\"): 1, ("referrer", ""): 1, ("agent", "x"): 1, ("referrer", "-"): 4, ("agent", "-"): 4}


def test_each_log_of_a_folder_has_its_reports(spark, tmp_path):
    hours = {"09": [line("a", i, f"/{i % 3}", i) for i in range(12)], "10": [line("a", i, "/9", 5) for i in range(3)] + ["junk"], "11": ["", "junk"]}
    for (hour, rows), ending in zip(hours.items(), ("\r\n", "\r", "\n")):
        folder = tmp_path / "logs" / f"log={hour}"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_bytes(ending.join(rows).encode() + ending.encode())
    got = traffic_jobs.log_folder_reports(spark, str(tmp_path / "logs"), str(tmp_path / "out"))
    for log, rows in (*hours.items(), ("all", sum(hours.values(), []))):
        assert sorted_rows(got.where(F.col("log") == log).drop("log")) == sorted_rows(logs.log_report(typed(spark, rows)))
    assert sorted_rows(spark.read.parquet(str(tmp_path / "out/rejected")))[-1] == ("11", "junk")


def test_pairs_of_a_post_with_very_many_tags(spark):
    many = [f"#t{i}" for i in range(150)]
    texts = [(1, " ".join(many + many[:9])), (1, " ".join(many)), (2, "#t1 x #t0 #t0"), (3, "#t1"), (4, None), (5, "# #é #Z")]
    want = dict.fromkeys(itertools.combinations(sorted(many), 2), 1) | {("#", "#Z"): 1, ("#", "#é"): 1, ("#Z", "#é"): 1}
    want["#t0", "#t1"] = 2
    found = tags.hashtag_pairs(spark.createDataFrame(texts, "id long, text string")).collect()
    assert len(found) == len(want) and {(r.tag_a, r.tag_b): r.posts for r in found} == want


def test_running_maximum_across_spans_and_days(spark):
    rng = random.Random(2)
    rows = [(i, START + dt.timedelta(seconds=rng.choice([rng.randrange(30), rng.randrange(300_000)])),
             START + dt.timedelta(seconds=rng.randrange(400_000))) for i in range(200)]
    found = tags.newest_before(spark.createDataFrame(rows, "id long, at timestamp, seen timestamp"), "at", "seen").collect()
    assert len(found) == len(rows)
    for r in found:
        earlier = [int(s.timestamp()) * 1_000_000 for _, t, s in rows if t.replace(tzinfo=None) < r.at]
        assert r.newest == max(earlier, default=None)


def test_a_longer_delay_never_adds_late_posts(spark, odd_dir):
    posts = spark.read.parquet(f"{odd_dir}/posts.parquet")
    late = [{r.id for r in tags.late_posts(posts, delay).collect()} for delay in (0, 30, 600)]
    assert late[0] >= late[1] >= late[2] and late[0] > late[2]


def test_cost_of_one_cluster_is_the_spread_around_the_mean(spark):
    posts = spark.createDataFrame([(i, START, START, t, None) for i, t in enumerate(["a a b", "a", None, "c c c", "b", "a"])], POSTS_SCHEMA)
    model = clustering.term_vectors(posts).collect()
    points = np.zeros((6, clustering.NUM_FEATURES))
    for r in model:
        points[r.id, r.bucket] = r["count"]
    costs = {r.k: r for r in clustering.compare_cluster_counts(posts, range(1, 8)).collect()}
    assert costs[1].clusters == 1 and costs[1].cost == pytest.approx(((points - points.mean(axis=0)) ** 2).sum())
    assert all(0 <= costs[k].cost <= costs[1].cost + 1e-9 and costs[k].clusters <= k for k in costs)
    assert costs[2].cost > 0
    assert clustering.compare_cluster_counts(posts.limit(0)).isEmpty()


def test_feed_labels_after_an_interruption(spark, odd_dir, tmp_path):
    posts = spark.read.schema(POSTS_SCHEMA).parquet(f"{odd_dir}/posts.parquet")
    model = clustering.train(posts)
    clustering.save_model(model, str(tmp_path / "model"))
    texts = [r.text for r in posts.select("text").distinct().orderBy("text").limit(40).collect()]
    records = spark.createDataFrame(list(enumerate(texts)), "record_id long, text string")
    timer = {"processingTime": "1 second"}
    for part in range(4):
        records.where(F.col("record_id") % 4 == part).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        query = labels.start_labelling(stream, str(tmp_path / "model"), str(tmp_path / "labels"), str(tmp_path / "checkpoint"), timer)
        if part < 3:
            query.stop()  # at once, in mid-work
    runner.finish(query, trigger=timer)
    found = spark.read.parquet(str(tmp_path / "labels"))
    wanted = clustering.assign(model, records.withColumnRenamed("record_id", "id"))
    assert sorted_rows(found) == sorted_rows(wanted)


def test_an_archive_without_posts_gives_no_examples(spark, tmp_path):
    for table in ("posts",):
        spark.createDataFrame([(1, START, START, "nothing tracked", None)], POSTS_SCHEMA).write.parquet(str(tmp_path / f"data/{table}.parquet"))
    found = cluster_jobs.profile_and_cluster_posts(spark, str(tmp_path / "data"), str(tmp_path / "out"))
    assert found.columns == ["cluster", "id", "text"] and found.isEmpty()


@pytest.mark.parametrize("span", [1, 60, 1000])
def test_peak_rates_match_a_plain_pass(spark, span):
    rng = random.Random(span)
    events = [(f"10.0.0.{rng.randrange(3)}", rng.randrange(-700, 1500)) for _ in range(300)] + [("10.0.0.9", 599), ("10.0.0.9", 601)]
    want = []
    for ip in {e[0] for e in events}:
        times = sorted(t for a, t in events if a == ip)
        rate, start = max((sum(t <= u < t + span for u in times), -t) for t in times)
        want.append((ip, len(times), rate, -start))
    found = traffic.client_peak_rates(typed(spark, [line(ip, t, "/") for ip, t in events] + ["no log line"]), span)
    found = found.withColumn("peak_start", F.unix_seconds("peak_start") - int(START.timestamp()))
    assert sorted_rows(found) == sorted(want, key=repr)


def test_outages_match_a_plain_pass(spark):
    """Endpoints that fail across blocks of time, always, never, and within one second."""
    rng = random.Random(4)
    events = [(f"/{i % 3}", rng.randrange(4000), 503 if rng.random() < 0.8 else 200) for i in range(300)]
    events += [("/down", t, 500) for t in (0, 700, 5000)] + [("/up", 5, 404), ("/same", 9, 599), ("/same", 9, 200), ("/same", 9, 500)]
    want = []
    for endpoint in {e[0] for e in events}:
        run = None
        for t, i, code in sorted((t, i, c) for i, (e, t, c) in enumerate(events) if e == endpoint):
            if code >= 500:
                if run is None:
                    run = [i, endpoint, t, t, None, 0]
                    want.append(run)
                run[3], run[5] = t, run[5] + 1
            elif run is not None:
                run[4], run = t, None
    found = traffic.endpoint_outages(typed(spark, [line("10.0.0.1", t, e, code=c) for e, t, c in events]))
    found = found.withColumns({c: F.unix_seconds(c) - int(START.timestamp()) for c in ("started", "last_failure", "recovered")})
    assert sorted_rows(found) == sorted(map(tuple, want), key=repr)


def test_outages_need_no_frame_to_the_last_row(spark):
    """Such a frame is added up anew for every row, so a busy endpoint would take time by the square of its requests."""
    found = traffic.endpoint_outages(typed(spark, [line("10.0.0.1", 0, "/down", code=500)]))
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
