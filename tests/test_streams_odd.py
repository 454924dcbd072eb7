"""Streams on the odd tables (nulls, repeated rows, repeated keys) equal their batch jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from feedlens.operators import logs, posts as post_ops
from feedlens.plans import logs as log_jobs
from feedlens.plans import streams
from feedlens.sources import read_table
from feedlens.sources.tables import POSTS_SCHEMA
from feedlens.streaming import runner, trends
from tests.conftest import sorted_rows


def batch_trending(occurrences, time_col):
    counts = trends.windowed_counts(occurrences, time_col, delay=None)
    return post_ops.top_per_group(counts, "window_start", "tag", "occurrences", 10)


def test_running_reports_equal_the_batch_report(spark, odd_dir, tmp_path):
    got = streams.running_log_report(spark, odd_dir, output_dir=str(tmp_path / "r"))
    want = log_jobs.batch_log_report(spark, odd_dir, output_dir=str(tmp_path / "b"))
    assert sorted_rows(got) == sorted_rows(want)


def test_trending_equals_batch_windows(spark, odd_dir, tmp_path):
    got = streams.trending_hashtags(spark, odd_dir, output_dir=str(tmp_path / "t"))
    posts = read_table(spark, odd_dir, "posts")
    want = batch_trending(trends.tag_occurrences(posts, "received_at"), "received_at")
    assert sorted_rows(got) == sorted_rows(want)


def test_event_time_windows_drop_posts_later_than_the_watermark(spark, tmp_path):
    # made-up posts: one on time, one created 10 minutes before it arrived
    t0 = dt.datetime(2026, 5, 14, 9, 0, 0)
    rows = [(i, t0 + dt.timedelta(seconds=60 * i), t0 + dt.timedelta(seconds=60 * i), "bmw #on", None)
            for i in range(20)]
    rows.append((99, t0, t0 + dt.timedelta(minutes=19, seconds=30), "bmw #late", None))
    d = tmp_path / "data"
    spark.createDataFrame(rows, POSTS_SCHEMA).coalesce(1).write.parquet(str(d / "posts.parquet"))
    got = streams.event_time_trending(spark, str(d), output_dir=str(tmp_path / "e"), parts=4)
    tags = {r["tag"] for r in got.collect()}
    assert "#on" in tags and "#late" not in tags
    arrival = streams.trending_hashtags(spark, str(d), output_dir=str(tmp_path / "a"), parts=4)
    assert "#late" in {r["tag"] for r in arrival.collect()}


def test_running_size_stats_on_odd_rows(spark, odd_dir, tmp_path):
    got = streams.running_size_stats(spark, odd_dir, output_dir=str(tmp_path / "s"))
    want = logs.content_size_stats(logs.parse_access_log(read_table(spark, odd_dir, "access_lines")))
    assert sorted_rows(got) == sorted_rows(want)


def test_micro_batches_do_not_grow_with_the_number_of_files(spark, tmp_path):
    # made-up requests, spread over 60 files
    value = F.format_string('10.0.0.%d - - [14/May/2026:09:00:00 +0000] "GET /a HTTP/1.1" 200 5', F.col("id") % 7)
    lines = spark.range(1200).select(F.col("id").alias("line_id"), F.timestamp_seconds(F.col("id")).alias("arrived_at"), value.alias("value"))
    lines.repartition(60).write.parquet(str(tmp_path / "data/access_lines.parquet"))
    root = tmp_path / "out"
    got = streams.running_client_counts(spark, str(tmp_path / "data"), output_dir=str(root))
    assert sorted_rows(got) == [(f"10.0.0.{i}", 172 if i < 3 else 171) for i in range(7)]
    for checkpoint in ("checkpoints/ingest", "running_client_counts/checkpoint"):
        batches = [f for f in (root / checkpoint / "commits").iterdir() if f.name.isdigit()]
        assert 2 < len(batches) <= 2 * streams.CATCH_UP_BATCHES, checkpoint


def test_kept_totals_do_not_take_all_shuffle_partitions(spark, tmp_path):
    # made-up requests; each task that keeps totals reports on every partition of them
    value = F.format_string('10.0.0.%d - - [14/May/2026:09:00:00 +0000] "GET /a HTTP/1.1" 200 5', F.col("id") % 7)
    lines = spark.range(70).select(F.col("id").alias("line_id"), F.timestamp_seconds(F.col("id")).alias("arrived_at"), value.alias("value"))
    lines.write.parquet(str(tmp_path / "data/access_lines.parquet"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    most = max(runner.STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", str(most + 60))
    try:
        got = streams.running_client_counts(spark, str(tmp_path / "data"), output_dir=str(tmp_path / "out"), parts=1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 60)
        assert sorted_rows(got) == [(f"10.0.0.{i}", 10) for i in range(7)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [f for f in (tmp_path / "out/running_client_counts/checkpoint/state/0").iterdir() if f.name.isdigit()]
    assert len(partitions) == most
