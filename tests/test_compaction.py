"""The post archive compacted by hour. All posts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from feedlens.operators import posts as post_ops
from feedlens.plans import streams
from feedlens.sources import POSTS_SCHEMA
from feedlens.streaming.archive import ArchiveSink
from feedlens.streaming.compaction import HourlyArchive
from tests.conftest import sorted_rows

START = dt.datetime(2026, 5, 14, 9, tzinfo=dt.timezone.utc)


def batches_of(spark, root):
    """Three archived batches; posts repeat within and across them, also with an earlier hour or none."""
    rng = random.Random(1)
    rows = [[(rng.randrange(30), START, START + dt.timedelta(minutes=rng.randrange(300)), f"audi {i}", None) for _ in range(20)] for i in range(3)]
    rows[1].append((100, START, None, "bmw", None))
    rows[2].append((None, START, START, "bmw", None))
    sink = ArchiveSink(root)
    for i, batch in enumerate(rows):
        sink(spark.createDataFrame(batch, POSTS_SCHEMA), i)
    return sink.archive, [r for batch in rows for r in batch]


def test_any_order_of_compactions_gives_the_first_arrivals(spark, tmp_path):
    archive, rows = batches_of(spark, str(tmp_path / "a"))
    once, steps = HourlyArchive(str(tmp_path / "once")), HourlyArchive(str(tmp_path / "steps"))
    assert steps.read(spark).count() == 0
    once.add_batches(spark, archive)
    for through in (0, 0, 1, None, None):
        steps.add_batches(spark, archive, through)
    found = once.read(spark)
    assert sorted_rows(steps.read(spark)) == sorted_rows(found)
    first = {}
    for post, _, arrived, _, _ in rows:
        first[post] = min(filter(None, (first.get(post), arrived)), default=None)
    assert {r.id: r.hour for r in found.collect()} == {p: t and f"{t:%Y-%m-%d-%H}" for p, t in first.items()}
    assert found.count() == len(first) and all(json.loads(r.json)["id"] == r.id for r in found.collect())


def test_an_interrupted_compaction_does_not_show(spark, tmp_path):
    archive, _ = batches_of(spark, str(tmp_path / "a"))
    hourly = HourlyArchive(str(tmp_path / "hourly"))
    hourly.add_batches(spark, archive, through=0)
    before = sorted_rows(hourly.read(spark))
    # Lines of a version that has no index yet, as after a crash.
    spark.createDataFrame([("{}", "2026-05-14-09")], "json string, hour string").write.partitionBy("hour").text(f"{hourly.root}/lines/version=1")
    assert sorted_rows(hourly.read(spark)) == before
    hourly.add_batches(spark, archive)
    whole = HourlyArchive(str(tmp_path / "whole"))
    whole.add_batches(spark, archive)
    assert sorted_rows(hourly.read(spark)) == sorted_rows(whole.read(spark))


def test_job_keeps_each_keyword_post_once(spark, data_root):
    folder = f"{data_root}/odd"
    kept = post_ops.keyword_filter(spark.read.parquet(f"{folder}/posts.parquet")).select("id").distinct()
    found = streams.compact_post_archive(spark, folder, parts=2)
    assert sorted_rows(found.select("id")) == sorted_rows(kept)
