"""Compacted totals, the history of published reports, and streams on a timer. The log rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from feedlens.operators import logs
from feedlens.plans import streams
from feedlens.streaming import history, runner
from feedlens.streaming.totals import TotalsTable
from tests.conftest import sorted_rows

START = dt.datetime(2026, 5, 14, 9, tzinfo=dt.timezone.utc)
TYPED = "arrived_at timestamp, response_code int, ip_address string, endpoint string, content_size long"


@pytest.fixture
def totals(spark, tmp_path):
    schema = spark.createDataFrame([], "key string, requests long").schema
    return TotalsTable(str(tmp_path / "totals"), ["key"], schema, every=3)


def changes(spark, batch):
    rng = random.Random(batch)
    return spark.createDataFrame([(f"k{rng.randrange(12)}", 100 * batch + i) for i in range(4)], "key string, requests long").groupBy("key").agg(
        F.max("requests").alias("requests"))


def expected(spark, last):
    out = {}
    for batch in range(last + 1):
        out.update({r.key: r.requests for r in changes(spark, batch).collect()})
    return sorted(out.items())


def test_totals_survive_repeated_and_interrupted_batches(spark, totals, monkeypatch):
    write = TotalsTable._write
    for batch in range(12):
        if batch in (5, 8):  # the new base is cut short, then Spark repeats the micro-batch
            def fail(self, rows, kind, slot):
                write(self, rows.limit(1) if kind == "base" else rows, kind, slot)
                if kind == "base":
                    raise OSError("lost")

            monkeypatch.setattr(TotalsTable, "_write", fail)
            with pytest.raises(OSError):
                totals.update(changes(spark, batch), batch)
            monkeypatch.setattr(TotalsTable, "_write", write)
            assert sorted_rows(totals.as_of(spark, batch - 1)) == expected(spark, batch - 1)
        totals.update(changes(spark, batch), batch)
        if batch % 4 == 3:
            totals.update(changes(spark, batch), batch)
        assert sorted_rows(totals.as_of(spark, batch)) == expected(spark, batch)
        assert sorted_rows(totals.as_of(spark, batch - 1)) == expected(spark, batch - 1)
        assert totals.stored_rows(spark).count() <= 2 * 12 + 6 * 4


def test_compaction_leaves_one_row_a_key(spark, totals):
    totals.compact(spark)
    assert totals.as_of(spark).isEmpty()
    for last in (4, 5, 11):
        for batch in range({4: 0, 5: 5, 11: 6}[last], last + 1):
            totals.update(changes(spark, batch), batch)
        for _ in range(2):
            totals.compact(spark)
            assert sorted_rows(totals.stored_rows(spark)) == sorted_rows(totals.as_of(spark)) == expected(spark, last)


def log_rows(n=1500, seconds=200):
    rng = random.Random(4)
    return sorted((START + dt.timedelta(seconds=rng.randrange(seconds)), rng.choice([200, 200, 404, 7]), f"10.0.0.{int(rng.expovariate(0.05))}",
                   f"/page/{int(rng.expovariate(0.1))}", rng.randrange(5000)) for _ in range(n))


def reports_at(spark, rows):
    """The batch report over all rows before the end of each slot that has rows."""
    ends = sorted({int(r[0].timestamp()) // 10 * 10 + 10 for r in rows})
    out = []
    for end in ends:
        typed = spark.createDataFrame([r for r in rows if r[0].timestamp() < end], TYPED)
        out += [(end, *r) for r in logs.log_report(typed).collect()]
    return sorted(out)


def published(spark, sink):
    return sorted(tuple(r) for r in sink.result(spark).select(F.unix_seconds("published_at"), "report", "item", "value").collect())


def test_history_on_a_timer_with_interruptions(spark, tmp_path):
    """Lines land while the stream runs on a timer; it is stopped in mid-work and started again."""
    rows = log_rows()
    landing = str(tmp_path / "typed")
    timer = {"processingTime": "1 second"}
    query = None
    for i, at in enumerate(range(0, len(rows), 420)):  # slots are cut between two landings
        spark.createDataFrame(rows[at : at + 420], TYPED).coalesce(1).write.mode("append").parquet(landing)
        if query is None:
            query, sink = history.start_report_history(spark.readStream.schema(TYPED).parquet(landing), str(tmp_path / "run"), timer)
        if i == 1:
            time.sleep(0.5)
            query.stop()
            query = None
    if query is None:
        query, sink = history.start_report_history(spark.readStream.schema(TYPED).parquet(landing), str(tmp_path / "run"), timer)
    runner.finish(query, trigger=timer)
    assert not query.isActive
    assert published(spark, sink) == reports_at(spark, rows)


def test_history_reads_each_line_once_in_many_batches(spark, tmp_path):
    """Also after all folders of the stored totals have been taken once, and with full reports."""
    rows = [(START + dt.timedelta(seconds=i // 120), 100 + i % 130, f"10.0.{i % 12}.{(7 * i) % 13}", f"/page/{i * i % 41}", i) for i in range(3000)]
    seen = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    sink = history.ReportHistorySink(str(tmp_path / "run"))
    sink.totals = TotalsTable(str(tmp_path / "totals"), ["report", "item"], history.TOTALS_SCHEMA, every=2)
    for batch in range(5):
        typed = spark.createDataFrame(rows[600 * batch : 600 * (batch + 1)], TYPED)
        sink(typed.mapInArrow(watched, TYPED), batch)
    assert seen.value == len(rows)
    assert published(spark, sink) == reports_at(spark, rows)


def test_history_ends_with_the_batch_report(spark, odd_dir):
    found = streams.log_report_history(spark, odd_dir)
    last = found.where(F.col("published_at") == F.lit(found.agg(F.max("published_at")).head()[0])).select("report", "item", "value")
    from feedlens.plans.logs import batch_log_report

    assert sorted_rows(last) == sorted_rows(batch_log_report(spark, odd_dir))


def test_stored_totals_have_one_row_a_key(spark, small_dir):
    typed = logs.parse_access_log(spark.read.parquet(f"{small_dir}/access_lines.parquet"))
    counts = None
    for report, key in (("client", "ip_address"), ("code", "response_code"), ("endpoint", "endpoint")):
        rows = typed.groupBy(F.lit(report).alias("report"), F.col(key).cast("string").alias("item")).count()
        counts = rows if counts is None else counts.unionByName(rows)
    assert sorted_rows(streams.compact_report_tables(spark, small_dir)) == sorted_rows(counts)


def test_trends_publish_on_a_timer(spark, small_dir):
    timed = streams.trending_hashtags(spark, small_dir, parts=2, trigger={"processingTime": "1 second"})
    assert sorted_rows(timed) == sorted_rows(streams.trending_hashtags(spark, small_dir, parts=2))
