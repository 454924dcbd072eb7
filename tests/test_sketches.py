"""Bounded-memory estimates against exact counts on skewed made-up keys."""

from __future__ import annotations

import pytest

from feedlens.operators import sketches
from feedlens.streaming.reports import EndpointSketchSink
from feedlens.streaming.trends import WindowSketchSink


def skewed_keys(n: int = 20000):
    """One key holds a third of the rows, a few are warm, the rest form a long tail."""
    keys = ["hot"] * (n // 3)
    keys += [f"warm{i}" for i in range(20) for _ in range(n // 50 - 40 * i)]
    keys += [f"tail{i}" for i in range(n - len(keys))]
    return keys


@pytest.fixture(scope="module")
def keyed(spark):
    return spark.createDataFrame([(k,) for k in skewed_keys()], "k STRING").repartition(4)


def test_top_estimates_bound_the_true_counts(keyed):
    exact = {r["k"]: r["count"] for r in keyed.groupBy("k").count().collect()}
    n = sum(exact.values())
    over = 2.625 * n / 384
    top = sketches.approx_top(keyed, "k", "requests", n=10, tracked=384).collect()
    for r in top:
        assert exact[r["k"]] <= r["requests"] <= exact[r["k"]] + over
    names = [r["k"] for r in top]
    assert names[0] == "hot"
    tenth = sorted(exact.values(), reverse=True)[9]
    clear = {key for key, c in exact.items() if c > tenth + 2 * over}
    assert clear and clear <= set(names)


def test_heavy_hitters_find_every_key_over_the_share(keyed):
    got = {r["k"] for r in sketches.approx_heavy_hitters(keyed, "k", "requests", share=0.01, tracked=768).collect()}
    assert "hot" in got and not any(k.startswith("tail") for k in got)


def test_approx_distinct_is_close(keyed):
    exact = keyed.distinct().count()
    est = sketches.approx_distinct(keyed, "k", "n").first()["n"]
    assert abs(est - exact) <= 0.05 * exact


def test_running_endpoints_stay_bounded_over_many_batches(spark, keyed, tmp_path):
    sink = EndpointSketchSink(str(tmp_path), tracked=384)
    batch = keyed.withColumnRenamed("k", "endpoint")
    for i in range(3):
        sink(batch, i)
    sink(batch, 2)  # a replayed batch
    sink(batch.limit(0), 3)
    exact = {r["k"]: 3 * r["count"] for r in keyed.groupBy("k").count().collect()}
    found = {r["endpoint"]: r["requests"] for r in sink.result(spark).collect()}
    assert "hot" in found and "warm0" in found and len(found) <= 10
    assert all(exact[k] <= c <= exact[k] + 2.625 * sum(exact.values()) / 384 for k, c in found.items())
    size = sink.state.read(spark, 3).selectExpr("octet_length(state.sketch)").first()[0]
    assert size < 384 * 40


def test_window_sketches_stay_bounded(spark, keyed, tmp_path):
    sink = WindowSketchSink(str(tmp_path), tracked=384)
    rows = keyed.selectExpr("timestamp'2026-05-14 09:00:10' as t", "k as tag")
    for i in range(2):
        sink(rows, i)
    exact = {r["k"]: 2 * r["count"] for r in keyed.groupBy("k").count().collect()}
    found = sink.result(spark).collect()
    assert len({r["window_start"] for r in found}) == 10
    for r in found:
        assert exact[r["tag"]] <= r["occurrences"] <= exact[r["tag"]] + 2.625 * sum(exact.values()) / 384
