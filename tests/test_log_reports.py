"""Log reports: hand-worked counts, caps, ties, and the combined one-pass report."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import logs
from tests.conftest import sorted_rows

TYPED = ("line_id BIGINT, ip_address STRING, client_identd STRING, user_id STRING, date_time STRING, "
         "method STRING, endpoint STRING, protocol STRING, response_code INT, content_size BIGINT")


def typed_rows(spark, rows):
    """rows: (ip, endpoint, code, size); the other fields are fixed made-up values."""
    full = [(i, ip, "-", "-", "14/May/2026:9:00:00 +0000", "GET", ep, "HTTP/1.1", code, size)
            for i, (ip, ep, code, size) in enumerate(rows)]
    return spark.createDataFrame(full, TYPED)


def test_size_stats_truncate_the_average(spark):
    df = typed_rows(spark, [("a", "/", 200, 1), ("a", "/", 200, 2), ("b", "/", 200, 2)])
    assert tuple(logs.content_size_stats(df).first()) == (3, 5, 1, 1, 2)


def test_size_stats_of_nothing(spark):
    df = typed_rows(spark, [])
    assert tuple(logs.content_size_stats(df).first()) == (0, None, None, None, None)


def test_frequent_clients_need_more_than_ten(spark):
    rows = [("ten", "/", 200, 1)] * 10 + [("eleven", "/", 200, 1)] * 11
    counts = logs.client_request_counts(typed_rows(spark, rows))
    assert sorted_rows(logs.frequent_clients(counts)) == [("eleven",)]


def test_frequent_clients_cap_keeps_smallest_addresses(spark):
    rows = [(f"10.0.0.{i:03d}", "/", 200, 1) for i in range(120) for _ in range(11)]
    counts = logs.client_request_counts(typed_rows(spark, rows))
    got = [r[0] for r in logs.frequent_clients(counts).collect()]
    assert sorted(got) == [f"10.0.0.{i:03d}" for i in range(100)]


def test_top_endpoints_break_ties_by_endpoint(spark):
    rows = [(f"c{i}", ep, 200, 1) for i, ep in enumerate(["/b", "/a", "/c", "/a", "/b", "/d"])]
    got = [tuple(r) for r in logs.top_endpoints(typed_rows(spark, rows), n=3).collect()]
    assert got == [("/a", 2), ("/b", 2), ("/c", 1)]


def test_code_cap_keeps_the_smallest_codes(spark):
    rows = [("x", "/", code, 1) for code in range(100, 250)]
    got = [r[0] for r in logs.cap_codes(logs.response_code_counts(typed_rows(spark, rows))).collect()]
    assert got == list(range(100, 200))


def test_error_endpoints_count_4xx_and_5xx_only(spark):
    rows = [("x", "/ok", 200, 1), ("x", "/gone", 404, 1), ("x", "/gone", 410, 1), ("x", "/boom", 503, 1),
            ("x", "/redirect", 302, 1)]
    assert sorted_rows(logs.error_endpoints(typed_rows(spark, rows))) == [("/boom", 1), ("/gone", 2)]


def test_frequent_client_endpoints(spark):
    rows = [("hot", "/a", 200, 1)] * 8 + [("hot", "/b", 200, 1)] * 3 + [("cold", "/a", 200, 1)] * 10
    got = sorted_rows(logs.frequent_client_endpoints(typed_rows(spark, rows)))
    assert got == [("hot", "/a", 8), ("hot", "/b", 3)]


def test_requests_per_minute_reads_zones(spark):
    df = typed_rows(spark, [("x", "/", 200, 5), ("y", "/", 200, 7)])
    df = df.withColumn("date_time", F.when(df.line_id == 0, "14/May/2026:1:00:30 -0800")
                       .otherwise("14/May/2026:9:00:59 +0000"))
    got = [tuple(r) for r in logs.requests_per_minute(df).collect()]
    assert got == [(dt.datetime(2026, 5, 14, 9, 0), 2, 12)]


@pytest.fixture(scope="module")
def report_input(spark):
    rows = ([("hot", "/a", 200, 10)] * 12 + [("warm", "/b", 404, 3)] * 11 + [("cold", "/c", 500, 7)] * 2)
    return typed_rows(spark, rows)


def test_combined_report_equals_the_separate_reports(report_input):
    got = sorted_rows(logs.log_report(report_input))
    size = logs.content_size_stats(report_input).first()
    expected = [("size", "count", size["requests"]), ("size", "sum", size["total_size"]),
                ("size", "average", size["avg_size"]), ("size", "min", size["min_size"]),
                ("size", "max", size["max_size"])]
    expected += [("code", str(r[0]), r[1]) for r in logs.cap_codes(logs.response_code_counts(report_input)).collect()]
    frequent = logs.frequent_clients(logs.client_request_counts(report_input), keep_counts=True)
    expected += [("frequent_client", r[0], r[1]) for r in frequent.collect()]
    expected += [("top_endpoint", r[0], r[1]) for r in logs.top_endpoints(report_input).collect()]
    assert got == sorted(expected, key=repr)


def test_combined_report_of_nothing_has_a_zero_count(spark):
    got = sorted_rows(logs.log_report(typed_rows(spark, [])))
    assert ("size", "count", 0) in got and len(got) == 5


def test_keyed_counts_sum_to_row_count(report_input):
    total = report_input.count()
    for counts in (logs.client_request_counts(report_input), logs.endpoint_request_counts(report_input),
                   logs.response_code_counts(report_input)):
        assert sum(r["requests"] for r in counts.collect()) == total


def test_top_endpoints_plan_is_a_top_k_not_a_sort(report_input):
    plan = logs.top_endpoints(report_input)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_status_class_counts_split_each_minute(spark):
    df = typed_rows(spark, [("x", "/", 200, 5), ("y", "/", 204, 7), ("z", "/", 503, 1), ("w", "/", 99, 2)])
    df = df.withColumn("date_time", F.when(df.line_id == 3, "not a time").otherwise("14/May/2026:9:00:59 +0000"))
    got = sorted_rows(logs.status_class_counts(df))
    minute = dt.datetime(2026, 5, 14, 9, 0)
    assert got == [(minute, "2xx", 2, 12), (minute, "5xx", 1, 1)]


def test_endpoint_path_counts_drop_the_query_string(spark):
    rows = [("x", "/a?x=1", 200, 1), ("x", "/a?x=2", 200, 2), ("x", "/a", 200, 4), ("x", "/a?x=1", 200, 8),
            ("x", "?only", 200, 16), ("x", "/b?x=1?y=2", 200, 32)]
    got = sorted_rows(logs.endpoint_path_counts(typed_rows(spark, rows)))
    assert got == [("", 1, 16, 1), ("/a", 4, 15, 3), ("/b", 1, 32, 1)]
