"""The access-log grammar: hand-worked lines, strict mode, quarantine and export."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions.logline import FIELD_NAMES
from feedlens.functions.logtime import log_time_utc
from feedlens.operators import logs

GOOD = '203.0.113.9 - - [14/May/2026:7:05:09 +0200] "PUT /cart/items HTTP/1.1" 201 731'

# (line, valid?) pairs; all lines are made up for the test.
CASES = [
    (GOOD, True),
    (GOOD + ' "http://ref/" "Mozilla/5.0"', True),  # combined-format tail is ignored
    ('::1 - bob [14/May/2026:10:05:09 +0530] "get /a?x=%20 HTTP/1.0" 304 0', True),
    ('host.example - - [01/Jan/2026:00:00:00 +0000] "POST /p HTTP/2" 500 12abc', True),
    ('1.2.3.4 - - [14/May/2026:7:05:09 +0200] "GET / HTTP/1.1" 304 -', False),  # size '-'
    ('1.2.3.4 - - [14/May/2026:7:05:09] "GET / HTTP/1.1" 200 5', False),  # no zone
    ('1.2.3.4 - - [14/May/2026:7:05:09 +0200] "GET /" 200 5', False),  # no protocol
    ('1.2.3.4 - - [14/May/2026:7:05:09 +0200] "GET / HTTP/1.1" 2000 5', False),  # 4-digit code
    ('1.2.3.4 - - [14/May/2026:7:05:09 +0200] "GET /a b HTTP/1.1" 200 5', False),  # space in target
    ('1.2.3.4 - - [14/May/2026:7:05:09 +0200] "GET / HTTP/1.1" 200 99999999999999999999', False),
    (' ' + GOOD, False),  # leading space
    ('', False),
    ('{"json": true}', False),
    ('1.2.3.4 - - [14/May/2026:7:0', False),  # truncated
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, dt.datetime(2026, 5, 14, 9, 0, i), line) for i, (line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "line_id BIGINT, arrived_at TIMESTAMP, value STRING")


def test_validity_of_each_case(lines):
    got = {r["line_id"]: r["valid"] for r in logs.with_validity(lines).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(CASES)}


def test_fields_of_a_good_line(lines):
    row = logs.parse_access_log(lines).where("line_id = 0").first()
    assert row.asDict() == {
        "line_id": 0, "ip_address": "203.0.113.9", "client_identd": "-", "user_id": "-",
        "date_time": "14/May/2026:7:05:09 +0200", "method": "PUT", "endpoint": "/cart/items",
        "protocol": "HTTP/1.1", "response_code": 201, "content_size": 731,
    }


def test_size_followed_by_letters_keeps_the_digits(lines):
    assert logs.parse_access_log(lines).where("line_id = 3").first()["content_size"] == 12


def test_rejected_lines_are_the_invalid_ones_unchanged(lines):
    rejected = {r["line_id"]: r["value"] for r in logs.rejected_lines(lines).collect()}
    assert rejected == {i: line for i, (line, ok) in enumerate(CASES) if not ok}


def test_strict_parse_fails_on_a_bad_line(lines):
    with pytest.raises(Exception, match="invalid access-log line"):
        logs.strict_parse(lines).collect()


def test_strict_parse_check_survives_column_pruning(lines):
    with pytest.raises(Exception, match="invalid access-log line"):
        logs.strict_parse(lines).select("line_id").count()


def test_strict_parse_passes_good_lines(lines):
    good = lines.where("line_id < 4")
    assert logs.strict_parse(good).count() == 4


def test_split_parse_keeps_one_row_per_line(lines):
    split = logs.split_parse(lines)
    counts = {r["status"]: r["count"] for r in split.groupBy("status").count().collect()}
    assert counts == {"valid": 4, "rejected": len(CASES) - 4}


def test_no_python_in_the_parse_plan(lines):
    plan = logs.parse_access_log(lines)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_log_time_reads_offsets_and_one_digit_hours(spark):
    df = spark.createDataFrame(
        [("21/Jul/2014:9:55:27 -0800",), ("14/may/2026:12:00:00 +0530",), ("bad",), ("32/Jul/2014:9:55:27 -0800",)],
        "t STRING",
    )
    got = [r[0] for r in df.select(log_time_utc(F.col("t"))).collect()]
    assert got == [dt.datetime(2014, 7, 21, 17, 55, 27), dt.datetime(2026, 5, 14, 6, 30), None, None]


token = st.text(alphabet=st.characters(min_codepoint=33, max_codepoint=126), min_size=1, max_size=12)


@settings(max_examples=25, deadline=None)
@given(
    fields=st.tuples(token, token, token, token, token, token),
    code=st.integers(min_value=100, max_value=999),
    size=st.integers(min_value=0, max_value=2**63 - 1),
)
def test_export_then_parse_is_identity(spark, fields, code, size):
    host, ident, user, method, target, protocol = fields
    if '"' in method + target + protocol:
        return
    record = (1, host, ident, user, "14/May/2026:9:05:00 +0000", method, target, protocol, code, size)
    typed = spark.createDataFrame(
        [record],
        "line_id BIGINT, ip_address STRING, client_identd STRING, user_id STRING, date_time STRING, "
        "method STRING, endpoint STRING, protocol STRING, response_code INT, content_size BIGINT",
    )
    exported = logs.export_lines(typed).select("line_id", F.col("line").alias("value"),
                                               F.current_timestamp().alias("arrived_at"))
    back = logs.parse_access_log(exported).collect()
    assert [tuple(r) for r in back] == [record]
    assert FIELD_NAMES == tuple(typed.columns[1:])


def test_strict_job_fails_and_writes_no_rows(spark, odd_dir, tmp_path):
    import os

    from feedlens.plans import logs as log_jobs

    out = tmp_path / "strict"
    with pytest.raises(Exception, match="invalid access-log line"):
        log_jobs.strict_log_parse(spark, odd_dir, output_dir=str(out))
    written = [f for _, _, files in os.walk(out) for f in files if f.endswith(".parquet")]
    assert written == []


def test_a_tab_before_the_zone_is_no_log_time(spark):
    times = spark.createDataFrame([("14/May/2026:7:05:09\t+0200",), ("14/May/2026:7:05:09 +0200",)], "t STRING")
    assert [r[0] is None for r in times.select(log_time_utc(F.col("t"))).collect()] == [True, False]
