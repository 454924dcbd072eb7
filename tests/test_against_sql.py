"""Batch jobs against their reference SQL, run by DuckDB over the same parquet tables.

The odd tables carry nulls, repeated rows and repeated keys; sf0.001 is a clean sample.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from feedlens.plans import logs as log_jobs
from feedlens.plans import posts as post_jobs
from feedlens.plans import streams as stream_jobs
from feedlens.plans import tags as tag_jobs
from feedlens.plans import traffic as traffic_jobs

CASES = {
    "parse_access_log": (log_jobs.parse_access_log, log_jobs.PARSED_ACCESS_LOG),
    "content_size_stats": (log_jobs.content_size_stats, log_jobs.CONTENT_SIZE_STATS),
    "response_code_counts": (log_jobs.response_code_counts, log_jobs.RESPONSE_CODE_COUNTS),
    "frequent_clients": (log_jobs.frequent_clients, log_jobs.FREQUENT_CLIENTS),
    "top_endpoints": (log_jobs.top_endpoints, log_jobs.TOP_ENDPOINTS),
    "size_stats_per_code": (log_jobs.size_stats_per_code, log_jobs.SIZE_STATS_PER_CODE),
    "frequent_client_endpoints": (log_jobs.frequent_client_endpoints, log_jobs.FREQUENT_CLIENT_ENDPOINTS),
    "bytes_per_endpoint": (log_jobs.bytes_per_endpoint, log_jobs.BYTES_PER_ENDPOINT),
    "error_endpoints": (log_jobs.error_endpoints, log_jobs.ERROR_ENDPOINTS),
    "requests_per_minute": (log_jobs.requests_per_minute, log_jobs.REQUESTS_PER_MINUTE),
    "status_class_counts": (log_jobs.status_class_counts, log_jobs.STATUS_CLASS_COUNTS),
    "endpoint_path_counts": (log_jobs.endpoint_path_counts, log_jobs.ENDPOINT_PATH_COUNTS),
    "export_access_log": (log_jobs.export_access_log, log_jobs.EXPORTED_LOG_LINES),
    "batch_log_report": (log_jobs.batch_log_report, log_jobs.BATCH_LOG_REPORT),
    "keyword_filter_posts": (post_jobs.keyword_filter_posts, post_jobs.KEYWORD_FILTER_POSTS),
    "extract_hashtags": (post_jobs.extract_hashtags, post_jobs.EXTRACT_HASHTAGS),
    "top_languages": (post_jobs.top_languages, post_jobs.TOP_LANGUAGES),
    "hashtag_totals": (post_jobs.hashtag_totals, post_jobs.HASHTAG_TOTALS),
    "hashtags_per_language": (post_jobs.hashtags_per_language, post_jobs.HASHTAGS_PER_LANGUAGE),
    "users_with_posts": (post_jobs.users_with_posts, post_jobs.USERS_WITH_POSTS),
    "user_post_counts": (post_jobs.user_post_counts, post_jobs.USER_POST_COUNTS),
    "client_visits": (traffic_jobs.client_visits, traffic_jobs.CLIENT_VISITS),
    "client_peak_rates": (traffic_jobs.client_peak_rates, traffic_jobs.CLIENT_PEAK_RATES),
    "endpoint_outages": (traffic_jobs.endpoint_outages, traffic_jobs.ENDPOINT_OUTAGES),
    "keyword_candidates": (post_jobs.keyword_candidates, post_jobs.KEYWORD_CANDIDATES),
    "reconcile_user_handles": (post_jobs.reconcile_user_handles, post_jobs.RECONCILED_HANDLES),
    "traffic_sources": (traffic_jobs.traffic_sources, traffic_jobs.TRAFFIC_SOURCES),
    "hashtag_pairs": (tag_jobs.hashtag_pairs, tag_jobs.HASHTAG_PAIRS),
    "event_time_late_posts": (tag_jobs.event_time_late_posts, tag_jobs.EVENT_TIME_LATE_POSTS),
    "sliding_hashtag_counts": (stream_jobs.sliding_hashtag_counts, stream_jobs.SLIDING_HASHTAG_COUNTS),
}


def normalise(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, normalise(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, normalise(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("access_lines", "posts", "feed_json", "user_list"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    got = sorted((normalise(tuple(r)) for r in df.collect()), key=repr)
    cols, rows = duck(path, sql)
    want = sorted((normalise(tuple(r)) for r in rows), key=repr)
    assert df.columns == cols
    assert got == want
