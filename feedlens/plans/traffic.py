"""Jobs on visits, traffic sources and folders of log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import logline
from feedlens.operators import traffic
from feedlens.plans.logs import ACCESS_LOG_PATTERN_RE2, TIMED_LINES_SQL, VALID_LINES_SQL, access_lines, typed_log


def client_visits(spark: SparkSession, data_dir: str, gap_seconds: int = traffic.VISIT_GAP_SECONDS) -> DataFrame:
    """Each client's requests grouped into visits, with volume, entry page and exit page."""
    return traffic.client_visits(typed_log(spark, data_dir), gap_seconds)


def client_peak_rates(spark: SparkSession, data_dir: str, span_seconds: int = traffic.PEAK_SPAN_SECONDS) -> DataFrame:
    """Each client's highest request rate, to set rate limits and find abuse."""
    return traffic.client_peak_rates(typed_log(spark, data_dir), span_seconds)


def endpoint_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each endpoint was failing: start, last failure, recovery and number of errors."""
    return traffic.endpoint_outages(typed_log(spark, data_dir))


def traffic_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clients and bytes per referring page and per user agent."""
    return traffic.traffic_sources(access_lines(spark, data_dir))


def log_folder_reports(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """The four log reports for each log of a folder of text files, and for the whole folder.

    Each log is a subfolder ``log=<name>`` of ``path``. LF, CR and CR LF each end a line. Written
    under ``output_dir``: ``rejected`` (log and value of every invalid line) and ``totals`` (one
    aggregate per log and key, which all reports are selected from).
    """
    lines = spark.read.schema("value STRING, log STRING").text(path)
    lines.where(~logline.is_valid_line(F.col("value"))).select("log", "value").write.parquet(f"{output_dir}/rejected")
    totals = traffic.log_totals(lines)
    totals.write.parquet(f"{output_dir}/totals")
    return traffic.log_reports(spark.read.schema(totals.schema).parquet(f"{output_dir}/totals"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

CLIENT_VISITS = f"""
WITH r AS (SELECT DISTINCT ON (line_id) * FROM ({TIMED_LINES_SQL}) WHERE t IS NOT NULL),
     s AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM r
           WINDOW w AS (PARTITION BY ip_address ORDER BY t, line_id)),
     v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY ip_address ORDER BY t, line_id) AS visit FROM s)
SELECT ip_address, min(t) AS visit_start, max(t) AS visit_end, count(*) AS requests,
       CAST(sum(content_size) AS BIGINT) AS total_size,
       first(endpoint ORDER BY t, line_id) AS entry_endpoint, last(endpoint ORDER BY t, line_id) AS exit_endpoint
FROM v GROUP BY ip_address, visit
"""

CLIENT_PEAK_RATES = f"""
WITH r AS (SELECT DISTINCT ON (line_id) * FROM ({TIMED_LINES_SQL}) WHERE t IS NOT NULL),
     w AS (SELECT ip_address, t, count(*) OVER (PARTITION BY ip_address ORDER BY t
                  RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS rate FROM r)
SELECT ip_address, count(*) AS requests, max(rate) AS peak_requests, first(t ORDER BY rate DESC, t) AS peak_start
FROM w GROUP BY ip_address
"""

ENDPOINT_OUTAGES = f"""
WITH r AS (SELECT DISTINCT ON (line_id) *, response_code BETWEEN 500 AND 599 AS failed FROM ({TIMED_LINES_SQL}) WHERE t IS NOT NULL),
     s AS (SELECT *, count(*) FILTER (WHERE NOT failed) OVER w AS run, lead(t) OVER w AS following FROM r
           WINDOW w AS (PARTITION BY endpoint ORDER BY t, line_id))
SELECT first(line_id ORDER BY t, line_id) AS first_line_id, endpoint, min(t) AS started, max(t) AS last_failure,
       last(following ORDER BY t, line_id) AS recovered, count(*) AS failures
FROM s WHERE failed GROUP BY endpoint, run
"""

_COMBINED_RE2 = ACCESS_LOG_PATTERN_RE2.replace("(", "(?:") + r' "((?:[^"\\]|\\(?s:.))*)" "((?:[^"\\]|\\(?s:.))*)"'

TRAFFIC_SOURCES = f"""
WITH v AS (SELECT *, regexp_matches(value, '{_COMBINED_RE2}') AS tail FROM ({VALID_LINES_SQL})),
     s AS (SELECT 'referrer' AS kind, CASE WHEN tail THEN regexp_extract(value, '{_COMBINED_RE2}', 1) ELSE '-' END AS source,
                  ip_address, content_size FROM v
           UNION ALL
           SELECT 'agent', CASE WHEN tail THEN regexp_extract(value, '{_COMBINED_RE2}', 2) ELSE '-' END,
                  ip_address, content_size FROM v)
SELECT kind, source, count(*) AS requests, count(DISTINCT ip_address) AS clients, CAST(sum(content_size) AS BIGINT) AS total_size
FROM s GROUP BY kind, source
"""
