"""Batch access-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens.functions import logline
from feedlens.operators import logs, sketches
from feedlens.session import new_run_dir
from feedlens.sources import read_table

# Schema of the single-pass parse output written partitioned by status.
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("client_identd", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("response_code", T.IntegerType()),
        T.StructField("content_size", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

# Schema of the per-key totals the batch report selects from.
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("response_code", T.IntegerType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("requests", T.LongType()),
        T.StructField("total_size", T.LongType()),
        T.StructField("min_size", T.LongType()),
        T.StructField("max_size", T.LongType()),
        T.StructField("gid", T.LongType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("report", T.StringType()),
    ]
)


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_lines")


def typed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parse_access_log(access_lines(spark, data_dir))


def parse_and_quarantine(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``lines`` once, writing the typed table and the quarantine side by side.

    Returns (typed, rejected) read back from ``output_dir``/parsed.
    """
    spark = lines.sparkSession
    path = f"{output_dir}/parsed"
    logs.split_parse(lines).write.mode("errorifexists").partitionBy("status").parquet(path)
    parsed = spark.read.schema(PARSED_SCHEMA).parquet(path)
    typed = parsed.where("status = 'valid'").select(*logline.TYPED_COLUMNS)
    rejected = parsed.where("status = 'rejected'").select("line_id", "arrived_at", "value")
    return typed, rejected


# --- registered jobs ---------------------------------------------------------------------

def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid access-log lines as nine typed fields; invalid lines are left out."""
    return typed_log(spark, data_dir)


def strict_log_parse(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the typed table, failing the whole job on the first invalid line.

    The write commits only when every task succeeded, so a failed job leaves no rows.
    """
    out = output_dir or new_run_dir(spark, "strict_log_parse")
    logs.strict_parse(access_lines(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def rejected_log_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every invalid line to a quarantine table and return it."""
    out = output_dir or new_run_dir(spark, "rejected_log_lines")
    logs.rejected_lines(access_lines(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.schema("line_id BIGINT, arrived_at TIMESTAMP, value STRING").parquet(out)


def export_access_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write valid records back out as a text folder of common-log lines.

    Returns (line_id, line); the text folder holds the lines alone.
    """
    out = output_dir or new_run_dir(spark, "export_access_log")
    exported = logs.export_lines(typed_log(spark, data_dir))
    exported.select("line").write.mode("errorifexists").text(out)
    return exported


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.content_size_stats(typed_log(spark, data_dir))


def response_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.cap_codes(logs.response_code_counts(typed_log(spark, data_dir)))


def client_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.client_request_counts(typed_log(spark, data_dir))


def frequent_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.frequent_clients(logs.client_request_counts(typed_log(spark, data_dir)))


def endpoint_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.endpoint_request_counts(typed_log(spark, data_dir))


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.top_endpoints(typed_log(spark, data_dir))


def bytes_per_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.bytes_per_endpoint(typed_log(spark, data_dir))


def size_stats_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.size_stats_per_code(typed_log(spark, data_dir))


def error_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.error_endpoints(typed_log(spark, data_dir))


def frequent_client_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.frequent_client_endpoints(typed_log(spark, data_dir))


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.requests_per_minute(typed_log(spark, data_dir))


def status_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.status_class_counts(typed_log(spark, data_dir))


def endpoint_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.endpoint_path_counts(typed_log(spark, data_dir))


def batch_log_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the log once, quarantine invalid lines, and write the four reports.

    Outputs under ``output_dir``: ``parsed/status=valid`` (typed table),
    ``parsed/status=rejected`` (quarantine), ``totals`` (size statistics per code, client
    and endpoint from one aggregate) and ``reports/report=<name>`` (one table per report).
    Returns the report rows.
    """
    return run_log_report(access_lines(spark, data_dir), output_dir or new_run_dir(spark, "batch_log_report"))


def run_log_report(lines: DataFrame, output_dir: str) -> DataFrame:
    """The batch report job over any DataFrame of (line_id, arrived_at, value) lines."""
    spark = lines.sparkSession
    typed, _ = parse_and_quarantine(lines, output_dir)
    # The per-key totals are far smaller than the log. Written once, the four selections
    # read them instead of each aggregating the typed table again.
    totals_path = f"{output_dir}/totals"
    logs.report_totals(typed).write.mode("errorifexists").parquet(totals_path)
    totals = spark.read.schema(TOTALS_SCHEMA).parquet(totals_path)
    path = f"{output_dir}/reports"
    logs.select_reports(totals).write.mode("errorifexists").partitionBy("report").parquet(path)
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*logs.REPORT_COLUMNS)


def batch_log_report_from_text(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """The batch report over a folder of plain-text log files (no line ids)."""
    from pyspark.sql import functions as F

    lines = spark.read.schema("value STRING").text(path).select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
        "value",
    )
    return run_log_report(lines, output_dir)


# --- bounded-memory estimates ----------------------------------------------------------

def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct(typed_log(spark, data_dir), "ip_address", "clients")


def approx_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top(typed_log(spark, data_dir), "endpoint", "requests")


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_heavy_hitters(typed_log(spark, data_dir), "ip_address", "requests")


# --- reference SQL (DuckDB) -------------------------------------------------------------
# The same reports stated directly in SQL over the ``access_lines`` table, used to test the
# jobs above. RE2 has no Java classes, so whitespace is spelled out as Java defines it.

_NS = r"[^ \t\n\x0B\f\r]"
_WS = r"[ \t\n\x0B\f\r]"
ACCESS_LOG_PATTERN_RE2 = (
    rf'^({_NS}+) ({_NS}+) ({_NS}+) \[([0-9A-Za-z_:/]+{_WS}[+\-][0-9]{{4}})\] '
    rf'"({_NS}+) ({_NS}+) ({_NS}+)" ([0-9]{{3}}) ([0-9]+)'
)

VALID_LINES_SQL = f"""
SELECT line_id, arrived_at, value,
       regexp_extract(value, '{ACCESS_LOG_PATTERN_RE2}', 1) AS ip_address,
       regexp_extract(value, '{ACCESS_LOG_PATTERN_RE2}', 2) AS client_identd,
       regexp_extract(value, '{ACCESS_LOG_PATTERN_RE2}', 3) AS user_id,
       regexp_extract(value, '{ACCESS_LOG_PATTERN_RE2}', 4) AS date_time,
       regexp_extract(value, '{ACCESS_LOG_PATTERN_RE2}', 5) AS method,
       regexp_extract(value, '{ACCESS_LOG_PATTERN_RE2}', 6) AS endpoint,
       regexp_extract(value, '{ACCESS_LOG_PATTERN_RE2}', 7) AS protocol,
       CAST(regexp_extract(value, '{ACCESS_LOG_PATTERN_RE2}', 8) AS INTEGER) AS response_code,
       CAST(regexp_extract(value, '{ACCESS_LOG_PATTERN_RE2}', 9) AS BIGINT) AS content_size
FROM access_lines
WHERE TRY_CAST(regexp_extract(value, '{ACCESS_LOG_PATTERN_RE2}', 9) AS BIGINT) IS NOT NULL
"""

PARSED_ACCESS_LOG = f"""
SELECT line_id, ip_address, client_identd, user_id, date_time, method, endpoint, protocol,
       response_code, content_size
FROM ({VALID_LINES_SQL})
"""

REJECTED_LOG_LINES = f"""
SELECT line_id, arrived_at, value FROM access_lines
WHERE TRY_CAST(regexp_extract(value, '{ACCESS_LOG_PATTERN_RE2}', 9) AS BIGINT) IS NULL
"""

EXPORTED_LOG_LINES = f"""
SELECT line_id,
       ip_address || ' ' || client_identd || ' ' || user_id || ' [' || date_time || '] "' ||
       method || ' ' || endpoint || ' ' || protocol || '" ' || CAST(response_code AS VARCHAR) ||
       ' ' || CAST(content_size AS VARCHAR) AS line
FROM ({VALID_LINES_SQL})
"""

CONTENT_SIZE_STATS = f"""
SELECT count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS total_size,
       CAST(CASE WHEN count(*) > 0 THEN sum(content_size) // count(*) END AS BIGINT) AS avg_size,
       min(content_size) AS min_size, max(content_size) AS max_size
FROM ({VALID_LINES_SQL})
"""

RESPONSE_CODE_COUNTS = f"""
SELECT response_code, count(*) AS requests FROM ({VALID_LINES_SQL})
GROUP BY response_code ORDER BY response_code LIMIT 100
"""

CLIENT_REQUEST_COUNTS = f"""
SELECT ip_address, count(*) AS requests FROM ({VALID_LINES_SQL}) GROUP BY ip_address
"""

FREQUENT_CLIENTS = f"""
SELECT ip_address FROM ({VALID_LINES_SQL}) GROUP BY ip_address HAVING count(*) > 10
ORDER BY ip_address LIMIT 100
"""

ENDPOINT_REQUEST_COUNTS = f"""
SELECT endpoint, count(*) AS requests FROM ({VALID_LINES_SQL}) GROUP BY endpoint
"""

TOP_ENDPOINTS = f"""
SELECT endpoint, count(*) AS requests FROM ({VALID_LINES_SQL}) GROUP BY endpoint
ORDER BY requests DESC, endpoint LIMIT 10
"""

BYTES_PER_ENDPOINT = f"""
SELECT endpoint, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS total_size
FROM ({VALID_LINES_SQL}) GROUP BY endpoint
"""

SIZE_STATS_PER_CODE = f"""
SELECT response_code, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS total_size,
       CAST(sum(content_size) // count(*) AS BIGINT) AS avg_size,
       min(content_size) AS min_size, max(content_size) AS max_size
FROM ({VALID_LINES_SQL}) GROUP BY response_code
"""

ERROR_ENDPOINTS = f"""
SELECT endpoint, count(*) AS requests FROM ({VALID_LINES_SQL})
WHERE response_code BETWEEN 400 AND 599
GROUP BY endpoint ORDER BY requests DESC, endpoint LIMIT 10
"""

FREQUENT_CLIENT_ENDPOINTS = f"""
WITH v AS ({VALID_LINES_SQL}),
     f AS (SELECT ip_address FROM v GROUP BY ip_address HAVING count(*) > 10)
SELECT ip_address, endpoint, count(*) AS requests FROM v
WHERE ip_address IN (SELECT ip_address FROM f)
GROUP BY ip_address, endpoint
"""

# Log time: day/Mon/year:h:mm:ss, one whitespace, zone offset; anything else is left out.
_LOG_TIME_SHAPE_RE2 = rf"^[0-9]{{1,2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}{_WS}[+\-][0-9]{{4}}$"

TIMED_LINES_SQL = f"""
SELECT *, CASE WHEN regexp_matches(date_time, '{_LOG_TIME_SHAPE_RE2}')
               THEN CAST(try_strptime(date_time, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) END AS t
FROM ({VALID_LINES_SQL})
"""

REQUESTS_PER_MINUTE = f"""
SELECT date_trunc('minute', t) AS minute_start, count(*) AS requests,
       CAST(sum(content_size) AS BIGINT) AS total_size
FROM ({TIMED_LINES_SQL}) WHERE t IS NOT NULL GROUP BY 1
"""

STATUS_CLASS_COUNTS = f"""
SELECT date_trunc('minute', t) AS minute_start, CAST(response_code // 100 AS VARCHAR) || 'xx' AS status_class,
       count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS total_size
FROM ({TIMED_LINES_SQL}) WHERE t IS NOT NULL GROUP BY 1, 2
"""

ENDPOINT_PATH_COUNTS = f"""
SELECT split_part(endpoint, '?', 1) AS path, count(*) AS requests,
       CAST(sum(content_size) AS BIGINT) AS total_size, count(DISTINCT endpoint) AS targets
FROM ({VALID_LINES_SQL}) GROUP BY 1
"""

BATCH_LOG_REPORT = f"""
WITH v AS ({VALID_LINES_SQL}),
     s AS (SELECT count(*) AS c, CAST(sum(content_size) AS BIGINT) AS t,
                  min(content_size) AS mn, max(content_size) AS mx FROM v)
SELECT 'size' AS report, 'count' AS item, c AS value FROM s
UNION ALL SELECT 'size', 'sum', t FROM s
UNION ALL SELECT 'size', 'average', CASE WHEN c > 0 THEN t // c END FROM s
UNION ALL SELECT 'size', 'min', mn FROM s
UNION ALL SELECT 'size', 'max', mx FROM s
UNION ALL SELECT * FROM (SELECT 'code', CAST(response_code AS VARCHAR), count(*) FROM v
                         GROUP BY response_code ORDER BY response_code LIMIT 100)
UNION ALL SELECT * FROM (SELECT 'frequent_client', ip_address, count(*) FROM v GROUP BY ip_address
                         HAVING count(*) > 10 ORDER BY ip_address LIMIT 100)
UNION ALL SELECT * FROM (SELECT 'top_endpoint', endpoint, count(*) AS n FROM v GROUP BY endpoint
                         ORDER BY n DESC, endpoint LIMIT 10)
"""


def log_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines per bucket of shipping delay (arrived_at minus the time written in the line).

    One pass over the lines: the time field is extracted next to ``arrived_at``, no join.
    """
    from pyspark.sql import functions as F

    from feedlens.functions.logtime import log_time_utc
    from feedlens.operators.posts import arrival_delays

    value = F.col("value")
    written = log_time_utc(logline.field_exprs(value)["date_time"])
    timed = access_lines(spark, data_dir).where(logline.is_valid_line(value)).select(
        written.alias("written_at"), "arrived_at"
    )
    return arrival_delays(timed, "written_at", "arrived_at")
