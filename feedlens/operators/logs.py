"""Access-log operators: structure, validate, export and report.

All reports count valid lines only, repeats included, and compare addresses and endpoints
as exact text. Rankings break ties by key in code-point order (Spark compares strings by
their UTF-8 bytes, which orders them by code point).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import logline
from feedlens.functions.logtime import log_time_utc

CODE_REPORT_CAP = 100
CLIENT_REPORT_CAP = 100
TOP_ENDPOINTS = 10
FREQUENT_THRESHOLD = 10


# --- structure, validate, export -----------------------------------------------------------

def with_validity(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add a boolean ``valid`` column to raw lines."""
    return lines.withColumn("valid", logline.is_valid_line(F.col(value)))


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Valid lines as the typed log table: ``line_id`` and the nine fields."""
    value = F.col("value")
    return lines.where(logline.is_valid_line(value)).select(
        "line_id", *logline.parsed_fields(value)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that break the grammar, unchanged, for quarantine."""
    return lines.where(~logline.is_valid_line(F.col("value"))).select(
        "line_id", "arrived_at", "value"
    )


def strict_parse(lines: DataFrame) -> DataFrame:
    """The typed table, but the job fails on the first line that breaks the grammar.

    The check sits in the filter, so column pruning cannot remove it.
    """
    value = F.col("value")
    failure = F.raise_error(
        F.concat(
            F.lit("invalid access-log line, line_id "),
            F.coalesce(F.col("line_id").cast("string"), F.lit("null")),
            F.lit(": "),
            F.coalesce(F.substring(value, 1, 200), F.lit("null")),
        )
    )
    return lines.where(
        F.when(logline.is_valid_line(value), F.lit(True)).otherwise(failure)
    ).select("line_id", *logline.parsed_fields(value))


def split_parse(lines: DataFrame) -> DataFrame:
    """One pass that types valid lines and keeps invalid ones raw.

    Rows carry ``status`` ('valid' or 'rejected'); valid rows have the nine fields and a
    null ``value``, rejected rows only ``line_id``, ``arrived_at`` and ``value``. Writing
    this partitioned by ``status`` yields the typed table and the quarantine from a single
    parse.
    """
    value = F.col("value")
    valid = logline.is_valid_line(value)
    fields = [F.when(valid, e).alias(n) for n, e in logline.field_exprs(value).items()]
    return lines.select(
        "line_id",
        "arrived_at",
        F.when(~valid, value).alias("value"),
        *fields,
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("status"),
    )


def export_lines(typed: DataFrame) -> DataFrame:
    """Typed records back to common-log lines, ``line_id`` carried."""
    return typed.select("line_id", logline.format_line().alias("line"))


# --- reports ---------------------------------------------------------------------------------

def _size_aggs() -> list[Column]:
    size = F.col("content_size")
    return [
        F.count(F.lit(1)).alias("requests"),
        F.sum(size).alias("total_size"),
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
    ]


def _with_average(df: DataFrame) -> DataFrame:
    avg = F.when(F.col("requests") > 0, F.expr("total_size div requests"))
    return df.withColumn("avg_size", avg)


def content_size_stats(typed: DataFrame) -> DataFrame:
    """Count, sum, truncated average, min and max of content sizes in one pass."""
    stats = _with_average(typed.agg(*_size_aggs()))
    return stats.select("requests", "total_size", "avg_size", "min_size", "max_size")


def size_stats_per_code(typed: DataFrame) -> DataFrame:
    """The content-size statistics for each response code."""
    stats = _with_average(typed.groupBy("response_code").agg(*_size_aggs()))
    return stats.select(
        "response_code", "requests", "total_size", "avg_size", "min_size", "max_size"
    )


def response_code_counts(typed: DataFrame) -> DataFrame:
    """Requests per response code (uncapped; see ``cap_codes``)."""
    return typed.groupBy("response_code").agg(F.count(F.lit(1)).alias("requests"))


def cap_codes(counts: DataFrame, cap: int = CODE_REPORT_CAP) -> DataFrame:
    """The ``cap`` smallest codes of a code-count table."""
    return counts.orderBy("response_code").limit(cap)


def client_request_counts(typed: DataFrame) -> DataFrame:
    """Requests per client address. Map-side partial aggregation absorbs hot clients."""
    return typed.groupBy("ip_address").agg(F.count(F.lit(1)).alias("requests"))


def frequent_clients(
    client_counts: DataFrame,
    threshold: int = FREQUENT_THRESHOLD,
    cap: int | None = CLIENT_REPORT_CAP,
    keep_counts: bool = False,
) -> DataFrame:
    """Addresses with strictly more than ``threshold`` requests, the ``cap`` smallest."""
    rows = client_counts.where(F.col("requests") > threshold)
    if cap is not None:
        rows = rows.orderBy("ip_address").limit(cap)
    return rows if keep_counts else rows.select("ip_address")


def endpoint_request_counts(typed: DataFrame) -> DataFrame:
    """Requests per raw request target."""
    return typed.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))


def top_by_count(counts: DataFrame, key: str, count_col: str = "requests", n: int = TOP_ENDPOINTS) -> DataFrame:
    """The ``n`` rows with the largest counts, ties by key in code-point order.

    Planned as a top-k (TakeOrderedAndProject), not a full sort.
    """
    return counts.orderBy(F.desc(count_col), F.asc(key)).limit(n)


def top_endpoints(typed: DataFrame, n: int = TOP_ENDPOINTS) -> DataFrame:
    return top_by_count(endpoint_request_counts(typed), "endpoint", n=n)


def bytes_per_endpoint(typed: DataFrame) -> DataFrame:
    """Requests and bytes served per endpoint."""
    return typed.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("total_size")
    )


def error_endpoints(typed: DataFrame, n: int = TOP_ENDPOINTS) -> DataFrame:
    """Endpoints with the most 4xx and 5xx responses."""
    errors = typed.where(F.col("response_code").between(400, 599))
    return top_by_count(endpoint_request_counts(errors), "endpoint", n=n)


def frequent_client_endpoints(typed: DataFrame, threshold: int = FREQUENT_THRESHOLD) -> DataFrame:
    """Requests per endpoint of every client with more than ``threshold`` requests.

    The client totals come from counts pre-aggregated by (client, endpoint), so a hot client
    sends one row per distinct endpoint, not per request, to the client shuffle. Catalyst
    moves the semi-join below the pair aggregate: the log's lines are cut to frequent clients
    before the pair shuffle, with the frequent set broadcast when adaptive execution
    measures it small, otherwise a shuffled join whose skewed partitions it splits.
    """
    pairs = typed.groupBy("ip_address", "endpoint").agg(F.count(F.lit(1)).alias("requests"))
    frequent = (
        pairs.groupBy("ip_address")
        .agg(F.sum("requests").alias("total"))
        .where(F.col("total") > threshold)
        .select("ip_address")
    )
    return pairs.join(frequent, "ip_address", "left_semi").select(
        "ip_address", "endpoint", "requests"
    )


def requests_per_minute(typed: DataFrame) -> DataFrame:
    """Requests and bytes per UTC minute of the time written in each line.

    Lines are first counted by the written text, so each distinct time is read only once.
    """
    written = typed.groupBy("date_time").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("total_size"))
    return (
        written.withColumn("t", log_time_utc(F.col("date_time")))
        .where(F.col("t").isNotNull())
        .groupBy(F.date_trunc("minute", "t").alias("minute_start"))
        .agg(F.sum("requests").alias("requests"), F.sum("total_size").alias("total_size"))
    )


def status_class_counts(typed: DataFrame) -> DataFrame:
    """Requests and bytes per UTC minute of request time and per status class.

    The class is the first digit of the response code followed by ``xx`` (``2xx`` for
    200 to 299). Lines whose written time cannot be read are left out, as in
    ``requests_per_minute``, so the classes of a minute add up to its request count.
    """
    instant = log_time_utc(F.col("date_time"))
    status_class = F.concat(F.expr("response_code div 100").cast("string"), F.lit("xx"))
    return (
        typed.select(instant.alias("t"), status_class.alias("status_class"), "content_size")
        .where(F.col("t").isNotNull())
        .groupBy(F.date_trunc("minute", "t").alias("minute_start"), "status_class")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("total_size"))
    )


def endpoint_path(endpoint: Column) -> Column:
    """The request target without its query string: the text before the first ``?``."""
    return F.substring_index(endpoint, "?", 1)


def endpoint_path_counts(typed: DataFrame) -> DataFrame:
    """Requests, bytes and distinct raw targets per endpoint path (query string removed).

    Two aggregates instead of a distinct count: the first collapses lines to one row per
    raw target (map-side combined, so a hot target costs one row per partition), the second
    folds targets into their path and counts them.
    """
    per_target = typed.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("total_size")
    )
    return per_target.groupBy(endpoint_path(F.col("endpoint")).alias("path")).agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("total_size").cast("bigint").alias("total_size"),
        F.count(F.lit(1)).alias("targets"),
    )


# --- the combined report ----------------------------------------------------------------

REPORT_COLUMNS = ("report", "item", "value")


def size_report_rows(stats: DataFrame) -> DataFrame:
    """Five (report, item, value) rows from a one-row statistics table."""
    return stats.select(
        F.lit("size").alias("report"),
        F.explode(
            F.array(
                F.struct(F.lit("count").alias("item"), F.col("requests").alias("value")),
                F.struct(F.lit("sum").alias("item"), F.col("total_size").alias("value")),
                F.struct(F.lit("average").alias("item"), F.col("avg_size").alias("value")),
                F.struct(F.lit("min").alias("item"), F.col("min_size").alias("value")),
                F.struct(F.lit("max").alias("item"), F.col("max_size").alias("value")),
            )
        ).alias("e"),
    ).select("report", "e.item", "e.value")


def code_report_rows(capped_codes: DataFrame) -> DataFrame:
    return capped_codes.select(
        F.lit("code").alias("report"),
        F.col("response_code").cast("string").alias("item"),
        F.col("requests").alias("value"),
    )


def client_report_rows(frequent_with_counts: DataFrame) -> DataFrame:
    return frequent_with_counts.select(
        F.lit("frequent_client").alias("report"),
        F.col("ip_address").alias("item"),
        F.col("requests").alias("value"),
    )


def endpoint_report_rows(top: DataFrame) -> DataFrame:
    return top.select(
        F.lit("top_endpoint").alias("report"),
        F.col("endpoint").alias("item"),
        F.col("requests").alias("value"),
    )


TOTALS_GROUPS = {"code": 3, "client": 5, "endpoint": 6}


def report_totals(typed: DataFrame) -> DataFrame:
    """Per-code, per-client and per-endpoint size statistics in one grouping-sets aggregate.

    One scan, one expand and one shuffle of the typed table. ``gid`` tells the grouping set
    of a row (see ``TOTALS_GROUPS``): its bits are response_code 4, ip_address 2 and
    endpoint 1, a set bit meaning the row is not grouped by that column. The result has one
    row per distinct key, far fewer rows than the log.
    """
    return typed.groupingSets(
        [["response_code"], ["ip_address"], ["endpoint"]],
        "response_code", "ip_address", "endpoint",
    ).agg(
        *_size_aggs(),
        F.grouping_id("response_code", "ip_address", "endpoint").alias("gid"),
    )


def select_reports(totals: DataFrame) -> DataFrame:
    """The four reports in (report, item, value) form from a ``report_totals`` table.

    Catalyst pushes each selection's ``gid`` filter below an aggregate, so each selection
    over an unwritten ``report_totals`` plan would aggregate the log again (a cached plan
    is not matched once ``unionByName`` re-instances it); jobs therefore write the totals
    and select from the written table.
    """
    codes = totals.where(F.col("gid") == TOTALS_GROUPS["code"])
    clients = totals.where(F.col("gid") == TOTALS_GROUPS["client"]).select("ip_address", "requests")
    endpoints = totals.where(F.col("gid") == TOTALS_GROUPS["endpoint"]).select("endpoint", "requests")
    # Global statistics re-aggregated from the per-code rows: at most 1000 rows, and one
    # row with count 0 even when there is no valid line.
    overall = _with_average(
        codes.agg(
            F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("requests"),
            F.sum("total_size").alias("total_size"),
            F.min("min_size").alias("min_size"),
            F.max("max_size").alias("max_size"),
        )
    )
    return (
        size_report_rows(overall)
        .unionByName(code_report_rows(cap_codes(codes.select("response_code", "requests"))))
        .unionByName(client_report_rows(frequent_clients(clients, keep_counts=True)))
        .unionByName(endpoint_report_rows(top_by_count(endpoints, "endpoint")))
    )


def log_report(typed: DataFrame) -> DataFrame:
    """The four reports in (report, item, value) form, as one lazy DataFrame.

    Convenient for small inputs and tests; the batch job (``run_log_report``) writes
    ``report_totals`` first so the log is aggregated once.
    """
    return select_reports(report_totals(typed))
