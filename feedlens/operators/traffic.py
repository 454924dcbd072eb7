"""Where requests come from and how they group into visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import logline
from feedlens.functions.logtime import log_time_utc
from feedlens.operators import logs

VISIT_GAP_SECONDS = 1800
PEAK_SPAN_SECONDS = 60
#: Seconds of one client's or endpoint's requests that a task puts in order at a time.
BLOCK_SECONDS = 600

_QUOTED = r'"([^"\\]*+(?:\\[\s\S][^"\\]*+)*+)"'
#: A valid line followed by a quoted referrer and a quoted agent, groups 10 and 11.
COMBINED_LOG_PATTERN = f"{logline.ACCESS_LOG_PATTERN} {_QUOTED} {_QUOTED}"
UNKNOWN_SOURCE = "-"


def client_visits(typed: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Each client's visits: runs of requests with no gap of more than ``gap_seconds``.

    Rows with the same line_id count once, and lines without a readable time are left out. Requests
    of a client in one time span as long as the gap always share a visit. So they are first summed
    up per span, before the shuffle, and a client's visits are put together from its spans: a very
    busy client costs one row a span, not one a request.
    """
    request = F.struct(F.unix_seconds("t").alias("t"), "line_id", "endpoint")
    once = typed.select("line_id", "ip_address", "endpoint", "content_size", log_time_utc(F.col("date_time")).alias("t")).where(
        F.col("t").isNotNull()).dropDuplicates(["line_id"])
    spans = once.groupBy("ip_address", F.floor(F.unix_seconds("t") / max(1, gap_seconds)).alias("span")).agg(
        F.min(request).alias("first"), F.max(request).alias("last"), F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("size"))
    client = Window.partitionBy("ip_address").orderBy("span")
    starts = F.coalesce(F.col("first.t") - F.lag("last.t").over(client) > gap_seconds, F.lit(True))
    visits = spans.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(client))
    return visits.groupBy("ip_address", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("size").alias("total_size"),
    ).select("ip_address", F.timestamp_seconds("first.t").alias("visit_start"), F.timestamp_seconds("last.t").alias("visit_end"),
             "requests", "total_size", F.col("first.endpoint").alias("entry_endpoint"), F.col("last.endpoint").alias("exit_endpoint"))


def _timed_requests(typed: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each line_id once, with ``t`` in seconds; lines without a readable time are left out."""
    timed = typed.select("line_id", *columns, F.unix_seconds(log_time_utc(F.col("date_time"))).alias("t"))
    return timed.where(F.col("t").isNotNull()).dropDuplicates(["line_id"])


def client_peak_rates(typed: DataFrame, span_seconds: int = PEAK_SPAN_SECONDS) -> DataFrame:
    """The most requests each client sends within ``span_seconds``, and when such a span first starts.

    Requests are counted per second first. Each block of time is then searched on its own, with the
    start of the next block repeated at its end, so a very busy client is not one task.
    """
    if span_seconds < 1:
        raise ValueError("span_seconds must be at least 1")
    block = max(BLOCK_SECONDS, span_seconds)
    own = F.floor(F.col("t") / block)
    seconds = _timed_requests(typed, "ip_address").groupBy("ip_address", "t").agg(F.count(F.lit(1)).alias("n"))
    blocks = F.when(F.pmod("t", F.lit(block)) < span_seconds - 1, F.array(own, own - 1)).otherwise(F.array(own))
    ahead = Window.partitionBy("ip_address", "block").orderBy("t").rangeBetween(0, span_seconds - 1)
    rates = seconds.withColumn("block", F.explode(blocks)).withColumn("rate", F.sum("n").over(ahead)).where(F.col("block") == own)
    peak = F.max(F.struct("rate", (-F.col("t")).alias("before")))
    return rates.groupBy("ip_address").agg(F.sum("n").alias("requests"), peak.alias("peak")).select(
        "ip_address", "requests", F.col("peak.rate").alias("peak_requests"), F.timestamp_seconds(-F.col("peak.before")).alias("peak_start"))


def endpoint_outages(typed: DataFrame) -> DataFrame:
    """Unbroken runs of server errors per endpoint, in order of request time and line_id.

    The failures of an outage share the last success before them. It is looked up within blocks of
    time and carried over from earlier blocks, as is the next success from later ones. So a very busy
    endpoint costs one row a block in the steps that see all of its time.
    """
    failed = F.col("response_code").between(500, 599)
    rows = _timed_requests(typed, "endpoint", "response_code").select(
        "endpoint", F.struct("t", "line_id").alias("at"), F.coalesce(failed, F.lit(False)).alias("failed"),
        F.floor(F.col("t") / BLOCK_SECONDS).alias("block"))
    success = F.when(~F.col("failed"), F.col("at"))
    # What follows is looked up in backward order: a frame that ends with the last row would be
    # added up anew for every row.
    before = (Window.unboundedPreceding, -1)
    block = Window.partitionBy("endpoint", "block")
    failures = rows.withColumn("last", F.max(success).over(block.orderBy("at").rowsBetween(*before))).withColumn(
        "next", F.min(success).over(block.orderBy(F.desc("at")).rowsBetween(*before))).where("failed")

    blocks = rows.groupBy("endpoint", "block").agg(F.min(success).alias("first_success"), F.max(success).alias("last_success"))
    endpoint = Window.partitionBy("endpoint")
    carried = blocks.select(
        "endpoint", "block", F.max("last_success").over(endpoint.orderBy("block").rowsBetween(*before)).alias("earlier"),
        F.min("first_success").over(endpoint.orderBy(F.desc("block")).rowsBetween(*before)).alias("later"))
    outages = failures.join(carried, ["endpoint", "block"]).groupBy("endpoint", F.coalesce("last", "earlier").alias("since")).agg(
        F.min("at").alias("first"), F.max("at.t").alias("end"), F.min(F.coalesce("next", "later")).alias("next"),
        F.count(F.lit(1)).alias("failures"))
    return outages.select(
        F.col("first.line_id").alias("first_line_id"), "endpoint", F.timestamp_seconds("first.t").alias("started"),
        F.timestamp_seconds("end").alias("last_failure"), F.timestamp_seconds("next.t").alias("recovered"), "failures")


def _source(value: Column, group: int) -> Column:
    return F.when(value.rlike(COMBINED_LOG_PATTERN), F.regexp_extract(value, COMBINED_LOG_PATTERN, group)).otherwise(UNKNOWN_SOURCE)


def traffic_sources(lines: DataFrame) -> DataFrame:
    """Requests, clients and bytes per referring page and per user agent of raw lines.

    Text between the quotes is kept as written, escapes included. Clients are counted by grouping
    per client first, so a source that most clients share is no hot key.
    """
    value = F.col("value")
    fields = logline.field_exprs(value)
    rows = lines.where(logline.is_valid_line(value)).select(
        fields["ip_address"].alias("ip_address"), fields["content_size"].alias("size"),
        F.explode(F.array(F.struct(F.lit("referrer").alias("kind"), _source(value, 10).alias("source")),
                          F.struct(F.lit("agent").alias("kind"), _source(value, 11).alias("source")))).alias("s"))
    per_client = rows.groupBy("s.kind", "s.source", "ip_address").agg(F.count(F.lit(1)).alias("requests"), F.sum("size").alias("size"))
    return per_client.groupBy("kind", "source").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("clients"), F.sum("size").alias("total_size"))


# --- reports per log file -----------------------------------------------------------------

WHOLE_FOLDER = "all"


def log_totals(lines: DataFrame) -> DataFrame:
    """Requests and size statistics per log and per code, client or endpoint, for rows (log, value).

    A log without a valid line still has one row, with a null report.
    """
    value = F.col("value")
    valid, fields = logline.is_valid_line(value), logline.field_exprs(value)
    keys = {"code": fields["response_code"].cast("string"), "frequent_client": fields["ip_address"], "top_endpoint": fields["endpoint"]}
    entries = F.array(*[F.struct(F.lit(r).alias("report"), k.alias("item"), fields["content_size"].alias("size")) for r, k in keys.items()])
    none = F.array(F.struct(F.lit(None).cast("string").alias("report"), F.lit(None).cast("string").alias("item"),
                            F.lit(None).cast("bigint").alias("size")))
    rows = lines.select("log", F.explode(F.when(valid, entries).otherwise(none)).alias("e"))
    size = F.col("e.size")
    return rows.groupBy("log", "e.report", "e.item").agg(
        F.count(size).alias("requests"), F.sum(size).alias("total_size"), F.min(size).alias("min_size"), F.max(size).alias("max_size"))


def log_reports(totals: DataFrame) -> DataFrame:
    """The four log reports of each log and of all together, as log, report, item and value.

    ``totals`` comes from ``log_totals``, written before. The totals of the whole folder are sums over its logs.
    """
    sums = [F.sum("requests").alias("requests"), F.sum("total_size").alias("total_size"),
            F.min("min_size").alias("min_size"), F.max("max_size").alias("max_size")]
    whole = totals.groupBy("report", "item").agg(*sums).withColumn("log", F.lit(WHOLE_FOLDER))
    both = totals.unionByName(whole)

    sizes = both.where("report = 'code' or report is null").groupBy("log").agg(*sums)
    sizes = logs._with_average(sizes).select("log", F.lit("size").alias("report"), F.explode(F.create_map(*[
        x for item, c in (("count", "requests"), ("sum", "total_size"), ("average", "avg_size"), ("min", "min_size"), ("max", "max_size"))
        for x in (F.lit(item), F.col(c))])).alias("item", "value"))

    report, requests = F.col("report"), F.col("requests")
    able = both.where(report.isNotNull() & ((report != "frequent_client") | (requests > logs.FREQUENT_THRESHOLD)))
    order = Window.partitionBy("log", "report").orderBy(
        F.when(report == "top_endpoint", -requests).when(report == "code", F.col("item").try_cast("bigint")).otherwise(0), "item")
    most = F.when(report == "top_endpoint", logs.TOP_ENDPOINTS).otherwise(logs.CLIENT_REPORT_CAP)
    ranked = able.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= logs.CLIENT_REPORT_CAP).where(F.col("_rank") <= most)
    return sizes.unionByName(ranked.select("log", "report", "item", requests.alias("value")))
