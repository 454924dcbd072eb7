"""Every published access-log report, kept as a history.

The log is cut into slots of ten seconds of arrival time. At the end of each slot with a valid line,
the four running reports are published over all lines so far. A live stream runs on a ten-second
timer, so a micro-batch holds about one slot; one that catches up holds many, and all their reports
are published at once.

A micro-batch first counts its lines per slot and key and stores these counts, so that the lines are
read once. All-time totals come from the stored totals of the keys that it changes. A report then
follows from the one before and the changed keys: counts only grow, so a key outside a capped report
that did not change stays outside. Each slot therefore needs at most as many changed keys as the
report has rows, and the chain from slot to slot works on those few. Keys that the last report rules
out, or that stay too rare, are left out before the totals are followed from slot to slot.

A slot whose lines spread over two micro-batches is published by both, and readers see the later
one. Lines that arrive after their slot was followed by another count in the latest slot published.
"""

from __future__ import annotations

from datetime import datetime
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import logs
from feedlens.streaming import runner
from feedlens.streaming.batches import BatchFolders
from feedlens.streaming.totals import TotalsTable

SLOT_SECONDS = 10
TIMER = {"processingTime": f"{SLOT_SECONDS} seconds"}

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("published_at", T.TimestampType()),
        T.StructField("report", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)
TOTALS_SCHEMA = T.StructType(HISTORY_SCHEMA.fields[1:])
COUNTS_SCHEMA = T.StructType(HISTORY_SCHEMA.fields + [T.StructField(c, T.LongType()) for c in ("sum", "min", "max")])

#: Rows kept of each report. Top endpoints have the largest totals, the others the smallest keys.
_ROWS = {"code": logs.CODE_REPORT_CAP, "frequent_client": logs.CLIENT_REPORT_CAP, "top_endpoint": logs.TOP_ENDPOINTS}


def slot_end(time: Column) -> Column:
    """The end of the slot that holds ``time``, a multiple of ten seconds since the epoch."""
    return F.timestamp_seconds((F.floor(F.unix_seconds(time) / SLOT_SECONDS) + 1) * SLOT_SECONDS)


def slot_counts(typed: DataFrame, latest: datetime | None = None) -> DataFrame:
    """Each slot's requests per code, client and endpoint as ``value``; codes also have the sum, min and max of their sizes.

    Lines of slots before ``latest`` count there.
    """
    keys = {"code": F.col("response_code").cast("string"), "frequent_client": F.col("ip_address"), "top_endpoint": F.col("endpoint")}
    size, at = F.col("content_size"), slot_end(F.col("arrived_at"))
    items = [F.struct(F.lit(r).alias("report"), k.alias("item"), (size if r == "code" else F.lit(None).cast("long")).alias("size"))
             for r, k in keys.items()]
    rows = typed.select(at.alias("published_at") if latest is None else F.greatest(at, F.lit(latest)).alias("published_at"),
                        F.explode(F.array(*items)).alias("k"))
    return rows.groupBy("published_at", "k.report", "k.item").agg(
        F.count(F.lit(1)).alias("value"), F.sum("k.size").alias("sum"), F.min("k.size").alias("min"), F.max("k.size").alias("max"))


def _slot_sizes(counts: DataFrame) -> DataFrame:
    """The size statistics of each slot, as rows of the report 'size'."""
    sizes = counts.where("report = 'code'").groupBy("published_at").agg(
        F.sum("value").alias("count"), F.sum("sum").alias("sum"), F.min("min").alias("min"), F.max("max").alias("max"))
    return sizes.unpivot("published_at", ["count", "sum", "min", "max"], "item", "value").withColumn("report", F.lit("size"))


def _able(totals: DataFrame, last: DataFrame) -> DataFrame:
    """The keys that can still enter a report after ``last``, by their totals at the end of the micro-batch.

    The least total of a full top list only rises, and the last address of a full client list only falls.
    """
    full = {r.report: r for r in last.groupBy("report").agg(
        F.count("*").alias("rows"), F.min("value").alias("least"), F.max("item").alias("final")).collect() if r.rows == _ROWS.get(r.report)}
    client = F.col("value") > logs.FREQUENT_THRESHOLD
    if "frequent_client" in full:
        client &= F.col("item") <= full["frequent_client"].final
    endpoint = F.col("value") >= (full["top_endpoint"].least if "top_endpoint" in full else 0)
    return totals.where(F.when(F.col("report") == "frequent_client", client).when(F.col("report") == "top_endpoint", endpoint).otherwise(True))


def _leading(totals: DataFrame) -> DataFrame:
    """The changed keys of each slot that can enter its capped reports."""
    first = F.when(F.col("report") == "top_endpoint", -F.col("value")).otherwise(0)
    order = Window.partitionBy("published_at", "report").orderBy(
        first, F.when(F.col("report") == "code", F.lpad("item", 3, "0")).otherwise(F.col("item")))
    able = totals.where((F.col("report") != "frequent_client") | (F.col("value") > logs.FREQUENT_THRESHOLD))
    return able.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= max(_ROWS.values())).drop("_rank")


def _ranked(report: str, totals: dict[str, int]) -> dict[str, int]:
    """The rows that a capped report keeps."""
    order = {"top_endpoint": lambda x: (-x[1], x[0]), "code": lambda x: int(x[0])}.get(report, lambda x: x[0])
    return dict(sorted(totals.items(), key=order)[: _ROWS[report]])


def _follow(rows: pd.DataFrame) -> pd.DataFrame:
    """One report slot by slot. Rows without a time are the report before the first slot."""
    report = rows["report"].iloc[0]
    before = rows["published_at"].isna()
    totals = dict(zip(rows.loc[before, "item"], rows.loc[before, "value"]))
    fold = {"min": min, "max": max, "count": add, "sum": add}
    out = []
    for at, slot in rows[~before].groupby("published_at", sort=True):
        for item, value in zip(slot["item"], slot["value"]):
            if item is not None:
                totals[item] = fold[item](totals.get(item, value), value) if report == "size" and item in totals else value
        if report == "size":
            totals["average"] = totals["sum"] // totals["count"]
        else:
            totals = _ranked(report, totals)
        out += [(at, report, item, value) for item, value in totals.items()]
    return pd.DataFrame(out, columns=HISTORY_SCHEMA.fieldNames())


class ReportHistorySink:
    """Appends the reports of every slot that a micro-batch touches to the history under ``root``."""

    def __init__(self, root: str):
        self.published = BatchFolders(f"{root}/published", HISTORY_SCHEMA)
        self.last = BatchFolders(f"{root}/last", HISTORY_SCHEMA)
        self.totals = TotalsTable(f"{root}/totals", ["report", "item"], TOTALS_SCHEMA)
        self.counts = BatchFolders(f"{root}/counts", COUNTS_SCHEMA)

    def __call__(self, typed: DataFrame, batch_id: int) -> None:
        spark = typed.sparkSession
        last = self.last.read(spark, batch_id - 1)
        latest = last.agg(F.max("published_at")).head()[0]
        # only this micro-batch needs its counts, so the next one takes their folder
        self.counts.write(slot_counts(typed, latest), 0)
        counts = self.counts.read(spark, 0)
        before = self.totals.as_of(spark, batch_id - 1).withColumnRenamed("value", "before")
        added = counts.groupBy("report", "item").agg(F.sum("value").alias("value")).join(before, ["report", "item"], "left")
        self.totals.update(added.withColumn("value", F.col("value") + F.coalesce("before", F.lit(0))), batch_id)
        if counts.isEmpty():
            self.last.write(last, batch_id)
            return

        # a key's total at the end of a slot is its latest total without what later slots add
        later = Window.partitionBy("report", "item").orderBy(F.desc("published_at")).rowsBetween(Window.unboundedPreceding, -1)
        latest_totals = _able(self.totals.as_of(spark, batch_id), last).withColumnRenamed("value", "total")
        totals = counts.join(latest_totals, ["report", "item"]).select(
            "published_at", "report", "item", (F.col("total") - F.coalesce(F.sum("value").over(later), F.lit(0))).alias("value"))

        # a report without a changed key is published again as it was
        sizes = _slot_sizes(counts)
        slots = sizes.where("item = 'count'").select(
            "published_at", F.explode(F.array(*[F.lit(r) for r in _ROWS])).alias("report"),
            F.lit(None).cast("string").alias("item"), F.lit(0).cast("long").alias("value"))
        rows = last.withColumn("published_at", F.lit(None).cast("timestamp")).unionByName(slots).unionByName(
            sizes).unionByName(_leading(totals))
        self.published.write(rows.groupBy("report").applyInPandas(_follow, HISTORY_SCHEMA), batch_id)
        done = self.published.read(spark, batch_id)
        self.last.write(done.where(F.col("published_at") == F.lit(done.agg(F.max("published_at")).head()[0])), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """published_at, report, item and value of every publication."""
        return self.published.latest_per_group(spark, ["published_at"])


def start_report_history(typed: DataFrame, root: str, trigger: dict | None = None) -> tuple[StreamingQuery, ReportHistorySink]:
    """Publish the reports of a typed log stream; pass ``TIMER`` for a live run."""
    sink = ReportHistorySink(root)
    columns = ("arrived_at", "response_code", "ip_address", "endpoint", "content_size")
    writer = typed.select(*columns).writeStream.outputMode("append").foreachBatch(sink)
    return runner.start(writer, f"{root}/checkpoint", "log_report_history", trigger), sink
