"""The access-log reports as all-time running totals over a stream.

Every report is its own streaming query with its own checkpoint, reading the typed log table
as a stream. Totals live in Spark's state store (an aggregation without watermark, so no key
is ever evicted) and only keys that changed in a micro-batch leave it (update mode), except
for the response codes: at most 1000 three-digit codes exist, so that query emits its whole
state (complete mode).

Publishing happens in ``foreachBatch`` sinks that write per-batch folders (see
``feedlens.streaming.batches``); an empty micro-batch publishes nothing. Keyed totals are
upserted: the sink stores the changed keys with their new totals, and superseded rows are
compacted away while the stream runs (see ``feedlens.streaming.totals``).

The capped reports use that counts never decrease. A key outside the current top ten (or
outside the hundred smallest frequent addresses) that did not change cannot overtake the
keys ranked above it, so the new report is the ranking of the previous report together with
the keys that changed in this batch: the work per batch is bounded by the batch, not by the
number of keys ever seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import logs, sketches
from feedlens.streaming import runner
from feedlens.streaming.batches import BatchFolders
from feedlens.streaming.totals import TotalsTable

SIZE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("requests", T.LongType()),
        T.StructField("total_size", T.LongType()),
        T.StructField("avg_size", T.LongType()),
        T.StructField("min_size", T.LongType()),
        T.StructField("max_size", T.LongType()),
    ]
)
CODE_COUNTS_SCHEMA = T.StructType(
    [T.StructField("response_code", T.IntegerType()), T.StructField("requests", T.LongType())]
)
CLIENT_COUNTS_SCHEMA = T.StructType(
    [T.StructField("ip_address", T.StringType()), T.StructField("requests", T.LongType())]
)
ENDPOINT_COUNTS_SCHEMA = T.StructType(
    [T.StructField("endpoint", T.StringType()), T.StructField("requests", T.LongType())]
)


# --- sinks -------------------------------------------------------------------------------

class SizeStatsSink:
    """Publishes the one-row all-time statistics after each non-empty micro-batch."""

    def __init__(self, root: str):
        self.published = BatchFolders(f"{root}/published", SIZE_STATS_SCHEMA)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        if changed.isEmpty():
            return
        self.published.write(logs._with_average(changed), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        latest = self.published.latest(spark)
        if latest.isEmpty():
            empty = spark.createDataFrame([], "content_size BIGINT")
            return logs.content_size_stats(empty)
        return latest


class CodeCountsSink:
    """Publishes the hundred smallest codes of the complete code-count state."""

    def __init__(self, root: str, cap: int = logs.CODE_REPORT_CAP, keep_table: bool = False):
        self.published = BatchFolders(f"{root}/published", CODE_COUNTS_SCHEMA)
        self.table = TotalsTable(f"{root}/table", ["response_code"], CODE_COUNTS_SCHEMA) if keep_table else None
        self.cap = cap

    def __call__(self, state: DataFrame, batch_id: int) -> None:
        state = state.persist()
        try:
            if state.isEmpty():
                return
            if self.table is not None:
                self.table.update(state, batch_id)
            self.published.write(logs.cap_codes(state, self.cap), batch_id)
        finally:
            state.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        return self.published.latest(spark)


class KeyedTotalsSink:
    """Upserts changed keyed totals into a table and keeps a small ranked report.

    ``merge(previous_report, changed)`` returns the new report; it is written every batch
    to ``state`` (so the next batch, or a restart, finds it) and, for a non-empty batch,
    to ``published``. With ``rank=None`` only the upsert table is kept.
    """

    def __init__(self, root: str, key: str, schema: T.StructType,
                 rank: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                 keep_table: bool = True):
        self.key = key
        self.rank = rank
        self.table = TotalsTable(f"{root}/table", [key], schema) if keep_table else None
        self.state = BatchFolders(f"{root}/state", schema)
        self.published = BatchFolders(f"{root}/published", schema)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            empty = changed.isEmpty()
            if self.table is not None and not empty:
                self.table.update(changed, batch_id)
            if self.rank is None:
                return
            spark = changed.sparkSession
            previous = self.state.read(spark, batch_id - 1)
            report = self.rank(previous, changed).persist()
            try:
                self.state.write(report, batch_id)
                if not empty:
                    self.published.write(report, batch_id)
            finally:
                report.unpersist()
        finally:
            changed.unpersist()

    def table_view(self, spark: SparkSession) -> DataFrame:
        return self.table.as_of(spark)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.published.latest(spark)


def _newest(rows: DataFrame, key: str) -> DataFrame:
    """One row per key, the largest total (totals only grow, so that is the newest)."""
    return rows.groupBy(key).agg(F.max("requests").alias("requests"))


def frequent_merge(threshold: int = logs.FREQUENT_THRESHOLD, cap: int | None = logs.CLIENT_REPORT_CAP):
    """Report merge for frequent clients: the ``cap`` smallest addresses over the threshold."""

    def merge(previous: DataFrame, changed: DataFrame) -> DataFrame:
        qualifying = changed.where(F.col("requests") > threshold)
        both = _newest(previous.unionByName(qualifying), "ip_address")
        return logs.frequent_clients(both, threshold, cap, keep_counts=True)

    return merge


def top_merge(key: str, n: int = logs.TOP_ENDPOINTS):
    """Report merge for a top-n by count, ties by key."""

    def merge(previous: DataFrame, changed: DataFrame) -> DataFrame:
        return logs.top_by_count(_newest(previous.unionByName(changed), key), key, n=n)

    return merge


# --- queries -----------------------------------------------------------------------------

def _count(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("requests"))


def start_size_stats(typed: DataFrame, root: str, trigger: dict | None = None) -> tuple[StreamingQuery, SizeStatsSink]:
    sink = SizeStatsSink(root)
    size = F.col("content_size")
    agg = typed.agg(
        F.count(F.lit(1)).alias("requests"), F.sum(size).alias("total_size"),
        F.min(size).alias("min_size"), F.max(size).alias("max_size"),
    )
    return runner.start_totals(agg, "update", sink, f"{root}/checkpoint", "running_size_stats", trigger), sink


def start_code_counts(typed: DataFrame, root: str, trigger: dict | None = None,
                      keep_table: bool = False) -> tuple[StreamingQuery, CodeCountsSink]:
    sink = CodeCountsSink(root, keep_table=keep_table)
    counts = _count(typed, "response_code")
    return runner.start_totals(counts, "complete", sink, f"{root}/checkpoint", "running_code_counts", trigger), sink


def start_client_counts(typed: DataFrame, root: str, trigger: dict | None = None,
                        frequent: bool = False, keep_table: bool = True) -> tuple[StreamingQuery, KeyedTotalsSink]:
    """Per-address totals upserted into ``root/table``; with ``frequent`` also the report."""
    sink = KeyedTotalsSink(root, "ip_address", CLIENT_COUNTS_SCHEMA,
                           frequent_merge() if frequent else None, keep_table)
    name = "running_frequent_clients" if frequent else "running_client_counts"
    return runner.start_totals(_count(typed, "ip_address"), "update", sink, f"{root}/checkpoint", name, trigger), sink


def start_endpoint_counts(typed: DataFrame, root: str, trigger: dict | None = None,
                          top: bool = False, keep_table: bool = True) -> tuple[StreamingQuery, KeyedTotalsSink]:
    """Per-endpoint totals upserted into ``root/table``; with ``top`` also the top ten."""
    sink = KeyedTotalsSink(root, "endpoint", ENDPOINT_COUNTS_SCHEMA,
                           top_merge("endpoint") if top else None, keep_table)
    name = "running_top_endpoints" if top else "running_endpoint_counts"
    return runner.start_totals(_count(typed, "endpoint"), "update", sink, f"{root}/checkpoint", name, trigger), sink


class RunningLogReport:
    """The four reports, each its own query and checkpoint under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.sinks: dict = {}

    def start(self, typed_stream: Callable[[], DataFrame], trigger: dict | None = None) -> list[StreamingQuery]:
        """Start the four queries; ``typed_stream()`` gives a fresh typed stream for each."""
        q1, self.sinks["size"] = start_size_stats(typed_stream(), f"{self.root}/size", trigger)
        q2, self.sinks["code"] = start_code_counts(typed_stream(), f"{self.root}/codes", trigger)
        q3, self.sinks["frequent_client"] = start_client_counts(
            typed_stream(), f"{self.root}/clients", trigger, frequent=True)
        q4, self.sinks["top_endpoint"] = start_endpoint_counts(
            typed_stream(), f"{self.root}/endpoints", trigger, top=True)
        return [q1, q2, q3, q4]

    def result(self, spark: SparkSession) -> DataFrame:
        """The last published reports in (report, item, value) form."""
        if not self.sinks:
            self.sinks = {
                "size": SizeStatsSink(f"{self.root}/size"),
                "code": CodeCountsSink(f"{self.root}/codes"),
                "frequent_client": KeyedTotalsSink(f"{self.root}/clients", "ip_address",
                                                   CLIENT_COUNTS_SCHEMA, frequent_merge()),
                "top_endpoint": KeyedTotalsSink(f"{self.root}/endpoints", "endpoint",
                                                ENDPOINT_COUNTS_SCHEMA, top_merge("endpoint")),
            }
        return (
            logs.size_report_rows(self.sinks["size"].result(spark))
            .unionByName(logs.code_report_rows(self.sinks["code"].result(spark)))
            .unionByName(logs.client_report_rows(self.sinks["frequent_client"].result(spark)))
            .unionByName(logs.endpoint_report_rows(self.sinks["top_endpoint"].result(spark)))
        )


# --- bounded state -----------------------------------------------------------------------

SKETCH_SCHEMA = T.StructType([T.StructField("state", sketches.SKETCH_TYPE)])


class EndpointSketchSink:
    """Running top endpoints from one frequent-items sketch carried from batch to batch.

    The carried state has a fixed size, however many distinct endpoints arrive.
    """

    def __init__(self, root: str, n: int = logs.TOP_ENDPOINTS, tracked: int = sketches.TRACKED_ITEMS):
        self.n = n
        self.tracked = tracked
        self.state = BatchFolders(f"{root}/state", SKETCH_SCHEMA)
        self.published = BatchFolders(f"{root}/published", ENDPOINT_COUNTS_SCHEMA)

    def __call__(self, typed: DataFrame, batch_id: int) -> None:
        spark = typed.sparkSession
        batch = typed.agg(sketches.sketch("endpoint", self.tracked).alias("state"))
        # two rows at most; one partition, because combining fails on a partition without rows
        both = self.state.read(spark, batch_id - 1).unionByName(batch).coalesce(1)
        self.state.write(both.agg(sketches.merged_sketch("state", self.tracked).alias("state")), batch_id)
        if typed.isEmpty():
            return
        items = self.state.read(spark, batch_id).select(F.explode(sketches.sketched_items("state", self.tracked)).alias("i"))
        estimates = items.select(F.col("i.item").alias("endpoint"), F.col("i.count").alias("requests"))
        self.published.write(logs.top_by_count(estimates, "endpoint", n=self.n), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return self.published.latest(spark)


def start_approx_top_endpoints(typed: DataFrame, root: str, trigger: dict | None = None) -> tuple[StreamingQuery, EndpointSketchSink]:
    sink = EndpointSketchSink(root)
    writer = typed.select("endpoint").writeStream.outputMode("append").foreachBatch(sink)
    return runner.start(writer, f"{root}/checkpoint", "approx_running_top_endpoints", trigger), sink
