"""Trending hashtags over sliding windows of a post stream.

Windows are ``[start, start + 5 minutes)`` with starts on multiples of 30 seconds since the
epoch, so each occurrence falls in ten windows. Time is the column the caller names: the
arrival time (``received_at``, ``arrived_at``) for the trending report, or the creation time
for the event-time variant, where the watermark drops rows that arrive too late.

Exact counts are a streaming aggregation by (window, tag) with a watermark on the time
column, in update mode, so Spark's state store holds only the windows still open and evicts
the rest. The ``foreachBatch`` sink receives the changed (window, tag) totals. A window's
counts only grow, so its new top ten is the ranking of its previous top ten together with
its changed tags; the sink carries the top ten of the open windows from batch to batch in a
per-batch folder and publishes, after each non-empty batch, the top ten of every window the
batch touched. A window is dropped from the carried state once its end is at or before the
latest window start seen minus the watermark delay: Spark's own watermark is at least that
far on, so the window can never change again.

The bounded-memory variant keeps one frequent-items sketch per window instead of exact totals
(see ``feedlens.operators.sketches``).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.text import DEFAULT_KEYWORDS
from feedlens.operators import posts as post_ops
from feedlens.operators import sketches
from feedlens.streaming import runner
from feedlens.streaming.batches import BatchFolders

WINDOW = "5 minutes"
SLIDE = "30 seconds"
WINDOW_SECONDS = 300
SLIDE_SECONDS = 30
#: Live runs publish once a slide.
TIMER = {"processingTime": SLIDE}
DELAY = "30 seconds"
DELAY_SECONDS = 30
TOP_TAGS = 10
# Tags per window's sketch: counts are over by less than 1 % of the window's occurrences.
WINDOW_ITEMS = 768

TREND_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("tag", T.StringType()),
        T.StructField("occurrences", T.LongType()),
    ]
)

SKETCH_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("state", sketches.SKETCH_TYPE)])


def tag_occurrences(posts: DataFrame, time_col: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """(time, tag) per hashtag occurrence of posts that mention a keyword.

    The keyword filter runs before the split, so most rows never reach the explode.
    """
    kept = post_ops.keyword_filter(posts.select(time_col, "text"), keywords)
    return post_ops.extract_hashtags(kept, keep=(time_col,)).select(time_col, "tag")


def windowed_counts(occurrences: DataFrame, time_col: str, delay: str | None = DELAY) -> DataFrame:
    """(window_start, window_end, tag, occurrences) for every window and tag with a count."""
    if delay:
        occurrences = occurrences.withWatermark(time_col, delay)
    counted = occurrences.groupBy(F.window(time_col, WINDOW, SLIDE).alias("w"), "tag").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "occurrences"
    )


def window_starts(t: Column) -> Column:
    """The ten window starts whose windows contain ``t``, as an array."""
    last = F.timestamp_seconds(F.floor(F.unix_seconds(t) / SLIDE_SECONDS) * SLIDE_SECONDS)
    first = last - F.expr(f"INTERVAL {WINDOW_SECONDS - SLIDE_SECONDS} SECONDS")
    return F.sequence(first, last, F.expr(f"INTERVAL {SLIDE_SECONDS} SECONDS"))


def _top(counts: DataFrame, count_col: str, n: int) -> DataFrame:
    return post_ops.top_per_group(counts, "window_start", "tag", count_col, n)


def _touched(rows: DataFrame, changed: DataFrame) -> DataFrame:
    return rows.join(changed.select("window_start").distinct(), "window_start", "left_semi")


class WindowTopSink:
    """Carries open windows' top ``n`` and publishes the windows each batch touched.

    With ``keep_counts`` it also writes every changed (window, tag) total to ``counts``, an
    upsert table of the complete windowed counts.
    """

    def __init__(self, root: str, n: int = TOP_TAGS, delay_seconds: int = DELAY_SECONDS,
                 keep_counts: bool = False, rank: bool = True):
        self.n = n
        self.delay_seconds = delay_seconds
        self.rank = rank
        self.counts = BatchFolders(f"{root}/counts", TREND_SCHEMA) if keep_counts else None
        self.state = BatchFolders(f"{root}/state", TREND_SCHEMA)
        self.published = BatchFolders(f"{root}/published", TREND_SCHEMA)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.select(*TREND_SCHEMA.fieldNames()).persist()
        try:
            empty = changed.isEmpty()
            if self.counts is not None and not empty:
                self.counts.write(changed, batch_id)
            if not self.rank:
                return
            spark = changed.sparkSession
            previous = self.state.read(spark, batch_id - 1)
            merged = previous.unionByName(changed).groupBy("window_start", "window_end", "tag").agg(
                F.max("occurrences").alias("occurrences")
            )
            ranked = _top(merged, "occurrences", self.n).persist()
            try:
                latest = ranked.agg(F.max("window_start")).first()[0]
                still_open = ranked
                if latest is not None:
                    horizon = F.lit(latest) - F.expr(f"INTERVAL {self.delay_seconds} SECONDS")
                    still_open = ranked.where(F.col("window_end") > horizon)
                self.state.write(still_open, batch_id)
                if not empty:
                    self.published.write(_touched(ranked, changed), batch_id)
            finally:
                ranked.unpersist()
        finally:
            changed.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        """Each window's last published top ``n``."""
        return self.published.latest_per_group(spark, ["window_start"])

    def counts_view(self, spark: SparkSession) -> DataFrame:
        """The final count of every (window, tag)."""
        return self.counts.latest_per_key(spark, ["window_start", "tag"]).select(*TREND_SCHEMA.fieldNames())


def start_trending(posts: DataFrame, time_col: str, root: str, trigger: dict | None = None,
                   keywords: Sequence[str] = DEFAULT_KEYWORDS, delay: str = DELAY,
                   delay_seconds: int = DELAY_SECONDS, keep_counts: bool = False, rank: bool = True,
                   name: str = "trending_hashtags") -> tuple[StreamingQuery, WindowTopSink]:
    """Start the exact windowed hashtag counts and their per-window top ten."""
    sink = WindowTopSink(root, delay_seconds=delay_seconds, keep_counts=keep_counts, rank=rank)
    counts = windowed_counts(tag_occurrences(posts, time_col, keywords), time_col, delay)
    return runner.start_totals(counts, "update", sink, f"{root}/checkpoint", name, trigger), sink


# --- bounded per-window state -----------------------------------------------------------

class WindowSketchSink:
    """One frequent-tags sketch per open window, carried from batch to batch.

    Each batch sketches its occurrences per window, map-side first, and merges them into the
    carried sketches, so a window's state has a fixed size however many tags it sees.
    """

    def __init__(self, root: str, n: int = TOP_TAGS, tracked: int = WINDOW_ITEMS, delay_seconds: int = DELAY_SECONDS):
        self.n = n
        self.tracked = tracked
        self.delay_seconds = delay_seconds
        self.state = BatchFolders(f"{root}/state", SKETCH_SCHEMA)
        self.published = BatchFolders(f"{root}/published", TREND_SCHEMA)

    def __call__(self, occurrences: DataFrame, batch_id: int) -> None:
        spark = occurrences.sparkSession
        previous = self.state.read(spark, batch_id - 1)
        rows = occurrences.select(F.explode(window_starts(F.col("t"))).alias("window_start"), "tag")
        latest_before = previous.agg(F.max("window_start")).first()[0]
        if latest_before is not None:  # windows already closed take no more rows, as with a watermark
            rows = rows.where(F.col("window_start") > self._closed(latest_before))
        batch = rows.groupBy("window_start").agg(sketches.sketch("tag", self.tracked).alias("state")).persist()
        merged = previous.unionByName(batch).groupBy("window_start").agg(
            sketches.merged_sketch("state", self.tracked).alias("state")).persist()
        try:
            latest = merged.agg(F.max("window_start")).first()[0]
            still_open = merged if latest is None else merged.where(F.col("window_start") > self._closed(latest))
            self.state.write(still_open, batch_id)
            if latest is None or batch.isEmpty():
                return
            items = _touched(merged, batch).select(
                "window_start", F.explode(sketches.sketched_items("state", self.tracked)).alias("i"))
            estimates = items.select(
                "window_start", (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")).alias("window_end"),
                F.col("i.item").alias("tag"), F.col("i.count").alias("occurrences"))
            self.published.write(_top(estimates, "occurrences", self.n), batch_id)
        finally:
            merged.unpersist()
            batch.unpersist()

    def _closed(self, latest_start: datetime) -> Column:
        """The last start of a window that has closed once a window starts at ``latest_start``."""
        return F.lit(latest_start) - F.expr(f"INTERVAL {self.delay_seconds + WINDOW_SECONDS} SECONDS")

    def result(self, spark: SparkSession) -> DataFrame:
        return self.published.latest_per_group(spark, ["window_start"])


def start_approx_trending(posts: DataFrame, time_col: str, root: str, trigger: dict | None = None,
                          keywords: Sequence[str] = DEFAULT_KEYWORDS) -> tuple[StreamingQuery, WindowSketchSink]:
    """Start the bounded-memory trending query; it keeps no Spark state of its own."""
    sink = WindowSketchSink(root)
    occurrences = tag_occurrences(posts, time_col, keywords).select(F.col(time_col).alias("t"), "tag")
    writer = occurrences.writeStream.outputMode("append").foreachBatch(sink)
    return runner.start(writer, f"{root}/checkpoint", "approx_trending_hashtags", trigger), sink
