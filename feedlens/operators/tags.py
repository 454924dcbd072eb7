"""Hashtags used together, and posts that event-time windows miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import space_tokens

#: Tags of one post that are paired with each other in one step.
TAG_BLOCK = 64

WINDOW_SECONDS = 300
SLIDE_SECONDS = 30
DELAY_SECONDS = 30
_SECOND = 1_000_000


def tags_of(text: Column) -> Column:
    """The hashtags of a text in order, as an array: tokens between single spaces that start with '#'."""
    return F.filter(space_tokens(text), lambda t: t.startswith("#"))


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Number of distinct posts per pair of hashtags, the first in code-point order as ``tag_a``.

    A post's tags are cut into blocks, and two blocks are paired at a time. The pairs of a post with
    many tags so spread over the cluster instead of growing in one task.
    """
    tags = F.array_sort(F.array_distinct(tags_of(F.col("text"))))
    once = posts.select("id", tags.alias("tags")).where(F.size("tags") > 1).dropDuplicates(["id"])
    blocks = F.expr(f"transform(sequence(0, (size(tags) - 1) div {TAG_BLOCK}), i -> slice(tags, int(i * {TAG_BLOCK} + 1), {TAG_BLOCK}))")
    cut = once.select("id", blocks.alias("blocks"))
    few = cut.where(F.size("blocks") == 1).select(F.col("blocks")[0].alias("left"), F.col("blocks")[0].alias("right"))
    many = cut.where(F.size("blocks") > 1).select("id", "blocks", F.posexplode("blocks").alias("i", "left"))
    many = many.select("id", "i", "left", F.posexplode(F.expr("slice(blocks, i + 1, size(blocks))")).alias("j", "right"))
    pairs = few.unionByName(many.repartition("id", "i", "j").select("left", "right"))
    each = pairs.select(F.explode("left").alias("tag_a"), "right").select("tag_a", F.explode("right").alias("tag_b")).where("tag_a < tag_b")
    return each.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def newest_before(rows: DataFrame, time: str, value: str, span_seconds: int = 10) -> DataFrame:
    """``rows`` with ``newest``: the largest ``value`` among rows with a strictly earlier ``time``.

    Both are timestamps, and ``newest`` is in microseconds. The maximum runs within spans of time.
    Each span takes over the maximum of those before it, which is found in the same way over days of
    spans, and at last over one row a day.
    """
    at, seen = F.unix_micros(time), F.unix_micros(value)
    keyed = rows.withColumn("_at", at).withColumn("_seen", seen).withColumn("_span", F.floor(F.col("_at") / (span_seconds * _SECOND)))
    spans = keyed.groupBy("_span").agg(F.max("_seen").alias("most")).withColumn("_day", F.floor(F.col("_span") * span_seconds / 86_400))
    days = spans.groupBy("_day").agg(F.max("most").alias("most"))
    earlier = F.max("most").over(Window.partitionBy(F.lit(0)).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("_day", earlier.alias("from_days"))
    within = F.max("most").over(Window.partitionBy("_day").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1))
    carried = spans.withColumn("from_spans", within).join(days, "_day").select("_span", F.greatest("from_days", "from_spans").alias("_carried"))
    inside = F.max("_seen").over(Window.partitionBy("_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1))
    out = keyed.withColumn("_inside", inside).join(carried, "_span")
    return out.withColumn("newest", F.greatest("_carried", "_inside")).drop("_at", "_seen", "_span", "_inside", "_carried")


def late_posts(posts: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Posts that arrive after a window of their creation time was closed, and how many they miss.

    The watermark of a post is the newest creation time among posts that arrived earlier, less the
    delay. A window is closed once its end is at or before the watermark.
    """
    rows = posts.select("id", "created_at", "received_at", F.size(tags_of(F.col("text"))).cast("long").alias("hashtags"))
    rows = newest_before(rows.where("created_at is not null and received_at is not null"), "received_at", "created_at")
    rows = rows.where("newest is not null")
    created, slide = F.unix_micros("created_at"), SLIDE_SECONDS * _SECOND
    start = F.floor(created / slide) * slide
    closed = F.floor((F.col("newest") - delay_seconds * _SECOND - start) / slide)
    missed = F.least(closed, F.lit(WINDOW_SECONDS // SLIDE_SECONDS)).cast("int")
    return rows.withColumn("missed_windows", missed).where("missed_windows > 0").select(
        "id", "created_at", "received_at", (F.unix_micros("received_at") - created).alias("delay_us"), "missed_windows",
        F.greatest("hashtags", F.lit(0)).cast("long").alias("hashtags"))
