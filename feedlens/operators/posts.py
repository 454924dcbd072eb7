"""Post operators: keyword filter, hashtags, language profiles, JSON encoding, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import DEFAULT_KEYWORDS, keyword_pattern, mentions_any, space_tokens, words

POST_COLUMNS = ("id", "created_at", "received_at", "text", "user")
TOP_LANGUAGES = 50
PREVIEW_ROWS = 100
TOP_TAGS = 10


def keyword_filter(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Posts whose text mentions any keyword as a whole word, ignoring ASCII case."""
    return posts.where(mentions_any(F.col("text"), keywords))


def keyword_candidates(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Words of posts that mention a keyword, with the number of those posts and of all others they are in.

    Rows with the same id count once. Words that mention a keyword themselves are left out, so there
    are no candidates if no keywords are given.
    """
    once = posts.select("id", "text").dropDuplicates(["id"])
    each = once.select(mentions_any(F.col("text"), keywords).alias("kept"), F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    counts = each.groupBy("word").agg(F.count_if("kept").alias("kept_posts"), F.count_if(~F.col("kept")).alias("new_posts"))
    return counts.where((F.col("kept_posts") > 0) & ~mentions_any(F.col("word"), keywords))


def extract_hashtags(posts: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """One row per hashtag occurrence: tokens split at single spaces that start with '#'.

    ``position`` is the token's 0-based index among all tokens, empty ones included.
    """
    exploded = posts.select(*keep, F.posexplode(space_tokens(F.col("text"))).alias("position", "tag"))
    return exploded.where(F.col("tag").startswith("#")).select(
        *keep, F.col("position").cast("int").alias("position"), "tag"
    )


def posts_per_language(posts: DataFrame) -> DataFrame:
    """Posts per author profile language; a null user or lang is one null group."""
    return posts.groupBy(F.col("user.lang").alias("lang")).agg(F.count(F.lit(1)).alias("posts"))


def top_languages(posts: DataFrame, n: int = TOP_LANGUAGES) -> DataFrame:
    """The ``n`` languages with most posts, ties by lang, the null group last."""
    return posts_per_language(posts).orderBy(F.desc("posts"), F.asc_nulls_last("lang")).limit(n)


def post_preview(posts: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Language, author name and text of the ``n`` posts with the smallest ids."""
    return posts.select(
        "id", F.col("user.lang").alias("lang"), F.col("user.name").alias("name"), "text"
    ).orderBy("id").limit(n)


def encode_json(posts: DataFrame) -> DataFrame:
    """Each post as one JSON object line with every member, nulls written as JSON null.

    Timestamps are ISO-8601 in UTC with microseconds, whatever the session time zone.
    """
    options = {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    return posts.select("id", F.to_json(F.struct(*POST_COLUMNS), options).alias("json"))


def hashtag_totals(posts: DataFrame) -> DataFrame:
    """Occurrences and distinct posts per tag.

    Counted per (tag, id) first and then per tag, so both shuffles pre-aggregate on the map
    side and a very common tag never sends one row per occurrence to a single task.
    """
    per_post = extract_hashtags(posts).groupBy("tag", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("tag").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("posts")
    )


def top_per_group(counts: DataFrame, group: str, key: str, count_col: str, n: int) -> DataFrame:
    """The ``n`` keys with the highest counts in each group, ties by key.

    Spark plans this rank filter with a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.desc(count_col), F.asc(key))
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def hashtags_per_language(posts: DataFrame, n: int = TOP_TAGS) -> DataFrame:
    """The ``n`` most used tags for each author language."""
    tags = extract_hashtags(posts.withColumn("lang", F.col("user.lang")), keep=("lang",))
    counts = tags.groupBy("lang", "tag").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_per_group(counts, "lang", "tag", "occurrences", n)


def keyword_mention_counts(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Posts mentioning each keyword, keywords in lower case, zero when unmatched.

    One pass with one literal pattern per keyword and a single global aggregate; the
    unpivot runs on the one-row result.
    """
    names = sorted({k.lower() for k in keywords})
    text = F.col("text")
    aggs = [
        F.count(F.when(F.coalesce(text.rlike(keyword_pattern([k])), F.lit(False)), 1)).alias(f"k{i}")
        for i, k in enumerate(names)
    ]
    if not names:
        return posts.sparkSession.createDataFrame([], "keyword STRING, posts BIGINT")
    row = posts.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("posts")) for i, k in enumerate(names)])
    return row.select(F.explode(pairs).alias("p")).select("p.keyword", "p.posts")


# Upper bounds, in seconds, of the arrival-delay buckets; the last bucket is open.
DELAY_BUCKETS = (0, 30, 60, 300, 900, 2400, 3600)


def arrival_delays(df: DataFrame, event_time: str, arrival_time: str) -> DataFrame:
    """Rows per bucket of arrival delay (arrival minus event time), to size a watermark.

    ``upper_seconds`` is the bucket's inclusive upper bound (null for the open last bucket,
    or when the event time is unknown, then with a null ``delay`` flag); ``rows`` counts rows
    and ``share`` is their fraction of all rows. A negative delay falls in the first bucket.
    """
    delay = F.unix_micros(F.col(arrival_time)) - F.unix_micros(F.col(event_time))
    bucket = F.lit(None).cast("int")
    for upper in reversed(DELAY_BUCKETS):
        bucket = F.when(delay <= F.lit(upper * 1_000_000), F.lit(upper)).otherwise(bucket)
    counted = df.select(bucket.alias("upper_seconds"), delay.isNull().alias("unknown")).groupBy(
        "upper_seconds", "unknown"
    ).agg(F.count(F.lit(1)).alias("rows"))
    total = Window.partitionBy()
    return counted.select(
        "upper_seconds", "unknown", "rows",
        (F.col("rows") / F.sum("rows").over(total)).alias("share"),
    )
