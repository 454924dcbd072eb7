"""Jobs on hashtags used together and on posts that come too late for event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import posts as post_ops
from feedlens.operators import tags
from feedlens.plans.posts import KEYWORD_FILTER_POSTS
from feedlens.sources import read_table


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many keyword posts use two hashtags together."""
    return tags.hashtag_pairs(post_ops.keyword_filter(read_table(spark, data_dir, "posts")))


def event_time_late_posts(spark: SparkSession, data_dir: str, delay_seconds: int = tags.DELAY_SECONDS) -> DataFrame:
    """Keyword posts that miss event-time windows under a watermark, to choose its delay."""
    return tags.late_posts(post_ops.keyword_filter(read_table(spark, data_dir, "posts")), delay_seconds)


# --- reference SQL (DuckDB) -------------------------------------------------------------

HASHTAG_PAIRS = f"""
WITH t AS (SELECT DISTINCT id, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
           FROM ({KEYWORD_FILTER_POSTS}) WHERE text IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts FROM t a JOIN t b ON a.id = b.id AND a.tag < b.tag GROUP BY 1, 2
"""

EVENT_TIME_LATE_POSTS = f"""
WITH k AS (SELECT *, epoch_us(created_at) AS c, max(epoch_us(created_at)) OVER (
             ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000000 AS mark
           FROM ({KEYWORD_FILTER_POSTS})),
     m AS (SELECT *, CAST((SELECT count(*) FROM range(1, 11) r(i) WHERE c // 30000000 * 30000000 + i * 30000000 <= mark) AS INTEGER) AS missed
           FROM k)
SELECT id, created_at, received_at, epoch_us(received_at) - c AS delay_us, missed AS missed_windows,
       CAST(len(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS BIGINT) AS hashtags
FROM m WHERE missed > 0
"""
