"""Batch jobs over posts and the user list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.text import DEFAULT_KEYWORDS
from feedlens.operators import joins, posts as ops
from feedlens.operators.schema import schema_rows
from feedlens.session import new_run_dir
from feedlens.sources import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.keyword_filter(_posts(spark, data_dir))


def keyword_filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning bmw, volkswagen or audi as whole words, any ASCII case."""
    return _kept(spark, data_dir)


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence with its token position."""
    return ops.extract_hashtags(_posts(spark, data_dir))


def encode_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post as one JSON line with all members, nulls included."""
    return ops.encode_json(_posts(spark, data_dir))


def posts_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.posts_per_language(_posts(spark, data_dir))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_languages(_posts(spark, data_dir))


def post_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.post_preview(_posts(spark, data_dir))


def kept_post_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.posts_per_language(_kept(spark, data_dir))


def hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hashtag_totals(_kept(spark, data_dir))


def hashtags_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hashtags_per_language(_kept(spark, data_dir))


def keyword_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.keyword_mention_counts(_posts(spark, data_dir))


def keyword_candidates(spark: SparkSession, data_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Further keywords worth tracking, with the posts that each would add."""
    return ops.keyword_candidates(_posts(spark, data_dir), keywords)


def reconcile_user_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which post authors the join with the user list finds, nearly finds or misses."""
    return joins.reconcile_handles(read_table(spark, data_dir, "user_list"), _posts(spark, data_dir))


def user_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.user_post_counts(read_table(spark, data_dir, "user_list"), _posts(spark, data_dir))


def users_with_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, view_name: str = "users_with_posts"
) -> DataFrame:
    """Left outer join of the user list to posts, exposed as a SQL view and written out.

    Written under ``output_dir``: ``rows`` (the result) and ``schema`` (path, type, nullable).
    """
    users = read_table(spark, data_dir, "user_list")
    result = joins.users_with_posts(users, _posts(spark, data_dir))
    out = output_dir or new_run_dir(spark, "users_with_posts")
    schema_rows(spark, result.schema).write.mode("errorifexists").parquet(f"{out}/schema")
    result.write.mode("errorifexists").parquet(f"{out}/rows")
    written = spark.read.schema(result.schema).parquet(f"{out}/rows")
    written.createOrReplaceTempView(view_name)
    return spark.table(view_name)


# --- reference SQL (DuckDB) -------------------------------------------------------------
# The post queries stated directly over the ``posts`` and ``user_list`` tables. RE2 has no
# look-behind, so the whole-word rule is written with explicit neighbours, and each keyword
# letter as an ASCII upper/lower pair.

def _ascii_caseless(word: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


def keyword_condition(keywords=("bmw", "volkswagen", "audi"), column: str = "text") -> str:
    alternatives = "|".join(_ascii_caseless(k) for k in keywords)
    return (
        f"coalesce(regexp_matches({column}, "
        f"'(^|[^A-Za-z0-9_])({alternatives})($|[^A-Za-z0-9_])'), false)"
    )


KEYWORD_FILTER_POSTS = f"SELECT * FROM posts WHERE {keyword_condition()}"

_HASHTAGS = """
SELECT id, user, CAST(i - 1 AS INTEGER) AS position, parts[i] AS tag
FROM (SELECT id, user, string_split(text, ' ') AS parts FROM {source} WHERE text IS NOT NULL) p,
     LATERAL (SELECT unnest(generate_series(1, len(p.parts))) AS i)
WHERE starts_with(parts[i], '#')
"""

EXTRACT_HASHTAGS = "SELECT id, position, tag FROM (" + _HASHTAGS.format(source="posts") + ")"

_KEPT_HASHTAGS = _HASHTAGS.format(source=f"({KEYWORD_FILTER_POSTS})")

POSTS_PER_LANGUAGE = "SELECT user.lang AS lang, count(*) AS posts FROM posts GROUP BY 1"

TOP_LANGUAGES = """
SELECT user.lang AS lang, count(*) AS posts FROM posts GROUP BY 1
ORDER BY posts DESC, lang ASC NULLS LAST LIMIT 50
"""

POST_PREVIEW = """
SELECT id, user.lang AS lang, user.name AS name, text FROM posts ORDER BY id LIMIT 100
"""

KEPT_POST_LANGUAGES = f"""
SELECT user.lang AS lang, count(*) AS posts FROM ({KEYWORD_FILTER_POSTS}) GROUP BY 1
"""

HASHTAG_TOTALS = f"""
SELECT tag, count(*) AS occurrences, count(DISTINCT id) AS posts FROM ({_KEPT_HASHTAGS}) GROUP BY tag
"""

HASHTAGS_PER_LANGUAGE = f"""
SELECT lang, tag, occurrences FROM (
  SELECT lang, tag, occurrences,
         row_number() OVER (PARTITION BY lang ORDER BY occurrences DESC, tag) AS r
  FROM (SELECT user.lang AS lang, tag, count(*) AS occurrences FROM ({_KEPT_HASHTAGS}) GROUP BY 1, 2))
WHERE r <= 10
"""

KEYWORD_MENTION_COUNTS = " UNION ALL ".join(
    f"SELECT '{k}' AS keyword, count(*) FILTER (WHERE {keyword_condition((k,))}) AS posts FROM posts"
    for k in ("audi", "bmw", "volkswagen")
)

USERS_WITH_POSTS = """
SELECT u.screenName, u.realName, p.id, p.created_at, p.received_at, p.text, p.user
FROM user_list u LEFT JOIN posts p ON u.screenName = p.user.screenName
"""

USER_POST_COUNTS = """
SELECT h.screenName, count(p.id) AS posts, count(DISTINCT p.id) AS distinct_posts
FROM (SELECT DISTINCT screenName FROM user_list WHERE screenName IS NOT NULL) h
LEFT JOIN posts p ON h.screenName = p.user.screenName
GROUP BY h.screenName
"""


def post_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per bucket of delivery delay (received_at minus created_at)."""
    return ops.arrival_delays(_posts(spark, data_dir), "created_at", "received_at")


POST_ARRIVAL_DELAYS = """
WITH d AS (SELECT epoch_us(received_at) - epoch_us(created_at) AS us FROM posts),
b AS (SELECT CASE WHEN us <= 0 THEN 0 WHEN us <= 30e6 THEN 30 WHEN us <= 60e6 THEN 60
                  WHEN us <= 300e6 THEN 300 WHEN us <= 900e6 THEN 900 WHEN us <= 2400e6 THEN 2400
                  WHEN us <= 3600e6 THEN 3600 END AS upper_seconds, us IS NULL AS unknown FROM d)
SELECT CAST(upper_seconds AS INTEGER) AS upper_seconds, unknown, count(*) AS rows,
       count(*) / sum(count(*)) OVER () AS share
FROM b GROUP BY upper_seconds, unknown
"""

_LOWER_ASCII = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

KEYWORD_CANDIDATES = f"""
WITH p AS (SELECT DISTINCT ON (id) id, text, {keyword_condition()} AS kept FROM posts),
     w AS (SELECT DISTINCT id, kept, unnest(regexp_extract_all({_LOWER_ASCII.format("text")}, '[A-Za-z0-9_\\x{{80}}-\\x{{10FFFF}}]+')) AS word FROM p)
SELECT word, count(*) FILTER (WHERE kept) AS kept_posts, count(*) FILTER (WHERE NOT kept) AS new_posts
FROM w WHERE NOT {keyword_condition(column="word")} GROUP BY word HAVING kept_posts > 0
"""

RECONCILED_HANDLES = f"""
WITH a AS (SELECT "user".screenName AS s, count(DISTINCT id) AS posts FROM posts WHERE s IS NOT NULL GROUP BY s),
     f AS (SELECT s, posts, (SELECT min(screenName) FROM user_list u WHERE u.screenName = a.s) AS exact,
                  (SELECT min(screenName) FROM user_list u
                   WHERE {_LOWER_ASCII.format("trim(u.screenName, ' ')")} = {_LOWER_ASCII.format("trim(a.s, ' ')")}) AS near FROM a)
SELECT s AS "screenName", posts, CASE WHEN exact IS NOT NULL THEN 'exact' WHEN near IS NOT NULL THEN 'similar' ELSE 'none' END AS status,
       coalesce(exact, near) AS listed_as
FROM f
"""
