"""Joining the user list to posts by author handle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import lower_ascii


def users_with_posts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Left outer join of users to posts on ``screenName == user.screenName``.

    Computed as an inner join plus the users without any post, which is the same rows as
    the outer join but lets adaptive execution handle the skewed side (a handle may write a
    large share of posts): it broadcasts a user list that turns out small and splits skewed
    partitions otherwise, which it can't do for the inner side of an outer join. Users without
    posts come from an anti join against the distinct handles, which removes the skew before
    the shuffle. Nulls never match.
    """
    user_cols = users.columns
    post_cols = posts.columns
    handle = F.col("user.screenName")
    keyed_posts = posts.withColumn("_handle", handle)
    matched = users.join(keyed_posts, users["screenName"] == keyed_posts["_handle"], "inner").select(
        *[users[c] for c in user_cols], *[keyed_posts[c] for c in post_cols]
    )
    handles = posts.select(handle.alias("_handle")).where(F.col("_handle").isNotNull()).distinct()
    lonely = users.join(handles, users["screenName"] == handles["_handle"], "left_anti")
    padded = lonely.select(
        *user_cols, *[F.lit(None).cast(posts.schema[c].dataType).alias(c) for c in post_cols]
    )
    return matched.unionByName(padded)


def user_post_counts(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Posts and distinct post ids per listed handle, zero for handles without posts."""
    per_id = (
        posts.select(F.col("user.screenName").alias("screenName"), "id")
        .where(F.col("screenName").isNotNull())
        .groupBy("screenName", "id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_handle = per_id.groupBy("screenName").agg(
        F.sum("n").cast("bigint").alias("posts"), F.count(F.lit(1)).alias("distinct_posts")
    )
    handles = users.select("screenName").where(F.col("screenName").isNotNull()).distinct()
    return handles.join(per_handle, "screenName", "left").select(
        "screenName",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("distinct_posts", F.lit(0)).cast("bigint").alias("distinct_posts"),
    )


def reconcile_handles(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Each author handle in posts, its distinct posts, and how the user list holds it.

    ``status`` is 'exact', 'similar' (equal but for A-Z case and outer spaces) or 'none', and
    ``listed_as`` the handle in the list, the first of several similar ones. Posts are counted per
    handle before the joins, so an author of very many posts is no hot key.
    """
    similar = lambda handle: lower_ascii(F.trim(handle))
    authors = posts.select(F.col("user.screenName").alias("screenName"), "id").where(F.col("screenName").isNotNull()).distinct()
    authors = authors.groupBy("screenName").agg(F.count("id").alias("posts")).withColumn("_similar", similar(F.col("screenName")))
    listed = users.select(F.col("screenName").alias("_exact")).where(F.col("_exact").isNotNull()).distinct()
    first = listed.groupBy(similar(F.col("_exact")).alias("_similar")).agg(F.min("_exact").alias("_first"))
    found = authors.join(first, "_similar", "left").join(listed, F.col("screenName") == F.col("_exact"), "left")
    status = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_first").isNotNull(), "similar").otherwise("none")
    return found.select("screenName", "posts", status.alias("status"), F.coalesce("_exact", "_first").alias("listed_as"))
