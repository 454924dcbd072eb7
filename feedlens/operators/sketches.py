"""Bounded-memory estimates: distinct counts and frequent items.

Frequent items use Spark's ``approx_top_k`` sketches, which are built map-side and merged. A sketch
that tracks ``tracked`` items reports counts that are never too low and at most
``2.625 / tracked`` of all rows too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Items per sketch: counts are over by less than N / 2000.
TRACKED_ITEMS = 6144
DISTINCT_RSD = 0.01

# A stored sketch of strings, as approx_top_k_accumulate returns it.
SKETCH_TYPE = T.StructType(
    [
        T.StructField("sketch", T.BinaryType()),
        T.StructField("maxItemsTracked", T.IntegerType()),
        T.StructField("itemDataType", T.StringType()),
        T.StructField("itemDataTypeDDL", T.StringType()),
    ]
)


def approx_distinct(df: DataFrame, key: str, name: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct values of ``key`` (about 1 % error)."""
    return df.agg(F.approx_count_distinct(key, rsd=DISTINCT_RSD).cast("bigint").alias(name))


def sketch(key: str, tracked: int = TRACKED_ITEMS) -> Column:
    """Aggregate: the frequent-items sketch of the column ``key``."""
    return F.expr(f"approx_top_k_accumulate(`{key}`, {tracked})")


def merged_sketch(state: str, tracked: int = TRACKED_ITEMS) -> Column:
    """Aggregate: one sketch for all those in the column ``state``."""
    return F.expr(f"approx_top_k_combine(`{state}`, {tracked})")


def sketched_items(state: str, tracked: int = TRACKED_ITEMS) -> Column:
    """(item, count) structs of every item that a sketch surely holds."""
    return F.expr(f"approx_top_k_estimate(`{state}`, {tracked})")


def frequent_items(df: DataFrame, key: str, count_name: str, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The key, its estimated count and ``total``, the number of all rows, for each frequent key."""
    found = df.agg(sketch(key, tracked).alias("state"), F.count(F.lit(1)).alias("total"))
    return found.select(F.explode(sketched_items("state", tracked)).alias("i"), "total").select(
        F.col("i.item").alias(key), F.col("i.count").alias(count_name), "total")


def approx_top(df: DataFrame, key: str, count_name: str, n: int = 10, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The ``n`` keys with the highest estimated counts, ties by key."""
    items = frequent_items(df, key, count_name, tracked).drop("total")
    return items.orderBy(F.desc(count_name), F.asc(key)).limit(n)


def approx_heavy_hitters(df: DataFrame, key: str, count_name: str, share: float = 0.01,
                         tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Keys whose estimated count is above ``share`` of all rows; no key above the share is missing."""
    return frequent_items(df, key, count_name, tracked).where(F.col(count_name) > share * F.col("total")).drop("total")
