"""Streaming sources.

Production feeds land as files in a folder (log shippers, feed collectors); a file stream
with a fixed schema replays from its checkpoint and scales with the number of files. A
socket source is possible with ``spark.readStream.format("socket")`` but cannot replay, so
no job here depends on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over files landing in ``path``, oldest file first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def time_slices(df: DataFrame, time_col: str, parts: int) -> list:
    """``parts`` filters that cut ``df`` into consecutive, equally long spans of ``time_col``.

    Rows with a null time fall in the first span. One aggregate finds the bounds.
    """
    lo, hi = df.agg(F.min(time_col), F.max(time_col)).first()
    t = F.col(time_col)
    if lo is None or parts <= 1 or hi == lo:
        return [F.lit(True)]
    step = (hi - lo) / parts
    edges = [lo + step * i for i in range(1, parts)]
    slices = []
    for i in range(parts):
        cond = F.lit(True)
        if i > 0:
            cond = cond & (t >= F.lit(edges[i - 1]))
        if i < parts - 1:
            cond = cond & (t < F.lit(edges[i]))
        if i == 0:
            cond = cond | t.isNull()
        slices.append(cond)
    return slices


def land_slices(df: DataFrame, slices: list, landing_dir: str) -> None:
    """Append each slice of ``df`` to ``landing_dir`` in turn.

    Each slice is its own write, so its files are newer than those of the slice before and a
    file stream over ``landing_dir`` takes them in slice order. The filters reach the parquet
    scan, which skips row groups outside the span.
    """
    for cond in slices:
        df.where(cond).write.mode("append").parquet(landing_dir)


def replay_in_order(df: DataFrame, time_col: str, landing_dir: str, parts: int = 4) -> None:
    """Publish a table to a landing folder in ``parts`` consecutive spans of ``time_col``.

    This is how a stored table (a backfill, or a day of shipped lines) is fed through the same
    streaming jobs that read live files: a file stream over ``landing_dir`` then sees the
    rows in time order, span by span.
    """
    land_slices(df, time_slices(df, time_col, parts), landing_dir)
