"""The post archive rewritten as one folder per hour, with each post once.

A compaction takes the batches that arrived since the last one. It rewrites only the hours that gain
or lose a post, in a new version folder, and then writes an index of all hours with the version that
holds each. Readers follow the newest index, so an interrupted compaction never shows, and the next
one takes its place. Folders of earlier versions and the batch folders stay as they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.streaming.archive import archived_lines
from feedlens.streaming.batches import BATCH_ID

#: Folder of posts without an arrival time.
NO_HOUR = "none"
_INDEX = f"hour STRING, version BIGINT, {BATCH_ID} BIGINT"


class HourlyArchive:
    """The compacted archive in ``root``. Only one compaction may run at a time."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _index(self, spark: SparkSession) -> tuple[int, DataFrame]:
        """The newest version, -1 before the first, and its index."""
        try:
            indexes = spark.read.schema(f"{_INDEX}, written BIGINT").parquet(f"{self.root}/index")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, spark.createDataFrame([], _INDEX)
        newest = indexes.agg(F.max("written")).head()[0]
        return (-1 if newest is None else newest), indexes.where(F.col("written") == newest).drop("written")

    def _lines(self, spark: SparkSession, version: int, index: DataFrame) -> DataFrame:
        schema = "json STRING, version BIGINT, hour STRING"
        if version < 0:
            return spark.createDataFrame([], schema).select(_post_id("json"), "hour", "json")
        lines = spark.read.schema(schema).text(f"{self.root}/lines")
        return lines.join(index.select("version", "hour"), ["version", "hour"]).select(_post_id("json"), "hour", "json")

    def read(self, spark: SparkSession) -> DataFrame:
        """(id, hour, json) for every post; no rows before the first compaction."""
        return self._lines(spark, *self._index(spark)).withColumn("hour", F.nullif("hour", F.lit(NO_HOUR)))

    def add_batches(self, spark: SparkSession, archive: str, through: int | None = None) -> None:
        """Take in the batches of ``archive`` up to ``through`` that are not yet in; they must be complete.

        Of several lines with the same id the one that arrived first stays, and of those the first in
        code-point order, so it doesn't matter which batches come together. No time comes before any time.
        """
        version, index = self._index(spark)
        done = index.agg(F.max(BATCH_ID)).head()[0]
        batches = archived_lines(spark, archive).where(F.col(BATCH_ID) > (-1 if done is None else done))
        if through is not None:
            batches = batches.where(F.col(BATCH_ID) <= through)
        last = batches.agg(F.max(BATCH_ID)).head()[0]
        if last is None:
            return
        new = batches.where(F.col(BATCH_ID) <= last).select(_post_id("value"), _hour("value"), F.col("value").alias("json"))
        old = self._lines(spark, version, index)
        version += 1

        ids = new.select(F.col("id").alias("new_id")).distinct()
        moved = old.join(ids, F.col("id").eqNullSafe(F.col("new_id")), "left_semi")
        changed_path = f"{self.root}/changed/written={version}"
        new.select("hour").unionByName(moved.select("hour")).distinct().write.mode("overwrite").parquet(changed_path)
        changed = spark.read.schema("hour STRING").parquet(changed_path)

        lines = new.unionByName(old.join(changed, "hour", "left_semi"))
        first = F.min(F.struct(F.get_json_object("json", "$.received_at").alias("at"), "hour", "json")).alias("first")
        once = lines.groupBy("id").agg(first).select("first.hour", "first.json")
        # Rebalancing joins small partitions and splits a busy hour, by size.
        once.hint("rebalance", "hour").write.mode("overwrite").partitionBy("hour").text(f"{self.root}/lines/version={version}")

        kept = index.join(changed, "hour", "left_anti").select("hour", "version")
        entries = kept.unionByName(changed.select("hour", F.lit(version).cast("long").alias("version")))
        entries.withColumn(BATCH_ID, F.lit(last).cast("long")).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/index/written={version}")


def _post_id(line: str):
    return F.get_json_object(line, "$.id").cast("bigint").alias("id")


def _hour(line: str):
    """The UTC hour of arrival, such as 2026-05-14-09; archived times are ISO-8601 in UTC."""
    return F.coalesce(F.replace(F.left(F.get_json_object(line, "$.received_at"), F.lit(13)), F.lit("T"), F.lit("-")), F.lit(NO_HOUR)).alias("hour")
