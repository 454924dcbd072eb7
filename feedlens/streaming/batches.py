"""Per-micro-batch output folders.

A ``foreachBatch`` sink writes batch ``N`` to ``<root>/batch_id=N`` with overwrite, so a
micro-batch that Spark replays after a failure replaces its own folder instead of adding a
second copy. Readers see ``batch_id`` as a partition column. Small running state that a
sink carries from batch to batch (a capped report, a bounded summary) is kept the same way:
batch ``N`` reads the folder of batch ``N - 1`` and writes its own, which makes the chain
restart-safe without any driver-side memory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ID = "batch_id"


class BatchFolders:
    """Folders ``<root>/batch_id=N`` of one table, one per micro-batch."""

    def __init__(self, root: str, schema: T.StructType, fmt: str = "parquet"):
        self.root = root.rstrip("/")
        self.schema = schema
        self.fmt = fmt

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH_ID}={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write (or, on replay, replace) the folder of ``batch_id``."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").format(self.fmt).save(
            self.path(batch_id)
        )

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one batch; the empty table before the first batch."""
        if batch_id < 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).format(self.fmt).load(self.path(batch_id))

    def read_all(self, spark: SparkSession) -> DataFrame:
        """All batches, with ``batch_id``; empty when no batch has written yet."""
        schema = T.StructType(self.schema.fields + [T.StructField(BATCH_ID, T.LongType())])
        try:
            return spark.read.schema(schema).format(self.fmt).load(self.root)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return spark.createDataFrame([], schema)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The rows of the highest batch id written; empty when there is none."""
        rows = self.read_all(spark)
        last = rows.agg(F.max(BATCH_ID)).first()[0]
        if last is None:
            return spark.createDataFrame([], self.schema)
        return rows.where(F.col(BATCH_ID) == F.lit(last)).drop(BATCH_ID)

    def latest_per_key(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """For each key, the row of the highest batch that wrote it (an upsert view)."""
        rows = self.read_all(spark)
        values = [c for c in self.schema.fieldNames() if c not in keys]
        picked = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v")
        )
        return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(
            *self.schema.fieldNames()
        )

    def latest_per_group(self, spark: SparkSession, group: list[str]) -> DataFrame:
        """For each group, all rows that the highest batch writing that group wrote."""
        rows = self.read_all(spark)
        w = Window.partitionBy(*group)
        return (
            rows.withColumn("_last", F.max(BATCH_ID).over(w))
            .where(F.col(BATCH_ID) == F.col("_last"))
            .select(*self.schema.fieldNames())
        )
