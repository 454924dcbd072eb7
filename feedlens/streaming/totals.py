"""All-time totals per key, stored with few superseded rows.

Each micro-batch stores the new totals of the keys it changed, together with its batch id as the
version. From time to time all totals are written anew as a base. Folders are reused in turn:
changes go round a ring, and a new base takes the place of the older of two. So the table holds at
most two bases and the changes of the last batches, however long the stream runs.

A base counts only once a mark says that it is complete. Until then readers use the one before and
the changes since, which the ring still holds. Readers ask for the totals as of one micro-batch, so
an interrupted base or a micro-batch that Spark repeats never shows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Micro-batches from one base to the next.
BATCHES_PER_BASE = 8

_VERSION = T.StructField("version", T.LongType())


class TotalsTable:
    """The latest row of every key. Only one stream may write to ``root``."""

    def __init__(self, root: str, keys: list[str], schema: T.StructType, every: int = BATCHES_PER_BASE):
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.every = every
        self.stored = T.StructType(schema.fields + [_VERSION])

    def _read(self, spark: SparkSession, kind: str, schema: T.StructType) -> DataFrame:
        schema = T.StructType(schema.fields + [T.StructField("slot", T.IntegerType())])
        try:
            return spark.read.schema(schema).parquet(f"{self.root}/{kind}")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, kind: str, slot: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{kind}/slot={slot}")

    def _bases(self, spark: SparkSession) -> dict[int, int]:
        """Version of each complete base, by slot."""
        return {r.slot: r.version for r in self._read(spark, "marks", T.StructType([_VERSION])).collect()}

    def as_of(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """One row per key: its totals after micro-batch ``version``, or after the last one stored."""
        bases = {v: s for s, v in self._bases(spark).items() if version is None or v <= version}
        since = max(bases, default=-1)
        changes = self._read(spark, "changes", self.stored).where(F.col("version") > since)
        if version is not None:
            # the folder that the next micro-batch takes must not be read: it may be replaced meanwhile
            slots = {v % (2 * self.every) for v in range(since + 1, version + 1)}
            changes = changes.where((F.col("version") <= version) & F.col("slot").isin(*slots))
        rows = changes
        if bases:
            rows = rows.unionByName(self._read(spark, "base", self.stored).where(F.col("slot") == bases[since]))
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "version").alias("_v"))
        return newest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*self.schema.fieldNames())

    def update(self, changed: DataFrame, batch_id: int) -> None:
        """Store the changed keys' new totals; a repeated micro-batch replaces what it stored before."""
        rows = changed.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias("version"))
        self._write(rows, "changes", batch_id % (2 * self.every))
        if batch_id % self.every == self.every - 1:
            self._new_base(changed.sparkSession, batch_id)

    def _new_base(self, spark: SparkSession, version: int) -> int:
        bases = self._bases(spark)
        usable = {s: v for s, v in bases.items() if v < version}
        slot = 1 - max(usable, key=usable.get) if usable else 0
        mark = spark.range(1).select(F.lit(version).cast("long").alias("version"))
        self._write(mark.limit(0), "marks", slot)
        self._write(self.as_of(spark, version).withColumn("version", F.lit(version).cast("long")), "base", slot)
        self._write(mark, "marks", slot)
        return slot

    def compact(self, spark: SparkSession) -> None:
        """Leave one stored row per key. Call it while no micro-batch is open."""
        last = self._read(spark, "changes", self.stored).agg(F.max("version")).head()[0]
        bases = self._bases(spark)
        if last is None:
            return
        slot = next((s for s, v in bases.items() if v >= last), None)
        if slot is None:
            slot = self._new_base(spark, last)
        nothing = spark.createDataFrame([], self.stored)
        self._write(nothing.select("version"), "marks", 1 - slot)
        self._write(nothing, "base", 1 - slot)
        for r in self._read(spark, "changes", self.stored).select("slot").distinct().collect():
            self._write(nothing, "changes", r.slot)

    def stored_rows(self, spark: SparkSession) -> DataFrame:
        """Everything the table holds, superseded rows included."""
        rows = self._read(spark, "changes", self.stored).unionByName(self._read(spark, "base", self.stored))
        return rows.select(*self.schema.fieldNames())
