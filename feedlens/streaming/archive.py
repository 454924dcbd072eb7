"""Archiving kept posts as JSON lines, one folder per non-empty micro-batch.

Batch ``N`` goes to ``<archive>/batch_id=N`` with overwrite, so a replayed batch replaces
its own folder; an empty batch writes nothing. The optional limit reproduces a bounded
collection: each batch's row count is stored under its batch id, and once the stored total
is over the limit the next batch raises ``ArchiveLimitReached`` before writing anything, so
it is neither archived nor committed; the controller treats that as the normal end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.text import DEFAULT_KEYWORDS
from feedlens.operators import posts as post_ops
from feedlens.streaming import runner
from feedlens.streaming.batches import BATCH_ID, BatchFolders

#: Live archives write a folder a second.
TIMER = {"processingTime": "1 second"}
LIMIT_MARKER = "archive limit reached"
COUNT_SCHEMA = T.StructType([T.StructField("posts", T.LongType())])


class ArchiveLimitReached(RuntimeError):
    pass


class ArchiveSink:
    def __init__(self, root: str, files: int | None = None, limit: int | None = None):
        self.root = root.rstrip("/")
        self.archive = f"{self.root}/archive"
        self.files = files
        self.limit = limit
        self.counts = BatchFolders(f"{self.root}/counts", COUNT_SCHEMA)

    def archived_before(self, spark: SparkSession, batch_id: int) -> int:
        rows = self.counts.read_all(spark).where(F.col(BATCH_ID) < batch_id)
        return rows.agg(F.coalesce(F.sum("posts"), F.lit(0))).first()[0]

    def __call__(self, kept: DataFrame, batch_id: int) -> None:
        spark = kept.sparkSession
        if self.limit is not None and self.archived_before(spark, batch_id) > self.limit:
            raise ArchiveLimitReached(f"{LIMIT_MARKER} before batch {batch_id}")
        lines = post_ops.encode_json(kept).select("json")
        if self.limit is None:
            if not kept.isEmpty():
                self._write(lines, batch_id)
            return
        lines = lines.persist()
        try:
            n = lines.count()
            if n:
                self._write(lines, batch_id)
                self.counts.write(spark.createDataFrame([(n,)], COUNT_SCHEMA), batch_id)
        finally:
            lines.unpersist()

    def _write(self, lines: DataFrame, batch_id: int) -> None:
        out = lines.repartition(self.files) if self.files else lines
        out.write.mode("overwrite").text(f"{self.archive}/{BATCH_ID}={batch_id}")

    def read_back(self, spark: SparkSession) -> DataFrame:
        """(id, json) for every archived line."""
        return read_archive(spark, self.archive)


def archived_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Every line below ``archive`` as ``value``, with its batch; empty while no post has been archived."""
    schema = f"value STRING, {BATCH_ID} BIGINT"
    try:
        return spark.read.schema(schema).text(archive)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """(id, json) for every line below ``archive``; empty while no post has been archived."""
    return archived_lines(spark, archive).select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json"))


def start_archive(posts: DataFrame, root: str, trigger: dict | None = None,
                  keywords: Sequence[str] = DEFAULT_KEYWORDS, files: int | None = None,
                  limit: int | None = None, name: str = "archive_kept_posts") -> tuple[StreamingQuery, ArchiveSink]:
    sink = ArchiveSink(root, files, limit)
    kept = post_ops.keyword_filter(posts, keywords)
    writer = kept.writeStream.outputMode("append").foreachBatch(sink)
    return runner.start(writer, f"{root}/checkpoint", name, trigger), sink


def finish_collection(query: StreamingQuery, trigger: dict | None = None) -> None:
    """Wait until the archive has caught up; reaching the limit counts as a normal end."""
    try:
        runner.finish(query, trigger=trigger)
    except StreamingQueryException as exc:
        if LIMIT_MARKER not in str(exc):
            raise
