"""Starting and finishing streaming queries.

Jobs take a ``trigger`` so the same query runs continuously in production
(``{"processingTime": "10 seconds"}``) or drains what has landed and stops, for backfills
and tests (``{"availableNow": True}``, the default here).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

CATCH_UP = {"availableNow": True}
#: Partitions of kept totals, or twice the cores if those are more.
STATE_PARTITIONS = 32


def start(writer: DataStreamWriter, checkpoint: str, name: str, trigger: dict | None = None,
          path: str | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint folder."""
    writer = writer.queryName(name).option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP))
    return writer.start(path) if path else writer.start()


def start_totals(totals: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str, name: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start a query that keeps ``totals`` in the state store and hands them to ``sink``.

    Every task of such a query reports on all partitions of the state, so what Spark's driver receives
    grows with their square. Their number therefore follows the cores and not the data. It is never
    larger than the session's number of shuffle partitions, and a restart keeps the one in the checkpoint.
    """
    spark, key = totals.sparkSession, "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism))))
    try:
        return start(totals.writeStream.outputMode(mode).foreachBatch(sink), checkpoint, name, trigger)
    finally:
        spark.conf.set(key, before)


def is_timed(trigger: dict | None) -> bool:
    """Whether queries with this trigger run until they are stopped."""
    return "processingTime" in (trigger or CATCH_UP)


def finish(*queries: StreamingQuery, trigger: dict | None = None) -> None:
    """Wait until the queries have taken in all that has landed; re-raise the first failure.

    Queries on a timer are then stopped; they go on from their checkpoints when started again.
    """
    for q in queries:
        if is_timed(trigger):
            q.processAllAvailable()
            q.stop()
        else:
            q.awaitTermination()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err

