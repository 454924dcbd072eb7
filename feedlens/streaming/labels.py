"""A saved cluster model applied to a stream of feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import clustering
from feedlens.streaming import runner

LABEL_SCHEMA = T.StructType([T.StructField("record_id", T.LongType()), T.StructField("cluster", T.IntegerType())])


def start_labelling(records: DataFrame, model_path: str, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append (record_id, cluster) of every record to ``table``.

    The file sink lists each finished micro-batch once, so readers see every record exactly once,
    also after a restart.
    """
    labelled = clustering.label_records(clustering.load_model(model_path), records)
    writer = labelled.writeStream.format("parquet").outputMode("append")
    return runner.start(writer, checkpoint, "label_feed_stream", trigger, path=table)
