"""Typed ingestion with quarantine, exactly once.

Each stream parses its raw input once and writes both outcomes through Spark's parquet file
sink partitioned by ``status``: typed rows under ``status=valid`` (or ``accepted``) and the
untouched raw rows under ``status=rejected``. The file sink records every committed batch in
``_spark_metadata``; batch readers and downstream streams read only committed files, so a
batch replayed after a failure never shows twice and a partial write never shows at all.
The typed table is the input of the running reports and trends, which therefore parse
nothing themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions import logline
from feedlens.operators import feed as feed_ops
from feedlens.operators import logs
from feedlens.sources.tables import ACCESS_LINES_SCHEMA, FEED_JSON_SCHEMA, USER_TYPE
from feedlens.streaming import runner

# The access-log table as the sink writes it.
PARSED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("client_identd", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("date_time", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("protocol", T.StringType()),
        T.StructField("response_code", T.IntegerType()),
        T.StructField("content_size", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

# The feed table as the sink writes it.
PARSED_FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", USER_TYPE),
        T.StructField("status", T.StringType()),
    ]
)


def raw_lines(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ACCESS_LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def raw_records(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_JSON_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def start_log_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Parse streamed log lines into ``table`` (typed rows and quarantine)."""
    parsed = logs.split_parse(raw_lines(spark, landing, max_files))
    writer = parsed.writeStream.format("parquet").partitionBy("status")
    return runner.start(writer, checkpoint, "ingest_access_log", trigger, path=table)


def start_feed_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Decode streamed feed records into ``table`` (typed rows and quarantine)."""
    decoded = feed_ops.decode(raw_records(spark, landing, max_files)).select(
        "record_id", "arrived_at",
        F.when(~F.col("d.accepted"), F.col("value")).alias("value"),
        "d.id", "d.created_at", "d.text", "d.user",
        F.when(F.col("d.accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
    )
    writer = decoded.writeStream.format("parquet").partitionBy("status")
    return runner.start(writer, checkpoint, "ingest_feed_json", trigger, path=table)


# --- reading the ingested tables ---------------------------------------------------------

def typed_log(spark: SparkSession, table: str) -> DataFrame:
    """The committed typed log rows."""
    return (spark.read.schema(PARSED_LOG_SCHEMA).parquet(table)
            .where(F.col("status") == "valid").select(*logline.TYPED_COLUMNS))


def quarantined_lines(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.schema(PARSED_LOG_SCHEMA).parquet(table)
            .where(F.col("status") == "rejected").select("line_id", "arrived_at", "value"))


def typed_log_stream(spark: SparkSession, table: str, max_files: int | None = None) -> DataFrame:
    """The typed log rows as a stream over the ingested table, committed batches only."""
    reader = spark.readStream.schema(PARSED_LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(table).where(F.col("status") == "valid").select(
        *logline.TYPED_COLUMNS, "arrived_at"
    )


def typed_feed(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.schema(PARSED_FEED_SCHEMA).parquet(table)
            .where(F.col("status") == "accepted").select(*feed_ops.TYPED_FEED_COLUMNS))


def rejected_records(spark: SparkSession, table: str) -> DataFrame:
    return (spark.read.schema(PARSED_FEED_SCHEMA).parquet(table)
            .where(F.col("status") == "rejected").select("record_id", "arrived_at", "value"))


def typed_feed_stream(spark: SparkSession, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PARSED_FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(table).where(F.col("status") == "accepted").select(
        *feed_ops.TYPED_FEED_COLUMNS
    )
