"""Declared schemas and batch readers.

Every reader passes its schema explicitly, so no inference job runs and the parquet scan
reads only the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_TYPE = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("screenName", T.StringType()),
    ]
)

# Raw access-log lines as shipped: one row per line.
ACCESS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Delivered posts of the social feed.
POSTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("user", USER_TYPE),
    ]
)

# Raw JSON records of the second feed.
FEED_JSON_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The user list joined to posts by handle.
USER_LIST_SCHEMA = T.StructType(
    [
        T.StructField("screenName", T.StringType()),
        T.StructField("realName", T.StringType()),
    ]
)

SCHEMAS = {
    "access_lines": ACCESS_LINES_SCHEMA,
    "posts": POSTS_SCHEMA,
    "feed_json": FEED_JSON_SCHEMA,
    "user_list": USER_LIST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder of parquet tables with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder (or glob) of plain-text log files as one ``value`` row per line."""
    return spark.read.schema("value STRING").text(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON-lines files. With a schema no inference pass runs; without one Spark
    infers and merges the schema over the whole corpus in a distributed job."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
