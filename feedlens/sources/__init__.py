"""Schemas and readers for the service's inputs."""

from feedlens.sources.tables import (
    ACCESS_LINES_SCHEMA,
    FEED_JSON_SCHEMA,
    POSTS_SCHEMA,
    USER_LIST_SCHEMA,
    read_table,
    read_log_text,
    read_json_records,
    table_path,
)
from feedlens.sources.streams import read_stream

__all__ = [
    "ACCESS_LINES_SCHEMA",
    "FEED_JSON_SCHEMA",
    "POSTS_SCHEMA",
    "USER_LIST_SCHEMA",
    "read_table",
    "read_log_text",
    "read_json_records",
    "read_stream",
    "table_path",
]
