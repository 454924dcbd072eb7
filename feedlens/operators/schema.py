"""Schemas reported as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """(path, type, nullable) for every field of a nested schema, arrays marked ``[]``."""
    rows = []

    def walk(prefix: str, dtype: T.DataType, nullable: bool) -> None:
        if prefix:
            nested = isinstance(dtype, (T.StructType, T.ArrayType))
            rows.append((prefix, dtype.typeName() if nested else dtype.simpleString(), nullable))
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f"{prefix}.{f.name}" if prefix else f.name, f.dataType, f.nullable)
        elif isinstance(dtype, T.ArrayType):
            walk(f"{prefix}[]", dtype.elementType, dtype.containsNull)

    walk("", schema, False)
    return spark.createDataFrame(rows, "path STRING, type STRING, nullable BOOLEAN")
