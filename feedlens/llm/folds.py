"""Held-out folds of labelled documents, fixed by the document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The checksum of the id's text modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def one_label(labels: DataFrame, name: str) -> DataFrame:
    """One row (doc_id, label) per labelled document. Rows that disagree give the smaller label."""
    return labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(name).alias("label")).where(
        "doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
