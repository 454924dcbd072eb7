"""Connected components, scratch tables and batch sizes shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import new_run_dir

#: Bytes of a batch of texts that Spark hands to Python.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside hand rows to Python functions in batches of about 4 MB.

    Spark's default is 64 MB. Each running task holds a batch in the JVM and again in its Python worker,
    and much of that memory stays with the executor afterwards.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``label``: nodes joined by a path of links share one label.

    ``links`` has two long columns ``a`` and ``b``. Every round replaces each node by its
    smallest neighbour and drops the links that became loops. Nodes are scrambled first, so the
    number of nodes falls by a constant share a round, also along chains. Only nodes with a link
    are returned. Null ends are ignored.
    """
    links = links.where("a is not null and b is not null and a != b")
    edges = stored(links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")).distinct(), "links")
    labels = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label"))
        nearest = stored(nearest, "nearest")
        if labels is None:
            labels = nearest
        else:
            step = nearest.select(F.col("node").alias("label"), F.col("label").alias("next"))
            labels = labels.join(step, "label", "left").select("node", F.coalesce("next", "label").alias("label"))
        for end in ("a", "b"):
            step = nearest.select(F.col("node").alias(end), F.col("label").alias("next"))
            edges = edges.join(step, end).withColumn(end, F.col("next")).drop("next")
        edges = stored(edges.where("a != b").distinct(), "links")
        labels = stored(labels, "labels")
        if edges.isEmpty():
            break
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.select("node", F.xxhash64("node").alias("key")).join(
        labels.select(F.col("node").alias("key"), "label"), "key").select("node", "label")
