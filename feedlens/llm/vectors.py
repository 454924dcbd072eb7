"""Near-duplicate vectors by Euclidean locality-sensitive hashing and exact cosines.

Unit vectors are projected on random directions and the projections are cut into steps; vectors
that agree in all steps of a table share a bucket, where exact cosines decide. For unit vectors a
cosine of 0.9 is a distance of 0.447, and such a pair shares a bucket of at least one table with
probability 0.96; nearer pairs are found more surely. More vectors get more steps, so that buckets
stay small, and more tables, so that pairs are found as surely.

A bucket is compared in blocks of bounded size, so a bucket with a third of all vectors becomes
many tasks. A pair counts in the first table where it meets. Blocks return each vector's number of
links and one link to its group's first member, never all pairs.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.graph import components, stored
from feedlens.llm.tokens import mix
from feedlens.sources.tables import table_path

#: Steps of a table for up to STEP_ROWS vectors; beyond that they grow with the logarithm of the rows.
STEPS = 8
STEP_ROWS = 300_000
STEP_WIDTH = 2.0
#: Probability that a pair at the cosine COSINE shares a bucket.
RECALL = 0.96
COSINE = 0.9
BLOCK = 1024


def _same_step(cosine: float) -> float:
    """Probability that two unit vectors with this cosine fall in one step of a random projection."""
    widths = STEP_WIDTH / math.sqrt(2 - 2 * cosine)
    return math.erf(widths / math.sqrt(2)) - math.sqrt(2 / math.pi) / widths * (1 - math.exp(-widths * widths / 2))


def hash_plan(rows: int, cosine: float = COSINE) -> tuple[int, int]:
    """Tables and steps for so many vectors: unrelated ones share a bucket less often the more there are."""
    steps = STEPS + math.ceil(max(0.0, math.log(max(rows, 1) / STEP_ROWS)) / -math.log(_same_step(0.0)))
    return math.ceil(math.log(1 - RECALL) / math.log(1 - _same_step(min(cosine, 0.999)) ** steps)), steps


def _codes(vectors: np.ndarray, tables: int, steps: int) -> np.ndarray:
    """One bucket code for each vector and table."""
    size = vectors.shape[1]
    random = np.random.default_rng([11, size])
    places = vectors @ random.normal(size=(size, tables * steps)) + random.uniform(0, STEP_WIDTH, tables * steps)
    places = np.floor(places / STEP_WIDTH).astype(np.int64).view(np.uint64).reshape(len(vectors), tables, steps)
    code = np.full((len(vectors), tables), size, dtype=np.uint64)
    for i in range(steps):
        code = mix(code + places[:, :, i])
    return code.view(np.int64)


def _hash_vectors(batches, tables: int, steps: int):
    for batch in batches:
        ids = batch.column("id").to_pylist()
        rows: dict[int, list] = {}
        for i, v in zip(ids, batch.column("vector").to_numpy(zero_copy_only=False)):
            v = None if v is None else np.asarray(v, dtype=np.float64)
            if i is None or v is None or not len(v) or not np.isfinite(v).all() or not v.any():
                continue
            v = v / np.abs(v).max()
            rows.setdefault(len(v), []).append((i, v / np.sqrt(v @ v)))
        for found in rows.values():
            unit = np.array([v for _, v in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in found], pa.int64()), pa.array(list(unit), pa.list_(pa.float64())),
                 pa.array(list(_codes(unit, tables, steps)), pa.list_(pa.int64()))], ["id", "unit", "codes"])


def _compare(block: pa.Table, cosine: float) -> pa.RecordBatch | None:
    """The links within one block, or between its two sides."""
    unit = block.column("unit").combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    codes = block.column("codes").combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    side = block.column("side").to_numpy()
    table = block.column("table")[0].as_py()
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if block.column("low")[0].as_py() != block.column("high")[0].as_py() else left
    linked = unit[left] @ unit[right].T >= cosine
    if right is left:
        np.fill_diagonal(linked, False)
    for earlier in range(table):
        if not linked.any():
            return None
        linked &= codes[left, earlier][:, None] != codes[right, earlier][None, :]
    if not linked.any():
        return None
    weight = block.column("copies").to_numpy()
    links = np.zeros(len(block), dtype=np.int64)
    links[left] += linked @ weight[right]
    if right is not left:
        links[right] += weight[left] @ linked
    label, before = np.arange(len(block)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, right, np.where(linked, label[left][:, None], len(block)).min(axis=0))
        np.minimum.at(label, left, np.where(linked, label[right][None, :], len(block)).min(axis=1))
    ids, found = block.column("id").to_numpy(), links > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]), pa.array(ids[label[found]])],
                                      ["id", "links", "first"])


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (id, vector).

    Null, empty and zero vectors and those with null or non-finite parts link with nothing, and
    vectors of different lengths do not link. Equal unit vectors are compared once and counted as
    often as they occur. A row with a null id has no links, and rows that share an id share a result.
    """
    tables, steps = hash_plan(vectors.count(), cosine)
    hashed = stored(vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
                    .mapInArrow(partial(_hash_vectors, tables=tables, steps=steps), "id long, unit array<double>, codes array<long>")
                    .withColumn("same", F.xxhash64("unit")), "hashed")
    classes = hashed.groupBy("same").agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    members = stored(hashed.select("id", "same").join(classes, "same").select("id", "class", "copies"), "members")
    distinct = members.where("id = class").dropDuplicates(["id"]).join(hashed.dropDuplicates(["id"]), "id")

    entries = distinct.select("id", "unit", "codes", "copies", F.posexplode("codes").alias("table", "code"))
    sizes = entries.groupBy("table", "code").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    placed = entries.join(sizes, ["table", "code"]).withColumn("block", F.pmod(F.xxhash64("id", "table"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        "id", "unit", "codes", "copies", "table", "code", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).cast("int").alias("side"))
    keys = ["table", "code", "low", "high"]

    def compare(batches):
        waiting: list[pa.RecordBatch] = []
        key = None
        for batch in batches:
            values = np.column_stack([batch.column(k).to_numpy().astype(np.int64) for k in keys])
            cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(batch)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if b == a:
                    continue
                if key is not None and tuple(values[a]) != key:
                    if (out := _compare(pa.Table.from_batches(waiting), cosine)) is not None:
                        yield out
                    waiting = []
                key = tuple(values[a])
                waiting.append(batch.slice(a, b - a))
        if waiting and (out := _compare(pa.Table.from_batches(waiting), cosine)) is not None:
            yield out

    found = stored(placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        compare, "id long, links long, first long"), "found")
    groups = components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = found.groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("links"))
    classes = members.select("class", "copies").distinct().join(links, "class", "left").join(
        groups.withColumnRenamed("node", "class"), "class", "left")
    classes = classes.withColumn("label", F.coalesce("label", "class"))
    named = classes.groupBy("label").agg(F.min("class").alias("component"))
    known = members.select("id", "class").distinct().join(classes.join(named, "label"), "class").select(
        F.col("id").alias("vec_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component").dropDuplicates(["vec_id"])
    return vectors.select(F.col("id").cast("long").alias("vec_id")).join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "vec_id")).alias("kept"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and near-duplicate group of every embedding."""
    table = spark.read.parquet(table_path(data_dir, "embeddings"))
    return similar_vectors(table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
