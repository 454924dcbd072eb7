"""Mixing sources to target weights by dependent rounding.

Each source's share of all words is fixed by its weight, but a source gives at most three times
its own words; what it cannot give goes to the others by weight. A document's expected number of
copies is its source's target over the source's size. Whole copies are taken as they are. The
fractions are rounded in pairs: words move at random from one document to the other until one of
them is taken wholly or not at all, which keeps every expectation and the sum of words. Blocks of
documents are rounded in parallel, and the one fraction left in each meets the others' in a
reduction tree. The last fraction of a source is a part of one document, cut after whole words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.graph import stored
from feedlens.llm.tokens import mix
from feedlens.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
_BLOCK = 4096
_FAN_IN = 64
#: Up to so many cells are sent to every task; each is a source name and three numbers.
_SMALL_TABLE = 500_000

_ROUNDED = "doc_id long, source string, size long, source_size long, target double, block long, part double, taken long"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """source, source_size, documents and target from rows (source, size).

    Sources take the weights in turn in code-point order, a null source last.
    """
    spark = sizes.sparkSession
    sources = stored(sizes.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"),
                                                 F.count("*").alias("documents")), "sources")
    ranked = sources.orderBy(F.asc_nulls_last("source")).rdd.zipWithIndex().map(
        lambda x: (x[0][0], x[0][1], x[0][2], float(weights[x[1] % len(weights)])))
    sources = stored(spark.createDataFrame(ranked, "source string, source_size long, documents long, weight double"), "sources")
    total = sources.agg(F.sum("source_size")).head()[0] or 0
    level, full = 0.0, -1
    while True:
        held = F.lit(level) * F.col("weight") > most * F.col("source_size") if full >= 0 else F.lit(False)
        now, taken, free = sources.agg(
            F.coalesce(F.sum(held.cast("int")), F.lit(0)), F.coalesce(F.sum(F.when(held, most * F.col("source_size"))), F.lit(0)),
            F.coalesce(F.sum(F.when(~held, F.col("weight"))), F.lit(0.0))).head()
        if now == full or not free:
            break
        full, level = now, (total - taken) / free
    return sources.select("source", "source_size", "documents",
                          F.least(F.lit(float(level)) * F.col("weight"), most * F.col("source_size").cast("double")).alias("target"))


def _round_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Round all fractions of a block but one."""
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable").reset_index(drop=True)
    ids = rows["doc_id"].fillna(0).to_numpy().astype(np.int64).view(np.uint64)
    chance = mix(ids + rows["block"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) / 2.0**64
    size, part = rows["size"].to_numpy().astype(float), rows["part"].to_numpy(dtype=float, copy=True)
    open_row = None
    for j in np.flatnonzero((part > 0) & (size > 0)):
        if open_row is None:
            open_row = j
            continue
        i = open_row
        to_j, to_i = min(part[i], size[j] - part[j]), min(part[j], size[i] - part[i])
        moved = to_j if chance[j] * (to_i + to_j) < to_i else -to_i
        part[i], part[j] = part[i] - moved, part[j] + moved
        for k in (i, j):
            part[k] = 0 if part[k] < 1e-6 else size[k] if part[k] > size[k] - 1e-6 else part[k]
        left = [k for k in (i, j) if 0 < part[k] < size[k]]
        open_row = left[0] if left else None
    done = np.ones(len(rows), dtype=bool)
    if open_row is not None:
        done[open_row] = False
    rows["taken"] += np.where(done, part, 0).round().astype(np.int64)
    rows["part"] = np.where(done, np.nan, part)
    return rows


def round_to_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """doc_id, source, size, source_size, target and taken for each row of ``sizes``.

    ``targets`` has the columns that ``source_targets`` returns.
    """
    sources = targets.withColumn("blocks", F.ceil(F.col("documents") / _BLOCK).cast("long"))
    deepest = sources.agg(F.max("blocks")).head()[0] or 1
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(copies + 1e-12)
    rows = sizes.join(F.broadcast(sources) if sources.count() <= 10_000 else sources,
                      sizes["source"].eqNullSafe(sources["source"])).select(
        sizes["doc_id"].cast("long").alias("doc_id"), sizes["source"], sizes["size"].cast("long").alias("size"), "source_size",
        "target", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"),
        (F.greatest(copies - whole, F.lit(0.0)) * F.col("size")).alias("part"), (whole * F.col("size")).cast("long").alias("taken"))
    finished = None
    while True:
        rounded = stored(rows.groupBy("source", "block").applyInPandas(_round_block, _ROUNDED), "rounded")
        last = deepest == 1
        done = rounded if last else rounded.where("part is null or isnan(part)")
        finished = done if finished is None else finished.unionByName(done)
        if last:
            break
        rows = rounded.where("part is not null and not isnan(part)").withColumn("block", F.floor(F.col("block") / _FAN_IN))
        deepest = -(-deepest // _FAN_IN)
    rest = F.when(F.col("part").isNull() | F.isnan("part"), 0).otherwise(F.round("part"))
    return finished.select("doc_id", "source", "size", "source_size", "target", (F.col("taken") + rest).cast("long").alias("taken"))


def mix_sources(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """doc_id, size, source_size, target and taken for each row of ``sizes`` (doc_id, source, size).

    ``taken`` counts the words that the mix takes from the document, repeats included: never more
    than ``most`` times its size, and in sum each source's target. Documents without words take
    nothing. Equal input gives equal output in any partitioning. Repeated rows count separately.
    """
    return round_to_targets(sizes, source_targets(sizes, weights, most)).drop("source")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """The rows of ``docs`` (doc_id, source, text, ...) that the mix takes, with ``size`` and ``taken``.

    The mix is drawn for cells of documents, up to 4096 a source by the hash of their id. One cell
    a source is taken in part, and only its documents are drawn one by one. So the texts meet a
    small table and stay where they are. Rows of one id are taken alike. Rows without words are
    left out, and columns of ``docs`` named size or taken are replaced. Equal input gives equal
    output in any partitioning.
    """
    key = F.col("doc_id").cast("long")
    placed = {"source": F.col("source"), "cell": F.pmod(F.xxhash64(key), F.lit(_BLOCK))}
    sizes = stored(docs.select(key.alias("doc_id"), *[c.alias(n) for n, c in placed.items()],
                               word_count(F.col("text")).alias("size")), "sizes")
    cells = stored(sizes.groupBy("source", "cell").agg(F.sum("size").alias("size"), F.count("*").alias("documents")), "cells")
    drawn = round_to_targets(cells.select(F.col("cell").alias("doc_id"), "source", "size"), source_targets(cells, weights, most))
    drawn = stored(drawn.where("taken > 0").select("source", F.col("doc_id").alias("cell"), "size", "taken"), "drawn")

    if drawn.count() <= _SMALL_TABLE:
        drawn = F.broadcast(drawn)
    parted = drawn.where("taken % size != 0")
    inner = sizes.join(parted.select(F.col("source").alias("in_source"), F.col("cell").alias("in_cell")),
                       F.expr("source <=> in_source and cell = in_cell"))
    inner = stored(inner.groupBy("source", "doc_id").agg(F.sum("size").alias("size")), "inner")
    targets = parted.select("source", F.col("size").alias("source_size"), F.col("taken").cast("double").alias("target")).join(
        inner.groupBy(F.col("source").alias("in_source")).agg(F.count("*").alias("documents")), F.expr("source <=> in_source"))
    single = round_to_targets(inner, targets.drop("in_source")).where("taken > 0")

    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("size", "taken")]).alias("doc"), key.alias("key"),
                       *[c.alias(f"own_{n}") for n, c in placed.items()])
    here = F.expr("own_source <=> source and own_cell = cell")
    whole = rows.join(drawn.where("taken % size = 0"), here).select("doc", (F.col("taken") / F.col("size")).alias("copies"))
    single = stored(single.select("doc_id", F.col("source").alias("in_source"), (F.col("taken") / F.col("size")).alias("copies")), "single")
    some = rows.join(parted.select("source", "cell"), here).join(
        single, F.expr("own_source <=> in_source and key <=> doc_id")).select("doc", "copies")
    taken = whole.unionByName(some).withColumn("words", word_count(F.col("doc.text"))).withColumn(
        "words_taken", F.round(F.col("words") * F.col("copies")).cast("long")).where("words_taken > 0")
    return taken.select("doc.*", F.col("words").alias("size"), F.col("words_taken").alias("taken"))


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mix_sources(stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes"))
