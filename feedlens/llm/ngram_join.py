"""Exact Jaccard self-join of documents on word shingles, and the groups that its links form.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
0.75. A set of n shingles can only reach that with a set that shares one of its first
``n - ceil(0.75 n) + 1`` shingles, whatever global order the shingles are sorted in. Three orders
filter the candidates here: rarest first, by hash, and by hash backwards. A pair is verified on
the whole sets only if it passes all three.

Steps:

1. Count in how many documents each shingle occurs, in tables that grow with the corpus.
2. Fingerprint each set, so that equal sets are one class from here on, and keep the rarest-first
   prefix. Shingles of one document alone are left out of it; most documents then have no prefix.
3. Compare every class with the centre of each of its prefix shingles. A group of thousands of
   near copies needs a few comparisons for each member, not one for each pair.
4. Compare the remaining pairs exactly: those that still lie in different components. What two of
   them share must also lie in different components, so only such shingles are counted, exactly
   this time. Most copies that were edited in many places have too few of them and drop out; the
   others are paired by their rarest. Counts in 64 parts of the hash space bound what two sets can
   share and rule out most of these pairs too.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.graph import components, small_batches, stored
from feedlens.llm.tokens import SPACED, frees_memory, list_column, mix, ngrams, text_slices, words
from feedlens.sources.tables import table_path

SHINGLE = 5
PERCENT = 75
_TASKS = 256
#: Sizes, as powers of two, of the tables that count shingles: cells and slots at least, levels at most.
_CELL_BITS = 32
_SLOT_BITS = 25
_LEVEL_BITS = 25
#: Cells that a task counts at a time.
_RANGE_BITS = 24


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each row in ascending order."""
    found = words(column, SPACED)
    grams = ngrams(found.hashes, size)
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        if b - a >= size:
            yield np.unique(grams[a : b - size + 1])
        else:
            yield ngrams(found.hashes[a:b], b - a) if b > a else grams[:0]


class _Sharing(NamedTuple):
    """What is known of each shingle from a slot of the hash space that it shares with others."""

    repeated: bytes  #: one bit a slot: whether more than one document may hold a shingle of it
    levels: bytes  #: one byte a coarser slot: the log2 of the largest document count in it

    def look_up(self, shingles: np.ndarray) -> np.ndarray:
        """The level of each shingle, 0 if only one document holds it."""
        bits, levels = np.frombuffer(self.repeated, dtype=np.uint8), np.frombuffer(self.levels, dtype=np.uint8)
        slots = shingles >> np.uint64(64 - (8 * len(bits)).bit_length() + 1)
        repeated = (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
        return levels[shingles >> np.uint64(64 - len(levels).bit_length() + 1)] * repeated


def _table_bits(text_bytes: int) -> tuple[int, int]:
    """Bits of the counted cells and of the slots for texts of this size.

    Both tables grow with the corpus. If they did not, other shingles would fall into the slot of
    nearly every shingle of a large one, and no document could be ruled out.
    """
    shingles = max(1, text_bytes // 6)
    return max(_CELL_BITS, (shingles >> (_CELL_BITS - 4)).bit_length() + _CELL_BITS), max(_SLOT_BITS, (shingles >> 2).bit_length())


def _document_counts(docs: DataFrame, size: int) -> _Sharing:
    """Count in how many documents the shingles of each slot of the hash space occur.

    The hash space is cut into at least 2**32 counted cells. Each task counts one range of cells
    after another in an array of fixed size, so its memory does not depend on the corpus.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    cell_bits, slot_bits = _table_bits(text_bytes)
    parts = 1 << (cell_bits - _RANGE_BITS)
    cells_each, slots_each = 1 << _RANGE_BITS, (1 << slot_bits) // parts
    levels_each = min(slots_each, (1 << _LEVEL_BITS) // parts)

    def packed(sets):
        cells = np.sort(np.concatenate(sets) >> np.uint64(64 - cell_bits))
        cuts = np.searchsorted(cells, np.arange(parts + 1, dtype=np.uint64) * np.uint64(cells_each))
        filled = np.flatnonzero(np.diff(cuts))
        gaps = np.diff(cells, prepend=cells[:1])
        gaps[cuts[filled]] = cells[cuts[filled]] % np.uint64(cells_each)
        planes = np.ascontiguousarray(gaps.astype(np.uint32).view(np.uint8).reshape(-1, 4).T)
        blobs = [planes[:, cuts[p] : cuts[p + 1]].tobytes() for p in filled]
        return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(blobs, pa.binary())], ["part", "gaps"])

    @frees_memory
    def split(batches):
        sets, held = [], 0
        for batch in batches:
            for part in text_slices(batch, "text", 4 << 20):
                for row in _shingle_sets(part.column("text"), size):
                    sets.append(row)
                    held += len(row)
                if held >= parts << 10:  # fewer, longer runs of gaps pack better
                    yield packed(sets)
                    sets, held = [], 0
        if held:
            yield packed(sets)

    @frees_memory
    def count(batches):
        at, seen = None, np.zeros(cells_each, dtype=np.uint16)  # counts stop at 65535

        def summary():
            top = seen.reshape(slots_each, -1).max(axis=1)
            repeated = np.packbits(top > 1, bitorder="little")
            top = top.reshape(levels_each, -1).max(axis=1)
            level = np.frexp(np.maximum(top, 1).astype(np.float32))[1].astype(np.uint8) - 1
            return pa.RecordBatch.from_arrays(
                [pa.array([at], pa.int32()), pa.array([repeated.tobytes()], pa.binary()),
                 pa.array([zlib.compress(level.tobytes(), 1)], pa.binary())], ["part", "repeated", "levels"])

        for batch in batches:
            for part, gaps in zip(batch.column("part").to_pylist(), batch.column("gaps")):
                if part != at:
                    if at is not None:
                        yield summary()
                    at = part
                    seen.fill(0)
                planes = np.frombuffer(gaps.as_buffer(), dtype=np.uint8).reshape(4, -1)
                cells = np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint64)
                first = np.flatnonzero(np.diff(cells, prepend=cells[0] + np.uint64(1)))
                total = seen[cells[first]] + np.diff(first, append=len(cells))
                seen[cells[first]] = np.minimum(total, 65535)
        if at is not None:
            yield summary()

    counted = (docs.select("text").mapInArrow(split, "part int, gaps binary").repartition(_TASKS, "part")
               .sortWithinPartitions("part").mapInArrow(count, "part int, repeated binary, levels binary"))
    repeated, levels = bytearray(parts * slots_each // 8), bytearray(parts * levels_each)
    with small_batches(docs.sparkSession):
        summaries = counted.collect()
    for part, bits, level in summaries:
        repeated[part * slots_each // 8 : (part + 1) * slots_each // 8] = bits
        levels[part * levels_each : (part + 1) * levels_each] = zlib.decompress(level)
    return _Sharing(bytes(repeated), bytes(levels))


def shingle_sets(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, its set's fingerprint ``set_id`` and size ``n``.

    ``common`` counts the shingles that may occur elsewhere, and ``central`` is their mean level of
    document counts; ``cells`` counts them in 64 parts of the hash space. ``prefix`` and ``shingles`` are null where no other document can reach the
    similarity.
    """
    sharing = docs.sparkSession.sparkContext.broadcast(_document_counts(docs, size))

    @frees_memory
    def describe(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids, sizes, commons, centrals, cells, prefixes, sets, sent = [], [], [], [], [], [], [], set()
                for row in _shingle_sets(part.column("text"), size):
                    n = len(row)
                    ids.append(int((mix(row).sum(dtype=np.uint64) + np.uint64(n)).view(np.int64)) if n else None)
                    sizes.append(n)
                    length = n - -(-percent * n // 100) + 1
                    level = sharing.value.look_up(row)
                    commons.append(np.count_nonzero(level))
                    centrals.append(level.mean() if n else 0.0)
                    if n == 0 or ids[-1] in sent or np.count_nonzero(level == 0) >= length:
                        for column in (cells, prefixes, sets):
                            column.append(None)
                        continue
                    sent.add(ids[-1])
                    cells.append(np.bincount((row[level > 0] >> np.uint64(58)).astype(np.int64), minlength=64))
                    order = np.lexsort((mix(row), level))[:length]
                    prefixes.append(row[order[level[order] > 0]].view(np.int64))
                    sets.append(row.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(commons, pa.int64()), pa.array(centrals, pa.float64()),
                     pa.array(cells, pa.list_(pa.int32())), pa.array(prefixes, pa.list_(pa.int64())),
                     pa.array(sets, pa.list_(pa.int64()))],
                    ["doc_id", "set_id", "n", "common", "central", "cells", "prefix", "shingles"])

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with small_batches(docs.sparkSession):
        described = stored(kept.mapInArrow(
            describe, "doc_id long, set_id long, n long, common long, central double, cells array<int>, "
                      "prefix array<long>, shingles array<long>"), "shingles")
    sharing.unpersist()
    return described


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that pass all prefix filters and reach the similarity."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b")
    reach = {c: f"int(size({c}) - ceil({percent} * size({c}) / 100) + 1)" for c in "xy"}
    return both.where(
        f"arrays_overlap(slice(x, 1, {reach['x']}), slice(y, 1, {reach['y']}))"
    ).where(
        f"arrays_overlap(slice(x, -{reach['x']}, {reach['x']}), slice(y, -{reach['y']}, {reach['y']}))"
    ).withColumn("common", F.size(F.array_intersect("x", "y"))).where(
        f"100 * common >= {percent} * (size(x) + size(y) - common)"
    ).select("a", "b")


def _foreign_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The sets that may link with a set of another component, each with its rarest-first prefix.

    ``sets`` has set_id, label, n and shingles. Only shingles that other components hold too can be
    shared with them. ``common`` counts these, and ``cells`` counts them in 64 parts of the hash
    space. A set with fewer of them than the similarity takes is left out. Their exact counts give
    the order, whatever the size of the corpus.
    """

    @frees_memory
    def describe(batches):
        for batch in batches:
            cells, prefixes = [], []
            for n, held in zip(batch.column("n").to_pylist(), batch.column("held")):
                tokens = held.values.field("token").to_numpy()
                order = np.lexsort((tokens, held.values.field("sets").to_numpy()))
                cells.append(np.bincount((tokens.view(np.uint64) >> np.uint64(58)).astype(np.int64), minlength=64))
                prefixes.append(tokens[order[: len(tokens) - -(-percent * n // 100) + 1]])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("set_id", "label", "n", "common")), pa.array(cells, pa.list_(pa.int32())),
                 pa.array(prefixes, pa.list_(pa.int64()))], ["set_id", "label", "n", "common", "cells", "prefix"])

    owned = sets.select("set_id", "label", F.explode("shingles").alias("token"))
    foreign = owned.groupBy("token").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("sets")).where("low != high")
    held = owned.select("set_id", "token").join(foreign.select("token", "sets"), "token").groupBy("set_id").agg(
        F.collect_list(F.struct("token", "sets")).alias("held"))
    held = held.withColumn("common", F.size("held").cast("long")).join(sets.select("set_id", "label", "n"), "set_id")
    return held.where(f"100 * common >= {percent} * n").mapInArrow(
        describe, "set_id long, label long, n long, common long, cells array<int>, prefix array<long>")


def similar_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id reachable by links, itself included. ``docs`` needs
    the columns doc_id and text; others are ignored. A null, empty or blank text has no shingles
    and links with nothing; a text of fewer than ``size`` words is one shingle. Rows that repeat
    stay in the result. A null doc_id is ignored as a component's name.
    """
    described = shingle_sets(docs, size, percent)
    sets = stored(described.where("shingles is not null").dropDuplicates(["set_id"]).select(
        "set_id", "n", "common", "central", "cells", "prefix", "shingles"), "sets")
    tokens = sets.select("set_id", "n", "common", "central", F.posexplode("prefix").alias("at", "token"))

    def fits(x: str, y: str) -> str:
        """Whether two sets that share a shingle at these places of the order can be similar."""
        x, y = ({c: f"{side}.{c}" for c in ("n", "common", "at")} for side in (x, y))
        before, after = (f"least({x['at']}, {y['at']})", f"least({x['common']} - {x['at']}, {y['common']} - {y['at']})")
        return f"{100 + percent} * ({before} + {after}) >= {percent} * ({x['n']} + {y['n']})"

    centres = tokens.groupBy("token").agg(
        F.max(F.struct("central", "set_id", "n", "common", "at")).alias("centre"), F.count("*").alias("sets")).where("sets > 1")
    near = stored(tokens.alias("own").join(centres, "token").where("own.set_id != centre.set_id").where(fits("own", "centre"))
                  .select(F.least("centre.set_id", "own.set_id").alias("a"), F.greatest("centre.set_id", "own.set_id").alias("b"))
                  .distinct(), "pairs")
    links = stored(_verified(near, sets, percent), "similar")

    groups = components(links)
    labelled = tokens.select("set_id", "token").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id"))
    mixed = labelled.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    left_open = labelled.join(mixed.select("token"), "token", "left_semi").select("set_id", "label").distinct()
    places = stored(_foreign_prefixes(sets.select("set_id", "n", "shingles").join(left_open, "set_id"), percent), "open")
    open_tokens = places.select("set_id", "label", "n", "common", "cells", F.posexplode("prefix").alias("at", "token"))
    shared = "aggregate(zip_with(x.cells, y.cells, (a, b) -> least(a, b)), 0, (sum, c) -> sum + c)"
    near_enough = f"{fits('x', 'y')} and {100 + percent} * {shared} >= {percent} * (x.n + y.n)"
    rest = (open_tokens.alias("x").join(open_tokens.alias("y"), F.expr(f"x.token = y.token and x.label < y.label and {near_enough}"))
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
            .join(near, ["a", "b"], "left_anti"))
    found = stored(_verified(rest, sets, percent), "similar")
    if not found.isEmpty():
        groups = components(links.unionByName(found))

    classes = described.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    classes = classes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id"))
    named = classes.groupBy("label").agg(F.min("first").alias("component_id"))
    named = classes.join(named, "label").select("set_id", "component_id")
    return described.select("doc_id", "set_id", F.col("n").alias("n_shingles")).join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_groups(spark.read.parquet(table_path(data_dir, "documents")))
