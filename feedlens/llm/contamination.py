"""Benchmark items that occur in training texts, also as edited copies.

The items are the small side: a task holds an index of their rarest word pairs and reads its texts
once for each block of items. Where a few of an item's pairs stand close together, and the text
around them shares enough words with the item to reach the wanted score, both are aligned word by
word with the Smith-Waterman recurrence. The score is the best local alignment's share of a perfect
one.

Pairs that many items hold are left out of the index, but only as many of an item's as a copy can
spare: with up to a third of the words replaced, wherever they stand, enough of the rarer pairs stay.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.graph import small_batches, stored
from feedlens.llm.tokens import ALPHANUMERIC, frees_memory, list_column, ngrams, text_slices, words
from feedlens.sources.tables import table_path

#: Fewest words of an item that is looked for.
SHORTEST = 4
#: Smallest score of a reported copy.
SCORE = 0.5
#: Penalty of a replaced, added or missing word; a common word earns 1.
EDIT = 0.5
#: Word pairs of an item that start a comparison; a run of four words has as many.
PAIRS = 3
#: Most alignments a task remembers for equal stretches of text.
_KNOWN = 50_000
#: About the most words of all items in one index; more items are searched for block by block.
BLOCK_WORDS = 1_000_000
#: About the most pairs that are matched to items at once; the texts of a batch are split beyond that.
_MATCHES = 1 << 20
_BITS = 24


def _item_words(items: DataFrame) -> DataFrame:
    """item_id and its word hashes."""

    @frees_memory
    def describe(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = words(part.column("text"), ALPHANUMERIC)
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id"), list_column(found.hashes.view(np.int64), np.diff(found.bounds), pa.int64())],
                    ["item_id", "item_words"])

    kept = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(describe, "item_id long, item_words array<long>")


class ItemIndex:
    """The items' words, and for each of their rarer word pairs the items that hold it."""

    def __init__(self, items: list[tuple[int, np.ndarray]], score: float):
        self.ids = [x[0] for x in items]
        self.words = [x[1] for x in items]
        self.distinct = [np.unique(x) for x in self.words]
        self.score = score
        self.sizes = np.array([len(x) for x in self.words])
        # An alignment that scores half of a perfect one spans at most twice the item's words.
        self.spans = np.ceil(self.sizes * (1 + (1 - score) / EDIT)).astype(np.int64)
        # With a third of the words replaced, a third of the pairs less one are left.
        left = -(-self.sizes // 3) - 1
        self.needed = np.clip(left, 1, PAIRS)
        owner, joined = self._rare_pairs(np.maximum(left - self.needed, 0))
        order = np.argsort(joined, kind="stable")
        self.owner = owner[order]
        self.pairs, first = np.unique(joined[order], return_index=True)
        self.at = np.append(first, len(joined))
        self.likely = np.zeros(1 << _BITS, dtype=bool)
        self.likely[self.pairs >> np.uint64(64 - _BITS)] = True

    def _rare_pairs(self, spare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and their distinct pairs, without the commonest that fill at most ``spare`` places of an item."""
        found = [np.unique(ngrams(x, 2), return_counts=True) for x in self.words]
        owner = np.repeat(np.arange(len(found)), [len(p) for p, _ in found])
        pairs, times = (np.concatenate(x) for x in zip(*found))
        _, kind, holders = np.unique(pairs, return_inverse=True, return_counts=True)
        order = np.lexsort((pairs, -holders[kind], owner))
        owner, pairs, filled = owner[order], pairs[order], np.cumsum(times[order])
        before = np.concatenate([[0], np.cumsum([t.sum() for _, t in found])])[owner]
        rare = filled - before > spare[owner]
        return owner[rare], pairs[rare]

    def places(self, hashes: np.ndarray, bounds: np.ndarray):
        """Row, item, first and last word (exclusive) of the stretches worth a comparison."""
        grams = ngrams(hashes, 2)
        at = np.flatnonzero(self.likely[grams >> np.uint64(64 - _BITS)])
        pair = np.minimum(np.searchsorted(self.pairs, grams[at]), len(self.pairs) - 1)
        row = np.searchsorted(bounds, at, side="right") - 1
        right = (self.pairs[pair] == grams[at]) & (at + 2 <= bounds[row + 1])
        at, pair, row = at[right], pair[right], row[right]
        sizes = self.at[pair + 1] - self.at[pair]
        ends = np.searchsorted(row, np.unique(row), side="right")
        total = np.cumsum(sizes)
        cuts = ends[np.flatnonzero(np.diff(total[ends - 1] // _MATCHES, append=-1))]
        for a, b in zip([0, *cuts[:-1]], cuts):
            yield from self._stretches(at[a:b], pair[a:b], row[a:b], sizes[a:b], bounds)

    def _stretches(self, at: np.ndarray, pair: np.ndarray, row: np.ndarray, sizes: np.ndarray, bounds: np.ndarray):
        item = self.owner[np.repeat(self.at[pair] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        at, row = np.repeat(at, sizes), np.repeat(row, sizes)
        order = np.lexsort((at, item, row))
        at, row, item = at[order], row[order], item[order]
        last = np.arange(len(at)) + self.needed[item] - 1
        inside = last < len(at)
        at_last = np.where(inside, last, 0)
        close = inside & (row[at_last] == row) & (item[at_last] == item) & (at[at_last] - at < self.spans[item])
        begin, end, row, item = at[close], at[at_last[close]] + 2, row[close], item[close]
        new = np.ones(len(begin), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - end[:-1] > self.spans[item[1:]])
        first = np.flatnonzero(new)
        final = np.append(first[1:], len(begin))[: len(first)] - 1
        row, item = row[first], item[first]
        start = np.maximum(bounds[row], begin[first] - self.spans[item])
        return zip(row.tolist(), item.tolist(), start.tolist(), np.minimum(bounds[row + 1], end[final] + self.spans[item]).tolist())

    def can_reach(self, item: int, text: np.ndarray) -> bool:
        """Whether an alignment with ``text`` could reach the score, by the words that both hold.

        Neither side's best run, with 1 for a shared word and the penalty for any other, can be
        below the alignment's score.
        """
        distinct, least = self.distinct[item], self.score * self.sizes[item]
        at = np.minimum(np.searchsorted(distinct, text), len(distinct) - 1)
        shared = distinct[at] == text
        if _best_run(shared) < least:
            return False
        held = np.zeros(len(distinct), dtype=bool)
        held[at[shared]] = True
        return _best_run(held[np.searchsorted(distinct, self.words[item])]) >= least


def _best_run(shared: np.ndarray) -> float:
    total = np.concatenate([[0.0], np.cumsum(np.where(shared, 1.0, -EDIT))])
    return float((total - np.minimum.accumulate(total)).max())


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """The best local alignment's score and its first and last word (exclusive) in ``text``."""
    steps = EDIT * np.arange(len(text) + 1)
    row, begin = np.zeros(len(text) + 1), np.arange(len(text) + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(text == word, 1.0, -EDIT)
        above = row[1:] - EDIT
        now, start = np.zeros(len(text) + 1), np.arange(len(text) + 1)
        better = np.maximum(diagonal, above)
        now[1:] = np.maximum(better, 0)
        start[1:] = np.where(better > 0, np.where(diagonal >= above, begin[:-1], begin[1:]), start[1:])
        reach = now + steps
        source = np.maximum.accumulate(np.where(reach >= np.maximum.accumulate(reach), np.arange(len(now)), 0))
        now, start = reach[source] - steps, start[source]
        row, begin = now, start
        top = int(np.argmax(row))
        if row[top] > best[0]:
            best = (float(row[top]), int(begin[top]), top)
    return best


def _finder(shared: Broadcast, score: float):
    """The task function that finds the items of an index in documents."""

    @frees_memory
    def find(batches):
        index, known = shared.value, {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = words(part.column("text"), ALPHANUMERIC)
                rows, out = [], []
                for row, item, start, end in index.places(found.hashes, found.bounds):
                    text = found.hashes[start:end]
                    if not index.can_reach(item, text):
                        continue
                    key = item, hashlib.blake2b(text.tobytes(), digest_size=16).digest()
                    best = known.get(key) or align(index.words[item], text)
                    if len(known) < _KNOWN:
                        known[key] = best
                    reached, first, last = best
                    if reached >= score * len(index.words[item]):
                        before = start - int(found.bounds[row])
                        rows.append(row)
                        out.append((index.ids[item], reached / len(index.words[item]), before + first, before + last))
                columns = list(zip(*out)) or [[]] * 4
                kinds = [pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["doc_id", "item_id", "score", "start_word", "end_word"])

    return find


def benchmark_copies(docs: DataFrame, items: DataFrame, score: float = SCORE, size: int = SHORTEST) -> DataFrame:
    """doc_id, item_id, score, start_word and end_word of each item found in a document.

    ``docs`` has doc_id and text, ``items`` item_id and text. Items beyond BLOCK_WORDS words are
    searched for in blocks, each in its own pass over the texts. An item's best place in a document
    is reported once. Null and empty texts match nothing, and so do items of fewer than ``size``
    words. Repeated documents or items do not repeat a result.
    """
    schema = "doc_id long, item_id long, score double, start_word long, end_word long"
    spark = docs.sparkSession
    described = stored(_item_words(items.dropDuplicates(["item_id"])).where(F.size("item_words") >= max(size, 2)), "items")
    total = described.agg(F.sum(F.size("item_words"))).head()[0] or 0
    blocks = -(-total // BLOCK_WORDS)
    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = described.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if rows:
            index = spark.sparkContext.broadcast(ItemIndex([(r[0], np.array(r[1], dtype=np.int64).view(np.uint64)) for r in rows], score))
            with small_batches(spark):
                found = found.unionByName(stored(kept.mapInArrow(_finder(index, score), schema), "copies"))
            index.unpersist()
    best = F.max_by(F.struct("start_word", "end_word"), F.struct("score", -F.col("start_word")))
    return found.groupBy("doc_id", "item_id").agg(
        F.max("score").alias("score"), best.alias("place")).select("doc_id", "item_id", "score", "place.start_word", "place.end_word")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and score."""
    return benchmark_copies(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))
