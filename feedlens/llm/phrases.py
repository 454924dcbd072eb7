"""Collocations: phrases of two to five words that occur together more often than by chance.

Phrases are counted in tries of word ids. A task reads its texts into a trie, one array of nodes a
level, and spills it once it has taken in enough words: every subtree goes, as one sorted and
compressed run, to the partition that its prefix belongs to. There the runs are merged. A subtree
hangs below three words, so that even phrases behind a frequent word spread over many partitions;
phrases of two words are spilled by themselves.

The ids of the most frequent words are their ranks, so runs are small. Words that are too rare for
any phrase end a phrase. The table of ranks is sent to every task and has a fixed largest size;
frequent words beyond it keep a 64-bit hash as their id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.graph import stored
from feedlens.llm.tokens import _table, mix, text_slices, words
from feedlens.sources.tables import table_path

LONGEST = 5
LEAST = 100
TOP = 2000
#: Words that a task takes in before it spills, and words whose phrases one partition merges.
SPILL_WORDS = 1 << 21
PART_WORDS = 1 << 22
#: Words with a rank as id: 8 MB in every task.
RANKED_WORDS = 1 << 20

_BREAKS = [*b".,;:!?", *range(0x0A, 0x0E)]
_WORD = _table([0x20, 0x09, *_BREAKS])
_IS_BREAK = ~_table(_BREAKS)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASHED = np.uint64(1 << 63)


def _group_hashes(groups: pa.Array) -> np.ndarray:
    """A 64-bit hash of each row's group name."""
    named = groups.dictionary_encode()
    hashes = [int.from_bytes(hashlib.blake2b(g.encode(), digest_size=8).digest(), "little") for g in named.dictionary.to_pylist()]
    return np.array(hashes or [0], dtype=np.uint64)[named.indices.to_numpy(zero_copy_only=False)]


def _word_ids(hashes: np.ndarray, ranked: np.ndarray, ranks: np.ndarray, all_ranked: bool) -> np.ndarray:
    """Ids of word hashes: the rank from 1; for others a hash with the top bit, or 0 if they are too rare."""
    rest = np.zeros(len(hashes), np.uint64) if all_ranked else hashes | _HASHED
    if not len(ranked):
        return rest
    at = np.minimum(np.searchsorted(ranked, hashes), len(ranked) - 1)
    return np.where(ranked[at] == hashes, ranks[at], rest)


def word_counts(texts: DataFrame) -> DataFrame:
    """group, word and n for rows (group, text): occurrences of every word."""
    lower = F.translate("text", _UPPER, _LOWER)
    each = texts.select("group", F.explode(F.split(lower, r"[\x20\x09.,;:!?\x0A-\x0D]+")).alias("word")).where("word != ''")
    return each.groupBy("group", "word").agg(F.count("*").alias("n"))


class _Trie:
    """Phrases of the texts taken in since the last spill, as columns of word ids."""

    def __init__(self, parts: int):
        self.parts = parts
        self.held: list[np.ndarray] = []
        self.size = 0

    def add(self, ids: np.ndarray, room: np.ndarray) -> None:
        """Take in words; ``room`` has the words up to the end of each one's phrase, itself included."""
        padded = np.concatenate([ids, np.zeros(LONGEST, np.uint64)])
        starts = np.flatnonzero(room >= 2)
        columns = [np.where(room[starts] > k, padded[starts + k], np.uint64(0)) for k in range(LONGEST)]
        self.held.append(np.stack(columns))
        self.size += len(ids)

    def spill(self) -> Iterator[tuple[int, bytes]]:
        """(partition, run) of every subtree, and an empty trie again."""
        rows = np.concatenate(self.held, axis=1) if self.held else np.zeros((LONGEST, 0), np.uint64)
        self.held, self.size = [], 0
        pairs = rows.copy()
        pairs[2:] = 0
        for deep, table in enumerate((pairs, rows[:, rows[2] > 0])):
            table, counts = _combined(table, np.ones(table.shape[1], np.int64))
            key = np.zeros(table.shape[1], np.uint64)
            for k in range(3 if deep else 2):
                key = mix(key * np.uint64(31) + table[k])
            part = (key % np.uint64(self.parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
            for a, b in zip(edges, edges[1:]):
                rows_here = order[a:b]
                yield 2 * int(part[rows_here[0]]) + deep, _packed(table[:, rows_here], counts[rows_here])


def _combined(table: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct columns of ``table`` and the sum of their counts."""
    if not table.shape[1]:
        return table, counts
    order = np.lexsort(table[::-1])
    table = table[:, order]
    new = np.flatnonzero(np.concatenate([[True], (table[:, 1:] != table[:, :-1]).any(axis=0)]))
    return table[:, new], np.add.reduceat(counts[order], new)


def _packed(table: np.ndarray, counts: np.ndarray) -> bytes:
    """A run as compressed bytes. Equal bytes of neighbouring numbers lie together, so small ids take little room."""
    numbers = np.ascontiguousarray(np.concatenate([table, counts[None].astype(np.uint64)]))
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(LONGEST + 1, -1, 8).transpose(0, 2, 1))
    return len(counts).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = int.from_bytes(run[:8], "little")
    planes = np.frombuffer(pa.decompress(run[8:], (LONGEST + 1) * 8 * size, codec="zstd"), np.uint8)
    numbers = np.ascontiguousarray(planes.reshape(LONGEST + 1, 8, size).transpose(0, 2, 1)).view(np.uint64)[..., 0]
    return numbers[:-1], numbers[-1].astype(np.int64)


def _merge(least: int):
    """Merge the runs of one partition and give its frequent phrases."""

    def run(key: tuple, runs: pa.Table) -> pa.Table:
        deep = key[0].as_py() % 2
        tables, counts = zip(*(_unpacked(r.as_py()) for r in runs["run"]))
        table, counts = _combined(np.concatenate(tables, axis=1), np.concatenate(counts))
        ids, found = [], []
        changed = np.zeros(table.shape[1], dtype=bool)
        changed[:1] = True
        for k in range(LONGEST):
            changed[1:] |= table[k, 1:] != table[k, :-1]
            if k < (2 if deep else 1) or k > 1 and not deep:
                continue
            nodes = np.flatnonzero(changed)
            total = np.add.reduceat(counts, nodes)
            kept = (total >= least) & (table[k, nodes] > 0)
            ids += table[: k + 1, nodes[kept]].T.astype(np.int64).tolist()
            found += total[kept].tolist()
        return pa.table({"ids": pa.array(ids, pa.list_(pa.int64())), "f": pa.array(found, pa.int64())})

    return run


def _phrase_room(found, ids: np.ndarray) -> np.ndarray:
    """For each word: how many words its longest phrase has, up to ``LONGEST``; 0 for a word that ends phrases."""
    breaks = np.concatenate([[0], np.cumsum(_IS_BREAK[found.data])])
    joined = np.zeros(len(ids), dtype=bool)
    if len(ids):
        joined[:-1] = (breaks[found.starts[1:]] == breaks[found.ends[:-1]]) & (ids[1:] > 0)
        row_ends = found.bounds[1:] - 1
        joined[row_ends[row_ends >= 0]] = False
    room = (ids > 0).astype(np.int64)
    reach = ids > 0
    for k in range(1, LONGEST):
        reach = reach & np.concatenate([joined[k - 1 :], np.zeros(min(k - 1, len(ids)), dtype=bool)])
        room += reach
    return room


def frequent_phrases(texts: DataFrame, counts: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Phrases that occur at least ``least`` times, and the words of their ids.

    The first table has ids (word ids, in order) and f (occurrences within pieces, overlaps
    included), for phrases of two to five words. The second has id, group, word and f for each
    frequent word. ``texts`` has the columns group and text, ``counts`` comes from ``word_counts``.
    """
    spark = texts.sparkSession

    @F.pandas_udf("long")
    def word_hash(group: pd.Series, word: pd.Series) -> pd.Series:
        hashes = words(pa.array(word, pa.string()), _WORD).hashes
        return pd.Series(mix(hashes ^ _group_hashes(pa.array(group, pa.string()))).view(np.int64))

    frequent = stored(counts.where(F.col("n") >= least).withColumn("hash", word_hash("group", "word")), "frequent_words")
    top = frequent.orderBy(F.desc("n"), "hash").limit(RANKED_WORDS).select("hash").toPandas()["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(top)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0]
    parts = -(-int(total) // PART_WORDS) or 1
    shared = spark.sparkContext.broadcast((top[order], (order + 1).astype(np.uint64), len(top) < RANKED_WORDS))

    @F.pandas_udf("long")
    def word_id(hashes: pd.Series) -> pd.Series:
        return pd.Series(_word_ids(hashes.to_numpy(np.int64).view(np.uint64), *shared.value).view(np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _Trie(parts)

        def spilled() -> Iterator[pa.RecordBatch]:
            for part, packed in trie.spill():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "run": pa.array([packed], pa.binary())})

        for batch in batches:
            for piece in text_slices(batch, "text"):
                found = words(piece.column("text"), _WORD)
                groups = np.repeat(_group_hashes(piece.column("group")), np.diff(found.bounds))
                ids = _word_ids(mix(found.hashes ^ groups), *shared.value)
                trie.add(ids, _phrase_room(found, ids))
                if trie.size >= SPILL_WORDS:
                    yield from spilled()
        yield from spilled()

    runs = texts.select("group", "text").mapInArrow(run, "part long, run binary")
    phrases = runs.groupBy("part").applyInArrow(_merge(least), "ids array<long>, f long")
    return stored(phrases, "phrases"), stored(frequent.select(word_id("hash").alias("id"), "group", "word", F.col("n").alias("f")), "words")


def collocations(docs: DataFrame, group: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each group: lang, rank, phrase, a, l, r, n and score.

    Texts are cut into pieces at punctuation and line breaks, and ASCII letters are lower-cased. A
    phrase occurs ``a`` times. Its score is ``1000 a n / (l r)``, rounded down, for the cut into two
    parts that gives the least; ``l`` and ``r`` count the parts and ``n`` all words of the group. A
    phrase that never occurs outside a longer one is left out. Null texts have no words, and a null
    group is named ``und``. Repeated rows count again. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(word_counts(texts), "word_counts")
    phrases, vocabulary = frequent_phrases(texts, counts, least)

    shorter = F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)")))
    covered = phrases.where(F.size("ids") > 2).select(shorter.alias("ids"), "f").distinct()
    free = phrases.join(covered, ["ids", "f"], "left_anti")

    parts = phrases.unionByName(vocabulary.select(F.array("id").alias("ids"), "f"))
    cut = free.select("ids", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("cut"))
    cut = cut.withColumn("left", F.expr("slice(ids, 1, cut)")).withColumn("right", F.expr("slice(ids, cut + 1, size(ids))"))
    cut = cut.join(parts.select(F.col("ids").alias("left"), F.col("f").alias("l")), "left").join(
        parts.select(F.col("ids").alias("right"), F.col("f").alias("r")), "right")
    totals = counts.groupBy(F.col("group").alias("lang")).agg(F.sum("n").alias("n"))
    groups = vocabulary.select(F.col("id").alias("first"), F.col("group").alias("lang"))
    cut = cut.withColumn("first", F.col("ids")[0]).join(groups, "first").join(totals, "lang")
    cut = cut.withColumn("score", F.expr("(1000 * {} * {}) div ({} * {})".format(*[f"cast({c} as decimal(16,0))" for c in "anlr"])))
    best = cut.groupBy("lang", "ids", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    scored = best.select("lang", "ids", "a", "best.l", "best.r", "n", "best.score")

    # phrases that may be among the first get their words, and equal ones are then ordered by them
    order = [F.desc("score"), F.desc("a")]
    ahead = Window.partitionBy("lang").orderBy(*order)
    near = stored(scored.withColumn("ahead", F.rank().over(ahead)).where(F.col("ahead") <= top).drop("ahead"), "scored")
    named = near.select("ids", F.posexplode("ids").alias("at", "id")).join(vocabulary.select("id", "word"), "id")
    named = named.groupBy("ids").agg(F.array_join(F.expr("array_sort(collect_list(struct(at, word))).word"), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    ranked = near.join(named, "ids").withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language of the documents table."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
