"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

A bounded sample of labelled texts is the index, each text with all its words; document frequencies
are those of the whole corpus. Words and word beginnings that occur in toxic texts far more often
than chance allows are terms that weigh more, so a few insults count in a long text. The labelled
vectors form an inverted index in blocks of examples with the largest weight of each term and
block; a search visits the blocks of the highest upper bounds first and leaves out all that cannot
hold a nearer example, so its neighbours are exact. Their labels, weighted by distance, are the
vote, and a monotone fit over the labelled examples (each without itself) turns votes into scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from feedlens.llm.calibration import pool_adjacent
from feedlens.llm.folds import fold, one_label
from feedlens.llm.graph import stored
from feedlens.llm.tokens import ALPHANUMERIC, mix, text_slices, words
from feedlens.sources.tables import table_path

#: About the most labelled texts in the index.
EXAMPLES = 2000
#: About the most labelled texts that show which terms mark toxic texts.
MARKED_TEXTS = 20000
#: Most terms that mark toxic texts.
MARKS = 4096
#: How much more a term weighs that marks toxic texts.
MARK_WEIGHT = 10.0
NEIGHBOURS = 15
#: Chosen terms after which a toxic text no longer speaks for further terms.
REASONS = 4
#: Smallest log-likelihood ratio of a term's excess in toxic texts.
EVIDENCE = 12.0
_BLOCK = 256
#: A term in more than one of so many examples is frequent.
_FREQUENT = 20
_BINS = 20


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the rows, and each term's row."""
    found = words(column, ALPHANUMERIC)
    rows = np.repeat(np.arange(len(column)), np.diff(found.bounds))
    hashes, owners = [found.hashes], [rows]
    code = np.zeros(len(rows), dtype=np.uint64)
    for i in range(6):
        long = found.ends - found.starts > max(i, 4)
        rows, code, starts, ends = rows[long], code[long], found.starts[long], found.ends[long]
        found = found._replace(starts=starts, ends=ends)
        code = code << np.uint64(8) | found.data[starts + i]
        if i >= 3:
            hashes.append(mix(code + np.uint64(i << 56)))
            owners.append(rows)
    return np.concatenate(hashes), np.concatenate(owners)


def toxic_marks(labelled: DataFrame) -> np.ndarray:
    """Ascending hashes of the terms that mark toxic texts among ``labelled`` (text, label)."""

    def count(batches):
        for batch in batches:
            for part in text_slices(batch, "text", 16 << 20):
                hashes, rows = _terms(part.column("text"))
                order = np.lexsort((rows, hashes))
                hashes, rows = hashes[order], rows[order]
                first = np.ones(len(hashes), dtype=bool)
                first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
                toxic = part.column("label").to_numpy(zero_copy_only=False)[rows[first]] == 1
                terms, at = np.unique(hashes[first], return_index=True)
                if len(terms):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(terms.view(np.int64)), pa.array(np.add.reduceat(toxic.astype(np.int64), at)),
                         pa.array(np.diff(at, append=len(toxic)))], ["term", "toxic", "texts"])

    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).head()
    rate = max(toxic, 1) / max(total, 1)
    excess = (F.expr("toxic * ln(toxic / texts)") - F.col("toxic") * float(np.log(rate))
              + F.expr("if(texts > toxic, (texts - toxic) * ln((texts - toxic) / texts), 0)")
              - (F.col("texts") - F.col("toxic")) * float(np.log(max(1 - rate, 1e-9))))
    found = labelled.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        count, "term long, toxic long, texts long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    found = found.where(f"toxic >= 3 and toxic > {2 * rate} * texts").withColumn("excess", 2 * excess)
    best = found.where(F.col("excess") >= EVIDENCE).orderBy(F.desc("excess"), "term").limit(MARKS).collect()
    best = sorted(best, key=lambda x: x["term"] % (1 << 64))
    terms = np.array([x["term"] for x in best], dtype=np.int64).view(np.uint64)
    clean = np.array([x["texts"] - x["toxic"] for x in best], dtype=float)
    texts = term_counts(labelled.where("label = 1").select("text"), terms).collect()
    return terms[_selected([np.frombuffer(x["terms"], dtype=np.int32) for x in texts], clean, rate)]


def _selected(texts: list[np.ndarray], clean: np.ndarray, rate: float) -> np.ndarray:
    """Positions of the terms to keep, found greedily.

    The strongest term comes first, and a toxic text stops counting once it has REASONS chosen
    terms. Words that merely come along in many copies of one toxic text are so left out.
    """
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    terms = np.concatenate([*texts, np.zeros(0, dtype=int)])
    order = np.argsort(terms, kind="stable")
    owner, at = owner[order], np.searchsorted(terms[order], np.arange(len(clean) + 1))
    reasons, chosen = np.zeros(len(texts), dtype=int), []
    toxic = np.diff(at).astype(float)
    while len(clean):
        total = toxic + clean
        excess = 2 * (toxic * np.log(np.maximum(toxic, 1) / np.maximum(total, 1) / rate)
                      + clean * np.log(np.maximum(clean, 1) / np.maximum(total, 1) / (1 - rate)))
        excess[(toxic < 3) | (toxic <= 2 * rate * total)] = 0
        best = int(np.argmax(excess))
        if excess[best] < EVIDENCE:
            break
        chosen.append(best)
        own = owner[at[best] : at[best + 1]]
        reasons[own] += 1
        done = own[reasons[own] == REASONS]
        for text in done:
            toxic[texts[text]] -= 1
        toxic[best] = 0
    return np.sort(np.array(chosen, dtype=int))


def _slots(terms: np.ndarray) -> np.ndarray:
    """Marks the leading 22 bits of all terms, to pass over most other hashes quickly."""
    slots = np.zeros(1 << 22, dtype=bool)
    slots[terms >> np.uint64(42)] = True
    return slots


def _counted(column: pa.Array, terms: np.ndarray, slots: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row's terms as ascending positions in ``terms``, and how often each occurs."""
    hashes, rows = _terms(column)
    likely = np.flatnonzero(slots[hashes >> np.uint64(42)])
    hashes, rows = hashes[likely], rows[likely]
    at = np.searchsorted(terms, hashes)
    right = at < len(terms)
    right[right] = terms[at[right]] == hashes[right]
    keys, counts = np.unique(rows[right] * (len(terms) + 1) + at[right], return_counts=True)
    cuts = np.searchsorted(keys, np.arange(len(column) + 1) * (len(terms) + 1))
    keys %= len(terms) + 1
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield keys[a:b], counts[a:b]


def term_counts(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """``texts`` with its terms and their counts as packed 32-bit numbers, without the text."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)
    others = [f for f in texts.schema if f.name != "text"]

    def count(batches):
        terms, slots = shared.value, _slots(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [[x.astype(np.int32).tobytes() for x in pair] for pair in _counted(part.column("text"), terms, slots)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in others), *(pa.array([x[i] for x in found], pa.binary()) for i in (0, 1))],
                    [*(f.name for f in others), "terms", "counts"])

    return texts.mapInArrow(count, StructType([*others, StructField("terms", BinaryType()), StructField("counts", BinaryType())]))


def _all_words(texts: DataFrame) -> np.ndarray:
    """Ascending hashes of all words of a bounded table of texts."""

    def distinct(batches):
        found = [np.zeros(0, np.uint64)]
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [np.unique(np.concatenate([*found, words(part.column("text"), ALPHANUMERIC).hashes]))]
        yield pa.RecordBatch.from_arrays([pa.array([found[0].tobytes()], pa.binary())], ["terms"])

    found = [np.frombuffer(r["terms"], dtype=np.uint64) for r in texts.select("text").mapInArrow(distinct, "terms binary").collect()]
    return np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]))


def inverse_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """The inverse document frequency of each term over all rows of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def seen(batches):
        terms, slots = shared.value, _slots(shared.value)
        total, rows = np.zeros(len(terms), dtype=np.int64), 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                for at, _ in _counted(part.column("text"), terms, slots):
                    total[at] += 1
                rows += len(part)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(at, -1)), pa.array(np.append(total[at], rows))], ["term", "documents"])

    found = docs.select("text").mapInArrow(seen, "term long, documents long").groupBy("term").agg(
        F.sum("documents").alias("documents")).toArrow()
    total = np.zeros(len(terms) + 1)
    total[found.column("term").to_numpy()] = found.column("documents").to_numpy()
    return np.log(1 + total[-1] / (1 + total[:-1]))


def _weights(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt(weights @ weights)


class BlockIndex:
    """Labelled TF-IDF vectors in an inverted index with the largest weight of each block.

    The lists of frequent terms are kept as full rows, all others as places and weights.
    """

    def __init__(self, examples: list[tuple[int, np.ndarray, np.ndarray, int]], idf: np.ndarray):
        self.idf = idf
        self.ids = np.array([x[0] for x in examples], dtype=np.int64)
        self.labels = np.array([x[3] for x in examples], dtype=np.float64)
        lengths = [len(x[1]) for x in examples]
        owner = np.repeat(np.arange(len(examples)), lengths)
        terms = np.concatenate([x[1] for x in examples] or [np.zeros(0, np.int64)]).astype(np.int64)
        weights = np.concatenate([_weights(x[1], x[2], idf) for x in examples] or [np.zeros(0)])
        self.blocks = -(-len(examples) // _BLOCK)
        cell = terms * self.blocks + owner // _BLOCK
        self.largest = np.zeros(len(idf) * self.blocks, dtype=np.float32)
        np.maximum.at(self.largest, cell, np.nextafter(weights.astype(np.float32), np.float32(2)))
        self.largest = self.largest.reshape(len(idf), self.blocks)
        sizes = np.bincount(terms, minlength=len(idf))
        frequent = np.flatnonzero(sizes > len(examples) / _FREQUENT)
        self.row = np.full(len(idf), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.rows = np.zeros((len(frequent), len(examples)))
        full = self.row[terms] >= 0
        self.rows[self.row[terms[full]], owner[full]] = weights[full]
        order = np.flatnonzero(~full)[np.lexsort((owner[~full], terms[~full]))]
        self.owner, self.weight = owner[order], weights[order]
        self.at = np.searchsorted(terms[order], np.arange(len(idf) + 1))

    def nearest(self, terms: np.ndarray, counts: np.ndarray, without: int | None, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the k nearest examples with a common term, nearest first.

        Equal cosines go by position. The example with the id ``without`` is left out.
        """
        if not self.blocks or not len(terms):
            return np.zeros(0, dtype=int), np.zeros(0)
        weights = _weights(terms, counts, self.idf)
        row = self.row[terms]
        a, sizes = self.at[terms], self.at[terms + 1] - self.at[terms]
        at = np.repeat(a - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = np.bincount(self.owner[at], np.repeat(weights, sizes) * self.weight[at], minlength=len(self.ids))
        row, common = row[row >= 0], weights[row >= 0]
        bounds = common @ self.largest[terms[self.row[terms] >= 0]]
        bounds += np.maximum.reduceat(scores, np.arange(0, len(scores), _BLOCK)) + 1e-9
        best, cosines, worst = np.zeros(0, dtype=int), np.zeros(0), 2e-9
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] < worst:
                break
            here = slice(block * _BLOCK, min((block + 1) * _BLOCK, len(scores)))
            own = np.round(scores[here] + common @ self.rows[row, here], 12)
            found = np.flatnonzero(own >= worst) + here.start
            if without is not None:
                found = found[self.ids[found] != without]
            best, cosines = np.append(best, found), np.append(cosines, own[found - here.start])
            order = np.lexsort((best, -cosines))[:k]
            best, cosines = best[order], cosines[order]
            worst = cosines[-1] if len(best) == k else worst
        return best, cosines


def _votes(docs: DataFrame, terms: np.ndarray, index: BlockIndex, leave_out: bool) -> DataFrame:
    """doc_id, the distance-weighted vote of its neighbours (null without any) and their ids."""
    shared = docs.sparkSession.sparkContext.broadcast((terms, index))

    def vote(batches):
        terms, index = shared.value
        slots = _slots(terms)
        for batch in batches:
            for part in text_slices(batch, "text"):
                votes, near = [], []
                for i, (at, counts) in zip(part.column("doc_id").to_pylist(), _counted(part.column("text"), terms, slots)):
                    found, cosines = index.nearest(at, counts, i if leave_out else None, NEIGHBOURS)
                    weights = 1 / (1.02 - cosines) ** 2
                    votes.append(float(weights @ index.labels[found] / weights.sum()) if len(found) else None)
                    near.append(index.ids[found[:3]].tolist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(votes, pa.float64()), pa.array(near, pa.list_(pa.int64()))],
                    ["doc_id", "vote", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(vote, "doc_id long, vote double, evidence array<long>")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, ``score`` (0 to 1) and ``evidence``, the ids of up to three nearest examples.

    ``docs`` has doc_id and text, ``labels`` doc_id and label (1: toxic). Null, empty and other
    texts without a term of the index get the toxic rate of such labelled texts and no evidence.
    Without labelled rows every score is 0. Each row of ``docs`` gives one row.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = max(labels.count(), 1)
    sample = labels.select("doc_id", F.col("label").cast("int").alias("label"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)).alias("at"))
    sample = sample.where(F.col("at") < int(min(1.0, MARKED_TEXTS / total) * (1 << 52)))
    labelled = stored(docs.join(F.broadcast(sample), "doc_id"), "labelled")
    marks = toxic_marks(labelled)
    examples = labelled.where(F.col("at") < int(min(1.0, EXAMPLES / total) * (1 << 52))).dropDuplicates(["doc_id"])
    examples = stored(examples.select("doc_id", "text", "label"), "examples")
    terms = np.union1d(_all_words(examples), marks)
    idf = inverse_frequencies(docs, terms) * np.where(np.isin(terms, marks), MARK_WEIGHT, 1.0)
    rows = term_counts(examples, terms).orderBy("doc_id").collect()
    vectors = [(r["doc_id"], np.frombuffer(r["terms"], np.int32), np.frombuffer(r["counts"], np.int32), r["label"]) for r in rows]
    index = BlockIndex([x for x in vectors if len(x[1])], idf)

    bins = F.round(F.col("vote") * _BINS).cast("int").alias("bin")
    votes = _votes(examples, terms, index, True).join(examples.select("doc_id", "label"), "doc_id").groupBy(bins).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")).collect()
    counts = {r["bin"]: (r["toxic"], r["texts"]) for r in votes}
    toxic, texts = np.array([counts.get(i, (0, 0)) for i in range(_BINS + 1)], dtype=float).T
    rates = pool_adjacent(toxic, texts) if texts.any() else np.linspace(0, 1, _BINS + 1)
    none = counts.get(None, (0, 1))
    table = F.array(*(F.lit(float(x)) for x in rates))
    score = F.when(F.col("vote").isNull(), F.lit(none[0] / none[1])).otherwise(
        0.99 * F.element_at(table, F.round(F.col("vote") * _BINS).cast("int") + 1) + 0.01 * F.col("vote"))
    return _votes(docs, terms, index, False).select("doc_id", score.alias("score"), "evidence")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a third of them is held out of training."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = one_label(spark.read.parquet(table_path(data_dir, "labels")), "toxic").where(fold(F.col("doc_id"), 3) != 1)
    return score_toxicity(docs, labels).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")
