"""Quality scores of documents from statistics of their text.

Random Fourier features approximate a Gaussian kernel over the standardised statistics. Ridge
weights solve the normal equations, which are summed partition by partition, and a monotone fit
on another part of the labelled texts turns ridge scores into probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.calibration import pool_adjacent
from feedlens.llm.folds import fold, one_label
from feedlens.llm.graph import stored
from feedlens.llm.tokens import SPACED, ngrams, text_bytes, text_slices, words
from feedlens.sources.tables import table_path

#: Random features, the kernel's width and the ridge penalty for each labelled text.
FEATURES = 256
WIDTH = 3.0
RIDGE = 1e-4
_BINS = 500

_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": [32, 9], "line": [10, 13],
    "stop": [44, 46], "mark": [33, 63], "bar": [124], "symbol": [35, 36, 37, 38, 42, 60, 62, 64, 94, 95, 126],
    "other": range(128, 256),
}
_IN_CLASS = np.array([[b in kept for kept in _CLASSES.values()] for b in range(256)], dtype=np.float64)
STATISTICS = ["bytes", "words", "length", "distinct", "repeated", "commonest", "trigrams", *_CLASSES]


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the array ``x`` of statistics of each whole text; zeros without text."""

    def describe(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = words(part.column("text"), SPACED)
                grams = ngrams(found.hashes, 3)
                size = found.ends - found.starts
                out = np.zeros((len(part), len(STATISTICS)))
                data, offsets = text_bytes(part.column("text"))
                for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
                    if a == b:
                        continue
                    own = found.hashes[a:b]
                    text = data[offsets[i] : offsets[i + 1]]
                    counts = np.unique(own, return_counts=True)[1]
                    runs = grams[a : max(a, b - 2)]
                    out[i, :7] = (
                        np.log(len(text)), np.log(b - a), np.log(size[a:b].mean()), len(counts) / (b - a),
                        np.count_nonzero(own[1:] == own[:-1]) / (b - a), counts.max() / (b - a),
                        len(np.unique(runs)) / len(runs) if len(runs) else 1)
                    out[i, 7:] = np.sqrt(np.bincount(text, minlength=256) @ _IN_CLASS / len(text))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(list(out), pa.list_(pa.float64()))], ["doc_id", "x"])

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(describe, "doc_id long, x array<double>")


def _fourier(x: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The random features of standardised statistics, and a constant."""
    random = np.random.default_rng(7)
    directions = random.normal(0, 1 / WIDTH, (len(STATISTICS), FEATURES))
    shifts = random.uniform(0, 2 * np.pi, FEATURES)
    z = np.sqrt(2 / FEATURES) * np.cos(np.clip((x - mean) / spread, -5, 5) @ directions + shifts)
    return np.hstack([z, np.ones((len(x), 1))])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, len(STATISTICS))


def fit_quality(labelled: DataFrame) -> dict | None:
    """The model learned from rows (doc_id, x, label); every fourth fold of them calibrates it."""
    moments = labelled.select(*(F.struct(F.avg(F.col("x")[i]), F.stddev_pop(F.col("x")[i])) for i in range(len(STATISTICS)))).head()
    if moments[0][0] is None:
        return None
    mean, spread = np.array([tuple(m) for m in moments], dtype=float).T
    spread = np.maximum(spread, 1e-6)
    aside = fold(F.col("doc_id"), 5) == 4

    def equations(batches):
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = _fourier(_matrix(batch), mean, spread)
            y = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
            total += z.T @ np.column_stack([z, y])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    sums = labelled.where(~aside).select("x", "label").mapInArrow(equations, "total binary").rdd.map(
        lambda row: np.frombuffer(row[0])).treeReduce(np.add).reshape(FEATURES + 1, -1)
    rows = max(sums[-1, FEATURES], 1)
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * rows * np.eye(FEATURES + 1), sums[:, -1])
    model = {"mean": mean, "spread": spread, "weights": weights, "rates": None}
    raw = apply_quality(labelled.where(aside), model, ["label"])
    binned = raw.groupBy(F.floor(F.col("score") * _BINS).cast("int").alias("bin")).agg(
        F.sum("label").cast("double"), F.count("*").cast("double")).collect()
    counts = np.zeros((2, _BINS + 1))
    for at, good, total in binned:
        counts[:, at] = good, total
    if counts[1].any():
        model["rates"] = pool_adjacent(*counts)
    return model


def apply_quality(described: DataFrame, model: dict | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score`` of rows with statistics ``x``; 0.5 without a model."""
    fields = [described.schema[c] for c in keep]

    def score(batches):
        for batch in batches:
            if model is None:
                raw = np.full(len(batch), 0.5)
            else:
                raw = np.clip(_fourier(_matrix(batch), model["mean"], model["spread"]) @ model["weights"], 0, 1)
                if model["rates"] is not None:  # a little of the ridge score keeps its order within equal rates
                    raw = 0.99 * model["rates"][(raw * _BINS).astype(int)] + 0.01 * raw
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(raw)], [*keep, "score"])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in fields), "score double"])
    return described.select(*keep, "x").mapInArrow(score, schema)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and ``score``, the probability that a document is good, for each row of ``docs``.

    ``labels`` has doc_id and label (1: good). Null and empty texts are scored like any other,
    from zero statistics. Without labels every score is 0.5.
    """
    described = stored(text_statistics(docs), "statistics")
    return apply_quality(described, fit_quality(described.join(labels, "doc_id")), ["doc_id"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; a fifth of them is held out of training."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = one_label(spark.read.parquet(table_path(data_dir, "labels")), "quality").where(fold(F.col("doc_id"), 5) != 0)
    return score_quality(docs, labels).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
