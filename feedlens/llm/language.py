"""Language identification by sparse multinomial logistic regression on character n-grams.

A text becomes counts of its lower-cased runs of one to three characters, hashed to 8192 features,
weighted by inverse document frequency over the whole corpus and scaled to unit length. The model
is trained online with the follow-the-regularised-leader rule and elastic-net penalties on a
bounded sample of labelled texts, and a temperature is then fitted on a part kept out of training.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedlens.llm.folds import fold
from feedlens.llm.graph import small_batches
from feedlens.llm.tokens import frees_memory, text_bytes, text_slices
from feedlens.sources.tables import table_path

FEATURES = 1 << 13
#: About the most labelled texts used for training.
TRAINING_TEXTS = 6000
#: Texts of a rare language that are used beyond its share.
TEXTS_EACH = 50


def _counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Each row's counts of hashed character n-grams."""
    data, offsets = text_bytes(column)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    text = np.frombuffer(data.tobytes().decode("utf-8").lower().encode("utf-32-le"), dtype=np.uint32)
    if len(text) != starts[-1]:  # lower-casing made some characters longer
        rows = [x.lower() for x in column.fill_null("").to_pylist()]
        starts = np.cumsum([0, *map(len, rows)])
        text = np.frombuffer("".join(rows).encode("utf-32-le"), dtype=np.uint32)
    one = text * np.uint32(2654435761)
    two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(2246822519)
    three = (two[:-1] ^ (one[2:] >> np.uint32(11))) * np.uint32(3266489917)
    hashed = [(x >> np.uint32(19)).astype(np.int64) for x in (one, two, three)]
    for a, b in zip(starts[:-1], starts[1:]):
        runs = [x[a : max(a, b - n)] for n, x in enumerate(hashed)]
        yield np.bincount(np.concatenate(runs), minlength=FEATURES)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts) * idf
    return x / max(np.sqrt(x @ x), 1e-12)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each feature over all rows of ``docs``."""

    @frees_memory
    def seen(batches):
        total, rows = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                for counts in _counts(part.column("text")):
                    total += counts > 0
                    rows += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(FEATURES + 1)), pa.array(np.append(total, rows))], ["feature", "documents"])

    with small_batches(docs.sparkSession):
        found = docs.select("text").mapInArrow(seen, "feature long, documents long").groupBy("feature").agg(
            F.sum("documents")).collect()
    total = np.zeros(FEATURES + 1)
    for feature, documents in found:
        total[feature] = documents
    return np.log((1 + total[-1]) / (1 + total[:-1])) + 1


def _train(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rate=0.5, beta=1.0, l1=0.02, l2=0.01, passes=3) -> np.ndarray:
    """Class weights learned online from examples of (features, values, class)."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / rate + l2))

    for _ in range(passes):
        for at, x, y in rows:
            w = weights(at)
            p = np.exp(w.T @ x - np.max(w.T @ x))
            p /= p.sum()
            p[y] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weights(slice(None))


def _softmax(scores: np.ndarray, temperature: float) -> np.ndarray:
    e = np.exp((scores - scores.max(axis=1, keepdims=True)) / temperature)
    return e / e.sum(axis=1, keepdims=True)


def train_language_model(labelled: DataFrame, idf: np.ndarray, most: int = TRAINING_TEXTS) -> dict | None:
    """Fit on about ``most`` rows (doc_id, text, lang), chosen by a hash of id and text length.

    Each language gives its share of them, a rare one up to TEXTS_EACH. Returns the languages,
    weights and temperature, or None without labelled rows.
    """
    totals = labelled.groupBy("lang").count().orderBy("lang").collect()
    languages = [x["lang"] for x in totals]
    if not languages:
        return None
    total = sum(x["count"] for x in totals)
    share = F.element_at(F.create_map(*(F.lit(x) for t in totals for x in (
        t["lang"], int(min(1.0, max(most / total, TEXTS_EACH / t["count"])) * (1 << 52))))), F.col("lang"))
    sample = labelled.withColumn("at", F.xxhash64("doc_id", F.length("text"))).where(F.pmod("at", F.lit(1 << 52)) < share)

    @frees_memory
    def fit(batches):
        rows = []
        for batch in batches:
            for part in text_slices(batch, "text"):
                for counts, lang in zip(_counts(part.column("text")), part.column("lang").to_pylist()):
                    x = _weighted(counts, idf).astype(np.float32)
                    at = np.flatnonzero(x).astype(np.int32)
                    rows.append((at, x[at], languages.index(lang)))
        if not rows:
            return
        kept_out = rows[::5] if len(rows) >= 50 else rows
        weights = _train([r for i, r in enumerate(rows) if i % 5] if len(rows) >= 50 else rows, len(languages))
        scores = np.array([x @ weights[at] for at, x, _ in kept_out])
        right = np.array([y for *_, y in kept_out])
        grid = np.geomspace(0.05, 20, 60)
        loss = [-np.log(_softmax(scores, t)[np.arange(len(right)), right] + 1e-12).mean() for t in grid]
        out = io.BytesIO()
        np.savez_compressed(out, weights=weights.astype(np.float32), temperature=grid[int(np.argmin(loss))])
        yield pa.RecordBatch.from_arrays([pa.array([out.getvalue()], pa.binary())], ["model"])

    one_task = sample.select("at", "text", "lang").repartition(1).sortWithinPartitions("at", "text")
    with small_batches(labelled.sparkSession):
        fitted = one_task.mapInArrow(fit, "model binary").collect()
    if not fitted:
        return None
    with np.load(io.BytesIO(bytes(fitted[0][0]))) as found:
        return {"languages": languages, "weights": found["weights"], "temperature": float(found["temperature"])}


def identify_languages(docs: DataFrame, model: dict | None, idf: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    Whole texts are read. A text that is null or has no letter is ``und`` with score 0, and so is
    every text without a model. Columns of ``docs`` that have one of these names are replaced, and a
    column ``_letters`` is left out. Repeated rows stay.
    """
    fields = [f for f in docs.schema if f.name not in ("lang_pred", "score", "_letters")]
    shared = docs.sparkSession.sparkContext.broadcast((model, idf))

    @frees_memory
    def predict(batches):
        model, idf = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                letters = np.array(part.column("_letters").to_pylist(), dtype=bool)
                best, score = np.array(["und"] * len(letters), dtype=object), np.zeros(len(letters))
                if model and letters.any():
                    x = np.array([_weighted(c, idf) @ model["weights"] for c in _counts(part.column("text"))])
                    p = _softmax(x, model["temperature"])
                    best = np.where(letters, np.array(model["languages"], dtype=object)[p.argmax(axis=1)], "und")
                    score = np.where(letters, p.max(axis=1), 0.0)
                columns = [part.column(f.name) for f in fields]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(best, pa.string()), pa.array(score)],
                    [*(f.name for f in fields), "lang_pred", "score"])

    schema = StructType([*fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*(f.name for f in fields), letters.alias("_letters")).mapInArrow(predict, schema)


def language_model(docs: DataFrame) -> tuple[dict | None, np.ndarray]:
    """The model learned from the rows of ``docs`` outside the held-out fold, and the corpus weights."""
    idf = inverse_frequencies(docs)
    labelled = docs.where("text is not null and lang is not null").where(fold(F.col("doc_id"), 5) != 0)
    return train_language_model(labelled.select("doc_id", "text", "lang"), idf), idf


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out of training."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    model, idf = language_model(docs)
    read = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "text")
    return identify_languages(read, model, idf).drop("text")
