"""From raw documents to a training mix in five stages.

Each stage takes the documents that the previous one kept, as written and read again, and returns
the documents that go on. The last adds how often and how far the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.contamination import benchmark_copies
from feedlens.llm.graph import small_batches, stored
from feedlens.llm.language import identify_languages, language_model
from feedlens.llm.mixing import mix_documents
from feedlens.llm.ngram_join import similar_groups
from feedlens.llm.secrets import mask_secrets
from feedlens.sources.tables import table_path


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language (no text, no letters); fill in missing ``lang`` values.

    If there are no labelled texts to learn from, missing values stay null.
    """
    model, idf = language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    found = identify_languages(docs.select(rest, "text"), model, idf).where("lang_pred != 'und'")
    lang = F.coalesce("rest.lang", "lang_pred").alias("lang")
    return found.select(*(F.col("text") if c == "text" else lang if c == "lang" else F.col("rest")[c].alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Where ids are null or repeat, a hash of id and text stands for the id, so each such row is
    judged by its own text. Rows that repeat in id and text are one document.
    """
    shared = stored(docs.groupBy(F.col("doc_id").alias("id")).count().where("count > 1 or id is null").select("id"), "shared_ids")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("key"), "text", F.lit(False).alias("hashed"))
    if not shared.isEmpty():
        hashed = F.col("mark").isNotNull()
        rows = rows.drop("hashed").join(shared.withColumn("mark", F.lit(1)), F.expr("key <=> id"), "left").select(
            "row", F.when(hashed, F.xxhash64("key", "text")).otherwise(F.col("key")).alias("key"), "text", hashed.alias("hashed"))
    groups = stored(similar_groups(rows.select(F.col("key").alias("doc_id"), "text")), "groups")
    copies = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct(), "copies")
    kept = rows.join(copies, "key", "left_anti")
    if not shared.isEmpty():
        kept = kept.where("not hashed").unionByName(kept.where("hashed").dropDuplicates(["key"]))
    return kept.select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or an edited copy of one.

    A hash of its text stands for each document, so null and repeated ids do not matter.
    """
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("key"))
    leaks = benchmark_copies(docs.select(F.xxhash64("text").alias("doc_id"), "text"), items).select(F.col("doc_id").alias("key"))
    return rows.join(stored(leaks.distinct(), "leaks"), "key", "left_anti").select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep what the mix takes: ``size`` and ``taken`` count a document's words and those taken."""
    return mix_documents(docs)


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_copies),
    ("secrets", hide_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        kept = stage(spark, docs, data_dir)
        with small_batches(spark):
            docs = stored(kept, name)
    return docs
