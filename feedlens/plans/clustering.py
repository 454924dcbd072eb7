"""Clustering jobs over the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import clustering as ml
from feedlens.operators import posts as post_ops
from feedlens.operators.schema import schema_rows
from feedlens.session import new_run_dir
from feedlens.sources import POSTS_SCHEMA, read_table
from feedlens.streaming.archive import read_archive


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def post_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed token counts per distinct post: (id, bucket, count)."""
    return ml.term_vectors(_posts(spark, data_dir))


def train_post_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train five clusters and report how many distinct posts each centre holds."""
    posts = _posts(spark, data_dir)
    return ml.cluster_sizes(ml.train(posts), posts)


def assign_post_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, then give every distinct post id its nearest centre."""
    posts = _posts(spark, data_dir)
    return ml.assign(ml.train(posts), posts)


def reload_cluster_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the model, then load it back (as a later job would) and score posts."""
    posts = _posts(spark, data_dir)
    path = model_dir or new_run_dir(spark, "cluster_model")
    ml.save_model(ml.train(posts), path)
    return ml.assign(ml.load_model(path), posts)


def cluster_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred posts by id with their cluster, listed cluster by cluster."""
    posts = _posts(spark, data_dir)
    return ml.examples(ml.train(posts), posts)


def cluster_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per (cluster, author language)."""
    posts = _posts(spark, data_dir)
    return ml.language_mix(ml.train(posts), posts)


def cluster_kept_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters trained on, and assigned to, posts that mention a tracked keyword."""
    kept = post_ops.keyword_filter(_posts(spark, data_dir))
    return ml.assign(ml.train(kept), kept)


def compare_cluster_counts(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """How well one to ``most`` text clusters fit the posts."""
    return ml.compare_cluster_counts(_posts(spark, data_dir), range(1, most + 1))


def profile_and_cluster_posts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Collect the keyword archive, then profile and cluster it as a later job would.

    The archive (every keyword post as a JSON line, one folder per micro-batch) is loaded
    with its schema inferred over the whole corpus and exposed as the ``posts_archive`` view.
    Written under ``output_dir``: ``schema`` (path, type, nullable), ``preview`` (language,
    author name and text of the first hundred posts by id), ``top_languages`` (the fifty
    languages with most posts), ``model`` (featuriser and five centres) and ``examples``.
    Returns the examples: the first hundred posts by id with their cluster, by cluster.
    """
    from feedlens.plans.streams import archive_kept_posts

    root = (output_dir or new_run_dir(spark, "profile_and_cluster_posts")).rstrip("/")
    archive_kept_posts(spark, data_dir, output_dir=f"{root}/collect")
    lines = read_archive(spark, f"{root}/collect/archive/archive")
    archive = spark.createDataFrame([], POSTS_SCHEMA) if lines.isEmpty() else spark.read.json(
        f"{root}/collect/archive/archive").drop("batch_id")
    archive.createOrReplaceTempView("posts_archive")
    schema_rows(spark, archive.schema).write.mode("errorifexists").parquet(f"{root}/schema")
    post_ops.post_preview(archive).write.mode("errorifexists").parquet(f"{root}/preview")
    post_ops.top_languages(archive).write.mode("errorifexists").parquet(f"{root}/top_languages")
    model = ml.train(archive)
    ml.save_model(model, f"{root}/model")
    ml.examples(model, archive).write.mode("errorifexists").parquet(f"{root}/examples")
    return spark.read.parquet(f"{root}/examples").orderBy("cluster", "id")
