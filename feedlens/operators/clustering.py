"""Text clustering of posts with ``pyspark.ml``.

Featurisation: text split at every single space with Java ``String.split`` semantics
(trailing empty tokens dropped, case kept), counted into 1000 buckets by MurmurHash3 x86
32-bit with seed 42 (``HashingTF``). Clustering: Euclidean k-means. Featuriser and centres
live in one ``PipelineModel`` so a saved model scores new text exactly as it was trained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1000
NUM_CLUSTERS = 5
MAX_ITERATIONS = 20
SEED = 20240314


def featurizer_stages(num_features: int = NUM_FEATURES) -> list:
    """Stages mapping ``text`` to a ``features`` vector of hashed token counts.

    Null text becomes a single space, which has no tokens, so it gets the zero vector.
    """
    return [
        SQLTransformer(statement="SELECT *, coalesce(text, ' ') AS _text FROM __THIS__"),
        RegexTokenizer(
            inputCol="_text", outputCol="_tokens", pattern=" ", gaps=True,
            minTokenLength=0, toLowercase=False,
        ),
        HashingTF(inputCol="_tokens", outputCol="features", numFeatures=num_features),
    ]


def distinct_posts(posts: DataFrame, *more: Column) -> DataFrame:
    """(id, text) and further columns, once per post id: rows that share an id are copies."""
    return posts.select("id", "text", *more).distinct()


def term_vectors(posts: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """(id, bucket, count) for each distinct post id and non-empty bucket."""
    model = Pipeline(stages=featurizer_stages(num_features)).fit(posts.limit(0))
    sparse = model.transform(distinct_posts(posts)).select("id", F.unwrap_udt("features").alias("v"))
    cells = sparse.select("id", F.explode(F.map_from_arrays("v.indices", "v.values")).alias("bucket", "count"))
    return cells.select("id", "bucket", F.col("count").cast("bigint").alias("count"))


def cluster_pipeline(
    k: int = NUM_CLUSTERS, max_iter: int = MAX_ITERATIONS, seed: int = SEED,
    num_features: int = NUM_FEATURES,
) -> Pipeline:
    """Featuriser followed by k-means; the row solver copes with fewer distinct vectors than k."""
    kmeans = KMeans(
        k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol="cluster",
        distanceMeasure="euclidean", solver="row",
    )
    return Pipeline(stages=featurizer_stages(num_features) + [kmeans])


def train(posts: DataFrame, **params) -> PipelineModel:
    """Fit the clustering pipeline on the distinct posts of ``posts``.

    Without any post there is nothing to cluster: the model then has no centres.
    """
    if posts.isEmpty():
        return Pipeline(stages=cluster_pipeline(**params).getStages()[:-1]).fit(posts)
    return cluster_pipeline(**params).fit(distinct_posts(posts))


def _score(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """``posts`` with the nearest centre as ``cluster``, null for a model without centres."""
    scored = model.transform(posts)
    cluster = F.col("cluster") if "cluster" in scored.columns else F.lit(None)
    return scored.withColumn("cluster", cluster.cast("int"))


def assign(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """(id, cluster) for every distinct post id: the nearest centre, ties to the lower index."""
    return _score(model, distinct_posts(posts)).select("id", "cluster")


def cluster_sizes(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """(cluster, posts): distinct ids per centre, 0 for a centre that is nearest to none."""
    last = model.stages[-1]
    centres = len(last.clusterCenters()) if isinstance(last, KMeansModel) else 0
    every = posts.sparkSession.range(centres).select(F.col("id").cast("int").alias("cluster"))
    held = assign(model, posts).groupBy("cluster").agg(F.count(F.lit(1)).alias("posts"))
    return every.join(held, "cluster", "left").select("cluster", F.coalesce("posts", F.lit(0)).alias("posts"))


def examples(model: PipelineModel, posts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` posts with the smallest ids, scored, listed by cluster then id."""
    first = posts.orderBy("id").limit(n).select("id", "text")
    return _score(model, first).select("cluster", "id", "text").orderBy("cluster", "id")


def language_mix(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Distinct ids per (cluster, author language); copies of an id agree on lang."""
    scored = _score(model, distinct_posts(posts, F.col("user.lang").alias("lang")))
    return scored.groupBy("cluster", "lang").agg(F.count(F.lit(1)).alias("posts"))


def label_records(model: PipelineModel, records: DataFrame) -> DataFrame:
    """(record_id, cluster) for every record of a table or stream, repeats included."""
    return _score(model, records.select("record_id", "text")).select("record_id", "cluster")


def compare_cluster_counts(posts: DataFrame, counts: Sequence[int] = range(1, 11), max_iter: int = MAX_ITERATIONS,
                           seed: int = SEED) -> DataFrame:
    """For each number of clusters: the centres found and the squared distance of all posts to the nearest.

    All models train on the same vectors, one per distinct post. A single cluster has their mean as
    its centre. The distances follow from sums per
    cluster, so one pass gives the costs of all models.
    """
    spark = posts.sparkSession
    vectors = Pipeline(stages=featurizer_stages()).fit(posts.limit(0)).transform(distinct_posts(posts)).select("features").persist()
    try:
        if vectors.isEmpty():
            return spark.createDataFrame([], "k INT, clusters INT, cost DOUBLE")
        models = {k: KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features", predictionCol=f"k{k}", solver="row").fit(vectors)
                  for k in counts if k > 1}
        scored = vectors.withColumn("k1", F.lit(0))
        for model in models.values():
            scored = model.transform(scored)
        values = F.unwrap_udt("features").getField("values")
        scored = scored.withColumn("square", F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
        chosen = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"k{k}").alias("cluster")) for k in counts]))
        rows = scored.select("features", "square", chosen.alias("c")).groupBy("c.k", "c.cluster").agg(
            Summarizer.sum(F.col("features")).alias("total"), F.count(F.lit(1)).alias("posts"), F.sum("square").alias("square"))
        centres = {k: model.clusterCenters() for k, model in models.items()}
        costs = dict.fromkeys(counts, 0.0)
        for r in rows.collect():  # one row per centre
            total = r.total.toArray()
            centre = total / r.posts if r.k == 1 else centres[r.k][r.cluster]
            costs[r.k] += max(0.0, r.square - 2 * float(centre @ total) + r.posts * float(centre @ centre))
        found = [(k, len(centres.get(k, [None])), costs[k]) for k in counts]
        return spark.createDataFrame(found, "k INT, clusters INT, cost DOUBLE")
    finally:
        vectors.unpersist()


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save featuriser settings and centres; an existing path is refused unless overwriting."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
