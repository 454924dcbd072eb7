"""Text clustering invariants: token totals, nearest centres, topics and model reload."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF

from feedlens.operators import clustering as ml
from feedlens.sources.tables import POSTS_SCHEMA

T0 = dt.datetime(2026, 5, 14, 9)
TOPICS = ["engine wheel brake gear", "goal match striker pitch", "flour oven bake dough"]


@pytest.fixture(scope="module")
def posts(spark):
    rows = []
    for i in range(90):
        words = TOPICS[i % 3].split()
        text = " ".join(words[(i + j) % 4] for j in range(6))
        rows.append((i, T0, T0, text, ("en", "n", "h")))
    rows.append((90, T0, T0, None, None))
    rows.append((0, T0, T0, rows[0][3], ("en", "n", "h")))  # an exact repeat of id 0
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def test_term_vectors_sum_to_token_counts(spark, posts):
    vec = ml.term_vectors(posts)
    totals = {r["id"]: r["t"] for r in vec.groupBy("id").agg({"count": "sum"}).withColumnRenamed("sum(count)", "t").collect()}
    texts = {r["id"]: r["text"] for r in posts.dropDuplicates(["id"]).collect()}
    for i, text in texts.items():
        expected = 0 if text is None else len([t for t in text.split(" ")])
        assert totals.get(i, 0) == expected


def test_buckets_match_hashing_tf(spark, posts):
    htf = HashingTF(numFeatures=ml.NUM_FEATURES)
    row = ml.term_vectors(posts).where("id = 1").collect()
    text = posts.where("id = 1").first()["text"]
    expected = {}
    for tok in text.split(" "):
        expected[htf.indexOf(tok)] = expected.get(htf.indexOf(tok), 0) + 1
    assert {r["bucket"]: r["count"] for r in row} == expected


def test_every_post_goes_to_its_nearest_centre(spark, posts):
    model = ml.train(posts, k=3)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(ml.distinct_posts(posts)).select("features", "cluster").collect()
    for r in scored:
        d = [float(np.sum((r["features"].toArray() - c) ** 2)) for c in centres]
        assert d[r["cluster"]] == pytest.approx(min(d))


def test_separated_topics_are_recovered(spark, posts):
    model = ml.train(posts, k=3)
    got = {r["id"]: r["cluster"] for r in ml.assign(model, posts).where("id < 90").collect()}
    groups = {}
    for i, c in got.items():
        groups.setdefault(i % 3, set()).add(c)
    assert all(len(s) == 1 for s in groups.values())
    assert len({next(iter(s)) for s in groups.values()}) == 3


def test_one_row_per_distinct_post(spark, posts):
    model = ml.train(posts, k=3)
    assert ml.assign(model, posts).count() == 91


def test_reloaded_model_predicts_the_same(spark, posts, tmp_path):
    model = ml.train(posts, k=3)
    path = str(tmp_path / "model")
    ml.save_model(model, path)
    with pytest.raises(Exception):
        ml.save_model(model, path)
    again = ml.assign(ml.load_model(path), posts).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, ml.assign(model, posts).collect()))


def test_fewer_distinct_texts_than_clusters(spark):
    rows = [(i, T0, T0, ["a b", "c d"][i % 2], None) for i in range(10)]
    df = spark.createDataFrame(rows, POSTS_SCHEMA)
    assert ml.cluster_sizes(ml.train(df), df).count() <= 2


def test_every_centre_is_reported(spark, posts):
    model = ml.train(posts, k=3)
    one = posts.where("id = 1")
    sizes = {r["cluster"]: r["posts"] for r in ml.cluster_sizes(model, one).collect()}
    assert set(sizes) == {0, 1, 2} and sorted(sizes.values()) == [0, 0, 1]


def test_no_posts_give_a_model_without_centres(spark, posts, tmp_path):
    none = posts.limit(0)
    model = ml.train(none)
    ml.save_model(model, str(tmp_path / "empty"))
    model = ml.load_model(str(tmp_path / "empty"))
    assert ml.assign(model, none).collect() == [] and ml.cluster_sizes(model, none).collect() == []
    assert ml.examples(model, none).collect() == [] and ml.language_mix(model, none).collect() == []


def test_language_mix_and_examples_follow_the_assignment(spark, posts):
    model = ml.train(posts, k=3)
    cluster = {r["id"]: r["cluster"] for r in ml.assign(model, posts).collect()}
    lang = {r["id"]: r["user"] and r["user"]["lang"] for r in posts.collect()}
    mix = {(r["cluster"], r["lang"]): r["posts"] for r in ml.language_mix(model, posts).collect()}
    assert mix == Counter((c, lang[i]) for i, c in cluster.items())
    rows = [(r["cluster"], r["id"]) for r in ml.examples(model, posts, n=20).collect()]
    assert rows == sorted(rows) and all(cluster[i] == c for c, i in rows)
