"""The corpus pipeline and its stages on small rows. All texts and credentials are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

import corpus_pipeline
from feedlens.llm import captures, language, ngram_join

COLUMNS = "doc_id long, text string, lang string, source string, score string, _letters string, row string, key string"


def text(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(size))


def rows_of(spark, pairs, lang="xx"):
    """Rows whose further columns carry the names that the stages use inside."""
    return spark.createDataFrame([(i, t, lang, "s", "own", "own", "own", "own") for i, t in pairs], COLUMNS)


def test_language_stage_keeps_columns_with_clashing_names(spark):
    docs = rows_of(spark, [(i, text(i, 20)) for i in range(9)] + [(9, None), (10, "12 34")])
    kept = corpus_pipeline.keep_identified(spark, docs, "")
    assert kept.columns == docs.columns
    found = kept.collect()
    assert {r.doc_id for r in found} == set(range(9)) and all(r.score == r._letters == r.key == "own" for r in found)


def test_rare_languages_and_an_empty_sample_give_a_model(spark):
    docs = rows_of(spark, [(i, text(i, 8)) for i in range(60)]).union(rows_of(spark, [(100, "zz yy zz"), (101, "zz yy yy")], "yy"))
    labelled, idf = docs.select("doc_id", "text", "lang"), language.inverse_frequencies(docs)
    assert language.train_language_model(labelled, idf, most=1)["languages"] == ["xx", "yy"]
    assert language.train_language_model(labelled.limit(0), idf) is None


def test_near_duplicates_with_repeated_and_null_ids(spark):
    long = text(1, 200)
    near = " ".join([*long.split()[:-1], "changed"])
    pairs = [(1, long), (2, near), (2, text(2, 50)), (3, text(3, 50)), (3, text(3, 50)), (None, text(4, 50)), (None, text(3, 50)), (5, None), (6, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, rows_of(spark, pairs), "").collect()
    texts = [r.text for r in kept]
    assert len([t for t in texts if t in (long, near)]) == 1
    assert sorted(t for t in texts if t and t not in (long, near)) == sorted(text(i, 50) for i in (2, 3, 4))
    assert {r.doc_id for r in kept if not r.text} == {5, 6} and all(r.row == r.key == "own" for r in kept)
    plain = corpus_pipeline.keep_one_of_each_group(spark, rows_of(spark, [(4, near), (3, long), (9, None)]), "")
    assert sorted(r.doc_id for r in plain.collect()) == [3, 9]


def test_benchmark_copies_and_credentials_in_rows_without_an_id(spark, data_root):
    folder = f"{data_root}/sf0.001"
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=lambda t: len(t or ""))
    docs = rows_of(spark, [(None, f"{text(1, 30)} {item}"), (None, text(2, 30)), (7, f"{item} {text(3, 9)}"), (7, text(4, 30))])
    kept = corpus_pipeline.drop_benchmark_copies(spark, docs, folder)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {text(2, 30), text(4, 30)}

    rng = random.Random(3)
    value = lambda: "".join(rng.choices("0123456789abcdef", k=20))
    docs = rows_of(spark, [(None if i % 2 else 1, f"{text(i, 9)} password={value()} {text(i, 5)}") for i in range(40)]
                   + [(None, f"{text(i, 9)} someone.{i}@mail7.example.com 4111222233334444") for i in range(40)])
    masked = [r.text for r in corpus_pipeline.hide_secrets(spark, docs, "").collect()]
    assert len(masked) == 80 and sum("password=[secret]" in t for t in masked) == 40 and sum("4111222233334444" in t for t in masked) == 40


def test_headers_that_differ_in_letter_case_only(spark):
    at = lambda hour: dt.datetime(2026, 1, 1, hour)
    rows = [(1, "http://site.example/a", at(1), "response", {"Set-Cookie": "a", "set-cookie": "b", "ETag": "1"}, "body"),
            (2, "http://site.example/a", at(2), "revisit", {"ETag": "1"}, None), (3, "http://site.example/b", at(2), "revisit", None, None)]
    kinds = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string"
    found = {r.record_id: r for r in captures.resolve_revisits(spark.createDataFrame(rows, kinds)).collect()}
    assert found[2].headers == {"set-cookie": "b", "etag": "1"} and found[2].body == "body" and found[3].outcome == "missing"


def test_all_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "size", "taken"]
    rows = mixed.collect()
    assert 0 < len(rows) <= docs.count() and len({r.doc_id for r in rows}) == len(rows)
    assert all(0 < r.taken <= 3 * r.size and r.size == len(r.text.split()) for r in rows)


def test_texts_reach_python_in_small_batches(spark, monkeypatch):
    def checked(run):
        def wrapped(batches):
            def small():
                for batch in batches:
                    assert batch.nbytes < 8 << 20
                    yield batch

            return run(small())

        return wrapped

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    monkeypatch.setattr(ngram_join, "frees_memory", checked)
    docs = spark.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.concat("id", F.repeat(F.lit(" word"), F.lit(1000))).alias("text"))
    assert ngram_join.shingle_sets(docs).where("n = 2").count() == 4000
    assert spark.conf.get(setting) == before
