"""Merkle fingerprints of small texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.llm.fingerprints import changed_paragraphs, fingerprint, likeness, same_text

PARAGRAPHS = [f"Paragraph {i} tells of thing {i}. It ends with number {i * 7}!\n" for i in range(20)]


def pairs(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    prints = df.select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    return prints.select("*", same_text(F.col("a"), F.col("b")).alias("same"), likeness(F.col("a"), F.col("b")).alias("like"),
                         changed_paragraphs("a", "b").alias("changed")).collect()


def test_equal_roots_mean_equal_texts(spark):
    texts = [None, "", " ", "\n", "\n\n", "a", "a\n", "a\n\n", "a\n\n\nb", "a\n\nb", "ab", "a b", "a.b", "a..b", "a.\nb", "é" * 200, "é" * 201]
    texts += ["word " * 50_000, "word " * 50_000 + "."]
    prints = [r.p for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").orderBy("i").select(
        fingerprint("text").alias("p")).collect()]
    assert prints[0] == prints[1]
    assert len({p[:64] for p in prints}) == len(texts) - 1


def test_differences_are_located(spark):
    text = "".join(PARAGRAPHS[:8]) + "\n" + "".join(PARAGRAPHS[8:])
    other = text.replace("thing 3", "nothing").replace("number 84", "number 85")
    longer = text + "One more.\n"
    same, edited, grown, apart = pairs(spark, [(text, text), (text, other), (text, longer), (text, "Something else.")])
    assert same.same and same.like == 1 and same.changed == []
    assert not edited.same and 0.85 < edited.like < 1
    assert [tuple(p) for p in edited.changed] == [(0, 3), (1, 4)]
    assert 0.9 < grown.like < 1 and [tuple(p) for p in grown.changed][0] == (1, 12)
    assert apart.like == 0 and len(apart.changed) == 9 + 12  # eight paragraphs and the empty line, then twelve


def test_replaced_end_keeps_its_share(spark):
    text = "".join(PARAGRAPHS)
    cut = len(text) * 3 // 4
    (row,) = pairs(spark, [(text, text[:cut] + "x" * (len(text) - cut))])
    assert 0.65 < row.like < 0.8
