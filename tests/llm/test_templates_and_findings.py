"""License notices and reviewed findings given by the caller. All texts and credentials are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from feedlens.llm import licenses, secrets

DOCS = "doc_id long, text string, source string"
NOTICE = "You may share this Work, whole or in part, if every copy names its first author and carries these terms."


def test_notices_match_every_stretch_of_text(spark):
    rng = random.Random(2)
    words = [w for w in re.split(r"[^a-z]+", NOTICE.lower()) if w]
    texts = [None, "", NOTICE, NOTICE * 2]
    for _ in range(60):
        kept = [w if rng.random() < rng.choice((0.7, 0.9)) else "other" for w in words]
        texts.append(" ".join(rng.choices(words[:6] + ["lorem", "ipsum"], k=rng.randrange(40)) + kept + ["dolor"] * rng.randrange(9)))
    distinct = set(words)
    needed, span = -int(-licenses.CONTAINMENT * len(distinct) // 1), len(distinct) * 3 // 2

    def quoted(text):
        found = [w for w in re.split(r"[^a-z]+", (text or "").lower()) if w]
        return any(len(distinct & set(found[i:i + span])) >= needed for i in range(len(found)))

    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    rows = licenses.license_summary(docs, {NOTICE: "share"}).collect()
    want = {i for i, t in enumerate(texts) if quoted(t)}
    assert {r.doc_id for r in rows if r.labels == "share"} == want and 2 < len(want) < len(texts) - 2 == len(rows) - 2
    with pytest.raises(ValueError):
        licenses.license_summary(docs, {" . ": "empty"})


def test_reviewed_findings_decide_unclear_cases(spark):
    """Keys of mixed letters against build numbers in hex; neither form nor place settles which is which."""
    rng = random.Random(6)
    mixed = lambda: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=30)) + "7"
    build = lambda: "".join(rng.choices("0123456789abcdef", k=30)) + "7"
    texts = [f"then send {mixed() if i % 2 else build()} along" for i in range(400)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    reviewed = secrets.candidates(docs.where("doc_id < 200")).withColumn("label", F.col("doc_id") % 2)
    odd = reviewed.limit(3).withColumn("label", F.lit(None).cast("long")).unionByName(reviewed.limit(2).withColumn("value", F.lit(None).cast("string")))
    held_out = docs.where("doc_id >= 200")
    scores = {r.doc_id: r.score for r in secrets.score_secrets(held_out, findings=reviewed.unionByName(odd)).collect()}
    assert len(scores) == 200 and sum((s >= 0.5) == (i % 2 == 1) for i, s in scores.items()) >= 195
    assert all(s == 0 for s in (r.score for r in secrets.score_secrets(held_out, findings=reviewed.limit(0)).collect()))
