"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from feedlens.llm import phrases

SCHEMA = "doc_id long, text string, lang string, word string, n int"


def counted(rows, least, top):
    """All phrases counted in plain dictionaries."""
    found, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, f in found.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in kept.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and f[p[i:j]] <= a}
        scored = []
        for p, a in kept.items():
            if p not in inner:
                cuts = [(1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def corpus():
    rng = random.Random(3)
    words = ["The", "cat", "Éclair", "éclair", "sat", "on", "a", "mat", "x", "中文", "rare"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" "] * 9 + ["  ", "\t", ", ", ".\n", " "]) for _ in range(rng.randint(0, 60)))
        rows.append((i, text, rng.choice(["en", "en", "en", "de", None]), "clash", 1))
    return rows + [(300, None, "en", None, None), (301, "", "fr", None, None), (302, "the cat " * 3000, "en", None, None)] + [rows[5]] * 30


@pytest.mark.parametrize("ranked", [1 << 20, 3])
@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_match_plain_counts(spark, monkeypatch, ranked, top):
    monkeypatch.setattr(phrases, "RANKED_WORDS", ranked)
    monkeypatch.setattr(phrases, "PART_WORDS", 2000)
    rows = corpus()
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), least=6, top=top).collect()
    assert sorted(tuple(r) for r in found) == counted(rows, 6, top)


def test_a_task_spills_and_goes_on():
    trie = phrases._Trie(4)
    runs = []
    for _ in range(3):
        trie.add(phrases.np.array([1, 2, 3, 1, 2, 3], "u8"), phrases.np.array([3, 2, 1, 3, 2, 1]))
        runs += trie.spill()
    tables = [phrases._unpacked(run) for part, run in runs if part % 2]
    assert [t.tolist() for t, _ in tables] == [[[1], [2], [3], [0], [0]]] * 3 and sum(c.sum() for _, c in tables) == 6


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
