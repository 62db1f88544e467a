"""Phrase mining against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from shopsight.llm import phrases


def expected(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        kept = []
        for p, a in candidates.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Few words that recur in phrases, with all marks that end a piece."""
    rng = random.Random(seed)
    words = ["the", "The", "new york", "new york city", "São Paulo", "a\x0bb", "x y", "go", "éa", "a", "a a"]
    marks = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", " ! ", "\r"]
    texts = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(30))))
             for _ in range(n)]
    return [*texts, ("en", None), ("fr", ""), ("und", "a a a a"), (None, "...")]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_same_as_plain_counting(spark, longest):
    rows = made_up_texts(longest, 300)
    df = spark.createDataFrame([(r[0], r[1], 1) for r in rows], "lang string, text string, n long").repartition(3)
    found = phrases.mine_phrases(df, longest=longest, top=25)
    assert sorted(map(tuple, found.collect())) == expected(rows, longest, 10, 25)


def test_tiles_count_every_pair():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 2**63, 6000, np.uint64)
    first, last = ids[(rng.random(200_000) ** 4 * 6000).astype(int)], ids[(rng.random(200_000) ** 4 * 6000).astype(int)]
    found = Counter()
    parts = list(phrases.count_pairs(first, last, ids[:4096], ids[:4096]))
    assert len(parts) > 1  # some tiles are dense
    for a, b, n in parts:
        found.update(dict(zip(zip(a.tolist(), b.tolist()), n.tolist())))
    assert found == Counter(zip(first.tolist(), last.tolist()))


def test_large_counts_stay_exact(spark):
    a, left, right = 3 * 10**14, 7 * 10**14 + 1, 4 * 10**14 + 3
    table = spark.createDataFrame([(5, a, [1])], "id long, n long, heads array<long>")
    counts = spark.createDataFrame([(1, left), (5 ^ 2, right)], "id long, n long")
    row, = phrases.with_scores(table, counts, 2).collect()
    assert row.score == 1000000 * a * a // (left * right)


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
