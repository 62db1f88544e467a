"""Packing whole documents: every token in one place, and hardly a sequence too many."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopsight.llm import best_fit, bpe


def unfolded(counts: np.ndarray) -> list[list[tuple[int, int]]]:
    """Every sequence of a plan as its documents' (offset, length)."""
    places = best_fit.plan(counts)
    out: dict[int, list[tuple[int, int]]] = {}
    for p, following in itertools.zip_longest(places, places[1:]):
        same = following is not None and following["length"] == p["length"]
        for i in range(int((following["first"] if same else counts[p["length"]]) - p["first"])):
            out.setdefault(int(p["sequence"] + i // p["each"]), []).append(
                (int(p["offset"] + i % p["each"] * p["length"]), int(p["length"])))
    return list(out.values())


def fewest(lengths: list[int], size: int) -> int:
    """The smallest possible number of sequences, by trying all ways."""
    best = len(lengths)

    def put(i: int, gaps: list[int]) -> None:
        nonlocal best
        if len(gaps) >= best:
            return
        if i == len(lengths):
            best = len(gaps)
            return
        for k in range(len(gaps)):
            if gaps[k] >= lengths[i]:
                put(i + 1, gaps[:k] + [gaps[k] - lengths[i]] + gaps[k + 1:])
        put(i + 1, [*gaps, size - lengths[i]])

    put(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_plan_against_all_ways(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
    packed = unfolded(np.bincount(lengths, minlength=21))
    assert sorted(n for s in packed for _, n in s) == sorted(lengths)
    for s in packed:
        assert [at for at, _ in sorted(s)] == [0, *itertools.accumulate(n for _, n in sorted(s))][:-1]
        assert sum(n for _, n in s) <= 20
    assert len(packed) <= fewest(sorted(lengths, reverse=True), 20) + 1


def test_plan_of_many_documents_wastes_nothing():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(4.5, 1, 30_000).astype(int) + 1, 1024)
    assert len(unfolded(np.bincount(lengths, minlength=1025))) <= -(-lengths.sum() // 1024) + 1


def test_pieces(spark):
    texts = ["a b c " * n for n in (0, 1, 5, 40, 3, 300, 21)] * 3 + [None, "a b c"]
    df = spark.createDataFrame([(i % 7, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length long").repartition(4)
    pieces = best_fit.pack_whole(df, bpe.read_tokenizer("word_bpe_49k.json"), length=64).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    cut = [(i % 7, k, 64 * k, w[64 * k:64 * k + 64]) for i, w in enumerate(wanted) for k in range(-(-len(w) // 64))]
    assert sorted((p.doc_id, p.piece, p.start, np.frombuffer(p.ids, "<u4").tolist()) for p in pieces) == sorted(cut)
    together = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == together.get(p.sequence_id, 0) and p.length == len(p.ids) // 4
        together[p.sequence_id] = p.offset + p.length
    assert max(together.values()) <= 64 and len(together) <= -(-sum(map(len, wanted)) // 64) + 1


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert best_fit.pack_whole(df, bpe.read_tokenizer("word_bpe_49k.json")).count() == 0
