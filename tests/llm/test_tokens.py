"""Encoding, decoding and packing against the tokenizers library."""

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopsight.llm import bpe, packing, vocabulary

#: Made up to hit the rules for spaces, special tokens, case and composed letters.
ODD = ["", " ", "  a  b ", "a\n\n b", "a \n b\t c", "it's  I'LL don't", "<|endoftext|> x  <|endoftext|>", "foo\n <|endoftext|>bar",
       "ΑΣ ΟΔΥΣΣΕΥΣ", "İstanbul é äb", "x\x1cy \x1d z", "aaaaaaaaaaaaa aaa", "日本語 🎉🎉 ", "1234567 12 ½", "é" * 50, "\x00 a"]


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_the_library(name):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("ab \n\t'sté1,.<|> \x85Σ") for _ in range(rng.randrange(40))) for _ in range(3000)]
    own = vocabulary.load(bpe.read_tokenizer(name))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for text, encoded in zip(texts, own.encode(texts)):
        assert ids(encoded) == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_guessing_and_merging_agree(name):
    """Words whose guess is accepted come out of exact merging just the same."""
    own = vocabulary.load(bpe.read_tokenizer(name))
    rng = random.Random(6)
    words = sorted({"".join(rng.choice("thenraioust") for _ in range(rng.randrange(1, 14))) for _ in range(4000)})
    spelled = [w + vocabulary.END * bool(own.suffix) for w in words]
    guessed, word, right = own.speculate(spelled)
    merged, merged_word = own.merge_exactly(spelled)
    assert 0.1 < right.mean() < 1
    for i in np.flatnonzero(right):
        assert guessed[word == i].tolist() == merged[merged_word == i].tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_long_words(name):
    """Long words get the library's ids; a million letters take seconds, not hours."""
    rng = random.Random(7)
    words = ["".join(rng.choice(letters) for _ in range(n)) for letters in ("acgt", "a", "thenraioust", "é1a.") for n in (199, 201, 5000)]
    own = vocabulary.load(bpe.read_tokenizer(name))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for word, encoded in zip(words, own.encode(words)):
        assert ids(encoded) == library.encode(word, add_special_tokens=False).ids
    start = time.monotonic()
    own.encode(["".join(rng.choice("acgt") for _ in range(1_000_000))])
    assert time.monotonic() - start < 60


def test_round_trip(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, None])], "doc_id long, text string, token_ids string")
    rows = {r.doc_id: r for r in bpe.round_trip(df, bpe.read_tokenizer("byte_bpe_50k.json")).collect()}
    assert [rows[i].decoded for i in range(len(ODD))] == ODD
    assert rows[len(ODD)].token_ids == b"" and rows[len(ODD)].decoded == ""


def test_packing_places_every_token_once(spark):
    texts = ["a b c " * n for n in (0, 1, 5, 40, 3, 300)] + [None, "a b c"]
    df = spark.createDataFrame([(i % 7, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    tokenizer = bpe.read_tokenizer("word_bpe_49k.json")
    pieces = packing.pack(df, tokenizer, length=64).collect()
    taken = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert taken[0][0] == 0 and all(at + n == after for (at, n), (after, _) in zip(taken, taken[1:]))
    assert all(0 < p.length == len(p.ids) // 4 and p.offset + p.length <= 64 for p in pieces)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = sorted([*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts)
    found, document = [], []
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.start == len(document)
        document += ids(p.ids)
        if len(document) == p.doc_tokens:
            found.append(document)
            document = []
    assert sorted(found) == wanted


def test_packing_nothing(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(df, bpe.read_tokenizer("word_bpe_49k.json")).count() == 0
