"""Words of Arrow text columns as numbers, so that statistics run as array operations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


class Words(NamedTuple):
    """The words of a batch of texts.

    codes: for every word its place in ``vocabulary``, text after text.
    ends: for every text the position in ``codes`` after its last word.
    """

    codes: np.ndarray
    ends: np.ndarray
    vocabulary: pa.Array


def filled(texts: pa.Array) -> pa.Array:
    """The texts as large strings, nulls as empty ones.

    Joining with nothing makes a copy that begins at its buffer's start. A cast slice
    doesn't, and Arrow's ASCII functions misread such arrays.
    """
    large = pc.fill_null(texts.cast(pa.large_string()), "")
    return pa.concat_arrays([large, pa.array([], pa.large_string())])


def split_words(texts: pa.Array) -> Words:
    """Lower-case A-Z and split on ASCII white space; null and blank texts have no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(filled(texts)))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    ends = lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
    blank = pc.index(encoded.dictionary, "").as_py()
    if blank >= 0:  # splitting leaves an empty string where a text starts or ends with white space
        kept = codes != blank
        ends = np.concatenate([[0], np.cumsum(kept)])[ends]
        codes = codes[kept]
    return Words(codes, ends, encoded.dictionary)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64, len(vocabulary))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two, which depends on their order."""
    h = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + (a >> np.uint64(29)))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(31))


def sum_by_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the values of each text's words."""
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    return np.bincount(owner, weights=values, minlength=len(ends))
