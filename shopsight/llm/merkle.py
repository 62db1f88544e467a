"""Document fingerprints that show where two texts differ.

A text is a tree: sections (parted by blank lines) hold paragraphs (lines), and
these hold passages of a few words. Every node's hash is made from those of its
children. Equal roots mean equal texts; from unequal ones, the branches whose
hashes differ lead to the edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a passage, the smallest part that is told apart.
PASSAGE = 8


def _passages(words: Column) -> Column:
    """The hashes of a line's passages."""
    starts = F.sequence(F.lit(1), F.size(words), F.lit(PASSAGE))
    return F.transform(starts, lambda at: F.xxhash64(F.array_join(F.slice(words, at, PASSAGE), " ")))


def sections(text: Column) -> Column:
    """The tree of a text below its root: for each section its paragraphs, for each of these its passages' hashes.

    A null text counts as empty, which is one empty passage. Texts that differ in
    white space alone have different trees: words are parted at single spaces, so no
    character is lost.
    """
    # Lines are split into words before they are cut into passages: Spark would split a line anew for each passage.
    lines = lambda section: F.transform(F.split(section, "\n", -1), lambda line: F.split(line, " ", -1))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), lambda section: F.transform(lines(section), _passages))


def fingerprint(tree: Column) -> Column:
    """The tree as text: its root's hash, then the passages' hashes, 8 hexadecimal digits each.

    One bar parts paragraphs, two part sections.
    """
    digits = lambda p: F.lower(F.lpad(F.hex(F.pmod(p, F.lit(1 << 32))), 8, "0"))
    paragraph = lambda passages: F.array_join(F.transform(passages, digits), "")
    parts = F.array_join(F.transform(tree, lambda s: F.array_join(F.transform(s, paragraph), "|")), "||")
    return F.concat(root(tree), F.lit(":"), parts)


def root(tree: Column) -> Column:
    """The hash of the whole text, made from those of its sections, and theirs from those of their paragraphs."""
    paragraph = lambda passages: F.hex(F.xxhash64(passages))
    section = lambda s: F.md5(F.array_join(F.transform(s, paragraph), ",").cast("binary"))
    return F.md5(F.array_join(F.transform(tree, section), ",").cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """The share of two trees' distinct passages that both have, from 0 to 1; where they stand doesn't matter."""
    a, b = (F.array_distinct(F.flatten(F.flatten(t))) for t in (a, b))
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Where two trees differ: ``section`` and ``paragraph``, counted from 0, of every differing branch.

    Only sections with different hashes are looked into. Paragraphs that just one of
    the texts has at a place count as different.
    """
    part = lambda array, i: F.get(array, i)
    places = lambda x, y: F.sequence(F.lit(0), F.greatest(F.size(F.coalesce(x, F.array())), F.size(F.coalesce(y, F.array())), F.lit(1)) - 1)

    def within(i: Column) -> Column:
        x, y = part(a, i), part(b, i)
        differing = F.filter(places(x, y), lambda j: ~part(x, j).eqNullSafe(part(y, j)))
        return F.transform(differing, lambda j: F.struct(i.alias("section"), j.alias("paragraph")))

    changed = F.filter(places(a, b), lambda i: ~F.xxhash64(part(a, i)).eqNullSafe(F.xxhash64(part(b, i))))
    return F.flatten(F.transform(changed, within))


def fingerprints(df: DataFrame, text: str = "text", tree: str = "tree") -> DataFrame:
    """``df`` with the tree of every text as column ``tree``, which the other functions compare."""
    return df.withColumn(tree, sections(F.col(text)))
