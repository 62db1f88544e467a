"""The Merkle manifest against trees built by a plain loop."""

from __future__ import annotations

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from shopsight.llm.manifest import manifest, proof_hash, root_from, row_hash


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hashed(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over all nodes, and for each node its siblings from bottom to top."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, own in enumerate(siblings):
            own += [h for k, h in enumerate(nodes) if k // 3 == at[i] // 3 and k != at[i]]
            at[i] //= 3
        nodes = [sha(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> list[tuple]:
    """(id, leaf, subroot, root, proof hash) of rows (id, source, text)."""
    def in_source(r):
        return (r[1] is not None, (r[1] or "").encode())

    trees = [(list(g), *climb([hashed(*r) for r in g])) for g in (
        sorted(g, key=lambda r: (r[0] is not None, r[0] or 0, hashed(*r)))
        for _, g in itertools.groupby(sorted(rows, key=in_source), key=in_source))]
    root, last = climb([t[1] for t in trees])
    return [(r[0], hashed(*r), top, root, sha(*own, *up))
            for (group, top, siblings), up in zip(trees, last) for r, own in zip(group, siblings)]


ROWS = ([(i, "hot", f"text {i}\n") for i in range(30)] + [(7, "hot", "text 7\n"), (7, "hot", "another"), (None, "hot", "x")]
        + [(i, None, None) for i in range(100, 104)] + [(200, "é", ""), (201, "z", "a\nb"), (202, "", "empty source")]
        + [(300 + i, "nine", "n") for i in range(9)] + [(400 + i, "ten", "t" * i) for i in range(10)])


@pytest.mark.parametrize("digits", [1, 2, 6])
def test_manifest_matches_plain_trees(spark, digits):
    # "row" and "group" clash with names that the trees use.
    df = spark.createDataFrame(ROWS, "id long, source string, text string").withColumns(
        {"row": F.lit(1), "group": F.lit("g"), "hash": F.lit(None)}).repartition(5)
    found = manifest(df, ["id", "source", "text"], "source", ["id"], keep=["id", "group"], digits=digits)
    found = found.select("row.id", "leaf", "subroot", "root", proof_hash(F.col("proof")),
                         root_from(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
    assert all(r[5] for r in found)
    assert sorted(map(repr, (tuple(r)[:5] for r in found))) == sorted(map(repr, expected(ROWS)))


def test_altered_row_misses_the_root(spark):
    df = spark.createDataFrame(ROWS[:20], "id long, source string, text string")
    rows = manifest(df, ["id", "source", "text"], "source", ["id"], keep=["id", "source", "text"])
    changed = row_hash("row.id", "row.source", F.concat("row.text", F.lit("!")))
    assert rows.where(root_from(changed, F.col("proof")) == F.col("root")).count() == 0


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, None)], "id long, source string")
    row, = manifest(one, ["id"], "source", ["id"]).collect()
    assert row.leaf == row.subroot == row.root == hashed(1) and row.proof == []
    assert manifest(one.limit(0), ["id"], "source", ["id"]).collect() == []
