"""Near-duplicates, components and nearest vectors against brute force."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from shopsight.llm.components import connected_components
from shopsight.llm.near_duplicates import near_duplicates, similar_fingerprints
from shopsight.llm.neighbours import nearest, rank_group


def groups_of(nodes, close):
    """Each node's smallest reachable node, by trying all pairs."""
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if close(a, b) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    rng = random.Random(3)
    words = [f"Word{i}" for i in range(50)]
    texts = [None, "", " \n\t", "one", "One two", "one\x0btwo", "één Één"]
    for _ in range(6):
        long = [rng.choice(words) for _ in range(400)]
        texts += [" ".join(long), " ".join(long[:-1] + ["changed"]), "\n".join(long[1:]), " ".join(long).upper()]
    df = spark.createDataFrame([(7 * i % 97, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    marks = {7 * i % 97: slow_fingerprint(t) for i, t in enumerate(texts)}
    wanted = groups_of(marks, lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    found = {r.doc_id: r for r in near_duplicates(df).collect()}
    assert {k: r.fingerprint % 2**64 for k, r in found.items()} == marks
    assert {k: r.component_id for k, r in found.items()} == wanted
    assert len(set(wanted.values())) < len(texts) - 6


@pytest.mark.parametrize("distance,crowd", [(0, 64), (1, 2), (2, 64), (2, 1), (2, 0), (3, 64), (3, 3), (4, 64)])
def test_links_join_exactly_the_close_fingerprints(spark, distance, crowd):
    rng = random.Random(4)
    marks = {rng.getrandbits(64) for _ in range(20)}
    for m in list(marks):
        for bits in (1, 2, 3, 4):
            for b in rng.sample(range(64), bits):
                m ^= 1 << b
            marks.add(m)
    marks = {m - 2**64 if m >= 2**63 else m for m in marks}
    close = lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    links = similar_fingerprints(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), distance, crowd)
    found = {r.node: r.component for r in connected_components(links).collect()}
    wanted = groups_of(marks, close)
    assert {m: found.get(m, m) for m in marks} == wanted


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(300, 200), (200, 300), (5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 24)).round(3)
    x[100:140] = x[0]  # many equal vectors tie
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
    rows += [(1000, None, 1), (1010, [], 1), (1020, [0.0] * 24, 1), (1030, [None] * 24, 1), (1040, [math.nan] * 24, 1),
             (1050, [math.inf] * 24, 1), (1060, [1.0, 2.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = {}
    for r in nearest(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 10):
        score = unit @ unit[q]
        score[q] = -2
        wanted = np.lexsort((np.arange(600), -score.round(12)))[:5]
        hits += len({*wanted.tolist()} & {v for v, _ in found[q]})
        assert np.allclose([s for _, s in found[q]], score[[v for v, _ in found[q]]])
    assert hits >= 0.9 * 5 * 60
    assert [v for v, _ in found[0]] == [100, 101, 102, 103, 104]
    assert not {*found} & {*range(1000, 1100)}


def test_equal_vectors_give_k_candidates_each():
    """However many candidates tie, a group returns k for each query, the smallest ids first."""
    n = 300
    group = pa.table({"id": [*range(n), *range(0, n, 3)], "is_query": [False] * n + [True] * (n // 3),
                      "vector": [[0.3, 0.1, 0.7]] * (n + n // 3)})
    found = rank_group(group, 5).to_pydict()
    wanted = [(q, v) for q in range(0, n, 3) for v in [v for v in range(6) if v != q][:5]]
    assert list(zip(found["query_id"], found["vec_id"])) == wanted


def test_few_vectors_all_meet(spark):
    """With fewer rows than are asked for, every query gets all others, opposite ones included."""
    x = [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.1], [0.0, 1.0, 0.0], [0.3, -1.0, 0.2]]
    df = spark.createDataFrame([*enumerate(x), (9, [1.0])], "vec_id long, embedding array<double>")
    found = [tuple(r) for r in nearest(df, F.lit(True)).orderBy("query_id", "rank").collect()]
    score = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    for q in range(4):
        others = sorted((i for i in range(4) if i != q), key=lambda i: (-score(x[q], x[i]), i))
        assert [(rank, i) for query, rank, i, _ in found if query == q] == list(enumerate(others, 1))
    assert len(found) == 12
    assert nearest(df.limit(0), F.lit(True)).count() == 0
