"""Differences between tables, found through sums of row hashes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopsight.upkeep import backup, changes


def test_one_changed_row_among_many_is_found(spark):
    old = spark.range(100_000).select("id", F.when(F.col("id") % 3 == 0, F.col("id")).alias("a"), F.lit(None).cast("long").alias("b"))
    same = old.repartition(5)
    assert changes.compared(old, same, F.floor(F.col("id") / 1000)).where("differs").isEmpty()
    assert changes.changed_values(old, same, "t").isEmpty()
    assert tuple(backup.diff_tables(old, same, "t").first()) == ("t", 100_000, 100_000, 0, 0)
    # The value moves to the next column; a hash that skips nulls wouldn't notice.
    moved = F.col("id") == 70_008
    new = old.select("id", F.when(~moved, F.col("a")).alias("a"), F.when(moved, F.col("a")).alias("b"))
    assert [r.bucket for r in changes.compared(old, new, F.floor(F.col("id") / 1000)).where("differs").collect()] == [70]
    assert sorted(map(tuple, changes.changed_values(old, new, "t").collect())) == [
        ("t", 70_008, "changed", "a", "70008", None), ("t", 70_008, "changed", "b", None, "70008")]
    assert tuple(backup.diff_tables(old, new, "t").first()) == ("t", 100_000, 100_000, 1, 1)


def test_random_edits_against_a_plain_loop(spark):
    rng = random.Random(2)
    old = {i: (rng.choice(["x", "y", None]), rng.choice([1.5, None])) for i in range(0, 90_000, 97)}
    new = {i: v if rng.random() < 0.9 else (rng.choice(["x", None]), 2.0) for i, v in old.items() if rng.random() < 0.95}
    new |= {-5: ("neg", None), 10**12: (None, None)}
    expected = [("t", i, "added", None, None, None) for i in new.keys() - old.keys()]
    expected += [("t", i, "removed", None, None, None) for i in old.keys() - new.keys()]
    text = lambda v: None if v is None else str(v)
    expected += [("t", i, "changed", c, text(old[i][k]), text(new[i][k])) for i in old.keys() & new.keys()
                 for k, c in enumerate("sv") if old[i][k] != new[i][k]]
    tables = [spark.createDataFrame([(i, *v) for i, v in t.items()], "id long, s string, v double") for t in (old, new)]
    assert sorted(map(tuple, changes.changed_values(*tables, "t").collect()), key=repr) == sorted(expected, key=repr)
