"""The Merkle manifest against a plain tree over all rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillwise.llm.merkle import FANOUT, SPAN, prove_rows, row_digest, siblings_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def climb(levels, at, value):
    """Digests of the siblings on the way up, and the root that follows from ``value``."""
    siblings = ""
    for level in levels[:-1]:
        run = level[at // FANOUT * FANOUT:][:FANOUT]
        slot = at % FANOUT
        siblings += "".join(run[:slot] + run[slot + 1:])
        value = digest("".join(run[:slot] + [value] + run[slot + 1:]))
        at //= FANOUT
    return siblings, value


def plain_proofs(rows):
    """(group, key, digest, received) rows to their expected subroot, root, siblings and folded root."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2], r[3])):
        groups.setdefault(row[0], []).append(row)
    trees = [tree_levels([r[2] for r in own]) for own in groups.values()]
    top = tree_levels([t[-1][0] for t in trees])
    found = []
    for k, own in enumerate(groups.values()):
        for at, row in enumerate(own):
            low, value = climb(trees[k], at, row[3])
            high, value = climb(top, k, value)
            found.append((*row, trees[k][-1][0], top[-1][0], digest(low + high), value))
    return found


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 9, None: 1, "": 8, "b": 64, "é": 65},
                                   {"big": SPAN + 9, None: 3}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    # digests made up for the test; every third row was changed on the way
    rows = [(g, i // 2, digest(f"{g}-{i // 2}"), digest(f"{g}-{i // 2}" + "!" * (i // 2 % 3 == 0)))
            for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "tree string, at long, digest string, left string")
    got = prove_rows(table.withColumnRenamed("left", "received"), "tree", ["at"], "digest", "received")
    got = got.select("tree", "at", "digest", "received", "subroot", "root", siblings_digest(),
                     "folded_root")
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, plain_proofs(rows)))


def test_row_digest_tells_values_and_nulls_apart(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, None, "a"), (None, "", "-"), (11, "a", "é")],
                                 "n long, a string, b string")
    got = [r[0] for r in rows.select(row_digest(["n", "a", F.col("b")])).collect()]
    assert got == [digest(t) for t in ("1:11:a-", "1:1-1:a", "-0:1:-", "2:111:a2:é")]
