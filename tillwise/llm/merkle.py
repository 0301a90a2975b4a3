"""Merkle manifest of a table: one digest for all rows, and a proof for every row.

Rows are leaves, ordered within their group (say, a language). While a group has
more than one node, every ``FANOUT`` consecutive nodes become the digest of their
joined digests; the last run may be shorter. The groups' roots, in group order,
form one more tree in the same way, and its root stands for the whole table.

A parent keeps a copy of its hash state from before each child slot. To check a
row that was received from elsewhere, its digest is folded upwards: the state of
its slot is resumed with the replacement and the siblings to the right only.

Trees are built and folded in subtrees of ``SPAN`` leaves, one Spark group each,
so a group of any size is spread out and the driver sees a single digest.

Null values, groups and keys are values of their own; null groups come first.
Repeated rows are leaves of their own. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators.ids import dense_ids
from tillwise.session import materialize

FANOUT = 8
SUBTREE_LEVELS = 4
SPAN = FANOUT ** SUBTREE_LEVELS
_HEX = 64

_NODE = T.StructType([T.StructField(name, T.LongType()) for name in ("tree", "at", "total")]
                     + [T.StructField("digest", T.StringType())])
_TEXTS = T.ArrayType(T.StringType())
_PATH = [T.StructField("left", _TEXTS), T.StructField("right", _TEXTS),
         T.StructField("subroot", T.StringType())]


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
             for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class Subtree:
    """Consecutive nodes under one ancestor, with the hash states before all child slots."""

    def __init__(self, digests: list[str], levels: int):
        self.levels = []
        for _ in range(levels):
            states, left, right, parents = [], [], [], []
            for start in range(0, len(digests), FANOUT):
                state, run = sha256(), "".join(digests[start:start + FANOUT])
                for at in range(0, len(run), _HEX):
                    states.append(state.copy())
                    left.append(run[:at])
                    right.append(run[at + _HEX:])
                    state.update(run[at:at + _HEX].encode())
                parents.append(state.hexdigest())
            self.levels.append((states, left, right))
            digests = parents
        self.root = digests[0]

    def path(self, at: int) -> list[tuple]:
        """State, left and right siblings of a node and of its ancestors, from below."""
        found = []
        for states, left, right in self.levels:
            found.append((states[at], left[at], right[at]))
            at //= FANOUT
        return found


def fold(digest: str, path: list[tuple]) -> str:
    """The root that follows from ``digest`` in the place that ``path`` describes."""
    for state, _, right in path:
        state = state.copy()
        state.update((digest + right).encode())
        digest = state.hexdigest()
    return digest


def levels_below(total: int) -> int:
    """Levels of a subtree in a tree that has ``total`` nodes at its lowest one."""
    levels = 0
    while total > 1 and levels < SUBTREE_LEVELS:
        total = -(-total // FANOUT)
        levels += 1
    return levels


def _subtree(nodes: pa.Table) -> tuple[pa.Table, Subtree]:
    nodes = nodes.sort_by("at")
    return nodes, Subtree(nodes["digest"].to_pylist(), levels_below(nodes["total"][0].as_py()))


def _ancestor(nodes: pa.Table) -> pa.Table:
    nodes, subtree = _subtree(nodes)
    first = nodes.slice(0, 1).to_pylist()[0]
    return pa.table({"tree": [first["tree"]], "at": [first["at"] // SPAN],
                     "total": [-(-first["total"] // SPAN)], "digest": [subtree.root]})


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of all trees at every ``SUBTREE_LEVELS``-th level; finished trees go no higher."""
    levels = [leaves]
    largest = leaves.agg(F.max("total")).first()[0] or 0
    while largest > 1:
        rows = levels[-1].where(F.col("total") > 1).select(*_NODE.names)
        levels.append(materialize(rows.groupBy("tree", F.floor(F.col("at") / SPAN)).applyInArrow(
            _ancestor, _NODE), "tree"))
        largest = -(-largest // SPAN)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    found = [level.where(F.col("total") == 1).select("tree", "digest") for level in levels]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _paths(nodes: DataFrame, above: DataFrame, received: str | None = None) -> DataFrame:
    """``nodes`` with their siblings up to the table's root, given those of the nodes above.

    With ``received``, also the root that follows from the digest in that column.
    """
    fields = [*nodes.schema.fields, *_PATH]
    if received:
        fields.append(T.StructField("folded_root", T.StringType()))

    def descend(own: pa.Table, parent: pa.Table) -> pa.Table:
        own, subtree = _subtree(own)
        top = parent.to_pylist()[0]
        higher = [(sha256(left.encode()), left, right)
                  for left, right in zip(top["left"], top["right"])]
        paths = [subtree.path(at) + higher for at in range(len(own))]
        texts = pa.list_(pa.string())
        own = (own.append_column("left", pa.array([[p[1] for p in path] for path in paths], texts))
               .append_column("right", pa.array([[p[2] for p in path] for path in paths], texts))
               .append_column("subroot", pa.array([top["subroot"]] * len(own), pa.string())))
        if received:
            own = own.append_column("folded_root", pa.array(
                map(fold, own[received].to_pylist(), paths), pa.string()))
        return own

    above = above.select(*[F.col(c).alias(f"above_{c}") for c in ("tree", "at")], "left", "right",
                         "subroot")
    return nodes.groupBy("tree", F.floor(F.col("at") / SPAN)).cogroup(
        above.groupBy("above_tree", "above_at")).applyInArrow(descend, T.StructType(fields))


def _descend(levels: list[DataFrame], roots: DataFrame, received: str | None = None) -> DataFrame:
    """Paths of the lowest nodes, from those of the trees' roots (``tree``, ``left``, ...)."""
    above = None
    for k in range(len(levels) - 1, -1, -1):
        single = levels[k].where(F.col("total") == 1).select("tree", "at").join(roots, "tree")
        columns = ["tree", "at", "left", "right", "subroot"]
        parents = single.select(*columns)
        if above is not None:
            parents = parents.union(above.select(*columns))
        above = _paths(levels[k], parents, None if k else received)
    return above


def prove_rows(rows: DataFrame, group: str, order_by: Sequence[str], digest: str, received: str
               ) -> DataFrame:
    """``rows`` with their place in the manifest, each folded from its ``received`` digest.

    ``digest`` and ``received`` name columns of hexadecimal SHA-256 digests. Added are
    ``left`` and ``right`` (digests of the siblings on either side, joined, from the
    lowest level to the root), ``subroot`` (of the row's group), ``root`` and
    ``folded_root``, which equals ``root`` only if the received row is the original.
    """
    names = {name: f"row_{i}" for i, name in enumerate(rows.columns)}
    own = rows.select(*[F.col(f"`{old}`").alias(new) for old, new in names.items()])
    order = [names[c] for c in (group, *order_by, digest, received)]
    numbered = dense_ids(own, order, "place", start=0)
    groups = numbered.groupBy(F.col(names[group]).alias("own_group")).agg(
        F.min("place").alias("tree"), F.count("*").alias("total"))
    leaves = materialize(numbered.join(
        groups, F.col(names[group]).eqNullSafe(F.col("own_group"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("at"), "total",
        F.col(names[digest]).alias("digest"), *names.values()), "leaves")
    levels = _grow(leaves)

    # trees are named by the place of their first row, so they sort as their groups do
    tops = materialize(dense_ids(_roots(levels).withColumnRenamed("tree", "below"), ["below"], "at",
                                 start=0), "roots")
    top_levels = _grow(tops.select(F.lit(0).cast("long").alias("tree"), "at", F.lit(
        tops.count()).cast("long").alias("total"), "digest", "below"))
    root = _roots(top_levels).first()
    nothing = F.array().cast(_TEXTS)
    start = rows.sparkSession.range(1).select(F.col("id").alias("tree"), nothing.alias("left"),
                                              nothing.alias("right"), F.lit("").alias("subroot"))
    above = _descend(top_levels, start).select(F.col("below").alias("tree"), "left", "right",
                                               F.col("digest").alias("subroot"))
    proved = _descend(levels, materialize(above, "roots"), names[received])
    return proved.select(*[F.col(new).alias(old) for old, new in names.items()], "left", "right",
                         "subroot", F.lit(root["digest"] if root else None).cast("string")
                         .alias("root"), "folded_root")


def siblings_digest(left: str = "left", right: str = "right") -> Column:
    """SHA-256 of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.zip_with(left, right, lambda a, b: F.concat(a, b)), "")
                  .cast("binary"), 256)
