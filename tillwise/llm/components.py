"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import materialize


def spanning_links(hit: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Links (two columns of ids) that connect what the marked pairs connect, at most one a node."""
    rows_left, rows_right = hit.any(axis=1), hit.any(axis=0)
    found = []
    while rows_left.any():
        front = np.array([rows_left.argmax()])
        root = left[front[0]]
        rows_left[front] = False
        while len(front):
            across = np.flatnonzero(hit[front].any(axis=0) & rows_right)
            rows_right[across] = False
            found.append(right[across])
            found.append(np.full(len(across), root))
            front = np.flatnonzero(hit[:, across].any(axis=1) & rows_left)
            rows_left[front] = False
            found.append(left[front])
            found.append(np.full(len(front), root))
    if not found:
        return np.empty((0, 2), dtype=np.int64)
    return np.column_stack([np.concatenate(found[0::2]), np.concatenate(found[1::2])])


def connect(links: DataFrame, roots: bool = False) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    The smallest nodes themselves are listed only with ``roots``.

    ``links`` has two long columns, ``a`` and ``b``. Large and small stars are
    formed in turn (each node's neighbours are hung on its smallest one) until
    no link changes; the number of rounds grows with the logarithm of a group's
    diameter. Every round is written to the shared checkpoint folder.
    """
    def both(edges):
        return edges.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            edges.select(F.col("b"), F.col("a")))

    def star(pairs, keep):
        # the smallest neighbour comes from an aggregate, so a node with very many
        # neighbours is combined before the shuffle and split by the skew join
        least = pairs.groupBy("node").agg(F.min("near").alias("low")).withColumn(
            "low", F.least("low", "node"))
        joined = pairs.join(least, "node")
        return joined.where(keep).select(F.col("near").alias("a"), F.col("low").alias("b"))

    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges, "edges")
    before = None
    while True:
        large = star(both(edges), F.col("near") > F.col("node")).distinct()
        down = large.select(F.col("a").alias("node"), F.col("b").alias("near"))
        small = star(down, F.lit(True)).where(F.col("a") != F.col("b"))
        own = down.groupBy("node").agg(F.min("near").alias("b")).select(
            F.col("node").alias("a"), "b")
        edges = materialize(small.union(own).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            found = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return found.union(edges.select("b", "b").distinct()) if roots else found
        before = state
