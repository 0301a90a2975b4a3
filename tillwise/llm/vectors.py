"""Near-duplicate embeddings by an exact metric range join.

Vectors are scaled to length one, where a cosine of at least ``cosine`` is a
distance of at most ``sqrt(2 - 2 * cosine)``. Pivots of each label divide its
vectors into cells: a vector lives in the cell of its nearest pivot and is
copied to every other cell that the triangle inequality cannot rule out. Each
cell is then joined on its own, in blocks, and gives link counts and the links
needed to connect groups, never all pairs.

Vectors are compared within equal labels only. Null vectors, vectors with null
or non-finite components, zero vectors and rows without a label link with
nothing. Vectors of different length never link. Equal vectors are collapsed
first and counted. Ids are expected to be unique; repeated ids count as one
more vector each and return one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.components import connect, spanning_links
from tillwise.session import materialize

COSINE = 0.98
# Pivots per label, at most, and the vectors a cell should hold on average.
MAX_PIVOTS = 64
CELL_ROWS = 2_000
# Vectors that one task compares with as many others.
BLOCK_ROWS = 2_000
# Added to distances so that rounding never rules out a cell.
SLACK = 1e-6


def _unit(vectors: list) -> np.ndarray:
    stacked = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    return stacked / np.sqrt((stacked * stacked).sum(axis=1))[:, None]


def distinct_vectors(rows: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """Usable vectors, one row per label and value: smallest id and number of copies."""
    v = F.col(vector).cast("array<double>")
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col(vector).isNotNull() & F.col(label).isNotNull() & finite & F.exists(
        v, lambda x: x != 0)
    return (rows.where(F.coalesce(usable, F.lit(False)))
            .groupBy(F.col(label).cast("string").alias("label"), v.alias("v"))
            .agg(F.min(vec_id).alias("id"), F.count("*").alias("copies"))
            .withColumn("node", F.xxhash64("label", "v")))


def choose_pivots(vectors: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    """Pivots by label and vector length: more for larger labels, at most ``MAX_PIVOTS``.

    Pivots only steer the division into cells; results are exact for any choice.
    """
    kinds = vectors.groupBy("label", F.size("v").alias("n")).count()
    wanted = kinds.withColumn("pivots", F.least(
        F.lit(MAX_PIVOTS), F.ceil(F.col("count") / CELL_ROWS))).withColumnRenamed("count", "rows")
    at = F.pmod(F.xxhash64("v"), F.lit(1 << 30)) / (1 << 30)
    near = vectors.withColumn("n", F.size("v")).join(F.broadcast(wanted), ["label", "n"])
    picked = near.where(at < 4 * F.col("pivots") / F.col("rows")).select(
        "label", "n", "pivots", "v").toLocalIterator()
    found: dict[tuple[str, int], list] = {}
    for row in picked:
        held = found.setdefault((row["label"], row["n"]), [])
        if len(held) < row["pivots"]:
            held.append(row["v"])
    return {k: _unit(v) for k, v in found.items()}


def _assign(vectors: DataFrame, pivots, reach: float) -> DataFrame:
    """A row per vector and cell: ``home`` in the cell of the nearest pivot, else a visitor."""
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, n), part in batch.groupby(["label", batch["v"].map(len)]):
                unit = _unit(list(part["v"]))
                points = pivots.value.get((label, n))
                if points is None:
                    points = np.eye(1, n)
                apart = np.sqrt(np.maximum(0, 2 - 2 * unit @ points.T))
                home = apart.argmin(axis=1)
                # a link from this vector into cell q needs d(v, q) <= d(v, home) + 2 * reach
                # and, on the line between both pivots, no more than reach to their bisector
                least = apart[np.arange(len(part)), home][:, None]
                gaps = np.sqrt(np.maximum(0, 2 - 2 * points @ points.T))[home]
                near = (apart <= least + 2 * reach + SLACK) & (
                    apart ** 2 - least ** 2 <= 2 * gaps * (reach + SLACK) + SLACK)
                near[np.arange(len(part)), home] = True
                row, cell = np.nonzero(near)
                yield pd.DataFrame({
                    "label": label, "n": n, "cell": cell, "home": home[row] == cell,
                    "node": part["node"].to_numpy()[row], "copies": part["copies"].to_numpy()[row],
                    "u": [unit[i].tobytes() for i in row]})

    return vectors.mapInPandas(assign, "label string, n int, cell int, home boolean, node long, "
                                       "copies long, u binary")


def _blocks(placed: DataFrame) -> DataFrame:
    """Cells cut into blocks by hash, and each row copied to the block pairs that need it.

    Home blocks meet each other once and meet every visitor block; a large cell
    is many tasks.
    """
    sizes = placed.groupBy("label", "n", "cell").agg(
        F.ceil(F.sum(F.when(F.col("home"), 1).otherwise(0)) / BLOCK_ROWS).alias("homes"),
        F.ceil(F.sum(F.when(F.col("home"), 0).otherwise(1)) / BLOCK_ROWS).alias("visits"))
    cut = placed.join(sizes, ["label", "n", "cell"]).where(F.col("homes") > 0)
    cut = cut.withColumn("block", F.pmod(F.xxhash64("node"), F.when(
        F.col("home"), F.col("homes")).otherwise(F.col("visits"))))
    others = F.when(F.col("home"), F.concat(
        F.transform(F.sequence(F.lit(0).cast("long"), F.col("homes") - 1),
                    lambda b: F.struct(F.least(b, F.col("block")).alias("a"),
                                       F.greatest(b, F.col("block")).alias("b"),
                                       F.lit(True).alias("inner"))),
        F.when(F.col("visits") > 0, F.transform(
            F.sequence(F.lit(0).cast("long"), F.greatest(F.col("visits"), F.lit(1)) - 1),
            lambda b: F.struct(F.col("block").alias("a"), b.alias("b"),
                               F.lit(False).alias("inner")))).otherwise(F.array()))
    ).otherwise(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("homes") - 1),
        lambda a: F.struct(a.alias("a"), F.col("block").alias("b"), F.lit(False).alias("inner"))))
    return cut.withColumn("pair", F.explode(others)).select(
        "label", "n", "cell", "pair.*", "home", "block", "node", "copies", "u")


def _block_links(least_cosine: float):
    """Result of one pair of blocks: link counts of home vectors (``other`` null) and links."""
    def links(part: pd.DataFrame) -> pd.DataFrame:
        inner = bool(part["inner"].iloc[0])
        a, b = part["a"].iloc[0], part["b"].iloc[0]
        left = part[part["home"] & (part["block"] == a)]
        right = part[part["home"] & (part["block"] == b)] if inner else part[~part["home"]]
        if not len(left) or not len(right):
            return pd.DataFrame({"node": [], "links": [], "other": []})
        x, y = (np.frombuffer(b"".join(s["u"]), dtype=np.float64).reshape(len(s), -1)
                for s in (left, right))
        ids, others = left["node"].to_numpy(), right["node"].to_numpy()
        hit = (x @ y.T >= least_cosine) & (ids[:, None] != others[None, :])
        edges = spanning_links(hit, ids, others)
        counts = [(ids, hit @ right["copies"].to_numpy())]
        if inner and a != b:
            counts.append((others, hit.T @ left["copies"].to_numpy()))
        # ids need all 64 bits, so the nullable column must never pass through floats
        return pd.concat(
            [pd.DataFrame({"node": n[c > 0], "links": c[c > 0],
                           "other": pd.array([None] * int((c > 0).sum()), dtype="Int64")})
             for n, c in counts]
            + [pd.DataFrame({"node": edges[:, 0], "links": 0,
                             "other": pd.array(edges[:, 1], dtype="Int64")})])
    return links


def near_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label", cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``rows``."""
    spark = rows.sparkSession
    distinct = materialize(distinct_vectors(rows, vec_id, vector, label), "vectors")
    pivots = spark.sparkContext.broadcast(choose_pivots(distinct))
    placed = materialize(_assign(distinct, pivots, float(np.sqrt(2 - 2 * cosine))), "cells")
    found = materialize(
        _blocks(placed).groupBy("label", "n", "cell", "a", "b", "inner").applyInPandas(
            _block_links(cosine), "node long, links long, other long"), "links")
    groups = connect(found.where(F.col("other").isNotNull()).select(
        F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    members = materialize(
        distinct.join(counts, "node", "left").join(groups, "node", "left").withColumn(
            "component", F.coalesce("component", "node")), "members")
    smallest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = members.join(smallest, "component").select(
        F.col("label").alias("_label"), F.col("v").alias("_v"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select(F.col(vec_id).alias("vec_id"), F.col(label).cast("string").alias("_l"),
                      F.col(vector).cast("array<double>").alias("_e"))
    joined = out.join(classes, (F.col("_l") == F.col("_label")) & (F.col("_e") == F.col("_v")),
                      "left")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
