"""Gradient-boosted regression trees for tables of any size.

Every level of every tree is a pass over all rows, hundreds in all, so rows are
kept small: a byte per feature, naming the range its value lies in, and what is
left to explain of the target. A pass adds up counts and targets per range, and
splits are chosen from these sums, whose size does not depend on the rows.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a task works through at once; their ranges fit a processor's cache.
BLOCK_ROWS = 65_536
# Rows that a task reads at most.
TASK_ROWS = 2_500_000
# Values per feature, evenly spread over its rows, from which ranges are laid out.
QUANTILES = 1000
# After this many trees the remainders are worked out anew from the targets. Each
# tree's remainders follow from the last ones, and long chains are slow to send.
CHAIN = 25
# Rows are read hundreds of times, and unpacking them would take longer than adding them up.
STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
# Cut of a node that is not split.
_ALL = 255


def _nodes(values: np.ndarray, features: np.ndarray, cuts: np.ndarray, depth: int) -> np.ndarray:
    """Number of the node that each row reaches ``depth`` levels below the root.

    ``values`` has a line per feature. Rows up to a node's cut go left, others
    and missing values right.
    """
    found = np.zeros(values.shape[1], dtype="uint16")
    inside = [np.ones(values.shape[1], dtype=bool)]
    # whole lines are compared with one cut at a time, which is faster than looking up each row's own
    for level in range(depth):
        right, below = np.zeros(values.shape[1], dtype=bool), []
        for node, rows in enumerate(inside, 2 ** level - 1):
            beyond = rows & ~(values[features[node]] <= cuts[node].item())
            right |= beyond
            below += [rows ^ beyond, beyond]
        found, inside = 2 * found + right, below
    return found


@dataclass
class Tree:
    """A full binary tree: feature and cut per inner node, level by level, and a value per leaf."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def values(self, rows: np.ndarray) -> np.ndarray:
        depth = len(self.leaves).bit_length() - 1
        return self.leaves[_nodes(rows, self.features, self.cuts, depth)]


@dataclass
class BoostedTrees:
    """A fitted model: the mean target and the trees whose values are added to it."""

    mean: float
    trees: list[Tree]

    def predict(self, *features: str | Column) -> Column:
        """The prediction for ``features``, given in the order of the fit."""
        def predicted(*columns: pd.Series) -> pd.Series:
            rows = np.stack([c.to_numpy(dtype="float64") for c in columns])
            found = np.full(rows.shape[1], self.mean)
            for tree in self.trees:
                found += tree.values(rows)
            return pd.Series(found)
        return F.pandas_udf(predicted, "double")(*features)


def _tasks(rows: int, cores: int) -> int:
    """Tasks of a pass: the same number for every core, none with many more than ``TASK_ROWS``."""
    return cores * max(1, math.ceil(rows / (cores * TASK_ROWS)))


def _edges(quantiles: Sequence[float], bins: int) -> np.ndarray:
    """Cuts between at most ``bins`` ranges: midway between values, with about as many rows each."""
    values, first = np.unique(np.asarray(quantiles, dtype="float64"), return_index=True)
    middles = (values[1:] + values[:-1]) / 2
    if len(values) > bins:
        wanted = np.arange(1, bins) * len(quantiles) / bins
        middles = middles[np.unique(np.searchsorted(first[1:], wanted).clip(max=len(middles) - 1))]
    return middles


def _blocks(edges: list[np.ndarray], mean: float):
    """A task function: rows as blocks of range numbers and differences from ``mean``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block() -> pd.DataFrame:
            bins, rest = np.concatenate(parts, axis=1), np.concatenate(rests)
            return pd.DataFrame({"bins": [bins.tobytes()], "rest": [rest.tobytes()]})
        parts, rests, held = [], [], 0
        for rows in batches:
            columns = rows.to_numpy(dtype="float64").T
            parts.append(np.stack([np.searchsorted(e, c) for e, c in zip(edges, columns)]).astype("uint8"))
            rests.append(columns[-1] - mean)
            held += len(rows)
            if held >= BLOCK_ROWS:
                yield block()
                parts, rests, held = [], [], 0
        if held:
            yield block()
    return run


def _range_sums(features: np.ndarray, cuts: np.ndarray, level: int, bins: int, right: np.ndarray):
    """A task function: rows and their remainders, added up per feature, node and range.

    Of the two nodes of ``level`` below each split, only one is added up: the right one
    where ``right`` is true. The root is added up whole.
    """
    def run(blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        total, above = None, max(1, 2 ** level // 2)
        counted = np.stack([~right, right], axis=1).ravel()
        for ranges, rest in blocks:
            rows, nodes = slice(None), 0
            if level:
                nodes = _nodes(ranges, features, cuts, level)
                rows = np.flatnonzero(counted[nodes])
                nodes, rest = nodes[rows].astype("int64") // 2, rest[rows]
            sums = np.zeros((2, len(ranges), above, bins))
            # two features are counted at once, in a table of their ranges
            for first in range(0, len(ranges), 2):
                pair = ranges[first:first + 2].astype("uint16")
                shape = (above, bins, bins)[:1 + len(pair)]
                place = pair[0] * np.uint16(bins) + pair[1] if len(pair) == 2 else pair[0]
                place = nodes * bins ** len(pair) + place[rows].astype("int64")
                for kind, weights in enumerate((None, rest)):
                    table = np.bincount(place, weights, np.prod(shape)).reshape(*shape[:2], -1)
                    sums[kind, first] = table.sum(axis=2)
                    if len(pair) == 2:
                        sums[kind, first + 1] = table.sum(axis=1)
            total = sums if total is None else total + sums
        if total is not None:
            yield total
    return run


@dataclass
class GBTRegressor:
    """Boosted trees with squared loss: each tree explains a part of what the ones before left.

    ``learning_rate`` is that part. No leaf holds fewer than ``min_rows_per_leaf`` rows.
    Nothing is drawn at random, so equal rows give equal trees.
    """

    features: list[str]
    label: str
    trees: int = 100
    depth: int = 5
    learning_rate: float = 0.1
    max_bins: int = 32
    min_rows_per_leaf: int = 10

    def fit(self, rows: DataFrame) -> BoostedTrees:
        rows = rows.select(*[F.col(c).cast("double") for c in [*self.features, self.label]])
        mean, count = rows.agg(F.avg(self.label), F.count("*")).first()
        if mean is None:
            raise ValueError("there are no rows to learn from")
        edges = [_edges(q, self.max_bins) for q in rows.approxQuantile(
            self.features, [i / QUANTILES for i in range(QUANTILES + 1)], 0.5 / QUANTILES)]
        n, tasks = len(edges), _tasks(count, rows.sparkSession.sparkContext.defaultParallelism)
        targets = rows.mapInPandas(_blocks(edges, mean), "bins binary, rest binary").rdd.map(
            lambda r: (np.frombuffer(r.bins, "uint8").reshape(n, -1), np.frombuffer(r.rest))).coalesce(
            tasks).persist(STORAGE)
        grown, rest = [], targets
        try:
            for number in range(self.trees):
                if number:
                    source, new = (rest, grown[-1:]) if number % CHAIN else (targets, list(grown))
                    before, rest = rest, _without(source, new).persist(STORAGE)
                grown.append(self._grow(rest))
                if number > 1:
                    before.unpersist()
        finally:
            rest.unpersist()
            targets.unpersist()
        known = np.full((n, _ALL + 1), np.inf)
        for line, cuts in zip(known, edges):
            line[:len(cuts)] = cuts
        return BoostedTrees(mean, [Tree(t.features, known[t.features, t.cuts], t.leaves) for t in grown])

    def _grow(self, rest: RDD) -> Tree:
        """The tree that best explains the remainders, with range numbers as cuts."""
        features = np.zeros(2 ** self.depth - 1, dtype="int64")
        cuts = np.full(2 ** self.depth - 1, _ALL, dtype="int64")
        values, right_is_less = np.zeros(1), np.zeros(1, dtype=bool)
        for level in range(self.depth):
            found = rest.mapPartitions(_range_sums(
                features, cuts, level, self.max_bins, right_is_less)).reduce(operator.add)
            if level:
                # the smaller side of each split was added up, the other is what it leaves
                swap, other = right_is_less[:, None], sums - found
                sides = np.where(swap, other, found), np.where(swap, found, other)
                sums = np.stack(sides, axis=3).reshape(*found.shape[:2], 2 ** level, self.max_bins)
            else:
                sums = found
            # rows and remainders by node, feature and range
            n, total = sums.swapaxes(1, 2)
            left_n, left = n.cumsum(axis=2)[..., :-1], total.cumsum(axis=2)[..., :-1]
            all_n, whole = n.sum(axis=2, keepdims=True), total.sum(axis=2, keepdims=True)
            right_n, right = all_n - left_n, whole - left
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = left ** 2 / left_n + right ** 2 / right_n - whole ** 2 / all_n
            allowed = np.minimum(left_n, right_n) >= max(1, self.min_rows_per_leaf)
            gain = np.where(allowed, gain, 0).reshape(2 ** level, -1)
            best = gain.argmax(axis=1)
            values = values.repeat(2)
            right_is_less = np.ones(2 ** level, dtype=bool)
            for node in np.flatnonzero(gain.max(axis=1) > 0):
                feature, cut = divmod(int(best[node]), self.max_bins - 1)
                features[2 ** level - 1 + node], cuts[2 ** level - 1 + node] = feature, cut
                at = node, feature, cut
                right_is_less[node] = right_n[at] < left_n[at]
                values[2 * node:2 * node + 2] = left[at] / left_n[at], right[at] / right_n[at]
        return Tree(features, cuts, values * self.learning_rate)


def _without(blocks: RDD, trees: list[Tree]) -> RDD:
    """``blocks`` with what ``trees`` explain taken off their remainders."""
    def run(block: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        ranges, rest = block
        return ranges, rest - sum(tree.values(ranges) for tree in trees)
    return blocks.map(run)
