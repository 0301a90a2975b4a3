"""Finding stretches of words that repeat periodically, and collapsing them.

A run is a stretch of words with smallest period q (words q apart are equal)
that cannot be made longer with that period and repeats at least
``LEAST_REPEATS`` times over at least ``LEAST_WORDS`` words. Crawled pages and
generated text often end in such loops.

Runs come from an enhanced suffix array. Each run ends in one branching square:
two equal halves of q words, followed by a word that breaks the period. The two
halves are suffixes in different children of an interval whose common prefix is
q words long, so for every LCP interval the suffixes of the smaller child are
looked up q places further and back in the inverse suffix array. Squares are
then rotated to the left as far as they go, which gives the runs; no tree is
built. All steps are array operations over many texts at once.

Null and empty texts have no words and no runs. A text is never cut, so a task
needs memory in proportion to its longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

LEAST_WORDS = 24
LEAST_REPEATS = 3
# Bytes of text whose words share one suffix array; a longer text has its own.
BATCH_BYTES = 1 << 20

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def block_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of the blocks of 1, 2, 4, ... symbols from each position, until all differ.

    Equal blocks have equal ranks. The last array is the inverse suffix array.
    Every array has one more element, which equals no rank.
    """
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    ranks, width = [np.append(rank, -1)], 1
    while rank.max() + 1 < n:
        pair = rank * (n + 1)
        pair[:n - width] += rank[width:] + 1
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], pair[1:] != pair[:-1])))
        ranks.append(np.append(rank, -1))
        width *= 2
    return ranks


def common_prefixes(ranks: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix with the next one in order."""
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    for level in range(len(ranks) - 2, -1, -1):
        step = (ranks[level][left] == ranks[level][right]) * (1 << level)
        left += step
        right += step
    return left - suffixes[:-1]


def intervals(common: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last suffix that shares ``common[at]`` symbols with the suffixes at ``at``.

    Equal prefixes to the left end the interval, so two suffixes are told apart
    at one place only.
    """
    depth, n = common[at], len(common)
    lowest = [common]
    while 2 << (len(lowest) - 1) <= n:
        half = 1 << (len(lowest) - 1)
        lowest.append(np.minimum(lowest[-1][:-half], lowest[-1][half:]))
    first, last = at.copy(), at + 1
    for level in range(len(lowest) - 1, -1, -1):
        width, low = 1 << level, lowest[level]
        back = first - width
        first = np.where((back >= 0) & (low[np.maximum(back, 0)] > depth), back, first)
        inside = last + width <= n
        last = np.where(inside & (low[np.minimum(last, n - width)] >= depth), last + width, last)
    return first, last


def branching_squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square whose next symbol breaks the period."""
    place = ranks[-1][:-1]
    n = len(place)
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[place] = np.arange(n)
    common = common_prefixes(ranks, suffixes)
    at = np.flatnonzero(common)
    first, last = intervals(common, at)
    left_smaller = at + 1 - first <= last - at
    size = np.where(left_smaller, at + 1 - first, last - at)
    begin = np.where(left_smaller, first, at + 1)
    other_first = np.repeat(np.where(left_smaller, at + 1, first), size)
    other_last = np.repeat(np.where(left_smaller, last, at), size)
    depth = np.repeat(common[at], size)
    member = suffixes[np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)]
    starts, halves = [], []
    for partner in (member + depth, member - depth):
        inside = (partner >= 0) & (partner < n)
        where = place[np.where(inside, partner, 0)]
        square = inside & (where >= other_first) & (where <= other_last)
        starts.append(np.minimum(member, partner)[square])
        halves.append(depth[square])
    return np.concatenate(starts), np.concatenate(halves)


def symbol_runs(symbols: np.ndarray, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS
                ) -> np.ndarray:
    """Start, length and smallest period of every run, by start and period."""
    if not len(symbols):
        return np.empty((0, 3), dtype=np.int64)
    ranks = block_ranks(symbols)
    start, period = branching_squares(ranks)
    end = start + 2 * period
    for level in range(len(ranks) - 2, -1, -1):
        back = start - (1 << level)
        low = np.maximum(back, 0)
        same = (back >= 0) & (ranks[level][low] == ranks[level][low + period])
        start = np.where(same, back, start)
    long = end - start >= np.maximum(least, repeats * period)
    found = np.column_stack([start, end - start, period])[long]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # a run is also found with the multiples of its period
    fresh = np.ones(len(found), dtype=bool)
    fresh[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[fresh]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def candidate_stretches(symbols: np.ndarray, least: int = LEAST_WORDS,
                        repeats: int = LEAST_REPEATS) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that can lie in a run, and their positions.

    Every word of a run occurs at least ``repeats`` times, so rarer words, and
    stretches between them that are too short, hold no part of one. Each gap
    becomes one symbol that occurs nowhere else.
    """
    often = np.bincount(symbols)[symbols] >= repeats
    edge = np.flatnonzero(np.diff(np.concatenate(([False], often, [False]))))
    begin, end = edge[::2], edge[1::2]
    long = end - begin >= least
    begin, end = begin[long], end[long]
    size = end - begin + 1  # with the gap behind it
    at = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
    gap = np.cumsum(size) - 1
    kept = symbols[np.minimum(at, len(symbols) - 1)]
    kept[gap] = len(symbols) + np.arange(len(gap))
    return kept, at


def find_runs(texts: list[bytes]) -> list[tuple[np.ndarray, bytes]]:
    """For each text its runs, and its words joined by blanks with every run cut to one period."""
    words = [text.split() for text in texts]
    borders = np.cumsum([0] + [len(w) for w in words])
    symbols = np.empty(borders[-1], dtype=np.int64)
    for own, begin, end in zip(words, borders, borders[1:]):
        # a word is the position where its text first has it, so texts share no symbol
        symbols[begin:end] = np.fromiter(map({}.setdefault, own, count(begin)), np.int64, len(own))
    kept, at = candidate_stretches(symbols)
    runs = symbol_runs(kept)
    runs[:, 0] = at[runs[:, 0]]
    cut = np.searchsorted(runs[:, 0], borders)
    found = []
    for k, own in enumerate(words):
        mine = runs[cut[k]:cut[k + 1]] - [borders[k], 0, 0]
        if len(mine):
            change = np.zeros(len(own) + 1, dtype=np.int64)
            np.add.at(change, mine[:, 0] + mine[:, 2], 1)
            np.add.at(change, mine[:, 0] + mine[:, 1], -1)
            own = [own[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        found.append((mine, b" ".join(own)))
    return found


def _batches(texts: pa.Array) -> Iterator[list[bytes]]:
    batch, held = [], 0
    for text in texts.cast(pa.binary()).to_pylist():
        text = text or b""
        if batch and held + len(text) > BATCH_BYTES:
            yield batch
            batch, held = [], 0
        batch.append(text)
        held += len(text)
    if batch:
        yield batch


@F.arrow_udf(from_arrow_type(_FOUND))
def periodic_runs(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``runs`` (by start, then period; in words from 0) and the ``collapsed`` text.

    Words are separated by ASCII white space and compared exactly. In the
    collapsed text, words behind the first period of a run are left out.
    """
    for column in columns:
        found = [f for batch in _batches(column) for f in find_runs(batch)]
        runs = np.concatenate([r for r, _ in found] or [np.empty((0, 3), dtype=np.int64)])
        listed = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0] + [len(r) for r, _ in found]), pa.int32()),
            pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(_RUN)))
        texts = pa.array([t for _, t in found], pa.binary()).cast(pa.string())
        yield pa.StructArray.from_arrays([listed, texts], fields=list(_FOUND))
