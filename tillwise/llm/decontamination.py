"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Benchmark questions and answers and the documents are normalised alike: A-Z in
lower case, words of digits, letters and non-ASCII characters. Each benchmark
item gives windows of ``window`` consecutive words (a shorter item is one
window). All windows go into one automaton, each text is scanned once, and hit
words are mapped back to character offsets of the original text.

Null and empty texts have no words and no hits. Repeated documents are judged
one by one; repeated items count once. An item without words matches nothing,
and an item without an id marks words but is not listed. With no items, no
document has hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
# Normalised benchmark text that one automaton may hold; more text is scanned
# with further automata over the same documents.
AUTOMATON_BYTES = 32 << 20

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else
                b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

SCAN_TYPE = ("n_words long, items array<string>, "
             "hits array<struct<first: long, last: long, start: long, end: long>>")


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_NORMAL).split()


def item_windows(items: list[tuple[str | None, str | None]], window: int) -> dict[str, tuple]:
    """Each window, with a blank at both ends, to its length in words and the items that hold it."""
    found: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = normal_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            key = f" {b' '.join(words[i:i + size]).decode('utf-8', 'replace')} "
            found.setdefault(key, (size, set()))[1].add(item)
    return found


def build_automaton(windows: dict[str, tuple]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for key, value in windows.items():
        automaton.add_word(key, value)
    automaton.make_automaton()
    return automaton


def scan_text(automaton, text: str | None) -> tuple[int, list[str], list[dict]]:
    """Word count, items found and merged ranges of hit words of one text."""
    words = normal_words(text)
    if not words or not len(automaton):
        return len(words), [], []
    normal = f" {b' '.join(words).decode('utf-8', 'replace')} "
    matches = list(automaton.iter(normal))
    if not matches:
        return len(words), [], []
    blanks = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), dtype=np.uint32) == 32)
    last = np.searchsorted(blanks, [end for end, _ in matches]) - 1
    ranges: list[list[int]] = []
    for lo, hi in sorted((int(e) - size + 1, int(e)) for e, (_, (size, _)) in zip(last, matches)):
        if ranges and lo <= ranges[-1][1] + 1:
            ranges[-1][1] = max(hi, ranges[-1][1])
        else:
            ranges.append([lo, hi])
    spans = [m.span() for m in _WORD.finditer(text)]
    hits = [{"first": lo, "last": hi, "start": spans[lo][0], "end": spans[hi][1]}
            for lo, hi in ranges]
    items = set().union(*(held for _, (_, held) in matches)) - {None}
    return len(words), sorted(items), hits


def _scanner(windows):
    @F.pandas_udf(SCAN_TYPE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(windows.value)
        for texts in batches:
            yield pd.DataFrame([scan_text(automaton, t) for t in texts],
                               columns=["n_words", "items", "hits"])
    return scan


def benchmark_scans(items: DataFrame, item_id: str = "item_id", text: str = "text",
                    window: int = WINDOW, automaton_bytes: int = AUTOMATON_BYTES) -> list:
    """Scan functions (text column to :data:`SCAN_TYPE`) that cover all items.

    One is enough unless the benchmark exceeds ``automaton_bytes``; then its
    items are dealt by hash to several, so no broadcast outgrows that bound.
    """
    slim = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    total = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // automaton_bytes))
    context = items.sparkSession.sparkContext
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    return [_scanner(context.broadcast(item_windows(
        [tuple(r) for r in slim.where(block == k).toLocalIterator()], window)))
        for k in range(blocks)]


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text",
                       into: str = "contamination", window: int = WINDOW,
                       automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with a struct column ``into`` (replaced when present).

    Fields: ``n_words``, ``n_hit`` (words inside any window), ``items`` (ids as
    strings, sorted) and ``hits`` (ranges of words with the character offsets
    of the original text, end exclusive).
    """
    scans = [scan(F.col(text)) for scan in
             benchmark_scans(items, window=window, automaton_bytes=automaton_bytes)]
    parts = [f"{into}__{k}" for k in range(len(scans))]
    out = docs.withColumns(dict(zip(parts, scans)))
    hits = F.array_sort(F.flatten(F.array(*[F.col(p)["hits"] for p in parts])))
    out = out.withColumn(into, F.struct(
        F.col(parts[0])["n_words"].alias("n_words"), _covered(hits).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p)["items"] for p in parts]))))
        .alias("items"), hits.alias("hits")))
    return out.drop(*parts)


def _covered(hits: Column) -> Column:
    """Number of words in the union of sorted ranges."""
    return F.aggregate(
        hits, F.struct(F.lit(-1).cast("long").alias("to"), F.lit(0).cast("long").alias("n")),
        lambda a, h: F.struct(
            F.greatest(a["to"], h["last"]).alias("to"),
            (a["n"] + F.greatest(F.lit(0).cast("long"),
                                 h["last"] - F.greatest(a["to"], h["first"] - 1))).alias("n")),
        lambda a: a["n"])


def is_contaminated(found: Column) -> Column:
    """True when at least one word in twenty lies inside a benchmark window."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
