"""Packing tokenised documents into fixed-length training sequences.

Documents become token ids plus an end id and are cut into pieces of at most
``size`` tokens. Pieces are packed shortest-pack-first over the histogram of
their lengths: lengths are placed longest first, each onto the packs with the
most room, as counts of packing patterns instead of single packs. Pieces are
then numbered within their length and take the slots of the patterns by rank.

Null and empty texts are a single end id. Repeated documents are packed one by
one. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SIZE = 2048
END_ID = 1
# Rows that one ranking group holds on average.
RANK_GROUP = 50_000
# Words encoded as one text.
WORDS_AT_ONCE = 500
# The split pattern of byte-level BPE vocabularies of this family.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
# Where none of these occurs, white space comes one character at a time; the pattern
# then needs no look-ahead, which is faster.
_UNEVEN_SPACE = ["  ", "\n\n", "\n ", " \n", "\t", "\r", "\v", "\f", "\x1c", "\x1d", "\x1e", "\x1f",
                 "\x85", "\xa0", "\u1680", *map(chr, range(0x2000, 0x200b)), "\u2028", "\u2029",
                 "\u202f", "\u205f", "\u3000"]


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Token ids of whole texts under a ``tokenizers`` file of a byte-level BPE.

    The file's vocabulary is loaded into the faster ``tiktoken``; texts that
    hold one of the file's added tokens go through ``tokenizers`` itself.
    """

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        self.vocabulary = vocabulary
        self.added = [t["content"] for t in model.get("added_tokens", [])]
        byte = _byte_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if token not in self.added}
        self.even, self.uneven = (
            tiktoken.Encoding("vocabulary", pat_str=_SPLIT + space, mergeable_ranks=ranks,
                              special_tokens={}).encode_ordinary
            for space in (r"|\s+", r"|\s+(?!\S)|\s+"))
        self.after_space = np.zeros(max(ranks.values(), default=0) + 1, dtype=bool)
        self.after_space[[i for token, i in ranks.items() if token[:1] == b" "]] = True

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The library's own tokenizer, which few texts need."""
        return Tokenizer.from_str(self.vocabulary)

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of ``text``."""
        if any(t in text for t in self.added):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif any(s in text for s in _UNEVEN_SPACE):
            ids = self.uneven(text)
        else:
            ids = self.even(text)
        return np.array(ids, dtype="<u4").tobytes()

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word with a space before it. Words hold no blanks.

        No token reaches over a space into the next word, so many words are encoded
        as one text and parted where a token begins with a space.
        """
        found = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at:at + WORDS_AT_ONCE]
            text = " " + " ".join(some)
            if any(s in text for s in [*self.added, *_UNEVEN_SPACE]):
                found += [np.frombuffer(self.encode(" " + w), dtype="<u4") for w in some]
            else:
                ids = np.array(self.even(text), dtype="<u4")
                starts = [*np.flatnonzero(self.after_space[ids]).tolist(), len(ids)]
                found += [ids[a:b] for a, b in zip(starts, starts[1:])]
        return found


_ENCODERS: dict[int, TextEncoder] = {}


def token_ids(spark, vocabulary_file: str, end_id: int = END_ID):
    """Function from a text column to binary ids (unsigned 32 bits, little-endian) with the end id.

    The vocabulary is read here and sent to the executors, which need not see the file.
    """
    vocabulary = spark.sparkContext.broadcast(Path(vocabulary_file).read_text("utf-8"))
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        key = hash(vocabulary.value)
        encoder = _ENCODERS.get(key) or _ENCODERS.setdefault(key, TextEncoder(vocabulary.value))
        for texts in batches:
            yield pd.Series([encoder.encode(t or "") + end for t in texts], dtype=object)
    return encode


def cut_pieces(docs: DataFrame, ids: str = "ids", size: int = SIZE) -> DataFrame:
    """One row per piece: ``start``, ``length``, ``doc_tokens`` and the piece's ``ids`` are added."""
    n = (F.octet_length(ids) / 4).cast("long")
    cut = docs.withColumn("doc_tokens", n).withColumn(
        "start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1,
                                      F.lit(size).cast("long"))))
    cut = cut.withColumn("length", F.least(F.lit(size).cast("long"),
                                           F.col("doc_tokens") - F.col("start")))
    return cut.withColumn(ids, F.substring(F.col(ids), (F.col("start") * 4 + 1).cast("int"),
                                           (F.col("length") * 4).cast("int")))


def pack_histogram(counts: dict[int, int], size: int = SIZE) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns (lengths in order) with how many packs follow each.

    Lengths are placed longest first onto the pattern with the most room; a
    length that fits nowhere opens new packs.
    """
    room: list[tuple[int, int, tuple[int, ...], int]] = []  # (-room, order, lengths, packs)
    order = 0
    for length in sorted(counts, reverse=True):
        left, placed = counts[length], []
        while left:
            if room and -room[0][0] >= length:
                free, _, lengths, packs = heapq.heappop(room)
                used = min(left, packs)
                if packs > used:
                    heapq.heappush(room, (free, order, lengths, packs - used))
                    order += 1
                free += length
            else:
                free, lengths, used = length - size, (), left
            placed.append((free, order, lengths + (length,), used))
            heapq.heappush(room, placed[-1])
            order += 1
            left -= used
    return sorted((lengths, packs) for _, _, lengths, packs in room)


def slot_table(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length the runs of its slots: first rank, first sequence, offset."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for lengths, packs in patterns:
        offset = 0
        for length in lengths:
            runs.setdefault(length, []).append((taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + packs
            offset += length
        sequence += packs
    return {k: np.array(v, dtype=np.int64) for k, v in runs.items()}


def pack_pieces(pieces: DataFrame, order_by: list[str], size: int = SIZE) -> DataFrame:
    """``pieces`` (with ``length``) plus ``sequence_id`` and ``offset``.

    ``order_by`` names columns that tell pieces apart; pieces equal in all of
    them must be interchangeable. Only the histogram (at most ``size`` rows)
    reaches the driver. Ranks are taken in groups dealt by hash, with the
    groups' counts added up, so a very common length is no single task.
    """
    total = pieces.count()
    groups = max(1, total // RANK_GROUP)
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64(*order_by), F.lit(groups)))
    counts = keyed.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    histogram = {r["length"]: r["n"] for r in
                 counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = pieces.sparkSession.sparkContext.broadcast(
        slot_table(pack_histogram(histogram, size)))

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(
        Window.unboundedPreceding, -1)
    base = counts.select(F.col("length").alias("_length"), F.col("_group").alias("_base_group"),
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_group").orderBy(*order_by)
    ranked = keyed.withColumn("_rank", F.row_number().over(within) - 1).join(
        base, (F.col("length") == F.col("_length")) & (F.col("_group") == F.col("_base_group")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for value in np.unique(lengths):
            rows = np.flatnonzero(lengths == value)
            runs = slots.value[int(value)]
            run = runs[np.searchsorted(runs[:, 0], ranks[rows], side="right") - 1]
            out[rows, 0] = run[:, 1] + ranks[rows] - run[:, 0]
            out[rows, 1] = run[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    placed = ranked.withColumn("_slot", place("length", F.col("_rank") + F.col("_base")))
    return placed.select(*[F.col(c) for c in pieces.columns],
                         F.col("_slot.sequence_id").alias("sequence_id"),
                         F.col("_slot.offset").alias("offset"))
