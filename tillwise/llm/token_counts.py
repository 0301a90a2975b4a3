"""Counting the tokens of whole texts under a ``tokenizers`` vocabulary file.

Texts are encoded in batches inside Arrow functions that return lengths only.
A batch holds about the same number of bytes whatever its texts look like, and
a long text is cut at safe boundaries: before a single blank between two
characters that are no white space. The vocabularies meant here split text into
words first, and neither their words nor their added tokens reach over such a
blank, so the parts' tokens are the text's. The same parts recur all the time,
and each distinct part of a batch is encoded once.

Null and empty texts have no tokens. Texts without a boundary are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Characters of text encoded at once.
BATCH_CHARACTERS = 1 << 20
_BOUNDARY = re.compile(r"(?<=\S)(?= \S)")


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizer of a vocabulary file's text, without truncation and padding."""
    # Spark already runs a task on every core
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def sections(text: str, size: int = BATCH_CHARACTERS) -> Iterator[str]:
    """``text`` in order, in sections of at least ``size`` characters cut at safe boundaries."""
    at = 0
    while len(text) - at > size:
        cut = _BOUNDARY.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def batches(texts: list[str | None], size: int = BATCH_CHARACTERS
            ) -> Iterator[tuple[list[int], list[str]]]:
    """Batches of about ``size`` characters: positions in ``texts`` and the sections themselves."""
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        for part in sections(text or "", size):
            rows.append(row)
            parts.append(part)
            held += len(part)
            if held >= size:
                yield rows, parts
                rows, parts, held = [], [], 0
    if rows:
        yield rows, parts


def batch_lengths(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    """Tokens of each text; every distinct part between boundaries is encoded once."""
    parts = [_BOUNDARY.split(text) for text in texts]
    distinct = list(dict.fromkeys(chain.from_iterable(parts)))
    encoded = tokenizer.encode_batch_fast(distinct, add_special_tokens=False)
    length = dict(zip(distinct, map(len, encoded)))
    return [sum(map(length.__getitem__, p)) for p in parts]


def token_count(spark: SparkSession, vocabulary_file: str, batch: int = BATCH_CHARACTERS):
    """Function from a text column to its number of tokens.

    The vocabulary is read here and sent to the executors, which need not see
    the file. Special tokens written out in a text count as the library counts
    them; none are added.
    """
    vocabulary = spark.sparkContext.broadcast(Path(vocabulary_file).read_text("utf-8"))

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(vocabulary.value)
        for column in columns:
            total = [0] * len(column)
            for rows, parts in batches(column.to_pylist(), batch):
                for row, n in zip(rows, batch_lengths(tokenizer, parts)):
                    total[row] += n
            yield pa.array(total, pa.int64())
    return count
