"""Token counts equal the library's own on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tillwise.llm.packing import TextEncoder
from tillwise.llm.token_counts import batch_lengths, batches, load_tokenizer, token_count

PARTS = ["word", "Word's", "it's", "x1y22", "don't", "!?", "...", "́", "é", "你好",
         "½", "\U0001f600", "<|endoftext|>", "<|startoftext|>", "'", "ΣΣ", "İ"]
SPACES = [" ", " ", " ", "  ", "\n", "\n\n", " \n", "\n ", "\t", "\r\n", " ", " ", " ",
          "\x1c", "\x85", "　", ""]


def random_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS if rng.random() < 0.6 else SPACES) for _ in range(
        rng.randint(0, 14))) for _ in range(n)]


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_whole_encoding(name):
    texts, tokenizer = random_texts(12_000, 5), load_tokenizer(vocabulary(name))
    whole = Tokenizer.from_str(vocabulary(name)).encode_batch(texts, add_special_tokens=False)
    got = [0] * len(texts)
    for rows, parts in batches(texts, size=9):
        for row, n in zip(rows, batch_lengths(tokenizer, parts)):
            got[row] += n
    assert got == [len(e) for e in whole]


def test_packing_ids_equal_whole_encoding():
    texts = random_texts(12_000, 7) + ["First paragraph.\n\nSecond paragraph."]
    text = vocabulary("byte_bpe_50k.json")
    encoder = TextEncoder(text)
    whole = Tokenizer.from_str(text).encode_batch(texts, add_special_tokens=False)
    for t, expected in zip(texts, whole):
        assert list(memoryview(encoder.encode(t)).cast("I")) == expected.ids, repr(t)


def test_odd_texts(spark):
    count = token_count(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1000)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "two words"), (4, "two words"),
                                  (5, "two words " * 5000), (6, "x" * 3000)], "id long, text string")
    got = sorted(tuple(r) for r in docs.select("id", count("text")).collect())
    assert got[:6] == [(1, 0), (2, 0), (3, 0), (4, 2), (4, 2), (5, 10_000)] and got[6][1] > 0
    assert docs.limit(0).select(count("text")).collect() == []
