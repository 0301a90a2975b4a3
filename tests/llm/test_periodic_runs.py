"""Periodic runs of words against a brute-force search."""

import random

from tillwise.llm.periodic_runs import LEAST_REPEATS, LEAST_WORDS, find_runs, periodic_runs


def runs_by_trying_all_periods(words):
    found = {}
    for period in range(1, len(words) // LEAST_REPEATS + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_words(rng):
    letters = "abcdefghijklmnopqrstuvwxyzABCDEF"[:rng.choice([1, 2, 3, 8, 32])]
    words = rng.choices(letters, k=rng.choice([0, 1, 5, 40, 120]))
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(words))
        words[at:at] = (rng.choices(letters, k=rng.randint(1, 12)) * 70)[:rng.randint(1, 70)]
    return words


def test_runs_equal_brute_force_on_random_texts():
    rng = random.Random(3)
    for _ in range(800):
        texts = [random_words(rng) for _ in range(rng.randint(1, 4))]
        found = find_runs([" ".join(t).encode() for t in texts])
        for words, (runs, collapsed) in zip(texts, found):
            expected = runs_by_trying_all_periods(words)
            assert [tuple(r) for r in runs.tolist()] == expected
            assert collapsed.decode() == collapse(words, expected)


def test_odd_texts(spark):
    loop = "one two  three\n" * 12
    long = "x " * 300_000
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, loop), (4, loop), (5, "One one " * 30),
            (6, "a b " * 24), (7, long)]
    docs = spark.createDataFrame(rows, "runs long, text string")
    found = docs.select("runs", periodic_runs("text").alias("found")).collect()
    got = sorted((r["runs"], [tuple(x) for x in r["found"]["runs"]], r["found"]["collapsed"])
                 for r in found)
    assert got == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 36, 3)], "one two three"),
                   (4, [(0, 36, 3)], "one two three"), (5, [(0, 60, 2)], "One one"),
                   (6, [(0, 24, 1)], "a b"), (7, [(0, 300_000, 1)], "x")]
    assert docs.limit(0).select(periodic_runs("text")).collect() == []
