"""Language identification from averaged hashed subword embeddings.

A text is the mean of the embeddings of its subwords (runs of three and four
bytes of lower-cased text, hashed to ``BUCKETS`` rows); a linear softmax over
that mean gives the language. Embeddings and softmax are trained together by
stochastic gradient descent on about ``TRAIN_ROWS`` labelled rows. Scores are
calibrated on rows kept out of the fit, and a score below the threshold found
there rejects a text.

Null texts, and texts without a letter, are ``und`` with score 0 and rejected.
Rows without a label are never learned from. Without any labelled row, every
text is ``und``. Repeated rows are judged one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
DIMENSIONS = 16
TRAIN_ROWS = 6_000
EPOCHS = 12
BATCH = 64
# Share of correctly named calibration texts that the threshold may reject.
REJECT_SHARE = 0.002
UNKNOWN = "und"

# Letters, and numbers that are no digits.
_LETTER = re.compile(r"[^\W\d_]")
# ASCII digits, punctuation and control characters separate words.
_PLAIN = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
# Texts handled at once, in bytes; bounds the working arrays.
_CHUNK = 1 << 18


def has_letter(text: str) -> bool:
    """Whether a text has a letter of any script; fractions and the like are none."""
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subwords of all texts, one after another, and each text's number of them."""
    parts = [b" " + b" ".join(t.lower().encode("utf-8", "replace").translate(_PLAIN).split())
             + b"   " for t in texts]
    raw = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint32)
    raw = np.concatenate([raw, np.zeros(3, dtype=np.uint32)])
    three = raw[:-3] | raw[1:-2] << 8 | raw[2:-1] << 16
    ids = np.empty((len(three), 2), dtype=np.uint32)
    ids[:, 0] = (three * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
    ids[:, 1] = ((three ^ raw[3:] << 24) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - 14)
    return ids.reshape(-1) % BUCKETS, 2 * np.array([len(p) for p in parts])


@dataclass
class LanguageModel:
    """Trained languages with one softmax weight row per subword bucket."""

    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages: embeddings times softmax weights
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        ids, sizes = subwords(texts)
        sums = np.add.reduceat(self.weights[ids], np.cumsum(sizes) - sizes, axis=0)
        return sums / sizes[:, None] + self.bias

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        lang = np.full(len(texts), UNKNOWN, dtype=object)
        score = np.zeros(len(texts))
        rows = [i for i, t in enumerate(texts) if t and has_letter(t)] if self.languages else []
        at = 0
        while at < len(rows):
            to, size = at, 0
            while to < len(rows) and (to == at or size + len(texts.iloc[rows[to]]) <= _CHUNK):
                size += len(texts.iloc[rows[to]])
                to += 1
            p = softmax(self.logits([texts.iloc[i] for i in rows[at:to]]) / self.temperature)
            best = p.argmax(axis=1)
            lang[rows[at:to]] = np.array(self.languages, dtype=object)[best]
            score[rows[at:to]] = p[np.arange(to - at), best]
            at = to
        return pd.DataFrame({"lang": lang, "score": score,
                             "accepted": (lang != UNKNOWN) & (score >= self.threshold)})


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 7) -> LanguageModel:
    """Fit on (language, subword buckets, shares); a fifth of the rows calibrates the scores."""
    languages = sorted({r[0] for r in rows})
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    out = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    if not rows:
        return LanguageModel([], embed @ out, bias)
    label = np.array([languages.index(r[0]) for r in rows])
    order = rng.permutation(len(rows))
    kept_out = order[:len(rows) // 5]
    fitted = order[len(rows) // 5:]

    def dense(which):
        x = np.zeros((len(which), BUCKETS), dtype=np.float32)
        for i, k in enumerate(which):
            x[i, rows[k][1]] = rows[k][2]
        return x

    steps = EPOCHS * -(-len(fitted) // BATCH)
    step = 0
    for _ in range(EPOCHS):
        rng.shuffle(fitted)
        for at in range(0, len(fitted), BATCH):
            which = fitted[at:at + BATCH]
            x = dense(which)
            hidden = x @ embed
            slope = softmax(hidden @ out + bias)
            slope[np.arange(len(which)), label[which]] -= 1
            slope /= len(which)
            rate = 1 - step / steps
            back = slope @ out.T
            out -= 5 * rate * hidden.T @ slope
            bias -= 0.1 * rate * slope.sum(axis=0)
            seen = np.flatnonzero(x.any(axis=0))
            embed[seen] -= 200 * rate * x[:, seen].T @ back
            step += 1
    model = LanguageModel(languages, embed @ out, bias)
    if len(kept_out):
        calibrate(model, np.concatenate([dense(kept_out[i:i + BATCH]) @ model.weights
                                         for i in range(0, len(kept_out), BATCH)]) + bias,
                  label[kept_out])
    return model


def calibrate(model: LanguageModel, logits: np.ndarray, label: np.ndarray) -> None:
    """Temperature of least log loss, and the score that rejects few right answers."""
    at = np.arange(len(label))
    model.temperature = float(min(
        np.geomspace(0.2, 20, 60),
        key=lambda t: -np.log(softmax(logits / t)[at, label] + 1e-12).mean()))
    p = softmax(logits / model.temperature)
    right = p.max(axis=1)[p.argmax(axis=1) == label]
    if len(right):
        model.threshold = float(min(np.quantile(right, REJECT_SHARE), 0.5))


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                       key: str = "doc_id", rows: int = TRAIN_ROWS) -> LanguageModel:
    """Train on about ``rows`` labelled rows, chosen by a hash of ``key``, evenly by language.

    The hash alone decides, so the same table gives the same model. Should ``key``
    not tell rows apart, a tenth more is the most that is taken.

    Executors turn whole texts into subword shares; only those reach the driver.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"),
        (F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1 << 30)) / (1 << 30)).alias("at"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return train([])
    each = max(1, rows // len(counts))
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, min(1.0, each / n))])
    chosen = known.where(F.col("at") < share[F.col("lang")]).limit(rows + rows // 10)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for language, body, at in zip(batch["lang"], batch["text"], batch["at"]):
                if has_letter(body):
                    found = np.bincount(subwords([body])[0], minlength=BUCKETS)
                    ids = np.flatnonzero(found)
                    out.append((language, at, ids.astype("<u2").tobytes(),
                                (found[ids] / found.sum()).astype("<f4").tobytes()))
            yield pd.DataFrame(out, columns=["lang", "at", "ids", "shares"])

    # the driver keeps the sample in a few Arrow buffers, not in thousands of row objects,
    # and reads it in the order of the hashes, which no task order can change
    found = chosen.mapInPandas(count, "lang string, at double, ids binary, shares binary").toArrow()
    learned = list(zip(found["at"].to_pylist(), found["lang"].to_pylist(), found["ids"], found["shares"]))
    learned.sort(key=lambda row: row[:2])
    return train([(language, np.frombuffer(ids.as_buffer(), "<u2"),
                   np.frombuffer(shares.as_buffer(), "<f4")) for _, language, ids, shares in learned])


def language_of(spark, model: LanguageModel):
    """Function from a text column to ``struct<lang, score, accepted>``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts)
    return predict
