"""Scoring texts with a small causal self-attention model over subword ids.

Texts are words (A-Z taken as a-z) and one end token. Words are split into
subword ids of a given vocabulary. The model has one masked attention layer and
predicts a class of subwords, then the subword by its frequency in the class,
so probabilities add up to one over the vocabulary. A few texts give it a
starting point; from there every chunk of texts trains a copy in numpy on all
its tokens, and Spark adds up the copies' changes for the average.
Overlapping windows give every token a left context and score it once. A plain
word-frequency score with add-one smoothing is returned beside it.

Null and empty texts are an end token. Repeated rows are scored one by one.
With nothing to learn from, counts are zero and the model is untrained.
"""

from __future__ import annotations

import copy

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.packing import TextEncoder
from tillwise.llm.words import LOWER, word_hashes
from tillwise.session import materialize

DIMENSIONS = 16
CLASSES = 64
WINDOW = 32
STRIDE = 16
# Texts that give the starting point of training.
START_DOCS = 1_000
# Text that one task scores at once, in bytes.
CHUNK_BYTES = 8 << 20
# Windows computed at once.
BATCH = 2_048
_END = np.int64(0)


class AttentionModel:
    """Embeddings, one causal attention layer and a softmax over subword classes."""

    def __init__(self, counts: np.ndarray, seed: int = 5):
        """``counts``: learned occurrences per subword id; the last id marks text ends."""
        rng = np.random.default_rng(seed)
        size, d = len(counts), DIMENSIONS
        order = np.argsort(-counts, kind="stable")
        mass = np.cumsum(counts[order] + 1.0)
        self.group = np.empty(size, dtype=np.int64)
        self.group[order] = np.minimum(CLASSES - 1, CLASSES * (mass - 1) / mass[-1])
        totals = np.bincount(self.group, counts + 1.0, minlength=CLASSES)
        self.within = np.log((counts + 1.0) / totals[self.group])
        self.p = {k: rng.normal(0, s, shape).astype(np.float32) for k, s, shape in (
            ("embed", 0.3, (size, d)), ("place", 0.1, (WINDOW, d)), ("q", 0.25, (d, d)),
            ("k", 0.25, (d, d)), ("v", 0.25, (d, d)), ("out", 0.1, (d, CLASSES)))}
        # classes that no id fell into must not take probability
        self.p["bias"] = np.where(totals > 0, np.log(np.maximum(totals, 1) / totals.sum()),
                                  -1e9).astype(np.float32)
        self.mask = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)

    def forward(self, ids: np.ndarray, first: int = 0):
        """Class log-probabilities after each position from ``first`` on, and what they came from."""
        p = self.p
        x = p["embed"][ids] + p["place"]
        q, k, v = x[:, first:] @ p["q"], x @ p["k"], x @ p["v"]
        a = q @ k.transpose(0, 2, 1) / np.float32(DIMENSIONS ** 0.5) + self.mask[first:]
        np.exp(a - a.max(axis=2, keepdims=True), out=a)
        a /= a.sum(axis=2, keepdims=True)
        h = x[:, first:] + a @ v
        logits = h @ p["out"] + p["bias"]
        logits -= logits.max(axis=2, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=2, keepdims=True))
        return logits, (x, q, k, v, a, h)

    def train(self, flow: np.ndarray, rate: float = 0.01, batch: int = 64, seed: int = 5) -> None:
        """Adam over all windows of the given texts, once each in random order.

        Embeddings of ids that are not in the texts stay as they are, so they are left out.
        """
        whole, used = self.p["embed"], np.unique(np.append(flow, len(self.group) - 1))
        row = np.zeros(len(whole), dtype=np.int64)
        row[used] = np.arange(len(used))
        self.p["embed"] = whole[used]
        windows = np.random.default_rng(seed).permutation(self.windows(flow))
        steps = -(-len(windows) // batch)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            ids, target, inside = self.cut(flow, windows[(step - 1) * batch:step * batch])
            for k, g in self._gradients(row[ids], self.group[target], inside).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] -= (rate * (1 - step / (steps + 1)) * first[k] / (1 - 0.9 ** step)
                              / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8))
        whole[used] = self.p["embed"]
        self.p["embed"] = whole

    def _gradients(self, ids: np.ndarray, target: np.ndarray,
                   inside: np.ndarray) -> dict[str, np.ndarray]:
        p, scale = self.p, np.float32(DIMENSIONS ** -0.5)
        logits, (x, q, k, v, a, h) = self.forward(ids, WINDOW - STRIDE)
        slope = np.exp(logits)
        np.put_along_axis(slope, target[..., None],
                          np.take_along_axis(slope, target[..., None], 2) - 1, 2)
        slope *= inside[..., None] / np.float32(inside.sum())
        dh = slope @ p["out"].T
        da = dh @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(axis=2, keepdims=True)) * scale
        dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
        dx = dk @ p["k"].T + dv @ p["v"].T
        dx[:, WINDOW - STRIDE:] += dh + dq @ p["q"].T
        flat = x.reshape(-1, DIMENSIONS).T
        late = x[:, WINDOW - STRIDE:].reshape(-1, DIMENSIONS).T
        embed = np.zeros_like(p["embed"])
        np.add.at(embed, ids.reshape(-1), dx.reshape(-1, DIMENSIONS))
        return {"embed": embed, "place": dx.sum(axis=0), "bias": slope.sum(axis=(0, 1)),
                "out": h.reshape(-1, DIMENSIONS).T @ slope.reshape(-1, CLASSES)} | {
            n: f @ d.reshape(-1, DIMENSIONS) for n, f, d in (
                ("q", late, dq), ("k", flat, dk), ("v", flat, dv))}

    def windows(self, flow: np.ndarray) -> np.ndarray:
        """First target, text start and text end of every window, in the order of the flow."""
        stops = np.flatnonzero(flow == len(self.group) - 1) + 1
        if len(flow) and (not len(stops) or stops[-1] < len(flow)):
            stops = np.append(stops, len(flow))
        starts = np.concatenate([[0], stops])[:-1]
        n = -(-(stops - starts) // STRIDE)
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.stack([np.repeat(starts, n) + at * STRIDE, np.repeat(starts, n),
                         np.repeat(stops, n)], axis=1)

    def cut(self, flow: np.ndarray, windows: np.ndarray):
        """Ids of each window, its targets, and which targets are in the text.

        A window ends one before the last id it predicts. Places outside its
        text hold end ids, so no text sees another one.
        """
        at, start, stop = (c[:, None] for c in windows.T)
        end, last = len(self.group) - 1, len(flow) - 1
        place = at + STRIDE - 1 - WINDOW + np.arange(WINDOW)
        ids = np.where((place >= start) & (place < stop), flow[np.clip(place, 0, last)], end)
        place = at + np.arange(STRIDE)
        return ids, np.where(place < stop, flow[np.minimum(place, last)], end), place < stop

    def score(self, flow: np.ndarray) -> np.ndarray:
        """Natural log-probability of every id of texts in a row, each ending in the end id.

        Every text is scored on its own, as if it followed end ids.
        """
        windows = self.windows(flow)
        out = [np.empty(0)]
        for at in range(0, len(windows), BATCH):
            ids, target, inside = self.cut(flow, windows[at:at + BATCH])
            logits, _ = self.forward(ids, WINDOW - STRIDE)
            known = np.take_along_axis(logits, self.group[target][..., None], 2)[..., 0]
            out.append((known + self.within[target])[inside])
        return np.concatenate(out)


def _words(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """Distinct word hashes, index of each word among them, the words, and words per text."""
    texts = [t or "" for t in texts]
    raw = [w for t in texts for w in t.encode("utf-8", "replace").translate(LOWER).split()]
    hashes = [word_hashes(t).view(np.int64) for t in texts]
    found, first, index = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    return found, index, [raw[i] for i in first], np.array([len(h) for h in hashes])


def _subwords(encoder: TextEncoder, words: list[bytes]) -> list[np.ndarray]:
    return encoder.encode_words([w.decode("utf-8", "replace") for w in words])


def _join(parts: list[np.ndarray], which: np.ndarray) -> np.ndarray:
    """The parts named by ``which``, one after another."""
    sizes = np.array([len(p) for p in parts])
    start = np.cumsum(sizes) - sizes
    n = sizes[which]
    at = np.arange(n.sum()) + np.repeat(start[which] - np.cumsum(n) + n, n)
    return np.concatenate(parts)[at] if len(at) else np.empty(0, dtype=np.int64)


def score_texts(docs: DataFrame, vocabulary: str, held_out: Column, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Word counts, word-frequency score and model score of every document.

    Rows where ``held_out`` is true are scored but not learned from. The text of
    a chunk of documents is handled by one task, with the counts of its words.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = 1 + total // CHUNK_BYTES
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), held_out.alias("held_out"),
        F.pmod(F.xxhash64(doc_id, text), F.lit(chunks)).alias("chunk"))
    shared = spark.sparkContext.broadcast(vocabulary)
    size = TextEncoder(vocabulary).tokenizer.get_vocab_size()

    def count(part: pd.DataFrame) -> pd.DataFrame:
        found, index, words, per_text = _words(part["text"])
        learned = np.repeat(~part["held_out"].to_numpy(dtype=bool), per_text)
        n = np.bincount(index[learned], minlength=len(found))
        parts = _subwords(TextEncoder(shared.value), words)
        ids = np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)
        subwords = np.bincount(ids, np.repeat(n, [len(p) for p in parts]), minlength=size)
        at = np.flatnonzero(subwords)
        ends = int((~part["held_out"]).sum())
        return pd.concat([
            pd.DataFrame({"chunk": part["chunk"].iloc[0], "kind": "word",
                          "id": np.append(found, _END), "n": np.append(n, ends)}),
            pd.DataFrame({"chunk": part["chunk"].iloc[0], "kind": "subword", "id": at,
                          "n": subwords[at].astype(np.int64)})])

    seen = materialize(rows.groupBy("chunk").applyInPandas(
        count, "chunk long, kind string, id long, n long"), "words")
    words = seen.where(F.col("kind") == "word")
    counts = materialize(words.groupBy("id").agg(F.sum("n").alias("c")), "counts")
    tokens, distinct = counts.where(F.col("c") > 0).agg(
        F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()

    frequency = np.zeros(size)
    for row in seen.where(F.col("kind") == "subword").groupBy("id").agg(
            F.sum("n").alias("n")).toLocalIterator():
        frequency[row["id"]] = row["n"]
    frequency[-1] += docs.where(~held_out).count()
    trained = spark.sparkContext.broadcast(trained_model(rows, shared, frequency))

    def score(part: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if not len(part):
            return pd.DataFrame({"doc_id": [], "held_out": [], "n_tokens": [], "n_known": [],
                                 "base_score": [], "score": []})
        found, index, texts, per_text = _words(part["text"])
        known = known.sort_values("id")
        ids, c = known["id"].to_numpy(), known["c"].to_numpy()
        own = c[np.searchsorted(ids, found)][index]
        end = c[np.searchsorted(ids, _END)]
        bounds = np.concatenate([[0], np.cumsum(per_text)])

        def sums(values):
            total = np.concatenate([[0], np.cumsum(values)])
            return total[bounds[1:]] - total[bounds[:-1]]

        n = per_text + 1
        base = sums(np.log10(own + 1.0)) + np.log10(end + 1.0) - n * np.log10(
            tokens + distinct + 1.0)
        # each text's subwords and its end id, in one flow
        parts = _subwords(TextEncoder(shared.value), texts) + [np.array([size - 1], dtype="<u4")]
        which = np.insert(index, bounds[1:], len(parts) - 1)
        flow = _join(parts, which)
        scored = np.concatenate([[0], np.cumsum(trained.value.score(flow))])
        ends = np.cumsum(np.array([len(p) for p in parts])[which])[np.cumsum(n) - 1]
        return pd.DataFrame({
            "doc_id": part["doc_id"].to_numpy(), "held_out": part["held_out"].to_numpy(),
            "n_tokens": n, "n_known": sums(own > 0) + int(end > 0), "base_score": base,
            "score": np.diff(scored[np.concatenate([[0], ends])]) / np.log(10)})

    known = words.select("chunk", "id").join(counts, "id")
    return rows.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
               "score double").withColumn("train_tokens", F.lit(tokens).cast("long"))


def trained_model(rows: DataFrame, vocabulary, frequency: np.ndarray) -> AttentionModel:
    """Model trained on every text of ``rows`` that is not held out.

    An embedding is averaged over the chunks by how often its subword occurs in
    them, all else by the chunks' tokens.
    """
    model = AttentionModel(frequency)
    end = len(frequency) - 1
    model.train(np.concatenate([np.append(t, end) for t in _starting_ids(rows, vocabulary)]
                               or [np.empty(0, dtype=np.int64)]))
    start = rows.sparkSession.sparkContext.broadcast(model)

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        _, index, words, per_text = _words(part["text"])
        parts = _subwords(TextEncoder(vocabulary.value), words) + [np.array([end], dtype="<u4")]
        flow = _join(parts, np.insert(index, np.cumsum(per_text), len(parts) - 1))
        own = copy.deepcopy(start.value)
        own.train(flow, rate=0.003, batch=512)
        weights = _weights(own, np.bincount(flow, minlength=end + 1), len(flow))
        change = [((own.p[k] - start.value.p[k]) * w).ravel() for k, w in weights.items()]
        return pd.DataFrame({"change": [np.concatenate(
            [*change, weights["embed"].ravel(), [len(flow)]]).astype("<f8").tobytes()]})

    def add(a, b):
        return b if a is None else a if b is None else a + b

    changes = rows.where(~F.col("held_out")).groupBy("chunk").applyInPandas(learn, "change binary")
    total = changes.rdd.treeAggregate(
        None, lambda a, row: add(a, np.frombuffer(row["change"], dtype="<f8")), add)
    if total is not None:
        at = 0
        for k, w in _weights(model, total[-end - 2:-1], total[-1]).items():
            size = model.p[k].size
            model.p[k] += (total[at:at + size].reshape(model.p[k].shape)
                           / np.maximum(w, 1)).astype(np.float32)
            at += size
    return model


def _weights(model: AttentionModel, seen: np.ndarray, tokens: float) -> dict:
    """What the parameters of one chunk, or of all, count in the average."""
    return {k: seen[:, None] if k == "embed" else tokens for k in model.p}


def _starting_ids(rows: DataFrame, vocabulary) -> list[np.ndarray]:
    """Subword ids of at most ``START_DOCS`` learned texts, chosen by a hash."""
    learned = rows.where(~F.col("held_out") & (F.length("text") > 0))
    share = min(1.0, START_DOCS / max(1, learned.count()))
    at = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    def encode(batches):
        encoder = TextEncoder(vocabulary.value)
        for batch in batches:
            out = []
            for body in batch["text"]:
                _, index, words, _ = _words(pd.Series([body]))
                out.append(_join(_subwords(encoder, words), index).astype("<u4").tobytes())
            yield pd.DataFrame({"ids": out})

    picked = learned.where(at < share).limit(START_DOCS).select("text").mapInPandas(
        encode, "ids binary").collect()
    return [np.frombuffer(r["ids"], dtype="<u4").astype(np.int64) for r in sorted(picked)]
