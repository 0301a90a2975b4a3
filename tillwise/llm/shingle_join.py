"""Near-duplicate documents by an exact Jaccard join of their word shingles.

A document is the set of its distinct shingles (``SIZE`` words in a row, A-Z
taken as a-z; fewer words are one shingle). Two documents link when their sets
have a Jaccard similarity of at least ``SIMILARITY``.

Candidates come from adaptive multi-match prefixes. All sets are sorted in one
order, rare shingles first. Similar sets share at least ``m`` shingles within
prefixes that are ``m - 1`` longer than the shortest that must share one. Each
document picks its own ``m`` by estimated cost: a longer prefix reads more
postings but leaves fewer candidates to verify. A pair is a candidate when it
shares as many prefix shingles as both prefix lengths and set sizes ask for.

Groups of copies are never expanded into rows of pairs. Equal sets are one
node. Nodes that share most of their prefixes with one hub form a family, whose
sets are compared in blocks inside tasks; only links that connect them leave a
task. Candidate pairs are written out between different families alone, so
every candidate is verified once, one way or the other.

Null and empty texts, and texts without words, have no shingles and link with
nothing. Repeated rows are equal sets. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillwise.llm.components import connect, spanning_links
from tillwise.llm.words import mix, shingles, word_hashes
from tillwise.session import materialize

SIZE = 5
SIMILARITY = 0.75
# Counters of the shingle frequency sketch; only the order of prefixes depends on it.
COUNTERS = 1 << 21
# Equal parts in which counters are added up, and tasks whose counters are added at once.
COUNTER_PARTS = 256
ADDED_TASKS = 512
# Cost of verifying a candidate, in postings read.
VERIFY_COST = 50
# Sets of a family that one task compares with as many others.
BLOCK_SETS = 1_000
# Slots of the filter that picks the documents to read again for verification.
FILTER_SLOTS = 1 << 22


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(43)).astype(np.int64)


def set_id(tokens: np.ndarray) -> int:
    """One 64-bit id for a set of shingles."""
    with np.errstate(over="ignore"):
        total = mix(tokens + np.uint64(0x51ED270B)).sum(dtype=np.uint64) + np.uint64(len(tokens))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def least_overlap(n: int, percent: int) -> int:
    """Fewest shingles a set of ``n`` shares with any similar set."""
    return -(-percent * n // 100)


def lead_length(n: int, matches: int, percent: int) -> int:
    """Prefix length that is enough against sets of the same size or larger.

    Those share more with the set, so the commonest shingles of its prefix are
    not needed to find them.
    """
    return n - least_overlap(n, 200 * percent // (100 + percent)) + matches


def choose_prefix(frequency: np.ndarray, percent: int) -> tuple[int, int]:
    """Prefix length and required matches for a set with these frequencies, rarest first."""
    n = len(frequency)
    overlap = least_overlap(n, percent)
    matches = 1 << np.arange(max(1, overlap.bit_length()))
    matches = matches[matches <= overlap]
    lengths = n - overlap + matches
    postings = np.cumsum(frequency)[lengths - 1]
    # at most postings / m documents can share m of the prefix's shingles
    best = int(np.argmin(postings + lengths + VERIFY_COST * postings / matches))
    return int(lengths[best]), int(matches[best])


def document_sets(docs: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Set size and set id of every document, and how many documents each counter holds.

    Both come from one pass over all texts; the counters have a fixed size.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, dtype=np.int32)
        for batch in batches:
            found = [shingles(word_hashes(t or ""), size) for t in batch["text"]]
            for k in range(0, len(found), 500):
                slots, held = np.unique(_counter(np.concatenate(found[k:k + 500])), return_counts=True)
                total[slots] += held.astype(np.int32)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "n": [len(s) for s in found],
                "node": pd.array([set_id(s) if len(s) else None for s in found], dtype="Int64"),
                "task": 0, "counts": None})
        nothing = pd.array([None] * COUNTER_PARTS, dtype="Int64")
        if total.any():
            yield pd.DataFrame({"doc_id": nothing, "n": np.arange(COUNTER_PARTS), "node": nothing,
                                "task": TaskContext.get().partitionId(), "counts": [p.tobytes() for p in np.split(total, COUNTER_PARTS)]})

    rows = materialize(docs.mapInPandas(read, "doc_id long, n long, node long, task long, counts binary"), "sets")
    sets = rows.where(F.col("counts").isNull()).select(
        "doc_id", F.col("n").alias("n_shingles"), "node")
    return sets, add_counters(rows.where(F.col("counts").isNotNull()).select(
        "n", "task", "counts"))


def add_counters(parts: DataFrame) -> np.ndarray:
    """The sum of all tasks' counters; ``n`` numbers their parts."""
    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, dtype=np.int32) for counts in part["counts"])
        return pd.DataFrame({"n": part["n"].iloc[:1], "task": part["task"].iloc[:1] // ADDED_TASKS,
                             "counts": [total.tobytes()]})

    tasks = (parts.agg(F.max("task")).first()[0] or 0) + 1
    while tasks > 1:
        parts = parts.groupBy("n", F.floor(F.col("task") / ADDED_TASKS)).applyInPandas(
            add, "n long, task long, counts binary")
        tasks = -(-tasks // ADDED_TASKS)
    total = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), dtype=np.int32)
    for row in parts.toLocalIterator():
        total[row["n"]] = np.frombuffer(row["counts"], dtype=np.int32)
    return total.reshape(-1)


def gather_slots(rows: DataFrame, size: int, kind: type) -> np.ndarray:
    """An array of fixed ``size`` from rows of ``slot`` and ``n``, packed before it is collected."""
    width = size // 256

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        found = np.zeros(width, dtype=kind)
        found[part["slot"].to_numpy() % width] = part["n"].to_numpy()
        return pd.DataFrame({"piece": [part["slot"].iloc[0] // width], "data": [found.tobytes()]})

    pieces = rows.groupBy(F.floor(F.col("slot") / width)).applyInPandas(
        pack, "piece int, data binary")
    total = np.zeros((256, width), dtype=kind)
    for row in pieces.toLocalIterator():
        total[row["piece"]] = np.frombuffer(row["data"], dtype=kind)
    return total.reshape(-1)


def prefix_postings(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """A row per prefix shingle of every distinct set in ``docs``."""
    # what a counter holds by chance, three deviations included, says nothing about one shingle
    usual = float(np.median(counts))
    extra = np.clip(counts - int(usual + 3 * usual ** 0.5), 1, np.iinfo(np.uint16).max)
    shared = docs.sparkSession.sparkContext.broadcast(extra.astype(np.uint16))

    def postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, held = [], 0
            for text in batch["text"]:
                tokens = shingles(word_hashes(text or ""), size)
                if not len(tokens):
                    continue
                frequency = shared.value[_counter(tokens)]
                order = np.lexsort((tokens, frequency))
                length, matches = choose_prefix(frequency[order], percent)
                parts.append((tokens[order[:length]].view(np.int64), set_id(tokens),
                              len(tokens) - length, lead_length(len(tokens), matches, percent)))
                held += length
                if held > 200_000:
                    yield _posting_rows(parts)
                    parts, held = [], 0
            if parts:
                yield _posting_rows(parts)

    return docs.select("text").mapInPandas(postings, "token long, node long, rest int, lead boolean")


def _posting_rows(parts: list[tuple]) -> pd.DataFrame:
    sizes = [len(p[0]) for p in parts]
    return pd.DataFrame({"token": np.concatenate([p[0] for p in parts]),
                         "node": np.repeat(np.array([p[1] for p in parts]), sizes),
                         "rest": np.repeat(np.array([p[2] for p in parts]), sizes),
                         "lead": np.concatenate([np.arange(n) < p[3]
                                                 for n, p in zip(sizes, parts)])})


def shared_postings(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Postings of shingles that stand in the prefixes of two or more different sets."""
    same = Window.partitionBy("token")
    shared = postings.withColumn("low", F.min("node").over(same)).withColumn(
        "high", F.max("node").over(same)).where(F.col("low") != F.col("high")).drop("low", "high")
    sizes = sets.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.first("n_shingles").cast("int").alias("n"))
    return materialize(shared.dropDuplicates(["token", "node"]).join(sizes, "node"), "postings")


def read_sets(docs: DataFrame, nodes: DataFrame, firsts: DataFrame, size: int) -> DataFrame:
    """``node`` and ``tokens`` of the given nodes, from their documents' whole texts.

    A filter of fixed size tells tasks which documents to read again; what it lets
    through by chance is dropped by a join.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_SLOTS)).cast("int").alias("slot")
    wanted = nodes.join(firsts, "node").select(F.col("first_doc").alias("doc_id")).select(
        slot).distinct().withColumn("n", F.lit(1))
    shared = docs.sparkSession.sparkContext.broadcast(gather_slots(wanted, FILTER_SLOTS, np.uint8))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"][shared.value[batch["slot"].to_numpy()] == 1]
            for k in range(0, len(texts), 500):
                sets = [shingles(word_hashes(t or ""), size) for t in texts.iloc[k:k + 500]]
                yield pd.DataFrame({"node": [set_id(s) for s in sets],
                                    "tokens": [s.tobytes() for s in sets]})

    found = docs.select(slot, "text").mapInPandas(read, "node long, tokens binary")
    return materialize(found.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "sets")


def _enough(shared, n, other_n, rest, other_rest, percent: int):
    """Whether so many shared prefix shingles leave room for a similar pair.

    Similar sets share ``percent / (100 + percent)`` of their summed sizes, and
    at most ``rest`` of that lies behind a prefix.
    """
    return (100 + percent) * (shared + F.greatest(rest, other_rest)) >= percent * (n + other_n)


def _like_size(n, other_n, percent: int):
    return 100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)


def hub_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """For each node the hub (end of a posting list) it shares most prefix shingles with."""
    row = F.struct("node", "n", "rest")
    ends = postings.groupBy("token").agg(F.min(row).alias("low"), F.max(row).alias("high"))
    met = postings.join(ends, "token").withColumn(
        "hub", F.explode(F.array("low", "high"))).where(F.col("hub.node") != F.col("node"))
    shared = met.groupBy("node", "n", "rest", "hub").agg(F.count("*").alias("shared"))
    # sharing a passage is no reason for a family, sharing a quarter of the prefix is
    return (shared.where((4 * F.col("shared") >= F.col("n") - F.col("rest"))
                         & _like_size(F.col("n"), F.col("hub.n"), percent))
            .groupBy("node").agg(F.max_by("hub.node", F.struct("shared", "hub.node")).alias("hub"))
            .select(F.col("node").alias("a"), F.col("hub").alias("b")))


def similar_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of which sets of ``left`` are similar to which of ``right``."""
    sizes = np.array([len(s) for s in right])
    owner = np.repeat(np.arange(len(right)), sizes)
    tokens = np.concatenate(right)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    hit = np.zeros((len(left), len(right)), dtype=bool)
    for i, own in enumerate(left):
        start, end = (np.searchsorted(tokens, own, side=s) for s in ("left", "right"))
        count = end - start
        start, count = start[count > 0], count[count > 0]
        at = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
        both = np.bincount(owner[at], minlength=len(right))
        hit[i] = 100 * both >= percent * (len(own) + sizes - both)
    return hit


def family_links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links that connect what is linked within each family.

    A family is cut into blocks by hash and every pair of its blocks is a task's
    work, so a family of any size is spread out.
    """
    placed = sets.join(families, "node")
    counts = families.groupBy("family").agg(
        F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = placed.join(counts, "family").withColumn("block", block).withColumn(
        "pair", F.explode(F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.struct(
                F.least(b, F.col("block")).alias("a"), F.greatest(b, F.col("block")).alias("b")))))

    def link(part: pd.DataFrame) -> pd.DataFrame:
        a, b = part["a"].iloc[0], part["b"].iloc[0]
        left, right = part[part["block"] == a], part[part["block"] == b]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []})
        ids, others = left["node"].to_numpy(), right["node"].to_numpy()
        hit = similar_sets(*[[np.frombuffer(t, np.uint64) for t in side["tokens"]]
                             for side in (left, right)], percent)
        hit &= ids[:, None] != others[None, :]
        return pd.DataFrame(spanning_links(hit, ids, others), columns=["a", "b"])

    return placed.select("family", "pair.*", "block", "node", "tokens").groupBy(
        "family", "a", "b").applyInPandas(link, "a long, b long")


def pairs_between(postings: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of nodes in different families."""
    placed = postings.join(families, "node", "left").withColumn(
        "family", F.coalesce("family", "node"))
    mixed = placed.groupBy("token").agg(
        F.min("family").alias("low"), F.max("family").alias("high")).where(
        F.col("low") != F.col("high")).select("token")
    left = materialize(placed.join(mixed, "token"), "postings")
    right = left.select("token", *[F.col(c).alias(f"_{c}") for c in ("node", "n", "rest", "family")])
    # the smaller set of a pair is found by the lead of its prefix
    pair = (left.where("lead").join(right, "token")
            .where((F.struct("n", "node") < F.struct("_n", "_node"))
                   & (F.col("family") != F.col("_family"))
                   & _like_size(F.col("n"), F.col("_n"), percent)))
    counted = pair.groupBy(F.col("node").alias("a"), F.col("_node").alias("b"), "n", "_n", "rest",
                           "_rest").agg(F.count("*").alias("shared"))
    matches = F.ceil(percent * F.col("n") / 100) - F.col("rest")
    behind = F.ceil(200 * percent // (100 + percent) * F.col("n") / 100) - matches
    return counted.where(_enough(F.col("shared"), F.col("n"), F.col("_n"), behind, F.col("_rest"),
                                 percent)).select("a", "b")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar."""
    @F.pandas_udf(BooleanType())
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([bool(similar_sets([np.frombuffer(x, np.uint64)],
                                            [np.frombuffer(y, np.uint64)], percent)[0, 0])
                          for x, y in zip(left, right)], dtype=bool)

    joined = pairs.join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("_b")), "b")
    joined = joined.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("_a")), "a")
    return joined.where(similar("_a", "_b")).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    size: int = SIZE, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is the smallest document id reachable by links.
    """
    percent = round(100 * similarity)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets, counts = document_sets(docs, size)
    firsts = sets.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("first_doc"))
    postings = shared_postings(prefix_postings(docs, counts, size, percent), sets)
    families = connect(materialize(hub_pairs(postings, percent), "hubs"), roots=True).select(
        "node", F.col("component").alias("family"))
    near = family_links(read_sets(docs, families.select("node"), firsts, size), families, percent)
    pairs = materialize(pairs_between(postings, families, percent), "pairs")
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    far = similar_pairs(pairs, read_sets(docs, ends, firsts, size), percent)
    groups = connect(near.union(far))
    named = sets.join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = named.where(F.col("component").isNotNull()).groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
