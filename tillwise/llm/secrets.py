"""Secret scans of versioned texts with an incremental ledger of scanned blobs.

Every historical version of a text is addressed by the SHA-256 of its content.
The ledger holds one row per blob and rule version that has been scanned, with
the spans found. A scan looks only at pairs of blob and rule version the ledger
lacks, appends them, and joins the findings back to every path with that
content.

Null texts count as empty texts. Repeated rows each get the findings of their
content. Texts of any length are scanned whole. An empty table gives no rows.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.tables import path_exists


@dataclass(frozen=True)
class Rule:
    """A pattern whose non-overlapping matches are secrets when ``group`` is long enough."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1


# A change to a rule needs a new version, which makes its blobs unseen again.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 6, group=2),
    Rule("access", "AKIA[A-Z0-9]{16,}", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
)

SPANS = "array<struct<start: bigint, end: bigint, kind: string>>"


def find_spans(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches in code points, end exclusive.

    The pieces between the matches give the positions: a match starts after all
    pieces and matches before it.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = matches if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.zip_with(
        F.zip_with(F.split(text, rule.pattern, -1), matches,
                   lambda piece, match: F.struct(F.length(piece).alias("gap"),
                                                 F.length(match).alias("size"))),
        values, lambda step, value: F.struct(step["gap"].alias("gap"), step["size"].alias("size"),
                                             F.length(value).alias("value")))
    none = F.array().cast(SPANS)
    zero = F.lit(0).cast("bigint")
    walked = F.aggregate(
        steps, F.struct(zero.alias("at"), none.alias("spans")),
        lambda a, s: F.struct(
            (a["at"] + s["gap"] + F.coalesce(s["size"], F.lit(0))).alias("at"),
            F.when(s["value"] >= rule.least, F.concat(a["spans"], F.array(F.struct(
                (a["at"] + s["gap"]).alias("start"),
                (a["at"] + s["gap"] + s["size"]).alias("end"),
                F.lit(rule.kind).alias("kind"))))).otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    return F.when(F.regexp_like(text, pattern), walked).otherwise(none)


def _rule_table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    return spark.createDataFrame([(r.kind, r.version) for r in rules],
                                 "kind string, version int")


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows (``blob``, ``kind``, ``version``, ``spans``) of texts with a ``due`` rule list."""
    found = F.array(*[
        F.when(F.array_contains("due", r.kind), F.struct(
            F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
            find_spans(F.col("text"), r).alias("spans"))) for r in rules])
    return blobs.select("blob", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("f")
                        ).select("blob", "f.*")


def update_ledger(texts: DataFrame, ledger: str, text: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger folder lacks of ``texts`` and append it.

    A new ledger scans each distinct content once. Later calls drop known pairs
    by joining content hashes, before any text is matched.
    """
    spark = texts.sparkSession
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = texts.select(F.sha2(content.cast("binary"), 256).alias("blob"), content.alias("text"))
    if path_exists(spark, ledger):
        seen = (spark.read.parquet(ledger).join(F.broadcast(_rule_table(spark, rules)),
                                                ["kind", "version"])
                .groupBy(F.col("blob").alias("_seen")).agg(F.collect_set("kind").alias("done")))
        blobs = blobs.join(seen, F.col("blob") == F.col("_seen"), "left").withColumn(
            "due", F.array_except(kinds, F.coalesce("done", F.array().cast("array<string>"))))
        blobs = blobs.where(F.size("due") > 0).drop("_seen", "done")
    else:
        blobs = blobs.withColumn("due", kinds)
    scan_blobs(blobs.dropDuplicates(["blob"]), rules).write.mode("append").parquet(ledger)


def findings(texts: DataFrame, ledger: str, text: str = "text", into: str = "secrets",
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``texts`` with the spans of its content as array ``into``, by start, then rule order.

    Only blobs with findings are joined back.
    """
    spark = texts.sparkSession
    order = F.create_map(*[F.lit(v) for i, r in enumerate(rules) for v in (r.kind, i)])
    known = (spark.read.parquet(ledger)
             .where(F.size("spans") > 0)
             .join(F.broadcast(_rule_table(spark, rules)), ["kind", "version"])
             .dropDuplicates(["blob", "kind"])
             .groupBy(F.col("blob").alias("_blob"))
             .agg(F.flatten(F.collect_list("spans")).alias("_spans")))
    ranked = F.array_sort(F.transform("_spans", lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    spans = F.transform(ranked, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    keyed = texts.withColumn("_key", F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
    joined = keyed.join(known, F.col("_key") == F.col("_blob"), "left")
    return joined.withColumn(into, F.coalesce(spans, F.array().cast(SPANS))).drop(
        "_key", "_blob", "_spans")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
