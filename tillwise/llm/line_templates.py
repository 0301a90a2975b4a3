"""Dropping recurring line templates from documents with a log-template tree.

Lines are parsed as in a log: the tree's first level is the number of tokens,
the next ones are the leading tokens, and tokens with a digit count as a
variable field. Under each leaf, a field that differs from line to line is
generalised: a line belongs to the leaf's template when most of its fields
hold the leaf's commonest token. A template is boilerplate when it recurs in
documents that are otherwise different; lines that recur because their whole
document was copied are left alone.

A document of nothing but boilerplate keeps its row with an empty text. Null texts stay
null. Empty lines are kept. Repeated rows are copies and count once. Columns
other than the text are untouched. Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.session import materialize

# Leading tokens that form levels of the tree.
LEADING = 3
# Unrelated documents that must share a template before it is boilerplate.
LEAST_DOCUMENTS = 8
# Share of fields that must hold the template's commonest token.
LEAST_EQUAL = 0.7
# Share of its words that a document must have to itself to be unlike the others.
OWN_SHARE = 0.05

_BREAK = "\n"
# A token with a digit, looked for at the start of tokens only.
_DIGIT = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*"
# White space other than a single blank.
_UNEVEN = r"[\s&&[^ ]]\s*| \s+"


def _masked(lines: Column) -> Column:
    """Lines with single blanks and every token that holds a digit as a variable field.

    A line of mostly such tokens says nothing without them and keeps them. Each
    step is a transform of its own, so every expression is matched once a line.
    """
    even = F.transform(lines, lambda x: F.trim(F.regexp_replace(x, _UNEVEN, " ")))
    both = F.transform(even, lambda x: F.struct(x.alias("even"), F.when(
        x.rlike("[0-9]"), F.regexp_replace(x, _DIGIT, "*")).otherwise(x).alias("masked")))
    return F.transform(both, lambda x: F.when(
        2 * _count(x["masked"], "*") > _count(x["masked"], " ") + 1, x["even"]).otherwise(x["masked"]))


def _count(line: Column, character: str) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(character), F.lit("")))


def document_families(lines: DataFrame) -> DataFrame:
    """``key`` and ``family`` of documents that recur; copies and near copies mostly share one.

    A line recurs as often as the commonest of its ends does, so that an edit does not
    make it new. A document recurs as a whole as often as the rarest ``OWN_SHARE`` of its
    words, whatever else it shares with others. Its family is an end that recurs about
    as often. Documents with that many words found nowhere else are left out.
    """
    ends = lines.select("key", "total", F.explode("lines").alias("line")).select(
        "key", "total", "line.at", "line.words", F.explode("line.ends").alias("end"))
    # a line that is repeated within a document counts once
    once = lines.select(F.explode(F.array_distinct(F.flatten("lines.ends"))).alias("end"))
    shared = once.groupBy("end").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    found = ends.join(shared, "end").groupBy("key", "total").agg(F.sort_array(F.collect_list(
        F.struct("at", "n", "words", "end"))).alias("ends"))
    # the last end of each line is its commonest one
    commonest = F.filter("ends", lambda x, i: ~F.coalesce(
        F.get("ends", i + 1)["at"] == x["at"], F.lit(False)))
    found = found.withColumn("counts", F.sort_array(F.transform(
        commonest, lambda x: F.struct(x["n"].alias("n"), x["words"].alias("words")))))
    own = F.col("total") - F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x["words"])
    least = OWN_SHARE * F.col("total")
    start = F.struct(F.col("own").alias("words"), F.lit(0).cast("long").alias("n"))
    recurring = found.withColumn("own", own).where(F.col("own") < least).withColumn(
        "level", F.aggregate("counts", start, lambda s, x: F.when(s["words"] >= least, s).otherwise(
            F.struct((s["words"] + x["words"]).alias("words"), x["n"].alias("n"))))["n"])
    return recurring.select("key", F.array_min(F.transform(F.filter(
        "ends", lambda x: (2 * x["n"] > F.col("level")) & (2 * x["n"] <= 3 * F.col("level"))),
        lambda x: x["end"])).alias("family"))


def _ends(line: Column) -> Column:
    """Hashes of the first and last words of a parsed line, four at a time."""
    return F.array_distinct(F.array(*[F.xxhash64(F.substring_index(line[part], " ", n))
                                      for part in ("first", "last") for n in (4, -4)]))


def _boilerplate(key: str, rows: DataFrame) -> DataFrame:
    """Keys that recur in enough unrelated documents."""
    return rows.select(key, "family").distinct().groupBy(key).count().where(
        F.col("count") >= LEAST_DOCUMENTS).select(key)


def parsed_lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, its non-empty ``lines`` and their ``total`` of words.

    A line has its position, template and leaf hashes, words and the hashes of its ends.
    """
    lines = F.transform(_masked(F.split(F.col(text), _BREAK, -1)), lambda x, i: F.struct(
        i.alias("at"), x.alias("line")))
    lines = F.filter(lines, lambda x: x["line"] != "")
    # what is used several times is worked out once, in a transform of its own
    lines = F.transform(lines, lambda x: F.struct(
        x["at"].alias("at"), F.xxhash64(x["line"]).alias("template"),
        (_count(x["line"], " ") + 1).cast("long").alias("words"),
        F.substring_index(x["line"], " ", 8).alias("first"),
        F.substring_index(x["line"], " ", -8).alias("last")))
    parsed = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), lines.alias("lines"))
    hashed = F.transform("lines", lambda x: F.struct(
        x["at"].alias("at"), x["template"].alias("template"),
        F.xxhash64(x["words"], F.substring_index(x["first"], " ", LEADING)).alias("leaf"),
        x["words"].alias("words"), _ends(x).alias("ends")))
    return materialize(parsed.select("key", hashed.alias("lines")), "parsed").withColumn(
        "total", F.aggregate("lines", F.lit(0).cast("long"), lambda s, x: s + x["words"]))


def generalised(docs: DataFrame, key: str, text: str, open_lines: DataFrame) -> DataFrame:
    """``key`` and ``at`` of lines that match their leaf's template field by field."""
    # written first, so that a small table goes to the texts and not the texts to it
    wanted = materialize(open_lines.groupBy("key").agg(F.map_from_entries(F.collect_set(
        F.struct("at", "leaf"))).alias("leaves")), "open")
    texts = docs.select(F.col(key).alias("key"), F.split(F.col(text), _BREAK, -1).alias("lines"))
    fields = (texts.join(wanted, "key")
              .select("key", "lines", F.explode("leaves").alias("at", "leaf"))
              .select("key", "at", "leaf", F.posexplode_outer(F.split(
                  _masked(F.slice("lines", F.col("at") + 1, 1))[0], " ")).alias("field", "token")))
    fields = materialize(fields.withColumn("token", F.xxhash64("token")), "fields")
    common = fields.groupBy("leaf", "field", "token").count().groupBy("leaf", "field").agg(
        F.max_by("token", F.struct("count", "token")).alias("common"))
    return fields.join(common, ["leaf", "field"]).groupBy("key", "at", "leaf").agg(
        F.avg((F.col("token") == F.col("common")).cast("int")).alias("equal")).where(
        F.col("equal") >= LEAST_EQUAL)


def drop_templates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   dropped: str | None = None) -> DataFrame:
    """``docs`` without boilerplate lines; ``dropped`` names a column for their number."""
    # a document that does not recur is a family of its own
    parsed = parsed_lines(docs, key, text)
    rows = parsed.select("key", F.explode("lines").alias("line")).select(
        "key", "line.at", "line.template", "line.leaf")
    rows = materialize(rows.join(document_families(parsed), "key", "left").withColumn(
        "family", F.coalesce("family", F.xxhash64("key"))), "lines")
    once = rows.dropDuplicates(["key", "template"])
    exact = rows.join(_boilerplate("template", once), "template").select("key", "at")

    # leaves that recur although none of their lines does are generalised field by field
    rare = rows.join(once.groupBy("template").count().where(
        F.col("count") < LEAST_DOCUMENTS).select("template"), "template")
    leaves = _boilerplate("leaf", rare)
    varied = generalised(docs, key, text, rare.join(leaves, "leaf").select("key", "at", "leaf"))
    families = varied.join(rare.select("key", "at", "family"), ["key", "at"])
    varied = families.join(_boilerplate("leaf", families), "leaf").select("key", "at")

    gone = materialize(exact.union(varied).groupBy(F.col("key").alias("_key")).agg(
        F.collect_set("at").alias("_gone")), "gone")
    joined = docs.join(gone, F.col(key) == F.col("_key"), "left")
    kept = F.array_join(F.transform(
        F.filter(F.transform(F.split(F.col(text), _BREAK, -1), lambda x, i: F.struct(
            i.alias("at"), x.alias("line"))),
            lambda x: ~F.array_contains("_gone", x["at"])), lambda x: x["line"]), _BREAK)
    out = joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept))
    if dropped:
        out = out.withColumn(dropped, F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
    return out.drop("_key", "_gone")
