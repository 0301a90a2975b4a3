"""Jobs over a folder of corpus tables.

Each job has the form ``job(spark, tables_dir)`` and reads
``{tables_dir}/{table}.parquet`` for ``documents``, ``pages``, ``embeddings``
or ``benchmark``. The results are digests that can be compared between runs;
the operators behind them return the texts, spans and ids themselves.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (attention_lm, decontamination, extraction, language, line_templates,
                          packing, secrets, shingle_join, token_counts, vectors, warc)
from tillwise.session import checkpoint_root, materialize
from tillwise.sources.tables import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder under the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def fold(column: str, parts: int):
    """Stable part of a row: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and report each capture's payload."""
    folder = new_folder(spark, "archives")
    warc.write_captures(corpus_table(spark, tables_dir, "pages"), folder)
    return warc.resolve_revisits(warc.assemble_captures(warc.read_records(spark, folder)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language.fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.language_of(spark, model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"),
                        F.col("found.accepted").alias("accepted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = corpus_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", extraction.main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = decontamination.find_contamination(
        corpus_table(spark, tables_dir, "documents").select("doc_id", "text"),
        corpus_table(spark, tables_dir, "benchmark"))
    hit = F.col("contamination")
    return found.select(
        "doc_id", hit["n_words"].alias("n_words"), hit["n_hit"].alias("n_hit"),
        F.size(hit["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", hit["items"]), 256).alias("items_sha256"),
        decontamination.is_contaminated(hit).alias("contaminated"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all tokenised documents with their places in packed sequences."""
    docs = corpus_table(spark, tables_dir, "documents")
    return pack_digests(docs)


def pack_digests(docs: DataFrame) -> DataFrame:
    """Tokenise, cut and pack ``docs``; each piece's ids are reduced to their CRC-32."""
    encode = packing.token_ids(docs.sparkSession, vocabulary_file())
    pieces = packing.cut_pieces(docs.select("doc_id", encode("text").alias("ids")))
    slim = materialize(pieces.select("doc_id", "start", "length",
                                     F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return packing.pack_pieces(slim, ["doc_id", "start", "ids_crc32", "doc_tokens"])


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of equal label."""
    return vectors.near_vectors(corpus_table(spark, tables_dir, "embeddings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, scanned through a ledger of distinct contents."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    ledger = new_folder(spark, "ledger")
    secrets.update_ledger(docs, ledger)
    spans = F.col("secrets")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, r.kind))).cast("long")
              .alias(f"n_{r.kind}") for r in secrets.RULES]
    text = secrets.span_text(spans)
    return secrets.findings(docs, ledger).select(
        "doc_id", *counts, F.sha2(text.cast("binary"), 256).alias("base_sha256"),
        text.alias("spans"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by the Jaccard similarity of their word shingles."""
    docs = corpus_table(spark, tables_dir, "documents")
    return shingle_join.near_duplicates(docs).select("doc_id", "n_shingles", "component_id")


def documents_without_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without its recurring line templates, and the number of lines dropped."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.drop_templates(docs, dropped="lines_dropped")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model and word-frequency scores of all documents, a seventh of them held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    return attention_lm.score_texts(docs, Path(vocabulary_file()).read_text("utf-8"), held_out)


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = corpus_table(spark, tables_dir, "documents")
    count = token_counts.token_count(spark, vocabulary_file("word_bpe_49k.json"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                          .alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
