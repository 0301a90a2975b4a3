"""Cleaning and packing a document table for training, stage by stage.

Each stage is written as Parquet and read again before the next one, so a lost
executor repeats one stage at most. All stages but the last return documents
with their columns unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import decontamination, jobs, language, line_templates, shingle_join
from tillwise.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    model = language.fit_language_model(docs)
    found = language.language_of(spark, model)(F.col("text"))
    return docs.where(found["accepted"])


def without_templates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring line templates."""
    cleaned = line_templates.drop_templates(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    groups = shingle_join.near_duplicates(docs).where(
        F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(groups, F.col("doc_id") == F.col("_copy"), "left_anti")


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    items = jobs.corpus_table(spark, sf_dir, "benchmark")
    found = decontamination.find_contamination(docs, items, into="_found")
    return found.where(~decontamination.is_contaminated(F.col("_found"))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the tokenised documents with their places in packed sequences."""
    return jobs.pack_digests(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("line templates", without_templates),
    ("near duplicates", one_of_each_group),
    ("decontamination", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = jobs.corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
