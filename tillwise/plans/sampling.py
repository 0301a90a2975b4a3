"""Sampling and pricing jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import sampling
from tillwise.plans.segmentation import segment_customers
from tillwise.sources.tables import read_table


def sample_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in product and quantity per purchase, by the buyer's segment label."""
    segments = segment_customers(spark, tables_dir)
    return sampling.sample_products(read_table(spark, tables_dir, "purchases"), segments,
                                    read_table(spark, tables_dir, "products"))


def seasonal_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend and holiday flags and holiday prices per purchase."""
    return sampling.seasonal_prices(read_table(spark, tables_dir, "purchases"),
                                    read_table(spark, tables_dir, "products"))
