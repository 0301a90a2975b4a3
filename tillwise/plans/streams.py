"""Streaming jobs over a folder of store tables.

Each job streams the folder's tables in file order until everything
available has arrived (``availableNow``) and returns the kept table. The
query's checkpoint and outputs live in the job store, so running the job
again resumes where it stopped and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import store_for
from tillwise.sources.tables import read_table
from tillwise.streaming.store_stream import (StoreStream, checkout_envelope, read_table_stream,
                                             setting_envelope)


def _run(spark: SparkSession, tables_dir: str, job: str, with_settings: bool) -> StoreStream:
    products = read_table(spark, tables_dir, "products")
    keeper = StoreStream(spark, products, store_for(spark, tables_dir, job),
                         track_stock=with_settings)
    events = checkout_envelope(read_table_stream(spark, tables_dir, "checkouts"))
    if with_settings:
        events = events.unionByName(
            setting_envelope(read_table_stream(spark, tables_dir, "stock_updates")))
    keeper.start(events).awaitTermination()
    return keeper


def stream_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted cart lines of the streamed checkouts."""
    return _run(spark, tables_dir, "stream_sales", False).sales()


def stream_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue of the streamed checkouts."""
    return _run(spark, tables_dir, "stream_revenue", False).revenue()


def stream_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock under streamed checkouts and stock settings."""
    return _run(spark, tables_dir, "stream_stock", True).stock()
