"""Raw invoice lines: reading and typing.

Invoice exports arrive either as Parquet with the raw text columns or as a
Latin-1 CSV with a header. Both are read with an explicit schema and typed
here; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.functions.expressions import parse_customer_ref, parse_invoice_ts, to_money
from tillwise.schemas import INVOICE_LINES
from tillwise.sources.csv import read_by_header
from tillwise.sources.tables import path_exists, spread_rows

# Header names of the raw CSV export and the column each one becomes.
CSV_COLUMNS = {
    "Invoice": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_ref",
    "Country": "country",
}

TYPED_COLUMNS = ["source_order", "invoice_no", "stock_code", "description", "quantity",
                 "invoice_ts", "price", "customer_id", "country"]


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines from a Parquet table; a missing path is an error."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"invoice export not found: {path}")
    return spark.read.schema(INVOICE_LINES).parquet(path)


def read_invoice_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines from a Latin-1 CSV export with a header.

    Every column is found by its header name and read as text. A quoted value
    may hold line breaks, so a file is read by one task: split a large export
    into several files. ``source_order`` numbers lines in file order: file
    path, then the position in the file, taken at the scan.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])
    raw = read_by_header(spark, path, schema, {
        "encoding": "ISO-8859-1", "quote": '"', "escape": '"', "multiLine": "true"})
    raw = raw.select("*", F.col("_metadata.file_path").alias("_f"),
                     F.col("_metadata.file_block_start").alias("_b"),
                     F.monotonically_increasing_id().alias("_m"))
    from tillwise.operators.ids import dense_ids
    numbered = dense_ids(raw, ["_f", "_b", "_m"], "source_order")
    return numbered.select(
        "source_order",
        *[F.col(src).alias(dst) if dst not in ("quantity", "price") else
          (F.trim(F.col(src)).try_cast("bigint") if dst == "quantity"
           else F.trim(F.col(src)).try_cast("double")).alias(dst)
          for src, dst in CSV_COLUMNS.items()])


def type_invoices(raw: DataFrame) -> DataFrame:
    """Typed invoice lines: parsed time, numeric customer id, exact price.

    One row per raw line, same ``source_order``; texts pass through
    untouched.
    """
    return raw.select(
        "source_order", "invoice_no", "stock_code", "description", "quantity",
        parse_invoice_ts("invoice_date").alias("invoice_ts"),
        to_money("price").alias("price"),
        parse_customer_ref("customer_ref").alias("customer_id"),
        "country")


def read_invoices(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read and type an invoice export (``fmt`` is ``parquet`` or ``csv``)."""
    raw = read_invoice_csv(spark, path) if fmt == "csv" else read_invoice_lines(spark, path)
    return type_invoices(spread_rows(raw, "source_order"))
