"""Invoice ETL jobs over a folder of store tables.

Each function takes a session and the folder holding the tables and returns
a DataFrame; :func:`invoice_etl` also writes the products, customers,
transactions, quarantine and audit tables.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import baskets, etl, returns
from tillwise.operators.ids import dense_ids
from tillwise.session import materialize, scratch_tables, store_for
from tillwise.sources.invoices import read_invoices as _read_invoices
from tillwise.sources.tables import list_subfolders, path_exists, read_table, table_path


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_invoices(spark, table_path(tables_dir, "invoice_lines"))


def read_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice lines: parsed times, numeric customer ids, exact prices."""
    return _typed(spark, tables_dir)


def clean_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines kept for the ETL."""
    return etl.clean_invoices(_typed(spark, tables_dir))


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One product per stock code, with placeholder category and stock."""
    return etl.product_dimension(etl.clean_invoices(_typed(spark, tables_dir)))


def backfill_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder category and stock per invoice-built product."""
    dim = etl.product_dimension(etl.clean_invoices(_typed(spark, tables_dir)))
    return dim.select("product_id", "stock_code", "category", "stock")


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer per invoice customer number, numbered by first appearance."""
    return etl.customer_dimension(etl.clean_invoices(_typed(spark, tables_dir)))


def _built(spark: SparkSession, tables_dir: str):
    typed = _typed(spark, tables_dir)
    clean = etl.clean_invoices(typed)
    products = etl.product_dimension(clean)
    customers = etl.customer_dimension(clean)
    tx = etl.build_transactions(clean, products, customers)
    return typed, clean, products, customers, tx


def build_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with surrogate ids built from the clean invoice lines."""
    return _built(spark, tables_dir)[4]


def recent_transactions(spark: SparkSession, tables_dir: str, n: int = 50000) -> DataFrame:
    """The newest ``n`` built transactions."""
    return etl.recent_transactions(_built(spark, tables_dir)[4], n)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each ETL and load stage."""
    typed = _typed(spark, tables_dir)
    clean = etl.clean_invoices(typed)
    # every code and customer of a clean line gets a dimension row, so none is built to be counted
    coded = clean.where(F.col("stock_code").isNotNull())
    return etl.load_audit(read_table(spark, tables_dir, "invoice_lines"), typed, clean,
                          coded.select("stock_code").distinct(),
                          clean.select("customer_id").distinct(), coded,
                          read_table(spark, tables_dir, "purchases"),
                          read_table(spark, tables_dir, "products"),
                          read_table(spark, tables_dir, "customers"))


def run_invoice_etl(spark: SparkSession, invoices_path: str, out_dir: str,
                    audit_tables_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Whole raw-invoice job: write products, customers, transactions.

    products holds (product_id, name, category, base_price, stock) and
    customers (customer_id, name, email); the natural keys they were built
    from go to product_keys and customer_keys. Also writes the quarantined
    lines (unreadable dates) and, when a folder of store tables is given,
    the load audit. Every output is overwritten
    whole, so a rerun on the same input gives the same tables. Returns the
    written transactions table.
    """
    with scratch_tables(spark):
        return _run_invoice_etl(spark, invoices_path, out_dir, audit_tables_dir, fmt)


def _run_invoice_etl(spark: SparkSession, invoices_path: str, out_dir: str,
                     audit_tables_dir: str | None, fmt: str) -> DataFrame:
    # the typed lines feed the quarantine, both dimensions and the facts, so
    # they are parsed once per run and kept while the job runs
    typed = _read_invoices(spark, invoices_path, fmt).persist()
    clean = etl.clean_invoices(typed)
    products = etl.product_dimension(clean)
    customers = etl.customer_dimension(clean)
    tx = etl.build_transactions(clean, products, customers)
    out = out_dir.rstrip("/")
    texts, loaded_to = etl.product_texts(clean), typed.agg(F.max("source_order")).first()[0]
    etl.unreadable_dates(typed).write.mode("overwrite").parquet(f"{out}/quarantine")
    products = products.persist()
    customers = customers.persist()
    products.select("product_id", "name", "category", "base_price", "stock").write.mode(
        "overwrite").parquet(f"{out}/products")
    products.select("product_id", "stock_code").write.mode("overwrite").parquet(f"{out}/product_keys")
    customers.select("customer_id", "name", "email").write.mode("overwrite").parquet(
        f"{out}/customers")
    customers.select("customer_id", "source_customer_id").write.mode("overwrite").parquet(
        f"{out}/customer_keys")
    tx.select("transaction_id", "customer_id", "product_id", "ts", "quantity", "amount",
              "source_order").write.mode("overwrite").parquet(f"{out}/transactions")
    written_p = spark.read.parquet(f"{out}/products")
    written_c = spark.read.parquet(f"{out}/customers")
    written_t = spark.read.parquet(f"{out}/transactions")
    if audit_tables_dir is not None:
        raw = spark.read.parquet(invoices_path) if fmt == "parquet" else typed
        audit = etl.load_audit(raw, typed, clean, written_p, written_c, written_t,
                               read_table(spark, audit_tables_dir, "purchases"),
                               read_table(spark, audit_tables_dir, "products"),
                               read_table(spark, audit_tables_dir, "customers"))
        audit.write.mode("overwrite").parquet(f"{out}/load_audit")
    _commit_load(texts, out, loaded_to or 0)
    typed.unpersist()
    products.unpersist()
    customers.unpersist()
    return written_t.select("transaction_id", "customer_id", "product_id", "ts", "quantity",
                            "amount")


def _commit_load(texts: DataFrame, out: str, loaded_to: int) -> None:
    """Record how far the export is loaded, with the product counts up to there."""
    texts.write.parquet(f"{out}/loads/{time.time_ns():020d}-{loaded_to}")


def _last_load(spark: SparkSession, out: str) -> tuple[int, DataFrame]:
    done = [name for name in list_subfolders(spark, f"{out}/loads")
            if path_exists(spark, f"{out}/loads/{name}/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"no invoices were loaded into {out}")
    return int(done[-1].split("-")[1]), spark.read.parquet(f"{out}/loads/{done[-1]}")


def _largest(table: DataFrame, column: str) -> int:
    return table.agg(F.max(column)).first()[0] or 0


def add_invoices(spark: SparkSession, invoices_path: str, store_dir: str, fmt: str = "parquet"
                 ) -> DataFrame:
    """Add an invoice export to the store that :func:`run_invoice_etl` built under ``store_dir``.

    The export may repeat lines that were loaded before: only those with a larger
    ``source_order`` than any loaded one are read. Ids already issued stay. New
    products, customers and transactions get the next ones. Names and prices of
    products follow from all lines so far; categories and stock of known products
    stay. The load counts only once its record is written at the end. Every step
    before that leaves out what is already there, so a broken load can be run
    again. Returns the store's transactions.
    """
    out = store_dir.rstrip("/")
    loaded_to, texts = _last_load(spark, out)
    stored = {name: spark.read.parquet(f"{out}/{name}") for name in (
        "products", "product_keys", "customers", "customer_keys", "transactions", "quarantine")}
    with scratch_tables(spark):
        lines = materialize(_read_invoices(spark, invoices_path, fmt).where(
            F.col("source_order") > loaded_to), "lines")
        newest = _largest(lines, "source_order")
        if newest:
            texts = materialize(etl.add_texts(texts, etl.product_texts(etl.clean_invoices(lines))),
                                "texts")
            _add_lines(stored, lines, texts, out)
            _commit_load(texts, out, newest)
    return spark.read.parquet(f"{out}/transactions")


def _add_lines(stored: dict[str, DataFrame], lines: DataFrame, texts: DataFrame, out: str) -> None:
    spark, clean = lines.sparkSession, etl.clean_invoices(lines)

    def append(rows: DataFrame, name: str) -> DataFrame:
        rows.select(*stored[name].columns).write.mode("append").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    bad = etl.unreadable_dates(lines).where(
        F.col("source_order") > _largest(stored["quarantine"], "source_order"))
    append(bad, "quarantine")

    values, codes = etl.product_values(texts), stored["product_keys"]
    codes = append(dense_ids(values.join(codes, "stock_code", "left_anti"), ["stock_code"], "product_id",
                             start=_largest(codes, "product_id") + 1), "product_keys")
    known = stored["products"].select("product_id", F.struct("category", "stock").alias("known"))
    products = etl.backfill_attributes(values.join(codes, "stock_code")).join(
        known, "product_id", "left").withColumns({name: F.when(
            F.col("known").isNotNull(), F.col(f"known.{name}")).otherwise(F.col(name))
            for name in ("category", "stock")})
    materialize(products.select(*stored["products"].columns), "products").write.mode(
        "overwrite").parquet(f"{out}/products")

    numbers = stored["customer_keys"]
    unknown = clean.join(numbers.select(F.col("source_customer_id").alias("customer_id")),
                         "customer_id", "left_anti")
    numbers = append(etl.customer_dimension(unknown, _largest(numbers, "customer_id") + 1),
                     "customer_keys")
    append(etl.customer_details(numbers.join(stored["customers"], "customer_id", "left_anti")),
           "customers")

    fresh = clean.where(F.col("source_order") > _largest(stored["transactions"], "source_order"))
    append(etl.build_transactions(fresh, codes, numbers, _largest(
        stored["transactions"], "transaction_id") + 1), "transactions")


def invoice_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the invoice ETL on a folder's invoice_lines into the job store."""
    return run_invoice_etl(spark, table_path(tables_dir, "invoice_lines"),
                           store_for(spark, tables_dir, "invoice_etl"),
                           audit_tables_dir=tables_dir)


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units with the purchases they came from."""
    return returns.match_returns(_typed(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str, min_per_thousand: int = 1) -> DataFrame:
    """Products that customers buy on the same invoice."""
    return baskets.bought_together(etl.clean_invoices(_typed(spark, tables_dir)), min_per_thousand)
