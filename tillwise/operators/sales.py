"""Sales history: conforming, orphan removal, enrichment and lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.schemas import MONEY

# Other spellings of the common sales columns found in exports and databases.
SALES_SYNONYMS = {
    "id": "transaction_id",
    "timestamp": "ts",
    "date": "ts",
    "total_price": "amount",
    "total_amount": "amount",
}


def conform_purchases(sales: DataFrame) -> DataFrame:
    """Sale rows in the common schema, whatever the source spelled.

    Renames known synonyms, casts ids and quantity to long, the time to a
    naive timestamp and the amount to ``decimal(18,4)`` (rounded half up).
    Nothing is dropped; nulls stay null.
    """
    renames = {c: SALES_SYNONYMS[c] for c in sales.columns
               if c in SALES_SYNONYMS and SALES_SYNONYMS[c] not in sales.columns}
    df = sales.withColumnsRenamed(renames)
    return df.select(
        F.col("transaction_id").cast("long").alias("transaction_id"),
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("product_id").cast("long").alias("product_id"),
        F.col("ts").cast("timestamp_ntz").alias("ts"),
        F.col("quantity").cast("long").alias("quantity"),
        F.col("amount").cast(MONEY).alias("amount"))


def conform_products(products: DataFrame, default_stock: int = 100) -> DataFrame:
    """Products in the common schema; a missing stock column becomes ``default_stock``.

    Null names and categories stay null (never the text ``nan``).
    """
    df = products.withColumnsRenamed({"id": "product_id"} if "id" in products.columns
                                     and "product_id" not in products.columns else {})
    stock = F.col("stock").cast("long") if "stock" in df.columns else F.lit(default_stock).cast("long")
    return df.select(F.col("product_id").cast("long"), F.col("name").cast("string"),
                     F.col("category").cast("string"), F.col("base_price").cast("double"),
                     stock.alias("stock"))


def conform_customers(customers: DataFrame, default_segment: str = "New") -> DataFrame:
    """Customers in the common schema; a missing segment column becomes ``default_segment``."""
    df = customers.withColumnsRenamed({"id": "customer_id"} if "id" in customers.columns
                                      and "customer_id" not in customers.columns else {})
    seg = F.col("segment").cast("string") if "segment" in df.columns else F.lit(default_segment)
    return df.select(F.col("customer_id").cast("long"), F.col("name").cast("string"),
                     F.col("email").cast("string"), seg.alias("segment"))


def drop_orphans(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales whose product and customer both exist; null ids are dropped.

    Two left-semi joins: a kept row appears once however the keys repeat in
    the dimension tables.
    """
    return (sales.join(products.select("product_id"), "product_id", "left_semi")
            .join(customers.select("customer_id"), "customer_id", "left_semi")
            .select(*sales.columns))


def orphan_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The complement of :func:`drop_orphans`: each rejected sale once."""
    kept_p = sales.join(products.select("product_id"), "product_id", "left_semi")
    missing_p = sales.join(products.select("product_id"), "product_id", "left_anti")
    missing_c = kept_p.join(customers.select("customer_id"), "customer_id", "left_anti")
    return missing_p.select(*sales.columns).unionByName(missing_c.select(*sales.columns))


def enrich_sales(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale with its product's category and base price (left join)."""
    dim = products.select("product_id", "category", "base_price")
    return purchases.join(dim, "product_id", "left").select(*purchases.columns, "category",
                                                            "base_price")


def customer_history(purchases: DataFrame, customer_ids: Iterable[int] | DataFrame) -> DataFrame:
    """Time and amount of every purchase by the given customers.

    ``customer_ids`` is a list or a one-column DataFrame (left-semi join),
    so repeated ids never repeat rows.
    """
    cols = purchases.select("transaction_id", "customer_id", "ts", "total_price")
    if isinstance(customer_ids, DataFrame):
        wanted = customer_ids.select(F.col(customer_ids.columns[0]).alias("customer_id"))
        return cols.join(wanted, "customer_id", "left_semi").select(
            "transaction_id", "customer_id", "ts", "total_price")
    return cols.filter(F.col("customer_id").isin(list(customer_ids)))


# Reference SQL (DuckDB) over tables registered under their own names.
CONFORM_PURCHASES_SQL = """
SELECT transaction_id, customer_id, product_id, ts, quantity,
       CAST(total_price AS DECIMAL(18,4)) AS amount
FROM purchases"""

DROP_ORPHANS_SQL = """
SELECT * FROM purchases s
WHERE s.product_id IN (SELECT product_id FROM products)
  AND s.customer_id IN (SELECT customer_id FROM customers)"""

LOAD_TABLES_SQL = """
SELECT transaction_id, customer_id, product_id, ts, quantity,
       CAST(total_price AS DECIMAL(18,4)) AS amount
FROM purchases s
WHERE s.product_id IN (SELECT product_id FROM products)
  AND s.customer_id IN (SELECT customer_id FROM customers)"""

ENRICH_SALES_SQL = """
SELECT s.*, p.category, p.base_price
FROM purchases s LEFT JOIN products p ON s.product_id = p.product_id"""

CUSTOMER_HISTORY_SQL = """
SELECT transaction_id, customer_id, ts, total_price FROM purchases
WHERE customer_id IN (SELECT customer_id FROM customers)"""

ORPHAN_SALES_SQL = """
SELECT * FROM purchases s
WHERE s.product_id IS NULL OR s.customer_id IS NULL
   OR s.product_id NOT IN (SELECT product_id FROM products)
   OR s.customer_id NOT IN (SELECT customer_id FROM customers)"""
