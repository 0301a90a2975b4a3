"""Store table jobs: loading, exporting and catalogue and dashboard reports.

Each function takes a session and the folder holding the store tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import accounts, catalog, dashboard as dash, sales
from tillwise.schemas import CUSTOMERS_FILE, PRODUCTS_FILE, SALES_FILE
from tillwise.session import materialize, scratch_tables, store_for
from tillwise.sources.csv import read_csv_table, write_csv_table
from tillwise.sources.jdbc import read_db_table, write_db_table
from tillwise.sources.tables import read_table

# Text searched by the catalogue search report.
SEARCH_TEXT = "Candle"


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def list_products(spark: SparkSession, tables_dir: str, ids: list[int] | None = None) -> DataFrame:
    """The whole catalogue, or the products with the given ``ids``."""
    return catalog.list_products(_t(spark, tables_dir, "products"), ids)


def product_search(spark: SparkSession, tables_dir: str, text: str = SEARCH_TEXT,
                   fields: str = "name_category_id") -> DataFrame:
    """Catalogue search for a text over name, category and id."""
    return catalog.product_search(_t(spark, tables_dir, "products"), text, fields)


def paginate_products(spark: SparkSession, tables_dir: str, text: str = "", page: int = 0,
                      size: int = 20) -> DataFrame:
    """First page of twenty catalogue rows with totals."""
    return catalog.paginate_products(_t(spark, tables_dir, "products"), text, page, size)


def stock_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-stock flag of every product (below ten)."""
    return catalog.stock_flags(_t(spark, tables_dir, "products"))


def low_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert lines for products below five units."""
    return catalog.low_stock_alerts(_t(spark, tables_dir, "products"))


def low_stock_watchdog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchdog summary over all alert lines."""
    return catalog.watchdog_summary(catalog.low_stock_alerts(_t(spark, tables_dir, "products")))


def _as_of(purchases: DataFrame):
    return dash.latest_sale_day(purchases).first()["as_of"]


def revenue_on(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Revenue on the day ``as_of``; by default that of the newest sale."""
    p = _t(spark, tables_dir, "purchases")
    return dash.revenue_on(p, as_of or _as_of(p))


def revenue_trend(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Revenue per date from seven days before ``as_of``, by default the newest sale's day."""
    p = _t(spark, tables_dir, "purchases")
    return dash.revenue_trend(p, as_of or _as_of(p))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-selling product names."""
    return dash.top_products(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "products"))


def dashboard(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """The executive dashboard as of a day, by default the newest sale's."""
    p = _t(spark, tables_dir, "purchases")
    return dash.dashboard(p, _t(spark, tables_dir, "products"), as_of or _as_of(p))


def conform_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales in the common schema."""
    return sales.conform_purchases(_t(spark, tables_dir, "purchases"))


def drop_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose product and customer both exist."""
    return sales.drop_orphans(_t(spark, tables_dir, "purchases"),
                              _t(spark, tables_dir, "products"),
                              _t(spark, tables_dir, "customers"))


def enrich_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with category and base price."""
    return sales.enrich_sales(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "products"))


def customer_history(spark: SparkSession, tables_dir: str,
                     customer_ids: list[int] | None = None) -> DataFrame:
    """Purchases of the given customers, by default of every account in the customers table."""
    if customer_ids is None:
        customer_ids = _t(spark, tables_dir, "customers").select("customer_id")
    return sales.customer_history(_t(spark, tables_dir, "purchases"), customer_ids)


def overstock_report(spark: SparkSession, tables_dir: str, days: int = 90) -> DataFrame:
    """Products with more stock than they sold in the last ``days`` days."""
    return catalog.overstock_report(_t(spark, tables_dir, "products"),
                                    _t(spark, tables_dir, "purchases"), days)


def merge_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that share an email, counted as one customer.

    Writes the sales under their main accounts to ``purchases`` in the job store.
    """
    purchases = _t(spark, tables_dir, "purchases")
    main = accounts.main_accounts(_t(spark, tables_dir, "customers"))
    accounts.sales_of_main_accounts(purchases, main).write.mode("overwrite").parquet(
        f"{store_for(spark, tables_dir, 'merge_customers')}/purchases")
    return accounts.merged_customers(main, purchases)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months."""
    return accounts.customer_retention(_t(spark, tables_dir, "purchases"))


def run_load_tables(spark: SparkSession, products: DataFrame, customers: DataFrame,
                    purchases: DataFrame, target_dir: str, jdbc_url: str | None = None,
                    jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Full refresh of the store tables under ``target_dir`` (or a database).

    Conforms all three, drops orphan sales and overwrites products, then
    customers, then transactions (never appending), and writes the orphan
    count to ``load_report`` under ``target_dir``. With ``jdbc_url`` the
    three tables replace database tables of the same names instead, with
    connection settings from the caller. Returns the loaded transactions.
    """
    out = target_dir.rstrip("/")
    p = sales.conform_products(products)
    c = sales.conform_customers(customers)
    tx = sales.conform_purchases(purchases)
    kept = sales.drop_orphans(tx, p, c)
    if jdbc_url:
        props = jdbc_properties or {}
        for name, df in (("products", p), ("customers", c), ("transactions", kept)):
            write_db_table(df, jdbc_url, name, props, mode="overwrite")
        loaded = read_db_table(spark, jdbc_url, "transactions", props, key="transaction_id")
    else:
        p.write.mode("overwrite").parquet(f"{out}/products")
        c.write.mode("overwrite").parquet(f"{out}/customers")
        kept.write.mode("overwrite").parquet(f"{out}/transactions")
        loaded = spark.read.parquet(f"{out}/transactions")
    report = (tx.agg(F.count(F.lit(1)).alias("sales"))
              .join(loaded.agg(F.count(F.lit(1)).alias("loaded")), how="inner")
              .withColumn("orphans", F.col("sales") - F.col("loaded")))
    report.write.mode("overwrite").parquet(f"{out}/load_report")
    return loaded


def load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a folder's products, customers and purchases into the job store."""
    return run_load_tables(spark, _t(spark, tables_dir, "products"),
                           _t(spark, tables_dir, "customers"),
                           _t(spark, tables_dir, "purchases"),
                           store_for(spark, tables_dir, "load_tables"))


def load_store_files(spark: SparkSession, products_csv: str, customers_csv: str, sales_csv: str,
                     target_dir: str) -> DataFrame:
    """Replace the store tables under ``target_dir`` by three header CSV files.

    The files may have their columns in any order; only ``stock`` and ``segment``
    may be missing. All three are read whole before anything is replaced, so a
    missing file or column or an unreadable value leaves the store as it was.
    Returns the loaded sales with product name and customer email.
    """
    with scratch_tables(spark):
        files = [read_csv_table(spark, products_csv, PRODUCTS_FILE, ["stock"]),
                 read_csv_table(spark, customers_csv, CUSTOMERS_FILE, ["segment"]),
                 read_csv_table(spark, sales_csv, SALES_FILE)]
        run_load_tables(spark, *[materialize(f, "file") for f in files], target_dir)
    return named_sales(spark, target_dir)


def named_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    """The sales of a loaded store with product name and customer email."""
    sold, products, customers = (spark.read.parquet(f"{store_dir.rstrip('/')}/{name}")
                                 for name in ("transactions", "products", "customers"))
    return (sold.join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
            .join(customers.select("customer_id", F.col("email").alias("customer_email")),
                  "customer_id").select(*sold.columns, "product_name", "customer_email"))


def run_export_snapshot(spark: SparkSession, products: DataFrame, customers: DataFrame,
                        purchases: DataFrame, out_dir: str) -> DataFrame:
    """Export the three tables to header CSV folders under ``out_dir``.

    An empty sales table is skipped and an earlier ``transactions`` export is
    left as it was. Returns one row per table with rows written and skipped.
    """
    out = out_dir.rstrip("/")
    rows = []
    for name, df in (("products", products), ("customers", customers)):
        write_csv_table(df, f"{out}/{name}")
        rows.append((name, df.count(), False))
    skipped = purchases.isEmpty()
    if not skipped:
        write_csv_table(purchases, f"{out}/transactions")
    rows.append(("transactions", 0 if skipped else purchases.count(), skipped))
    return spark.createDataFrame(rows, "table string, rows_written long, skipped boolean")


def export_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export a folder's products, customers and purchases as CSV into the job store."""
    return run_export_snapshot(spark, _t(spark, tables_dir, "products"),
                               _t(spark, tables_dir, "customers"),
                               _t(spark, tables_dir, "purchases"),
                               store_for(spark, tables_dir, "export_snapshot"))


def orphan_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases rejected at load: unknown or missing product or customer, once each."""
    return sales.orphan_sales(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "products"),
                              _t(spark, tables_dir, "customers"))


def category_sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per category and day."""
    return dash.category_sales_daily(_t(spark, tables_dir, "purchases"),
                                     _t(spark, tables_dir, "products"))
