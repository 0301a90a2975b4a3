"""Catalogue queries: lookup, search, paging, stock flags and alerts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_COLUMNS = ["product_id", "name", "category", "base_price", "stock"]

# Field sets searched by the store screens.
SEARCH_FIELDS = {
    "name_category_id": ["name", "category", "product_id"],
    "name_category": ["name", "category"],
    "name": ["name"],
}

# Watchdog texts shown by the store when no product, or some, run low.
WATCHDOG_CLEAR = "✅ All stock levels are healthy."
WATCHDOG_CRITICAL = "🚨 Found {alert_count} critical items!"


def list_products(products: DataFrame, ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """The whole catalogue, or the products whose id is listed.

    ``ids`` may be a Python list or a one-column DataFrame of ids; a
    DataFrame is applied as a left-semi join, so a long list never has to
    pass through the driver. Repeated or unknown ids add no rows.
    """
    cols = products.select(*PRODUCT_COLUMNS)
    if ids is None:
        return cols
    if isinstance(ids, DataFrame):
        wanted = ids.select(ids.columns[0]).withColumnRenamed(ids.columns[0], "product_id")
        return cols.join(wanted, "product_id", "left_semi")
    return cols.filter(F.col("product_id").isin(list(ids)))


def _search_predicate(text: str, fields: str):
    needle = text.lower()
    matches = [F.lower(F.col(f).cast("string")).contains(F.lit(needle))
               for f in SEARCH_FIELDS[fields]]
    pred = matches[0]
    for m in matches[1:]:
        pred = pred | m
    return F.coalesce(pred, F.lit(False))


def product_search(products: DataFrame, text: str = "", fields: str = "name_category_id") -> DataFrame:
    """Case-insensitive literal substring search over one of three field sets.

    ``%`` and ``_`` are ordinary characters (``contains``, not ``like``);
    null fields never match; empty text matches every product.
    """
    if fields not in SEARCH_FIELDS:
        raise ValueError(f"unknown field set {fields!r}; use one of {sorted(SEARCH_FIELDS)}")
    cols = products.select(*PRODUCT_COLUMNS)
    if text == "":
        return cols
    return cols.filter(_search_predicate(text, fields))


def paginate(df: DataFrame, order_by: list[str], page: int = 0, size: int = 20) -> DataFrame:
    """Zero-based page of ``df`` in ``order_by`` order with total rows and pages.

    The total is a global count joined as a one-row table; the page itself
    is an offset and limit over the ordered rows.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    total = df.agg(F.count(F.lit(1)).alias("total_rows")).withColumn(
        "total_pages", F.ceil(F.col("total_rows") / F.lit(size)).cast("long"))
    rows = df.orderBy(*order_by).offset(page * size).limit(size)
    return rows.join(F.broadcast(total), how="inner")


def paginate_products(products: DataFrame, text: str = "", page: int = 0, size: int = 20) -> DataFrame:
    """One page of catalogue search results ordered by product id."""
    found = product_search(products, text, "name_category_id")
    return paginate(found, ["product_id"], page, size).select(
        *PRODUCT_COLUMNS, "total_rows", "total_pages")


def stock_flags(products: DataFrame, threshold: int = 10) -> DataFrame:
    """Every product with ``is_low`` when stock (null as 0) is below ``threshold``."""
    return products.select(
        "product_id", "name",
        F.coalesce(F.col("category"), F.lit("General")).alias("category"),
        "stock",
        (F.coalesce(F.col("stock"), F.lit(0)) < threshold).alias("is_low"))


def low_stock_alerts(products: DataFrame, threshold: int = 5) -> DataFrame:
    """One alert text per product whose stock (null as 0) is below ``threshold``."""
    stock = F.coalesce(F.col("stock"), F.lit(0)).cast("long")
    return products.filter(stock < threshold).select(
        "product_id", stock.alias("stock"),
        F.format_string("%s (ID: %d) - Only %d left!",
                        F.coalesce(F.col("name"), F.lit("None")),
                        F.col("product_id"), stock).alias("alert"))


def watchdog_summary(alerts: DataFrame) -> DataFrame:
    """One row: Clear or Critical, the alert count, a message and all alerts.

    The list holds every alert ordered by product id (the catalogue bounds
    it); it is never capped.
    """
    agg = alerts.agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.array_sort(F.collect_list(F.struct("product_id", "alert"))).alias("_alerts"))
    n = F.col("alert_count")
    return agg.select(
        F.when(n == 0, F.lit("Clear")).otherwise(F.lit("Critical")).alias("status"),
        n.cast("long").alias("alert_count"),
        F.when(n == 0, F.lit(WATCHDOG_CLEAR)).otherwise(
            F.format_string(WATCHDOG_CRITICAL.replace("{alert_count}", "%d"), n)).alias("message"),
        F.transform("_alerts", lambda a: a["alert"]).alias("alerts"))


def overstock_report(products: DataFrame, purchases: DataFrame, days: int = 90) -> DataFrame:
    """Products with more stock than they sold in the last ``days`` days, and its value.

    The period ends with the newest sale. Units and the newest sale come from one
    aggregate per product.
    """
    since = purchases.agg((F.max("ts") - F.make_dt_interval(F.lit(days))).alias("since"))
    sold = purchases.join(F.broadcast(since), how="inner").groupBy("product_id").agg(
        F.sum(F.when(F.col("ts") > F.col("since"), F.col("quantity"))).alias("sold"),
        F.max("ts").alias("last_sale"))
    rows = products.join(sold, "product_id", "left").select(
        "product_id", "name", F.coalesce("stock", F.lit(0)).alias("stock"), "base_price",
        F.greatest(F.coalesce("sold", F.lit(0)), F.lit(0)).alias("units_sold"), "last_sale")
    excess = F.col("stock") - F.col("units_sold")
    return rows.where(excess > 0).select(
        "product_id", "name", "stock", "units_sold", excess.alias("excess_units"),
        (excess * F.col("base_price")).alias("excess_value"), "last_sale")


# Reference SQL (DuckDB) over tables registered under their own names.
LIST_PRODUCTS_SQL = "SELECT product_id, name, category, base_price, stock FROM products"

STOCK_FLAGS_SQL = """
SELECT product_id, name, coalesce(category, 'General') AS category, stock,
       coalesce(stock, 0) < 10 AS is_low
FROM products"""

LOW_STOCK_ALERTS_SQL = """
SELECT product_id, CAST(coalesce(stock, 0) AS BIGINT) AS stock,
       coalesce(name, 'None') || ' (ID: ' || product_id || ') - Only ' || coalesce(stock, 0)
         || ' left!' AS alert
FROM products WHERE coalesce(stock, 0) < 5"""

LOW_STOCK_WATCHDOG_SQL = """
WITH a AS (""" + LOW_STOCK_ALERTS_SQL + """)
SELECT CASE WHEN count(*) = 0 THEN 'Clear' ELSE 'Critical' END AS status,
       CAST(count(*) AS BIGINT) AS alert_count,
       CASE WHEN count(*) = 0 THEN '✅ All stock levels are healthy.'
            ELSE '🚨 Found ' || count(*) || ' critical items!' END AS message,
       coalesce(list(alert ORDER BY product_id), []) AS alerts
FROM a"""


def product_search_sql(text: str, fields: str = "name_category_id") -> str:
    """Reference SQL for :func:`product_search` with a given text."""
    needle = text.lower().replace("'", "''")
    cols = {"product_id": "CAST(product_id AS VARCHAR)"}
    preds = [f"coalesce(strpos(lower({cols.get(f, f)}), '{needle}') > 0, false)"
             for f in SEARCH_FIELDS[fields]]
    where = " OR ".join(preds) if text else "true"
    return f"SELECT product_id, name, category, base_price, stock FROM products WHERE {where}"


def paginate_products_sql(text: str = "", page: int = 0, size: int = 20) -> str:
    """Reference SQL for :func:`paginate_products`."""
    found = product_search_sql(text)
    return f"""
WITH f AS ({found}), t AS (SELECT CAST(count(*) AS BIGINT) AS total_rows FROM f)
SELECT f.*, t.total_rows, CAST(ceil(t.total_rows / {size}.0) AS BIGINT) AS total_pages
FROM (SELECT * FROM f ORDER BY product_id LIMIT {size} OFFSET {page * size}) f, t"""

OVERSTOCK_REPORT_SQL = """
WITH s AS (
  SELECT product_id, max(ts) AS last_sale,
         sum(quantity) FILTER (WHERE ts > (SELECT max(ts) FROM purchases) - INTERVAL 90 DAY) AS sold
  FROM purchases GROUP BY product_id),
r AS (
  SELECT p.product_id, name, coalesce(stock, 0) AS stock, greatest(coalesce(sold, 0), 0) AS units_sold,
         base_price, last_sale
  FROM products p LEFT JOIN s ON p.product_id = s.product_id)
SELECT product_id, name, stock, units_sold, stock - units_sold AS excess_units,
       (stock - units_sold) * base_price AS excess_value, last_sale
FROM r WHERE stock > units_sold"""
