"""Dashboard figures: revenue on a day, revenue trend and top sellers.

Every figure takes an explicit ``as_of`` date; nothing reads the clock.
Money is summed as ``decimal(18,4)`` and returned as double.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.expressions import to_money


def _as_of(as_of: dt.date | str | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")


def _midnight(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def _revenue(col: str = "total_price") -> Column:
    return F.coalesce(F.sum(to_money(col)), F.lit(0).cast("decimal(28,4)")).cast("double")


def revenue_on(purchases: DataFrame, as_of) -> DataFrame:
    """One row: revenue of the calendar day ``as_of`` (0 without sales)."""
    day = _as_of(as_of)
    start = _midnight(day)
    end = _midnight(F.date_add(day, 1))
    rows = purchases.filter((F.col("ts") >= start) & (F.col("ts") < end))
    return rows.agg(_revenue().alias("revenue")).select(day.alias("day"), "revenue")


def revenue_trend(purchases: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Revenue per sales date from midnight of ``as_of - days`` onward.

    There is no upper bound and dates without sales are omitted.
    """
    start = _midnight(F.date_sub(_as_of(as_of), days))
    return (purchases.filter(F.col("ts") >= start)
            .groupBy(F.to_date("ts").alias("day"))
            .agg(_revenue().alias("revenue"))
            .orderBy("day"))


def top_products(purchases: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling product names by all-time units.

    Units are summed per product id first (a map-side partial aggregate, so
    a hot product costs nothing extra), joined to the catalogue, then merged
    per exact name. Ranked by units descending, then name, null name last.
    """
    per_product = purchases.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    named = (per_product.join(products.select("product_id", "name"), "product_id")
             .groupBy("name").agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("sold")))
    ranking = [F.col("sold").desc(), F.col("name").asc_nulls_last()]
    top = named.orderBy(*ranking).limit(k)
    # the window numbers at most k rows, after the limit
    return top.select(F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("rank"),
                      "name", "sold")


def dashboard(purchases: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """The executive dashboard in one row.

    Revenue on ``as_of``, the trend as (day, revenue) sorted by day, the top
    five as (name, sold) in rank order, the top seller's name (``N/A`` when
    missing) and whether the trend has rows. Each part is a small aggregate;
    the trend list is bounded by the number of dates.
    """
    today = revenue_on(purchases, as_of).select(
        F.col("day").alias("as_of"), F.col("revenue").alias("revenue_today"))
    trend = revenue_trend(purchases, as_of).agg(
        F.array_sort(F.collect_list(F.struct("day", "revenue"))).alias("trend"))
    top = top_products(purchases, products).agg(
        F.array_sort(F.collect_list(F.struct("rank", "name", "sold"))).alias("_top"))
    one = today.join(trend, how="inner").join(top, how="inner")
    first = F.element_at(F.col("_top"), 1)
    return one.select(
        "as_of", "revenue_today", "trend",
        F.transform("_top", lambda t: F.struct(t["name"].alias("name"),
                                               t["sold"].alias("sold"))).alias("top_products"),
        F.when(F.size("_top") > 0, F.coalesce(first["name"], F.lit("N/A")))
         .otherwise(F.lit("N/A")).alias("top_seller"),
        (F.size("trend") > 0).alias("has_trend"))


def latest_sale_day(purchases: DataFrame) -> DataFrame:
    """One row, ``as_of``: the calendar date of the newest sale."""
    return purchases.agg(F.to_date(F.max("ts")).alias("as_of"))


# Reference SQL (DuckDB). The report day is the date of the newest sale.
AS_OF_SQL = "(SELECT CAST(max(ts) AS DATE) FROM purchases)"

REVENUE_ON_SQL = f"""
SELECT {AS_OF_SQL} AS day,
       CAST(coalesce(sum(CAST(total_price AS DECIMAL(18,4))), 0) AS DOUBLE) AS revenue
FROM purchases
WHERE ts >= CAST({AS_OF_SQL} AS TIMESTAMP)
  AND ts < CAST({AS_OF_SQL} + INTERVAL 1 DAY AS TIMESTAMP)"""

REVENUE_TREND_SQL = f"""
SELECT CAST(ts AS DATE) AS day,
       CAST(coalesce(sum(CAST(total_price AS DECIMAL(18,4))), 0) AS DOUBLE) AS revenue
FROM purchases
WHERE ts >= CAST({AS_OF_SQL} - INTERVAL 7 DAY AS TIMESTAMP)
GROUP BY 1 ORDER BY 1"""

TOP_PRODUCTS_SQL = """
WITH per_product AS (SELECT product_id, sum(quantity) AS units FROM purchases GROUP BY product_id),
named AS (SELECT p.name, CAST(coalesce(sum(units), 0) AS BIGINT) AS sold
          FROM per_product x JOIN products p USING (product_id) GROUP BY p.name)
SELECT CAST(row_number() OVER (ORDER BY sold DESC, name ASC NULLS LAST) AS INTEGER) AS rank,
       name, sold
FROM named ORDER BY rank LIMIT 5"""


def category_sales_daily(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per product category and calendar day.

    Sales are first summed per (product, day) with a partial aggregate, then
    joined to the catalogue and summed per (category, day); sales of unknown
    products and products without a category fall under a null category.
    """
    per = (purchases.filter(F.col("ts").isNotNull())
           .groupBy("product_id", F.to_date("ts").alias("day"))
           .agg(F.sum("quantity").alias("_units"), F.sum(to_money("total_price")).alias("_rev")))
    named = per.join(products.select("product_id", "category"), "product_id", "left")
    return named.groupBy("category", "day").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("_rev"), F.lit(0).cast("decimal(28,4)")).cast("double").alias("revenue"))


CATEGORY_SALES_DAILY_SQL = """
SELECT p.category, CAST(s.ts AS DATE) AS day,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(s.total_price AS DECIMAL(18,4))), 0) AS DOUBLE) AS revenue
FROM purchases s LEFT JOIN products p ON s.product_id = p.product_id
WHERE s.ts IS NOT NULL
GROUP BY p.category, CAST(s.ts AS DATE)"""
