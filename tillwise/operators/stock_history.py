"""Stock levels over time: differences found by counts, and when products were sold out.

Sales lower a product's level, and counts (or settings) replace it. A best seller
can hold a large share of all sales, so no window spans a whole product. Rows are
worked through hour by hour; what earlier hours hand on is summed up in one row
per product and hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import materialize

# Stands for the time before the first change, at which the stored stock holds.
_BEGINNING = "0001-01-01 00:00:00"
_HOUR = ["product_id", "hour"]


def _carry(rows: DataFrame, name: str, summary: Column, hand_on: Callable[[Column], Column]
           ) -> DataFrame:
    """``rows`` with ``name``: what ``hand_on`` makes of the summaries of all earlier hours."""
    earlier = Window.partitionBy("product_id").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    hours = rows.groupBy(*_HOUR).agg(summary.alias("summary"))
    return rows.join(hours.select(*_HOUR, hand_on(F.col("summary")).over(earlier).alias(name)), _HOUR)


def _last(column: Column) -> Column:
    return F.last(column, True)


def stock_changes(products: DataFrame, updates: DataFrame, sales: DataFrame) -> DataFrame:
    """Every count and every time of a sale, with the level expected and found there.

    Sales come before counts of the same time, and counts follow their ids.
    ``expected`` follows from the count before (at first the stored stock, null as
    0) and the units sold since. ``level`` is the count itself or, at a sale,
    the expected level. Each product has a first row without ``update_id``.
    """
    known = products.select("product_id")
    nothing = F.lit(None).cast("long")
    sold = sales.groupBy("product_id", "ts").agg(F.sum("quantity").alias("sold"))
    rows = products.select(
        "product_id", F.lit(_BEGINNING).cast("timestamp_ntz").alias("ts"), nothing.alias("update_id"),
        F.lit(0).cast("long").alias("sold"), F.coalesce("stock", F.lit(0)).cast("long").alias("counted")).union(
        updates.join(known, "product_id", "left_semi").select(
            "product_id", "ts", "update_id", F.lit(0).cast("long"), "quantity")).union(
        sold.join(known, "product_id", "left_semi").select(
            "product_id", "ts", nothing, "sold", nothing))
    # read several times below, so the checkouts are parsed once
    rows = materialize(rows, "changes").withColumns({
        "hour": F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz"),
        "place": F.struct("ts", F.col("counted").isNotNull().alias("is_count"), "update_id")})
    order = Window.partitionBy(*_HOUR).orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    before = order.rowsBetween(Window.unboundedPreceding, -1)

    rows = _carry(rows, "sold_before", F.sum("sold"), F.sum)
    rows = rows.withColumn("total", F.coalesce("sold_before", F.lit(0)) + F.sum("sold").over(so_far))
    count = F.when(F.col("counted").isNotNull(), F.struct("counted", "total"))
    rows = rows.withColumn("count", count)
    rows = _carry(rows, "older", F.max_by("count", F.when(F.col("count").isNotNull(), F.col("place"))), _last)
    last = F.coalesce(_last(F.col("count")).over(before), F.col("older"))
    rows = rows.withColumn("last", last).withColumn(
        "expected", F.col("last.counted") - (F.col("total") - F.col("last.total")))
    return rows.select("product_id", "hour", "ts", "place", "update_id", "counted", "expected",
                       F.coalesce("counted", "expected").alias("level"))


def audit_stock_counts(products: DataFrame, updates: DataFrame, sales: DataFrame) -> DataFrame:
    """Each count of a known product against what sales should have left, and the difference's value."""
    counts = stock_changes(products, updates, sales).where(F.col("update_id").isNotNull())
    difference = F.col("counted") - F.col("expected")
    return counts.join(products.select("product_id", "base_price"), "product_id").select(
        "update_id", "product_id", "ts", "expected", "counted", difference.alias("difference"),
        (difference * F.col("base_price")).alias("value"))


def stockouts(products: DataFrame, updates: DataFrame, sales: DataFrame) -> DataFrame:
    """Each unbroken time a product's level was at or below 0, numbered per product.

    Only the level after all changes of one time counts. ``started_at`` is null if
    the product was sold out from the start, ``ended_at`` if it still is.
    """
    levels = stock_changes(products, updates, sales).groupBy(*_HOUR, "ts").agg(
        F.max_by("level", "place").alias("level"))
    levels = materialize(levels, "levels")
    order = Window.partitionBy(*_HOUR).orderBy("ts")
    levels = levels.withColumn("out", F.col("level") <= 0)
    levels = _carry(levels, "out_before", F.max_by("out", "ts"), _last)
    was_out = F.coalesce(F.lag("out").over(order), F.col("out_before"), F.lit(False))
    levels = levels.withColumn("was_out", was_out).where(F.col("out") | F.col("was_out")).withColumn(
        "starts", (F.col("out") & ~F.col("was_out")).cast("int"))
    levels = _carry(levels, "earlier", F.sum("starts"), F.sum)
    number = F.coalesce("earlier", F.lit(0)) + F.sum("starts").over(
        order.rowsBetween(Window.unboundedPreceding, 0))
    found = levels.withColumn("number", number.cast("int")).groupBy("product_id", "number").agg(
        F.min(F.when(F.col("out"), F.col("ts"))).alias("start"),
        F.min(F.when(~F.col("out"), F.col("ts"))).alias("ended_at"),
        F.min(F.when(F.col("out"), F.col("level"))).alias("lowest"))
    return found.select("product_id", "number", F.when(
        F.col("start") > F.lit(_BEGINNING).cast("timestamp_ntz"), F.col("start")).alias("started_at"),
        "ended_at", "lowest")


# Reference SQL (DuckDB); ``accepted`` holds the sale lines of accepted checkouts.
_LEVELS_SQL = """,
changes AS (
  SELECT product_id, TIMESTAMP '0001-01-01' AS ts, 1 AS kind, 0 AS update_id, 0 AS sold,
         coalesce(stock, 0) AS counted FROM products
  UNION ALL SELECT product_id, ts, 1, update_id, 0, quantity FROM stock_updates
  UNION ALL SELECT product_id, ts, 0, NULL, sum(quantity), NULL FROM accepted GROUP BY product_id, ts),
totals AS (
  SELECT *, sum(sold) OVER w AS total, count(counted) OVER w AS counts FROM changes
  WHERE product_id IN (SELECT product_id FROM products)
  WINDOW w AS (PARTITION BY product_id ORDER BY ts, kind, update_id ROWS UNBOUNDED PRECEDING)),
levels AS (
  SELECT *, first_value(counted) OVER g - total + first_value(total) OVER g AS level FROM totals
  WINDOW g AS (PARTITION BY product_id, counts ORDER BY ts, kind, update_id)),
audited AS (
  SELECT *, lag(level) OVER (PARTITION BY product_id ORDER BY ts, kind, update_id) AS expected FROM levels)"""

AUDIT_STOCK_COUNTS_SQL = _LEVELS_SQL + """
SELECT update_id, a.product_id, ts, CAST(expected AS BIGINT) AS expected, counted,
       CAST(counted - expected AS BIGINT) AS difference, (counted - expected) * base_price AS value
FROM audited a JOIN products p ON a.product_id = p.product_id
WHERE counted IS NOT NULL AND ts > TIMESTAMP '0001-01-01'"""

STOCKOUTS_SQL = _LEVELS_SQL + """,
times AS (
  SELECT product_id, ts, arg_max(level, (kind, coalesce(update_id, 0))) AS level
  FROM levels GROUP BY product_id, ts),
marked AS (
  SELECT *, level <= 0 AS is_out, coalesce(lag(level <= 0) OVER (PARTITION BY product_id ORDER BY ts), false)
         AS was_out FROM times),
numbered AS (
  SELECT *, sum(CASE WHEN is_out AND NOT was_out THEN 1 ELSE 0 END)
              OVER (PARTITION BY product_id ORDER BY ts) AS number
  FROM marked WHERE is_out OR was_out)
SELECT product_id, CAST(number AS INTEGER) AS number,
       nullif(min(ts) FILTER (WHERE is_out), TIMESTAMP '0001-01-01') AS started_at,
       min(ts) FILTER (WHERE NOT is_out) AS ended_at,
       CAST(min(level) FILTER (WHERE is_out) AS BIGINT) AS lowest
FROM numbered GROUP BY product_id, number"""
