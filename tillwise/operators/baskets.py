"""Products bought on the same invoice.

A pair can only be frequent when both of its products are, so rare products are
dropped before any pairs are formed. Pairs are counted where they arise and only
the counts are shuffled. A very large invoice is dealt over several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import materialize

# Products of one invoice that a task pairs with all others on it.
BLOCK = 1_000
# Pairs that one task counts before it hands their numbers on.
TASK_PAIRS = 4_000_000


def bought_together(clean: DataFrame, min_per_thousand: int = 1, block: int = BLOCK) -> DataFrame:
    """Ordered pairs of products that share at least ``min_per_thousand`` of 1,000 invoices.

    ``baskets``: invoices with both. ``confidence``: their share of the invoices
    with ``stock_code``. ``lift``: how many times likelier ``also_bought`` is on
    those than on any invoice. A product counts once per invoice; invoices with
    one product count too. Lines without an invoice or product are left out.
    """
    items = materialize(clean.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
                        .select("invoice_no", "stock_code").distinct(), "baskets")
    total = items.select("invoice_no").distinct().count()
    codes = items.groupBy("stock_code").agg(F.count("*").alias("n")).where(
        F.col("n") * 1000 >= min_per_thousand * total)
    frequent = items.join(codes.select("stock_code"), "stock_code").withColumn(
        "blocks", F.ceil(F.count("*").over(Window.partitionBy("invoice_no")) / block))
    own = frequent.select("invoice_no", "stock_code", F.pmod(
        F.xxhash64("stock_code"), F.col("blocks")).alias("block"))
    others = frequent.select("invoice_no", F.col("stock_code").alias("also_bought"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    # a few lines make many pairs, so tasks are laid out by the pairs and not by the lines
    sizes = frequent.groupBy("invoice_no").agg(F.count("*").alias("n"))
    formed = sizes.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0
    tasks = max(frequent.sparkSession.sparkContext.defaultParallelism, math.ceil(formed / TASK_PAIRS))
    share = [tasks, "invoice_no", "block"]
    pairs = (own.repartition(*share).join(others.repartition(*share), ["invoice_no", "block"])
             .where(F.col("stock_code") < F.col("also_bought"))
             .groupBy("stock_code", "also_bought").agg(F.count("*").alias("baskets"))
             .where(F.col("baskets") * 1000 >= min_per_thousand * total))
    both = pairs.select("baskets", F.explode(F.array(
        F.struct("stock_code", "also_bought"),
        F.struct(F.col("also_bought").alias("stock_code"), F.col("stock_code").alias("also_bought"))
    )).alias("pair")).select("pair.*", "baskets")
    counted = both.join(codes, "stock_code").join(codes.select(
        F.col("stock_code").alias("also_bought"), F.col("n").alias("other_n")), "also_bought")
    return counted.select(
        "stock_code", "also_bought", "baskets", (F.col("baskets") / F.col("n")).alias("confidence"),
        (F.col("baskets") * F.lit(total) / (F.col("n") * F.col("other_n"))).alias("lift"))


# Reference SQL (DuckDB); ``clean`` holds the invoice lines kept for the ETL.
BASKETS_SQL = """,
items AS (SELECT DISTINCT invoice_no, stock_code FROM clean
          WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
total AS (SELECT count(DISTINCT invoice_no) AS total FROM items),
codes_n AS (SELECT stock_code, count(*) AS n FROM items GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code, b.stock_code AS also_bought, count(*) AS baskets
  FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
  GROUP BY a.stock_code, b.stock_code)
SELECT p.stock_code, also_bought, baskets, baskets / a.n AS confidence,
       baskets * total / (a.n * b.n) AS lift
FROM pairs p JOIN codes_n a ON p.stock_code = a.stock_code
JOIN codes_n b ON p.also_bought = b.stock_code, total
WHERE baskets * 1000 >= total"""
