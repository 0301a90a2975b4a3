"""Stand-in sale lines: segment-weighted product draws and holiday pricing.

Draws use keyed hashes of the sale id, so the same seed and rows give the
same output under any partitioning. Each segment's products are laid out as
intervals of [0, 1) in proportion to their weights (a running sum in
product order); a draw falls into exactly one interval. The intervals are
cut into fixed-width buckets so the lookup is an equi-join on (segment,
bucket) plus a range check inside the bucket, not a scan of all products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.expressions import monday_weekday, unit_hash
from tillwise.operators.ids import running_sum
from tillwise.operators.segmentation import BUDGET, REGULAR, VIP

# Units drawn per sale line: uniform from 1 to this maximum, per segment.
MAX_UNITS = {VIP: 5, BUDGET: 2, REGULAR: 3}
_SEGMENT_ORDER = {VIP: 0, BUDGET: 1, REGULAR: 2}


def _weight(segment: Column, price: Column) -> Column:
    return (F.when(segment == VIP, price)
            .when(segment == BUDGET, F.lit(1.0) / price)
            .otherwise(F.lit(1.0)))


def product_intervals(products: DataFrame, buckets: int = 4096) -> DataFrame:
    """Per segment and bucket: the products whose draw interval meets the bucket."""
    eligible = products.filter(F.col("base_price") > 0).select("product_id", "base_price")
    segs = F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(o).alias("seg_order"))
                     for s, o in _SEGMENT_ORDER.items()])
    rows = eligible.select("*", F.explode(segs).alias("_s")).select(
        "product_id", "_s.segment", "_s.seg_order",
        # exact sums: each interval starts at the very value where the one before ends
        _weight(F.col("_s.segment"), F.col("base_price")).cast("decimal(24,11)").alias("w"))
    cum = running_sum(rows, ["seg_order", "product_id"], "w", "_cum")
    per_seg = cum.groupBy("segment").agg(
        F.min(F.col("_cum") - F.col("w")).alias("_start"), F.sum("w").alias("_total"),
        F.max("product_id").alias("_last"))
    total = F.col("_total").cast("double")
    spans = cum.join(F.broadcast(per_seg), "segment").select(
        "segment", "product_id",
        ((F.col("_cum") - F.col("w") - F.col("_start")).cast("double") / total).alias("lo"),
        F.when(F.col("product_id") == F.col("_last"), F.lit(2.0))
         .otherwise((F.col("_cum") - F.col("_start")).cast("double") / total).alias("hi"))
    first = F.floor(F.col("lo") * buckets).cast("int")
    last = F.least(F.floor(F.col("hi") * buckets).cast("int"), F.lit(buckets - 1))
    return spans.withColumn("bucket", F.explode(F.sequence(first, F.greatest(first, last))))


def sample_products(sales: DataFrame, segments: DataFrame, products: DataFrame, seed: int = 42,
                    buckets: int = 4096) -> DataFrame:
    """One drawn product and quantity per sale, weighted by the buyer's segment.

    ``segments`` maps customer_id to a segment label; customers without one
    are Regular. VIP draws weight base price, Budget 1 / base price, Regular
    uniform; only products with a positive base price are drawn.
    """
    labelled = sales.select("transaction_id", "customer_id").join(
        segments.select("customer_id", "segment"), "customer_id", "left").withColumn(
        "segment", F.coalesce(F.col("segment"), F.lit(REGULAR)))
    u = unit_hash(F.lit(seed), F.lit("product"), F.col("transaction_id"))
    v = unit_hash(F.lit(seed), F.lit("quantity"), F.col("transaction_id"))
    units = (F.when(F.col("segment") == VIP, F.lit(MAX_UNITS[VIP]))
             .when(F.col("segment") == BUDGET, F.lit(MAX_UNITS[BUDGET]))
             .otherwise(F.lit(MAX_UNITS[REGULAR])))
    draws = labelled.select("transaction_id", "segment", u.alias("u"),
                            (F.floor(v * units) + 1).cast("long").alias("quantity"))
    draws = draws.withColumn("bucket", F.floor(F.col("u") * buckets).cast("int"))
    hit = draws.join(product_intervals(products, buckets), ["segment", "bucket"]).filter(
        (F.col("u") >= F.col("lo")) & (F.col("u") < F.col("hi")))
    return hit.select("transaction_id", "segment", "product_id", "quantity")


def seasonal_prices(sales: DataFrame, products: DataFrame, months=(11, 12),
                    uplift: float = 1.1) -> DataFrame:
    """Weekend and holiday-month flags, holiday uplift, prices rounded half to even.

    ``total_amount`` rounds price x quantity, not the rounded unit price.
    """
    rows = (sales.filter(F.col("ts").isNotNull() & F.col("quantity").isNotNull())
            .join(products.filter(F.col("base_price").isNotNull())
                  .select("product_id", "base_price"), "product_id"))
    holiday = F.month("ts").isin(list(months))
    price = F.when(holiday, F.col("base_price") * F.lit(uplift)).otherwise(F.col("base_price"))
    return rows.select(
        "transaction_id", (monday_weekday("ts") >= 5).alias("is_weekend"),
        holiday.alias("is_holiday"), F.bround(price, 2).alias("unit_price"),
        F.bround(price * F.col("quantity"), 2).alias("total_amount"))


# Reference SQL (DuckDB) over tables registered under their own names.
SEASONAL_PRICES_SQL = """
SELECT s.transaction_id, isodow(s.ts) IN (6, 7) AS is_weekend, month(s.ts) IN (11, 12) AS is_holiday,
       round_even(CASE WHEN month(s.ts) IN (11, 12) THEN p.base_price * 1.1 ELSE p.base_price END, 2)
         AS unit_price,
       round_even(CASE WHEN month(s.ts) IN (11, 12) THEN p.base_price * 1.1 ELSE p.base_price END
                  * s.quantity, 2) AS total_amount
FROM purchases s JOIN products p ON s.product_id = p.product_id
WHERE p.base_price IS NOT NULL AND s.ts IS NOT NULL AND s.quantity IS NOT NULL"""
