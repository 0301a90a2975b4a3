"""Demand forecasting features: series, lags, rolling means, encoding, split.

The demand series sums units per product and time. Lags and rolling means
count rows of a product's series, not days. A product can hold a large share
of all rows, so the series is not windowed per product: it is
range-partitioned on (product, time), each range partition becomes a window
group, and the last rows of the product's earlier partitions are carried in
as context. Window groups are then bounded by the partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.expressions import epoch_micros, monday_weekday, unit_hash
from tillwise.operators.sales import enrich_sales
from tillwise.session import materialize

FEATURES = ["product_id", "base_price", "category_encoded", "day_of_week", "month", "lag_1",
            "lag_7", "rolling_mean_3"]
TARGET = "quantity"
SERIES_KEYS = ["product_id", "ts", "category", "base_price"]


def demand_series(enriched: DataFrame, grain: str = "timestamp") -> DataFrame:
    """Units per product and exact sale time (or calendar day with ``grain="day"``).

    Rows with a null product, time, category or base price are dropped first,
    so sales of unknown products vanish. Summing is a partial aggregate, so a
    hot product shrinks on the map side.
    """
    if grain not in ("timestamp", "day"):
        raise ValueError("grain must be 'timestamp' or 'day'")
    ts = F.col("ts") if grain == "timestamp" else F.to_date("ts").cast("timestamp_ntz")
    rows = enriched.dropna(subset=SERIES_KEYS).withColumn("ts", ts)
    return (rows.groupBy(*SERIES_KEYS)
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"))
            .select("product_id", "ts", "category", "base_price", "quantity"))


_BUCKET = "_tw_bucket"
_CTX = "_tw_ctx"


def with_history(series: DataFrame, key: str = "product_id", order: str = "ts", depth: int = 7,
                 partitions: int | None = None) -> DataFrame:
    """Series rows grouped into bounded buckets, with ``depth`` rows of context.

    Returns the rows with a bucket column, plus for each bucket up to
    ``depth`` earlier rows of the same key marked as context. A window
    partitioned by (key, bucket) and ordered by ``order`` then sees exactly
    the ``depth`` rows before each real row. ``order`` must be unique per key.
    """
    spark = series.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    src = series.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = materialize(src.repartitionByRange(max(1, n), key, order)
                             .withColumn(_BUCKET, F.spark_partition_id()), "series")
    finally:
        src.unpersist()
    last_first = Window.partitionBy(key, _BUCKET).orderBy(F.col(order).desc())
    tails = (ranged.withColumn("_tw_rd", F.row_number().over(last_first))
             .filter(F.col("_tw_rd") <= depth).drop("_tw_rd"))
    g_order = Window.partitionBy(key).orderBy(order)
    tails = tails.withColumn("_tw_g", F.row_number().over(g_order))
    buckets = tails.groupBy(key, _BUCKET).agg(F.max("_tw_g").alias("_tw_last"))
    buckets = buckets.withColumn(
        "_tw_prev", F.lag("_tw_last").over(Window.partitionBy(key).orderBy(_BUCKET)))
    needed = (tails.withColumn("_tw_k", F.explode(F.sequence(
                  F.col("_tw_g"), F.col("_tw_g") + F.lit(depth - 1))))
              .drop(_BUCKET))
    targets = buckets.filter(F.col("_tw_prev").isNotNull()).select(
        key, F.col(_BUCKET), F.col("_tw_prev").alias("_tw_k"))
    context = needed.join(targets, [key, "_tw_k"]).drop("_tw_k", "_tw_g")
    cols = series.columns
    return (ranged.select(*cols, _BUCKET, F.lit(False).alias(_CTX))
            .unionByName(context.select(*cols, _BUCKET, F.lit(True).alias(_CTX))))


def add_history_features(series: DataFrame, lags: Sequence[int] = (1, 7), rolling: int = 3,
                         include_current: bool = True, key: str = "product_id",
                         order: str = "ts", value: str = "quantity") -> DataFrame:
    """``lag_N`` for each lag and ``rolling_mean_{rolling}`` per key in time order.

    The rolling mean covers the current row and the ``rolling - 1`` before it
    (``include_current=True``, the default the deployed models were trained
    with; the target then leaks into its own feature) or the ``rolling`` rows
    before it; it is null until that many rows exist.
    """
    depth = max(max(lags, default=0), rolling)
    hist = with_history(series, key, order, depth)
    w = Window.partitionBy(key, _BUCKET).orderBy(order)
    frame = w.rowsBetween(-(rolling - 1), 0) if include_current else w.rowsBetween(-rolling, -1)
    out = hist
    for n in lags:
        out = out.withColumn(f"lag_{n}", F.lag(value, n).over(w))
    name = f"rolling_mean_{rolling}"
    out = out.withColumn(name, F.when(F.count(value).over(frame) == rolling,
                                      F.avg(value).over(frame)))
    return out.filter(~F.col(_CTX)).drop(_BUCKET, _CTX)


def fit_encoder(rows: DataFrame, column: str = "category") -> DataFrame:
    """Codes 0 to n - 1 for the distinct values of ``column`` in code-point order."""
    values = rows.select(F.col(column).alias("category")).filter(
        F.col("category").isNotNull()).distinct()
    # a shop has few categories, so one task numbers them
    return values.select("category", (F.row_number().over(Window.orderBy("category")) - 1).alias("code"))


def encode(rows: DataFrame, codes: DataFrame, column: str = "category",
           name: str = "category_encoded") -> DataFrame:
    """Replace ``column`` by its code; unseen or null values get code 0."""
    joined = rows.join(codes.withColumnRenamed("category", column), column, "left")
    return joined.withColumn(name, F.coalesce(F.col("code"), F.lit(0)).cast("int")).drop("code")


def training_rows(purchases: DataFrame, products: DataFrame, grain: str = "timestamp",
                  include_current: bool = True) -> DataFrame:
    """Feature rows before encoding: series, lags, rolling mean, weekday, month.

    Rows with a null feature are dropped, so every product loses its first
    seven rows.
    """
    series = demand_series(enrich_sales(purchases, products), grain)
    feats = add_history_features(series, (1, 7), 3, include_current)
    feats = feats.withColumns({"day_of_week": monday_weekday("ts").cast("int"),
                               "month": F.month("ts").cast("int")})
    return feats.dropna(subset=["product_id", "base_price", "category", "day_of_week", "month",
                                "lag_1", "lag_7", "rolling_mean_3"])


def training_set(purchases: DataFrame, products: DataFrame, grain: str = "timestamp",
                 include_current: bool = True) -> tuple[DataFrame, DataFrame]:
    """The training rows with ``category_encoded`` and the fitted codes."""
    # the codes and the rows themselves both need the features
    rows = materialize(training_rows(purchases, products, grain, include_current), "features")
    codes = fit_encoder(rows)
    out = encode(rows, codes).select("product_id", "ts", "base_price", "category_encoded",
                                     "day_of_week", "month", "lag_1", "lag_7", "rolling_mean_3",
                                     "quantity")
    return out, codes


def holdout_flag(seed: int = 42, test_fraction: float = 0.2):
    """``is_test`` from a keyed hash of (product_id, ts): stable, time-blind."""
    return unit_hash(F.lit(seed), F.lit("holdout"), F.col("product_id"),
                     epoch_micros("ts")) < F.lit(test_fraction)


def holdout_split(rows: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Each training row with ``is_test`` (about ``test_fraction`` of rows)."""
    return rows.withColumn("is_test", holdout_flag(seed, test_fraction))


def last_sales(purchases: DataFrame, products: DataFrame, n: int = 7) -> DataFrame:
    """The ``n`` newest sales of every known product (rank 1 newest).

    A row-number filter over a per-product window plans as a group limit
    applied before the shuffle, so a hot product sends only ``n`` rows per
    map task.
    """
    known = purchases.filter(F.col("ts").isNotNull()).join(
        products.select("product_id"), "product_id", "left_semi")
    w = Window.partitionBy("product_id").orderBy(F.col("ts").desc(),
                                                 F.col("transaction_id").desc())
    return (known.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("product_id", F.col("rank").cast("int"), "transaction_id", "ts", "quantity"))


def serving_features(purchases: DataFrame, products: DataFrame, codes: DataFrame) -> DataFrame:
    """Scoring features per product from its seven newest raw sales.

    lag_1: newest quantity; lag_7: the 7th newest, or the mean when fewer
    exist; rolling_mean_3: mean of up to the 3 newest; weekday and month of
    the newest sale; base price and category code from the catalogue.
    """
    recent = last_sales(purchases, products, 7)
    q = F.col("quantity").cast("double")
    per = recent.groupBy("product_id").agg(
        F.max(F.when(F.col("rank") == 1, q)).alias("lag_1"),
        F.max(F.when(F.col("rank") == 7, q)).alias("_q7"),
        F.max(F.when(F.col("rank") == 7, F.lit(1))).alias("_has7"),
        F.avg(q).alias("_mean"),
        F.avg(F.when(F.col("rank") <= 3, q)).alias("rolling_mean_3"),
        F.max(F.when(F.col("rank") == 1, F.col("ts"))).alias("_last"))
    per = per.withColumn("lag_7", F.when(F.col("_has7") == 1, F.col("_q7")).otherwise(F.col("_mean")))
    cat = products.select("product_id", "base_price", "category")
    out = encode(per.join(cat, "product_id"), codes)
    return out.select("product_id", "base_price", "category_encoded",
                      monday_weekday("_last").cast("int").alias("day_of_week"),
                      F.month("_last").cast("int").alias("month"),
                      "lag_1", "lag_7", "rolling_mean_3")


# Reference SQL (DuckDB) over tables registered under their own names.
def demand_series_sql(grain: str = "timestamp") -> str:
    ts = "ts" if grain == "timestamp" else "CAST(CAST(ts AS DATE) AS TIMESTAMP)"
    return f"""
SELECT product_id, {ts} AS ts, category, base_price,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM (SELECT s.*, p.category, p.base_price
      FROM purchases s LEFT JOIN products p ON s.product_id = p.product_id)
WHERE product_id IS NOT NULL AND ts IS NOT NULL AND category IS NOT NULL
  AND base_price IS NOT NULL
GROUP BY product_id, {ts}, category, base_price"""


def _features_sql(grain: str, include_current: bool) -> str:
    frame = ("ROWS BETWEEN 2 PRECEDING AND CURRENT ROW" if include_current
             else "ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING")
    return f"""
ds AS ({demand_series_sql(grain)}),
f AS (
  SELECT *, lag(quantity, 1) OVER (PARTITION BY product_id ORDER BY ts) AS lag_1,
         lag(quantity, 7) OVER (PARTITION BY product_id ORDER BY ts) AS lag_7,
         CASE WHEN count(quantity) OVER (PARTITION BY product_id ORDER BY ts {frame}) = 3
              THEN avg(quantity) OVER (PARTITION BY product_id ORDER BY ts {frame}) END
           AS rolling_mean_3,
         CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(month(ts) AS INTEGER) AS month
  FROM ds),
k AS (SELECT * FROM f WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL
        AND rolling_mean_3 IS NOT NULL),
codes AS (SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT category FROM k)),
ts_rows AS (
  SELECT product_id, ts, base_price, coalesce(code, 0) AS category_encoded, day_of_week, month,
         lag_1, lag_7, rolling_mean_3, quantity
  FROM k LEFT JOIN codes USING (category))"""


DEMAND_SERIES_SQL = demand_series_sql("timestamp")
DEMAND_SERIES_DAILY_SQL = demand_series_sql("day")
SALES_LAGS_SQL = ("WITH" + _features_sql("timestamp", True)
                  + " SELECT product_id, ts, quantity, lag_1, lag_7 FROM f")
ROLLING_MEAN_SQL = ("WITH" + _features_sql("timestamp", True)
                    + " SELECT product_id, ts, quantity, rolling_mean_3 FROM f")
TRAINING_SET_SQL = "WITH" + _features_sql("timestamp", True) + " SELECT * FROM ts_rows"
TRAINING_SET_NO_LEAK_SQL = "WITH" + _features_sql("timestamp", False) + " SELECT * FROM ts_rows"
TRAINING_SET_DAILY_SQL = "WITH" + _features_sql("day", True) + " SELECT * FROM ts_rows"
ENCODE_CATEGORIES_SQL = "WITH" + _features_sql("timestamp", True) + " SELECT * FROM codes"
HOLDOUT_SPLIT_SQL = ("WITH" + _features_sql("timestamp", True) + """
SELECT product_id, ts,
       ('0x' || substr(md5(concat_ws('|', '42', 'holdout', product_id, epoch_us(ts))), 1, 8))::BIGINT
         / 4294967296.0 < 0.2 AS is_test
FROM ts_rows""")
LAST_SALES_SQL = """
SELECT product_id, CAST(rank AS INTEGER) AS rank, transaction_id, ts, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ts DESC, transaction_id DESC) AS rank
  FROM purchases
  WHERE ts IS NOT NULL AND product_id IN (SELECT product_id FROM products))
WHERE rank <= 7"""
SERVING_FEATURES_SQL = ("WITH" + _features_sql("timestamp", True) + """,
ls AS (""" + LAST_SALES_SQL + """),
per AS (
  SELECT product_id,
         max(CASE WHEN rank = 1 THEN CAST(quantity AS DOUBLE) END) AS lag_1,
         CASE WHEN max(CASE WHEN rank = 7 THEN 1 END) = 1
              THEN max(CASE WHEN rank = 7 THEN CAST(quantity AS DOUBLE) END)
              ELSE avg(quantity) END AS lag_7,
         avg(CASE WHEN rank <= 3 THEN quantity END) AS rolling_mean_3,
         max(CASE WHEN rank = 1 THEN ts END) AS last_ts
  FROM ls GROUP BY product_id)
SELECT per.product_id, p.base_price, coalesce(c.code, 0) AS category_encoded,
       CAST(isodow(last_ts) - 1 AS INTEGER) AS day_of_week, CAST(month(last_ts) AS INTEGER) AS month,
       lag_1, lag_7, rolling_mean_3
FROM per JOIN products p ON per.product_id = p.product_id
LEFT JOIN codes c ON p.category = c.category""")
