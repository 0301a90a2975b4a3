"""Point-of-sale jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.operators import carts, pos, stock_history
from tillwise.operators.sales import conform_purchases
from tillwise.schemas import MONEY
from tillwise.session import scratch_tables, store_for
from tillwise.sources.tables import path_exists, read_table


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def record_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows of every accepted checkout cart."""
    return pos.record_sales(_t(spark, tables_dir, "checkouts"), _t(spark, tables_dir, "products"),
                            _t(spark, tables_dir, "purchases"))


def checkout_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed checkouts and carts naming unknown products."""
    return pos.checkout_rejects(_t(spark, tables_dir, "checkouts"), _t(spark, tables_dir, "products"))


def _write_products(spark: SparkSession, products: DataFrame, out_dir: str) -> DataFrame:
    """Replace the products table of a job store and return the written table."""
    out = out_dir.rstrip("/")
    products.write.mode("overwrite").parquet(f"{out}/products")
    return spark.read.parquet(f"{out}/products")


def deduct_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product stock after the accepted checkout lines, merged into the products table."""
    products = _t(spark, tables_dir, "products")
    lines = pos.accepted_lines(_t(spark, tables_dir, "checkouts"), products)
    return _write_products(spark, pos.deduct_stock(products, lines),
                           store_for(spark, tables_dir, "deduct_stock"))


def set_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product stock after the absolute stock settings, merged into the products table.

    Settings for unknown products are written beside it as rejected_updates.
    """
    out = store_for(spark, tables_dir, "set_stock")
    updated, rejected = pos.set_stock(_t(spark, tables_dir, "products"),
                                      _t(spark, tables_dir, "stock_updates"))
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_updates")
    return _write_products(spark, updated, out)


def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stock under interleaved settings and checkout sales."""
    products = _t(spark, tables_dir, "products")
    lines = pos.accepted_lines(_t(spark, tables_dir, "checkouts"), products)
    return pos.stock_ledger(products, _t(spark, tables_dir, "stock_updates"), lines)


def cart_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines each till cart finally holds."""
    return pos.cart_state(_t(spark, tables_dir, "cart_events"))


def cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value and units of every cart at catalogue prices."""
    return pos.cart_totals(pos.cart_state(_t(spark, tables_dir, "cart_events")),
                           _t(spark, tables_dir, "products"))


def receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt rows of every cart."""
    return pos.receipt_lines(pos.cart_state(_t(spark, tables_dir, "cart_events")),
                             _t(spark, tables_dir, "products"))


def resolve_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scans matched to products by their leading integer."""
    return pos.resolve_scans(_t(spark, tables_dir, "scans"), _t(spark, tables_dir, "products"))


def build_checkouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn till presses and scans into carts, and write a checkout request for each of them."""
    products = _t(spark, tables_dir, "products")
    hits = pos.resolve_scans(_t(spark, tables_dir, "scans"), products)
    out = store_for(spark, tables_dir, "build_checkouts")
    carts.checkout_lines_of_carts(_t(spark, tables_dir, "cart_events"), hits, products).write.mode(
        "overwrite").parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    carts.checkout_requests(lines).write.mode("overwrite").parquet(f"{out}/checkouts")
    return lines


# The transactions table, partitioned by checkout day; the sales history has no checkouts.
SALES_LEDGER = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("checkout_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("checkout_day", T.DateType()),
])


def _start_ledger(purchases: DataFrame, out: str) -> None:
    """Start the transactions table with the sales history, and note its largest id."""
    spark = purchases.sparkSession
    history = conform_purchases(purchases).select(
        "transaction_id", F.lit(None).cast("long").alias("checkout_id"),
        F.lit(None).cast("int").alias("line_no"), "customer_id", "product_id", "ts", "quantity",
        "amount", F.lit(None).cast("date").alias("checkout_day"))
    last = pos.next_transaction_id(purchases) - 1
    spark.createDataFrame([(last,)], "last_id long").write.mode("overwrite").parquet(f"{out}/issued_ids")
    history.write.mode("overwrite").partitionBy("checkout_day").parquet(f"{out}/transactions")


def run_process_checkouts(spark: SparkSession, checkouts: DataFrame, products: DataFrame,
                          purchases: DataFrame, out_dir: str) -> DataFrame:
    """Whole checkout job against a store folder; reruns add nothing.

    The store's transactions table starts as the conformed sales history, to which
    sales are added in partitions by checkout day. A run reads only the days of its
    own checkouts. It writes
    malformed and rejected requests (with reasons), appends the sale lines of
    accepted carts not yet recorded (keyed by checkout and line), and sums the
    units of these days again. Product stock is the catalogue stock minus the sums
    of all days, so it never drifts. Ids are reserved before they are used, so a
    run that breaks off never leads to an id being given out twice. Returns the
    sale rows recorded for these checkouts.
    """
    out = out_dir.rstrip("/")
    tx_path, sums_path = f"{out}/transactions", f"{out}/units_by_day"
    if not path_exists(spark, f"{tx_path}/_SUCCESS"):
        _start_ledger(purchases, out)
    parsed = pos.parse_checkouts(checkouts).persist()
    pos.rejects_of(parsed, products).write.mode("overwrite").parquet(f"{out}/rejects")
    lines = pos.split_accepted(pos.checkout_lines(parsed), products)[0].select(
        "checkout_id", "line_no", "customer_id", "product_id", "ts", "quantity", "amount")
    days = [r[0] for r in parsed.select(F.to_date("created_at")).distinct().collect()]

    def recorded() -> DataFrame:
        return spark.read.schema(SALES_LEDGER).parquet(tx_path).where(
            F.col("checkout_day").isin(days))

    fresh = lines.join(recorded().select("checkout_id", "line_no"), ["checkout_id", "line_no"],
                       "left_anti").persist()
    n = fresh.count()
    if n:
        last = spark.read.parquet(f"{out}/issued_ids").agg(F.max("last_id")).first()[0]
        spark.createDataFrame([(last + n,)], "last_id long").write.mode("append").parquet(
            f"{out}/issued_ids")
        with scratch_tables(spark):
            numbered = pos.number_sales(fresh, last + 1).withColumn(
                "checkout_day", F.to_date("ts"))
            numbered.select(*SALES_LEDGER.names).write.mode("append").partitionBy(
                "checkout_day").parquet(tx_path)
    fresh.unpersist()
    parsed.unpersist()
    recorded().groupBy("checkout_day", "product_id").agg(F.sum("quantity").alias("quantity")).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("checkout_day").parquet(
        sums_path)
    sold = spark.read.schema("product_id long, quantity long, checkout_day date").parquet(sums_path)
    pos.deduct_stock(products, sold).write.mode("overwrite").parquet(f"{out}/products_next")
    spark.read.parquet(f"{out}/products_next").write.mode("overwrite").parquet(f"{out}/products")
    mine = checkouts.select("checkout_id").distinct()
    return recorded().join(mine, "checkout_id", "left_semi").select(*SALES_LEDGER.names[:-1])


def process_checkouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the checkout job for a folder's checkouts into the job store."""
    return run_process_checkouts(spark, _t(spark, tables_dir, "checkouts"),
                                 _t(spark, tables_dir, "products"),
                                 _t(spark, tables_dir, "purchases"),
                                 store_for(spark, tables_dir, "process_checkouts"))


def rejected_stock_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock settings naming a product that is not in the catalogue."""
    return pos.set_stock(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "stock_updates"))[1]


def audit_stock_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units that stock counts found missing or too many."""
    return stock_history.audit_stock_counts(*_stock_tables(spark, tables_dir))


def stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product was sold out."""
    return stock_history.stockouts(*_stock_tables(spark, tables_dir))


def _stock_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    products = _t(spark, tables_dir, "products")
    return products, _t(spark, tables_dir, "stock_updates"), pos.accepted_lines(
        _t(spark, tables_dir, "checkouts"), products)
