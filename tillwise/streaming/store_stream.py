"""Checkout and stock-setting streams kept as exact, restartable tables.

Checkout requests (and optionally stock settings) are read as streams and
handled in ``foreachBatch`` with the same validation and acceptance as the
batch jobs. However late a request arrives, it counts. Copies of a request
share its id and its time: copies within a micro-batch collapse, and requests
recorded by an earlier batch are dropped by looking up the ids kept for the
days in the batch. Results go to folders named by the batch id, which a
retried batch overwrites, so no row is written twice or lost.

Each batch appends its sales and stock settings, so its cost does not grow
with history. Stock is worked out when it is read, by the time of each event;
``compact_stock`` folds the finished batches into a snapshot for faster reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators import pos
from tillwise.schemas import CHECKOUTS, STOCK_UPDATES
from tillwise.sources.tables import list_subfolders, path_exists

# Size of the files that one micro-batch reads from each table.
BATCH_BYTES = 1 << 30


def _day(time: str) -> Column:
    return F.coalesce(F.to_date(time).cast("string"), F.lit("unknown"))


def checkout_envelope(checkouts: DataFrame) -> DataFrame:
    return checkouts.select(
        F.lit("checkout").alias("kind"), F.col("checkout_id").alias("key"),
        _day("created_at").alias("day"), "checkout_id", "created_at", "payload",
        F.lit(None).cast("long").alias("update_id"), F.lit(None).cast("timestamp_ntz").alias("ts"),
        F.lit(None).cast("long").alias("product_id"), F.lit(None).cast("long").alias("quantity"))


def setting_envelope(updates: DataFrame) -> DataFrame:
    return updates.select(
        F.lit("setting").alias("kind"), F.col("update_id").alias("key"),
        _day("ts").alias("day"), F.lit(None).cast("long").alias("checkout_id"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"), F.lit(None).cast("string").alias("payload"),
        "update_id", "ts", "product_id", "quantity")


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream a table's Parquet files in order, about ``bytes_per_batch`` per micro-batch."""
    schema = {"checkouts": CHECKOUTS, "stock_updates": STOCK_UPDATES}[name]
    folder = tables_dir.rstrip("/")
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
            .option("basePath", folder).parquet(f"{folder}/{name}.parque[t]"))


class StoreStream:
    """One streaming query that keeps sales, revenue and (optionally) stock."""

    def __init__(self, spark: SparkSession, products: DataFrame, out_dir: str,
                 track_stock: bool = False, walk_in_id: int = pos.WALK_IN_CUSTOMER):
        self.spark = spark
        self.products = products.select("product_id", "stock")
        self.out = out_dir.rstrip("/")
        self.track_stock = track_stock
        self.walk_in_id = walk_in_id

    # -- per micro-batch ------------------------------------------------------------

    def _part(self, table: str, batch_id: int) -> str:
        return f"{self.out}/{table}/batch_id={batch_id}"

    def _unrecorded(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Requests of the batch, once each, that no earlier batch has recorded."""
        once = batch.dropDuplicates(["kind", "key"])
        kept = set(list_subfolders(self.spark, f"{self.out}/recorded"))
        days = [f"day={r['day']}" for r in batch.select("day").distinct().collect()]
        folders = [f"{self.out}/recorded/{d}" for d in days if d in kept]
        if not folders:
            return once
        earlier = (self.spark.read.schema("kind string, key long, day string, batch_id long")
                   .option("basePath", f"{self.out}/recorded").parquet(*folders)
                   .where(F.col("batch_id") < batch_id).alias("earlier"))
        return once.join(earlier, (once["kind"] == F.col("earlier.kind"))
                         & once["key"].eqNullSafe(F.col("earlier.key")), "left_anti")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = self._unrecorded(batch, batch_id).persist()
        try:
            (batch.select("kind", "key", "day", F.lit(batch_id).alias("batch_id"))
             .hint("rebalance", "day").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id")
             .parquet(f"{self.out}/recorded"))
            checkouts = batch.filter(F.col("kind") == "checkout").select(
                "checkout_id", "created_at", "payload")
            parsed = pos.parse_checkouts(checkouts)
            lines = pos.checkout_lines(parsed, self.walk_in_id)
            accepted, unknown = pos.split_accepted(lines, self.products)
            accepted = accepted.persist()
            accepted.select("checkout_id", "line_no", "customer_id", "product_id", "ts",
                            "quantity", "amount").write.mode("overwrite").parquet(
                self._part("sales", batch_id))
            rejects = parsed.filter(~F.col("valid")).select(
                "checkout_id", "created_at", F.lit("malformed").alias("reason"), "payload"
            ).unionByName(parsed.join(unknown, "checkout_id", "left_semi").select(
                "checkout_id", "created_at", F.lit("unknown_product").alias("reason"), "payload"))
            rejects.write.mode("overwrite").parquet(self._part("rejects", batch_id))
            (accepted.groupBy(F.to_date("ts").alias("day"))
             .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
             .write.mode("overwrite").parquet(self._part("revenue", batch_id)))
            if self.track_stock:
                # written last: it marks the batch as complete for readers of the stock
                batch.filter(F.col("kind") == "setting").select(
                    "update_id", "ts", "product_id", "quantity").write.mode(
                    "overwrite").parquet(self._part("settings", batch_id))
            accepted.unpersist()
        finally:
            batch.unpersist()

    # -- running ----------------------------------------------------------------------

    def start(self, events: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = (events.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", f"{self.out}/_checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    # -- reading the kept tables -------------------------------------------------------

    def _read_parts(self, table: str) -> DataFrame | None:
        path = f"{self.out}/{table}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).drop("batch_id")

    def sales(self) -> DataFrame:
        """Every accepted cart line seen so far, keyed by (checkout_id, line_no)."""
        parts = self._read_parts("sales")
        if parts is None:
            return self.spark.createDataFrame(
                [], "checkout_id long, line_no int, customer_id long, product_id long, "
                    "ts timestamp_ntz, quantity long, amount decimal(18,4)")
        return parts

    def revenue(self) -> DataFrame:
        """Daily revenue and line count over all batches so far."""
        parts = self._read_parts("revenue")
        if parts is None:
            return self.spark.createDataFrame([], "day date, revenue double, lines long")
        return parts.groupBy("day").agg(F.sum("revenue").cast("double").alias("revenue"),
                                        F.sum("lines").cast("long").alias("lines"))

    def _newest(self, table: str, key: str, marker: str = "_SUCCESS") -> int:
        """Largest number among the completely written ``key=number`` folders, or -1."""
        numbers = sorted((int(n.split("=")[1]) for n in list_subfolders(
            self.spark, f"{self.out}/{table}") if n.startswith(f"{key}=")), reverse=True)
        return next((n for n in numbers if path_exists(
            self.spark, f"{self.out}/{table}/{key}={n}/{marker}")), -1)

    def _stock_changes(self, last: int) -> tuple[DataFrame, DataFrame]:
        """Settings and sales up to batch ``last``: the newest snapshot and later batches."""
        through = self._newest("snapshots", "through", "sales/_SUCCESS")
        found = []
        for table, columns in (("settings", ["update_id", "ts", "product_id", "quantity"]),
                               ("sales", ["product_id", "ts", "quantity"])):
            rows = self.spark.read.parquet(f"{self.out}/{table}").where(
                F.col("batch_id").between(through + 1, last)).select(*columns)
            if through >= 0:
                rows = rows.unionByName(self.spark.read.parquet(
                    f"{self.out}/snapshots/through={through}/{table}"))
            found.append(rows)
        return found[0], found[1]

    def compact_stock(self) -> None:
        """Fold all complete batches into a snapshot that later reads of the stock start from."""
        last = self._newest("settings", "batch_id")
        if last <= self._newest("snapshots", "through", "sales/_SUCCESS"):
            return
        settings, sales = self._stock_changes(last)
        latest = settings.groupBy("product_id").agg(F.max_by(
            F.struct("update_id", "ts", "quantity"), F.struct("ts", "update_id")).alias("s")
        ).select("s.update_id", "s.ts", "product_id", "s.quantity")
        after = (sales.groupBy("product_id", "ts").agg(F.sum("quantity").alias("quantity"))
                 .join(latest.select("product_id", F.col("ts").alias("set_ts")), "product_id", "left")
                 .where(F.col("set_ts").isNull() | (F.col("ts") > F.col("set_ts")))
                 .select("product_id", "ts", "quantity"))
        target = f"{self.out}/snapshots/through={last}"
        latest.write.mode("overwrite").parquet(f"{target}/settings")
        after.write.mode("overwrite").parquet(f"{target}/sales")

    def stock(self, threshold: int = pos.LOW_STOCK_BELOW) -> DataFrame:
        """Current stock and alert per product after all complete batches."""
        last = self._newest("settings", "batch_id")
        if last < 0:
            none = self.spark.createDataFrame([], STOCK_UPDATES)
            return pos.stock_ledger(self.products, none, none, threshold)
        return pos.stock_ledger(self.products, *self._stock_changes(last), threshold)
