"""Till carts: button presses and scans folded into cart lines and checkout requests.

Each press acts on a line's quantity q >= 0: add gives q + 1; inc gives q + 1 and
dec q - 1, both only when q > 0. Any sequence of presses does the same as one
step: q + d when q >= t, else a line of c units that came into being at ``made``.
Sequences can therefore be joined in any grouping, so a line with very many
presses is folded in parts by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Presses of one line that are folded at once.
FAN_IN = 16_384


def _step(t: int | Column, d: int | Column, c: int | Column, made: Column) -> Column:
    def number(x):
        return (x if isinstance(x, Column) else F.lit(x)).cast("long")
    return F.struct(number(t).alias("t"), number(d).alias("d"), number(c).alias("c"), made.alias("made"))


def _then(f: Column, g: Column) -> Column:
    """The step that does ``f``, then ``g``."""
    lives = f["c"] >= g["t"]
    return _step(F.greatest(f["t"], g["t"] - f["d"]), f["d"] + g["d"],
                 F.when(lives, f["c"] + g["d"]).otherwise(g["c"]),
                 F.when(lives, f["made"]).otherwise(g["made"]))


def _folded(steps: DataFrame, keys: list[str], order: DataType) -> DataFrame:
    """One step per group of ``keys``, from its steps in the order of ``_pos``."""
    nothing = _step(1, 0, 0, F.lit(None).cast(order))
    parts = F.array_sort(F.collect_list(F.struct("_pos", "_step")))
    return steps.groupBy(*keys).agg(parts.alias("_parts")).select(
        *keys, F.col("_parts")[0]["_pos"].alias("_pos"),
        F.aggregate("_parts", nothing, lambda done, x: _then(done, x["_step"])).alias("_step"))


def fold_lines(presses: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Lines that each cart finally holds: ``quantity``, and ``made``, when the line was created.

    ``presses`` has cart_id, product_id, action and ``at``, which puts a cart's
    presses in order and is unique in it. Only presses after the cart's last
    ``clear`` count; other actions and presses without a product are ignored.
    """
    order = presses.schema["at"].dataType
    clears = presses.where(F.col("action") == "clear").groupBy("cart_id").agg(F.max("at").alias("_clear"))
    live = (presses.where(F.col("action").isin("add", "inc", "dec") & F.col("product_id").isNotNull())
            .join(clears, "cart_id", "left")
            .where(F.col("_clear").isNull() | (F.col("at") > F.col("_clear"))))
    adds, never = F.col("action") == "add", F.lit(None).cast(order)
    steps = live.select("cart_id", "product_id", "at", _step(
        1, F.when(F.col("action") == "dec", -1).otherwise(1), adds.cast("int"),
        F.when(adds, F.col("at")).otherwise(never)).alias("_step"))
    # positions follow the order inside a line; a part is a stretch of them
    keys = ["cart_id", "product_id"]
    placed = steps.repartitionByRange(*keys, "at").sortWithinPartitions(*keys, "at").select(
        *keys, "_step", F.monotonically_increasing_id().alias("_pos"))
    parts = _folded(placed.withColumn("_part", F.floor(F.col("_pos") / fan_in)), [*keys, "_part"], order)
    return _folded(parts, keys, order).select(
        *keys, F.col("_step.c").alias("quantity"), F.col("_step.made").alias("made")).where(
        F.col("quantity") > 0)


def checkout_lines_of_carts(cart_events: DataFrame, hits: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of every cart at catalogue prices, numbered in the order they were created.

    ``hits`` are scans matched to products, each an 'add'. A cart's rows follow
    each other by time; at equal times events come before scans, then the
    smaller id first. Presses of unknown products do nothing but count for
    ``created_at``, the time of the cart's last row.
    """
    rows = cart_events.select("cart_id", "product_id", "action", F.struct(
        "ts", F.lit(0).alias("kind"), F.col("event_id").alias("id")).alias("at")).unionByName(
        hits.select("cart_id", "product_id", F.lit("add").alias("action"), F.struct(
            "ts", F.lit(1).alias("kind"), F.col("scan_id").alias("id")).alias("at")))
    prices = products.select(F.col("product_id").alias("_known"),
                             F.coalesce("base_price", F.lit(0.0)).alias("price"))
    known = rows.join(prices, F.col("product_id") == F.col("_known"), "left").where(
        F.col("_known").isNotNull() | (F.col("action") == "clear"))
    lines = fold_lines(known.select(*rows.columns))
    latest = rows.groupBy("cart_id").agg(F.max("at.ts").alias("created_at"))
    # a cart has a line per product at most
    number = F.row_number().over(Window.partitionBy("cart_id").orderBy("made"))
    return (lines.join(prices, F.col("product_id") == F.col("_known")).join(latest, "cart_id")
            .select("cart_id", number.alias("line_no"), "created_at", "product_id", "quantity", "price"))


def checkout_requests(lines: DataFrame) -> DataFrame:
    """One request per cart in the form of the checkouts table, with the cart's id."""
    items = F.transform(F.array_sort(F.collect_list(F.struct(
        "line_no", "product_id", "quantity", "price"))), lambda x: F.struct(
        x["product_id"].alias("product_id"), x["quantity"].alias("quantity"), x["price"].alias("price")))
    return lines.groupBy(F.col("cart_id").alias("checkout_id"), "created_at").agg(
        F.to_json(F.struct(items.alias("items"))).alias("payload"))
