"""Setting returned units against the purchases they came from.

Each return takes its units from the customer's latest earlier purchases of the
same product that still have some, so purchases form a stack. Lines are sorted
by customer, product and time over range partitions, and each task works through
its own lines. Only a customer and product that continue from one partition to
the next leave anything open. There, whole partitions are matched first, as if
each were one return and one purchase, and their lines are then laid side by side
over the units in question. No task ever holds more than one partition's lines of
a customer, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.schemas import MONEY
from tillwise.session import materialize

_KEY = ["customer_id", "stock_code"]
_PRICE = pa.decimal128(18, 4)
_TAKEN = ("customer_id long, stock_code string, return_order long, sale_order long, units long, "
          "price decimal(18,4), part long, start long")
_LINKS = ("customer_id long, stock_code string, return_part long, return_start long, "
          "sale_part long, sale_end long, units long")


def take_latest(stack: list[list], units: int) -> Iterator[tuple]:
    """Take ``units`` from the end of ``stack`` ([name, units left] each): name, units, left before."""
    while units and stack:
        name, left = stack[-1]
        taken = min(left, units)
        yield name, taken, left
        units -= taken
        if taken == left:
            stack.pop()
        else:
            stack[-1][1] = left - taken


class _Lines:
    """Output rows of one task; ``part`` is set on what later or earlier tasks may continue."""

    def __init__(self, part: int):
        self.part, self.rows = part, []

    def close(self, key: tuple, stack: list[list], uncovered: list[tuple], edge: bool) -> None:
        start = 0
        for order, units, price in uncovered:
            self.rows.append((*key, order, None, units, price, self.part if edge else None, start))
            start += units
        start = 0
        for order, units in stack if edge else []:
            self.rows.append((*key, None, order, units, None, self.part, start))
            start += units

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * 8
        self.rows = []
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), _PRICE, pa.int64(),
                 pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[
            "customer_id", "stock_code", "return_order", "sale_order", "units", "price", "part",
            "start"])


def _match_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match sorted lines; the first and last customer and product of the task stay open."""
    out = _Lines(TaskContext.get().partitionId())
    key, stack, uncovered, edge = None, [], [], True
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in (*_KEY, "source_order", "quantity", "price")]
        for customer, code, order, quantity, price in zip(*columns):
            if (customer, code) != key:
                if key is not None:
                    out.close(key, stack, uncovered, edge)
                    edge = False
                key, stack, uncovered = (customer, code), [], []
            if quantity > 0:
                stack.append([order, quantity])
                continue
            open_units = -quantity
            for sale, units, _ in take_latest(stack, open_units):
                out.rows.append((*key, order, sale, units, price, None, 0))
                open_units -= units
            if open_units:
                uncovered.append((order, open_units, price))
        yield out.batch()
    if key is not None:
        out.close(key, stack, uncovered, True)
        yield out.batch()


def _match_parts(parts: pa.Table) -> pa.Table:
    """Match a key's partitions with each other; there is one row per partition."""
    found, stack = [], []
    for row in parts.sort_by("part").to_pylist():
        start = 0
        for part, units, left in take_latest(stack, row["returned"]):
            found.append({"customer_id": row["customer_id"], "stock_code": row["stock_code"],
                          "return_part": row["part"], "return_start": start, "sale_part": part,
                          "sale_end": left, "units": units})
            start += units
        if row["sold"]:
            stack.append([row["part"], row["sold"]])
    kinds = [(c, pa.string() if c == "stock_code" else pa.int64()) for c in (
        "customer_id", "stock_code", "return_part", "return_start", "sale_part", "sale_end", "units")]
    return pa.Table.from_pylist(found, schema=pa.schema(kinds))


def overlaps(left: DataFrame, right: DataFrame, axis: list[str]) -> DataFrame:
    """Where intervals of two tables overlap: ``axis``, ``start``, ``end``, ``left`` and ``right``.

    Both tables have ``axis`` columns, ``start`` and ``end``, and neither overlaps
    itself. All starts are sorted together, so no pairs are formed.
    """
    def starts(own: DataFrame, name: str, other: DataFrame, other_name: str) -> DataFrame:
        row = F.struct(*own.columns)
        nothing = F.lit(None).cast(other.select(F.struct(*other.columns)).schema[0].dataType)
        return own.select(*axis, "start", row.alias(name), nothing.alias(other_name))

    rows = starts(left, "left", right, "right").unionByName(starts(right, "right", left, "left"))
    order = Window.partitionBy(*axis).orderBy("start")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        *axis, "start", F.lead("start").over(order).alias("next"),
        F.last("left", True).over(so_far).alias("left"),
        F.last("right", True).over(so_far).alias("right")).withColumn(
        "end", F.least("next", "left.end", "right.end")).where(
        F.col("left").isNotNull() & F.col("right").isNotNull() & (F.col("end") > F.col("start"))).drop(
        "next")


def _across_parts(rows: DataFrame) -> DataFrame:
    """Returned units that an earlier partition's purchases cover."""
    sums = rows.groupBy(*_KEY, "part").agg(
        F.coalesce(F.sum(F.when(F.col("sale_order").isNull(), F.col("units"))), F.lit(0)).alias("returned"),
        F.coalesce(F.sum(F.when(F.col("return_order").isNull(), F.col("units"))), F.lit(0)).alias("sold"))
    links = sums.groupBy(*_KEY).applyInArrow(_match_parts, _LINKS)
    end = (F.col("start") + F.col("units")).alias("end")
    returned = rows.where(F.col("sale_order").isNull()).select(
        *_KEY, F.col("part").alias("return_part"), "return_order", "price", "start", end)
    sold = rows.where(F.col("return_order").isNull()).select(
        *_KEY, F.col("part").alias("sale_part"), "sale_order", "start", end)
    links = links.select(*_KEY, "return_part", "sale_part", "sale_end",
                         F.col("return_start").alias("start"),
                         (F.col("return_start") + F.col("units")).alias("end"))
    # the first unit returned is the last one bought
    top = F.col("right.sale_end") + F.col("right.start")
    pieces = overlaps(returned, links, [*_KEY, "return_part"]).select(
        *_KEY, F.col("right.sale_part").alias("sale_part"), F.col("left.return_order").alias(
            "return_order"), F.col("left.price").alias("price"),
        (top - F.col("end")).alias("start"), (top - F.col("start")).alias("end"))
    return overlaps(pieces, sold, [*_KEY, "sale_part"]).select(
        *_KEY, F.col("left.return_order").alias("return_order"),
        F.col("right.sale_order").alias("sale_order"),
        (F.col("end") - F.col("start")).alias("units"), F.col("left.price").alias("price"))


def match_returns(typed: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per return and purchase it draws on, with the units and the refund.

    ``typed`` are typed invoice lines. Lines without a customer, product, time or
    positive price are left out. Lines follow each other by time, then by
    ``source_order``. Units that no earlier purchase covers have no ``sale_order``.
    """
    lines = typed.where(F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull()
                        & F.col("invoice_ts").isNotNull() & (F.col("quantity") != 0)
                        & (F.col("price") > 0)).select(
        *_KEY, "invoice_ts", "source_order", "quantity", "price")
    returned = lines.where(F.col("quantity") < 0).select(*_KEY).distinct()
    order = [*_KEY, "invoice_ts", "source_order"]
    n = partitions or int(typed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(lines.join(returned, _KEY, "left_semi").repartitionByRange(n, *order)
                       .sortWithinPartitions(*order).mapInArrow(_match_lines, _TAKEN), "returns")
    left_open = rows.where(F.col("part").isNotNull())
    across = materialize(_across_parts(left_open), "returns")
    covered = across.groupBy("return_order").agg(F.sum("units").alias("covered"))
    uncovered = left_open.where(F.col("sale_order").isNull()).join(
        covered, "return_order", "left").withColumn(
        "units", F.col("units") - F.coalesce("covered", F.lit(0))).where(F.col("units") > 0)
    columns = ["return_order", "sale_order", *_KEY, "units", "price"]
    found = rows.where(F.col("part").isNull()).select(*columns).union(
        across.select(*columns)).union(uncovered.select(*columns))
    return found.select(*columns[:-1], (F.col("units") * F.col("price")).cast(MONEY).alias("refund"))
