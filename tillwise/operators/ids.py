"""Gapless surrogate keys and running totals in a global order.

A global ``row_number()`` without a partition moves every row into one task.
Here the rows are range-partitioned on the order key instead, numbered
inside each partition, and shifted by the row counts of the partitions before
them. The per-partition counts form a table with one row per partition, so
broadcasting it is bounded by the partition count, not by the data. The
range-partitioned rows are written once, with their partition number and
position as columns, to a table under the shared checkpoint folder: both
passes then see the same numbering (range bounds come from sampling), and a
lost executor re-reads that table instead of resampling the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwise.session import materialize

_PART = "_tw_part"
_POS = "_tw_pos"


def _range_sorted(df: DataFrame, order_by: Sequence[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # range bounds are sampled by a job of their own; keeping the input while
    # the bounds are sampled and the table is written computes it once
    src = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (src.repartitionByRange(max(1, n), *order_by)
                  .sortWithinPartitions(*order_by)
                  .withColumn(_PART, F.spark_partition_id())
                  .withColumn(_POS, F.monotonically_increasing_id()))
        return materialize(ranged, "ranged")
    finally:
        src.unpersist()


def dense_ids(df: DataFrame, order_by: Sequence[str], name: str, start: int | Column = 1,
              partitions: int | None = None) -> DataFrame:
    """Add column ``name``: ``start``, ``start + 1``, ... in ``order_by`` order.

    ``order_by`` must give a total order (unique keys) for the ids to be
    reproducible. ``start`` may be a one-row-valued column expression such as
    a scalar subquery result passed as a literal.
    """
    ranged = _range_sorted(df, order_by, partitions)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_tw_n"),
                                       F.min(_POS).alias("_tw_first"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, "_tw_first",
        F.coalesce(F.sum("_tw_n").over(before), F.lit(0)).alias("_tw_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = (ranged.join(F.broadcast(offsets), _PART)
           .withColumn(name, (start_col + F.col("_tw_offset")
                              + F.col(_POS) - F.col("_tw_first")).cast("long")))
    return out.drop(_PART, _POS, "_tw_first", "_tw_offset")


def running_sum(df: DataFrame, order_by: Sequence[str], value: str, name: str,
                partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over all rows up to this one.

    Same plan as :func:`dense_ids`: per-partition totals are small and
    broadcast; inside a partition a window over the partition id sums in
    order.
    """
    ranged = _range_sorted(df, order_by, partitions)
    totals = ranged.groupBy(_PART).agg(F.sum(value).alias("_tw_total"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_PART, F.sum("_tw_total").over(before).alias("_tw_offset"))
    inside = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    kind = df.schema[value].dataType
    if isinstance(kind, DecimalType):
        # a sum of sums would otherwise lose the last of the value's decimal places
        kind = DecimalType(min(38, kind.precision + 8), kind.scale)
    # the window groups by range partition, each a bounded slice of the data
    out = (ranged.withColumn("_tw_local", F.sum(value).over(inside))
           .join(F.broadcast(offsets), _PART)
           .withColumn(name, F.coalesce(F.col("_tw_offset"), F.lit(0)).cast(kind)
                       + F.col("_tw_local").cast(kind)))
    return out.drop(_PART, _POS, "_tw_offset", "_tw_local")
