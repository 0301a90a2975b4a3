"""Ranges for demand forecasts that hold a wanted share of the real quantities.

Training rows are grouped by recent demand and weekday. A group's range is the
narrowest one between two percentiles of its quantities. How many percentiles it
must span is set on training rows kept apart for that, for all groups at once, so
that the ranges hold the wanted share of quantities they were not made from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.features import holdout_flag

SHARE = 0.85
# Groups of rows with about equally many rows each, by recent demand.
DEMAND_GROUPS = 10
# Percentiles that a range may span.
SPANS = range(60, 100)
# Groups with fewer training rows take the range of all rows.
LEAST_ROWS = 100
# Part of the training rows that sets the span, and the seed that chooses them.
CHECK_PART, CHECK_SEED = 0.25, 7


def _narrowest_ranges() -> Column:
    """The narrowest range over each number of percentiles in ``SPANS``, from ``levels``."""

    def narrowest(span: Column) -> Column:
        starts = F.sequence(F.lit(0), F.lit(100) - span)
        return F.array_min(F.transform(starts, lambda i: F.struct(
            (F.get("levels", i + span) - F.get("levels", i)).alias("width"),
            F.greatest(F.get("levels", i), F.lit(0.0)).alias("low"),
            F.greatest(F.get("levels", i + span), F.lit(0.0)).alias("high"))))
    return F.transform(F.array(*map(F.lit, SPANS)), narrowest)


class DemandRanges:
    """Ranges learned from training rows, for rows with the same features."""

    def __init__(self, rows: DataFrame, share: float = SHARE):
        """``rows`` has the features, ``quantity``, and product_id and ts as key."""
        cuts = [F.lit(i / DEMAND_GROUPS) for i in range(1, DEMAND_GROUPS)]
        self.borders = rows.agg(F.percentile("rolling_mean_3", F.array(*cuts))).first()[0] or []
        parted = self._grouped(rows).withColumn("_check", holdout_flag(CHECK_SEED, CHECK_PART))
        levels = F.percentile("quantity", F.array(*[F.lit(i / 100) for i in range(101)]))
        # a row per group, and one without a group for all rows; percentiles count equal values
        found = parted.where(~F.col("_check")).rollup("_group").agg(
            levels.alias("levels"), F.count("*").alias("n"), F.grouping("_group").alias("_all")).withColumn(
            "ranges", _narrowest_ranges()).drop("levels")
        learned = found.where((F.col("_all") == 1) | (F.col("n") >= LEAST_ROWS)).collect()
        self.spark = rows.sparkSession
        self.kind = found.schema["ranges"].dataType.simpleString()
        self.groups = [(r["_group"], r["ranges"]) for r in learned if not r["_all"]]
        self.overall = [(r["ranges"],) for r in learned if r["_all"]] or [(None,)]
        held = self._with_ranges(parted.where("_check")).agg(*[F.avg(
            F.col("quantity").between(F.col("_ranges")[i]["low"], F.col("_ranges")[i]["high"]).cast("int"))
            for i in range(len(SPANS))]).first()
        self.span = min(range(len(SPANS)), key=lambda i: abs((held[i] or 0) - share))

    def _grouped(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the number of their group: recent demand and weekday."""
        above = F.size(F.filter(F.array(*map(F.lit, self.borders)), lambda b: b < F.col("rolling_mean_3")))
        return rows.withColumn("_group", above * 7 + F.col("day_of_week"))

    def _with_ranges(self, grouped: DataFrame) -> DataFrame:
        # at most seven times DEMAND_GROUPS rows, and one row
        known = self.spark.createDataFrame(self.groups, f"_group int, _own {self.kind}")
        overall = self.spark.createDataFrame(self.overall, f"_any {self.kind}")
        return grouped.join(F.broadcast(known), "_group", "left").join(F.broadcast(overall)).withColumn(
            "_ranges", F.coalesce("_own", "_any"))

    def of(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``low`` and ``high``, both ends included; null without training rows."""
        chosen = F.col("_ranges")[self.span]
        return self._with_ranges(self._grouped(rows)).select(
            *rows.columns, chosen["low"].alias("low"), chosen["high"].alias("high"))
