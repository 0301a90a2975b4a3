"""Expected units of every product for each of the next days.

Days without a sale count, so the forecast is an expectation over all days: the
product's mean units a day over the last year, times how busy the shop was
lately, times the share of the weekday.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR_DAYS = 364
RECENT_DAYS = 28
# A product on sale for fewer days counts as if it had been for this many.
LEAST_DAYS = 56


def daily_units(purchases: DataFrame, first: date, last: date) -> DataFrame:
    """Units per product and day from ``first`` to ``last``; null quantities count as 0."""
    day = F.to_date("ts")
    return purchases.where(day.between(F.lit(first), F.lit(last))).groupBy(
        "product_id", day.alias("day")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def forecast_week(purchases: DataFrame, products: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """``predicted_units`` per product and day after ``as_of``, learned from sales up to it."""
    spark = purchases.sparkSession
    units = daily_units(purchases, as_of - timedelta(YEAR_DAYS - 1), as_of)
    # one row per day of the last year, whether or not anything was sold
    calendar = spark.range(YEAR_DAYS).select(
        F.date_sub(F.lit(as_of), F.col("id").cast("int")).alias("day"))
    opened = units.agg(F.min("day").alias("opened"))
    shop = calendar.join(units.groupBy("day").agg(F.sum("units").alias("units")), "day", "left").join(
        F.broadcast(opened), F.col("day") >= F.col("opened")).fillna(0, "units")
    mean = shop.agg(F.avg("units").alias("mean"), F.avg(F.when(F.col("day") > F.lit(
        as_of - timedelta(RECENT_DAYS)), F.col("units"))).alias("recent"))
    weekdays = shop.groupBy(F.weekday("day").alias("weekday")).agg(F.avg("units").alias("usual"))
    # units of a weekday at the present level, for each unit of an average day
    factors = weekdays.join(F.broadcast(mean), how="inner").select("weekday", F.when(
        F.col("mean") > 0, F.col("usual") * F.col("recent") / F.pow("mean", F.lit(2))).alias("factor"))
    on_sale = F.datediff(F.lit(as_of), F.min("day")) + 1
    usual = units.groupBy("product_id").agg(
        (F.sum("units") / F.greatest(on_sale, F.lit(LEAST_DAYS))).alias("a_day"))
    ahead = products.select("product_id", F.explode(F.sequence(
        F.lit(as_of + timedelta(1)), F.lit(as_of + timedelta(days)))).alias("day"))
    found = ahead.join(usual, "product_id", "left").join(
        F.broadcast(factors), F.weekday("day") == F.col("weekday"), "left")
    expected = F.coalesce(F.col("a_day") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return found.select("product_id", "day", F.greatest(expected, F.lit(0.0)).alias("predicted_units"))


def week_error(purchases: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """Error of the forecast for the week up to ``as_of``, and of repeating the week before it."""
    before = as_of - timedelta(7)
    sold = daily_units(purchases, before - timedelta(6), as_of)
    week = F.col("day") > F.lit(before)
    actual = sold.where(week).withColumnRenamed("units", "sold")
    repeated = sold.where(~week).select("product_id", F.date_add("day", 7).alias("day"),
                                        F.col("units").alias("repeated"))
    rows = forecast_week(purchases, products, before).join(
        actual, ["product_id", "day"], "left").join(repeated, ["product_id", "day"], "left").fillna(
        0, ["sold", "repeated"])

    def rmse(column: str):
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col("sold"), F.lit(2))))
    return rows.agg(rmse("predicted_units").alias("rmse"), rmse("repeated").alias("repeat_rmse"))
