"""Demand features, segmentation and forecasting on planted data."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillwise.operators import features as feat
from tillwise.operators import forecasting as fc
from tillwise.schemas import PRODUCTS, PURCHASES

D = dt.datetime


def planted_sales(spark):
    days = [1, 2, 3, 5, 8, 9, 10, 11, 12]
    rows = [(i, 1, 1, D(2024, 1, d, 9), i, float(i)) for i, d in enumerate(days, start=1)]
    rows += [(20, 1, 2, D(2024, 1, 6, 9), 4, 4.0), (21, 1, 2, D(2024, 1, 7, 9), 10, 10.0)]
    sales = spark.createDataFrame(rows, PURCHASES)
    prods = spark.createDataFrame([(1, "A", "Home", 2.0, 5), (2, "B", "Gift", 3.0, 5),
                                   (3, "C", "Home", 4.0, 5)], PRODUCTS)
    return sales, prods


def test_training_and_serving_rows(spark):
    sales, prods = planted_sales(spark)
    rows, codes = feat.training_set(sales, prods)
    got = {r["ts"].day: r for r in rows.collect()}
    assert sorted(got) == [11, 12]
    r = got[11]
    assert (r["quantity"], r["lag_1"], r["lag_7"], r["rolling_mean_3"], r["day_of_week"]) == (8, 7, 1, 7.0, 3)
    r = got[12]
    assert (r["quantity"], r["lag_1"], r["lag_7"], r["rolling_mean_3"], r["day_of_week"]) == (9, 8, 2, 8.0, 4)
    serving = {r["product_id"]: r for r in feat.serving_features(sales, prods, codes).collect()}
    assert sorted(serving) == [1, 2]
    s1, s2 = serving[1], serving[2]
    assert (s1["lag_1"], s1["lag_7"], s1["rolling_mean_3"], s1["day_of_week"]) == (9, 3, 8.0, 4)
    assert (s2["lag_1"], s2["lag_7"], s2["rolling_mean_3"], s2["day_of_week"]) == (10, 7.0, 7.0, 6)
    assert s2["category_encoded"] == 0  # Gift is not among the fitted categories


def test_bucketed_history_equals_plain_window(spark):
    rng = random.Random(3)
    # one product holds most rows so its series spans several range partitions
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 9), D(2024, 1, 1) + dt.timedelta(minutes=i),
             rng.randint(1, 9)) for i in range(3000)]
    series = spark.createDataFrame(rows, "product_id long, ts timestamp_ntz, quantity long")
    for include in (True, False):
        got = feat.add_history_features(series, (1, 7), 3, include)
        w = Window.partitionBy("product_id").orderBy("ts")
        frame = w.rowsBetween(-2, 0) if include else w.rowsBetween(-3, -1)
        want = series.select("*", F.lag("quantity", 1).over(w).alias("lag_1"),
                             F.lag("quantity", 7).over(w).alias("lag_7"),
                             F.when(F.count("quantity").over(frame) == 3,
                                    F.avg("quantity").over(frame)).alias("rolling_mean_3"))
        cols = ["product_id", "ts", "quantity", "lag_1", "lag_7", "rolling_mean_3"]
        assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_holdout_split_is_stable(spark):
    rows = spark.range(20000).select((F.col("id") % 50).alias("product_id"),
                                     F.timestamp_seconds(F.col("id") * 977).cast("timestamp_ntz").alias("ts"))
    a = feat.holdout_split(rows.repartition(7)).select("product_id", "ts", "is_test")
    b = feat.holdout_split(rows.coalesce(1)).select("product_id", "ts", "is_test")
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01


def rfm_rows(spark):
    rows = [(1, 1, 1, D(2024, 1, 1, 18), 1, 20.0), (2, 1, 1, D(2024, 1, 1, 18), 1, 29.99),
            (3, 2, 1, D(2024, 1, 3, 9), 1, 50.0), (4, 3, 1, D(2024, 1, 2, 9), 1, None),
            (5, None, 1, D(2024, 1, 1), 1, 1.0)]
    return spark.createDataFrame(rows, PURCHASES)


def planted_clusters(spark):
    rng = np.random.default_rng(5)
    rows = []
    cid = 0
    for centre, n in (((80, 2, 30.0), 60), ((30, 10, 900.0), 50), ((3, 40, 20000.0), 20)):
        for _ in range(n):
            cid += 1
            rows.append((cid, int(max(1, centre[0] + rng.normal(0, 3))),
                         int(max(1, centre[1] + rng.normal(0, 1))),
                         float(max(0.0, centre[2] * (1 + rng.normal(0, 0.05))))))
    return spark.createDataFrame(rows, "customer_id long, recency long, frequency long, monetary double")


def weekday_sales(spark):
    rng = random.Random(11)
    rows = []
    tid = 0
    for pid in range(1, 21):
        day = D(2024, 1, 1)
        for _ in range(120):
            day += dt.timedelta(days=1)
            tid += 1
            q = 5 + 3 * day.weekday() + rng.randint(-1, 1)
            rows.append((tid, 1, pid, day, q, float(q)))
    prods = spark.createDataFrame([(p, f"P{p}", ["Home", "Gift"][p % 2], 1.0 + p, 10) for p in range(1, 21)],
                                  PRODUCTS)
    return spark.createDataFrame(rows, PURCHASES), prods


def test_reorder_boundaries(spark):
    rows = spark.createDataFrame(
        [(1, "A", 9, 10.0), (2, "", 10, 10.5), (3, None, 14, 10.0), (4, "D", 15, 10.0),
         (5, "E", 3, 3.5), (6, "F", -2, -1.2), (7, "G", 0, 0.0), (8, "H", None, 0.4)],
        "product_id long, name string, stock long, prediction double")
    got = {r["product_id"]: (r["name"], r["predicted_demand"], r["status"], r["order_quantity"])
           for r in fc._reorder(rows, fc.demand_units(F.col("prediction"))).collect()}
    assert got == {1: ("A", 10, "CRITICAL", 6), 2: ("Unknown Product", 10, "LOW", 5),
                   3: ("Unknown Product", 10, "LOW", 1), 5: ("E", 4, "CRITICAL", 6),
                   6: ("F", 0, "CRITICAL", 7), 7: ("G", 0, "LOW", 5), 8: ("H", 0, "LOW", 5)}


def test_history_context_spans_many_small_buckets(spark):
    rng = random.Random(9)
    rows = [(rng.randint(1, 3), D(2024, 1, 1) + dt.timedelta(minutes=i), rng.randint(1, 9))
            for i in range(400)]
    series = spark.createDataFrame(rows, "product_id long, ts timestamp_ntz, quantity long")
    hist = feat.with_history(series, "product_id", "ts", 7, partitions=60)
    w = Window.partitionBy("product_id", "_tw_bucket").orderBy("ts")
    got = (hist.withColumn("lag_7", F.lag("quantity", 7).over(w))
           .withColumn("lag_1", F.lag("quantity", 1).over(w))
           .filter(~F.col("_tw_ctx")).select("product_id", "ts", "lag_1", "lag_7"))
    plain = Window.partitionBy("product_id").orderBy("ts")
    want = series.select("product_id", "ts", F.lag("quantity", 1).over(plain).alias("lag_1"),
                         F.lag("quantity", 7).over(plain).alias("lag_7"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert hist.select("_tw_bucket").distinct().count() > 10
