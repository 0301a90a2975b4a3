"""Merged accounts, retention, baskets, overstock, weekly forecasts and segment changes."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import permutations

from pyspark.sql import functions as F

from tillwise.operators import baskets, catalog, forecasting, weekly
from tillwise.plans import forecasting as forecast_jobs
from tillwise.plans import segmentation as segment_jobs
from tillwise.plans import store as store_jobs

SALES = ("transaction_id long, customer_id long, product_id long, ts timestamp_ntz, quantity long, "
         "total_price double")
NOON = datetime(2025, 3, 31, 12)


def test_baskets_with_one_very_large_invoice(spark):
    lines = [(f"i{i}", code) for i in range(40) for code in "ABCDEF"[i % 3:i % 5 + 1]]
    lines += [("big", f"c{k}") for k in range(60)] * 2 + [("big", "A"), ("other", "c7"), (None, "A"), ("i1", None)]
    clean = spark.createDataFrame(lines, "invoice_no string, stock_code string")
    holders = {}
    for invoice, code in lines:
        if invoice and code:
            holders.setdefault(invoice, set()).add(code)
    single = Counter(c for codes in holders.values() for c in codes)
    both = Counter(p for codes in holders.values() for p in permutations(codes, 2))
    for per_thousand in (1, 40):
        got = {(r[0], r[1]): tuple(r[2:]) for r in
               baskets.bought_together(clean, per_thousand, block=7).collect()}
        expected = {p: n for p, n in both.items() if n * 1000 >= per_thousand * len(holders)}
        assert {p: r[0] for p, r in got.items()} == expected
        for (a, b), (n, confidence, lift) in got.items():
            assert math.isclose(confidence, n / single[a])
            assert math.isclose(lift, n * len(holders) / single[a] / single[b])
            assert lift == got[b, a][2]


def test_overstock_counts_the_period_exactly(spark):
    products = spark.createDataFrame([(1, "a", 2.0, 10), (2, "b", None, 5), (3, "c", 1.0, None), (4, "d", 1.0, 3)],
                                     "product_id long, name string, base_price double, stock long")
    edge = NOON - timedelta(days=30)
    sales = spark.createDataFrame(
        [(1, 1, 1, NOON, 4, 1.0), (2, 1, 1, edge, 100, 1.0), (3, 1, 1, edge + timedelta(microseconds=1), 1, 1.0),
         (4, 1, 2, edge, 3, 1.0), (5, 1, 4, NOON, None, 1.0), (6, 1, 4, NOON, -2, 1.0)], SALES)
    got = sorted(map(tuple, catalog.overstock_report(products, sales, 30).collect()))
    assert got == [(1, "a", 10, 5, 5, 10.0, NOON), (2, "b", 5, 0, 5, None, edge), (4, "d", 3, 0, 3, 3.0, NOON)]


def test_weekly_forecast_follows_the_weekday(spark):
    # product 1 sells 7 units every Monday, product 2 nothing, product 3 only after the day in question
    sales = [(i, 1, 1, NOON - timedelta(days=7 * i), 7, 1.0) for i in range(52)]
    later = [(99, 1, 3, NOON + timedelta(days=1), 50, 1.0), (100, 1, 1, None, 50, 1.0)]
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    got = weekly.forecast_week(spark.createDataFrame(sales + later, SALES), products, NOON.date()).collect()
    assert len(got) == 21 and {r["day"] for r in got} == {NOON.date() + timedelta(d) for d in range(1, 8)}
    (expected,) = [r for r in got if r["predicted_units"]]
    assert (expected["product_id"], expected["day"].weekday()) == (1, 0)
    assert math.isclose(expected["predicted_units"], 7, rel_tol=0.02)


def test_weekly_forecast_beats_repeating_the_week(spark, data_root):
    tables = f"{data_root}/sf0.01"
    forecast = forecast_jobs.forecast_week(spark, tables)
    assert forecast.count() == 7 * spark.read.parquet(f"{tables}/products.parquet").count()
    error = spark.read.parquet(f"{forecast_jobs.store_for(spark, tables, 'forecast_week')}/error").first()
    assert error["rmse"] < error["repeat_rmse"]


def test_error_by_product(spark):
    scored = spark.createDataFrame([(1, 4, 1.0), (2, 1, 3.0), (2, 3, 3.0)],
                                   "product_id long, quantity long, prediction double")
    got = sorted(map(tuple, forecasting.error_by_product(scored).collect()))
    assert got == [(1, 1, 4.0, 3.0), (2, 2, 2.0, math.sqrt(2))]


def test_segments_are_written_to_the_customers(spark, data_root):
    tables = f"{data_root}/odd"
    got = {r["customer_id"]: r for r in segment_jobs.refresh_segments(spark, tables).collect()}
    customers = spark.read.parquet(f"{tables}/customers.parquet").collect()
    labels = {r["customer_id"]: r["segment"] for r in segment_jobs.segment_customers(spark, tables).collect()}
    assert len(got) == len(customers)
    for row in customers:
        new = got[row["customer_id"]]
        assert (new["name"], new["email"]) == (row["name"], row["email"])
        assert new["segment"] == labels.get(row["customer_id"], "New")


def test_history_of_chosen_customers(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{tables}/purchases.parquet").select(
        "transaction_id", "customer_id", "ts", "total_price").collect()
    wanted = [rows[0]["customer_id"], rows[1]["customer_id"], rows[0]["customer_id"], -5]
    got = store_jobs.customer_history(spark, tables, wanted).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(
        repr(tuple(r)) for r in rows if r["customer_id"] in wanted)
