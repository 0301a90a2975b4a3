"""Stock counts and sold-out times on hand-worked rows."""

import datetime as dt

from tillwise.operators import stock_history
from tillwise.schemas import PRODUCTS, STOCK_UPDATES

D = dt.datetime


def stock_tables(spark):
    products = spark.createDataFrame([(1, "MUG", None, 2.0, 5), (2, "CUP", None, None, None)], PRODUCTS)
    updates = spark.createDataFrame([(1, D(2026, 1, 1, 10, 30), 1, 4), (2, D(2026, 1, 2, 9), 1, 6),
                                     (3, D(2026, 1, 1, 10), 9, 7)], STOCK_UPDATES)
    sales = spark.createDataFrame(
        [(1, D(2026, 1, 1, 10, 5), 2), (1, D(2026, 1, 1, 10, 30), 3), (1, D(2026, 1, 1, 23), 4)],
        "product_id long, ts timestamp_ntz, quantity long")
    return products, updates, sales


def test_counts_are_set_against_the_sales_since_the_count_before(spark):
    got = stock_history.audit_stock_counts(*stock_tables(spark)).orderBy("update_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, D(2026, 1, 1, 10, 30), 0, 4, 4, 8.0),
                                       (2, 1, D(2026, 1, 2, 9), 0, 6, 6, 12.0)]


def test_sold_out_times_run_across_hours(spark):
    got = stock_history.stockouts(*stock_tables(spark)).orderBy("product_id", "number").collect()
    assert [tuple(r) for r in got] == [(1, 1, D(2026, 1, 1, 23), D(2026, 1, 2, 9), 0),
                                       (2, 1, None, None, 0)]
