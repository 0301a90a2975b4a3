"""Catalogue search, paging, alerts and dashboard figures on hand-built rows."""

import datetime as dt

from tillwise.operators import catalog, dashboard
from tillwise.plans import store
from tillwise.schemas import PRODUCTS, PURCHASES

D = dt.datetime


def products(spark):
    rows = [(12, "RED MUG", "Kitchen", 2.5, -3), (21, "100% Cotton_Bag", None, 4.0, None),
            (3, None, "Gift", 1.0, 7), (4, "red mug", "Home", 3.0, 20), (5, "İstanbul Plate", "Decor", 9.0, 4)]
    return spark.createDataFrame(rows, PRODUCTS)


def ids(df):
    return sorted(r["product_id"] for r in df.collect())


def test_search_is_literal_and_case_blind(spark):
    p = products(spark)
    assert ids(catalog.product_search(p, "RED mug")) == [4, 12]
    assert ids(catalog.product_search(p, "%")) == [21]
    assert ids(catalog.product_search(p, "_")) == [21]
    assert ids(catalog.product_search(p, "1")) == [12, 21]
    assert ids(catalog.product_search(p, "1", "name_category")) == [21]
    assert ids(catalog.product_search(p, "")) == [3, 4, 5, 12, 21]
    assert ids(catalog.product_search(p, "gift", "name")) == []
    assert ids(catalog.product_search(p, "red mugs")) == []


def test_paging(spark):
    page = catalog.paginate_products(products(spark), "", page=1, size=2).collect()
    assert [r["product_id"] for r in page] == [5, 12]
    assert {(r["total_rows"], r["total_pages"]) for r in page} == {(5, 3)}
    assert catalog.paginate_products(products(spark), "", page=9, size=2).count() == 0


def test_alerts_and_watchdog(spark):
    alerts = catalog.low_stock_alerts(products(spark)).orderBy("product_id").collect()
    assert [a["alert"] for a in alerts] == [
        "İstanbul Plate (ID: 5) - Only 4 left!", "RED MUG (ID: 12) - Only -3 left!",
        "100% Cotton_Bag (ID: 21) - Only 0 left!"]
    summary = catalog.watchdog_summary(catalog.low_stock_alerts(products(spark))).first()
    assert summary["status"] == "Critical" and summary["alert_count"] == 3
    assert summary["message"] == "🚨 Found 3 critical items!"
    assert summary["alerts"][0].startswith("İstanbul")
    empty = catalog.watchdog_summary(catalog.low_stock_alerts(products(spark).filter("stock > 100"))).first()
    assert (empty["status"], empty["alert_count"], empty["alerts"]) == ("Clear", 0, [])
    assert empty["message"] == catalog.WATCHDOG_CLEAR
    flags = {r["product_id"]: (r["category"], r["is_low"]) for r in catalog.stock_flags(products(spark)).collect()}
    assert flags[21] == ("General", True) and flags[3] == ("Gift", True) and flags[4] == ("Home", False)


def sales(spark):
    rows = [(1, 1, 12, D(2024, 1, 2, 23, 59, 59), 3, 1.0), (2, 1, 4, D(2024, 1, 3), 4, 2.0),
            (3, 2, 21, D(2024, 1, 10, 12), 6, 4.0), (4, 2, 12, D(2024, 1, 11), 0, 8.0),
            (5, 3, 99, D(2024, 1, 11), 100, None)]
    return spark.createDataFrame(rows, PURCHASES)


def test_revenue_and_trend(spark):
    s = sales(spark)
    assert dashboard.revenue_on(s, "2024-01-10").first()["revenue"] == 4.0
    assert dashboard.revenue_on(s, "2023-01-10").first()["revenue"] == 0.0
    trend = [(str(r["day"]), r["revenue"]) for r in dashboard.revenue_trend(s, "2024-01-10").collect()]
    assert trend == [("2024-01-03", 2.0), ("2024-01-10", 4.0), ("2024-01-11", 8.0)]


def test_top_products_merge_names(spark):
    p = spark.createDataFrame([(1, "MUG", None, 1.0, 1), (2, "MUG", None, 1.0, 1), (3, "CUP", None, 1.0, 1),
                               (4, None, None, 1.0, 1)], PRODUCTS)
    s = spark.createDataFrame([(1, 1, 1, D(2024, 1, 1), 3, 1.0), (2, 1, 2, D(2024, 1, 1), 4, 1.0),
                               (3, 1, 3, D(2024, 1, 1), 6, 1.0), (4, 1, 4, D(2024, 1, 1), 6, 1.0),
                               (5, 1, 9, D(2024, 1, 1), 50, 1.0)], PURCHASES)
    top = [(r["rank"], r["name"], r["sold"]) for r in dashboard.top_products(s, p).collect()]
    assert top == [(1, "MUG", 7), (2, "CUP", 6), (3, None, 6)]
    board = dashboard.dashboard(s, p, "2024-01-01").first()
    assert board["top_seller"] == "MUG" and board["has_trend"] is True
    assert [t["name"] for t in board["top_products"]] == ["MUG", "CUP", None]
    none = dashboard.dashboard(s.filter("false"), p, "2024-01-01").first()
    assert none["top_seller"] == "N/A" and none["has_trend"] is False and none["revenue_today"] == 0.0


def test_reports_take_a_day_and_ids(spark, scratch):
    products(spark).write.parquet(f"{scratch}/products.parquet")
    rows = [(1, 1, 12, D(2024, 5, 1, 9), 1, 2.5), (2, 1, 12, D(2024, 5, 1, 23, 59), 2, 5.0),
            (3, 1, 3, D(2024, 5, 20), 1, 1.0)]
    spark.createDataFrame(rows, PURCHASES).write.parquet(f"{scratch}/purchases.parquet")
    assert store.revenue_on(spark, scratch).first()["revenue"] == 1.0
    assert store.revenue_on(spark, scratch, dt.date(2024, 5, 1)).first()["revenue"] == 7.5
    assert [r["revenue"] for r in store.revenue_trend(spark, scratch, dt.date(2024, 5, 8)).collect()] == [7.5, 1.0]
    assert ids(store.list_products(spark, scratch, [3, 3, 12, 99])) == [3, 12]
