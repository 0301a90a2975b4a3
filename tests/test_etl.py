"""Invoice typing, cleaning, dimensions and gapless ids on hand-built lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillwise.functions.expressions import leading_integer, parse_customer_ref, parse_invoice_ts
from tillwise.operators import etl
from tillwise.operators.ids import dense_ids, running_sum
from tillwise.schemas import INVOICE_LINES
from tillwise.sources.invoices import type_invoices

D = dt.datetime


def lines(spark):
    # source_order, invoice_no, stock_code, description, quantity, date, price, customer, country
    rows = [
        (1, "1", "85123A", "MUG", 2, "2024-01-03 09:00:00", 2.00, "17850.0", "UK"),
        (2, "1", "85123A", "CUP", 1, "01/01/2024 10:00", 4.00, "13047", "UK"),
        (3, "2", "9", None, 5, " 2024-01-02 11:00:00 ", 1.00, "17850", "UK"),
        (4, "3", "10", "£ TAG", 3, "2024-01-04 12:00:00", 0.50, "12583", "FR"),
        (5, "C3", "10", "£ TAG", -3, "2024-01-05 12:00:00", 0.50, "12583", "FR"),
        (6, "4", "77", "BOX", 1, "2024-01-05 13:00:00", 0.00, "13047", "UK"),
        (7, "5", "77", "BOX", 1, "2024-01-05 14:00:00", 9.00, None, "UK"),
        (8, "6", "77", "BOX", 1, "unknown", 9.00, "13047", "UK"),
        (9, "7", "77", "BOX", 1, "", 9.00, "13047", "UK"),
    ]
    return type_invoices(spark.createDataFrame(rows, INVOICE_LINES))


def test_parse_rules(spark):
    df = spark.createDataFrame(
        [("2024-02-29 10:11:12", "13085.0"), ("02/30/2024 10:00", "13085."), ("2024-13-01 00:00:00", "x1"),
         ("12/31/2023 23:59", " 42 "), (None, None), ("2024-01-01T10:00:00", "1.50"),
         ("  7 apples", "99999999999999999999")], "d string, c string")
    got = df.select(parse_invoice_ts("d").alias("t"), parse_customer_ref("c").alias("c"),
                    leading_integer("d").alias("n")).collect()
    assert got[0]["t"] == D(2024, 2, 29, 10, 11, 12) and got[0]["c"] == 13085
    assert got[1]["t"] is None and got[1]["c"] is None
    assert got[2]["t"] is None and got[2]["c"] is None
    assert got[3]["t"] == D(2023, 12, 31, 23, 59) and got[3]["c"] == 42
    assert got[4]["t"] is None and got[4]["c"] is None
    assert got[5]["t"] is None and got[5]["c"] is None
    assert got[6]["c"] is None and got[6]["n"] == 7


def test_clean_and_quarantine(spark):
    typed = lines(spark)
    kept = [r["source_order"] for r in etl.clean_invoices(typed).orderBy("source_order").collect()]
    assert kept == [1, 2, 3, 4]
    assert sorted(r["source_order"] for r in etl.unreadable_dates(typed).collect()) == [8, 9]


def test_dimensions_and_transactions(spark):
    clean = etl.clean_invoices(lines(spark))
    prods = etl.product_dimension(clean)
    got = [(r["product_id"], r["stock_code"], r["name"], r["base_price"])
           for r in prods.orderBy("product_id").collect()]
    assert got == [(1, "10", "£ TAG", 0.5), (2, "85123A", "CUP", 3.0), (3, "9", "Unknown", 1.0)]
    custs = etl.customer_dimension(clean)
    got = {r["source_customer_id"]: (r["customer_id"], r["name"], r["email"]) for r in custs.collect()}
    assert got == {17850: (1, "Customer 1", "user1@example.com"),
                   13047: (2, "Customer 2", "user2@example.com"),
                   12583: (3, "Customer 3", "user3@example.com")}
    tx = etl.build_transactions(clean, prods, custs)
    amounts = [float(r["amount"]) for r in tx.orderBy("transaction_id").collect()]
    assert amounts == [4.0, 4.0, 5.0, 1.5]
    newest = [r["transaction_id"] for r in etl.recent_transactions(tx, 2).collect()]
    assert newest == [4, 1]


def test_mode_ties_go_to_smallest_text(spark):
    rows = [(i, "1", "A1", d, 1, "2024-01-01 00:00:00", 1.0, "5", "UK")
            for i, d in enumerate(["b", "B", "b ", "B", "b", None, None, None], start=1)]
    clean = etl.clean_invoices(type_invoices(spark.createDataFrame(rows, INVOICE_LINES)))
    assert etl.product_dimension(clean).first()["name"] == "B"


def test_backfill_is_keyed_and_balanced(spark):
    codes = spark.range(3000).select(F.format_string("%06d", "id").alias("stock_code"))
    a = etl.backfill_attributes(codes, 42).repartition(7)
    b = etl.backfill_attributes(codes.coalesce(1), 42)
    assert sorted(a.collect()) == sorted(b.collect())
    other = etl.backfill_attributes(codes, 7)
    assert sorted(other.collect()) != sorted(b.collect())
    shares = {r["category"]: r["count"] / 3000 for r in b.groupBy("category").count().collect()}
    assert set(shares) == set(etl.PLACEHOLDER_CATEGORIES)
    assert all(abs(s - 0.2) <= 0.03 for s in shares.values())
    deciles = b.groupBy((F.col("stock") / 10).cast("int").alias("d")).count().collect()
    assert all(abs(r["count"] / 3000 - 0.1) <= 0.03 for r in deciles)
    lo, hi = b.agg(F.min("stock"), F.max("stock")).first()
    assert 0 <= lo and hi <= 99


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_ids_gapless_in_order(spark, parts):
    # keys with gaps and a skewed spread, in shuffled partitions
    df = spark.range(0, 5000).select((F.col("id") * F.col("id") % 99991 * 3).alias("k")).distinct()
    df = df.repartition(5)
    out = dense_ids(df, ["k"], "rid", start=10, partitions=parts).orderBy("k").collect()
    assert [r["rid"] for r in out] == list(range(10, 10 + len(out)))


def test_running_sum_matches_cumulative(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(200)], "k long, w double")
    out = running_sum(df.repartition(4), ["k"], "w", "cum", partitions=5).orderBy("k").collect()
    total = 0.0
    for r in out:
        total += r["w"]
        assert r["cum"] == pytest.approx(total)
