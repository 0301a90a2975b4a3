"""CSV, JDBC and invoice-export sources and the table loading jobs."""

import datetime as dt

import pytest

from tillwise.operators import sales as sales_ops
from tillwise.plans import etl as etl_jobs
from tillwise.plans import store
from tillwise.schemas import CUSTOMERS, PRODUCTS, PURCHASES
from tillwise.sources.csv import read_csv_table, write_csv_table
from tillwise.sources.invoices import CSV_COLUMNS, read_invoices

D = dt.datetime
DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def tricky_products(spark):
    rows = [(1, None, "Home", 1.5, None), (2, "", None, 0.1 + 0.2, 3),
            (3, 'a "quoted", text\nover two lines', "Gift", -1e-300, -4),
            (4, " lead", "Ø£È", 2.0, 5), (5, '""', ",", None, 0)]
    return spark.createDataFrame(rows, PRODUCTS)


def test_csv_round_trip(spark, scratch):
    df = tricky_products(spark)
    write_csv_table(df, scratch + "/p")
    assert sorted(read_csv_table(spark, scratch + "/p", PRODUCTS).collect()) == sorted(df.collect())
    with pytest.raises(FileNotFoundError):
        read_csv_table(spark, scratch + "/missing", PRODUCTS)


def test_csv_texts_that_look_like_nulls(spark, scratch):
    names = ["\\N", "\\\\N", "\\", None, "", "a\\N"]
    df = spark.createDataFrame([(i, n, None, 1.0, 1) for i, n in enumerate(names)], PRODUCTS)
    write_csv_table(df, scratch + "/p")
    got = {r["product_id"]: r["name"] for r in read_csv_table(spark, scratch + "/p", PRODUCTS).collect()}
    assert [got[i] for i in range(len(names))] == names


def test_csv_columns_are_found_by_name(spark, scratch):
    df = tricky_products(spark)
    write_csv_table(df, scratch + "/p", df.columns[::-1])
    assert sorted(read_csv_table(spark, scratch + "/p", PRODUCTS).collect()) == sorted(df.collect())
    write_csv_table(df.drop("stock"), scratch + "/short")
    with pytest.raises(ValueError, match="stock"):
        read_csv_table(spark, scratch + "/short", PRODUCTS)


def test_export_skips_empty_sales(spark, scratch):
    p = tricky_products(spark)
    # a made-up customer account
    c = spark.createDataFrame([(1, "Ann", "A@X.COM ", "New")], CUSTOMERS)
    s = spark.createDataFrame([(1, 1, 1, D(2024, 1, 1, 9, 30, 0, 250000), 2, 3.5)], PURCHASES)
    first = {r["table"]: (r["rows_written"], r["skipped"])
             for r in store.run_export_snapshot(spark, p, c, s, scratch).collect()}
    assert first == {"products": (5, False), "customers": (1, False), "transactions": (1, False)}
    again = {r["table"]: (r["rows_written"], r["skipped"])
             for r in store.run_export_snapshot(spark, p, c, s.filter("false"), scratch).collect()}
    assert again["transactions"] == (0, True)
    kept = read_csv_table(spark, scratch + "/transactions", PURCHASES).collect()
    assert kept == s.collect()
    assert read_csv_table(spark, scratch + "/customers", CUSTOMERS).collect() == c.collect()


def test_load_tables_replaces_and_drops_orphans(spark, scratch):
    p = spark.createDataFrame([(1, "A", None, 1.0, 1)], PRODUCTS)
    c = spark.createDataFrame([(1, None, None, "New")], CUSTOMERS)
    s = spark.createDataFrame([(1, 1, 1, D(2024, 1, 1), 1, 1.23456), (2, 2, 1, D(2024, 1, 1), 1, 1.0),
                               (3, 1, None, D(2024, 1, 1), 1, 1.0), (4, None, 7, None, None, None)],
                              PURCHASES)
    for _ in range(2):
        loaded = store.run_load_tables(spark, p, c, s, scratch)
    rows = loaded.collect()
    assert [r["transaction_id"] for r in rows] == [1] and float(rows[0]["amount"]) == 1.2346
    assert spark.read.parquet(scratch + "/products").count() == 1
    assert spark.read.parquet(scratch + "/load_report").first()["orphans"] == 3
    assert spark.read.parquet(scratch + "/customers").first()["name"] is None


def test_conform_accepts_other_spellings(spark):
    raw = spark.createDataFrame([(5, 1, 2, "2024-01-01 10:00:00", 3, 9.99)],
                                "id long, customer_id long, product_id long, date string, quantity long, "
                                "total_amount double")
    row = sales_ops.conform_purchases(raw).first()
    assert row["transaction_id"] == 5 and row["ts"] == D(2024, 1, 1, 10) and float(row["amount"]) == 9.99
    prods = sales_ops.conform_products(spark.createDataFrame([(1, "x", None, 2.0)],
                                                             "id long, name string, category string, base_price double"))
    assert prods.first()["stock"] == 100
    custs = sales_ops.conform_customers(spark.createDataFrame([(1, "n", "e")], "id long, name string, email string"))
    assert custs.first()["segment"] == "New"


def test_invoice_csv_export(spark, scratch):
    # a made-up Latin-1 export with a header, quotes and a bad date
    text = ("Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
            '1,85123A,"MUG, £ RED",2,2024-01-03 09:00:00,2.0,17850.0,United Kingdom\n'
            "2,10,TAG,3,01/04/2024 12:00,0.5,12583,France\n"
            "3,10,TAG,3,soon,0.5,12583,France\n")
    with open(scratch + "/inv.csv", "wb") as f:
        f.write(text.encode("latin-1"))
    rows = read_invoices(spark, scratch + "/inv.csv", fmt="csv").orderBy("source_order").collect()
    assert [r["source_order"] for r in rows] == [1, 2, 3]
    assert rows[0]["description"] == "MUG, £ RED" and rows[0]["customer_id"] == 17850
    assert rows[1]["invoice_ts"] == D(2024, 1, 4, 12) and rows[2]["invoice_ts"] is None
    with pytest.raises(FileNotFoundError):
        read_invoices(spark, scratch + "/none.csv", fmt="csv")
    tx = etl_jobs.run_invoice_etl(spark, scratch + "/inv.csv", scratch + "/etl", fmt="csv")
    assert sorted(r["transaction_id"] for r in tx.collect()) == [1, 2]
    assert spark.read.parquet(scratch + "/etl/quarantine").count() == 1
    assert set(CSV_COLUMNS.values()) >= {"stock_code", "customer_ref"}


def test_invoice_csv_with_reordered_columns_and_line_breaks(spark, scratch):
    # a made-up export
    text = ('Quantity,Invoice,StockCode,Description,InvoiceDate,Price,Customer ID,Country\n'
            '6,77,85123A,"MUG\nRED",2024-01-03 09:00:00,2.0,17850,France\n'
            '1,78,10,TAG,2024-01-03 10:00:00,0.5,17850,France\n')
    with open(scratch + "/inv.csv", "w") as f:
        f.write(text)
    rows = read_invoices(spark, scratch + "/inv.csv", fmt="csv").orderBy("source_order").collect()
    assert [(r["invoice_no"], r["quantity"], r["description"]) for r in rows] == [
        ("77", 6, "MUG\nRED"), ("78", 1, "TAG")]
