"""Adding invoice exports to a store, and loading a store from files."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillwise.plans.etl import add_invoices, run_invoice_etl
from tillwise.plans.store import load_store_files
from tillwise.sources.csv import write_csv_table

STORE = ["products", "product_keys", "customers", "customer_keys", "transactions", "quarantine"]


def contents(spark, store, names=STORE):
    return {name: Counter(map(repr, map(tuple, spark.read.parquet(f"{store}/{name}").collect())))
            for name in names}


def test_exports_add_to_the_store(spark, data_root, scratch):
    path = f"{data_root}/sf0.001/invoice_lines.parquet"
    lines, store = spark.read.parquet(path), f"{scratch}/store"
    bounds = lines.select(F.percentile("source_order", F.array(F.lit(0.2), F.lit(0.6)))).first()[0]
    for i, bound in enumerate(bounds):
        lines.where(F.col("source_order") <= bound).write.parquet(f"{scratch}/export{i}")
    run_invoice_etl(spark, f"{scratch}/export0", store)
    first = spark.read.parquet(f"{store}/product_keys").collect()
    products = {r["product_id"]: r for r in spark.read.parquet(f"{store}/products").collect()}
    add_invoices(spark, f"{scratch}/export1", store)
    add_invoices(spark, path, store)
    grown = contents(spark, store)

    whole = f"{scratch}/whole"
    run_invoice_etl(spark, path, whole)
    rebuilt = contents(spark, whole)
    for name in ("customers", "customer_keys", "quarantine"):
        assert grown[name] == rebuilt[name]
    values = {}
    for name, folder in (("grown", store), ("whole", whole)):
        keys = spark.read.parquet(f"{folder}/product_keys")
        rows = keys.join(spark.read.parquet(f"{folder}/products"), "product_id")
        assert sorted(r[0] for r in keys.select("product_id").collect()) == list(
            range(1, keys.count() + 1))
        sold = spark.read.parquet(f"{folder}/transactions").join(keys, "product_id").drop("product_id")
        values[name] = (Counter(map(repr, rows.drop("product_id").collect())),
                        Counter(map(repr, sold.collect())))
    assert values["grown"] == values["whole"]
    # ids, categories and stock issued by the first load stay
    now = {r["product_id"]: r for r in spark.read.parquet(f"{store}/products").collect()}
    keys = {r["stock_code"]: r["product_id"] for r in spark.read.parquet(f"{store}/product_keys").collect()}
    for row in first:
        assert keys[row["stock_code"]] == row["product_id"]
        for column in ("category", "stock"):
            assert now[row["product_id"]][column] == products[row["product_id"]][column]

    add_invoices(spark, path, store)
    assert contents(spark, store) == grown


def test_a_broken_load_can_be_run_again(spark, data_root, scratch):
    path = f"{data_root}/sf0.001/invoice_lines.parquet"
    store = f"{scratch}/store"
    spark.read.parquet(path).where("source_order <= 2000").write.parquet(f"{scratch}/first")
    run_invoice_etl(spark, f"{scratch}/first", store)
    (record,) = os.listdir(f"{store}/loads")
    add_invoices(spark, path, store)
    done = contents(spark, store)
    for name in os.listdir(f"{store}/loads"):
        if name != record:
            # as if the load had stopped before its last step
            os.rename(f"{store}/loads/{name}/_SUCCESS", f"{store}/loads/{name}/_STOPPED")
    add_invoices(spark, path, store)
    assert contents(spark, store) == done


def test_files_load_whole_or_not_at_all(spark, scratch):
    products = spark.createDataFrame([(2, 'Mug, "blue"\nlarge', None, 2.5), (1, "", "Gift", None)],
                                     "id long, name string, category string, base_price double")
    customers = spark.createDataFrame([(" É@x ", "\\N", 7), (None, None, 8)],
                                      "email string, name string, id long")
    sales = spark.createDataFrame([(1, 7, 2, "2025-01-01 10:00:00", 3, 7.5), (2, 8, 1, None, None, None),
                                   (3, 9, 1, None, 1, 1.0), (4, 7, None, None, 1, 1.0)],
                                  "id long, customer_id long, product_id long, date string, "
                                  "quantity long, total_amount double")
    paths = [f"{scratch}/{name}" for name in ("products", "customers", "sales")]
    for table, path in zip((products, customers, sales), paths):
        write_csv_table(table, path)
    store = f"{scratch}/store"
    got = sorted(tuple(r) for r in load_store_files(spark, *paths, store).select(
        "transaction_id", "quantity", F.col("ts").cast("string"), "product_name", "customer_email").collect())
    assert got == [(1, 3, "2025-01-01 10:00:00", 'Mug, "blue"\nlarge', " É@x "), (2, None, None, "", None)]
    names = ["products", "customers", "transactions", "load_report"]
    before = contents(spark, store, names)
    assert spark.read.parquet(f"{store}/load_report").first()["orphans"] == 2
    assert {r["stock"] for r in spark.read.parquet(f"{store}/products").collect()} == {100}

    write_csv_table(sales.drop("quantity"), f"{scratch}/short")
    write_csv_table(sales.withColumn("quantity", F.lit("many")), f"{scratch}/unreadable")
    for bad in ("absent", "short", "unreadable"):
        with pytest.raises(Exception):
            load_store_files(spark, *paths[:2], f"{scratch}/{bad}", store)
        assert contents(spark, store, names) == before
