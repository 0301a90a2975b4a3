"""Shared test helpers: DuckDB runs of the reference SQL and row normalisation."""

import math
from decimal import Decimal

import duckdb

STORE_TABLES = ["invoice_lines", "products", "customers", "purchases", "checkouts",
                "stock_updates", "cart_events", "scans", "price_scenarios"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return sorted(repr(tuple(norm(x) for x in r)) for r in df.collect())


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in STORE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted(repr(tuple(norm(x) for x in r)) for r in con.sql(sql).fetchall())
