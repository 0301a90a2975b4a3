"""Demand feature jobs over a folder of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import features as feat
from tillwise.operators.sales import enrich_sales
from tillwise.sources.tables import read_table


def _pp(spark: SparkSession, d: str):
    return read_table(spark, d, "purchases"), read_table(spark, d, "products")


def demand_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per product and exact sale time."""
    p, pr = _pp(spark, tables_dir)
    return feat.demand_series(enrich_sales(p, pr), "timestamp")


def demand_series_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units per product and calendar day."""
    p, pr = _pp(spark, tables_dir)
    return feat.demand_series(enrich_sales(p, pr), "day")


def sales_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity one and seven rows earlier in each product's series."""
    p, pr = _pp(spark, tables_dir)
    s = feat.add_history_features(feat.demand_series(enrich_sales(p, pr)), (1, 7), 3, True)
    return s.select("product_id", "ts", "quantity", "lag_1", "lag_7")


def rolling_mean(spark: SparkSession, tables_dir: str, include_current: bool = True) -> DataFrame:
    """Three-row rolling mean of quantity per product."""
    p, pr = _pp(spark, tables_dir)
    s = feat.add_history_features(feat.demand_series(enrich_sales(p, pr)), (), 3, include_current)
    return s.select("product_id", "ts", "quantity", "rolling_mean_3")


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with the rolling mean including the current row."""
    return feat.training_set(*_pp(spark, tables_dir), "timestamp", True)[0]


def training_set_no_leak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with the rolling mean over the three earlier rows."""
    return feat.training_set(*_pp(spark, tables_dir), "timestamp", False)[0]


def training_set_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows built from units per product and calendar day."""
    return feat.training_set(*_pp(spark, tables_dir), "day", True)[0]


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category codes fitted on the training rows."""
    return feat.training_set(*_pp(spark, tables_dir), "timestamp", True)[1]


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split flag of every training row."""
    rows = feat.training_set(*_pp(spark, tables_dir), "timestamp", True)[0]
    return feat.holdout_split(rows).select("product_id", "ts", "is_test")


def last_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest seven sales of every product."""
    return feat.last_sales(*_pp(spark, tables_dir))


def serving_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring features per product, with codes fitted on the training rows."""
    p, pr = _pp(spark, tables_dir)
    codes = feat.training_set(p, pr, "timestamp", True)[1]
    return feat.serving_features(p, pr, codes)
