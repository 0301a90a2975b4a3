"""Demand forecasting: boosted trees, holdout error, forecasts and reorders.

One gradient-boosted regression model serves all products. A minimum of ten
rows per leaf keeps single extreme sales from being memorised.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.boosting import BoostedTrees, GBTRegressor
from tillwise.operators.features import FEATURES, TARGET, encode

# Confidence attached to every forecast of a sold product. It is a fixed
# number, not a measure of the model.
CONFIDENCE = 0.85
REORDER_BUFFER = 5
# Training rows that one task lays out for the fit.
TASK_ROWS = 250_000
# History values used by the reorder report when sales are ignored.
FIXED_HISTORY = {"day_of_week": 0, "month": 11, "lag_1": 5.0, "lag_7": 5.0, "rolling_mean_3": 5.0}
UNKNOWN_PRODUCT = "Unknown Product"


def _spread(rows: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """``rows`` in enough partitions that none has to hold many more than ``task_rows``.

    Compressed features take little room on disk, so a scan of them makes few,
    long tasks.
    """
    wanted = math.ceil(rows.count() / task_rows)
    return rows.repartition(wanted) if wanted > rows.rdd.getNumPartitions() else rows


def fit_forecaster(train: DataFrame, trees: int = 100, depth: int = 5, learning_rate: float = 0.1,
                   seed: int = 42, max_bins: int = 32, min_rows_per_leaf: int = 10) -> BoostedTrees:
    """Gradient-boosted regression trees with squared loss on the eight features.

    No step of the fit is random, so every ``seed`` gives the same model.
    """
    data = _spread(train.select(*[F.col(c).cast("double") for c in [*FEATURES, TARGET]])).persist()
    gbt = GBTRegressor(FEATURES, TARGET, trees, depth, learning_rate, max_bins, min_rows_per_leaf)
    try:
        return gbt.fit(data)
    finally:
        data.unpersist()


def predict(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """``rows`` with the unrounded ``prediction``."""
    return rows.withColumn("prediction", model.predict(*[F.col(c).cast("double") for c in FEATURES]))


def forecast_rmse(scored: DataFrame) -> DataFrame:
    """Row count and root mean squared error of unrounded predictions."""
    err = F.pow(F.col(TARGET).cast("double") - F.col("prediction"), 2)
    return scored.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                      F.sqrt(F.avg(err)).alias("rmse"))


def error_by_product(scored: DataFrame) -> DataFrame:
    """Rows, mean quantity and root mean squared error of unrounded predictions per product."""
    quantity = F.col(TARGET).cast("double")
    return scored.groupBy("product_id").agg(
        F.count("*").alias("rows"), F.avg(quantity).alias("mean_quantity"),
        F.sqrt(F.avg(F.pow(quantity - F.col("prediction"), 2))).alias("rmse"))


def baseline_rmse(train: DataFrame, test: DataFrame) -> DataFrame:
    """RMSE on ``test`` of always predicting the mean training quantity."""
    mean = train.agg(F.avg(F.col(TARGET).cast("double")).alias("_mean"))
    err = F.pow(F.col(TARGET).cast("double") - F.col("_mean"), 2)
    return test.join(F.broadcast(mean), how="inner").agg(F.sqrt(F.avg(err)).alias("baseline_rmse"))


def demand_units(prediction) -> F.Column:
    """Units from a raw prediction: rounded half to even, never negative."""
    return F.greatest(F.lit(0), F.bround(prediction, 0)).cast("long")


def forecast_demand(products: DataFrame, serving: DataFrame, model: BoostedTrees) -> DataFrame:
    """Next-sale forecast for every product (sold: model; never sold: 0)."""
    scored = predict(model, serving).select("product_id", "prediction")
    joined = products.select("product_id", "name").join(scored, "product_id", "left")
    sold = F.col("prediction").isNotNull()
    return joined.select(
        "product_id",
        F.when(sold, demand_units(F.col("prediction"))).otherwise(F.lit(0)).cast("long")
         .alias("predicted_sales"),
        F.when(sold, F.lit(CONFIDENCE)).otherwise(F.lit(0.0)).alias("confidence_score"),
        F.when(sold, F.col("name")).alias("name"))


def forecast_what_if(scenarios: DataFrame, products: DataFrame, serving: DataFrame,
                     model: BoostedTrees) -> DataFrame:
    """Forecast per price scenario with the base price replaced.

    A null or zero override keeps the base price; a negative one is used as
    given. Scenarios of unknown products give no row.
    """
    known = scenarios.join(products.select("product_id", "base_price"), "product_id")
    known = known.withColumn("price_used", F.coalesce(
        F.when(F.col("price_override") != 0, F.col("price_override")), F.col("base_price")))
    feats = serving.drop("base_price").withColumn("_sold", F.lit(True))
    rows = known.join(feats, "product_id", "left").withColumn(
        "_sold", F.coalesce(F.col("_sold"), F.lit(False)))
    scored = predict(model, rows.withColumn("base_price", F.col("price_used")))
    sold = F.col("_sold")
    return scored.select(
        "scenario_id", "product_id", "price_used",
        F.when(sold, demand_units(F.col("prediction"))).otherwise(F.lit(0)).cast("long")
         .alias("predicted_sales"),
        F.when(sold, F.lit(CONFIDENCE)).otherwise(F.lit(0.0)).alias("confidence_score"))


def _reorder(rows: DataFrame, demand) -> DataFrame:
    d = demand
    s = F.coalesce(F.col("stock"), F.lit(0))
    status = (F.when(s < d, F.lit("CRITICAL"))
              .when(s < d + REORDER_BUFFER, F.lit("LOW")))
    named = F.when(F.col("name").isNull() | (F.col("name") == ""), F.lit(UNKNOWN_PRODUCT)) \
        .otherwise(F.col("name"))
    out = rows.select("product_id", named.alias("name"), F.col("stock").cast("long").alias("stock"),
                      d.cast("long").alias("predicted_demand"), status.alias("status"),
                      (d + REORDER_BUFFER - s).cast("long").alias("order_quantity"))
    return out.filter(F.col("status").isNotNull())


def reorder_report(products: DataFrame, codes: DataFrame, model: BoostedTrees) -> DataFrame:
    """Products to reorder, scored with fixed history values (sales ignored)."""
    rows = encode(products, codes).withColumns(
        {k: F.lit(v) for k, v in FIXED_HISTORY.items()})
    scored = predict(model, rows)
    return _reorder(scored, demand_units(F.col("prediction")))


def reorder_report_with_history(products: DataFrame, serving: DataFrame,
                                model: BoostedTrees) -> DataFrame:
    """Products to reorder, each scored on its own recent sales (never sold: 0)."""
    scored = predict(model, serving).select("product_id", "prediction")
    rows = products.join(scored, "product_id", "left")
    d = F.when(F.col("prediction").isNotNull(), demand_units(F.col("prediction"))).otherwise(
        F.lit(0).cast("long"))
    return _reorder(rows, d)
