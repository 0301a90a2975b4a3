"""Forecasting jobs over a folder of store tables.

Training jobs publish the category encoder and the regressor together as
the forecasting part of a bundle version; scoring jobs read the live
version (training one first when the store has none).
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import features as feat
from tillwise.operators import forecasting as fc
from tillwise.operators import weekly
from tillwise.operators.dashboard import latest_sale_day
from tillwise.operators.ranges import DemandRanges
from tillwise.plans.bundle import (BundleStore, load_forecaster, load_segmentation,
                                   save_forecaster, save_segmentation)
from tillwise.plans.segmentation import bundle_store, live_segmentation
from tillwise.session import scratch_tables, store_for
from tillwise.sources.tables import read_table

LOG = logging.getLogger(__name__)

# Settings of the offline model and of the smaller model refitted on demand.
TRAIN_SETTINGS = {"trees": 100, "depth": 5, "learning_rate": 0.1, "seed": 42}
RETRAIN_SETTINGS = {"trees": 50, "depth": 3, "learning_rate": 0.1, "seed": 42}


def _pp(spark: SparkSession, d: str):
    return read_table(spark, d, "purchases"), read_table(spark, d, "products")


def _split_fit(rows: DataFrame):
    split = feat.holdout_split(rows).persist()
    train = split.filter(~F.col("is_test"))
    test = split.filter(F.col("is_test"))
    model = fc.fit_forecaster(train, **TRAIN_SETTINGS)
    return split, train, test, model


def fit_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows with the prediction of the model fitted on the training side."""
    rows, _ = feat.training_set(*_pp(spark, tables_dir))
    _, _, test, model = _split_fit(rows)
    return fc.predict(model, test).select("product_id", "ts", "quantity", "prediction")


def forecast_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout row count and RMSE of the fitted model."""
    return fc.forecast_rmse(fit_forecaster(spark, tables_dir))


def forecast_error_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of the fitted model per product."""
    return fc.error_by_product(fit_forecaster(spark, tables_dir))


def forecast_week(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """Expected units per product and day for the week after ``as_of``, by default the newest sale's day.

    Also writes how far off the same forecast was for the last known week, beside
    the error of repeating the week before, to ``error`` in the job store.
    """
    purchases, products = _pp(spark, tables_dir)
    as_of = as_of or latest_sale_day(purchases).first()["as_of"]
    if as_of is None:
        return weekly.forecast_week(purchases, products.limit(0), date.today())
    weekly.week_error(purchases, products, as_of).write.mode("overwrite").parquet(
        f"{store_for(spark, tables_dir, 'forecast_week')}/error")
    return weekly.forecast_week(purchases, products, as_of)


def run_train_forecaster(spark: SparkSession, purchases: DataFrame, products: DataFrame,
                         store: BundleStore, include_current: bool = True,
                         live: bool = True) -> DataFrame:
    """Features, 80/20 split, boosted trees, holdout RMSE; save encoder and model as a version."""
    with scratch_tables(spark):
        return _train(spark, purchases, products, store, include_current, live)


def _train(spark, purchases, products, store, include_current, live):
    rows, codes = feat.training_set(purchases, products, "timestamp", include_current)
    split, train, test, model = _split_fit(rows)
    scored = fc.predict(model, test)
    counts = split.agg(F.count_if(~F.col("is_test")).cast("long").alias("train_rows"),
                       F.count_if(F.col("is_test")).cast("long").alias("test_rows"))
    err = fc.forecast_rmse(scored).select("rmse")
    base = fc.baseline_rmse(train, test)
    result = counts.join(err, how="inner").join(base, how="inner")
    report = result.first()
    entry = save_forecaster(store, codes, model,
                            {"settings": TRAIN_SETTINGS, "include_current": include_current,
                             "rmse": report["rmse"], "baseline_rmse": report["baseline_rmse"],
                             "train_rows": report["train_rows"]})
    store.publish(live, forecast=entry)
    split.unpersist()
    return spark.createDataFrame([tuple(report)], result.schema)


def train_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole forecast training job (rolling mean includes the current row)."""
    return run_train_forecaster(spark, *_pp(spark, tables_dir), bundle_store(spark, tables_dir),
                                include_current=True)


def train_forecaster_no_leak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast training job with the rolling mean over earlier rows only.

    It measures the forecasts; the model is saved, but the live one stays in use.
    """
    return run_train_forecaster(spark, *_pp(spark, tables_dir), bundle_store(spark, tables_dir),
                                include_current=False, live=False)


def run_retrain_forecaster(spark: SparkSession, purchases: DataFrame, products: DataFrame,
                           store: BundleStore) -> DataFrame:
    """Refit encoder and the smaller model on all rows; swap the live pair at once.

    The new pair is written as a new part and becomes live only when the
    manifest commits. An empty training set or a failed fit keeps the live
    bundle as it is.
    """
    with scratch_tables(spark):
        return _retrain(spark, purchases, products, store)


def _retrain(spark, purchases, products, store):
    rows, codes = feat.training_set(purchases, products)
    rows = rows.persist()
    n = rows.count()
    status = "kept"
    if n > 0:
        try:
            model = fc.fit_forecaster(rows, **RETRAIN_SETTINGS)
            entry = save_forecaster(store, codes, model,
                                    {"settings": RETRAIN_SETTINGS, "train_rows": n})
            store.publish(forecast=entry)
            status = "retrained"
        except Exception:  # the live bundle stays in place on any failure
            LOG.exception("refitting the forecaster failed; the live model stays")
    rows.unpersist()
    return spark.createDataFrame([(status, n)], "status string, train_rows long")


def retrain_forecaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the forecaster on a folder's current sales."""
    return run_retrain_forecaster(spark, *_pp(spark, tables_dir), bundle_store(spark, tables_dir))


def live_forecaster(spark: SparkSession, tables_dir: str):
    """Encoder and regressor of the live bundle, training them when missing."""
    store = bundle_store(spark, tables_dir)
    _, manifest = store.live()
    if not manifest or "forecast" not in manifest:
        run_train_forecaster(spark, *_pp(spark, tables_dir), store)
        _, manifest = store.live()
    return load_forecaster(spark, manifest["forecast"])


def forecast_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-sale demand forecast for every product with the live model."""
    codes, model = live_forecaster(spark, tables_dir)
    p, pr = _pp(spark, tables_dir)
    return fc.forecast_demand(pr, feat.serving_features(p, pr, codes), model)


def forecast_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand forecast per price scenario."""
    codes, model = live_forecaster(spark, tables_dir)
    p, pr = _pp(spark, tables_dir)
    scen = read_table(spark, tables_dir, "price_scenarios")
    return fc.forecast_what_if(scen, pr, feat.serving_features(p, pr, codes), model)


def reorder_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder report with fixed history values."""
    codes, model = live_forecaster(spark, tables_dir)
    return fc.reorder_report(read_table(spark, tables_dir, "products"), codes, model)


def reorder_report_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder report scored on each product's recent sales."""
    codes, model = live_forecaster(spark, tables_dir)
    p, pr = _pp(spark, tables_dir)
    return fc.reorder_report_with_history(pr, feat.serving_features(p, pr, codes), model)


def forecast_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range forecast for every held-out row, learned from the other training rows.

    Also writes the range of every product's next sale, and the share of held-out
    quantities that lie in their range.
    """
    with scratch_tables(spark):
        p, pr = _pp(spark, tables_dir)
        rows, codes = feat.training_set(p, pr, "timestamp", False)
        split = feat.holdout_split(rows)
        ranges = DemandRanges(split.where(~F.col("is_test")))
        out = store_for(spark, tables_dir, "forecast_range")
        ranges.of(split.where("is_test")).select("product_id", "ts", "quantity", "low", "high").write.mode(
            "overwrite").parquet(f"{out}/holdout")
        held_out = spark.read.parquet(f"{out}/holdout")
        held_out.agg(F.count("*").alias("n_rows"), F.avg(F.col("quantity").between(
            F.col("low"), F.col("high")).cast("int")).alias("share_inside"), F.avg(
            F.col("high") - F.col("low")).alias("mean_width")).write.mode("overwrite").parquet(f"{out}/report")
        ranges.of(feat.serving_features(p, pr, codes)).select("product_id", "low", "high").write.mode(
            "overwrite").parquet(f"{out}/next_sale")
        return held_out


def save_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the live models as one new bundle version and check what was saved.

    One row per component with the new version, its part folder and whether
    the component read back equals the one in memory (centres and scaler
    equal; regressor predictions on the training rows equal).
    """
    store = bundle_store(spark, tables_dir)
    segments, forecaster = live_segmentation(spark, tables_dir), live_forecaster(spark, tables_dir)
    _, live = store.live()
    version = store.publish(
        segmentation=save_segmentation(store, *segments, live["segmentation"].get("silhouette")),
        forecast=live["forecast"] | save_forecaster(store, *forecaster))
    rows, _ = feat.training_set(*_pp(spark, tables_dir))
    return verify_models(store, version, segments, forecaster, rows)


def verify_models(store: BundleStore, version: str, segments, forecaster,
                  rows: DataFrame) -> DataFrame:
    """Whether each saved component of ``version`` equals the given one, compared on ``rows``."""
    manifest = store.manifest(version)
    (scaler, clustering), (codes, model) = segments, forecaster
    scaler2, clustering2 = load_segmentation(store.spark, manifest["segmentation"])
    codes2, model2 = load_forecaster(store.spark, manifest["forecast"])
    both = fc.predict(model2, fc.predict(model, rows).withColumnRenamed("prediction", "_given")
                      .select(*rows.columns, "_given"))
    same_pred = both.where(~F.col("prediction").eqNullSafe(F.col("_given"))).isEmpty()
    same_codes = codes.exceptAll(codes2).isEmpty() and codes2.exceptAll(codes).isEmpty()
    segment_part, forecast_part = manifest["segmentation"]["path"], manifest["forecast"]["path"]
    checks = [
        ("scaler", segment_part, scaler2.means == scaler.means and scaler2.sds == scaler.sds),
        ("centres", segment_part, clustering2.centres == clustering.centres),
        ("vip_cluster", segment_part, clustering2.vip == clustering.vip),
        ("encoder", forecast_part, same_codes),
        ("regressor", forecast_part, same_pred),
    ]
    return store.spark.createDataFrame([(c, version, p, ok) for c, p, ok in checks],
                                       "component string, version string, path string, verified boolean")
