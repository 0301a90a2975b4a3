"""Segmentation jobs over a folder of store tables.

``train_segmentation`` fits and publishes the bundle; the scoring jobs use
the live bundle of the job store and train one first when none exists.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import segmentation as seg
from tillwise.plans.bundle import BundleStore, load_segmentation, save_segmentation
from tillwise.session import store_for
from tillwise.sources.tables import read_table

# Above this many customers the training job reports the sampled silhouette.
EXACT_SILHOUETTE_MAX = 5000


def bundle_store(spark: SparkSession, tables_dir: str) -> BundleStore:
    return BundleStore(spark, store_for(spark, tables_dir, "models"))


def _purchases(spark, d):
    return read_table(spark, d, "purchases")


def rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM per customer as the segmentation model is trained on."""
    return seg.rfm(_purchases(spark, tables_dir))


def serving_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring-time RFM with recency 0."""
    return seg.serving_rfm(_purchases(spark, tables_dir))


def rfm_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scored RFM with population deviations."""
    r = seg.rfm(_purchases(spark, tables_dir))
    return seg.scale(r, seg.fit_scaler(r))


def _fit(spark, tables_dir, restarts=10):
    r = seg.rfm(_purchases(spark, tables_dir)).persist()
    scaler = seg.fit_scaler(r)
    scaled = seg.scale(r, scaler).persist()
    clustering = seg.fit_clusters(scaled, r, k=3, restarts=restarts, seed=42)
    return r, scaler, scaled, clustering


def fit_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-of-ten k-means assignment with centre coordinates."""
    _, _, scaled, clustering = _fit(spark, tables_dir)
    return seg.assign_clusters(scaled, clustering).select(
        "customer_id", "cluster", "centre_recency", "centre_frequency", "centre_monetary")


def silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact silhouette of the fitted clustering."""
    _, _, scaled, clustering = _fit(spark, tables_dir)
    return seg.silhouette(seg.assign_clusters(scaled, clustering))


def silhouette_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled silhouette estimate of the fitted clustering."""
    _, _, scaled, clustering = _fit(spark, tables_dir)
    return seg.silhouette_sampled(seg.assign_clusters(scaled, clustering))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean spend and VIP flag per fitted cluster."""
    r, _, scaled, clustering = _fit(spark, tables_dir)
    return seg.cluster_profile(seg.assign_clusters(scaled, clustering), r)


def run_train_segmentation(spark: SparkSession, purchases: DataFrame, store: BundleStore,
                           restarts: int = 10, live: bool = True) -> tuple[DataFrame, dict]:
    """Fit RFM scaling and clusters, score the silhouette, publish the bundle.

    The silhouette is exact up to ``EXACT_SILHOUETTE_MAX`` customers and
    estimated from that many anchors beyond. Returns the per-customer result
    and the manifest entry. With ``live=False`` the bundle is saved but not used.
    """
    r = seg.rfm(purchases).persist()
    scaler = seg.fit_scaler(r)
    scaled = seg.scale(r, scaler).persist()
    clustering = seg.fit_clusters(scaled, r, k=3, restarts=restarts, seed=42)
    assigned = seg.assign_clusters(scaled, clustering).persist()
    # every customer is an anchor up to EXACT_SILHOUETTE_MAX, so the score is
    # exact there and a hash-chosen sample beyond
    score = seg.silhouette_sampled(assigned, anchors=EXACT_SILHOUETTE_MAX).select(
        "mean_silhouette_estimate").first()
    value = None if score is None or score[0] is None else float(score[0])
    entry = save_segmentation(store, scaler, clustering, value)
    store.publish(live, segmentation=entry)
    out = assigned.select("customer_id", "cluster").join(r, "customer_id").select(
        "customer_id", "recency", "frequency", "monetary", "cluster",
        (F.col("cluster") == F.lit(clustering.vip)).alias("is_vip"))
    return out, entry


def train_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole segmentation training job on a folder's purchases."""
    out, _ = run_train_segmentation(spark, _purchases(spark, tables_dir),
                                    bundle_store(spark, tables_dir))
    return out


def live_segmentation(spark: SparkSession, tables_dir: str):
    """Scaler and clustering of the live bundle, training one when missing."""
    store = bundle_store(spark, tables_dir)
    _, manifest = store.live()
    if not manifest or "segmentation" not in manifest:
        run_train_segmentation(spark, _purchases(spark, tables_dir), store)
        _, manifest = store.live()
    return load_segmentation(spark, manifest["segmentation"])


def segment_customers(spark: SparkSession, tables_dir: str, true_recency: bool = False) -> DataFrame:
    """Segment label of every customer with sales, from the live bundle."""
    scaler, clustering = live_segmentation(spark, tables_dir)
    p = _purchases(spark, tables_dir)
    values = seg.rfm(p) if true_recency else seg.serving_rfm(p)
    return seg.segment_customers(values, scaler, clustering)


def vip_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in the VIP cluster with true recency, from the live bundle."""
    scaler, clustering = live_segmentation(spark, tables_dir)
    return seg.vip_customers(seg.rfm(_purchases(spark, tables_dir)), scaler, clustering)


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and mean RFM per segment label of the live bundle (true recency)."""
    return seg.segment_summary(segment_customers(spark, tables_dir, true_recency=True))


def segment_migration(spark: SparkSession, tables_dir: str, cutoff: datetime | None = None
                      ) -> DataFrame:
    """Customers whose segment changed since ``cutoff``, by default the newest sale's 1 January.

    One model is trained on the purchases before it and one on all of them. Both
    are saved as pinned versions, so the live one stays in use.
    """
    purchases = _purchases(spark, tables_dir)
    newest = purchases.agg(F.max("ts")).first()[0]
    cutoff = cutoff or (datetime(newest.year, 1, 1) if newest else datetime.max)
    store = bundle_store(spark, tables_dir)
    labels = []
    for known in (purchases.where(F.col("ts") < F.lit(cutoff)), purchases):
        values = seg.serving_rfm(known)
        if values.isEmpty():
            labels.append(values.withColumn("segment", F.lit(seg.REGULAR)))
            continue
        _, entry = run_train_segmentation(spark, known, store, live=False)
        labels.append(seg.segment_customers(values, *load_segmentation(spark, entry)))
    return seg.segment_changes(*labels)


def refresh_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every customer's current segment into the job store's customers table."""
    customers = seg.current_segments(read_table(spark, tables_dir, "customers"),
                                     segment_customers(spark, tables_dir))
    path = f"{store_for(spark, tables_dir, 'refresh_segments')}/customers"
    customers.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
