"""Versioned model bundles on shared storage.

A bundle version is a manifest naming immutable part folders (segmentation:
scaler statistics and centres; forecasting: category encoder and
regressor). Parts are written first, each to a new folder; the manifest is
written last as a one-row table, and a version counts only once Spark has
committed it (its ``_SUCCESS`` marker exists). The live bundle is the newest
committed version, read from storage, so it survives restarts, and a failed
or skipped retrain leaves the previous version live. Pinned versions are kept for
comparisons and never go live.
"""

from __future__ import annotations

import json
import time
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.boosting import BoostedTrees, Tree
from tillwise.operators.segmentation import Clustering, Scaler


PINNED = "pinned-"


class BundleStore:
    """Model bundles under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[str]:
        """Committed versions that were or are live, oldest first."""
        p, fs = self._fs(f"{self.root}/versions")
        if not fs.exists(p):
            return []
        names = []
        for st in fs.listStatus(p):
            if st.isDirectory():
                path = st.getPath()
                marker, _ = self._fs(f"{path.toString()}/_SUCCESS")
                if fs.exists(marker) and not path.getName().startswith(PINNED):
                    names.append(path.getName())
        return sorted(names)

    def manifest(self, version: str) -> dict:
        row = self.spark.read.json(f"{self.root}/versions/{version}").first()
        return json.loads(row["manifest"])

    def live(self) -> tuple[str, dict] | tuple[None, None]:
        """The newest committed version and its manifest."""
        vs = self.versions()
        if not vs:
            return None, None
        return vs[-1], self.manifest(vs[-1])

    def new_part(self, kind: str) -> str:
        return f"{self.root}/parts/{kind}-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def publish(self, live: bool = True, **parts) -> str:
        """Commit a new version: the live manifest with ``parts`` replaced.

        With ``live=False`` it is a pinned version and the live one stays as it is.
        """
        _, current = self.live()
        manifest = dict(current or {})
        manifest.update(parts)
        version = f"{'v' if live else PINNED}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (self.spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string")
         .coalesce(1).write.mode("errorifexists").json(f"{self.root}/versions/{version}"))
        return version


# --- segmentation part ----------------------------------------------------------

def save_segmentation(store: BundleStore, scaler: Scaler, clustering: Clustering,
                      silhouette: float | None = None) -> dict:
    """Write scaler statistics and centres to a new part; return its manifest entry."""
    spark = store.spark
    path = store.new_part("segmentation")
    spark.createDataFrame(
        [(c, m, s) for c, m, s in zip(["recency", "frequency", "monetary"], scaler.means, scaler.sds)],
        "feature string, mean double, sd double").coalesce(1).write.parquet(f"{path}/scaler")
    vip = clustering.vip
    rows = [(j, float(c[0]), float(c[1]), float(c[2]),
             float(clustering.mean_monetary[j]) if clustering.mean_monetary else None, j == vip)
            for j, c in enumerate(clustering.centres)]
    spark.createDataFrame(rows, "cluster int, recency double, frequency double, monetary double, "
                                "mean_monetary double, is_vip boolean").coalesce(1).write.parquet(
        f"{path}/centres")
    return {"path": path, "vip_cluster": vip, "silhouette": silhouette, "cost": clustering.cost,
            "seed": clustering.seed}


def load_segmentation(spark: SparkSession, entry: dict) -> tuple[Scaler, Clustering]:
    """Read a segmentation part back (three scaler rows and k centres)."""
    path = entry["path"]
    stats = {r["feature"]: r for r in spark.read.parquet(f"{path}/scaler").collect()}
    feats = ["recency", "frequency", "monetary"]
    scaler = Scaler([stats[f]["mean"] for f in feats], [stats[f]["sd"] for f in feats])
    cen = sorted(spark.read.parquet(f"{path}/centres").collect(), key=lambda r: r["cluster"])
    clustering = Clustering([[r["recency"], r["frequency"], r["monetary"]] for r in cen],
                            entry.get("cost", float("nan")), entry.get("seed", -1), -1,
                            [r["mean_monetary"] for r in cen])
    return scaler, clustering


# --- forecasting part -------------------------------------------------------------

def save_forecaster(store: BundleStore, codes: DataFrame, model: BoostedTrees,
                    info: dict | None = None) -> dict:
    """Write the category encoder and regressor together to a new part."""
    path = store.new_part("forecast")
    codes.select("category", "code").coalesce(1).write.parquet(f"{path}/encoder")
    # one row per tree, and as the first the mean that they are added to
    trees = [(0, [], [], [float(model.mean)])] + [
        (i, t.features.tolist(), t.cuts.tolist(), t.leaves.tolist()) for i, t in enumerate(model.trees, 1)]
    store.spark.createDataFrame(
        trees, "number int, features array<int>, cuts array<double>, leaves array<double>").coalesce(
        1).write.parquet(f"{path}/regressor")
    entry = {"path": path}
    entry.update(info or {})
    return entry


def load_forecaster(spark: SparkSession, entry: dict) -> tuple[DataFrame, BoostedTrees]:
    path = entry["path"]
    codes = spark.read.parquet(f"{path}/encoder").select("category", F.col("code").cast("int"))
    mean, *trees = sorted(spark.read.parquet(f"{path}/regressor").collect(), key=lambda r: r["number"])
    return codes, BoostedTrees(mean["leaves"][0], [
        Tree(np.array(t["features"]), np.array(t["cuts"]), np.array(t["leaves"])) for t in trees])
