"""Session helpers: building a session and finding shared storage.

Jobs never choose machine-local folders on a cluster. Lineage cuts and job
outputs go under the shared folder named by ``spark.checkpoint.dir``; only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "tillwise.store.dir"
# Layout version of the job store; a new layout never reads an older one.
STORE_LAYOUT = "layout-4"


def build_session(app: str = "tillwise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings the jobs are written for.

    AQE re-plans joins at run time (broadcasting a side only when its
    materialised size is below the threshold, splitting skewed partitions
    otherwise); the session time zone is UTC so event-time casts are stable.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    when neither is set and the session runs in local mode does it create a
    temporary folder and register it; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    folder = tempfile.mkdtemp(prefix="tillwise-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def store_root(spark: SparkSession) -> str:
    """Root folder for job outputs, model bundles and stream state.

    ``tillwise.store.dir`` when set, otherwise a ``tillwise`` folder beside
    the checkpoints (which is shared storage on a cluster).
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_root(spark).rstrip("/")
    # the context appends a random subfolder to the configured checkpoint dir;
    # keep job outputs stable across sessions by going one level up
    parent = root.rsplit("/", 1)[0] if "/" in root else root
    return f"{parent}/tillwise-store"


def store_for(spark: SparkSession, source_dir: str, job: str) -> str:
    """Output folder of one job run against one folder of source tables."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{store_root(spark)}/{STORE_LAYOUT}/{digest}/{job}"


_SCRATCH = threading.local()


@contextmanager
def scratch_tables(spark: SparkSession):
    """Delete, on exit, the lineage-cut tables that :func:`materialize` wrote inside.

    For jobs whose results are fully written before they return: only the
    folders this run created are removed, nothing else.
    """
    made: list[str] = []
    stack = getattr(_SCRATCH, "stack", None)
    if stack is None:
        stack = _SCRATCH.stack = []
    stack.append(made)
    try:
        yield
    finally:
        stack.pop()
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(conf).delete(hpath, True)


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but columnar and compressed; the
    written table is the recovery point when an executor is lost. Inside
    :func:`scratch_tables` the table is removed when the block ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tillwise-{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    stack = getattr(_SCRATCH, "stack", None)
    if stack:
        stack[-1].append(path)
    return spark.read.parquet(path)
