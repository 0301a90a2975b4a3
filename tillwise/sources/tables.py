"""Reading the store's Parquet tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.schemas import TABLES


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One store table from ``{folder}/{name}.parquet`` with its fixed schema.

    Column selection and filters applied later are pushed into the Parquet
    scan by the optimizer.
    """
    schema = TABLES[name]
    path = table_path(folder, name)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input table not found: {path}")
    return spark.read.schema(schema).parquet(path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it is missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def spread_rows(df: DataFrame, key: str) -> DataFrame:
    """Spread a scan over the cluster before CPU-heavy per-row work.

    A table stored as one large row group scans as a single task; then the
    rows are hash-partitioned on ``key`` (a unique column, so parts are even
    and no pre-sort is needed as for round-robin) to the session's
    parallelism. A scan that already has that many splits (the normal case
    for large tables) is returned unchanged, with no shuffle added.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key)
