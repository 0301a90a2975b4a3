"""Header CSV files for interchange with other tools.

Writer and reader share one set of options so a written table reads back
exactly: RFC 4180 quoting (a quote inside a value is doubled), UTF-8, a
null written as ``\\N`` and an empty text as ``""`` (Spark's reader cannot
tell an empty field from ``""``), and times in one fixed layout. A text that
starts with a backslash gets a second one, so no text looks like a null.
Columns are matched by their header names, in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwise.sources.tables import path_exists

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "\\N",
    "multiLine": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_by_header(spark: SparkSession, path: str, schema: T.StructType,
                   options: dict[str, str], optional: Sequence[str] = ()) -> DataFrame:
    """Header CSV files with the columns of ``schema``, found by name.

    A missing column that is not ``optional`` is an error, and so is a file whose header differs from
    the others. Columns that ``schema`` does not name are kept as text.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"CSV table not found: {path}")
    reader = spark.read.options(**options).option("header", "true").option("enforceSchema", "false")
    header = reader.csv(path).columns
    missing = [name for name in schema.names if name not in header and name not in optional]
    if missing:
        raise ValueError(f"columns missing in {path}: {', '.join(missing)}")
    return reader.schema(T.StructType([
        schema[name] if name in schema.names else T.StructField(name, T.StringType())
        for name in header])).csv(path)


def _texts(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]


def write_csv_table(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write ``df`` (or the given columns, in that order) as header CSV, replacing ``path``."""
    out = df.select(*(columns or df.columns))
    out = out.withColumns({c: F.when(F.startswith(F.col(c), F.lit("\\")), F.concat(
        F.lit("\\"), F.col(c))).otherwise(F.col(c)) for c in _texts(out)})
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   optional: Sequence[str] = ()) -> DataFrame:
    """Read a header CSV written by :func:`write_csv_table` with an explicit schema.

    Columns named ``optional`` are left out when the file has none.
    """
    out = read_by_header(spark, path, schema, CSV_OPTIONS | {"mode": "FAILFAST"}, optional)
    out = out.select(*[name for name in schema.names if name in out.columns])
    return out.withColumns({c: F.when(F.startswith(F.col(c), F.lit("\\")), F.substring(
        F.col(c), 2, 2**31 - 1)).otherwise(F.col(c)) for c in _texts(out)})
