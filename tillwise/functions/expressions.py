"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schemas import MONEY

# Accepted invoice time layouts: ISO 'yyyy-MM-dd HH:mm:ss' and US 'MM/dd/yyyy HH:mm'.
_ISO_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_US_TS = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"

# A leading integer behind white space of any script.
_LEADING_INT = r"^[\s\x0B\x85\p{Z}]*([+-]?[0-9]+)"


def _int_at(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).cast("int")


def parse_invoice_ts(col: Column | str) -> Column:
    """Invoice time from text in either accepted layout; anything else is null.

    The text is trimmed first. One pattern match picks the layout; the
    fields then sit at fixed positions. ``try_make_timestamp_ntz`` turns an
    impossible date (30 February) into null instead of failing the job, and
    no time zone is involved.
    """
    s = F.trim(F.col(col) if isinstance(col, str) else col, F.lit(" \t\n\x0B\f\r"))
    iso = F.try_make_timestamp_ntz(_int_at(s, 1, 4), _int_at(s, 6, 2), _int_at(s, 9, 2),
                                   _int_at(s, 12, 2), _int_at(s, 15, 2), _int_at(s, 18, 2))
    us = F.try_make_timestamp_ntz(_int_at(s, 7, 4), _int_at(s, 1, 2), _int_at(s, 4, 2),
                                  _int_at(s, 12, 2), _int_at(s, 15, 2), F.lit(0))
    return (F.when(s.rlike(_ISO_TS), iso)
            .when(s.rlike(_US_TS), us)
            .otherwise(F.lit(None).cast("timestamp_ntz")))


def parse_customer_ref(col: Column | str) -> Column:
    """Customer number from text such as ``13085`` or ``13085.0``; else null.

    ASCII digits, optionally followed by a point and zeros. Numbers that do
    not fit a long become null.
    """
    s = F.trim(F.col(col) if isinstance(col, str) else col, F.lit(" \t\n\x0B\f\r"))
    digits = F.substring_index(s, ".", 1)
    return F.when(s.rlike(r"^[0-9]+(\.0+)?$"), digits.try_cast("bigint"))


def to_money(col: Column | str) -> Column:
    """Exact money value, ``decimal(18,4)``, rounded half up from a double."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp, without time zones."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def keyed_hash32(*parts: Column) -> Column:
    """Stable 32-bit hash of the parts joined with ``|``.

    The first 8 hex digits of the MD5 of the text, as a long in
    ``[0, 2**32)``. The same value is computed by any SQL engine with MD5,
    and it does not depend on partitioning, part count or run.
    """
    key = F.concat_ws("|", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def unit_hash(*parts: Column) -> Column:
    """Keyed hash mapped to ``[0, 1)``."""
    return keyed_hash32(*parts) / F.lit(4294967296.0)


def leading_integer(col: Column | str) -> Column:
    """Leading integer of a text: optional sign, ASCII digits; null if none.

    Leading white space is skipped, trailing text is ignored; values
    beyond the long range are null.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, _LEADING_INT, 1)
    return F.when(c.rlike(_LEADING_INT), digits.try_cast("bigint"))


def monday_weekday(col: Column | str) -> Column:
    """Day of the week with Monday 0 to Sunday 6."""
    c = F.col(col) if isinstance(col, str) else col
    return F.weekday(c)
