"""Date parsing for integer ``yyyyMMdd`` values and date guards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import ColumnLike, col

def _parse_ymd(value: Column) -> Column:
    """The date of an integer ``yyyyMMdd`` value, NULL unless it has exactly eight digits that form a calendar date.

    The expression stays small on purpose: filters and unions repeat it, and several dates parsed in one projection must
    stay below the JVM's size limit for compiling a generated method.
    """
    v = value.cast("int")
    day = F.try_make_timestamp_ntz(F.call_function("div", v, F.lit(10000)).cast("int"), F.call_function("div", v, F.lit(100)).cast("int") % 100, v % 100,
                                   F.lit(0), F.lit(0), F.lit(0)).cast("date")
    return F.when(v.between(10_000_000, 99_999_999), day)


def int_date(c: ColumnLike, on_error: str = "raise", min_length: int | None = None) -> Column:
    """Parse an integer ``yyyyMMdd`` date.

    NULL stays NULL. With ``min_length``, values whose decimal text is shorter give NULL (the
    order-date guard). Any other value that is not a real date raises when ``on_error="raise"``
    and gives NULL when ``on_error="null"``. The check does not depend on the session's ANSI mode.
    """
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    raw = col(c)
    parsed = _parse_ymd(raw)
    if on_error == "null":
        return parsed if min_length is None else F.when(decimal_length(raw) >= min_length, parsed)
    empty = raw.isNull() if min_length is None else raw.isNull() | (decimal_length(raw) < min_length)
    invalid = F.raise_error(F.concat(F.lit("invalid yyyyMMdd date: "), raw.cast("string"))).cast("date")
    return F.coalesce(parsed, F.when(~empty, invalid))


def decimal_length(c: ColumnLike) -> Column:
    """Characters in the decimal text of an integer, minus sign included."""
    v = col(c).cast("long")
    digits = F.when(v == 0, 1).otherwise(F.floor(F.log10(F.abs(v).cast("double"))) + 1)
    return (digits + F.when(v < 0, 1).otherwise(0)).cast("int")


def real_ymd_date(c: ColumnLike) -> Column:
    """The date of an integer ``yyyyMMdd`` value, NULL when it is NULL or not a real date."""
    return _parse_ymd(col(c))


def null_after(c: ColumnLike, as_of_date: str) -> Column:
    """NULL for dates later than ``as_of_date``; earlier dates (no lower bound) unchanged."""
    c = col(c)
    return F.when(c <= F.lit(as_of_date).cast("date"), c)


def month_start(c: ColumnLike) -> Column:
    return F.trunc(col(c), "month")


def utc_date(ts: ColumnLike) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def whole_years_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Completed years from ``start`` to ``end`` (age on the ``end`` date): the difference in
    years, less one when the ``end`` month and day come before those of ``start``."""
    s, e = col(start), col(end)
    before = (F.month(e) < F.month(s)) | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return (F.year(e) - F.year(s) - F.when(before, 1).otherwise(0)).cast("int")
