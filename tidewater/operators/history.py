"""Operators over versioned entities: latest row per key, validity ranges, current rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.text import ColumnLike, col


def _asc(c: ColumnLike) -> Column:
    return col(c).asc_nulls_first()


def latest_per_key(df: DataFrame, keys: Sequence[ColumnLike], order_by: ColumnLike,
                   tiebreak: Sequence[ColumnLike] = ()) -> DataFrame:
    """Keep the whole newest row per key: latest ``order_by`` first, NULL dates last, then the
    smallest ``tiebreak`` columns (ascending, NULLs first).

    Planned as a keyed window with ``row_number() = 1``; Spark pushes the top-1 limit below the
    shuffle (WindowGroupLimit), so each map task forwards at most one row per key it sees.
    """
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(order_by).desc_nulls_last(),
                                                              *[_asc(t) for t in tiebreak])
    rn = "__latest_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def close_validity(df: DataFrame, keys: Sequence[ColumnLike], start: ColumnLike, end_name: str,
                   tiebreak: Sequence[ColumnLike] = ()) -> DataFrame:
    """Set ``end_name`` to the day before the next version of the same key starts; the last
    version stays open (NULL). Versions are ordered by ``start`` then ``tiebreak``, so two versions
    starting the same day leave the first ending the day before it starts."""
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(_asc(start), *[_asc(t) for t in tiebreak])
    next_start = F.lead(col(start)).over(w)
    return df.withColumn(end_name, F.date_sub(next_start.cast("date"), 1))


def current_rows(df: DataFrame, end_col: ColumnLike) -> DataFrame:
    """Open-ended versions only."""
    return df.filter(col(end_col).isNull())


def number_versions(df: DataFrame, keys: Sequence[ColumnLike], order_by: Sequence[ColumnLike],
                    version: str = "version") -> DataFrame:
    """Number the versions of each key 1..n in ``order_by`` order (ascending, NULLs first)."""
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*[_asc(o) for o in order_by])
    return df.withColumn(version, F.row_number().over(w))
