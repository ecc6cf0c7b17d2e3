"""Relational steps of the warehouse: projections, key filters, lookups and dimension-key swaps.

Joins are left outer equi-joins on folded keys (trailing spaces and case ignored): NULL keys
never match, unmatched rows keep NULLs, and repeated right-hand keys multiply rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import fold
from tidewater.operators.joins import BROADCAST_ROW_LIMIT, HOT_SHARE, checked_broadcast, fits_broadcast, hot_keys, salted_left_join
from tidewater.operators.keys import dense_keys


def select_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Pick, order and rename columns: ``{new_name: old_name_or_column}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(new) for new, src in mapping.items()])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose business key columns are all present."""
    return df.dropna(subset=list(keys))


def enrich_entity(master: DataFrame, master_key: str, sources: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Left-join each ``(source, source_key, columns)`` to ``master`` on folded keys.

    Sources that grow with the master (ERP demographics, locations) are joined with a shuffle on
    the folded key; none is broadcast, since their size is not bounded.
    """
    out = master.withColumn("__mk", fold(master_key))
    for i, (src, key, cols) in enumerate(sources):
        k = f"__sk{i}"
        right = src.select(fold(key).alias(k), *cols)
        out = out.join(right, out["__mk"] == right[k], "left").drop(k)
    return out.drop("__mk")


def lookup_reference(df: DataFrame, ref: DataFrame, left_key: str, right_key: str,
                     columns: Sequence[str]) -> DataFrame:
    """Left-join a reference list (such as the category list) on folded keys. The list is
    broadcast only after its row count has been checked."""
    right = checked_broadcast(ref.select(fold(right_key).alias("__rk"), *columns))
    left = df.withColumn("__lk", fold(left_key))
    return left.join(right, left["__lk"] == right["__rk"], "left").drop("__lk", "__rk")


def resolve_dimension_keys(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, Sequence[str], bool]],
                           max_broadcast_rows: int = BROADCAST_ROW_LIMIT, spread_by: Sequence[str] | None = None) -> DataFrame:
    """Attach dimension columns to fact rows: each lookup is ``(dimension, fact_key, dim_key,
    columns, folded)``; ``folded`` compares text keys ignoring case and trailing spaces. ``spread_by`` is that of ``salted_left_join``.

    Only the key and the requested columns of a dimension take part; each projection is
    broadcast when its row count is at most ``max_broadcast_rows``. A larger projection is joined
    with ``salted_left_join``, which splits keys carrying a large share of the fact (one product
    can sit on a tenth or more of all lines) over several tasks. These joins come last: by then ids have taken the place
    of the text keys of the others, and fewer bytes are shuffled. Unmatched fact rows keep NULLs.
    """
    out, large = fact, []
    for i, (dim, fact_key, dim_key, cols, folded) in enumerate(lookups):
        fk, dk = f"__fk{i}", f"__dk{i}"
        key_of = fold if folded else F.col
        right = dim.select(key_of(dim_key).alias(dk), *[F.col(c).alias(f"__{i}_{c}") for c in cols])
        if fits_broadcast(right, max_broadcast_rows):
            out = out.withColumn(fk, key_of(fact_key))
            out = out.join(F.broadcast(right), out[fk] == right[dk], "left").drop(fk, dk)
        else:
            large.append((right, key_of(fact_key), fk, dk))
    for right, key, fk, dk in large:
        hot = hot_keys(fact.select(key.alias(fk)), fk, HOT_SHARE)
        out = salted_left_join(out.withColumn(fk, key), right, fk, dk, hot=hot, spread_by=spread_by).drop(fk, dk)
    return out.select(*fact.columns, *[F.col(f"__{i}_{c}").alias(c) for i, lookup in enumerate(lookups) for c in lookup[3]])


def surrogate_key(df: DataFrame, order_by: Sequence[str | Column], name: str) -> DataFrame:
    """Number rows 1..N in global ``order_by`` order as column ``name``, placed first."""
    keyed = dense_keys(df, order_by, name)
    return keyed.select(name, *df.columns)
