"""Joins of facts and entities to their lookups.

Every join here is a left outer equi-join on folded text keys (or plain ids): NULL keys never
match, unmatched rows keep NULLs and repeated right-hand keys multiply rows, as the warehouse
defines. A side is broadcast only after its row count has been checked against a limit; beyond
the limit the join shuffles, and ``salted_left_join`` spreads keys that carry a large share of
the left rows over several tasks (AQE's skew handling covers the remaining joins).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is broadcast to every task; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000
# Share of the rows from which a key counts as hot.
HOT_SHARE = 0.01


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Every task counts its own rows; none are gathered."""
    return df.count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    Counting runs a job over ``df``; use it on small or already materialised sides.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Values of ``key`` carried by at least ``share`` of the rows of ``df`` (NULL excluded).

    A partial aggregation counts rows per key; at most ``1 / share`` keys can qualify, so the
    list brought to the driver is bounded whatever the data size.
    """
    total = df.count()
    if total == 0:
        return []
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return [r[0] for r in counts.filter(F.col("__n") >= F.lit(share * total)).select(key).collect()]


def salted_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, share: float = HOT_SHARE,
                     salts: int = 32, hot: list | None = None, spread_by: Sequence[str] | None = None) -> DataFrame:
    """Left outer equi-join that splits hot keys, and rows without a key, over ``salts`` tasks.

    Rows of ``left`` whose key is NULL or carries at least ``share`` of all rows get a salt from a hash of
    the row; the matching rows of ``right`` are repeated once per salt. Every left row still meets
    every right row of its key exactly once, so the result equals the plain left join, while no
    hot key lands in a single task. Keys below the share join unsalted (salt 0).

    ``hot`` gives the hot keys if they are known. ``spread_by`` names the columns that the hash is made from, all by default:
    columns that are costly to compute and not needed later can be left out.
    """
    hot = hot_keys(left, left_key, share) if hot is None else hot
    is_hot_left = F.col(left_key).isNull() | F.col(left_key).isin(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in spread_by or left.columns])
    l2 = left.withColumn("__salt", F.when(is_hot_left, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    salt_range = F.when(F.col(right_key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    r2 = right.withColumn("__rsalt", F.explode(salt_range))
    cond = (l2[left_key] == r2[right_key]) & (l2["__salt"] == r2["__rsalt"])
    return l2.join(r2, cond, "left").drop("__salt", "__rsalt")
