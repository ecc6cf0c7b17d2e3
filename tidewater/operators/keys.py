"""Dense row numbering and running totals over a global order, without a single-partition window.

``row_number()`` over a window with no partition sends every row to one task. Here the rows are
range-partitioned on the sort key, numbered inside each partition, and offset by the sizes of the
partitions before them. The tagged rows are first written as Parquet under the session's reliable
checkpoint folder: range bounds are sampled, so the numbering and the partition sizes must come
from one materialised copy, and the written copy also cuts the lineage. Only one row per partition (the offsets) is broadcast, a size bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.config import checkpoint_dir, scratch_path
from tidewater.functions.text import ColumnLike, col

_PID, _MID, _LOCAL = "__part_id", "__mono_id", "__local_ix"


def sort_spec(c: ColumnLike) -> Column:
    """Ascending with NULLs first unless the caller passed an explicit sort Column."""
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def dense_keys(df: DataFrame, order_by: Sequence[ColumnLike], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering all rows 1..N in the order ``order_by`` (strings sort ascending,
    NULLs first; pass sort Columns such as ``F.desc_nulls_last("x")`` for other orders).

    Rows that tie on every sort column are interchangeable only if they are identical, so callers
    order by every output column when ties must not matter.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    specs = [sort_spec(c) for c in order_by]
    # Without an explicit count AQE may coalesce neighbouring ranges; coalescing keeps range order,
    # so partition ids still follow the sort order.
    ranged = (df.repartitionByRange(partitions, *specs) if partitions else df.repartitionByRange(*specs))
    tagged = (ranged
              .sortWithinPartitions(*specs)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id()))
    tagged = tagged.withColumn(_LOCAL, F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)).drop(_MID)
    path = scratch_path(spark, "dense-keys")
    tagged.write.parquet(path)
    tagged = spark.read.parquet(path)
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(name, (F.col("__offset") + F.col(_LOCAL) + 1).cast("long"))
            .drop(_PID, _LOCAL, "__offset"))


def running_total(df: DataFrame, rank_col: str, value_col: ColumnLike, name: str, block_rows: int = 100_000) -> DataFrame:
    """Add ``name`` = sum of ``value_col`` over all rows with rank <= this row's rank.

    ``rank_col`` must be a dense 1..N numbering (see ``dense_keys``). Rows are cut into blocks of
    ``block_rows`` consecutive ranks; each block computes its own running sum in one task and adds
    the total of all earlier blocks, a table of N / block_rows rows.
    """
    block = F.floor((F.col(rank_col) - 1) / F.lit(block_rows))
    with_block = df.withColumn("__block", block)
    block_sums = with_block.groupBy("__block").agg(F.sum(col(value_col)).alias("__bsum"))
    before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = block_sums.select("__block", F.coalesce(F.sum("__bsum").over(before), F.lit(0)).alias("__boff"))
    inside = Window.partitionBy("__block").orderBy(rank_col).rowsBetween(Window.unboundedPreceding, 0)
    return (with_block.join(F.broadcast(block_offsets), "__block")
            .withColumn(name, F.col("__boff") + F.sum(col(value_col)).over(inside))
            .drop("__block", "__boff"))
