"""Shard assignment on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many virtual nodes on a hash ring; a row's home is the shard of the next virtual node
clockwise from the hash of its key. Rows stay at home while their shard has room. Only the surplus
continues clockwise, to the next virtual node whose shard has room left. So few rows move when the table or
the number of shards changes. All this is decided on counts per ring cell (a constant number); no task
ever walks the rows in sequence.
"""

from __future__ import annotations

from bisect import bisect_left
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The ring is cut into 2**RING_BITS cells; rows are numbered within their cell.
RING_BITS = 14
VIRTUAL_NODES = 64


def _cell(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 64 - RING_BITS)


def _virtual_nodes(spark: SparkSession, shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Cell and shard of the virtual nodes, clockwise."""
    nodes = spark.range(shards * virtual_nodes, numPartitions=1).select(
        (F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("replica"))
    return sorted((r[0], r[1]) for r in nodes.select(_cell(F.lit("virtual node"), F.col("shard"), F.col("replica")), "shard").collect())


def _capacities(total: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [max(ceil(total * (1 + slack) / shards), -(-total // shards))] * shards
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def ring_plan(cell_counts: DataFrame, shards: int, virtual_nodes: int = VIRTUAL_NODES, slack: float = 0.0) -> DataFrame:
    """Which rows of each ring cell go to which shard and slot.

    ``cell_counts`` has (cell, n), at most 2**RING_BITS rows whatever the number of documents. Returns (cell,
    from_index, to_index, shard, slot): rows numbered ``from_index <= i < to_index`` in ``cell`` take the
    slots from ``slot`` on in ``shard``.
    """
    counts = sorted((r["cell"], r["n"]) for r in cell_counts.select("cell", "n").collect())
    nodes = _virtual_nodes(cell_counts.sparkSession, shards, virtual_nodes)
    cells, owners = [c for c, _ in nodes], [s for _, s in nodes]
    room, filled = _capacities(sum(n for _, n in counts), shards, slack), [0] * shards
    parts, surplus = [], []

    def place(cell: int, start: int, end: int, shard: int) -> int:
        """Put rows from ``start`` on into the shard, as many as fit; returns where the rest starts."""
        stop = min(end, start + room[shard] - filled[shard])
        if stop > start:
            parts.append((cell, start, stop, shard, filled[shard]))
            filled[shard] += stop - start
        return stop

    for cell, n in counts:
        home = bisect_left(cells, cell) % len(nodes)
        rest = place(cell, 0, n, owners[home])
        if rest < n:
            surplus.append((home, cell, rest, n))
    onward = list(range(len(nodes)))  # from nodes of full shards to later ones
    for node, cell, start, end in surplus:
        while start < end:
            passed = []
            while onward[node] != node or filled[owners[node]] == room[owners[node]]:
                passed.append(node)
                node = onward[node] if onward[node] != node else (node + 1) % len(nodes)
            for full in passed:
                onward[full] = node
            start = place(cell, start, end, owners[node])
    columns = list(zip(*parts)) or [()] * 5
    return cell_counts.sparkSession.createDataFrame(pa.table(
        {name: pa.array(column, pa.int64()) for name, column in zip(("cell", "from_index", "to_index", "shard", "slot"), columns)}
    )).withColumn("shard", F.col("shard").cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int, virtual_nodes: int = VIRTUAL_NODES,
                  slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    With ``slack`` 0 the shards' row counts differ by one at most. A positive slack lets each shard
    take that share above the mean, so fewer rows move when the table or the shard count changes.
    Rows with equal or null keys share a place on the ring and are told apart by their other
    columns; rows equal in all columns get different slots. An empty table stays empty. Columns of
    ``rows`` named ``shard`` or ``slot`` are replaced. Pass narrow rows: they are shuffled once.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    held = rows.select(F.struct(*names).alias("row"), F.xxhash64(F.lit("row"), F.col(key)).alias("position"))
    held = held.withColumn("cell", F.shiftrightunsigned("position", 64 - RING_BITS))
    plan = ring_plan(held.groupBy("cell").agg(F.count(F.lit(1)).alias("n")), shards, virtual_nodes, slack)
    in_cell = Window.partitionBy("cell").orderBy("position", "row")
    numbered = held.withColumn("index", F.row_number().over(in_cell) - 1).alias("r")
    plan = F.broadcast(plan).alias("p")  # at most 2**RING_BITS rows, and one more for each time that a shard fills up
    met = (F.col("r.cell") == F.col("p.cell")) & (F.col("index") >= F.col("from_index")) & (F.col("index") < F.col("to_index"))
    return numbered.join(plan, met).select("row.*", "shard", (F.col("slot") + F.col("index") - F.col("from_index")).alias("slot"))


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Place every document in a shard, with equal row counts up to one.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32 (null for a null text),
    law ('rows'), shard, slot and grown_shard (null: under this law rows may move between old shards).
    """
    narrow = documents.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                              F.crc32("text").alias("text_crc32"))
    return assign_shards(narrow, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def run_shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard the ``documents`` table into 24 shards."""
    return shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
