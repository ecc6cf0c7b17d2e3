"""Links vectors that point nearly the same way, and groups them.

Cross-polytope hashing: a vector is turned by random signs and fast Hadamard transforms, and its largest component, with its sign, is
the hash. Several hashes make a bucket, several buckets a vector's places; next to its own bucket a vector also visits those that it missed narrowly.
Pairs that meet are compared by 64 sign bits first, then exactly.

A crowd of near copies would meet in all pairs. So where many vectors share even two hashes more than a bucket needs, those within half the
largest angle of their common middle become one ball: they are all linked. Angles obey the triangle inequality, so the middles mostly tell
whether all members of two balls are linked, or none; only where they can't are members compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import acos, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.shingles import mix
from tidewater.llm.text import stored
from tidewater.operators.graph import connected_components
from tidewater.operators.joins import BROADCAST_ROW_LIMIT, fits_broadcast, salted_left_join

TABLES = 6
# Buckets visited in each table for each hash after the first. With two hashes, 99.9 % of the pairs at cosine 0.95 meet, with three as many.
PROBES = 4
# Differing sign bits of 64 up to which a pair is compared; at cosine 0.95 they are 6 or 7, and more than 18 in one of 20,000 pairs.
SIGNS = 18
BROADCAST_VECTORS = 20_000
# Vectors that make a crowd, members that its middle is taken from, and crowds that a vector may join.
CROWD, MIDDLE_OF, CROWDS = 8, 32, 8
ROWS_AT_ONCE = 10_000
ROUNDING = 1e-7


def _hadamard(n: int) -> np.ndarray:
    out = np.ones((1, 1), np.float32)
    while len(out) < n:
        out = np.block([[out, out], [out, -out]])
    return out / np.sqrt(np.float32(n))


def turned(vectors: np.ndarray, number: int) -> np.ndarray:
    """The rows of ``vectors`` after random rotation ``number``; their length is a power of two."""
    length = vectors.shape[1]
    left = 1 << (length.bit_length() // 2)
    right = length // left
    rng = np.random.default_rng(number)
    for _ in range(3):
        vectors = vectors * rng.choice(np.array([-1, 1], np.float32), length)
        # The transform of a length a * b is one over a, then one over b; the order of the result doesn't matter.
        vectors = (vectors.reshape(-1, right) @ _hadamard(right)).reshape(-1, left, right).transpose(0, 2, 1).reshape(-1, left) @ _hadamard(left)
        vectors = vectors.reshape(-1, length)
    return vectors


def buckets(vectors: np.ndarray, length: int, table: int, hashes: int, probes: int) -> np.ndarray:
    """(vector, probe) bucket numbers; the first probe is the vector's own bucket.

    ``length``, that of the vectors before they were filled up, is hashed too: vectors of unequal length don't meet.
    """
    numbers, misses = [], []
    for k in range(hashes):
        found = turned(vectors, table * 64 + k)
        size, best, values = np.abs(found), [], []
        for _ in range(3):
            top = size.argmax(axis=1)[:, None]
            best.append(top * 2 + (np.take_along_axis(found, top, axis=1) < 0))
            values.append(np.take_along_axis(size, top, axis=1))
            np.put_along_axis(size, top, -1, axis=1)
        numbers.append(np.concatenate(best, axis=1).astype(np.uint64))
        misses.append((values[0] - np.concatenate(values, axis=1)) ** 2)
    choices = np.array(list(product(range(3), repeat=hashes)))
    missed = sum(m[:, choices[:, k]] for k, m in enumerate(misses))
    order = np.argsort(missed, axis=1, kind="stable")[:, :probes]
    key = np.full(order.shape, table + (TABLES + 1) * length, np.uint64)
    for k in range(hashes):
        key = mix(key) + np.take_along_axis(numbers[k], choices[order, k], axis=1)
    return mix(key)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, int, np.ndarray]]:
    """Ids, length and unit vectors of rows (id, embedding), those of one length together, filled up with zeros to a power of two."""
    for batch in batches:
        sizes = batch.column(1).value_lengths().to_numpy()
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            for at in range(0, len(same), ROWS_AT_ONCE):
                rows = batch.take(pa.array(same[at:at + ROWS_AT_ONCE]))
                found = rows.column(1).flatten().to_numpy().reshape(-1, size)
                found = found / np.abs(found).max(axis=1)[:, None]
                found /= np.sqrt((found ** 2).sum(axis=1))[:, None]
                width = max(64, 1 << (int(size) - 1).bit_length())
                yield rows.column(0), int(size), np.pad(found, ((0, 0), (0, width - size))).astype(np.float32)


def _angle(a: str, b: str) -> Column:
    """Angle between two array columns, in double precision."""
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, x: s + x)
    dot = total(F.zip_with(a, b, lambda x, y: x * y))
    lengths = F.sqrt(total(F.transform(a, lambda x: x * x))) * F.sqrt(total(F.transform(b, lambda x: x * x)))
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot / lengths)))


def _beside(left: DataFrame, right: DataFrame, limit: int) -> DataFrame:
    """Rows of ``left`` and ``right`` with the same ``crowd``, also where one crowd holds much of ``left``."""
    right = right.withColumnRenamed("crowd", "of")
    joined = left.join(F.broadcast(right), left["crowd"] == right["of"]) if fits_broadcast(right, limit) else salted_left_join(left, right, "crowd", "of")
    return joined.filter("of is not null").drop("of")


def _in_balls(vectors: DataFrame, hashes: int, radius: float) -> tuple[DataFrame, DataFrame]:
    """(vec_id, ball, off) of the vectors in balls of at most ``radius``, with the angle to the middle; and (ball, middle)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, length, rows in _matrices(batches):
            found = buckets(rows, length, TABLES, hashes, CROWDS)
            yield pa.record_batch([ids.take(pa.array(np.repeat(np.arange(len(rows)), CROWDS))), pa.array(found.ravel().view(np.int64)),
                                   pa.array(np.tile(np.arange(CROWDS) == 0, len(rows)))], names=["vec_id", "crowd", "own"])

    near = stored(vectors.mapInArrow(run, "vec_id long, crowd long, own boolean"), "vector-crowds")
    crowds = stored(near.filter("own").groupBy("crowd").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= CROWD), "vector-crowd-sizes")
    members = _beside(near.filter("own"), crowds, BROADCAST_ROW_LIMIT)
    first = members.withColumn("place", F.row_number().over(Window.partitionBy("crowd").orderBy("vec_id"))).filter(F.col("place") <= MIDDLE_OF)
    listed = first.join(vectors, "vec_id").groupBy("crowd").agg(F.array_sort(F.collect_list(F.struct("vec_id", "embedding"))).alias("rows"))
    middle = F.aggregate(F.slice("rows", 2, MIDDLE_OF), F.col("rows")[0]["embedding"], lambda total, row: F.zip_with(total, row["embedding"], lambda x, y: x + y))
    middles = stored(listed.select("crowd", middle.alias("middle")), "vector-middles")
    # Each vector joins the largest crowd whose middle is near enough.
    offers = _beside(near.select("vec_id", "crowd"), crowds, BROADCAST_ROW_LIMIT).join(vectors, "vec_id")
    offers = _beside(offers, middles, BROADCAST_VECTORS).withColumn("off", _angle("embedding", "middle")).filter(F.col("off") <= radius)
    joined = stored(offers.groupBy("vec_id").agg(F.max(F.struct("n", "crowd", "off")).alias("best")).select("vec_id", "best.crowd", "best.off"), "vector-balls")
    names = joined.groupBy("crowd").agg(F.min("vec_id").alias("ball"))
    return _beside(joined, names, BROADCAST_ROW_LIMIT).select("vec_id", "ball", "off"), names.join(middles, "crowd").select("ball", "middle")


def _meeting(placed: DataFrame, hashes: int) -> DataFrame:
    """(a, b), a < b: the ``centre`` values of which members share a bucket and, for single vectors, most sign bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, length, rows in _matrices(batches):
            centre = ids.field("centre")
            signs = pa.array(np.packbits(turned(rows, 0)[:, :64] > 0, axis=1).view(np.int64)[:, 0], mask=ids.field("in_ball").to_numpy(zero_copy_only=False))
            for table in range(TABLES):
                found = buckets(rows, length, table, hashes, PROBES * (hashes - 1))
                probes = found.shape[1]
                at = pa.array(np.repeat(np.arange(len(rows)), probes))
                yield pa.record_batch([centre.take(at), pa.array(found.ravel().view(np.int64)), pa.array(np.tile(np.arange(probes) == 0, len(rows))), signs.take(at)],
                                      names=["id", "bucket", "own", "signs"])

    rows = placed.select(F.struct("centre", F.col("off").isNotNull().alias("in_ball")).alias("ids"), "embedding")
    places = rows.mapInArrow(run, "id long, bucket long, own boolean, signs long").distinct()
    a, b = places.filter("own").alias("a"), places.alias("b")
    meet = F.expr(f"a.bucket = b.bucket and a.id != b.id and coalesce(bit_count(a.signs ^ b.signs), 0) <= {SIGNS}")
    return a.join(b, meet).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def link_near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for each vec_id of ``vectors`` (vec_id, embedding).

    Two vectors are linked if they were found and their cosine is at least ``least`` (0.9 or more). ``n_links`` counts the other vectors linked,
    ``component_id`` is the smallest vec_id reachable by links, and ``kept`` marks it. Vectors that are null, empty, zero or
    hold null or non-finite components have no links, nor have vectors of unequal length. Rows without a vec_id are left out; of rows
    with one vec_id the one with the smallest embedding counts. Other columns play no part.
    """
    limit = acos(least)
    ids = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).filter("vec_id is not null").distinct()
    whole = F.expr("vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    rows = stored(vectors.filter(whole).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.col("embedding").cast("array<double>")).alias("embedding")), "vectors")
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("embedding")).alias("length")).first()
    if not size["rows"]:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    # As many buckets as vectors, about, so that few strangers meet.
    hashes = max(2, round(log(size["rows"]) / log(2 * max(64, size["length"]))))
    members, middles = _in_balls(rows, hashes + 2, limit / 2 - ROUNDING)
    placed = stored(rows.join(members, "vec_id", "left").select("vec_id", "embedding", F.coalesce("ball", "vec_id").alias("centre"), "off"), "vectors-in-balls")
    balls = stored(placed.filter("off is not null").groupBy("centre").agg(F.count(F.lit(1)).alias("members"), F.max("off").alias("radius"))
                   .join(middles.withColumnRenamed("ball", "centre"), "centre"), "vector-ball-sizes")
    centres = (balls.select("centre", "middle", "members", "radius")
               .unionByName(placed.filter("off is null").select("centre", F.col("embedding").alias("middle"), F.lit(1).cast("long").alias("members"), F.lit(None).cast("double").alias("radius"))))

    # Pairs of balls or single vectors: all their members are linked, or none, or they must be compared.
    pairs = stored(_meeting(placed, hashes), "vector-pairs")
    for side in ("a", "b"):
        pairs = pairs.join(centres.select(*[F.col(c).alias(side if c == "centre" else f"{side}_{c}") for c in centres.columns]), side)
    single = F.col("a_radius").isNull() & F.col("b_radius").isNull()
    slack = F.when(single, 0.0).otherwise(F.coalesce("a_radius", F.lit(0.0)) + F.coalesce("b_radius", F.lit(0.0)) + ROUNDING)
    pairs = stored(pairs.withColumn("angle", _angle("a_middle", "b_middle")).filter(F.col("angle") <= limit + slack).select(
        "a", "b", "a_members", "b_members", (F.col("angle") <= limit - slack).alias("sure")), "vector-ball-pairs")
    sure, unsure = pairs.filter("sure"), pairs.filter("not sure")
    member = lambda side: placed.select(F.col("centre").alias(side), F.col("vec_id").alias(f"{side}_id"), F.col("embedding").alias(f"{side}_vector"))
    compared = unsure.join(member("a"), "a").join(member("b"), "b").filter(_angle("a_vector", "b_vector") <= limit)
    single_links = stored(compared.select("a", "b", "a_id", "b_id"), "vector-links")

    of_balls = (sure.select(F.col("a").alias("centre"), F.col("b_members").alias("more"))
                .unionByName(sure.select(F.col("b").alias("centre"), F.col("a_members").alias("more"))).groupBy("centre").agg(F.sum("more").alias("beside")))
    of_members = (single_links.select(F.col("a_id").alias("vec_id")).unionByName(single_links.select(F.col("b_id").alias("vec_id")))
                  .groupBy("vec_id").agg(F.count(F.lit(1)).alias("single")))
    edges = sure.select("a", "b").unionByName(single_links.select("a", "b")).distinct()
    components = connected_components(edges.select("a"), edges, "a", "a", "b").select(F.col("a").alias("centre"), "component")
    counted = (placed.select("vec_id", "centre").join(balls.select("centre", "members"), "centre", "left").join(of_balls, "centre", "left")
               .join(components, "centre", "left").join(of_members, "vec_id", "left"))
    links = F.coalesce(F.col("members") - 1, F.lit(0)) + F.coalesce("beside", F.lit(0)) + F.coalesce("single", F.lit(0))
    found = counted.select("vec_id", links.cast("long").alias("n_links"), F.coalesce("component", "centre").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return ids.join(found, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                                                    component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def run_near_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of all vectors of the ``embeddings`` table."""
    return link_near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
