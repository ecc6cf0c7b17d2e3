"""Approximate nearest neighbours by inner product, from small-world graphs.

The vectors are dealt into shards of bounded size. Each shard has a hierarchical navigable small-world graph:
every layer holds a sixteenth of the one below, and a search walks down from the top. Neighbours are kept in
one flat integer array for each layer. All queries visit all shards, in blocks, and the shards' results are merged.
Identical vectors are one node, so that copies neither crowd out other neighbours nor depend on the walk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 20_000
DEGREE = 32
# Candidates kept while searching and while linking a new vector.
BREADTH = 128
# Nodes of the top layer at most; they are compared with every query.
TOP = 256
QUERIES_AT_ONCE = 512


class SmallWorldGraph:
    """The graph of one shard. Layer ``i`` links the first ``len(layers[i])`` vectors; layer 0 has them all."""

    def __init__(self, vectors: np.ndarray):
        # One more component gives all vectors the same length, so that inner products order them as distances do.
        squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.vectors = np.concatenate([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]], axis=1).astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(max(TOP // 4, sizes[-1] // 16))
        self.layers: list[np.ndarray] = []
        for size in reversed(sizes):
            self.layers.insert(0, self._linked(size))

    def _linked(self, size: int) -> np.ndarray:
        graph = np.full((size, DEGREE), -1, np.int32)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + max(TOP, min(done, QUERIES_AT_ONCE))))
            near, score = self._beside(new)
            if done:
                # The layers above lead into this one as soon as it holds all their nodes.
                above = self.layers if self.layers and len(self.layers[0]) <= done else []
                found, found_score = self._walk(self.vectors[new], [graph[:done], *above])
                near, score = np.concatenate([near, found], axis=1), np.concatenate([score, found_score], axis=1)
            graph[new] = self._spread(new, near, score, DEGREE // 2)
            self._link_back(graph, new)
            done = int(new[-1]) + 1
        return graph

    def _beside(self, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest of the vectors that are linked at the same time."""
        score = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(score, -np.inf)
        best = np.argsort(-score, axis=1)[:, :DEGREE]
        score = np.take_along_axis(score, best, axis=1)
        return np.where(np.isfinite(score), new[best], -1), score

    def _spread(self, nodes: np.ndarray, near: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
        """Of the candidates ``near`` those that are closer to the node than to a better one; then the best others."""
        order = np.argsort(np.where(near >= 0, -score, np.inf), axis=1, kind="stable")
        near, score = np.take_along_axis(near, order, axis=1), np.take_along_axis(score, order, axis=1)
        own = self.vectors[near]
        between = own @ own.transpose(0, 2, 1)
        rank = np.full(near.shape, 3, np.int8)
        kept = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            hidden = (kept & (between[:, k] > score[:, k, None])).any(axis=1)
            repeated = (near[:, :k] == near[:, k, None]).any(axis=1) | (near[:, k] < 0)
            kept[:, k] = ~hidden & ~repeated & (kept.sum(axis=1) < most)
            rank[:, k] = np.where(repeated, 3, np.where(kept[:, k], 0, 1))
        best = np.argsort(rank, axis=1, kind="stable")[:, :most]
        chosen = np.where(np.take_along_axis(rank, best, axis=1) < 3, np.take_along_axis(near, best, axis=1), -1)
        return np.pad(chosen, ((0, 0), (0, DEGREE - chosen.shape[1])), constant_values=-1)

    def _link_back(self, graph: np.ndarray, new: np.ndarray) -> None:
        """Link the neighbours of ``new`` to it; full ones choose anew."""
        targets, sources = graph[new].ravel(), np.repeat(new, DEGREE)
        order = np.argsort(targets, kind="stable")
        order = order[targets[order] >= 0]
        at, starts, counts = np.unique(targets[order], return_index=True, return_counts=True)
        for few in range(0, len(at), 256):
            part = slice(few, few + 256)
            width = int(counts[part].max())
            place = starts[part, None] + np.arange(width)
            more = np.where(np.arange(width) < counts[part, None], sources[order[np.minimum(place, len(order) - 1)]], -1)
            near = np.concatenate([graph[at[part]], more], axis=1)
            score = np.einsum("nkd,nd->nk", self.vectors[near], self.vectors[at[part]])
            graph[at[part]] = self._spread(at[part], near, score, DEGREE)

    def _walk(self, queries: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Down the layers, the lowest first in the list: the best nodes and scores (query, BREADTH), best first."""
        top = min(len(layers[-1]), TOP)
        score = queries @ self.vectors[:top].T
        ids = np.argsort(-score, axis=1)[:, :BREADTH]
        score = np.take_along_axis(score, ids, axis=1)
        for depth in reversed(range(len(layers))):
            breadth = BREADTH if depth == 0 else 16
            ids, score = self._search(queries, layers[depth], ids[:, :breadth], score[:, :breadth], breadth)
        return ids, score

    def _search(self, queries: np.ndarray, graph: np.ndarray, ids: np.ndarray, score: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(graph) + 1), bool)  # the last column takes missing neighbours
        seen[rows, ids] = seen[:, -1] = True
        missing = breadth - ids.shape[1]
        ids = np.pad(ids, ((0, 0), (0, missing)), constant_values=-1)
        score = np.pad(score, ((0, 0), (0, missing)), constant_values=-np.inf)
        fresh = ids >= 0
        while fresh.any():
            # The four best nodes whose neighbours haven't been seen.
            pick = np.argsort(~fresh, axis=1, kind="stable")[:, :4]
            use = np.take_along_axis(fresh, pick, axis=1)
            np.put_along_axis(fresh, pick, False, axis=1)
            near = np.where(use[:, :, None], graph[np.take_along_axis(ids, pick, axis=1)], -1).reshape(len(queries), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows, near]] = -1
            seen[rows, near] = True
            found = np.where(near >= 0, np.einsum("qkd,qd->qk", self.vectors[near], queries), -np.inf)
            every = np.concatenate([score, found], axis=1)
            best = np.argsort(-every, axis=1, kind="stable")[:, :breadth]
            score = np.take_along_axis(every, best, axis=1)
            ids = np.take_along_axis(np.concatenate([ids, near], axis=1), best, axis=1)
            fresh = np.take_along_axis(np.concatenate([fresh, near >= 0], axis=1), best, axis=1) & (ids >= 0)
        return ids, score

    def nearest(self, queries: np.ndarray) -> np.ndarray:
        """Node numbers (query, BREADTH) with the largest inner products found, best first; -1 fills up."""
        padded = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1).astype(np.float32)
        parts = [self._walk(padded[k:k + QUERIES_AT_ONCE], self.layers)[0] for k in range(0, len(queries), QUERIES_AT_ONCE)]
        return np.concatenate([np.pad(p, ((0, 0), (0, BREADTH - p.shape[1])), constant_values=-1) for p in parts])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _copies(vectors: DataFrame, most: int) -> DataFrame:
    """Groups of identical vectors: the smallest vec_id, and the ``most`` smallest as ``ids``."""
    # 128 bits of hash stand for the vector. Large groups are cut down in parts first.
    rows = vectors.select("vec_id", F.xxhash64("embedding").alias("same"), F.xxhash64(F.lit("more"), "embedding").alias("more"),
                          F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part"))
    for group in (["same", "more", "part"], ["same", "more"]):
        rows = rows.withColumn("n", F.row_number().over(Window.partitionBy(*group).orderBy("vec_id"))).filter(F.col("n") <= most)
    ids = rows.groupBy("same", "more").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    return ids.select(F.col("ids")[0].alias("vec_id"), "ids")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` nearest found among ``vectors``, equal ids excepted.

    Both tables have vec_id and embedding. ``score`` is the inner product in double precision; ties go to the smaller
    vec_id. Null ids, and vectors that are null, zero, of a rarer length, or hold null or non-finite components take no
    part. Of rows with one vec_id the one with the smallest embedding counts. ``k`` is less than the search breadth of 128.
    """
    whole = F.expr("vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    single = lambda df: df.filter(whole).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding"))
    vectors, queries = single(vectors), single(queries)
    size = vectors.agg(F.count(F.lit(1)).alias("rows"), F.mode(F.size("embedding"), True).alias("length")).first()
    shards = max(1, -(-size["rows"] // shard_rows))
    fits = F.size("embedding") == F.lit(size["length"])
    # One more than asked for, as the query itself may be among them.
    vectors = vectors.filter(fits)
    dealt = vectors.join(_copies(vectors, k + 1), "vec_id").select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "vec_id", "embedding", "ids")
    asked = queries.filter(fits).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "vec_id", "embedding",
                                         F.lit(None).cast("array<bigint>").alias("ids"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Shard by shard: first its vectors, then the queries.
        shard, parts, graph, ids, own, copies, held = None, [], None, None, None, None, None
        for batch in batches:
            shard_of, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            cuts = [0, *(np.flatnonzero((shard_of[1:] != shard_of[:-1]) | (asks[1:] != asks[:-1])) + 1).tolist(), len(shard_of)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                rows = batch.slice(a, b - a)
                if shard_of[a] != shard:
                    shard, parts, graph = shard_of[a], [], None
                if not asks[a]:
                    count = rows.column(4).value_lengths().to_numpy()
                    members = np.zeros((len(rows), k + 1), np.int64)
                    members[np.arange(k + 1) < count[:, None]] = rows.column(4).flatten().to_numpy()
                    parts.append((rows.column(2).to_numpy(), _matrix(rows.column(3)), members, count))
                    continue
                if not parts:
                    continue
                if graph is None:
                    ids, own, copies, held = (np.concatenate(x) for x in zip(*parts))
                    # The order of insertion decides the layers.
                    order = np.random.default_rng(0).permutation(len(ids))
                    ids, own, copies, held = ids[order], own[order], copies[order], held[order]
                    graph = SmallWorldGraph(own)
                for at in range(0, len(rows), QUERIES_AT_ONCE):
                    some = rows.slice(at, QUERIES_AT_ONCE)
                    query, vector = some.column(2).to_numpy(), _matrix(some.column(3))
                    near = graph.nearest(vector)
                    score = np.einsum("qkd,qd->qk", own[near], vector)
                    # The k + 1 best nodes have the k best rows: each has at least one, and one may be the query.
                    best = np.lexsort((ids[near], -np.where(near >= 0, score, -np.inf)), axis=1)[:, :k + 1]
                    near, score = np.take_along_axis(near, best, axis=1), np.take_along_axis(score, best, axis=1)
                    found = copies[near]
                    good = (near >= 0)[:, :, None] & (np.arange(k + 1) < held[near][:, :, None]) & (found != query[:, None, None])
                    found, good, score = (x.reshape(len(query), -1) for x in (found, good, np.broadcast_to(score[:, :, None], found.shape)))
                    best = np.lexsort((found, -np.where(good, score, -np.inf)), axis=1)[:, :k]
                    good = np.take_along_axis(good, best, axis=1)
                    pick = lambda x: np.take_along_axis(x, best, axis=1)[good]
                    yield pa.record_batch([pa.array(np.repeat(query, good.sum(axis=1))), pa.array(pick(found)), pa.array(pick(score))],
                                          names=["query_id", "vec_id", "score"])

    found = (dealt.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks", "vec_id")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth row of the ``embeddings`` table among all rows."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
