"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.8 or more. All sets are
sorted in one global order, rare shingles first; sets that similar must share a shingle in their first fifth, the prefix.
Documents with identical prefixes and sizes form a group, and only groups are joined on prefix
shingles. A surviving pair of groups is expanded to its members, whose whole texts decide.

A group of thousands of near copies would make millions of pairs. So candidates are first compared with one central
document for each shingle. Only what that leaves unconnected is then joined pair by pair, which loses
no link between components: any pair left out lies within one already.

Documents can share a passage, and so prefix shingles, without being similar. Each set therefore has a sketch: for each of
``SKETCH`` bits whether an odd number of its shingles fall there. Sets differ in at least as many shingles as their sketches
differ in bits, which rules out most of these pairs inside the join, and never a similar one. The sketch of a set with more shingles
says little, so it has a second one of its own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shingles import Shingler, mix
from tidewater.llm.text import stored
from tidewater.operators.graph import connected_components

# Shingles are counted in so many buckets to order them by frequency; the order decides speed, never results.
BUCKET_BITS = 22
# A bucket is reported by a task that met it so often.
REPORTED = 4
PERCENT = 80
# Bits of a sketch, 64 in each of its numbers.
SKETCH = 512
PAIRS_TOGETHER = 500
# Candidate pairs up to this number of ends are broadcast to the texts (some 60 MB); more are joined by a shuffle.
BROADCAST_ENDS = 1_000_000


def _bucket(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _frequency_classes(documents: DataFrame) -> np.ndarray:
    """For each bucket 8 times the logarithm of its count where tasks met it often, else 0: at most 2**BUCKET_BITS values."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen, total = Shingler(), np.zeros(1 << BUCKET_BITS, np.int32), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                h = np.concatenate(list(shingler.hashes(batch.column(0).slice(at, 500).to_pylist())))
                total += len(h)
                seen += np.bincount(_bucket(h), minlength=1 << BUCKET_BITS).astype(np.int32) if len(h) > 1 << 18 else 0
                if len(h) <= 1 << 18:
                    np.add.at(seen, _bucket(h), 1)
        often = np.flatnonzero(seen >= REPORTED + 4 * total // (1 << BUCKET_BITS))
        yield pa.record_batch([pa.array(often.astype(np.int32)), pa.array(seen[often].astype(np.int64))], names=["bucket", "n"])

    counts = documents.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    # At most one small number for each bucket comes to the driver.
    found = counts.select("bucket", F.least(F.lit(127), F.floor(8 * F.log("n"))).cast("byte").alias("level")).toArrow()
    classes = np.zeros(1 << BUCKET_BITS, np.uint8)
    classes[found.column("bucket").to_numpy()] = found.column("level").to_numpy()
    return classes


def _differ_little(a: str, b: str, n: str, m: str, known: tuple[str, ...] = ()) -> str:
    """Whether sets of sizes n and m with the sketches ``a`` and ``b`` can be similar: they differ in (n + m) / 9 shingles at most.

    ``known`` names columns with the bits that count.
    """
    differ = " + ".join("bit_count(" + " & ".join([f"({a}[{i}] ^ {b}[{i}])", *[f"{k}[{i}]" for k in known]]) + ")" for i in range(SKETCH // 64))
    return f"(100 + {PERCENT}) * ({differ}) <= (100 - {PERCENT}) * ({n} + {m})"


def _parities(h: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` bits whether an odd number of shingles fall there."""
    return np.packbits((np.bincount((h % np.uint64(bits)).astype(np.int64), minlength=bits) % 2).astype(bool)).view(np.int64)


def _wide_alike(a: str, b: str, n: str, m: str) -> str:
    """Whether sets of sizes n and m can be similar by their wide sketches ``a`` and ``b``, null for small sets.

    Sketches are as long as the next power of two above the size, so those of similar sets are equally long or one is twice as long;
    the halves of the longer one together are its sketch of half the length.
    """
    half = lambda x, y: f"if(size({x}) > size({y}), zip_with(slice({x}, 1, size({y})), slice({x}, size({y}) + 1, size({y})), (p, q) -> p ^ q), {x})"
    differ = f"aggregate(zip_with({half(a, b)}, {half(b, a)}, (p, q) -> bit_count(p ^ q)), 0, (total, k) -> total + coalesce(k, 0))"
    return f"({a} is null or {b} is null or (100 + {PERCENT}) * {differ} <= (100 - {PERCENT}) * ({n} + {m}))"


def _profiles(documents: DataFrame) -> DataFrame:
    """doc_id, n (set size), node (hash of the set), mass (mean frequency class), prefix, sketch and wide (the sketch of a large set)."""
    classes = documents.sparkSession.sparkContext.broadcast(_frequency_classes(documents))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, level = Shingler(), classes.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for h in shingler.hashes(part.column(1).to_pylist()):
                    # The class in the upper bits makes the number's order the global order.
                    h = np.sort((level[_bucket(h)].astype(np.uint64) << np.uint64(56)) | (h >> np.uint64(8)))
                    h = h[np.concatenate([[True], h[1:] != h[:-1]])] if len(h) else h
                    n = len(h)
                    prefix = h[:n + (-PERCENT * n // 100) + 1] if n else h
                    node = mix(np.array([mix(h).sum(dtype=np.uint64) + np.uint64(n)])).view(np.int64)[0]
                    wide = _parities(h, 1 << (n - 1).bit_length()) if n > SKETCH else None
                    rows.append((n, node, float((h >> np.uint64(56)).mean()) if n else 0.0, prefix.view(np.int64), _parities(h, SKETCH), wide))
                n, node, mass, prefix, sketch, wide = zip(*rows)
                yield pa.record_batch([part.column(0), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(mass),
                                       pa.array(prefix, pa.list_(pa.int64())), pa.array(sketch, pa.list_(pa.int64())), pa.array(wide, pa.list_(pa.int64()))],
                                      names=["doc_id", "n", "node", "mass", "prefix", "sketch", "wide"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, node long, mass double, prefix array<long>, sketch array<long>, wide array<long>")


def _can_reach(shared: Column, n: Column, m: Column, pos: Column, at: Column) -> Column:
    """Whether sets of sizes n and m can be similar with ``shared`` common shingles up to the places pos and at."""
    return 180 * (shared + F.least(n - pos, m - at) - 1) >= PERCENT * (n + m)


def _early(pos: str, n: str) -> str:
    """Whether a shingle stands early enough to be the first in common with a set that isn't smaller.

    Such sets share at least 8/9 of the smaller one, so their first common shingle is within its first ninth.
    """
    return f"({pos} <= {n} - (8 * {n} + 8) div 9)"


def _similar(pairs: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, a_doc, a_size, b, b_doc, b_size) of ``nodes`` whose whole texts are similar, as (a, b).

    The text of ``b`` travels once for up to ``PAIRS_TOGETHER`` pairs, so a central document's pairs are spread over tasks.
    """
    for x in "ab":
        pairs = pairs.join(nodes.filter("wide is not null").select(F.col("node").alias(x), F.col("wide").alias(f"{x}_wide")), x, "left")
    pairs = stored(pairs.filter(_wide_alike("a_wide", "b_wide", "a_size", "b_size")).select("a", "a_doc", "b", "b_doc"), "pairs")
    parts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / PAIRS_TOGETHER).alias("parts"))
    pairs = pairs.join(parts, "b").withColumn("part", F.pmod(F.xxhash64("a"), F.col("parts")))
    ends = stored(pairs.select("b", "part", "a", F.col("a_doc").alias("doc_id")).unionByName(
        pairs.select("b", "part", F.lit(None).cast("long").alias("a"), F.col("b_doc").alias("doc_id")).distinct()), "pair-ends")
    if ends.count() <= BROADCAST_ENDS:
        ends = F.broadcast(ends)
    texts = documents.select("doc_id", "text").join(ends, "doc_id").select("b", "part", "a", "text")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, other = Shingler(), np.zeros(0, np.uint64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                first, second, found = part.column(2).to_pylist(), part.column(0).to_pylist(), []
                for a, b, h in zip(first, second, shingler.hashes(part.column(3).to_pylist())):
                    own = np.unique(h)
                    if a is None:  # the text of b comes before its partners
                        other = own
                    elif 180 * len(np.intersect1d(own, other, assume_unique=True)) >= PERCENT * (len(own) + len(other)):
                        found.append((a, b))
                yield pa.record_batch([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return texts.repartition("b", "part").sortWithinPartitions("b", "part", F.asc_nulls_first("a")).mapInArrow(verify, "a long, b long")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id reachable over links, the document's own included.

    Words are parted by blanks, A-Z are lower-cased; a text with fewer than five words is one shingle. Null and
    empty texts have no shingles and link with nothing, nor do rows with a null doc_id. Rows that repeat a
    doc_id and text give a row each; one doc_id must not stand for different texts. Other columns play no part.
    """
    profiles = stored(_profiles(documents).withColumn("g", F.xxhash64("prefix", "n")), "shingle-prefixes")
    filled = profiles.filter("n > 0 and doc_id is not null")
    # One row for each different set, and one for each group of equal prefix and size with its most central member.
    nodes = stored(filled.groupBy("node", "g").agg(F.min("doc_id").alias("doc"), F.max("mass").alias("mass"), F.max("n").alias("size"), F.max("sketch").alias("sketch"), F.max("wide").alias("wide")), "shingle-sets")
    groups = stored(filled.groupBy("g", "n").agg(F.first("prefix").alias("prefix"), F.max(F.struct("mass", "node")).alias("top")), "shingle-groups")
    postings = groups.select(F.posexplode("prefix").alias("pos", "shingle"), "g", "n")
    repeated = (postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("groups"), F.max(F.expr(_early("pos", "n"))).alias("early"))
                .filter("groups > 1 and early").select("shingle"))
    # Most shingles are in one group only; what is known of groups joins the others.
    shared = stored(postings.select("shingle", "pos", "g").join(repeated, "shingle").join(groups.select("g", "n", "top"), "g"), "shared-shingles")
    hubs = shared.groupBy("shingle").agg(F.max(F.struct("top", "g", "n", "pos")).alias("hub"))

    # First round: every member against the central member of the groups it meets, its own group's included.
    met = (shared.join(hubs, "shingle").filter("g != hub.g")
           .filter(f"n <= hub.n and {_early('pos', 'n')} or n >= hub.n and {_early('hub.pos', 'hub.n')}").groupBy("g", "n", F.col("hub.g").alias("other"), F.col("hub.n").alias("m"), F.col("hub.top.node").alias("b"))
           .agg(F.count(F.lit(1)).alias("k"), F.max("pos").alias("pos"), F.max("hub.pos").alias("at"))
           .filter(_can_reach(F.col("k"), F.col("n"), F.col("m"), F.col("pos"), F.col("at"))).select("g", "b"))
    own = nodes.groupBy("g").agg(F.max(F.struct("mass", "node"))["node"].alias("b"), F.count(F.lit(1)).alias("members")).filter("members > 1").select("g", "b")
    of_node = lambda x: [F.col(c).alias(f"{x}{to}") for c, to in (("node", ""), ("doc", "_doc"), ("size", "_size"), ("sketch", "_sketch"))]
    alike = _differ_little("a_sketch", "b_sketch", "a_size", "b_size")
    tried = met.unionByName(own).join(nodes.select("g", *of_node("a")), "g").filter("a != b").join(nodes.select(*of_node("b")).dropDuplicates(["b"]), "b").filter(alike)
    links = stored(_similar(tried.drop("g"), nodes, documents), "links")
    labels = connected_components(nodes.select("node"), links, src="a", dst="b")

    # Second round: groups that share a shingle but are not all in one component.
    labelled = stored(nodes.join(labels, "node"), "labelled-sets")
    spans = labelled.groupBy("g").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.array(*[F.bit_and(F.col("sketch")[i]) for i in range(SKETCH // 64)]).alias("all"),
        F.array(*[F.bit_or(F.col("sketch")[i]) for i in range(SKETCH // 64)]).alias("any"), F.when(F.count(F.lit(1)) == 1, F.max("wide")).alias("wide"))
    # Only bits that all members of a group have alike are known.
    spans = spans.select("g", "low", "high", "wide", F.col("all").alias("bits"), F.zip_with("all", "any", lambda x, y: F.bitwise_not(x.bitwiseXOR(y))).alias("known"))
    placed = shared.select("shingle", "g", "n", "pos", F.expr(_early("pos", "n")).alias("early")).join(spans.select("g", "low", "high"), "g")
    # The shingles of a passage are mostly in the same groups. Those with one list of groups are joined as one, and counted.
    mixed = placed.groupBy("shingle").agg(F.min("low").alias("least"), F.max("high").alias("most"), F.bit_xor(F.xxhash64("g", "early")).alias("list")).filter(
        "least != most").select("shingle", "list")
    open_ = placed.join(mixed, "shingle").groupBy("list", "g", "n").agg(F.count(F.lit(1)).alias("k"), F.max("pos").alias("pos"), F.max("early").alias("early")).join(spans, "g")
    other = open_.select("list", *[F.col(c).alias(f"{c}2") for c in ("g", "n", "pos", "low", "high", "bits", "known", "wide")])
    # The smaller set comes first, with its early shingles only.
    apart = _differ_little("bits", "bits2", "n", "n2", ("known", "known2")) + " and (n < n2 or n = n2 and g < g2) and 100 * n >= 80 * n2 and not (low = high and low2 = high2 and low = low2)"
    apart += " and " + _wide_alike("wide", "wide2", "n", "n2")
    pairs = (open_.filter("early").join(other, "list").filter(apart).groupBy("g", "n", "g2", "n2")
             .agg(F.sum("k").alias("k"), F.max("pos").alias("pos"), F.max("pos2").alias("pos2"))
             .filter(_can_reach(F.col("k"), F.col("n"), F.col("n2"), F.col("pos"), F.col("pos2"))).select("g", "g2"))
    pairs = pairs.unionByName(spans.filter("low != high").select("g", F.col("g").alias("g2")))
    member = lambda g, x: labelled.select(F.col("g").alias(g), *of_node(x), F.col("component").alias(f"{x}_label"))
    left = pairs.join(member("g", "a"), "g").join(member("g2", "b"), "g2").filter("a_label != b_label and (g != g2 or a < b)").filter(alike)
    more = stored(_similar(left.select("a", "a_doc", "a_size", "b", "b_doc", "b_size").distinct(), nodes, documents), "links")
    if not more.isEmpty():
        # Only whole components grow together now, so the graph of components is all that is left to label.
        of = lambda x: labels.select(F.col("node").alias(x), F.col("component").alias(f"{x}_label"))
        joined = stored(more.join(of("a"), "a").join(of("b"), "b").select("a_label", "b_label").distinct(), "component-links")
        merged = connected_components(joined.select("a_label"), joined, "a_label", "a_label", "b_label").select(
            F.col("a_label").alias("old"), F.col("component").alias("new"))
        labelled = labelled.join(merged, labelled["component"] == merged["old"], "left").withColumn("component", F.coalesce("new", "component")).drop("old", "new")

    smallest = labelled.groupBy("component").agg(F.min("doc").alias("component_id"))
    found = labelled.select("node", "component").distinct().join(smallest, "component").select("node", "component_id")
    return (profiles.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.expr("n > 0 and doc_id is not null"), F.col("node")).alias("node"))
            .join(found, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with only the smallest doc_id of each component of near duplicates; rows with a null doc_id stay."""
    copies = near_duplicates(documents).filter("component_id != doc_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
