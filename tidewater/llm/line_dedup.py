"""Removal of lines that repeat across documents.

Lines are compared by hashes of their stripped, lower-cased form. The hashes are range-partitioned
and sorted by document and position, so that the first occurrence in a document follows from the
order, and each document gets back a compressed bitmap of the lines to drop: one 64-bit word for each
block of 64 lines that loses any. Texts are never shuffled line by line, and a line that sits in a
third of all documents is counted by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import BLANKS, ascii_lower, stored


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_bitmaps(documents: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """(doc_id, digest, dropped): for each document that loses lines, a map from block to bits.

    Bit ``i`` of block ``b`` stands for line ``64 * b + i``. ``digest`` is a hash of the text, which
    tells rows apart that share a doc_id.
    """
    lines = (documents.select("doc_id", F.xxhash64("text").alias("digest"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
             .filter(F.char_length("line") >= min_chars)
             .withColumn("line", F.btrim("line", F.lit(BLANKS)))
             .filter(F.char_length("line") >= min_chars)
             .withColumn("line", ascii_lower(F.col("line")))
             .select(F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"), "doc_id", "digest", "pos"))
    owner = ["h1", "h2", "doc_id", "digest"]
    ordered = lines.repartitionByRange(*owner).sortWithinPartitions(*owner, "pos")
    # One row for each line and document, with the positions in blocks; the range partitioning serves this grouping.
    held = stored(ordered.groupBy(*owner).agg(F.collect_list("pos").alias("positions")), "line-hashes")
    spread = (held.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"), F.max(F.struct("doc_id", "digest")).alias("keeper"))
              .filter(F.col("docs") >= min_docs))
    repeated = held.join(spread, ["h1", "h2"]).filter(~F.struct("doc_id", "digest").eqNullSafe(F.col("keeper")))
    bits = (repeated.select("doc_id", "digest", F.explode("positions").alias("pos"))
            .groupBy("doc_id", "digest", F.shiftright("pos", 6).alias("block"))
            .agg(F.expr("bit_or(shiftleft(1L, pos & 63))").alias("bits")))
    return bits.groupBy("doc_id", "digest").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))


def drop_repeated_lines(documents: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """``documents`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters (stripped, A-Z lower-cased) found in at least
    ``min_docs`` documents stays only in the one with the largest doc_id; all its lines there stay.
    Null and empty texts count as one empty line and stay as they are. Rows equal in doc_id and text
    count as one document and are treated alike. Other columns are untouched; columns named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    bitmaps = drop_bitmaps(documents, min_docs, min_chars).select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.col("dropped").alias("_dropped"))
    joined = documents.select(*names, F.xxhash64("text").alias("_text_digest")).join(
        bitmaps, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_digest") == F.col("_digest")), "left")
    kept = F.expr("filter(split(text, '\\n'), (line, i) -> coalesce(_dropped[shiftright(i, 6)], 0L) & shiftleft(1L, i & 63) = 0)")
    n_dropped = F.expr("coalesce(aggregate(map_values(_dropped), 0L, (n, bits) -> n + bit_count(bits)), 0L)")
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    n_lines = F.size(_lines(F.col("text"))).cast("long")
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in names],
                         n_lines.alias("n_lines"), n_dropped.alias("n_dropped"))


def run_line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped and the SHA-256 of what is kept."""
    kept = drop_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
