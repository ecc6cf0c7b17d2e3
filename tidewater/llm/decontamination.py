"""Search for benchmark questions in documents, re-parameterised ones included.

Texts are reduced to templates: numbers, capitalised names inside sentences and units behind numbers
become typed placeholders, the other words are lower-cased. Windows of template words are joined by
hash. A question whose numbers or names were exchanged still matches; the pairs of exchanged values
must then be consistent: within an occurrence, one value of the question always stands for the same value.
Names are told by their capitals, so windows with names are also joined by the plain names. That finds
copies in other letter case.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import once

UNITS = ("mm cm m km mg g kg t ml l s min h hours minutes seconds days weeks months years meters metres kilometers kilometres miles feet "
         "inches pounds grams kilograms liters litres dollars euros cents percent degrees watts volts").split()
# Placeholders are single characters of the private use area, which ordinary text doesn't hold.
NAME, NUMBER, UNIT, POINT = "\ue000", "\ue001", "\ue002", "\ue003"
NOT_A_WORD = f"[^\\p{{L}}\\p{{M}}\\p{{N}}{NAME}-{POINT}]+"
# Benchmarks with up to so many windows are broadcast (some 100 MB); larger ones are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
# Words added or dropped at one place of an occurrence.
REACH = 2
# Every value of the item stands for one value of the document; two may become the same.
CONSISTENT = "size(array_distinct(transform({0}, p -> p.old))) = size({0})"
NOTHING = ("struct(cast(array() as array<int>) as found, cast(null as bigint) as first_word, "
           "cast(array() as array<struct<old:string,new:string>>) as swaps, false as reworded)")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NOT_A_WORD), "")


def _with_words(rows: DataFrame) -> DataFrame:
    """``rows`` with the lower-cased words of ``text`` (``raw``) and their templates (``typed``), place by place."""
    text = F.coalesce(F.col("text"), F.lit(""))
    parted = F.regexp_replace(F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", POINT), r"(?<=\d)(?=\p{L})", " ")
    rows = once(rows.withColumn("_text", F.when(text.rlike(r"\d"), parted).otherwise(text)), "_text")
    named = F.regexp_replace("_text", r"(?<=[\p{Ll},;:] )\p{Lu}[\p{L}\p{M}\p{N}]*", NAME)
    counted = F.regexp_replace(named, f"(?<![\\p{{L}}\\p{{M}}\\p{{N}}])\\d[\\d{POINT}]*", NUMBER)
    measured = F.regexp_replace(counted, f"(?<={NUMBER} )(?i:{'|'.join(UNITS)})(?![\\p{{L}}\\p{{M}}\\p{{N}}])", UNIT)
    typed = F.when(named.rlike(r"\d"), measured).otherwise(named)
    return once(rows.withColumn("_words", F.struct(_words(typed).alias("typed"), _words(F.col("_text")).alias("raw"))), "_words").select(
        *[c for c in rows.columns if c not in ("text", "_text")], "_words.*")


def _windows(rows: DataFrame, widths: list[int]) -> DataFrame:
    """One row for each run of template words (``place``, ``w``) and each hash by which it is sought (``hash``).

    A run is hashed once for each of ``widths``, and a second time with its plain names if it has names. Its words stay
    apart, so no text is put together for runs that match nothing.
    """
    longest = max(widths)
    shifted = [F.slice(words, k + 1, F.size(words)) for words in ("typed", "raw") for k in range(longest)]
    rows = rows.select("*", F.posexplode(F.arrays_zip(*shifted)).alias("place", "w"))
    typed, plain = _typed(longest), _plain(longest)
    hashes = []
    for n in widths:
        whole = typed[n - 1].isNotNull()
        has_name = reduce(or_, [word == NAME for word in typed[:n]])
        hashes += [F.when(whole, F.xxhash64(*typed[:n])), F.when(whole & has_name, F.xxhash64(*plain[:n]))]
    return rows.select("*", F.explode(F.array(*hashes)).alias("hash")).filter(F.col("hash").isNotNull())


def _typed(n: int) -> list[Column]:
    """The first ``n`` template words of the window ``w``."""
    return [F.col("w").getField(str(k)) for k in range(n)]


def _raw(n: int, longest: int) -> list[Column]:
    return [F.col("w").getField(str(longest + k)) for k in range(n)]


def _plain(longest: int) -> list[Column]:
    """The template words of the window ``w`` with names as they are written."""
    return [F.when(t == NAME, r).otherwise(t) for t, r in zip(_typed(longest), _raw(longest, longest))]


def _found_words(n: int, longest: int) -> Column:
    """The first ``n`` words of the window ``w`` as written if its template holds a name or number, else null."""
    return F.when(reduce(or_, [t.isin(NAME, NUMBER) for t in _typed(n)]), F.array(*_raw(n, longest)))


def find_leaks(documents: DataFrame, benchmark: DataFrame, width: int = 5, min_share: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds.

    A pair is reported when at least ``min_share`` of the item's windows of ``width`` template words occur
    in the document with consistent placeholders. An occurrence that contradicts itself doesn't count, and leaves others
    in the same document untouched. Items with fewer words are searched by one window of
    their own length. Returns doc_id, item_id, share (of the item's windows), first_word and
    reworded (whether numbers or names differ). Null and empty texts hold nothing and match nothing; repeated rows count
    once. Other columns play no part.
    """
    items = _with_words(benchmark.select("item_id", "text").distinct()).filter("size(typed) > 0")
    # At most ``width`` different values.
    widths = [r[0] for r in items.select(F.least(F.size("typed"), F.lit(width)).alias("n")).distinct().collect()]
    if not widths:
        return documents.select("doc_id").limit(0).selectExpr("doc_id", "0L as item_id", "0D as share", "0L as first_word", "false as reworded")
    sought = []
    for n in sorted(widths):
        has = F.size("typed") >= width if n == width else F.size("typed") == n
        typed, plain = F.array(*_typed(n)), F.array(*_plain(n))
        windows = _windows(items.filter(has).withColumn("places", F.size("typed") - (n - 1)), [n])
        sought.append(windows.select("item_id", "places", "place", "hash", F.when(F.col("hash") == F.xxhash64(*_typed(n)), typed).otherwise(plain).alias("asked"),
                                     typed.alias("typed"), _found_words(n, n).alias("asked_words")))
    asked = reduce(DataFrame.unionByName, sought).withColumn(
        "values", F.expr(f"zip_with(typed, asked_words, (t, r) -> if(t between '{NAME}' and '{UNIT}', concat(t, r), null))")).drop("typed")
    if asked.count() <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    longest = max(widths)
    seen = _windows(_with_words(documents.select("doc_id", "text")), sorted(widths)).select("doc_id", F.col("place").alias("pos"), "w", F.col("hash").alias("seen"))
    # Equal hashes are checked by the words themselves.
    length = F.size("asked")
    same = lambda words: F.slice(F.array(*words), 1, length) == F.col("asked")
    hits = seen.join(asked, (F.col("seen") == F.col("hash")) & (same(_typed(longest)) | same(_plain(longest))))
    # A window without placeholders was met by its plain words, so they are the same on both sides.
    words = F.when(reduce(or_, [(length > k) & t.isin(NAME, NUMBER) for k, t in enumerate(_typed(longest))]), F.slice(F.array(*_raw(longest, longest)), 1, length))
    hits = hits.select("doc_id", "item_id", "places", "place", "pos", "values", F.coalesce(words, "asked_words").alias("words"))
    # Hits of one occurrence lie on the same or neighbouring offsets between document and item.
    pair = ["doc_id", "item_id", "places"]
    by_offset = Window.partitionBy(*pair).orderBy("offset")
    apart = F.coalesce(F.col("offset") - F.lag("offset").over(by_offset) > REACH, F.lit(True)).cast("int")
    hits = (hits.withColumn("offset", F.col("pos") - F.col("place")).withColumn("apart", apart)
            .withColumn("occurrence", F.sum("apart").over(by_offset)).withColumn("votes", F.count(F.lit(1)).over(Window.partitionBy(*pair, "offset"))))
    # One row for each window of the item in an occurrence: the one on the offset with most hits.
    placed = hits.groupBy(*pair, "occurrence", "place").agg(
        F.min_by(F.struct("pos", "words", "values"), F.struct(-F.col("votes"), "offset")).alias("hit"))
    swaps = F.expr("transform(filter(arrays_zip(hit.values, hit.words), p -> p.values is not null), p -> struct(p.values as old, p.words as new))")
    occurrences = placed.groupBy(*pair, "occurrence").agg(
        F.collect_set("place").alias("found"), F.min("hit.pos").cast("long").alias("first_word"),
        F.array_distinct(F.flatten(F.collect_list(swaps))).alias("swaps"))
    occurrences = occurrences.withColumn("reworded", F.expr("exists(swaps, p -> substring(p.old, 2) != p.new)")).filter(F.expr(CONSISTENT.format("swaps")))
    # Parts of an item count together as far as they agree, beginning with the largest part or with the unchanged ones.
    part = lambda *order: F.sort_array(F.collect_list(F.struct(*order, "first_word", "found", "swaps", "reworded")))
    size = (-F.size("found")).alias("size")
    joined = "array_union(a.swaps, o.swaps)"
    together = lambda parts: F.expr(
        f"aggregate({parts}, {NOTHING}, (a, o) -> if({CONSISTENT.format(joined)}, struct(array_union(a.found, o.found) as found, "
        f"least(a.first_word, o.first_word) as first_word, {joined} as swaps, a.reworded or o.reworded as reworded), a))")
    pairs = occurrences.groupBy(*pair).agg(part(size).alias("largest"), part(F.col("reworded").alias("later"), size).alias("unchanged"))
    pairs = pairs.select(*pair, together("unchanged").alias("a"), together("largest").alias("b"))
    pairs = pairs.select(*pair, F.when(F.size("a.found") >= F.size("b.found"), F.col("a")).otherwise(F.col("b")).alias("best"))
    return pairs.filter(F.size("best.found") >= F.col("places") * min_share).select(
        "doc_id", "item_id", (F.size("best.found") / F.col("places")).alias("share"), "best.first_word", "best.reworded")


def remove_leaks(documents: DataFrame, benchmark: DataFrame, width: int = 5, min_share: float = 0.5) -> DataFrame:
    """``documents`` without those that hold a benchmark item, see ``find_leaks``. Rows with a null doc_id stay."""
    return documents.join(find_leaks(documents, benchmark, width, min_share).select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def run_find_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
