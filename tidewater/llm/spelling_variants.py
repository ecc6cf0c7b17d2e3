"""Groups spelling variants: each word points to its most frequent neighbour at one edit, and so on to a root.

One inserted, deleted or replaced character changes a word's multiset of letters, read as a set of (letter, copy)
elements, by at most two elements. Dealt into ``PARTS`` parts by a hash, these elements therefore agree in at least
``PARTS`` - 2 parts, and words that share such a choice of parts meet in an equi-join (PartEnum signatures). Letters say nothing of
their order, and a common signature would bring ever more words together as the vocabulary grows. The edit also lies in one of
``PIECES`` pieces of the word, the rest of which is unchanged, so each signature takes the letters of one piece and the
exact characters around it. Neither step loses a pair; each pair that meets is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shingles import mix
from tidewater.llm.text import ascii_lower, stored

PARTS, PIECES = 3, 2
# Elements by which two letter multisets can differ after one edit.
DISTANCE = 2
SHORTEST, FEWEST = 5, 3
WORDS_AT_ONCE = 20_000


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): all runs of Latin letters in the whole texts, A-Z in lower case. Null texts hold none."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(r"[a-zÀ-ÿ]+"), F.lit(0))
    return documents.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _letter_parts(letters: np.ndarray) -> np.ndarray:
    """(word, part) hashes of the letter multisets of the rows of ``letters``; 0 is no letter."""
    ordered = np.sort(letters, axis=1)
    copy = np.zeros(ordered.shape, np.uint64)
    for k in range(1, ordered.shape[1]):
        copy[:, k] = np.where(ordered[:, k] == ordered[:, k - 1], copy[:, k - 1] + np.uint64(1), 0)
    element = mix(ordered.astype(np.uint64) * np.uint64(1 << 32) + copy + np.uint64(1))
    element[ordered == 0] = 0
    part = (element >> np.uint64(7)) % np.uint64(PARTS)
    return np.stack([np.where(part == k, element, np.uint64(0)).sum(axis=1, dtype=np.uint64) for k in range(PARTS)], axis=1)


def signatures(words: list[str], longer: bool) -> np.ndarray:
    """(word, signature) hashes. Words at one edit share one, if the longer of two unequal words is read as ``longer``."""
    width = max(map(len, words))
    codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    length = (codes > 0).sum(axis=1)[:, None]
    base, at = length - int(longer), np.arange(width)[None]
    found = []
    for piece in range(PIECES):
        start, end = base * piece // PIECES, length - (base - base * (piece + 1) // PIECES)
        # Characters behind the piece are placed by their distance from the end.
        place = np.where(at < start, at, at - length + (1 << 20)).astype(np.uint64)
        around = mix(codes.astype(np.uint64) * np.uint64(1 << 32) + place)
        around[((at >= start) & (at < end)) | (at >= length)] = 0
        exact = mix(around.sum(axis=1, dtype=np.uint64) + base[:, 0].astype(np.uint64) * np.uint64(PIECES) + np.uint64(piece))
        parts = _letter_parts(np.where((at >= start) & (at < end), codes, 0))
        for number, chosen in enumerate(combinations(range(PARTS), PARTS - DISTANCE)):
            key = exact + np.uint64(number)
            for k in chosen:
                key = mix(key) + parts[:, k]
            found.append(mix(key))
    return np.stack(found, axis=1)


def _with_signatures(words: DataFrame) -> DataFrame:
    """One row for each word and signature: word, n, longer, signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, WORDS_AT_ONCE):
                part = batch.slice(at, WORDS_AT_ONCE)
                # Very long words are worked on apart, so that they don't widen the arrays of all others.
                by_length = part.take(np.argsort(pa.compute.utf8_length(part.column(0)).to_numpy(), kind="stable"))
                for low in range(0, by_length.num_rows, 2000):
                    some = by_length.slice(low, 2000)
                    for longer in (False, True):
                        keys = signatures(some.column(0).to_pylist(), longer)
                        rows = some.take(pa.array(np.repeat(np.arange(some.num_rows), keys.shape[1])))
                        yield pa.record_batch([*rows.columns, pa.array(np.full(rows.num_rows, longer)), pa.array(keys.ravel().view(np.int64))],
                                              names=["word", "n", "longer", "signature"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, longer boolean, signature long")


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): each pair of ``words`` (word, n; each word once) at exactly one edit, once."""
    keyed = _with_signatures(words)
    a = keyed.filter("not longer").select("signature", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = keyed.select("signature", F.col("word").alias("b"), F.col("n").alias("b_n"), "longer")
    one_edit = (F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b, (a["signature"] == b["signature"]) & one_edit).select("a", "a_n", "b", "b_n").distinct()


def group_spellings(words: DataFrame, times: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n`` for ``words`` (word, n; each word once).

    ``n_near`` counts the words at one edit. ``form`` is the most frequent of them (ties: the smallest), if it is at least ``times`` as
    frequent as the word, else null. ``root`` is where following forms ends: the word itself if it has none. ``times`` must
    be over 1, so that forms never lead in a circle.
    """
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = both.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("best"))
    leads = -F.col("best.less") >= times * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.b")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")), "spelling-forms")
    # Each round doubles the way that a word has gone towards its root.
    way = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = way.select(F.col("word").alias("root"), F.col("root").alias("next"))
        way = stored(way.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if way.filter("moved").isEmpty():
            break
        way = way.drop("moved")
    return forms.join(way.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """The spelling groups of all words of ``documents`` (column ``text``) with at least ``shortest`` letters and ``fewest`` occurrences.

    Other columns of ``documents`` play no part; repeated rows count each time. Without words the result is empty.
    """
    counted = count_words(documents).filter((F.char_length("word") >= shortest) & (F.col("n") >= fewest))
    return group_spellings(stored(counted, "spelling-words"))
