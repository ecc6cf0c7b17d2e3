"""Bounded samples of labelled rows to learn from, chosen by id before any text is moved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_LABELS = 100


def labelled_ids(labelled: DataFrame, rows: int) -> DataFrame:
    """``doc_id`` and ``label`` of about ``rows`` rows of each label of ``labelled``, chosen by a hash of the id; rarer labels stay whole.

    Beyond ``MOST_LABELS`` labels each gets fewer rows, so that the sample as a whole stays bounded; no label is left out.
    """
    known = labelled.select("doc_id", "label").filter("doc_id is not null and label is not null")
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    labels = max(1, sizes.count())
    each = max(5, min(rows, rows * MOST_LABELS // labels))
    # Labels differ in size, not in number of rows each: one pass over the ids serves all of them.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return known.join(F.broadcast(sizes), "label").filter(draw < F.lit(float(each)) / F.col("n")).select("doc_id", "label")


def spread_over(text: Column, pieces: int, characters: int) -> Column:
    """``text`` itself, or if it is longer than ``pieces`` * ``characters``, so many pieces of it, evenly spread from start to end."""
    length = F.char_length(text)
    parts = [F.substring(text, F.floor((length - characters) * k / (pieces - 1)).cast("int") + 1, F.lit(characters)) for k in range(pieces)]
    return F.when(length > pieces * characters, F.concat(*parts)).otherwise(text)
