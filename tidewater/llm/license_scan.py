"""Search for license notices by diagonal voting.

All rolling word triples of all documents are joined with the triples of short license templates. Each hit
votes for a diagonal, the offset between the word's place in the document and in the template. All
votes on one diagonal make an exact occurrence; neighbouring diagonals are merged, so that longer
notices are still found when a few words were added, dropped or changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import ascii_lower, once

GRAM = 3
# Short phrases whose every exact occurrence counts, with their labels.
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]
# Wording of well-known public licenses; most of it has to be present. The triple that begins at a word with a star
# can't be missing: it tells licenses and versions with nearly the same wording apart.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-2", "*gnu general public license as published by the free software foundation either *version 2 of the license"),
    ("gpl-3", "*gnu general public license as published by the free software foundation either *version 3 of the license"),
    ("lgpl", "gnu lesser general public license"),
    ("lgpl", "*gnu lesser general public license as published by the free software foundation either version"),
    ("mpl-2", "mozilla public license version 2"),
    ("mpl-2", "mozilla public license v 2 0"),
    ("mpl-2", "subject to the terms of the *mozilla public license *v 2 0 if a copy of the mpl was not distributed with this file"),
    ("cc-by-sa", "cc by sa"),
]
# The names of Creative Commons licenses begin alike, so each is read up to what follows it: a version or "license".
CREATIVE_COMMONS = {"cc-by": "", "cc-by-sa": "sharealike", "cc-by-nd": "noderivatives", "cc-by-nc": "noncommercial", "cc-by-nc-sa": "noncommercial sharealike",
                    "cc-by-nc-nd": "noncommercial noderivatives"}
for _label, _terms in CREATIVE_COMMONS.items():
    for _end in ("license", "licence", "international", "unported", "1 0", "2 0", "2 5", "3 0", "4 0"):
        *_first, _third, _second, _last = f"creative commons attribution {_terms} {_end}".split()
        NOTICES.append((_label, " ".join([*_first, f"*{_third}", _second, _last])))
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _templates(spark: SparkSession, phrases: list, notices: list) -> DataFrame:
    rows = [(t, label, base, i, n - GRAM + 1, " ".join(words[i:i + GRAM]).replace("*", ""), [k for k, word in enumerate(words) if word[0] == "*"])
            for t, (label, base, words) in enumerate([(k, True, v.split()) for k, v in phrases] + [(k, False, v.split()) for k, v in notices])
            for n in [len(words)] for i in range(n - GRAM + 1)]
    return spark.createDataFrame(rows, "template int, label string, base boolean, place int, places int, template_gram string, needed array<int>")


def scan_licenses(documents: DataFrame, phrases: list = PHRASES, notices: list = NOTICES, min_cover: float = 0.8,
                  reach: int = 2) -> DataFrame:
    """License labels per document.

    ``phrases`` and ``notices`` are (label, words) pairs of at least three lower-case words. A phrase
    counts where its words stand consecutively. A notice counts where at least ``min_cover`` of its
    triples, and all that begin at a word with a star, lie on diagonals at most ``reach`` apart. Returns doc_id, n_words, spans (array of label, first_word,
    cover, base), and the figures derived from it: n_base, first_word, last_word, base_labels, labels, score (the
    best cover, 0 without any). Null and empty texts have no words. Rows equal in doc_id and text give one row.
    """
    spark = documents.sparkSession
    words = once(documents.select("doc_id", F.xxhash64("text").alias("digest"), F.array_remove(
        F.split(ascii_lower(F.coalesce("text", F.lit(""))), NOT_A_WORD), "").alias("w")), "w")
    grams = words.select("doc_id", "digest", F.size("w").cast("long").alias("n_words"), F.posexplode_outer(F.expr(
        f"transform(slice(w, 1, greatest(size(w) - {GRAM - 1}, 0)), (x, i) -> concat_ws(' ', x, w[i + 1], w[i + 2]))")).alias("pos", "gram"))
    grams = grams.withColumn("hash", F.xxhash64("gram"))
    # A constant of this job: a few hundred rows at most.
    templates = F.broadcast(_templates(spark, phrases, notices).withColumn("template_hash", F.xxhash64("template_gram")))
    same = (F.col("hash") == F.col("template_hash")) & (F.col("gram") == F.col("template_gram"))
    # The first triple of every document stays in any case and carries its word count.
    hits = grams.join(templates, same, "left").filter("template is not null or pos is null or pos = 0")
    document = ["doc_id", "digest", "n_words"]
    diagonals = hits.groupBy(*document, "template", "label", "base", "places", "needed", (F.col("pos") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("seen"))
    ordered = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(ordered) > reach) | F.col("base")
    bands = diagonals.withColumn("band", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(ordered))
    places = F.array_distinct(F.flatten(F.collect_list("seen")))
    spans = (bands.groupBy(*document, "template", "label", "base", "places", "needed", "band")
             .agg(F.min("diagonal").alias("first_word"), (F.size(places) / F.col("places")).alias("cover"),
                  (F.size(F.array_except("needed", places)) == 0).alias("decided")))
    found = F.col("template").isNotNull() & F.col("decided") & (F.col("cover") >= F.when(F.col("base"), 1.0).otherwise(min_cover))
    span = F.struct("first_word", "label", "cover", "base")
    base = found & F.col("base")
    return spans.groupBy(*document).agg(
        F.sort_array(F.collect_list(F.when(found, span))).alias("spans"), F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(found, F.col("label")))), ",").alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("cover"))), F.lit(0.0)).alias("score")).drop("digest")


def run_license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License labels of the ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")
