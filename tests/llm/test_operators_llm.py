"""The training-data operators against brute force, the libraries' own results and held-out labels, on small invented rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (decontamination, graph_search, jaccard_join, language_id, license_scan, line_dedup, piece_coding, ring_sharding,
                           token_counts, toxicity)

SCHEMA = "doc_id long, text string, lang string, h1 int"  # h1 clashes with a column that operators use inside


def made_up_documents() -> list[tuple]:
    """Texts invented for these tests: copies, near copies, odd characters, empty, null and very long ones."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = prose(120).split()
    texts = [None, "", "  \n\t", "one two", "One  TWO", "é É ß 中文 🙂", " ".join(base), " ".join(base), prose(5000)]
    for k in range(12):  # near copies with one changed word
        texts.append(" ".join([*base[:k * 9], "changed", *base[k * 9 + 1:]]))
    texts += [f"{prose(30)}\nThis line is the same in many documents\n{prose(20)}\n  THIS line is the same in many documents " for _ in range(5)]
    texts += [prose(rng.randint(1, 80)) for _ in range(30)]
    return [(i, t, None, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(documents, no_documents):
    sets = {}
    for i, text, *_ in made_up_documents():
        w = (text or "").lower().split() if (text or "").isascii() else text.replace("É", "\0").lower().replace("\0", "É").split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:  # labels spread over links until nothing changes
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(documents).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert jaccard_join.near_duplicates(no_documents).count() == 0
    assert {r.doc_id for r in jaccard_join.keep_one_of_each(documents).collect()} == {i for i in sets if label[i] == i}


def test_line_dedup_keeps_repeated_lines_in_the_largest_id(documents, no_documents):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents).collect()}
    holders = [i for i, t, *_ in made_up_documents() if t and "same in many" in t]
    assert [got[i].n_dropped for i in holders] == [2, 2, 2, 2, 0]
    for i, text, *_ in made_up_documents():
        if got[i].n_dropped == 0:
            assert got[i].text == text
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def walked(keys: list[int], nodes: list[tuple[int, int]], room: list[int]) -> list[int]:
    """Rows in each shard when all go home first, and those that find it full then walk clockwise to the next one with room."""
    filled, late = [0] * len(room), []
    for cell in keys:
        start = next((i for i, (c, _) in enumerate(nodes) if c >= cell), 0)
        if filled[nodes[start][1]] < room[nodes[start][1]]:
            filled[nodes[start][1]] += 1
        else:
            late.append(start)
    for start in late:
        filled[next(s for k in range(len(nodes)) for s in [nodes[(start + k) % len(nodes)][1]] if filled[s] < room[s])] += 1
    return filled


@pytest.mark.parametrize("slack", [0.0, 0.1, 0.3])
def test_ring_overflow_equals_walking(spark, slack):
    rng = random.Random(1)
    counts = [(rng.randrange(1 << ring_sharding.RING_BITS), rng.randint(1, 9)) for _ in range(60)]
    counts = sorted(dict(counts).items())
    total, shards, copies = sum(n for _, n in counts), 5, 4
    plan = ring_sharding.ring_plan(spark.createDataFrame(counts, "cell long, n long"), shards, copies, slack).collect()
    room = [-int(-total * (1 + slack) // shards)] * shards if slack else [total // shards + (s < total % shards) for s in range(shards)]
    expected = walked([c for c, n in counts for _ in range(n)], ring_sharding._virtual_nodes(spark, shards, copies), room)
    assert [sum(r.to_index - r.from_index for r in plan if r.shard == shard) for shard in range(shards)] == expected
    assert sorted((r.cell, i) for r in plan for i in range(r.from_index, r.to_index)) == [(c, i) for c, n in counts for i in range(n)]


def test_few_rows_move_to_other_shards_when_one_is_added(spark):
    rows = spark.range(50_000)
    before, after = (ring_sharding.assign_shards(rows, "id", n).select("id", F.col("shard").alias(f"of_{n}")) for n in (24, 25))
    moved = before.join(after, "id").filter("of_24 != of_25").count()
    assert moved < 0.2 * 50_000


def test_shards_are_even_and_slots_gapless(documents, no_documents):
    rows = ring_sharding.shard_documents(documents, 7).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1 and len(rows) == documents.count()
    assert ring_sharding.shard_documents(no_documents, 7).count() == 0


def test_license_phrases_and_notices(spark, no_documents):
    gpl = "Covered by the GNU General Public License, version 3."
    rows = [(1, "Under the MIT License. under THE mit-license", None, 1), (2, gpl, None, 1), (3, None, None, 1), (4, "the mit license", None, 1)]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 0, 4, "mit")
    assert (got[2].n_base, got[2].labels, got[2].first_word) == (0, "gpl-3", None)
    assert [got[i].score for i in (3, 4)] == [0, 0] and got[3].n_words == 0
    assert license_scan.scan_licenses(no_documents).count() == 0


def test_license_file_headers(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by\n"
              "the Free Software Foundation, either version 2 of the License, or (at your option) any later version.")
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file"
    texts = {header: "gpl-2", header.replace("version 2", "version 3"): "gpl-3", header.replace("published", "issued"): "gpl-2", header.replace("either ", ""): "gpl-2",
             header.replace("General", "Lesser General"): "lgpl", header.replace("General", "Affero General"): "", mpl: "mpl-2", mpl.replace("copy", "text"): "mpl-2"}
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(found)] == list(texts.values())


def test_leaks_are_found_with_exchanged_values_only_if_consistent(spark, no_documents):
    item = "The farmer sold 12 apples to the baker, then Anna bought 12 more apples and paid 5 dollars for all of them."
    swapped = item.replace("12", "40").replace("Anna", "Maria").replace("5", "9")
    broken = item.replace("12", "40", 1)
    rows = [(1, f"some words before. {item} and after", None, 1), (2, swapped, None, 1), (3, broken, None, 1), (4, None, None, 1), (5, "Nothing of that.", None, 1)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {(r.doc_id, r.item_id, r.reworded) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(1, 7, False), (2, 7, True)}
    assert {r.doc_id for r in decontamination.remove_leaks(docs, benchmark).collect()} == {3, 4, 5}
    assert decontamination.find_leaks(no_documents, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_in_other_letter_case(spark):
    item = "In the morning, Anna gave Peter the map, Maria called Tom, and then Paul left Rome with 12 dollars."
    texts = [item.upper(), item.lower(), item.lower().replace("12", "40"), item.upper().replace("ANNA GAVE", "NOBODY HAS").replace("CALLED TOM", "IS HERE").replace("LEFT", "SAW")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.share, r.reworded) for r in found} == {(0, 1.0, False), (1, 1.0, False), (2, 1.0, True)}


def test_leaks_stay_found_beside_other_text(spark):
    item = "The farmer sold 12 apples to the baker, then Bill paid the bill for 3 pears and 5 plums before they all went home again."
    changed, far = item.replace("12", "40"), " and so on" * 20
    texts = [changed + far + " The farmer sold 12 apples to the baker", item[20:] + far + " sold 77 apples to the baker", item.replace("3", "4").replace("5", "4"),
             item.replace("Bill", "Tom"), changed[:60] + far + changed[60:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 2, 3, 4]


def test_pieces_equal_the_library(documents, no_documents):
    library = piece_coding.load_model(piece_coding.default_model())
    texts = {i: t or "" for i, t, *_ in made_up_documents()}
    for r in piece_coding.code_pieces(documents).collect():
        ids = library.encode(texts[r.doc_id])
        assert (r.ids, r.n_tokens, r.decoded) == (",".join(map(str, ids)), len(ids), library.decode(ids))
    digest = piece_coding.digest_codes(piece_coding.code_pieces(documents)).filter("doc_id = 1").first()
    assert digest.ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert piece_coding.code_pieces(no_documents).count() == 0


def test_token_counts_equal_plain_search():
    scores = {"a": -1.0, "b": -1.5, "ab": -2.0, "abc": -2.2, "c": -3.0, "bc": -2.9}
    def best(word):
        if not word:
            return 0.0, 0
        return max((s + best(word[len(p):])[0], best(word[len(p):])[1] - 1) for p, s in scores.items() if word.startswith(p))
    words = ["a", "ab", "abc", "abca", "abcabc", "bcab", "cab", "abab"]
    assert token_counts.WordTrie(scores).counts(words) == {w: -best(w)[1] for w in words}


def test_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = graph_search.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), shard_rows=800).collect()
    assert {r.query_id for r in found} == set(range(0, 1500, 20))
    hits = 0
    for q in range(0, 1500, 20):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-score)[:20].tolist()))
    assert hits / (75 * 20) >= 0.9
    assert graph_search.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_among_many_copies_have_the_smallest_ids(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[rng.permutation(1500)[:700]] = vectors[7]
    copies = np.flatnonzero((vectors == vectors[7]).all(axis=1)).tolist()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = [copies[0], copies[5], copies[-1]]
    found = graph_search.nearest_neighbours(table, table.filter(F.col("vec_id").isin(asked)), shard_rows=800).collect()
    for q in asked:
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == [i for i in copies if i != q][:20]


def test_languages_are_told_apart_on_held_out_text(documents, no_documents):
    rng = random.Random(4)
    text = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(3)) for _ in range(40))
    kinds = {"xx": ["tha", "ing", "on"], "yy": ["sch", "ung", "ei"]}
    train = [(text(p), k) for k, p in kinds.items() for _ in range(40)]
    model = language_id.ByteTagger.fit([t for t, _ in train], [k for _, k in train], steps=60)
    fresh = [(text(p), k) for k, p in kinds.items() for _ in range(20)]
    assert [model.languages[i] for i in model.scores([t for t, _ in fresh]).argmax(axis=1)] == [k for _, k in fresh]
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(documents, model).collect()}
    assert [got[i] for i in (0, 1, 2)] == ["und"] * 3 and got[6] in kinds
    assert language_id.fit_language_model(no_documents) is None


def test_toxic_words_are_found_in_held_out_text(documents, no_documents):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(200)]
    def text(toxic):  # "zorkish" and "wugface" are insults made up for this test
        w = [rng.choice(words) for _ in range(150)]
        w[rng.randrange(150)] = rng.choice(["zorkish", "wugface"]) if toxic else "kindly"
        return " ".join(w)
    labels = [i % 2 for i in range(300)]
    model = toxicity.ToxicityModel.fit(toxicity.Sample.of([text(y) for y in labels], labels), rounds=3, steps=40)
    truth = np.array([i % 2 for i in range(80)])
    assert ((model.scores([text(y) for y in truth]) >= 0.5) == truth).mean() >= 0.95
    scored = toxicity.score_toxicity(documents, model)
    assert scored.columns == [*documents.columns, "toxicity"] and scored.filter("toxicity between 0 and 1").count() == documents.count()
    assert toxicity.fit_toxicity_model(no_documents, documents.selectExpr("doc_id", "1 as toxic")) is None
