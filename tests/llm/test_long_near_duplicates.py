"""Near duplicates among long texts, whose sketches have different lengths. All texts are made up for the test."""

from __future__ import annotations

import random

from tidewater.llm.jaccard_join import near_duplicates


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_long_texts_link_as_by_brute_force(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10_000)}"
    passage = [word() for _ in range(300)]
    texts = []
    for size in (700, 1020, 1030, 2100):
        base = [word() for _ in range(size - 300)] + passage  # a passage that all of them share
        for changed in (0, 1, 12, 24, 30, 60):
            copy = list(base)
            for i in rng.sample(range(size), changed):
                copy[i] = word()
            texts.append(" ".join(copy + [word() for _ in range(changed)]))
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert 4 < len(set(component)) < len(texts)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {i: (len(s), component[i]) for i, s in enumerate(sets)}
