"""Near-duplicate components that only meet through pairs of documents that aren't central."""

from __future__ import annotations

import random

from tidewater.llm.jaccard_join import near_duplicates


def test_chains_of_edits_equal_all_pairs(spark):
    """Made-up texts, each a few words away from the one before it."""
    rng, rows = random.Random(3), []
    for _ in range(15):
        words = [f"w{rng.randrange(4000)}" for _ in range(120)]
        for _ in range(25):
            rows.append((len(rows), " ".join(words)))
            for _ in range(3):
                words[rng.randrange(len(words))] = f"w{rng.randrange(4000)}"
    sets = [{tuple(text.split()[i:i + 5]) for i in range(116)} for _, text in rows]
    label = list(range(len(rows)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))
