"""Spelling groups against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tidewater.llm.spelling_variants import signatures, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(texts: list[str | None]) -> set[tuple]:
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    rows = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return rows


def edited(word: str, rng: random.Random) -> str:
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abcéß") + word[at:], word[:at] + rng.choice("xyzÉ") + word[at + 1:]])


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randrange(4, 11))) for _ in range(60)] + ["Straße" * 30]
    for _ in range(3):
        words += [edited(w, rng) for w in words]
    texts = [" ".join(w for w in rng.choices(words, k=40) for _ in range(rng.randrange(1, 9))) for _ in range(120)]
    texts += [None, "", "12 --", texts[0], texts[0].upper()]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    assert {tuple(r) for r in spelling_variants(rows).collect()} == expected(texts)


def test_no_words_give_no_rows(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a b c",)], "text string")
    assert spelling_variants(rows).count() == 0
    assert spelling_variants(rows.limit(0)).columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_words_at_one_edit_share_a_signature():
    rng = random.Random(9)
    for _ in range(2000):
        a = "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(5, 14)))
        b = edited(a, rng)
        if a != b:
            short, long = sorted((a, b), key=len)
            keys = signatures([short], False), signatures([long], len(short) < len(long))
            assert np.intersect1d(*keys).size
