"""Periodic runs against a search over all starts and periods."""

from __future__ import annotations

import hashlib
import random

from tidewater.llm.periodic_runs import collapse_runs, run_report, runs_of


def expected(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def invented(rng: random.Random) -> list[str]:
    words = [chr(97 + rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.choice([0, 1, 5, 7, 20, 150]))]
    if words and rng.random() < 0.6:
        a, p = rng.randrange(len(words)), 1 + rng.randrange(1 + len(words) // 4)
        words = words[:a] + [words[a + (i - a) % p] for i in range(a, len(words))]
    return words * rng.randrange(1, 5)


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(2)
    for _ in range(150):
        texts = [invented(rng) for _ in range(8)]
        runs, collapsed = runs_of([" ".join(t).encode() for t in texts])
        for words, found, kept in zip(texts, runs.to_pylist(), collapsed.to_pylist()):
            want = expected(words)
            assert [(r["start"], r["length"], r["period"]) for r in found] == want
            dropped = {i for start, length, period in want for i in range(start + period, start + length)}
            assert kept == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_a_very_long_run_is_found_once():
    runs, collapsed = runs_of([b"so it goes on " * 50_000 + b"until here"])
    assert runs.to_pylist() == [[{"start": 0, "length": 200_000, "period": 4}]]
    assert collapsed.to_pylist() == ["so it goes on until here"]


def test_rows_and_columns_stay(spark):
    rows = [(1, "x  x\tx x\nx x é", 7), (1, "x  x\tx x\nx x é", 7), (2, None, 8), (3, "", None), (None, " \n ", 9)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int"))
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in found.collect()) == [(0, 0, ""), (1, 1, "x é"), (1, 1, "x é"), (2, 0, ""), (3, 0, "")]


def test_report_names_the_run_with_most_periods(spark):
    text = "a b a b a b a b a c c c c c c d d d d d d"
    first, empty = run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 9, 6, 1, 6000)
    assert first.runs_sha256 == hashlib.sha256(b"0,9,2\n9,6,1\n15,6,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert tuple(empty)[1:] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
