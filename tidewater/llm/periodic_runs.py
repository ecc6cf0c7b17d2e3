"""Finds stretches of text that repeat themselves at once: the same words over and over, at least four times.

Texts are compressed with Re-Pair: the most frequent pairs of neighbouring words become symbols, then pairs of symbols, until none
repeats in a text. What is left is halved down to single symbols. A run that lies in a symbol's text but in neither half of
it crosses the place where the halves meet, so each symbol is searched for such runs once. They are then moved to all places where the symbol
stands, where runs cut off by a symbol's end are replaced by the whole run, found in a larger symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.shingles import mix

# A run has at least so many words and so many periods.
SHORTEST, REPEATS = 6, 4
# Bytes of text compressed together; a longer text makes a batch of its own.
BATCH_BYTES = 1 << 21
TESTS_AT_ONCE = 1 << 21
RUNS = "array<struct<start: long, length: long, period: long>>"


def _ramp(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each unit of each size the index of the size, and the unit's number from 0."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Words:
    """Word ids of several texts with hashes of all stretches."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(ids), 0x9E3779B97F4A7C15, np.uint64)]), dtype=np.uint64)
        self.total = np.concatenate([[np.uint64(0)], np.cumsum(mix(ids.astype(np.uint64) + np.uint64(1)) * self.power[:-1], dtype=np.uint64)])

    def repeats(self, low: np.ndarray, high: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the words from ``low`` to before ``high`` stand again ``period`` words later."""
        return (self.total[high] - self.total[low]) * self.power[period] == self.total[high + period] - self.total[low + period]

    def reach(self, at: np.ndarray, period: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
        """How many words from ``at`` on (``way`` 1) or before it (-1) stand again a period later, up to ``room``."""
        low, high = np.zeros_like(room), room.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.repeats(at, at + middle, period) if way > 0 else self.repeats(at - middle, at, period)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def crossing(self, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Rows (node, start, end, period) of the runs in each node's text that touch its middle, as far as they lie in it.

        With four periods, two at least lie on one side of the middle, so a square begins or ends there.
        """
        found = [np.zeros((0, 4), np.int64)]
        tests = np.cumsum(end - start)
        for part in np.split(np.arange(len(start)), np.searchsorted(tests, np.arange(TESTS_AT_ONCE, tests[-1] if len(tests) else 0, TESTS_AT_ONCE))):
            for right in (True, False):
                side = end[part] - middle[part] if right else middle[part] - start[part]
                owner, period = _ramp(np.minimum(side // 2, (end[part] - start[part]) // REPEATS))
                node, period = part[owner], period + 1
                at = middle[node] if right else middle[node] - 2 * period
                for test in (lambda: self.ids[at] == self.ids[at + period], lambda: self.repeats(at, at + period, period)):
                    kept = test()
                    node, period, at = node[kept], period[kept], at[kept]
                low = at - self.reach(at, period, at - start[node], -1)
                high = at + period + self.reach(at, period, end[node] - at - period, 1)
                kept = high - low >= np.maximum(SHORTEST, REPEATS * period)
                found.append(np.stack([node, low, high, period], axis=1)[kept])
        return np.concatenate(found)


def pair_up(ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Re-Pair in rounds. Yields symbol, start, middle and end of all places replaced in a round, sorted by symbol; at last
    (starts,) of the symbols left.

    Each round replaces all pairs that are more frequent than those they overlap.
    """
    symbols, starts, unused = ids.copy(), np.arange(len(ids) + 1), len(ids)
    maybe = np.ones(len(ids), bool)  # pairs that may repeat
    maybe[-1:] = False
    while True:
        at = np.flatnonzero(maybe)
        key = symbols[at] << 32 | symbols[at + 1]
        order = np.argsort(key, kind="stable")
        first = np.concatenate([[True], key[order][1:] != key[order][:-1]])[:len(at)]
        kind = np.empty(len(at), np.int64)
        kind[order] = np.cumsum(first) - 1
        count = np.bincount(kind)[kind] if len(at) else kind
        maybe[at[count < 2]] = False
        at, kind, count = at[count > 1], kind[count > 1], count[count > 1]
        if not len(at):
            break
        weight = np.zeros(len(symbols) + 1, np.int64)
        weight[at] = count << 32 | kind
        before, here, after = weight[at - 1], weight[at], weight[at + 1]
        # The same pair over and over, as in "a a a a": every second one is taken.
        head = np.maximum.accumulate(np.where((before != here) | (at == 0), at, 0))
        taken = (here >= before) & (here >= after) & ((at - head) % 2 == 0)
        at, kind = at[taken], kind[taken]
        by_kind = np.argsort(kind, kind="stable")
        yield kind[by_kind], starts[at][by_kind], starts[at + 1][by_kind], starts[at + 2][by_kind]
        symbols[at] = unused + kind
        unused += int(kind.max()) + 1
        maybe[at] = True
        maybe[at[at > 0] - 1] = True
        # The second symbol of a pair goes, and with it its own pair; the new symbol's pair is open already.
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols, maybe, starts = symbols[stay], maybe[stay], starts[np.append(stay, True)]
        maybe[-1:] = False
    yield (starts[:-1],)


def find_runs(ids: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs, sorted by start and period.

    ``ids`` are the words of several texts, which begin at ``limits[:-1]``; texts share no id.
    """
    words, found = Words(ids), [np.zeros((0, 3), np.int64)]
    for symbol, *places in pair_up(ids):
        start, middle, end = places if places else (symbol, None, None)
        if not places:
            # Halve what is left of each text: the n-th symbol is the middle of as many symbols as n has twos.
            text = np.searchsorted(limits, start, "right") - 1
            heads = np.searchsorted(start, limits)
            place = np.arange(len(start)) - heads[text]
            twos = place & -place
            rest = np.append(start, limits[-1])
            middle, end = start, rest[np.minimum(np.arange(len(start)) + twos, heads[text + 1])]
            start, symbol = rest[np.arange(len(start)) - twos], np.arange(len(start))
        long = end - start >= SHORTEST
        symbol, start, middle, end = symbol[long], start[long], middle[long], end[long]
        _, first, copies = np.unique(symbol, return_index=True, return_counts=True)
        runs = words.crossing(start[first], middle[first], end[first])
        owner, copy = _ramp(copies[runs[:, 0]])
        node = runs[owner, 0]
        moved = start[first[node] + copy] - start[first[node]]
        found.append(np.stack([runs[owner, 1] + moved, runs[owner, 2] + moved, runs[owner, 3]], axis=1))
    runs = np.concatenate(found)
    # Of runs with one period, those inside others are cut-off parts.
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reached = runs[:, 1] + runs[:, 2] * (len(ids) + 1)
    runs = runs[np.concatenate([[True], reached[1:] > np.maximum.accumulate(reached)[:-1]])[:len(runs)]]
    # Of periods for one stretch, the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[:len(runs)]]
    exact = [r for run in runs.tolist() for r in _exact(ids, *run)]
    return np.array(sorted(exact, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def _exact(ids: np.ndarray, start: int, end: int, period: int) -> list[tuple[int, int, int]]:
    """The run itself if its words do repeat, else (hashes were equal by chance) the parts that do."""
    same = ids[start:end - period] == ids[start + period:end]
    if same.all():
        return [(start, end, period)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]]))).reshape(-1, 2) + start
    return [(a, b + period, period) for a, b in edges.tolist() if b + period - a >= max(SHORTEST, REPEATS * period)]


def _batches(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    batch: list[bytes] = []
    size = 0
    for text in texts:
        batch.append(text or b"")
        size += len(batch[-1])
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def runs_of(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without their repeats."""
    split = [t.split() for t in texts]
    limits = np.cumsum([0, *map(len, split)])
    # A word's id is the place where its text has it first.
    ids = np.empty(limits[-1], np.int64)
    for words, a, b in zip(split, limits[:-1].tolist(), limits[1:].tolist()):
        ids[a:b] = np.fromiter(map({}.setdefault, words, range(a, b)), np.int64, b - a)
    runs = find_runs(ids, limits)
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    stays = np.cumsum(change[:-1]) == 0
    kept = [b" ".join(words if stays[a:b].all() else compress(words, stays[a:b].tolist())) for words, a, b in zip(split, limits[:-1], limits[1:])]
    heads = np.searchsorted(runs[:, 0], limits)
    begin = np.repeat(limits[:-1], np.diff(heads))
    rows = pa.StructArray.from_arrays([runs[:, 0] - begin, runs[:, 1] - runs[:, 0], runs[:, 2]], names=["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(heads, pa.int32()), rows), pa.array(kept, pa.binary()).cast(pa.string())


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs``, the periodic runs of the whole text, and ``collapsed``, the text without their repeats.

    Words are parted by blanks. A run (start in words from 0, length, period) has at least ``SHORTEST`` words and ``REPEATS`` periods;
    of each run the first period stays in ``collapsed``, which is joined with single spaces. Null and
    texts without words have no runs and an empty ``collapsed``. Columns named ``runs`` or ``collapsed`` are replaced; all others, and all rows, stay.
    """
    kept = documents.drop("runs", "collapsed")
    place = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _batches(batch.column(place).cast(pa.binary()).to_pylist()):
                part = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.record_batch([*part.columns, *runs_of(texts)], names=[*part.schema.names, "runs", "collapsed"])

    added = StructType.fromDDL(f"runs {RUNS}, collapsed string")
    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))


def run_report(documents: DataFrame) -> DataFrame:
    """One row per document: number of runs, the run with the most periods (ties: first start, then shortest period), and digests.

    ``runs_sha256`` is over a line ``start,length,period`` for each run, ``collapsed_sha256`` over the text without repeats.
    """
    def more_periods(a, b):
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(left > right, -1).when(left < right, 1).when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(
            F.signum(a["period"] - b["period"]).cast("int"))

    rows = collapse_runs(documents.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    top = F.get(F.array_sort("runs", more_periods), 0)
    return rows.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.call_function("div", F.lit(1000) * F.col("top.length"), F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
