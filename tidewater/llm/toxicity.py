"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is read as overlapping windows of words. Each word enters by its own vector, if it was frequent
enough in training, and by the vectors of its character sequences, so that unseen forms of a word count too. The
network reads a window in both directions, attention picks the telling words, and the highest window
score is the document's. Labels name documents, not passages: training learns from the windows of a toxic document
that look worst so far, and from the worst-looking windows of clean ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidewater.llm.recurrent import Adam, cell_gradients, run_cell, sigmoid, start_weights
from tidewater.llm.samples import labelled_ids

HIDDEN, DEPTH = 8, 8
WINDOW, STRIDE = 48, 24
# Longer words are read in parts, so nothing of a text is left out.
WORD_CHARS = 24
WORD = re.compile(rf"[^\W_]{{1,{WORD_CHARS}}}")
CHAR_ROWS = 1 << 14
# Bounds on the training sample: rows of each label, about, and windows of a text, which are spread over all of it.
SAMPLE_ROWS, SAMPLE_WINDOWS = 2500, 64
WINDOWS_AT_ONCE = 2048
# Texts whose windows are numbered and counted together, so that no intermediate array spans the whole sample.
TEXTS_AT_ONCE = 200


def char_features(words: list[str], longest: int = 3) -> np.ndarray:
    """(word, feature) rows of the character table: all runs of three and five characters, word edges included; 0 is none.

    There are columns for words of ``longest`` characters, or for the longest of ``words``.
    """
    longest = max(longest, *map(len, words), 3)
    codes = np.zeros((len(words), longest + 2), np.uint32)
    codes[:, 1:-1] = np.array(words, f"U{longest}").view(np.uint32).reshape(len(words), longest)
    codes[:, 0] = 1
    codes[np.arange(len(words)), np.array([len(w) for w in words]) + 1] = 2
    found = []
    for run in (3, 5):
        h = np.zeros((len(words), longest + 3 - run), np.uint32)
        for k in range(run):
            h = (h ^ codes[:, k:k + h.shape[1]]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        found.append(np.where(codes[:, run - 1:] > 0, h % (CHAR_ROWS - 1) + 1, 0))
    return np.concatenate(found, axis=1).astype(np.int32)


def windows_of(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows (n, WINDOW) that cover all of ``ids``; -1 fills up the last."""
    n = max(1, -(-(len(ids) - WINDOW) // STRIDE) + 1)
    padded = np.full((n - 1) * STRIDE + WINDOW, -1, np.int32)
    padded[:len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


@dataclass
class Sample:
    """Windows (n, WINDOW) of numbers of ``words``, the text that each is from, and the label of each text."""

    words: list[str]
    windows: np.ndarray
    owner: np.ndarray
    truth: np.ndarray

    @classmethod
    def of(cls, texts: list[str], labels: list[int]) -> Sample:
        return cls.joined(pa.table({"label": labels, **sampled_windows(texts)}))

    @classmethod
    def joined(cls, rows: pa.Table) -> Sample:
        """From rows (label, words, windows), where windows count within the row's words."""
        words, windows = (rows.column(c).combine_chunks() for c in ("words", "windows"))
        coded = words.flatten().dictionary_encode()
        first = np.cumsum(words.value_lengths().to_numpy()) - words.value_lengths().to_numpy()
        size = windows.value_lengths().to_numpy()
        local = windows.flatten().to_numpy()
        known = coded.indices.to_numpy()
        ends, numbers = np.concatenate([[0], np.cumsum(size)]), np.full(len(local), -1, np.int32)
        for k in range(0, len(rows), TEXTS_AT_ONCE):
            part = slice(ends[k], ends[min(k + TEXTS_AT_ONCE, len(rows))])
            filled = local[part] >= 0
            places = local[part] + np.repeat(first[k:k + TEXTS_AT_ONCE], size[k:k + TEXTS_AT_ONCE])
            numbers[part][filled] = known[places[filled]]
        return cls(coded.dictionary.to_pylist() or ["-"], numbers.reshape(-1, WINDOW), np.repeat(np.arange(len(rows)), size // WINDOW), rows.column("label").to_numpy())


def sampled_windows(texts: list[str | None]) -> dict[str, pa.Array]:
    """The windows of each text, at most ``SAMPLE_WINDOWS`` from start to end, as numbers of the row's different words."""
    words, windows = [], []
    for text in texts:
        found = WORD.findall((text or "").lower())
        index: dict[str, int] = {}
        rows = windows_of(np.array([index.setdefault(w, len(index)) for w in found], np.int32))
        if len(rows) > SAMPLE_WINDOWS:
            rows = rows[np.linspace(0, len(rows) - 1, SAMPLE_WINDOWS).astype(int)]
        used, numbers = np.unique(rows, return_inverse=True)
        names = list(index)
        words.append([names[i] for i in used if i >= 0])
        windows.append((numbers.reshape(-1) - int(used[0] < 0)).astype(np.int32))
    return {"words": pa.array(words, pa.list_(pa.string())), "windows": pa.array(windows, pa.list_(pa.int32()))}


class ToxicityModel:
    def __init__(self, vocabulary: dict[str, int], parameters: dict[str, np.ndarray]):
        self.vocabulary, self.parameters = vocabulary, parameters

    def word_inputs(self, words: list[str]) -> np.ndarray:
        """The vectors (word, DEPTH) of ``words``, which come sorted by length, so that short ones have few features."""
        parts = [words[k:k + 4000] for k in range(0, len(words), 4000)]
        return np.concatenate([self.inputs_at(np.array([self.vocabulary.get(w, 0) for w in p], np.int32), char_features(p)) for p in parts])

    def inputs_at(self, own: np.ndarray, chars: np.ndarray) -> np.ndarray:
        p = self.parameters
        out = p["word"][own]
        for k in range(0, len(own), 5000):
            out[k:k + 5000] += p["char"][chars[k:k + 5000]].sum(axis=1) * 0.2
        return out

    def forward(self, vectors: np.ndarray, block: np.ndarray, keep: bool = False):
        """Logits of windows (WINDOW, B) of rows of ``vectors``; rows -1 are empty."""
        p, states, kept = self.parameters, [], []
        # The last row stands for an empty place.
        table = np.concatenate([vectors, np.zeros((1, DEPTH), np.float32)])
        seen = np.ascontiguousarray(table[block].transpose(0, 2, 1))
        for way in "fb":
            inputs = p[f"in_{way}"] @ (seen if way == "f" else seen[::-1]) + p[f"start_{way}"]
            found, memory = run_cell(inputs, p[f"re_{way}"], keep)
            states.append(found if way == "f" else found[::-1])
            kept.append(memory)
        both = np.concatenate(states, axis=1)
        weight = (p["attention"] @ both)[:, 0] - 30.0 * (block < 0)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,thb->hb", weight, both)
        return (p["out"] @ pooled)[0] + p["bias"][0], (seen, both, weight, pooled, kept)

    def gradients(self, own: np.ndarray, chars: np.ndarray, block: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        p, vectors = self.parameters, self.inputs_at(own, chars)
        logits, (seen, both, weight, pooled, kept) = self.forward(vectors, block, keep=True)
        wrong = ((sigmoid(logits) - truth) / len(truth)).astype(np.float32)
        g = {"out": (pooled @ wrong)[None], "bias": np.array([wrong.sum()], np.float32)}
        d_pooled = p["out"].T * wrong
        d_weight = np.einsum("hb,thb->tb", d_pooled, both)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attention"] = np.einsum("tb,thb->h", d_score, both)[None]
        outer = weight[:, None] * d_pooled + d_score[:, None] * p["attention"].T
        d_seen = np.zeros_like(seen)
        for way, part, memory in (("f", outer[:, :HIDDEN], kept[0]), ("b", outer[::-1, HIDDEN:], kept[1])):
            d_inputs, g[f"re_{way}"] = cell_gradients(part, p[f"re_{way}"], memory)
            d_inputs = d_inputs if way == "f" else d_inputs[::-1]
            g[f"start_{way}"] = d_inputs.sum(axis=(0, 2))[:, None]
            g[f"in_{way}"] = np.tensordot(d_inputs, seen, axes=([0, 2], [0, 2]))
            d_seen += p[f"in_{way}"].T @ d_inputs
        d_vectors = np.zeros((len(vectors) + 1, DEPTH), np.float32)
        np.add.at(d_vectors, block, d_seen.transpose(0, 2, 1))
        g["word"], g["char"] = np.zeros_like(p["word"]), np.zeros_like(p["char"])
        np.add.at(g["word"], own, d_vectors[:-1])
        np.add.at(g["char"], chars.ravel(), np.repeat(d_vectors[:-1] * 0.2, chars.shape[1], axis=0))
        g["word"][0] = g["char"][0] = 0  # no word, no characters
        return g

    def window_logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return np.concatenate([self.forward(vectors, np.ascontiguousarray(windows[k:k + WINDOWS_AT_ONCE].T))[0] for k in range(0, len(windows), WINDOWS_AT_ONCE)])

    @classmethod
    def fit(cls, sample: Sample, rounds: int = 6, steps: int = 70, batch: int = 128, seed: int = 5) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        words, windows, owner, truth = sample.words, sample.windows, sample.owner, sample.truth
        # In how many texts of each label a word stands.
        share = [np.zeros(len(words), np.int64) for _ in (0, 1)]
        for k in range(0, len(truth), TEXTS_AT_ONCE):
            part = slice(*np.searchsorted(owner, [k, k + TEXTS_AT_ONCE]))
            held = np.unique(owner[part, None] * np.int64(len(words) + 1) + windows[part] + 1)
            text, word = held // (len(words) + 1), held % (len(words) + 1) - 1
            for label in (0, 1):
                share[label] += np.bincount(word[(word >= 0) & (truth[text] == label)], minlength=len(words))
        counts = share[0] + share[1]
        vocabulary = {w: i + 1 for i, w in enumerate(sorted(w for w, n in zip(words, counts.tolist()) if n >= 3))}
        p = {f"{part}_{way}": start_weights(rng, *shape) for way in "fb" for part, shape in (("in", (3 * HIDDEN, DEPTH)), ("re", (3 * HIDDEN, HIDDEN)))}
        p |= {f"start_{way}": np.zeros((3 * HIDDEN, 1), np.float32) for way in "fb"}
        p |= {"attention": start_weights(rng, 1, 2 * HIDDEN), "out": start_weights(rng, 1, 2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        p |= {"word": np.zeros((len(vocabulary) + 1, DEPTH), np.float32), "char": 0.1 * start_weights(rng, CHAR_ROWS, DEPTH)}
        p["char"][0] = 0
        # Words start with how much more often toxic texts have them.
        n = [max(1, int((truth == label).sum())) for label in (0, 1)]
        odds = (np.log((share[1] + 0.5) / n[1]) - np.log((share[0] + 0.5) / n[0])).astype(np.float32)
        odds[counts < 3] = 0
        own = np.array([vocabulary.get(w, 0) for w in words], np.int32)
        p["word"][own, 0] = np.where(own > 0, np.clip(odds, -2, 4) / 2, 0)
        model = cls(vocabulary, p)
        longest = max(3, *map(len, words), 3)
        chars = np.empty((len(words), 2 * longest - 2), np.int32)
        for k in range(0, len(words), 4000):
            chars[k:k + 4000] = char_features(words[k:k + 4000], longest)
        telling = np.append(np.maximum(odds, 0), np.float32(0))  # an empty place, -1, takes the last
        looks = np.concatenate([telling[windows[k:k + WINDOWS_AT_ONCE]].max(axis=1) for k in range(0, len(windows), WINDOWS_AT_ONCE)])
        adam = Adam(p, 0.01)
        for turn in range(rounds):
            adam.rate = 0.01 * (1 - turn / rounds)
            order = np.lexsort((-looks, owner))
            worst = order[np.concatenate([[True], owner[order][1:] != owner[order][:-1]])]
            toxic, clean = worst[truth[owner[worst]] == 1], worst[truth[owner[worst]] == 0]
            others = np.flatnonzero(truth[owner] == 0)
            if not len(toxic) or not len(clean):
                break
            for _ in range(steps):
                picked = np.concatenate([rng.choice(toxic, batch // 2), rng.choice(clean, batch // 3), rng.choice(others, batch // 6)])
                used, block = np.unique(windows[picked].T, return_inverse=True)
                block = block.reshape(WINDOW, -1).astype(np.int32)
                if used[0] < 0:
                    used, block = used[1:], block - 1
                adam.apply(model.gradients(own[used], chars[used], block, (truth[owner[picked]] == 1).astype(np.float32)))
            looks = model.window_logits(model.inputs_at(own, chars), windows)
        return model

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The highest window probability of each text."""
        found = [WORD.findall((t or "").lower()) for t in texts]
        words = sorted(set().union(*found), key=len) or ["-"]
        index = {w: i for i, w in enumerate(words)}
        vectors = self.word_inputs(words)
        split = [windows_of(np.array([index[w] for w in ws], np.int32)) for ws in found]
        starts = np.concatenate([[0], np.cumsum([len(s) for s in split])[:-1]])
        return sigmoid(np.maximum.reduceat(self.window_logits(vectors, np.concatenate(split)), starts).astype(float))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """A model learned from about ``rows`` toxic and as many clean rows, chosen by a hash of their ids; None without both."""
    # Ids and labels choose the sample; only its texts are moved, as windows.
    known = documents.select("doc_id").join(labels.select("doc_id", F.col("toxic").alias("label")).filter("toxic in (0, 1)"), "doc_id")
    chosen = documents.select("doc_id", "text").join(F.broadcast(labelled_ids(known, rows)), "doc_id").select("doc_id", "label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = sampled_windows(part.column(2).to_pylist())
                yield pa.record_batch([part.column(0).cast(pa.string()), part.column(1).cast(pa.int32()), *found.values()], names=["id", "label", *found])

    sample = chosen.mapInArrow(run, "id string, label int, words array<string>, windows array<int>").toArrow().sort_by("id")
    if len(sample.column("label").unique()) < 2:
        return None
    return ToxicityModel.fit(Sample.joined(sample))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``documents`` with ``toxicity``, the probability that a text is toxic, from all its windows.

    Null and empty texts are scored as an empty window; without a model every score is 0. Rows and other columns stay as they
    are; a column named ``toxicity`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model and (model.vocabulary, model.parameters))
    kept = documents.drop("toxicity")
    place = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value and ToxicityModel(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                scores = model.scores(part.column(place).to_pylist()) if model else np.zeros(part.num_rows)
                yield pa.record_batch([*part.columns, pa.array(scores, pa.float64())], names=[*part.schema.names, "toxicity"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("toxicity", DoubleType())]))


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the ``documents`` table; a fifth of the rows, chosen by a hash of the id, is held out of training."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity_model(documents.filter(~held_out), spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                                                   (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
