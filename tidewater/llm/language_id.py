"""Language identification by a bidirectional gated recurrent network over bytes.

The network labels every byte of a text with language probabilities; a document's probabilities are pooled from
all its positions (mean log probability). Texts are cut into blocks of bytes that are read in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.recurrent import Adam, cell_gradients, run_cell, start_weights
from tidewater.llm.samples import labelled_ids, spread_over

HIDDEN = 8
# Bytes in a block.
BLOCK = 96
# Blocks that a worker scores at once.
BLOCKS_AT_ONCE = 1536
# Bounds on the training sample: rows of each language, about, and pieces of a text, which are spread over all of it.
SAMPLE_ROWS, PIECES, PIECE_CHARS = 600, 8, 500
UNKNOWN = "und"


def _gate_inputs(table: np.ndarray, block: np.ndarray) -> np.ndarray:
    """(T, 3H, B) for bytes (T, B): the table's rows, with each feature's values side by side."""
    return np.take(np.ascontiguousarray(table.T), block, axis=1).transpose(1, 0, 2)


class ByteTagger:
    """The network: one-hot bytes into a forward and a backward cell, then a softmax at every position."""

    def __init__(self, languages: list[str], parameters: dict[str, np.ndarray]):
        self.languages, self.parameters = languages, parameters

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], steps: int = 350, batch: int = 192, seed: int = 7) -> ByteTagger:
        """Learn from random blocks of the labelled texts."""
        rng = np.random.default_rng(seed)
        languages = sorted(set(labels))
        p = {f"{part}_{way}": start_weights(rng, *shape) for way in "fb" for part, shape in (("in", (256, 3 * HIDDEN)), ("re", (3 * HIDDEN, HIDDEN)))}
        p |= {"out": start_weights(rng, len(languages), 2 * HIDDEN), "bias": np.zeros((len(languages), 1), np.float32)}
        model, adam = cls(languages, p), Adam(p, 0.02)
        data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
        by_language = [[d for d, label in zip(data, labels) if label == language and len(d)] for language in languages]
        by_language = [d or [np.zeros(1, np.uint8)] for d in by_language]
        for step in range(steps):
            truth = rng.integers(len(languages), size=batch)
            block = np.zeros((BLOCK, batch), np.uint8)
            for i, language in enumerate(truth):
                text = by_language[language][rng.integers(len(by_language[language]))]
                start = rng.integers(max(1, len(text) - BLOCK + 1))
                part = text[start:start + BLOCK]
                block[:len(part), i] = part
            adam.rate = 0.02 * (1 - step / steps) + 0.001
            adam.apply(model.gradients(block, truth))
        return model

    def _states(self, block: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list, list]:
        p = self.parameters
        ahead, kept = run_cell(_gate_inputs(p["in_f"], block), p["re_f"], keep)
        back, kept_back = run_cell(_gate_inputs(p["in_b"], block[::-1]), p["re_b"], keep)
        return np.concatenate([ahead, back[::-1]], axis=1), kept, kept_back

    def _log_probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = self.parameters["out"] @ states + self.parameters["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def gradients(self, block: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        p, (states, kept, kept_back) = self.parameters, self._states(block, keep=True)
        wrong = np.exp(self._log_probabilities(states))
        wrong[:, truth, np.arange(len(truth))] -= 1
        wrong *= (block != 0)[:, None, :] / np.float32(max(1, (block != 0).sum()))
        outer = p["out"].T @ wrong
        g = {"out": np.tensordot(wrong, states, axes=([0, 2], [0, 2])), "bias": wrong.sum(axis=(0, 2))[:, None]}
        for way, part, memory, seen in (("f", outer[:, :HIDDEN], kept, block), ("b", outer[::-1, HIDDEN:], kept_back, block[::-1])):
            inputs, g[f"re_{way}"] = cell_gradients(part, p[f"re_{way}"], memory)
            g[f"in_{way}"] = np.zeros_like(p[f"in_{way}"])
            np.add.at(g[f"in_{way}"], seen.ravel(), inputs.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN))
        return g

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Mean log probabilities (text, language) over all bytes; zero for empty texts."""
        data = [np.frombuffer((t or "").encode(), np.uint8) for t in texts]
        lengths = np.array([len(d) for d in data], np.int64)
        blocks = -(-lengths // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        padded = np.zeros((int(blocks.sum()), BLOCK), np.uint8)
        starts, flat = np.concatenate([[0], np.cumsum(blocks)]) * BLOCK, padded.reshape(-1)
        for start, d in zip(starts, data):
            flat[start:start + len(d)] = d
        # Blocks of equal fill need no steps for padding; whole blocks first, the ends of texts by length.
        fill = np.full(len(padded), BLOCK)
        fill[starts[1:][blocks > 0] // BLOCK - 1] = (lengths - (blocks - 1) * BLOCK)[blocks > 0]
        order = np.argsort(-fill, kind="stable")
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(order), BLOCKS_AT_ONCE):
            some = order[at:at + BLOCKS_AT_ONCE]
            longest = fill[some[0]]
            states, _, _ = self._states(np.ascontiguousarray(padded[some, :longest].T))
            found = self._log_probabilities(states)
            if fill[some[-1]] < longest:
                found *= (np.arange(longest)[:, None] < fill[some])[:, None, :]
            np.add.at(total, owner[some], found.sum(axis=0).T)
        return total / np.maximum(lengths, 1)[:, None]


def fit_language_model(documents: DataFrame, rows: int = SAMPLE_ROWS) -> ByteTagger | None:
    """A model of the languages in ``lang``, learned from ``text`` on a bounded sample; None without labelled text."""
    chosen = labelled_ids(documents.filter("text is not null").select("doc_id", F.col("lang").alias("label")), rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", spread_over(F.col("text"), PIECES, PIECE_CHARS).alias("text"))
    sample = sorted((r.label, r.text) for r in texts.filter("text is not null").collect())
    return ByteTagger.fit([t for _, t in sample], [label for label, _ in sample]) if sample else None


def identify_languages(documents: DataFrame, model: ByteTagger | None) -> DataFrame:
    """doc_id, lang_pred and score (its pooled probability) for every whole text.

    Null texts and texts without a letter give 'und' with score 0, as do all texts without a model. Every row gives one
    row, repeated ones too; other columns play no part.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model and (model.languages, model.parameters))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value and ByteTagger(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                readable = np.array(part.column(2).to_pylist(), bool)
                names, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                if model and readable.any():
                    found = np.exp(model.scores([t if ok else None for t, ok in zip(part.column(1).to_pylist(), readable)]))
                    found /= found.sum(axis=1, keepdims=True)
                    names[readable] = np.array(model.languages, object)[found.argmax(axis=1)][readable]
                    score[readable] = found.max(axis=1)[readable]
                yield pa.record_batch([part.column(0), pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", letters.alias("letters")).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def run_language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of the ``documents`` table; a quarter of the rows, chosen by a hash of the id, is held out of training."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(documents.filter(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
