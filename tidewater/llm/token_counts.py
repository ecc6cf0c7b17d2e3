"""Token counts under a unigram vocabulary, by dynamic programming over a trie of words.

The best segmentation of a word extends the best segmentations of its prefixes. Words with the same beginning
share them, so the distinct words of a batch are entered into a trie, in sorted order, and each trie
node is scored once. The count at a word's last node is kept and summed up over the texts.

Piece probabilities follow Zipf's law over the vocabulary's order: a piece at rank r has the score -log(r + 2).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.piece_coding import UNIT, load_model, model_bytes

# Words whose counts a worker keeps between batches.
REMEMBERED = 400_000
# Score of a character outside the vocabulary, which is counted by its UTF-8 bytes.
UNKNOWN = -30.0


def piece_scores(model: bytes) -> dict[str, float]:
    """The vocabulary's ordinary pieces with their scores."""
    library = load_model(model)
    plain = [i for i in range(len(library)) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    return {library.id_to_piece(i): -log(rank + 2) for rank, i in enumerate(plain)}


class WordTrie:
    """Token counts of words; nodes of the path to the word entered last are kept, the others are done."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """The number of tokens in the best segmentation of each word; of equal scores the fewest tokens."""
        scores, longest = self.scores, self.longest
        path: list[tuple[float, int]] = [(0.0, 0)]  # score and negative count at each depth of the current path
        last, terminal = "", {}
        for word in sorted(words):
            shared, most = 0, min(len(last), len(word))
            while shared < most and last[shared] == word[shared]:
                shared += 1
            del path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                score, count = path[end - 1]
                best = (score + UNKNOWN, count - len(word[end - 1].encode()))
                for start in range(max(0, end - longest), end):
                    own = scores.get(word[start:end])
                    if own is not None:
                        score, count = path[start]
                        if (found := (score + own, count - 1)) > best:
                            best = found
                path.append(best)
            terminal[word] = -path[-1][1]
            last = word
        return terminal


def count_tokens(documents: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text.

    ``model`` is the path of a SentencePiece model, whose vocabulary is used. Null and empty texts have no tokens. Every
    row gives one row, repeated ones too; other columns play no part.
    """
    content = documents.sparkSession.sparkContext.broadcast(model_bytes(documents.sparkSession, model))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, normalize = WordTrie(piece_scores(content.value)), load_model(content.value).normalize
        known: dict[str, int] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [UNIT.findall(normalize(t)) if t else [] for t in part.column(1).to_pylist()]
                new = set().union(*texts).difference(known)
                known.update(trie.counts(new))
                sums = [sum([known[w] for w in words]) for words in texts]
                yield pa.record_batch([part.column(0), pa.array(list(map(len, texts)), pa.int64()), pa.array(sums, pa.int64())],
                                      names=["doc_id", "n_words", "n_tokens"])
                if len(known) > REMEMBERED:
                    for word in new:
                        del known[word]

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long")


def run_count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table."""
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"))
