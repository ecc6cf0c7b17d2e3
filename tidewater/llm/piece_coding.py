"""SentencePiece encoding and decoding with merge-type vocabularies.

A text is merged from single characters: an agenda holds all adjacent pairs that form a piece, the best
score comes first, the leftmost of equals before the others. No piece of these vocabularies runs from a
word into the space behind it, and of many none joins letters with signs or digits. So texts are cut where no piece
can join, and the parts are encoded one by one and remembered. All parts that an Arrow batch
brings anew are also encoded by the sentencepiece library, and a difference stops the job.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# A word with the spaces in front of it; spaces at the end of a text stand alone.
UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# The same, also cut between letters, single digits and other signs. Raised digits count as signs.
LETTER, SIGN = r"[^\W\d_²³¹]", rf"(?:[\W_²³¹](?<!{SPACE}))"
SHORT_RUNS = re.compile(rf"{SPACE}*(?:{LETTER}+|\d|{SIGN}+)|{SPACE}+")
# Words that a worker remembers between batches; others are merged again when they return.
REMEMBERED = 400_000
ROWS_OUT = 500
# Bits for a place in a word; no string of Spark is longer.
PLACE_BITS = 32
PLACE_MASK = (1 << PLACE_BITS) - 1


def default_model() -> str:
    """The model file used when none is named: piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_model(source: str | bytes):
    """A sentencepiece processor from a model file's path or content."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=source) if isinstance(source, bytes) else SentencePieceProcessor(model_file=source)


class PieceCoder:
    """Encodes and decodes by the vocabulary of one merge-type model."""

    def __init__(self, model: bytes):
        self.library = load_model(model)
        size = len(self.library)
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.pieces = [self.library.id_to_piece(i) for i in range(size)]
        self.ids = {self.pieces[i]: i for i in plain}
        # Agenda entries are numbers: the rank of the pair's score, best first, then the place of its left part.
        scores = sorted({self.library.get_score(i) for i in plain}, reverse=True)
        ranks = {score: rank << PLACE_BITS for rank, score in enumerate(scores)}
        self.entry = {self.pieces[i]: ranks[self.library.get_score(i)] for i in plain}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        self.texts = [p.replace(SPACE, " ") for p in self.pieces]
        if any(len(UNIT.findall(p)) > 1 for p in self.ids):
            raise ValueError("this vocabulary has pieces that run over the end of a word")
        # The library puts a space before a text. A line break in front of a part keeps them apart, if it joins with nothing.
        apart = self.library.normalize("\n") == f"{SPACE}\n" and not any("\n" in p for p in self.ids)
        self.unit = SHORT_RUNS if apart and all(len(SHORT_RUNS.findall(p)) == 1 for p in self.ids) else UNIT
        self.break_ids = self.library.encode("\n")
        self.known: dict[str, tuple[str, int, str]] = {}

    def merge(self, word: str) -> list[str]:
        """The pieces of ``word``: merged pairs, best score first."""
        parts = list(word)
        n, entry = len(parts), self.entry
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [entry[pair] + i for i, pair in enumerate(map(add, parts, parts[1:])) if pair in entry]
        heapify(agenda)
        while agenda:
            best = heappop(agenda)
            left = best & PLACE_MASK
            right = after[left]
            if right >= n or not parts[left] or entry.get(pair := parts[left] + parts[right]) != best - left:
                continue  # one of the two has been merged with another since
            parts[left], parts[right] = pair, ""
            follower = after[left] = after[right]
            if follower < n:
                before[follower] = left
                if (new := pair + parts[follower]) in entry:
                    heappush(agenda, entry[new] + left)
            if (earlier := before[left]) >= 0 and (new := parts[earlier] + pair) in entry:
                heappush(agenda, entry[new] + earlier)
        return [p for p in parts if p]

    def encode_word(self, word: str) -> list[int]:
        ids = []
        for piece in self.merge(word):
            i = self.ids.get(piece)
            ids += [i] if i is not None else [self.byte_ids[b] for b in piece.encode()]
        return ids

    def decode_ids(self, ids: Iterable[int]) -> str:
        """The text of ``ids`` with the space in front that encoding adds."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.texts[i] for i in ids])
        out = bytearray()
        for i in ids:
            if (b := self.byte_of.get(i)) is not None:
                out.append(b)
            else:
                out += self.pieces[i].encode()
        return out.decode("utf-8", "replace").replace(SPACE, " ")

    def code(self, texts: Iterable[str | None]) -> Iterator[tuple[str, int, str]]:
        """For each text its ids joined by commas, their number, and the text decoded from them."""
        known, new = self.known, []
        for text in texts:
            words = self.unit.findall(self.library.normalize(text)) if text else []
            for word in set(words).difference(known):
                ids = self.encode_word(word)
                known[word] = ",".join(map(str, ids)), len(ids), self.decode_ids(ids)
                new.append(word)
            coded = [known[w] for w in words]
            yield ",".join([c[0] for c in coded]), sum([c[1] for c in coded]), "".join([c[2] for c in coded])[1:]
        self.check(new)
        for word in new[max(0, REMEMBERED - (len(known) - len(new))):]:
            del known[word]

    def check(self, words: list[str]) -> None:
        """Compare the remembered ids of ``words`` with the library's, which encodes a single space only inside of texts."""
        after_space = [w for w in words if w[0] == SPACE and w != SPACE]
        others = [w for w in words if w[0] != SPACE]
        for some, text, skipped in ((after_space, lambda w: w[1:], 0), (others, "\n".__add__, len(self.break_ids))):
            for at in range(0, len(some), 10_000):
                part = some[at:at + 10_000]
                for word, ids in zip(part, self.library.encode(list(map(text, part)), num_threads=1)):
                    if ",".join(map(str, ids[skipped:])) != self.known[word][0]:
                        raise ValueError(f"{word!r} is encoded as {self.known[word][0]}, by the library as {ids[skipped:]}")


def model_bytes(spark: SparkSession, model: str | None) -> bytes:
    """The content of a model file, read where the job starts; executors needn't have the file."""
    with open(model or default_model(), "rb") as f:
        return f.read()


def code_pieces(documents: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, ids (decimal, joined by commas), n_tokens and decoded (the text read back from the ids).

    ``model`` is the path of a SentencePiece model of merge type. Null and empty texts have no ids. Every row gives one
    row, repeated ones too; other columns play no part.
    """
    content = documents.sparkSession.sparkContext.broadcast(model_bytes(documents.sparkSession, model))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_OUT):
                part = batch.slice(at, ROWS_OUT)
                ids, counts, texts = zip(*coder.code(part.column(1).to_pylist()))
                yield pa.record_batch([part.column(0), pa.array(ids, pa.string()), pa.array(counts, pa.int64()), pa.array(texts, pa.string())],
                                      names=["doc_id", "ids", "n_tokens", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids string, n_tokens long, decoded string")


def run_code_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for the ``documents`` table."""
    return digest_codes(code_pieces(spark.read.parquet(f"{source_dir}/documents.parquet")))


def digest_codes(coded: DataFrame) -> DataFrame:
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
