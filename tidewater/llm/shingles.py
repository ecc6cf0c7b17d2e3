"""Sets of word shingles as numpy arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
# Bytes of text that are hashed at once; a longer text makes a batch of its own.
BATCH_BYTES = 1 << 20
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]), dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_STEP)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class Shingler:
    """Hashes all runs of ``WORDS`` words of many texts at once. A-Z count as lower case; blanks part words."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def hashes(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text its shingle hashes, in order and with repeats. With fewer words, one hash of them all."""
        batch: list[bytes] = []
        size = 0
        for text in texts:
            batch.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(batch[-1]) + 1
            if size >= BATCH_BYTES:
                yield from self._batch(batch)
                batch, size = [], 0
        if batch:
            yield from self._batch(batch)

    def _batch(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        if len(self.up) <= len(data):
            self.up, self.down = (_powers(b, 2 * len(data)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        value = data + np.uint8(32) * ((data >= 65) & (data <= 90))
        total = np.concatenate([[np.uint64(0)], np.cumsum((value.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], dtype=np.uint64)])
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        words = mix((total[ends] - total[starts]) * self.down[starts])
        limits = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts]))
        runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            runs = (runs + words[k:k + len(runs)]) * np.uint64(_BASE)
        runs = mix(runs)
        for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
            if b - a >= WORDS or a == b:
                yield runs[a:max(a, b - WORDS + 1)]
            else:
                short = np.uint64(b - a)
                for w in words[a:b]:
                    short = mix(np.array([short]) + w)[0]
                yield np.array([short], np.uint64)
