"""The training sample of the toxicity model is numbered without arrays that are several times its size. Texts are made up for the test."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from tidewater.llm.toxicity import Sample, sampled_windows


def test_numbering_the_sample_takes_little_more_than_its_windows():
    texts = [" ".join(f"w{(i * 7 + k) % 500}" for k in range(1600)) for i in range(50)] * 40
    rows = pa.table({"label": [i % 2 for i in range(len(texts))], **sampled_windows(texts)})
    tracemalloc.start()
    try:
        sample = Sample.joined(rows)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(sample.words) == 500 and sample.windows.min() >= -1
    assert peak < 3 * sample.windows.nbytes
