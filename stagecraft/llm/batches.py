"""Runs of texts with a bounded number of characters, which bounds the memory of a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc

#: A run ends with the text that brings it to so many characters.
BATCH_CHARS = 4_000_000
#: The same where texts leave Arrow, as Python strings take more room.
STRING_CHARS = 1_000_000


def runs(texts: Sequence[str | None] | pa.Array, most: int = BATCH_CHARS) -> Iterator[slice]:
    """Where each run of ``texts`` starts and ends, in order."""
    lengths = pc.utf8_length(texts).fill_null(0).to_pylist() if isinstance(texts, pa.Array) else [len(t or "") for t in texts]
    start = chars = 0
    for i, length in enumerate(lengths):
        chars += length
        if chars >= most or i == len(lengths) - 1:
            yield slice(start, i + 1)
            start, chars = i + 1, 0


def text_runs(batches: Iterator[pa.RecordBatch], most: int = STRING_CHARS) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller ones, each with one run of column ``text``.

    They share the memory of the batch they come from.
    """
    for batch in batches:
        for run in runs(batch["text"], most):
            yield batch.slice(run.start, run.stop - run.start)
