"""Training sequences without padding or mixed documents, by power-of-two decomposition.

A document of n ids is cut into full-length pieces and one piece for each binary digit of
the rest. Every piece is a sequence of its own whose length is a power of two; sequences of
equal length have neighbouring numbers, so a batch drawn from one bucket needs no padding and
attention never crosses documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import new_folder
from .batches import text_runs
from .token_ids import word_encoder

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                "part int, place bigint")


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to ``n``, longest first, none over ``longest``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def _in_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of the documents, a bounded number of characters at a time."""
    for run in text_runs(batches):
        yield run["doc_id"].to_pylist(), run["text"].to_pylist()


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 4096) -> DataFrame:
    """Cut every document of ``docs`` (doc_id, text) into sequences.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` (dense
    from 0, equal lengths together) and ``offset`` (always 0: a sequence is one piece).
    ``longest`` must be a power of two. A null or empty text is the end id alone; repeated and
    null document ids are packed like any other row. Pieces are written to the shared folder
    first, so that numbers given to them stay the same if a task runs again.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        end, places = np.array([end_id], dtype="<u4").tobytes(), {}
        for keys, texts in _in_runs(batches):
            columns: list[list] = [[] for _ in range(7)]
            for key, ids in zip(keys, encoder.encode(texts), strict=True):
                raw, start = ids.tobytes() + end, 0
                total = len(raw) // 4
                for length in piece_lengths(total, longest):
                    place = places[length] = places.get(length, -1) + 1
                    row = (key, start, length, raw[4 * start:4 * (start + length)], total, part, place)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    start += length
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "part", "place"])

    spark = docs.sparkSession
    path = new_folder(spark, "packed")
    docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA).write.option("compression", "zstd").parquet(path)
    written = spark.read.schema(PIECE_SCHEMA).parquet(path)
    # A row for each writing task and length: few, whatever the number of documents.
    counts = written.groupBy("length", "part").agg(F.count("*").alias("_n"))
    bases = counts.select("length", "part", (F.sum("_n").over(
        Window.orderBy(F.desc("length"), "part")) - F.col("_n")).alias("_base"))
    return written.join(F.broadcast(bases), ["length", "part"]).select(
        "doc_id", "start", "length", "ids", "doc_tokens",
        (F.col("_base") + F.col("place")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
