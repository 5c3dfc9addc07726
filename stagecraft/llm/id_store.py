"""Token-id files: one long id array per segment, with Elias-Fano coded document ends.

A segment is one row of a Parquet folder: the concatenated ids of neighbouring documents in
their binary form, the documents' keys, and the ends of the documents as an Elias-Fano
sequence. That takes about ``2 + log2(ids / documents)`` bits a document instead of 64, and
``EliasFano.select`` returns any end without decoding the others.

Segments are written by the tasks of one Spark job after a range partitioning by document
id, so file order is document order and no task sees more than its range.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .token_ids import word_encoder

#: Ids after which a segment is closed. A longer document has a segment of its own.
SEGMENT_IDS = 1_000_000
#: A select sample is kept for every so many document ends.
_SAMPLE = 256
_HEADER = struct.Struct("<QQBI")
SEGMENT_SCHEMA = "part int, segment int, doc_ids array<bigint>, ends binary, ids binary, id_bytes int, n_ids bigint"


class EliasFano:
    """A non-decreasing sequence of integers below ``universe``, with constant-space select."""

    def __init__(self, n: int, universe: int, width: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.universe, self._width = n, universe, width
        self._low, self._high, self._samples = low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n, universe = len(values), int(values[-1]) + 1 if len(values) else 1
        width = max(0, (universe // max(n, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        high[ones] = 1
        return cls(n, universe, width, low, np.packbits(high, bitorder="little"), ones[::_SAMPLE].astype("<u4"))

    def select(self, i: int) -> int:
        """The value at position ``i``, read from a short stretch of the bit arrays."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self._samples[i // _SAMPLE])
        left, byte = i % _SAMPLE, at // 8
        word = int(self._high[byte]) >> (at % 8) << (at % 8)
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = int(self._high[byte])
        for _ in range(left):
            word &= word - 1
        one = byte * 8 + (word & -word).bit_length() - 1
        first = i * self._width
        taken = int.from_bytes(self._low[first // 8:(first + self._width + 7) // 8].tobytes(), "little")
        return (one - i) << self._width | taken >> (first % 8) & ((1 << self._width) - 1)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[:self.n]
        bits = np.unpackbits(self._low, bitorder="little", count=self.n * self._width).reshape(self.n, self._width)
        low = (bits.astype(np.int64) << np.arange(self._width)).sum(axis=1)
        return (ones - np.arange(self.n)) << self._width | low

    def to_bytes(self) -> bytes:
        head = _HEADER.pack(self.n, self.universe, self._width, len(self._low))
        return head + self._samples.tobytes() + self._low.tobytes() + self._high.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> EliasFano:
        n, universe, width, low = _HEADER.unpack_from(raw)
        a = _HEADER.size + 4 * -(-n // _SAMPLE)
        return cls(n, universe, width, np.frombuffer(raw[a:a + low], np.uint8), np.frombuffer(raw[a + low:], np.uint8),
                   np.frombuffer(raw[_HEADER.size:a], "<u4"))


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int, segment_ids: int = SEGMENT_IDS) -> None:
    """Encode ``text`` of every document and write the segments to the new folder ``path``.

    Documents are stored in ascending ``doc_id`` order, null ids first. A null or empty text
    is stored as the end id alone. Repeated ids are kept, ordered by text.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end, keys, ids, held = np.array([end_id], np.uint32), [], [], 0

        def close() -> pd.DataFrame:
            ends = np.cumsum([len(x) for x in ids])
            flat = np.concatenate(ids)
            flat = flat.astype("<u2" if flat.max() < 1 << 16 else "<u4")
            return pd.DataFrame({
                "part": [part], "segment": [number], "doc_ids": [keys], "ends": [EliasFano.of(ends).to_bytes()],
                "ids": [flat.tobytes()], "id_bytes": [flat.itemsize], "n_ids": [len(flat)]})

        for batch in batches:
            missing = batch.doc_id.isna().to_numpy()
            for key, null, own in zip(batch.doc_id, missing, encoder.encode(batch.text.tolist()), strict=True):
                keys.append(None if null else int(key))
                ids.append(np.concatenate([own, end]))
                held += len(own) + 1
                if held >= segment_ids:
                    yield close()
                    number, keys, ids, held = number + 1, [], [], 0
        if keys:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(segments, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                ends = EliasFano.from_bytes(s.ends).values()
                starts = np.concatenate([[0], ends[:-1]])
                raw = np.frombuffer(s.ids, f"<u{s.id_bytes}").astype("<u4").tobytes()
                yield pd.DataFrame({
                    "doc_id": pd.array(s.doc_ids, "Int64"), "start": s.base + starts, "n_tokens": ends - starts,
                    "ids": [raw[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]})

    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each writing task, so the running total is over few rows.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("_ids")).select(
        "part", (F.sum("_ids").over(Window.orderBy("part")) - F.col("_ids")).alias("_before"))
    within = Window.partitionBy("part").orderBy("segment")
    bases = stored.select("part", "segment", (F.sum("n_ids").over(within) - F.col("n_ids")).alias("_within")).join(
        parts, "part").select("part", "segment", (F.col("_before") + F.col("_within")).alias("base"))
    return stored.join(bases, ["part", "segment"]).mapInPandas(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
