"""Groups of near-identical documents: MinHash bands propose, full shingle sets confirm.

1. Every text becomes its set of word shingles; texts of equal sets are one from here on.
2. Minima of universal hash functions over the set, its signature, are cut into bands. Documents
   that agree on a whole band share a bucket.
3. Inside buckets, documents whose signatures agree in at least half of the minima have their
   sets compared in full. Large buckets are dealt out in blocks. The first
   pass compares within blocks of a few bands only, which joins the bulk of a large group; the
   second compares, in every band, whatever is still apart with all others of its bucket.
4. Confirmed links are joined to components by alternating large-star and small-star steps.

No pair of documents is ever written out: a block returns at most a link for each of its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import runs, text_runs
from .components import connected_components
from .shingles import hash_family, minima, shingle_sets
from .tables import saved

#: Bands of four minima. Two sets of similarity 0.8 miss every band once in 38,000 times.
BANDS = 20
_ROWS = 4
#: Minima, of all, that two documents must share. Linked ones share fewer once in a hundred million times.
_AGREEING = BANDS * _ROWS // 2
#: Bands of the first pass.
_FIRST_BANDS = 2
#: Documents of a bucket, and shingles in all of them, that are compared in one block.
BLOCK, BLOCK_SHINGLES = 400, 2_000_000
#: A bucket with this share of all rows is hot; so there are at most a thousand.
_HOT = 0.001
#: Characters of text handled at a time while comparing.
_BATCH_CHARS = 8_000_000


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) whose shingle sets are alike.

    Two documents are linked if at least ``percent`` per cent of the union of their sets is in
    both. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable
    over links) and ``kept`` (whether the document is that one). A document without words is
    linked with nothing, and so is one without an id. Rows of one id count as one document.
    """
    sketches = saved(_sketches(docs, shingle_words), "sketches")
    sets = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_1", "set_2").agg(
        F.min("doc_id").alias("id"), F.min("n_shingles").alias("n"), F.first("bands").alias("bands"))
    sets = saved(sets, "sets")
    rows = sets.select("id", "n", F.posexplode("bands").alias("band", "key"))
    shared = rows.groupBy("band", "key").agg(
        F.count("*").alias("_rows"), _blocks(F.count("*"), F.sum("n")).alias("_blocks"))
    buckets = saved(_in_buckets(rows, saved(shared.where("_rows > 1"), "bucket_sizes")), "buckets")
    candidates = sets.select("id", F.col("bands").alias("signature")).join(buckets.select("id").distinct(), "id", "left_semi")
    texts = saved(docs.select(F.col("doc_id").alias("id"), "text").join(candidates, "id"), "candidate_texts")

    first = _links(_local_blocks(buckets.where(F.col("band") < _FIRST_BANDS)), texts, shingle_words, percent)
    first = saved(first, "links")
    labels = saved(connected_components(first), "labels")
    second = _links(_open_blocks(buckets, labels), texts, shingle_words, percent)
    labels = saved(connected_components(first.unionByName(second)), "labels")

    found = sets.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        "set_1", "set_2", F.coalesce("component", "id").alias("_component"))
    joined = sketches.drop("bands").join(found, ["set_1", "set_2"], "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("_component"))
        .otherwise(F.col("doc_id")).alias("component_id"))
    return joined.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Size, two checksums and band keys of every document's shingle set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = hash_family(BANDS * _ROWS)
        none = np.empty(0, np.int64)
        for run in text_runs(batches):
            sets = shingle_sets(run["text"].to_pylist(), width)
            with np.errstate(over="ignore"):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": run["doc_id"].cast(pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_1": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                    "set_2": np.array([(s * s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                    "bands": pa.array([minima(s, a, b).view("<i8") if len(s) else none for s in sets], pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, bands array<bigint>")


def _in_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in smaller ones, each with a bounded amount of text."""
    for batch in batches:
        for run in runs(batch.text.tolist()):
            yield batch.iloc[run]


def _blocks(rows: Column, shingles: Column) -> Column:
    """Number of blocks for so many documents with so many shingles in all."""
    return F.ceil(F.greatest(rows / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")


def _in_buckets(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Join ``rows`` with the row of ``sizes`` for their bucket; rows of other buckets go.

    Hot buckets are looked up where their rows are, so none is gathered in one task.
    """
    keys = ["band", "key"]
    total = sizes.agg(F.sum("_rows")).first()[0] or 0
    hot = F.broadcast(sizes.where(F.col("_rows") >= max(2, _HOT * total)))
    others = rows.join(hot.select(keys), keys, "left_anti")
    return rows.join(hot, keys).unionByName(others.join(sizes, keys)).drop("_rows")


def _local_blocks(buckets: DataFrame) -> DataFrame:
    """Deal each bucket out in blocks of about BLOCK documents, each once."""
    return buckets.select(
        F.xxhash64("band", "key", F.pmod(F.xxhash64("id"), "_blocks")).alias("block"), "id",
        F.col("id").alias("label"), F.lit(True).alias("asks"))


def _open_blocks(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Blocks that bring documents still apart together with all others of their buckets.

    The largest component of a bucket asks nothing; every other document of the bucket asks
    all. A block holds about BLOCK askers and BLOCK others.
    """
    labelled = saved(buckets.join(labels.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "key", "id", "n", F.coalesce("component", "id").alias("label")), "labelled")
    parts = labelled.groupBy("band", "key", "label").agg(F.count("*").alias("_n"), F.sum("n").alias("_shingles"))
    most = F.max(F.struct("_n", "label", "_shingles"))
    askers = _blocks(F.sum("_n") - most["_n"], F.sum("_shingles") - most["_shingles"])
    sizes = parts.groupBy("band", "key").agg(
        F.sum("_n").alias("_rows"), most["label"].alias("_largest"), F.count("*").alias("_parts"),
        _blocks(F.sum("_n"), F.sum("_shingles")).alias("_others"), askers.alias("_askers"))
    rows = saved(_in_buckets(labelled, saved(sizes.where("_parts > 1").drop("_parts"), "open_sizes")), "open_buckets")
    block = F.xxhash64("band", "key", "_i", "_j").alias("block")
    asked = rows.withColumn("_i", _upto("_askers")).withColumn("_j", F.pmod(F.xxhash64("id"), "_others").cast("int"))
    asking = rows.where("label <> _largest").withColumn(
        "_i", F.pmod(F.xxhash64("id"), "_askers").cast("int")).withColumn("_j", _upto("_others"))
    return asked.select(block, "id", "label", F.lit(False).alias("asks")).unionByName(
        asking.select(block, "id", "label", F.lit(True).alias("asks"))).groupBy("block", "id", "label").agg(
        F.max("asks").alias("asks"))


def _upto(n: str) -> Column:
    """A row for each whole number below column ``n``."""
    return F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))


def _links(blocks: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the full sets of each block; a row (a, b) for each two labels found linked."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_blocks(run.to_pandas() for run in text_runs(batches)):
            ids, first, where = np.unique(batch.id.to_numpy(), return_index=True, return_inverse=True)
            sets = shingle_sets(batch.text.iloc[first].tolist(), width)
            signatures = np.stack(batch.signature.iloc[first].tolist()).astype("<i8").view("<u2")
            starts = np.flatnonzero(np.diff(batch.block.to_numpy(), prepend=batch.block.iloc[0] - 1))
            links: set[tuple[int, int]] = set()
            labels, asks = batch.label.to_numpy(), batch.asks.to_numpy()
            for a, b in zip(starts, [*starts[1:], len(batch)], strict=True):
                links |= linked_labels([sets[i] for i in where[a:b]], signatures[where[a:b]], labels[a:b], asks[a:b], percent)
            found = np.array(sorted(links), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    rows = blocks.join(texts, "id").select("block", "id", "label", "asks", "text", "signature")
    return rows.repartition("block").sortWithinPartitions("block", "id").mapInArrow(compare, "a bigint, b bigint")


def _whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join and cut a stream of rows sorted by block so that no block is torn."""
    held: list[pd.DataFrame] = []
    chars = 0
    for batch in _in_runs(batches):
        held.append(batch)
        chars += int(batch.text.str.len().sum())
        if chars < _BATCH_CHARS:
            continue
        rows = pd.concat(held, ignore_index=True)
        open_block = (rows.block == rows.block.iloc[-1]).to_numpy()
        if not open_block.all():
            yield rows[~open_block].reset_index(drop=True)
        held = [rows[open_block]]
        chars = int(held[0].text.str.len().sum())
    if held:
        rows = pd.concat(held, ignore_index=True)
        if len(rows):
            yield rows


def linked_labels(sets: list[np.ndarray], signatures: np.ndarray, labels: np.ndarray, asks: np.ndarray,
                  percent: int) -> set[tuple[int, int]]:
    """Links between the labels of documents whose sets are alike, enough to join all that are.

    Only documents that ask are compared, each with all others whose label is not joined yet and
    whose signature agrees.
    """
    sizes = np.array([len(s) for s in sets])
    _, words = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    mark = np.zeros(words.max(initial=-1) + 1, np.int32)
    labels, links = labels.copy(), set()
    for i in np.flatnonzero(asks):
        near = (labels != labels[i]) & (np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent)
        near &= (signatures == signatures[i]).sum(axis=1) >= _AGREEING
        if not near.any():
            continue
        own = words[starts[i]:starts[i] + sizes[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[words], starts)
        mark[own] = 0
        near &= common * 100 >= (sizes + sizes[i] - common) * percent
        for other in np.unique(labels[near]).tolist():
            links.add((int(labels[i]), other))
            labels[labels == other] = labels[i]
    return links
