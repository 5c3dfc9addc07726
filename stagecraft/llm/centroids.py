"""Centroid clustering of whole-number vectors, with the dimensions dealt out to tasks.

Vectors are stored as column blocks: a task reads a few dimensions of many vectors and knows
only that slice of the centroids. Its partial distances are exact whole numbers; adding those
of all blocks gives each vector's distance to every centroid, whatever the order, so results do
not depend on how the data is partitioned. Every block then updates its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import new_folder
from .tables import saved

#: Dimensions in a column block.
BLOCK_DIMENSIONS = 16
#: Larger components take no part: sums of their squares could leave 64 bits.
LARGEST = 1 << 27


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; NULL for a vector that has an unusable one."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # NaN is larger than all
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def lloyd(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Move the centroids ``start`` (clusters x dimensions) ``rounds`` times, then assign once more.

    ``vectors`` holds ``vec_id`` and ``values``, an array of whole numbers as long as a centroid.
    Every vector goes to the nearest centroid by squared Euclidean distance, ties to the smaller
    number; a centroid becomes the mean of its vectors, rounded down, or stays if it has none.

    Returns ``vec_id``, ``cluster`` and ``distance`` for every row, and the final centroids.
    """
    path = new_folder(vectors.sparkSession, "column_blocks")
    vectors.select("vec_id", "values").mapInArrow(
        _column_blocks, "block int, chunk bigint, ids binary, cells binary").write.partitionBy("block").parquet(path)
    blocks = vectors.sparkSession.read.schema("chunk bigint, ids binary, cells binary, block int").parquet(path)
    centroids = start.astype(np.int64)
    for _ in range(rounds):
        centroids = _moved(blocks, _nearest(blocks, centroids), centroids)
    return saved(_nearest(blocks, centroids).mapInPandas(_rows, "vec_id bigint, cluster int, distance bigint"), "assigned"), centroids


def _column_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches of vectors into blocks of columns; ids go with the first block."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not batch.num_rows:
            continue
        cells = batch["values"].flatten().to_numpy().astype("<i4").reshape(batch.num_rows, -1)
        parts = [cells[:, a:a + BLOCK_DIMENSIONS].tobytes() for a in range(0, cells.shape[1], BLOCK_DIMENSIONS)]
        ids = [batch["vec_id"].to_numpy().astype("<i8").tobytes()] + [None] * (len(parts) - 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array([chunk] * len(parts), pa.int64()),
             pa.array(ids, pa.binary()), pa.array(parts, pa.binary())], ["block", "chunk", "ids", "cells"])
        chunk += 1


def _slice(centroids: np.ndarray, block: int) -> np.ndarray:
    return centroids[:, block * BLOCK_DIMENSIONS:(block + 1) * BLOCK_DIMENSIONS]


def _nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """For each chunk of vectors the nearest centroids and their distances."""
    slices = [np.ascontiguousarray(_slice(centroids, b)) for b in range(-(-centroids.shape[1] // BLOCK_DIMENSIONS))]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = []
            for block, cells in zip(batch.block, batch.cells, strict=True):
                own = slices[block]
                values = np.frombuffer(cells, "<i4").reshape(-1, own.shape[1]).astype(np.int64)
                sums.append(np.stack([((values - c) ** 2).sum(axis=1) for c in own], axis=1).tobytes())
            yield pd.DataFrame({"chunk": batch.chunk, "ids": batch.ids, "sums": sums})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(s, "<i8") for s in parts.sums).reshape(-1, len(centroids))
        return pd.DataFrame({
            "chunk": parts.chunk[:1], "ids": [next(i for i in parts.ids if i is not None)],
            "clusters": [total.argmin(axis=1).astype("<i4").tobytes()], "distances": [total.min(axis=1).tobytes()]})

    found = blocks.mapInPandas(partial, "chunk bigint, ids binary, sums binary")
    return found.groupBy("chunk").applyInPandas(add, "chunk bigint, ids binary, clusters binary, distances binary")


def _moved(blocks: DataFrame, nearest: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after every block has averaged its own dimensions."""
    clusters = len(centroids)

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells, found in zip(batch.block, batch.cells, batch.clusters, strict=True):
                label = np.frombuffer(found, "<i4")
                values = np.frombuffer(cells, "<i4").reshape(len(label), -1).astype(np.int64)
                own = np.stack([np.append(v.sum(axis=0), len(v)) for v in (values[label == c] for c in range(clusters))])
                sums[block] = sums.get(block, 0) + own
        for block, total in sums.items():
            cluster, column = np.indices(total[:, :-1].shape)
            yield pd.DataFrame({
                "cluster": cluster.ravel(), "dimension": block * BLOCK_DIMENSIONS + column.ravel(),
                "total": total[:, :-1].ravel(), "n": np.repeat(total[:, -1], total.shape[1] - 1)})

    rows = blocks.drop("ids").join(nearest.select("chunk", "clusters"), "chunk").mapInPandas(
        totals, "cluster int, dimension int, total bigint, n bigint")
    summed = rows.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
    moved = centroids.copy()
    for r in summed.selectExpr("cluster", "dimension", "(total - pmod(total, n)) div n AS value").collect():
        moved[r.cluster, r.dimension] = r.value  # a number for each cluster and dimension
    return moved


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each vector of a chunk."""
    for batch in batches:
        for ids, clusters, distances in zip(batch.ids, batch.clusters, batch.distances, strict=True):
            yield pd.DataFrame({"vec_id": np.frombuffer(ids, "<i8"), "cluster": np.frombuffer(clusters, "<i4"),
                                "distance": np.frombuffer(distances, "<i8")})


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
            scale: int = 64, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (vec_id, embedding) by ``lloyd``, from rows drawn by a hash of their id.

    Left out are rows without an id and vectors of another length or with a null, non-finite or
    enormous component (``LARGEST``). Repeated rows count each. With fewer vectors than
    ``clusters`` there are as many clusters as vectors.
    """
    kept = vectors.where((F.size("embedding") == dimensions) & F.isnotnull("vec_id")).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), whole_numbers(F.col("embedding"), scale).alias("values"))
    kept = kept.where("values IS NOT NULL")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(drawn, "vec_id", "values").limit(clusters).collect()
    return lloyd(kept, np.array([r["values"] for r in first], np.int64).reshape(-1, dimensions), rounds)
