"""Nearest neighbours by learned partitions of the vector space.

A neighbour graph over a bounded sample is cut into equal parts with few edges between them. A
small classifier learns to tell the part of a vector and of its neighbours. Large tables get parts
within parts, each learned from a sample of its own, so a part stays about the same size. Every
vector is filed in its most probable part and every query visits several; vectors found there are
ranked by exact distance. How many parts a query visits is measured: the exact neighbours of some
vectors are searched in the whole table, and most of them must lie in the parts visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved

#: Vectors that one classifier is fitted on, at most.
SAMPLE_VECTORS = 4096
#: Vectors whose exact neighbours are searched to choose the number of parts visited.
MEASURED_VECTORS = 256
#: Share of those neighbours that the visited parts must hold.
TARGET_RECALL = 0.97
#: Vectors in a part, about.
PART_VECTORS = 5_000
#: Vectors, and queries, compared at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000
#: Edges of each vector in the neighbour graph.
_EDGES = 10
#: Powers of two: the fewest parts, the most that one classifier tells apart, and the most in all.
_FEWEST, _ONE_LEVEL, _MOST = 4, 6, 14


@dataclass(frozen=True)
class Partitions:
    """A softmax classifier over parts, and one for the parts within each of them."""

    outer: np.ndarray
    inner: np.ndarray

    def likelihood(self, vectors: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each inner part, for each vector."""
        inputs = _inputs(vectors)
        outer = _log_share(inputs @ self.outer)
        inner = _log_share(np.einsum("nw,pwq->npq", inputs, self.inner, optimize=True))
        return (outer[:, :, None] + inner).reshape(len(vectors), -1)


def _inputs(vectors: np.ndarray) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([unit, np.ones((len(unit), 1))])


def _log_share(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=-1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))


def _nearest(vectors: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` nearest other vectors of each."""
    squares = (vectors ** 2).sum(axis=1)
    distance = squares[:, None] + squares - 2 * vectors @ vectors.T
    np.fill_diagonal(distance, np.inf)
    return np.argpartition(distance, k - 1, axis=1)[:, :k]


def _balanced_parts(neighbours: np.ndarray, parts: int) -> np.ndarray:
    """Halve the graph again and again along its slowest-mixing direction, at the median."""
    part, rng = np.zeros(len(neighbours), int), np.random.default_rng(1)
    for level in range(parts.bit_length() - 1):
        for p in range(1 << level):
            rows = np.flatnonzero(part == p)
            inside = part[neighbours[rows]] == p
            value = rng.normal(size=len(part))
            for _ in range(60):
                own = value[rows] - value[rows].mean()
                value[rows] = own / (np.linalg.norm(own) + 1e-12)
                value[rows] = value[rows] + (value[neighbours[rows]] * inside).sum(axis=1) / (inside.sum(axis=1) + 1e-9)
            upper = rows[np.argsort(value[rows], kind="stable")[len(rows) // 2:]]
            part[upper] += 1 << level
    return part


def fit(sample: np.ndarray, parts: int) -> np.ndarray:
    """Weights of a classifier over ``parts`` (a power of two) parts of the distinct vectors of ``sample``.

    Every part needs eight vectors; where there are fewer, the last parts stay empty.
    """
    used = min(parts, 1 << max(0, (len(sample) // 8).bit_length() - 1))
    weights = np.zeros((sample.shape[1] + 1, parts))
    weights[-1, used:] = -1e9
    if used == 1:
        return weights
    neighbours = _nearest(sample, min(_EDGES, len(sample) - 1))
    part = _balanced_parts(neighbours, used)
    wanted = (np.eye(used)[part] + np.eye(used)[part[neighbours]].sum(axis=1)) / (1 + neighbours.shape[1])
    inputs = _inputs(sample)
    learned = np.zeros((inputs.shape[1], used))
    step = np.zeros_like(learned)
    for _ in range(300):
        step = 0.9 * step + inputs.T @ (wanted - np.exp(_log_share(inputs @ learned))) / len(sample)
        learned += 2.0 * step
    weights[:, :used] = learned
    return weights


def learn(vectors: DataFrame, sample: np.ndarray, total: int, part_vectors: int = PART_VECTORS) -> Partitions:
    """Learn parts of about ``part_vectors`` of the ``total`` rows of ``vectors``.

    ``sample`` holds distinct vectors of the table. There are 16 parts at least. Up to 64 are told apart by
    one classifier; more are learned as parts within parts, by one task for each outer part. Beyond 16,384
    parts (80 million vectors) parts grow instead, as the classifiers are sent to all tasks.
    """
    bits = min(_MOST, max(_FEWEST, int(np.ceil(np.log2(max(total / part_vectors, 1))))))
    if bits <= _ONE_LEVEL:
        weights = fit(sample, 1 << bits)
        return Partitions(weights, np.zeros((weights.shape[1], len(weights), 1)))
    outer = fit(sample, 1 << (bits + 1) // 2)
    width, parts, within = len(outer), outer.shape[1], 1 << bits // 2
    filed = Partitions(outer, np.zeros((parts, width, 1)))
    share = min(1.0, parts * SAMPLE_VECTORS / total)

    def fit_inner(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.unique(np.array(rows.embedding.tolist(), float), axis=0)
        points = np.random.default_rng(1).permutation(points)[:SAMPLE_VECTORS]
        return pd.DataFrame({"part": rows.part[:1], "weights": [fit(points, within).ravel()]})

    chosen = F.pmod(F.xxhash64(F.lit("inner"), "embedding"), F.lit(1_000_000)) < share * 1_000_000
    fitted = vectors.where(chosen).select("embedding", _parts(filed, 1)[0].alias("part")).groupBy("part").applyInPandas(
        fit_inner, "part int, weights array<double>").collect()  # a row for each outer part
    inner = np.tile(fit(sample[:1], within), (parts, 1, 1))
    for row in fitted:
        inner[row.part] = np.reshape(row.weights, (width, within))
    return Partitions(outer, inner)


def _parts(model: Partitions, n: int) -> Column:
    """The ``n`` most probable parts of column ``embedding``, most probable first."""

    def rank(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[np.ndarray] = []
            for i in range(0, len(batch), 500):
                likelihood = model.likelihood(np.array(batch.iloc[i:i + 500].tolist(), float))
                found += list(np.argsort(-likelihood, axis=1, kind="stable")[:, :n].astype("int32"))
            yield pd.Series(found)

    return F.pandas_udf(rank, "array<int>")("embedding")


def _visits(filed: DataFrame, ids: np.ndarray, points: np.ndarray, model: Partitions, k: int) -> int:
    """Parts to visit so that they hold TARGET_RECALL of the exact neighbours of ``points`` in ``filed``."""

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score, part = np.full((len(ids), k), np.inf), np.full((len(ids), k), -1)
        for batch in batches:
            held = np.array(batch.embedding.tolist(), float)
            distance = (points ** 2).sum(axis=1)[:, None] + (held ** 2).sum(axis=1) - 2 * points @ held.T
            distance[ids[:, None] == batch.vec_id.to_numpy()] = np.inf
            distance = np.hstack([score, distance])
            best = np.argpartition(distance, k - 1, axis=1)[:, :k]
            score = np.take_along_axis(distance, best, axis=1)
            part = np.take_along_axis(np.hstack([part, np.tile(batch.part, (len(ids), 1))]), best, axis=1)
        found = np.isfinite(score)
        yield pd.DataFrame({"asked": np.nonzero(found)[0], "score": score[found], "part": part[found]})

    best = Window.partitionBy("asked").orderBy("score", "part")
    found = filed.mapInPandas(nearest, "asked int, score double, part int").withColumn(
        "_n", F.row_number().over(best)).where(F.col("_n") <= k).collect()  # k rows for each measured vector
    if not found:
        return 1
    places = np.argsort(np.argsort(-model.likelihood(points), axis=1, kind="stable"), axis=1)
    return int(np.quantile([places[r.asked, r.part] for r in found], TARGET_RECALL, method="higher")) + 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, part_vectors: int = PART_VECTORS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` (both vec_id, embedding).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (Euclidean distance), ties to the
    smaller id; a row is never its own neighbour. Vectors that are null, zero, not finite or of
    another length than most take no part. Of equal vectors only the ``k + 1`` smallest ids can
    be neighbours, so only those are compared. Parts hold about ``part_vectors`` vectors; those that
    hold or are asked more are compared in several blocks.
    """
    vectors, queries = _valid(vectors), _valid(queries)
    width = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors, queries = (x.where(F.size("embedding") == width["size"]) for x in (vectors, queries))
    first = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = saved(vectors.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1), "vectors")
    rows = candidates.where("_n = 1").orderBy(F.xxhash64("embedding"), "vec_id").limit(SAMPLE_VECTORS).collect()
    ids, sample = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)

    model = learn(candidates, sample, candidates.count(), part_vectors)
    filed = saved(candidates.select("vec_id", "embedding", _parts(model, 1)[0].alias("part")), "filed_vectors")
    visits = _visits(filed, ids[:MEASURED_VECTORS], sample[:MEASURED_VECTORS], model, k)
    asking = saved(queries.withColumn("parts", _parts(model, visits)), "routed_queries")

    # Both tables have a row for each part.
    held = filed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    asked = asking.select(F.explode("parts").alias("part")).groupBy("part").agg(
        F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("groups"))
    sizes = F.broadcast(held.join(asked, "part"))
    filed = filed.join(sizes, "part").select(
        "vec_id", "embedding", "part", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), _upto("groups", "group"))
    routed = asking.select("vec_id", "embedding", F.explode("parts").alias("part")).join(sizes, "part").select(
        "vec_id", "embedding", "part", _upto("blocks", "block"), F.pmod(F.xxhash64("vec_id"), "groups").cast("int").alias("group"))

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(held):
            ids, points = held.vec_id.to_numpy(), np.array(held.embedding.tolist(), float)
            squares = (points ** 2).sum(axis=1)
            for query, vector in zip(asking.vec_id, asking.embedding, strict=True):
                vector = np.asarray(vector, float)
                rough = squares - 2 * points @ vector
                rough[ids == query] = np.inf
                last = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
                near = np.flatnonzero((rough <= last + 1e-9 * (1 + squares.max())) & (ids != query))
                score = np.sqrt(((points[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], score))[:k]
                found += zip([query] * len(best), ids[near][best].tolist(), score[best].tolist(), strict=True)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["part", "block", "group"]
    pairs = routed.groupBy(*keys).cogroup(filed.groupBy(*keys)).applyInPandas(
        compare, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _upto(n: str, name: str) -> Column:
    """A row for each whole number below column ``n``."""
    return F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias(name)


def _valid(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
