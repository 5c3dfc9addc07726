"""Shards of equal size from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring. A row belongs to the first point clockwise from its
hash, unless that shard is full: then it goes on to the next point whose shard has room. The
bounds are as tight as they can be, so row counts of two shards differ by one at most, and a
change of the shard count moves little beyond what the new shards must hold.

Which rows go on is decided for whole arcs between two points at a time, from the arcs' row
counts. There are ``shards * points`` of them, however many rows there are.
"""

from __future__ import annotations

import bisect
import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Points of each shard on the ring.
POINTS = 64
#: The ring's positions.
_RING = 1 << 32


def ring_points(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """Position and shard of every point, in clockwise order."""
    return sorted((zlib.crc32(f"shard {s} point {p}".encode()) * 2654435761 % _RING, s)
                  for s in range(shards) for p in range(points))


def flow(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Send the rows of each arc to shards with room, clockwise from the arc's own point.

    ``counts`` are the arcs' rows and ``owners`` the shards of the points that end them. Returns
    (arc, first rank, end rank, shard, first slot): which ranks of an arc go to which slots of
    a shard. Shards hold the mean number of rows, rounded up for the first ones.
    """
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    waiting: list[list[int]] = [[arc, 0, n] for arc, n in enumerate(counts) if n]
    at = [arc for arc, *_ in waiting]
    placed = []
    while waiting:
        going_on, places = [], []
        for (arc, first, end), point in zip(waiting, at, strict=True):
            shard = owners[point]
            taken = min(end - first, room[shard] - used[shard])
            if taken:
                placed.append((arc, first, first + taken, shard, used[shard]))
                used[shard] += taken
            if first + taken < end:
                going_on.append([arc, first + taken, end])
                places.append((point + 1) % len(owners))
        waiting, at = going_on, places
    return placed


def _numbers(values: list[int]) -> Column:
    """A constant array, built from one literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def assign_shards(rows: DataFrame, key: str, shards: int, points: int = POINTS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Only ``key`` and the number of rows decide. Rows of equal key follow each other in any order;
    null keys share one position of the ring. Pass narrow rows: they are sorted within arcs. Columns
    called ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    ring = ring_points(shards, points)
    ends = [position for position, _ in ring]
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(_RING))
    # A table of the ring cut in equal cells finds the arc with few comparisons.
    cells = 1 << max(1, (len(ends) * 4).bit_length())
    width = _RING // cells
    first = [bisect.bisect_left(ends, c * width) for c in range(cells + 1)]
    deepest = max(b - a for a, b in zip(first, first[1:], strict=False))
    base = F.element_at(_numbers(first), (F.col("_place") / width).cast("int") + 1)
    passed = sum((F.coalesce(F.get(_numbers([*ends, _RING]), F.col("_first") + i) < F.col("_place"), F.lit(False))
                  .cast("int") for i in range(deepest)), F.lit(0))
    located = rows.withColumn("_place", place).withColumn("_first", base).withColumn(
        "_arc", ((F.col("_first") + passed) % len(ends)).cast("int"))

    counts = dict(located.groupBy("_arc").count().collect())  # one row for each arc at most
    plan = flow([counts.get(a, 0) for a in range(len(ends))], [s for _, s in ring], shards)
    spans = rows.sparkSession.createDataFrame(
        plan, "_arc int, _from bigint, _to bigint, shard int, _slot bigint")
    order = Window.partitionBy("_arc").orderBy("_place", key)
    ranked = located.withColumn("_rank", F.row_number().over(order).cast("bigint") - 1)
    placed = ranked.join(F.broadcast(spans), "_arc").where("_rank >= _from AND _rank < _to")
    return placed.select(*rows.columns, "shard", (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot"))
