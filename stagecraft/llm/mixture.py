"""Mix sources to target weights by repeating or leaving out whole documents.

A source whose target is 1.3 times its size takes every document once and 0.3 more copies of
each, on average. Pivotal rounding turns these shares into whole copies: two documents trade
expected words until the share of one is 0 or 1, and which of them gains is drawn so that both
keep their expectation. A source's expected words never change on the way, so the whole source
ends at its target but for one small document.

A source is dealt out in blocks of bounded size. Each block leaves one open share at most, and
open shares are gathered into blocks again, until a single block of the source closes the last.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.keys import with_dense_ids
from .tables import saved

#: Documents that are rounded in one group.
BLOCK = 4_000
#: A source of few documents draws again, so many times at most, until its words are this near to its target.
TRIES, NEAR = 50, 0.001


def source_targets(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3) -> DataFrame:
    """What each source of ``docs`` (source, size) should give to a mix as large as all of them.

    Sources in code-point order, null last, take the ``weights`` in turn. A target never exceeds
    ``most`` times the source's size; what that leaves over goes to the others by weight.
    Returns ``source``, ``source_size``, ``documents`` (those with a size), ``weight`` and ``target``.
    """
    if most < 1:
        raise ValueError("sources that give less than their size cannot fill the mix")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("documents"))
    keyed = sizes.select("*", F.isnull("source").alias("_none"), F.coalesce("source", F.lit("")).alias("_name"))
    ranked = with_dense_ids(keyed, ["_none", "_name"], "_rank", start=0)
    turn = (F.col("_rank") % len(weights)).cast("int")
    sources = saved(ranked.select("source", "source_size", "documents", F.get(
        F.array(*(F.lit(float(w)) for w in weights)), turn).alias("weight")), "sources")

    limit, level = F.col("source_size") * most, 0.0
    while True:
        full = limit <= F.col("weight") * level
        left, weight = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(full, limit)), F.lit(0)),
            F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or left / weight <= level * (1 + 1e-12):
            break
        level = left / weight
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))


def mix(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Choose how often to take each of ``docs`` (doc_id, source, size) to meet ``targets``.

    Returns ``doc_id``, ``size``, ``source``, ``source_size``, ``target`` and ``copies``, a whole number
    next to the target's share of the source's size. The same input gives the same choice.
    Documents of size 0 change nothing and are copied as often as whole shares say. Rows that
    repeat an id are documents of their own; many of one id meet in one block.
    """
    rows = docs.select("doc_id", "size", F.isnull("source").alias("_none"), F.coalesce("source", F.lit("")).alias("_name"))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = targets.select(
        F.isnull("source").alias("_none"), F.coalesce("source", F.lit("")).alias("_name"), "source", "source_size",
        "target", F.floor(times).cast("int").alias("copies"), (times - F.floor(times)).alias("_share"),
        F.ceil(F.col("documents") / BLOCK).alias("_blocks"))
    rows = rows.join(sources, ["_none", "_name"]).drop("_none", "_name")

    whole = (F.col("size") == 0) | (F.col("_share") == 0)
    settled, open_rows = [rows.where(whole)], rows.where(~whole)
    level = 0
    while True:
        block = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.col("_blocks")).alias("_block")
        dealt = open_rows.select("*", block)
        rounded = saved(dealt.groupBy("source", "_block").applyInArrow(_round(level), dealt.schema), "rounded").drop("_block")
        settled.append(rounded.where("_share = 0"))
        open_rows = rounded.where("_share > 0").withColumn("_blocks", F.ceil(F.col("_blocks") / BLOCK))
        if open_rows.isEmpty():
            return reduce(DataFrame.unionByName, settled).drop("_share", "_blocks")
        level += 1


def _round(level: int) -> Callable[[pa.Table], pa.Table]:
    """Round the shares of a block; one stays open if the source has other blocks."""

    def block(rows: pa.Table) -> pa.Table:
        # From large to small, so that what stays open in the end is small.
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
        rng = np.random.default_rng([level, rows["_block"][0].as_py(), len(rows)])
        sizes, wanted = rows["size"].to_numpy(), rows["_share"].to_numpy()
        shares = pivot(sizes, wanted, rng.random(len(rows)))
        if rows["_blocks"][0].as_py() == 1:
            shares = _closed(shares, rng)
            for _ in range(TRIES):
                if abs(sizes @ (shares - wanted)) <= NEAR * rows["target"][0].as_py():
                    break
                again = _closed(pivot(sizes, wanted, rng.random(len(rows))), rng)
                shares = min(shares, again, key=lambda found: abs(sizes @ (found - wanted)))
        up = shares == 1
        copies = pa.array(rows["copies"].to_numpy() + up, pa.int32())
        rows = rows.set_column(rows.column_names.index("copies"), "copies", copies)
        return rows.set_column(rows.column_names.index("_share"), "_share", pa.array(np.where(up, 0.0, shares)))

    return block


def _closed(shares: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round the share that is still open, up as often as it says."""
    return np.where((shares > 0) & (shares < 1), rng.random() < shares, shares)


def pivot(sizes: np.ndarray, shares: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Make all ``shares`` 0 or 1, but for one at most, keeping the sum of sizes times shares.

    ``draws`` are uniform random numbers, one for each share. Every share keeps its expectation.
    """
    size, share, held = sizes.tolist(), shares.tolist(), -1
    for i, draw in enumerate(draws[:len(size)].tolist()):
        if not 0 < share[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        # The held share can rise until it is full or the other is used up, and fall likewise.
        a, b, ratio = share[held], share[i], size[i] / size[held]
        to_full, to_empty = 1 - a, b * ratio
        rise = min(to_full, to_empty)
        from_full, from_empty = (1 - b) * ratio, a
        fall = min(from_full, from_empty)
        if draw * (rise + fall) < fall:
            share[held] = 1.0 if to_full <= to_empty else a + rise
            share[i] = 0.0 if to_empty <= to_full else b - rise / ratio
        else:
            share[held] = 0.0 if from_empty <= from_full else a - fall
            share[i] = 1.0 if from_full <= from_empty else b + fall / ratio
        if not 0 < share[held] < 1:
            held = i if 0 < share[i] < 1 else -1
    return np.array(share, float)
