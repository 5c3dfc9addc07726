"""Key lookups for star schemas, NOT IN under SQL NULL rules, and append-only-new-keys.

Broadcasting is decided from a row count the caller has measured (dimensions are written
before facts resolve against them, so their size is known). Above the bound the join falls
back to a shuffle join, where adaptive execution splits skewed keys; when that is switched
off, the hottest keys are salted over several buckets instead (``salted_lookup``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import ensure_context_checkpoint_dir

# Dimensions up to this many rows are broadcast to every task; larger ones are shuffle-joined.
DEFAULT_BROADCAST_ROWS = 2_000_000


def sized(dim: DataFrame, rows: int, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``dim`` only when its measured row count is within the bound."""
    return F.broadcast(dim) if rows <= max_broadcast_rows else dim


def settled(keys: DataFrame, rows: int, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The aggregated side of a join, of ``rows`` rows at most, made ready so that skew does no harm.

    Within the bound it is broadcast. Beyond it, it is written to the shared checkpoint folder
    first: adaptive execution splits a hot key of the other side only if both sides come
    straight from a shuffle on the join key.
    """
    if rows <= max_broadcast_rows:
        return F.broadcast(keys)
    ensure_context_checkpoint_dir(keys.sparkSession)
    return keys.checkpoint()


def adaptive_skew_join(spark) -> bool:
    """Whether adaptive execution will split skewed shuffle-join partitions in this session."""
    conf = spark.conf
    return (conf.get("spark.sql.adaptive.enabled", "true") == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled", "true") == "true")


def hot_keys(df: DataFrame, column: str, top: int = 16, min_share: float = 0.01) -> list:
    """The (at most ``top``) most frequent non-NULL values holding at least ``min_share`` of
    the rows: one partial aggregation, and only the short top list reaches the driver."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    total = df.count()
    best = counts.orderBy(F.desc("count")).limit(top).collect()
    return [r[column] for r in best if r["count"] >= min_share * max(total, 1)]


def salted_lookup(df: DataFrame, dim: DataFrame, natural: str, dim_natural: str, key: str | list[str],
                  hot: list, buckets: int = 16, how: str = "inner") -> DataFrame:
    """A shuffled key lookup that spreads each hot key over ``buckets`` tasks.

    Fact rows of a hot key get a bucket from a hash of the whole row; the dimension rows of
    the hot keys (and only those) are repeated once per bucket with ``explode``. Other keys
    keep bucket 0, so the join result is exactly that of the plain lookup (inner or left).
    """
    keys = [key] if isinstance(key, str) else list(key)
    # Rows without a key match nothing, so they are spread as well.
    is_hot = F.col(natural).isNull() | (F.col(natural).isin(hot) if hot else F.lit(False))
    left = df.withColumn("__salt", F.when(is_hot, F.pmod(F.xxhash64(*df.columns), F.lit(buckets)))
                         .otherwise(F.lit(0)).cast("int"))
    dim_hot = F.col("__nk").isin(hot) if hot else F.lit(False)
    right = (dim.select(F.col(dim_natural).alias("__nk"), *[F.col(k) for k in keys])
             .withColumn("__salt", F.explode(F.when(dim_hot, F.sequence(F.lit(0), F.lit(buckets - 1)))
                                             .otherwise(F.array(F.lit(0))))))
    cond = (left[natural] == right["__nk"]) & (left["__salt"] == right["__salt"])
    return left.join(right, cond, how).drop("__nk", "__salt")


def lookup(df: DataFrame, dim: DataFrame, natural: str, dim_natural: str, key: str,
           dim_rows: int | None = None, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
           salt_hot_keys: bool | None = None) -> DataFrame:
    """Replace ``natural`` by the dimension's surrogate ``key``; rows without a match drop.

    ``dim_rows`` is the dimension's measured size; it is counted here when not given. Within
    the broadcast bound the dimension is broadcast, and skew does not matter. Beyond it the
    join shuffles on the key: adaptive execution splits a hot key's partition, and when its
    skew handling is off (or ``salt_hot_keys`` is true) the hot keys are salted explicitly.
    """
    if dim_rows is None:
        dim_rows = dim.count()
    if dim_rows > max_broadcast_rows:
        if salt_hot_keys is None:
            salt_hot_keys = not adaptive_skew_join(df.sparkSession)
        if salt_hot_keys:
            return salted_lookup(df, dim, natural, dim_natural, key, hot_keys(df, natural))
    right = sized(dim.select(F.col(dim_natural).alias("__nk"), F.col(key)), dim_rows, max_broadcast_rows)
    return (df.join(right, df[natural] == right["__nk"], "inner")
            .drop("__nk"))


def not_in(df: DataFrame, column: str, other: DataFrame, other_column: str,
           null_aware: bool = True, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``df`` whose ``column`` is NOT IN ``other.other_column``.

    With ``null_aware`` (SQL rules): against an empty set every row is kept; if the set holds a
    NULL no row is kept; otherwise rows with a NULL key are dropped and the rest are kept
    when absent from the set. Spark plans a null-aware NOT IN as a broadcast, or a nested
    loop when the set is large; here the two flags are computed with one aggregate and the
    membership test is an ordinary (broadcast or shuffled) left anti join.
    With ``null_aware=False`` it is a plain left anti join: NULL keys are kept.
    """
    keys = other.select(F.col(other_column).alias("__k"))
    stats = keys.agg(F.count(F.lit(1)).alias("n"), F.count("__k").alias("nn")).first()
    if null_aware:
        if stats["n"] == 0:
            return df
        if stats["nn"] < stats["n"]:
            return df.limit(0)
        df = df.where(F.col(column).isNotNull())
    distinct_keys = settled(keys.where(F.col("__k").isNotNull()).distinct(), stats["nn"], max_broadcast_rows)
    return df.join(distinct_keys, df[column] == distinct_keys["__k"], "left_anti")


def new_keys_only(batch: DataFrame, existing: DataFrame, keys: Sequence[str],
                  max_keys: int | None = None,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``batch`` whose key is not yet present in ``existing`` (left anti join).

    Repeats inside the batch are kept; only keys already present are filtered. When the
    number of distinct keys has a known bound ``max_keys`` (a calendar's day count, say)
    within the broadcast limit, the distinct keys are broadcast. Without one, the rows of
    ``existing`` are counted as the bound.
    """
    present = existing.select(*keys).distinct()
    present = settled(present, existing.count() if max_keys is None else max_keys, max_broadcast_rows)
    return batch.join(present, list(keys), "left_anti")
