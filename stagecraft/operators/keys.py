"""Surrogate keys and keyed set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import ensure_context_checkpoint_dir


def with_dense_ids(df: DataFrame, order_by: Sequence[str], name: str, start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending ``order_by`` order, with no gaps.

    The keys must be unique and non-NULL. A global ``row_number`` would funnel every row
    through one task; instead the rows are range-partitioned and sorted on the keys, pinned
    by a reliable checkpoint, and each row's id is the row count of all earlier partitions
    plus its position inside its own partition. Only one count per partition reaches the
    driver, so the work spreads over the cluster and the numbering does not depend on how
    the input was partitioned.
    """
    spark = df.sparkSession
    ensure_context_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .checkpoint(eager=True))
    sizes = dict(ranged.groupBy(F.spark_partition_id().alias("p")).count().collect())
    n_parts = ranged.rdd.getNumPartitions()
    offsets, total = [], start
    for p in range(n_parts):
        offsets.append(total)
        total += sizes.get(p, 0)
    # monotonically_increasing_id is (partition index << 33) + position inside the partition.
    mid = F.monotonically_increasing_id()
    pid = F.shiftright(mid, 33)
    position = mid - F.shiftleft(pid, 33)
    base = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (pid + 1).cast("int"))
    return ranged.withColumn(name, base + position)


def union_members(sources: Sequence[DataFrame], key: str, rank_name: str = "source_rank") -> DataFrame:
    """Distinct non-NULL keys over ranked sources, each tagged with the first source holding it.

    Source ``i`` (from 1) contributes its distinct keys; a key in several sources keeps the
    lowest rank. Partial aggregation collapses repeats map-side, so a hot key costs one row
    per task before the single shuffle on the key.
    """
    tagged = None
    for rank, src in enumerate(sources, start=1):
        part = src.select(F.col(key), F.lit(rank).alias(rank_name)).where(F.col(key).isNotNull())
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy(key).agg(F.min(rank_name).cast("int").alias(rank_name))
