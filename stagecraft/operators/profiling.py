"""Column profiles computed in one pass: widths, counts, NULLs, distinct estimates.

Each profile is a single global aggregation (partial per task, one small final merge) and
a ``stack`` to one row per column, so the table is scanned once whatever its width.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stack(wide: DataFrame, columns: Sequence[str], slots: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Turn one wide row into one row per profiled column with ``stack``."""
    def quoted(c: str) -> str:
        return "'" + c.replace("\\", "\\\\").replace("'", "\\'") + "'"

    items = ", ".join(
        ", ".join([quoted(c)] + [f"{slot}{i}" for slot in slots]) for i, c in enumerate(columns))
    return wide.selectExpr(f"stack({len(columns)}, {items}) as (column_name, {', '.join(names)})",
                           "row_count")


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Longest value (in Unicode characters) of every column, plus the table's row count.

    Returns ``(column_name, max_length, row_count)``; an all-NULL column has a NULL width.
    Non-string columns are measured on their text form.
    """
    columns = list(columns or df.columns)
    aggs = [F.max(F.char_length(F.col(c).cast("string"))).cast("int").alias(f"w{i}")
            for i, c in enumerate(columns)]
    wide = df.agg(F.count(F.lit(1)).alias("row_count"), *aggs)
    return _stack(wide, columns, ["w"], ["max_length"]).select(
        "column_name", F.col("max_length").cast("int"), F.col("row_count").cast("bigint"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``profile`` of several tables, tagged with ``table_name``."""
    out = None
    for name, df in tables.items():
        part = profile(df).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def approx_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.015) -> DataFrame:
    """Estimated distinct non-NULL values (HyperLogLog++), exact NULL count and row count per column.

    Values are compared as text. Each row is turned into one ``(column, value)`` pair per
    column and the pairs are aggregated by column: still a single scan, with one small
    sketch per column and task before the shuffle (one sketch per aggregation buffer keeps
    the per-row work flat, where one buffer holding every column's sketch did not).
    ``rsd`` is the relative standard deviation of the estimate; 0.015 (8,192 registers per
    column) keeps a 5% error bound more than four deviations away.
    """
    spark = df.sparkSession
    columns = list(columns or df.columns)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("v")) for i, c in enumerate(columns)
    ])).alias("p")).select("p.i", "p.v")
    stats = pairs.groupBy("i").agg(
        F.approx_count_distinct("v", rsd).cast("double").alias("approx_distinct"),
        (F.count(F.lit(1)) - F.count("v")).cast("bigint").alias("null_count"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"))
    # One row per column even for an empty table: the column list drives a left join, and
    # the statistics (at most one row per column) are broadcast.
    names = spark.createDataFrame(list(enumerate(columns)), "i int, column_name string")
    return names.join(F.broadcast(stats), "i", "left").select(
        "column_name",
        F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"),
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
