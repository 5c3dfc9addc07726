"""Correct loaded facts in place: late and corrected rows replace those of the same key.

A fact is partitioned by date id. Only the partitions of delivered days are written anew; all
other files stay as they are. The new content of those days is written to a table of its own
first. If the correction stops while partitions are being replaced, that table is still there,
and the next correction finishes the replacement before it does anything else.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.calendar import DEFAULT_CALENDAR, Calendar
from ..operators.joins import DEFAULT_BROADCAST_ROWS, new_keys_only
from ..sources import tables as T
from ..workspace import ensure_context_checkpoint_dir
from .warehouse import dealt_by_date, market_fact


def replace_rows(rows: DataFrame, table: str, keys: Sequence[str]) -> None:
    """Replace the rows of ``table`` that share their ``keys`` with any of ``rows`` by those.

    ``table`` is partitioned by ``date_id``, which is one of the keys. Repeated rows are kept, rows
    with a NULL key are only added, and the same call again changes nothing.
    """
    spark = rows.sparkSession
    finish_replacement(spark, table)
    ensure_context_checkpoint_dir(spark)
    rows = rows.checkpoint()
    days = [r.date_id for r in rows.select("date_id").distinct().collect()]  # days of the calendar
    if not days:
        return
    columns = spark.table(table).columns
    stored = spark.table(table).where(F.col("date_id").isin(days))
    content = new_keys_only(stored, rows, keys).select(*columns).unionByName(rows.select(*columns))
    # The table appears in the catalog once it is complete.
    T.replace(content, f"{table}__pending_{uuid.uuid4().hex[:8]}")
    finish_replacement(spark, table)


def finish_replacement(spark: SparkSession, table: str) -> None:
    """Put the prepared days of a correction in place, if there are any."""
    for pending in T.tables_named(spark, f"{table}__pending_"):
        content = spark.table(pending)
        T.replace_partitions(dealt_by_date(content, content.groupBy("date_id").count()), table)
        spark.sql(f"DROP TABLE {pending}")


def correct_market_fact(spark: SparkSession, delivery: DataFrame, target_db: str, calendar: Calendar = DEFAULT_CALENDAR,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> None:
    """Let a delivery of market staging rows replace all fact rows of its assets and days.

    Rows about unknown assets or days outside the calendar are dropped, as in a full load.
    """
    assets = spark.table(f"{target_db}.dim_asset")
    rows = market_fact(delivery, assets, assets.count(), calendar, max_broadcast_rows=max_broadcast_rows)
    replace_rows(rows, f"{target_db}.fact_market", ["asset_id", "date_id"])
