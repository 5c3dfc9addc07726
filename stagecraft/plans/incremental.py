"""Star schema that grows by numbered batches of staging rows, without rewriting loaded ones.

Every table is partitioned by ``load_id``, the number of the batch that added the row. A batch
only ever writes its own partitions, so one that failed part way is loaded again by overwriting
them: nothing is lost and nothing repeats. A batch counts as loaded once it is listed in
``loads``, after all its writes; its staging tables are emptied last.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.calendar import DEFAULT_CALENDAR, Calendar
from ..operators.joins import DEFAULT_BROADCAST_ROWS, new_keys_only
from ..operators.keys import union_members, with_dense_ids
from ..sources import tables as T
from ..workspace import ensure_context_checkpoint_dir
from .warehouse import EmptyStagingError, activity_fact, fx_fact, market_fact, news_fact


class StagingChangedError(RuntimeError):
    """Raised when staging received rows while its batch was being loaded."""


def load_batch(spark: SparkSession, staging: Mapping[str, str], target_db: str, load_id: int,
               calendar: Calendar = DEFAULT_CALENDAR, on_written: Callable[[str], None] | None = None,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> None:
    """Add the staged batch number ``load_id`` to the star schema in ``target_db``, then drain staging.

    ``staging`` maps ``stg_market``, ``stg_activity``, ``stg_fx`` and ``stg_news`` to table names.
    Known assets keep their ids; new names get the next ones, market names first. FX rows are added
    only for dates that no earlier batch brought. Batches are loaded in ascending order. If a batch
    is already listed as loaded, only its staging is drained, provided it still holds that batch:
    ``loads`` keeps the number of rows and a checksum of each staging table.
    ``on_written`` is called with each table name after it is written.
    """
    stg = {k: spark.table(v) for k, v in staging.items()}
    staged = {k: T.content(df) for k, df in stg.items()}
    loads = f"{target_db}.loads"
    if not T.table_exists(spark, loads):
        T.create_empty(spark, loads, "load_id int, " + ", ".join(f"{k} string" for k in sorted(staging)))
    earlier = spark.table(loads).where(F.col("load_id") >= load_id).orderBy("load_id").collect()
    if earlier:
        if earlier[0].load_id != load_id or any(staged[k] not in (T.NOTHING, earlier[0][k]) for k in staging):
            raise ValueError(f"batch {load_id} or a later one is already loaded")
        T.drain(spark, staging.values())
        return
    if set(staged.values()) == {T.NOTHING}:
        raise EmptyStagingError("all staging tables are empty; there is no batch to load")

    def write(name: str, df: DataFrame) -> None:
        table = f"{target_db}.{name}"
        if not T.table_exists(spark, table):
            T.replace(df.limit(0).withColumn("load_id", F.lit(load_id)), table, ["load_id"])
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load_id = {int(load_id)}) SELECT * FROM {{rows}}", rows=df)
        if on_written is not None:
            on_written(name)

    def loaded_before(name: str) -> DataFrame | None:
        table = f"{target_db}.{name}"
        return spark.table(table).where(F.col("load_id") < load_id) if T.table_exists(spark, table) else None

    names = union_members([stg[t].select(F.col("Criptomoeda").alias("asset")) for t in ("stg_market", "stg_activity")],
                          "asset")
    known, last_id = loaded_before("dim_asset"), 0
    if known is not None:
        names = new_keys_only(names, known, ["asset"], max_broadcast_rows=max_broadcast_rows)
        last_id = known.agg(F.max("asset_id")).first()[0] or 0
    write("dim_asset", with_dense_ids(names, ["source_rank", "asset"], "asset_id", last_id + 1).select("asset_id", "asset"))

    assets = spark.table(f"{target_db}.dim_asset").select("asset_id", "asset")
    n = assets.count()
    write("fact_market", market_fact(stg["stg_market"], assets, n, calendar, max_broadcast_rows=max_broadcast_rows))
    write("fact_activity", activity_fact(stg["stg_activity"], assets, n, calendar, max_broadcast_rows))
    write("fact_news", news_fact(stg["stg_news"], assets, n, calendar, max_broadcast_rows))
    rates, known_rates = fx_fact(stg["stg_fx"], calendar), loaded_before("fact_fx")
    if known_rates is not None:
        # Written aside first, as a table cannot be read while it is overwritten.
        ensure_context_checkpoint_dir(spark)
        known_days = known_rates.select("date_id").distinct().checkpoint()
        rates = new_keys_only(rates, known_days, ["date_id"], calendar.days)
    write("fact_fx", rates)

    for table in staging.values():
        spark.catalog.refreshTable(table)
    if any(T.content(spark.table(staging[k])) != rows for k, rows in staged.items()):
        raise StagingChangedError(f"staging received rows while batch {load_id} was loaded; load it again")
    T.append(spark.createDataFrame([(load_id, *[staged[k] for k in sorted(staging)])], spark.table(loads).schema), loads)
    T.drain(spark, staging.values())


def rows_by_asset(spark: SparkSession, target_db: str) -> DataFrame:
    """Every asset with its number of rows in the market, activity and news facts."""
    found = spark.table(f"{target_db}.dim_asset").select("asset_id", "asset")
    for fact in ("market", "activity", "news"):
        counts = spark.table(f"{target_db}.fact_{fact}").groupBy("asset_id").agg(F.count(F.lit(1)).alias(f"{fact}_rows"))
        found = found.join(counts, "asset_id", "left")
    return found.fillna(0, ["market_rows", "activity_rows", "news_rows"])
