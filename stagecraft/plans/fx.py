"""USD/BRL quote jobs: refine the raw quote file, validate it, load the warehouse table,
attach calendar ids and build the daily FX fact straight from the feed.

Raw quotes are text: rates with a decimal comma (``4,1234``) and an ISO local time.
Every step is a projection (plus a filter), so the jobs are one narrow stage per file
split with no shuffle; only the published single file is written by one task.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import iso_date_prefix, parse_timestamp
from ..functions.text import is_blank, parse_decimal
from ..operators.calendar import DEFAULT_CALENDAR, Calendar, date_spine
from ..sources import files, jdbc
from ..sources import tables as T
from ..sources.http import Window, date_windows, read_period, read_windows
from .warehouse import EmptyStagingError

#: Fetched windows that are staged and recorded together.
WINDOWS_PER_BATCH = 100
FX_RAW_COLUMNS = ("cotacaoCompra", "cotacaoVenda", "dataHoraCotacao")
FX_RAW_SCHEMA = "cotacaoCompra string, cotacaoVenda string, dataHoraCotacao string"
FX_REFINED_SCHEMA = "buy_rate decimal(18,4), sell_rate decimal(18,4), quoted_at timestamp_ntz"


def parse_rate(c) -> Column:
    """A rate from comma (or point) decimal text, rounded to 4 places; otherwise NULL."""
    return parse_decimal(c, 18, 4)


def refine_fx(raw: DataFrame) -> DataFrame:
    """Typed quotes: each rate from its own column, and the quote time as timestamp_ntz."""
    return raw.select(parse_rate("cotacaoCompra").alias("buy_rate"),
                      parse_rate("cotacaoVenda").alias("sell_rate"),
                      parse_timestamp("dataHoraCotacao").alias("quoted_at"))


def to_warehouse_rows(staged: DataFrame) -> DataFrame:
    """Warehouse FX rows: both rates and the calendar day of the quote time."""
    refined = refine_fx(staged)
    return refined.select("buy_rate", "sell_rate", F.to_date("quoted_at").alias("quote_date"))


def with_date_id(refined: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Refined quotes with the id of the calendar day containing each quote time.

    Quotes with no time or a day outside the calendar are dropped.
    """
    return (refined.select(calendar.date_id("quoted_at").alias("date_id"), "buy_rate", "sell_rate",
                           "quoted_at")
            .where(F.col("date_id").isNotNull()))


def daily_fact_from_feed(raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """FX fact rows straight from raw quotes: refine, take the quote day, resolve its id."""
    rows = to_warehouse_rows(raw)
    return (rows.select(calendar.date_id("quote_date").alias("date_id"), "buy_rate", "sell_rate")
            .where(F.col("date_id").isNotNull()))


def validate_quotes(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, values missing (NULL or blank) and values present but unparseable."""
    parsers = {"cotacaoCompra": parse_rate, "cotacaoVenda": parse_rate,
               "dataHoraCotacao": parse_timestamp}
    aggs = []
    for i, (name, parse) in enumerate(parsers.items()):
        missing = is_blank(name)
        aggs.append(F.count(F.when(missing, 1)).alias(f"m{i}"))
        aggs.append(F.count(F.when(~missing & parse(name).isNull(), 1)).alias(f"x{i}"))
    wide = raw.agg(F.count(F.lit(1)).alias("row_count"), *aggs)
    items = ", ".join(f"'{name}', m{i}, x{i}" for i, name in enumerate(parsers))
    return wide.selectExpr(f"stack({len(parsers)}, {items}) as (column_name, missing, invalid)",
                           "row_count").select(
        "column_name", F.col("row_count").cast("bigint"), F.col("missing").cast("bigint"),
        F.col("invalid").cast("bigint"))


def daily_quote_summary(raw: DataFrame) -> DataFrame:
    """Per quote day: number of quotes and the range of each rate, to check the feed.

    Quotes without a readable time are left out; NULL rates do not count in the ranges.
    One hash aggregation on the day, combined map-side, so a busy day costs one row per task.
    """
    rows = to_warehouse_rows(raw).where(F.col("quote_date").isNotNull())
    return rows.groupBy("quote_date").agg(
        F.count(F.lit(1)).alias("quote_count"),
        F.min("buy_rate").alias("min_buy_rate"), F.max("buy_rate").alias("max_buy_rate"),
        F.min("sell_rate").alias("min_sell_rate"), F.max("sell_rate").alias("max_sell_rate"))


def daily_close(raw: DataFrame) -> DataFrame:
    """The closing quote of each day: the latest quote time, ties broken by the higher buy
    rate, then the higher sell rate (a missing rate ranks lowest).

    A grouped ``max`` over ``(time, buy, sell)`` is one hash aggregation that keeps a single
    candidate per day and task before the shuffle, instead of a window over every quote.
    """
    refined = refine_fx(raw).where(F.col("quoted_at").isNotNull())
    best = F.max(F.struct("quoted_at", "buy_rate", "sell_rate")).alias("close")
    return (refined.groupBy(F.to_date("quoted_at").alias("quote_date")).agg(best)
            .select("quote_date", F.col("close.quoted_at").alias("closed_at"),
                    F.col("close.buy_rate").alias("buy_rate"), F.col("close.sell_rate").alias("sell_rate")))


# ---------------------------------------------------------------- file and table jobs


def refine_file(spark: SparkSession, raw_path: str, silver_dir: str, gold_file: str) -> DataFrame:
    """Raw quote CSV -> refined CSV part files in ``silver_dir`` -> one published ``gold_file``.

    The raw file is read with a declared all-text schema. Silver is written in parallel and
    keeps its data; gold is one CSV with a header and the same rows, replaced on a rerun.
    Returns the silver rows, which many tasks can read.
    """
    raw = files.read_csv(spark, raw_path, FX_RAW_SCHEMA)
    files.write_csv(refine_fx(raw), silver_dir)
    silver = files.read_csv(spark, silver_dir, FX_REFINED_SCHEMA)
    files.export_csv(silver, gold_file)
    return silver


def load_warehouse(spark: SparkSession, staging_table: str, target_table: str,
                   allow_empty: bool = False) -> DataFrame:
    """Replace the warehouse FX table with converted staged quotes, then empty staging.

    Wholly empty staging is refused with ``EmptyStagingError`` before the target changes.
    The rows are written under a private name and swapped in, so a failed write leaves the target
    as it was. Staging is drained last, unless rows arrived meanwhile. Returns the target's rows.
    """
    staged = spark.table(staging_table)
    staged_rows = staged.count()
    if not allow_empty and staged_rows == 0:
        raise EmptyStagingError(f"{staging_table} is empty; refusing to replace {target_table}")
    new = f"{target_table}__new_{uuid.uuid4().hex[:8]}"
    try:
        T.replace(to_warehouse_rows(staged), new)
        T.swap_in(spark, {target_table: new})
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    T.drain_loaded(spark, {staging_table: staged_rows})
    return spark.table(target_table)


def load_arrived(spark: SparkSession, staging_table: str, target_table: str,
                 on_claimed: Callable[[], None] | None = None) -> int | None:
    """Append what is staged now to the warehouse FX table, while new quotes keep arriving.

    The staged rows are set aside first (``tables.claim``), and only they are converted, written
    and removed; later arrivals wait for the next call. Every load has a number, ``load_no``, and
    a partition of its own in the target. A load that failed left its rows aside: the next call
    writes the same partition again and goes no further, so no quote is lost or repeated.

    Returns the number of the load, or None if nothing was staged. ``on_claimed`` is called
    after the rows were set aside.
    """
    aside = f"{staging_table}__load_"
    T.restore(spark, staging_table)
    claimed = T.tables_named(spark, aside)
    if not claimed:
        if spark.table(staging_table).isEmpty():
            return None
        last = spark.table(target_table).agg(F.max("load_no")).first()[0] if T.table_exists(spark, target_table) else 0
        claimed = [f"{aside}{(last or 0) + 1}"]
        T.claim(spark, staging_table, claimed[0])
    if on_claimed is not None:
        on_claimed()
    load_no = int(claimed[0][len(aside):])
    rows = to_warehouse_rows(spark.table(claimed[0]))
    if not T.table_exists(spark, target_table):
        T.replace(rows.limit(0).withColumn("load_no", F.lit(load_no)), target_table, ["load_no"])
    T.replace_partitions(rows.withColumn("load_no", F.lit(load_no)), target_table)
    spark.sql(f"DROP TABLE {claimed[0]}")
    return load_no


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/fx_quotes_raw.parquet")


def quote_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unparseable values per raw quote column."""
    return validate_quotes(_raw(spark, source_dir))


def quote_date_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refined quotes with the calendar id of their day."""
    return with_date_id(refine_fx(_raw(spark, source_dir)))


def daily_fact_from_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """FX fact rows built straight from the raw quote feed."""
    return daily_fact_from_feed(_raw(spark, source_dir))


def daily_close_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The closing quote of each day."""
    return daily_close(_raw(spark, source_dir))


def daily_quote_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quote counts and rate ranges per day."""
    return daily_quote_summary(_raw(spark, source_dir))


# ---------------------------------------------------------------- quote service staging


def quotes_in_period(raw: DataFrame, start, end) -> DataFrame:
    """Raw quotes whose time text starts with a real ISO date inside ``[start, end]``."""
    day = iso_date_prefix("dataHoraCotacao")
    return raw.where(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def stage_from_service(spark: SparkSession, fetch, start, end, window_days: int,
                       staging_table: str, top: int = 9000,
                       max_parallel: int | None = None) -> DataFrame:
    """Fetch ``[start, end]`` from the quote service in windows and overwrite the FX staging
    table with the three text columns exactly as delivered. Returns the staging table."""
    quotes = read_period(spark, fetch, start, end, window_days, FX_RAW_SCHEMA, top, max_parallel)
    T.replace(quotes.select(*FX_RAW_COLUMNS), staging_table)
    return spark.table(staging_table)


def stage_from_service_jdbc(spark: SparkSession, fetch, start, end, window_days: int, url: str,
                            table: str, top: int = 9000, max_parallel: int | None = None,
                            properties: dict | None = None) -> DataFrame:
    """Fetch ``[start, end]`` in windows and overwrite a database staging table with the
    three text columns. An existing table is emptied and refilled with its declared
    definition kept; a missing one is created. Returns the staged rows read back."""
    quotes = read_period(spark, fetch, start, end, window_days, FX_RAW_SCHEMA, top, max_parallel)
    quotes = quotes.select(*FX_RAW_COLUMNS)
    if jdbc.table_exists(spark, url, table, properties):
        jdbc.overwrite_keeping_definition(quotes, url, table, properties=properties)
    else:
        jdbc.write_jdbc(quotes, url, table, mode="overwrite", properties=properties)
    return jdbc.read_jdbc(spark, url, table, properties=properties)


def stage_from_service_resumable(spark: SparkSession, fetch, start, end, window_days: int,
                                 staging_path: str, manifest_table: str, top: int = 9000,
                                 max_windows: int | None = None,
                                 max_parallel: int | None = None) -> DataFrame:
    """Windowed staging that can stop and resume without fetching or staging a date twice.

    Only dates that no window in ``manifest_table`` covers are cut into windows and fetched (at
    most ``max_windows`` of them), so a run may use another window length than the one before.
    Windows are staged in batches: each batch is written under one partition per window
    (``window_start``) and then recorded, so a run that fails loses one batch at most. Rows of
    windows that were never recorded are not returned. Returns the staged rows.
    """
    todo = _open_windows(spark, start, end, window_days, manifest_table)[:max_windows]
    for i in range(0, len(todo), WINDOWS_PER_BATCH):
        batch = todo[i:i + WINDOWS_PER_BATCH]
        rows = read_windows(spark, fetch, batch, FX_RAW_SCHEMA, top, max_parallel, with_window=True)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_start").parquet(staging_path))
        finished = spark.createDataFrame(
            [(lo.isoformat(), hi.isoformat()) for lo, hi in batch],
            "window_start string, window_end string")
        if spark.catalog.tableExists(manifest_table):
            T.append(finished, manifest_table)
        else:
            T.replace(finished, manifest_table)
    return staged_quotes(spark, staging_path, manifest_table)


def _open_windows(spark: SparkSession, start, end, window_days: int, manifest_table: str) -> list[Window]:
    """Windows of at most ``window_days`` days over the dates that the manifest does not cover."""
    covered: list[Window] = []
    if spark.catalog.tableExists(manifest_table):
        covered = sorted((dt.date.fromisoformat(r[0]), dt.date.fromisoformat(r[1]))
                         for r in spark.table(manifest_table).select("window_start", "window_end").collect())
    period = date_windows(start, end, window_days)
    if not period:
        return []
    first, last = period[0][0], period[-1][1]
    windows, day = [], dt.timedelta(days=1)
    for lo, hi in covered:
        if lo > first:
            windows += date_windows(first, min(lo - day, last), window_days)
        first = max(first, hi + day)
    return windows + date_windows(first, last, window_days)


def staged_quotes(spark: SparkSession, staging_path: str, manifest_table: str) -> DataFrame:
    """The three text columns of the recorded windows in a staging folder."""
    schema = f"{FX_RAW_SCHEMA}, window_start string"
    recorded = spark.table(manifest_table).select("window_start").distinct()  # one row for each window
    return spark.read.schema(schema).parquet(staging_path).join(
        F.broadcast(recorded), "window_start", "left_semi").select(*FX_RAW_COLUMNS)


def fill_missing_days(spark: SparkSession, fetch, fact_table: str, start, end, window_days: int = 31,
                      top: int = 9000, max_parallel: int | None = None, calendar: Calendar = DEFAULT_CALENDAR) -> int:
    """Append the quotes of days in ``[start, end]`` that the FX fact has no row for.

    Only those days are requested from the service. Appended rows say 'service' in ``origin``.
    A day without quotes stays missing, and is asked for again the next time. Returns the
    number of rows appended.
    """
    days = date_spine(spark, start, dt.date.fromisoformat(str(end)) + dt.timedelta(days=1))
    known = spark.table(fact_table).select("date_id").distinct()
    missing = days.withColumn("date_id", calendar.date_id("date")).join(known, "date_id", "left_anti")
    windows: list[Window] = []
    for (day,) in missing.select("date").orderBy("date").collect():  # days of the period at most
        if windows and day - windows[-1][1] == dt.timedelta(days=1) and (day - windows[-1][0]).days < window_days:
            windows[-1] = (windows[-1][0], day)
        else:
            windows.append((day, day))
    if not windows:
        return 0
    rows = daily_fact_from_feed(read_windows(spark, fetch, windows, FX_RAW_SCHEMA, top, max_parallel), calendar)
    seen = Observation()
    T.append(rows.withColumn("origin", F.lit("service")).observe(seen, F.count(F.lit(1)).alias("rows")), fact_table)
    return seen.get["rows"]


def windows_left(spark: SparkSession, start, end, window_days: int, manifest_table: str) -> int:
    """How many windows are needed for the dates of the period not recorded yet."""
    return len(_open_windows(spark, start, end, window_days, manifest_table))
