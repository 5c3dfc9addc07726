"""Star schema load: asset and date dimensions, market, FX, activity and news facts.

Staging tables keep their source (Portuguese) column names; facts use English names.

Scale notes
-----------
* The date dimension is a dense day spine, so a fact's date id is arithmetic on its date
  plus a range test: no join, no shuffle, and out-of-calendar rows are filtered before any
  other work.
* The asset dimension is written (and counted) before any fact resolves against it. It is
  broadcast only when its measured size is within ``max_broadcast_rows``; beyond that the
  lookup is a shuffle join in which adaptive execution splits a hot asset's partition.
* Asset ids are dense and repeatable without a single-task ``row_number``
  (see ``with_dense_ids``).
* A refresh writes every output under a private name, swaps all six in only after every
  write succeeded, and drains staging last, so a failure leaves targets and staging intact.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import parse_count
from ..operators.calendar import DEFAULT_CALENDAR, Calendar, build_calendar
from ..operators.joins import DEFAULT_BROADCAST_ROWS, lookup, new_keys_only, not_in, sized
from ..operators.keys import union_members, with_dense_ids
from ..sources import files
from ..sources import tables as T
from ..workspace import new_database, new_folder

# Staging column names -> fact column names.
MARKET_MEASURES = {"Abertura": "open", "Fechamento": "close", "MinDia": "low", "MaxDia": "high",
                   "Volume": "volume", "QtdeMoeda": "quantity"}
ACTIVITY_MEASURES = {"QtdeTweets": "tweet_count", "QtdeTransacoes": "transaction_count",
                     "QtdeTrends": "trend_score", "PrecoMedio": "avg_price"}

STAGING_TABLES = ("stg_market", "stg_activity", "stg_fx", "stg_news")
# Which staging table each target reads (dimensions read two, so they report no staged count).
FACT_SOURCES = {"fact_market": "stg_market", "fact_fx": "stg_fx",
                "fact_activity": "stg_activity", "fact_news": "stg_news"}
#: Rows of one date that are written to one file, about.
FILE_ROWS = 1_000_000
TARGETS = ("dim_asset", "dim_date", "fact_market", "fact_fx", "fact_activity", "fact_news")


class EmptyStagingError(RuntimeError):
    """Raised when a load finds nothing staged, to protect already loaded targets."""


class RepeatedAppendError(RuntimeError):
    """Raised when appending the same batch twice added rows the second time."""


def exact_name(c: Column) -> Column:
    """Asset names compare exactly: case, accents and trailing spaces matter."""
    return c


def collated_name(c: Column) -> Column:
    """Asset names compare without regard to case or trailing spaces (leading spaces count)."""
    return F.rtrim(F.lower(c))


def read_staging(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A staging table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


# ---------------------------------------------------------------- dimensions


def build_asset_dim(market: DataFrame, activity: DataFrame,
                    name_key: Callable[[Column], Column] = exact_name) -> DataFrame:
    """Asset dimension: market names first, then names only activity has, ids from 1.

    Within each group ids follow ascending binary order of the (normalised) name.
    NULL names are dropped.
    """
    names = union_members(
        [market.select(name_key(F.col("Criptomoeda")).alias("asset")),
         activity.select(name_key(F.col("Criptomoeda")).alias("asset"))],
        "asset")
    return with_dense_ids(names, ["source_rank", "asset"], "asset_id").select("asset_id", "asset")


def build_date_dim(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """The calendar dimension for ``calendar`` (see ``build_calendar``)."""
    return build_calendar(spark, calendar)


# ---------------------------------------------------------------- facts


def market_fact(market: DataFrame, assets: DataFrame, asset_rows: int,
                calendar: Calendar = DEFAULT_CALENDAR,
                name_key: Callable[[Column], Column] = exact_name,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Market fact at staging grain: asset id, date id, eight measures; unresolved rows drop."""
    staged = market.where(calendar.contains("Data")).select(
        name_key(F.col("Criptomoeda")).alias("__name"),
        calendar.date_id("Data").alias("date_id"),
        *[F.col(src).alias(dst) for src, dst in MARKET_MEASURES.items()],
        parse_count("QtdeTransacoes").alias("trade_count"),
        F.col("PrecoMedio").alias("avg_price"),
    )
    resolved = lookup(staged, assets, "__name", "asset", "asset_id", asset_rows, max_broadcast_rows)
    return resolved.select("asset_id", "date_id", *MARKET_MEASURES.values(), "trade_count", "avg_price")


def activity_fact(activity: DataFrame, assets: DataFrame, asset_rows: int,
                  calendar: Calendar = DEFAULT_CALENDAR,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Activity fact: date id, asset id, tweets, transactions, trend score, average price."""
    staged = activity.where(calendar.contains("Data")).select(
        F.col("Criptomoeda").alias("__name"),
        calendar.date_id("Data").alias("date_id"),
        *[F.col(src).alias(dst) for src, dst in ACTIVITY_MEASURES.items()],
    )
    resolved = lookup(staged, assets, "__name", "asset", "asset_id", asset_rows, max_broadcast_rows)
    return resolved.select("date_id", "asset_id", *ACTIVITY_MEASURES.values())


def news_fact(news: DataFrame, assets: DataFrame, asset_rows: int,
              calendar: Calendar = DEFAULT_CALENDAR,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """News fact: asset id, date id and the text, for known assets inside the calendar."""
    staged = news.where(calendar.contains("Data")).select(
        F.col("Criptomoeda").alias("__name"),
        calendar.date_id("Data").alias("date_id"),
        F.col("Noticia").alias("news_text"),
    )
    resolved = lookup(staged, assets, "__name", "asset", "asset_id", asset_rows, max_broadcast_rows)
    return resolved.select("asset_id", "date_id", "news_text")


def fx_fact(fx: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """FX fact: date id with buy and sell rates; several rows per date are all kept."""
    return fx.where(calendar.contains("Data")).select(
        calendar.date_id("Data").alias("date_id"),
        F.col("CotacaoCompra").alias("buy_rate"),
        F.col("CotacaoVenda").alias("sell_rate"))


def append_missing(batch: DataFrame, table: str, keys: list[str], work_table: str,
                   max_keys: int | None = None) -> DataFrame:
    """Append to ``table`` only the batch rows whose key the table does not hold yet.

    The rows to add are written to ``work_table`` first, so the comparison reads the target
    before the append and the returned frame is exactly what this call added.
    """
    spark = batch.sparkSession
    to_add = new_keys_only(batch, spark.table(table), keys, max_keys)
    T.replace(to_add, work_table)
    T.append(spark.table(work_table), table)
    return spark.table(work_table)


# ---------------------------------------------------------------- checks


def load_loss(staging: Mapping[str, DataFrame], assets: DataFrame, asset_rows: int,
              calendar: Calendar = DEFAULT_CALENDAR,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Staged rows each fact load drops, by reason: unknown asset first, else date outside.

    Returns ``(fact_name, reason, dropped_rows)`` for reasons with at least one row.
    """
    known = sized(assets.select(F.col("asset").alias("__asset"), F.lit(True).alias("__known")),
                  asset_rows, max_broadcast_rows)
    parts = []
    for fact, stg in FACT_SOURCES.items():
        df = staging[stg]
        date_ok = calendar.date_id("Data").isNotNull()
        if fact == "fact_fx":
            reason = F.when(~date_ok, F.lit("date_outside_calendar"))
            base = df.select(reason.alias("reason"))
        else:
            j = df.select("Criptomoeda", "Data").join(
                known, F.col("Criptomoeda") == F.col("__asset"), "left")
            reason = (F.when(F.col("Criptomoeda").isNull() | F.col("__known").isNull(),
                             F.lit("unknown_asset"))
                      .when(~date_ok, F.lit("date_outside_calendar")))
            base = j.select(reason.alias("reason"))
        parts.append(base.where(F.col("reason").isNotNull())
                     .groupBy("reason").count()
                     .select(F.lit(fact).alias("fact_name"), "reason",
                             F.col("count").cast("bigint").alias("dropped_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrity(facts: Mapping[str, DataFrame], assets: DataFrame, dates: DataFrame,
              asset_rows: int, date_rows: int,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per fact: its row count and the rows whose asset or date id is NULL or not in its dimension."""
    asset_ids = sized(assets.select(F.col("asset_id").alias("__a"), F.lit(True).alias("__ak")),
                      asset_rows, max_broadcast_rows)
    date_ids = sized(dates.select(F.col("date_id").alias("__d"), F.lit(True).alias("__dk")),
                     date_rows, max_broadcast_rows)
    parts = []
    for name, fact in facts.items():
        j = fact.join(date_ids, fact["date_id"] == F.col("__d"), "left")
        orphan = F.col("date_id").isNull() | F.col("__dk").isNull()
        if "asset_id" in fact.columns:
            j = j.join(asset_ids, F.col("asset_id") == F.col("__a"), "left")
            orphan = orphan | F.col("asset_id").isNull() | F.col("__ak").isNull()
        parts.append(j.agg(F.count(F.lit(1)).alias("fact_rows"),
                           F.count(F.when(orphan, 1)).alias("orphan_rows"))
                     .select(F.lit(name).alias("fact_name"), F.col("fact_rows").cast("bigint"),
                             F.col("orphan_rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- the refresh


def refresh_warehouse(spark: SparkSession, staging: Mapping[str, str], target_db: str,
                      calendar: Calendar = DEFAULT_CALENDAR, drain: bool = True,
                      allow_empty: bool = False,
                      on_written: Callable[[str], None] | None = None,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                      partition_by_date: Collection[str] = ()) -> DataFrame:
    """Rebuild both dimensions and all four facts from the staging tables, then drain them.

    ``staging`` maps ``stg_market``, ``stg_activity``, ``stg_fx`` and ``stg_news`` to table
    names. Every output is first written as ``<target_db>.__new_<name>``; only when all six
    writes succeeded are they swapped in and staging drained. Wholly empty staging is
    refused before anything changes (unless ``allow_empty``). Staging that received rows during
    the load is left as it is, for the next refresh. ``on_written`` is called with
    each output name after it is written.

    The facts named in ``partition_by_date`` are laid out in one folder per date id. Each version
    of them has its own folder under the database's, and earlier versions' files stay there.

    Returns ``(table_name, staged_rows, loaded_rows)``: the staged count read before
    draining (NULL for dimensions) and the loaded count of the written table.
    """
    stg = {k: spark.table(v) for k, v in staging.items()}
    staged_rows = {k: df.count() for k, df in stg.items()}
    if not allow_empty and all(n == 0 for n in staged_rows.values()):
        raise EmptyStagingError("all staging tables are empty; refusing to replace the warehouse")

    new = {t: f"{target_db}.__new_{t}" for t in TARGETS}
    folders = {t: T.run_folder(spark, f"{target_db}.{t}") for t in partition_by_date}
    loaded: dict[str, int] = {}
    attempted: set[str] = set()

    def write(name: str, df: DataFrame) -> None:
        attempted.add(name)
        if name in folders:
            days = stg[FACT_SOURCES[name]].groupBy(calendar.date_id("Data").alias("date_id")).count()
            loaded[name] = T.replace_counted(dealt_by_date(df, days), new[name], ["date_id"], folders[name])
        else:
            loaded[name] = T.replace_counted(df, new[name])
        if on_written is not None:
            on_written(name)

    try:
        write("dim_asset", build_asset_dim(stg["stg_market"], stg["stg_activity"]))
        write("dim_date", build_date_dim(spark, calendar))
        assets = spark.table(new["dim_asset"])
        n_assets = loaded["dim_asset"]
        facts = {
            "fact_market": market_fact(stg["stg_market"], assets, n_assets, calendar,
                                       max_broadcast_rows=max_broadcast_rows),
            "fact_fx": fx_fact(stg["stg_fx"], calendar),
            "fact_activity": activity_fact(stg["stg_activity"], assets, n_assets, calendar,
                                           max_broadcast_rows=max_broadcast_rows),
            "fact_news": news_fact(stg["stg_news"], assets, n_assets, calendar,
                                   max_broadcast_rows=max_broadcast_rows),
        }
        # The facts depend only on the written dimensions, so their writes run as concurrent
        # Spark jobs sharing the executors; all of them finish (or fail) before going on.
        with ThreadPoolExecutor(max_workers=len(facts)) as pool:
            futures = [pool.submit(write, name, df) for name, df in facts.items()]
        for f in futures:
            f.result()
        T.swap_in(spark, {f"{target_db}.{t}": new[t] for t in TARGETS})
    except BaseException:
        # Targets and staging are untouched; drop the private tables this run wrote.
        for name in sorted(attempted):
            spark.sql(f"DROP TABLE IF EXISTS {new[name]}")
        raise

    if drain:
        T.drain_loaded(spark, {staging[k]: n for k, n in staged_rows.items()})

    rows = [(t, staged_rows.get(FACT_SOURCES.get(t, ""), None), loaded[t]) for t in TARGETS]
    return spark.createDataFrame(rows, "table_name string, staged_rows bigint, loaded_rows bigint")


def dealt_by_date(fact: DataFrame, days: DataFrame, file_rows: int = FILE_ROWS) -> DataFrame:
    """Deal the rows of ``fact`` out to writers by date, so each date is in few files.

    ``days`` holds the rows of each ``date_id`` (``count``), or more. There are as many writers as
    the cluster runs tasks, or more for large facts; a date of more than ``file_rows`` rows is
    split over several.
    """
    spark = fact.sparkSession
    rows, busiest = days.agg(F.sum("count"), F.max("count")).first()
    writers = max(spark.sparkContext.defaultParallelism, -(-(rows or 0) // file_rows))
    if (busiest or 0) <= file_rows:
        return fact.repartition(writers, "date_id")
    # One row for each day of the calendar at most. Equal rows stay together, whatever their number.
    slices = days.where("date_id IS NOT NULL").select("date_id", F.ceil(F.col("count") / file_rows).alias("__slices"))
    dealt = fact.join(F.broadcast(slices), "date_id", "left")
    part = F.pmod(F.xxhash64(*fact.columns), F.coalesce("__slices", F.lit(1)))
    return dealt.repartition(writers, F.col("date_id"), part).select(*fact.columns)


def facts_in_range(spark: SparkSession, target_db: str, start, end, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """For each fact its rows and days dated from ``start`` to ``end``, both inclusive.

    A fact partitioned by date is read from those dates' folders only.
    """
    first, last = spark.range(1).select(*(calendar.date_id(F.lit(str(day)).cast("date")) for day in (start, end))).first()
    parts = []
    for name in FACT_SOURCES:
        inside = spark.table(f"{target_db}.{name}").where(F.col("date_id").between(first, last)).agg(
            F.count(F.lit(1)).alias("range_rows"), F.countDistinct("date_id").alias("range_days"))
        parts.append(inside.select(F.lit(name).alias("fact_name"), "range_rows", "range_days"))
    return reduce(DataFrame.unionByName, parts)


def drain_report(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """Per staging table: its row count now (0 after a drain) and its number of columns."""
    rows = [(name, spark.table(t).count(), len(spark.table(t).columns)) for name, t in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def warehouse_counts(spark: SparkSession, target_db: str) -> DataFrame:
    """Row count of each of the six targets."""
    rows = [(t, spark.table(f"{target_db}.{t}").count()) for t in TARGETS]
    return spark.createDataFrame(rows, "table_name string, loaded_rows bigint")


# ---------------------------------------------------------------- jobs over a folder of staging files


class StarJob:
    """A star load over staging Parquet files in ``source_dir``, writing into a private database."""

    def __init__(self, spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        self.spark = spark
        self.source_dir = source_dir
        self.calendar = calendar
        self.max_broadcast_rows = max_broadcast_rows
        self.db = new_database(spark, "star")
        self._asset_rows: dict[str, int] = {}

    def staging(self, name: str) -> DataFrame:
        return read_staging(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.db}.{name}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        T.replace(df, f"{self.db}.{name}")
        return self.table(name)

    def assets(self, collated: bool = False) -> tuple[DataFrame, int]:
        """Write the asset dimension (once) and return it with its row count."""
        name = "dim_asset_collated" if collated else "dim_asset"
        if name not in self._asset_rows:
            key = collated_name if collated else exact_name
            dim = self.write(name, build_asset_dim(self.staging("stg_market"),
                                                   self.staging("stg_activity"), key))
            self._asset_rows[name] = dim.count()
        return self.table(name), self._asset_rows[name]

    def dates(self) -> DataFrame:
        if not self.spark.catalog.tableExists(f"{self.db}.dim_date"):
            self.write("dim_date", build_date_dim(self.spark, self.calendar))
        return self.table("dim_date")

    def market(self, collated: bool = False) -> DataFrame:
        assets, n = self.assets(collated)
        key = collated_name if collated else exact_name
        fact = market_fact(self.staging("stg_market"), assets, n, self.calendar, key,
                           self.max_broadcast_rows)
        return self.write("fact_market_collated" if collated else "fact_market", fact)

    def activity(self) -> DataFrame:
        assets, n = self.assets()
        return self.write("fact_activity", activity_fact(self.staging("stg_activity"), assets, n,
                                                         self.calendar, self.max_broadcast_rows))

    def news(self) -> DataFrame:
        assets, n = self.assets()
        return self.write("fact_news", news_fact(self.staging("stg_news"), assets, n,
                                                 self.calendar, self.max_broadcast_rows))

    def fx(self) -> DataFrame:
        return self.write("fact_fx", fx_fact(self.staging("stg_fx"), self.calendar))


def asset_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the asset dimension from market and activity staging; return the written table."""
    return StarJob(spark, source_dir).assets()[0]


def collated_asset_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asset dimension whose names ignore case and trailing spaces."""
    return StarJob(spark, source_dir).assets(collated=True)[0]


def date_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default calendar, 2009-01-01 to 2024-12-31 (5,844 days)."""
    return StarJob(spark, source_dir).dates()


def market_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the asset dimension, then the market fact; return the written fact."""
    return StarJob(spark, source_dir).market()


def collated_market_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market fact resolved against the case- and trailing-space-insensitive asset dimension."""
    return StarJob(spark, source_dir).market(collated=True)


def activity_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the asset dimension, then the activity fact; return the written fact."""
    return StarJob(spark, source_dir).activity()


def news_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the asset dimension, then the news fact; return the written fact."""
    return StarJob(spark, source_dir).news()


def fx_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the FX fact (a full refresh); return the written fact."""
    return StarJob(spark, source_dir).fx()


def fx_fact_append_job(spark: SparkSession, source_dir: str, first_new_date: str = "2022-01-01") -> DataFrame:
    """Append staged FX rows to a non-empty FX fact, adding only dates it does not hold yet.

    The starting fact holds the staged rows dated before ``first_new_date``. Returns the rows
    the first append added; a second identical append must add nothing.
    """
    job = StarJob(spark, source_dir)
    cal = job.calendar
    cutoff = cal.date_id(F.lit(first_new_date).cast("date"))
    full = fx_fact(job.staging("stg_fx"), cal)
    job.write("fact_fx", full.where(F.col("date_id") < cutoff))
    target = f"{job.db}.fact_fx"
    # Date ids come from the calendar, so there are at most ``cal.days`` distinct keys.
    added = append_missing(full, target, ["date_id"], f"{job.db}.fact_fx_batch_1", cal.days)
    again = append_missing(full, target, ["date_id"], f"{job.db}.fact_fx_batch_2", cal.days)
    if again.limit(1).count() != 0:
        raise RepeatedAppendError("a repeated append of the same batch added rows")
    return added


def union_members_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct asset names of market staging plus names only activity has, with source rank."""
    market = read_staging(spark, source_dir, "stg_market")
    activity = read_staging(spark, source_dir, "stg_activity")
    return union_members([market.select(F.col("Criptomoeda").alias("asset")),
                          activity.select(F.col("Criptomoeda").alias("asset"))], "asset")


def distinct_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct asset names of market staging; all NULLs form one row."""
    return read_staging(spark, source_dir, "stg_market").select(
        F.col("Criptomoeda").alias("asset")).distinct()


def activity_not_in_market_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity rows whose asset name is NOT IN the market names, under SQL NULL rules."""
    activity = read_staging(spark, source_dir, "stg_activity")
    market = read_staging(spark, source_dir, "stg_market")
    kept = not_in(activity, "Criptomoeda", market, "Criptomoeda", null_aware=True)
    return kept.select(F.col("Criptomoeda").alias("asset"), F.col("Data").alias("activity_date"))


def trade_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade counts written as floats (``120.0``) parsed into whole numbers."""
    return read_staging(spark, source_dir, "stg_market").select(
        F.col("QtdeTransacoes").alias("trade_count_text"),
        parse_count("QtdeTransacoes").alias("trade_count"))


def insert_select_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the asset dimension twice into a wider table naming only two of its columns."""
    job = StarJob(spark, source_dir)
    assets, _ = job.assets()
    target = f"{job.db}.asset_notes"
    T.create_empty(spark, target, "asset_id bigint, asset string, note string")
    T.append(assets.select("asset_id", "asset"), target, ["asset_id", "asset"])
    T.append(assets.select("asset_id", "asset"), target, ["asset_id", "asset"])
    return spark.table(target)


def load_loss_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each fact load drops, by reason."""
    job = StarJob(spark, source_dir)
    assets, n = job.assets()
    staging = {name: job.staging(name) for name in STAGING_TABLES}
    return load_loss(staging, assets, n, job.calendar, job.max_broadcast_rows)


def news_csv_round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the news staging rows as CSV in parallel and read them back."""
    folder = new_folder(spark, "news_csv")
    files.write_csv(read_staging(spark, source_dir, "stg_news"), folder)
    return files.read_csv(spark, folder, "Criptomoeda string, Data date, Noticia string")
