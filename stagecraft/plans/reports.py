"""Reports over the star schema: market volume by calendar labels, prices in reais, months by asset.

Every report totals the large facts first and attaches names, labels and rates to the totals or
through tables of one row a day, so the only shuffles are those of partly aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.calendar import DEFAULT_CALENDAR, Calendar
from ..operators.joins import DEFAULT_BROADCAST_ROWS, sized
from ..sources import tables as T
from ..workspace import new_database
from .warehouse import StarJob, read_staging


#: Size of a day's sketch, as a power of two; days with few assets take only what they need.
SKETCH_SIZE = 14


def volume_by_calendar(market: DataFrame, dates: DataFrame) -> DataFrame:
    """Market rows, volume and trades for each year, quarter and weekday label of ``dates``.

    The fact is totalled by day before the labels are joined. Sums ignore NULLs.
    """
    days = market.groupBy("date_id").agg(
        F.count("*").alias("market_rows"), F.sum("volume").alias("volume"), F.sum("trade_count").alias("trade_count"))
    labelled = days.join(F.broadcast(dates.select("date_id", "year", "quarter_name", "weekday_name")), "date_id")
    return labelled.groupBy("year", "quarter_name", "weekday_name").agg(
        F.sum("market_rows").alias("market_rows"), F.sum("volume").cast("decimal(38,8)").alias("volume"),
        F.sum("trade_count").alias("trade_count"))


def latest_rates(fx: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """For each calendar day from the first rate on: the latest day with a rate, and that day's mean.

    Returns ``day``, ``rate_date`` and ``usd_rate``, at most one row for each day of the calendar.
    """
    sell = F.col("CotacaoVenda")
    known = fx.where(sell.isNotNull() & (F.col("Data") < F.lit(calendar.end)))
    rates = known.groupBy(F.col("Data").alias("rate_date")).agg(
        (F.sum(sell).cast("double") / F.count(sell)).alias("usd_rate"))
    # One row a day is left, so a single ordered window stays small however many quotes there are.
    following = F.lead("rate_date", 1, calendar.end).over(Window.orderBy("rate_date"))
    spans = rates.withColumn("_first", F.greatest("rate_date", F.lit(calendar.start))).withColumn(
        "_last", F.date_sub(following, 1)).where("_first <= _last")
    return spans.select(F.explode(F.sequence("_first", "_last")).alias("day"), "rate_date", "usd_rate")


def prices_in_reais(market: DataFrame, fx: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Every named market close in the calendar, with the dollar rate known on that day.

    Later rates are never used; before the first one, rate and converted price are NULL.
    """
    closes = market.where(F.col("Criptomoeda").isNotNull() & calendar.contains("Data")).select(
        F.col("Criptomoeda").alias("asset"), F.col("Data").alias("date"), F.col("Fechamento").alias("close_usd"))
    rates = F.broadcast(latest_rates(fx, calendar))
    return closes.join(rates, closes["date"] == rates["day"], "left").select(
        "asset", "date", "close_usd", "rate_date", "usd_rate",
        (F.col("close_usd").cast("double") * F.col("usd_rate")).alias("close_brl"))


def monthly_overview(market: DataFrame, activity: DataFrame, news: DataFrame, assets: DataFrame, asset_rows: int,
                     calendar: Calendar = DEFAULT_CALENDAR,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Market volume and mean close, tweets and news of each asset and month.

    The facts are totalled apart and their totals united, so rows of one never multiply another's.
    """
    day = F.date_add(F.lit(calendar.start), (F.col("date_id") - 1).cast("int"))

    def monthly(fact: DataFrame, **totals: Column) -> DataFrame:
        return fact.groupBy("asset_id", F.trunc(day, "month").alias("_month")).agg(
            *[total.alias(name) for name, total in totals.items()])

    parts = monthly(market, market_rows=F.count("*"), volume=F.sum("volume"), _close=F.sum("close"),
                    _closes=F.count("close"))
    parts = parts.unionByName(monthly(activity, tweet_count=F.sum("tweet_count")), allowMissingColumns=True)
    parts = parts.unionByName(monthly(news, news_count=F.count("*")), allowMissingColumns=True)
    months = parts.groupBy("asset_id", "_month").agg(
        *[F.sum(c).alias(c) for c in parts.columns if c not in ("asset_id", "_month")])
    names = sized(assets.select("asset_id", "asset"), asset_rows, max_broadcast_rows)
    return months.join(names, "asset_id").select(
        "asset", F.date_format("_month", "yyyy").alias("year"), F.date_format("_month", "MM").alias("month"),
        F.coalesce("market_rows", F.lit(0)).cast("bigint").alias("market_rows"),
        F.col("volume").cast("decimal(38,8)").alias("volume"),
        F.when(F.col("_closes") > 0, F.col("_close").cast("double") / F.col("_closes")).alias("avg_close"),
        "tweet_count", F.coalesce("news_count", F.lit(0)).cast("bigint").alias("news_count"))


def daily_assets(market: DataFrame) -> DataFrame:
    """One small summary a day: its rows, and a sketch of the names traded, which can be merged.

    Rows without a name or a day are left out.
    """
    named = market.where("Criptomoeda IS NOT NULL AND Data IS NOT NULL")
    return named.groupBy(F.col("Data").alias("day")).agg(
        F.count("*").alias("market_rows"), F.hll_sketch_agg("Criptomoeda", F.lit(SKETCH_SIZE)).alias("assets"))


def active_assets(days: DataFrame, months: int = 12) -> DataFrame:
    """For each month with rows: rows and distinct assets of the ``months`` months that end with it.

    ``days`` are summaries by ``daily_assets``; the market rows are not read again. Counts of assets
    are estimates with a standard error of 0.8 per cent.
    """
    monthly = days.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("market_rows").alias("market_rows"), F.hll_union_agg("assets").alias("assets"))
    spread = monthly.select(F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later"), "*")
    periods = spread.groupBy(F.add_months("month", F.col("later")).alias("_end")).agg(
        F.sum("market_rows").alias("market_rows"), F.hll_sketch_estimate(F.hll_union_agg("assets")).alias("n"),
        F.min("later").alias("nearest"))
    return periods.where("nearest = 0").select(
        F.date_format("_end", "yyyy").alias("year"), F.date_format("_end", "MM").alias("month"), "market_rows",
        F.col("n").cast("double").alias("active_assets"))


def price_sources(market: DataFrame, activity: DataFrame, assets: DataFrame, asset_rows: int,
                  calendar: Calendar = DEFAULT_CALENDAR, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mean price of each asset and day in the market and in the activity fact, and their ratio.

    The facts are averaged apart, so rows of one never multiply another's.
    """

    def daily(fact: DataFrame, name: str) -> DataFrame:
        return fact.groupBy("asset_id", "date_id").agg(
            F.count("*").alias(f"{name}_rows"), F.avg(F.col("avg_price").cast("double")).alias(f"{name}_price"))

    both = daily(market, "market").join(daily(activity, "activity"), ["asset_id", "date_id"], "full")
    names = sized(assets.select("asset_id", "asset"), asset_rows, max_broadcast_rows)
    return both.join(names, "asset_id").select(
        "asset", F.date_add(F.lit(calendar.start), (F.col("date_id") - 1).cast("int")).alias("date"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("market_rows", "activity_rows")),
        "market_price", "activity_price", F.try_divide("market_price", "activity_price").alias("price_ratio"))


# ---------------------------------------------------------------- jobs


def volume_by_calendar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the market fact and total it by year, quarter and weekday."""
    star = StarJob(spark, source_dir)
    return volume_by_calendar(star.market(), star.dates())


def prices_in_reais_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every daily market close in reais, at the latest dollar rate known on its day."""
    return prices_in_reais(read_staging(spark, source_dir, "stg_market"), read_staging(spark, source_dir, "stg_fx"))


def monthly_overview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the market, activity and news facts and set their monthly totals side by side."""
    star = StarJob(spark, source_dir)
    return monthly_overview(star.market(), star.activity(), star.news(), *star.assets())


def active_assets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one summary a day, then estimate every month's assets of the trailing year from those."""
    table = f"{new_database(spark, 'summaries')}.daily_assets"
    T.replace(daily_assets(read_staging(spark, source_dir, "stg_market")), table)
    return active_assets(spark.table(table))


def price_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the market and activity facts and compare their prices by asset and day."""
    star = StarJob(spark, source_dir)
    return price_sources(star.market(), star.activity(), *star.assets())
