"""Following the quote service, filling gaps from it, and conditions that reach it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stagecraft.plans import fx
from stagecraft.plans.warehouse import fx_fact
from stagecraft.sources import tables as T
from stagecraft.sources.http import date_windows, read_windows
from stagecraft.streaming.files import fx_service_stream
from stagecraft.workspace import new_database, new_folder

DAY = dt.date.fromisoformat


@pytest.fixture
def service(tmp_path):
    """A made-up service: one quote on every working day. It notes the windows it was asked for."""
    log = str(tmp_path / "asked")
    open(log, "w").close()

    def fetch(lo, hi):
        with open(log, "a") as f:
            f.write(f"{lo} {hi}\n")
        days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
        return [("5,1", f"5,{d.day}", f"{d} 13:00:00.000") for d in days if d.weekday() < 5]

    def asked():
        """All days asked for so far, in order, repeats included."""
        with open(log) as f:
            windows = [tuple(map(DAY, line.split())) for line in f]
        return sorted(lo + dt.timedelta(days=i) for lo, hi in windows for i in range((hi - lo).days + 1))

    return fetch, asked


def _days(first, last):
    return [lo for lo, _ in date_windows(first, last, 1)]


def test_followed_days_are_taken_once_over_restarts(spark, service):
    fetch, asked = service
    target, offsets = new_folder(spark, "t_followed"), new_folder(spark, "t_followed_offsets")
    # Nothing new in the second run, a weekend without quotes in the third.
    for last in ("2024-01-10", "2024-01-10", "2024-01-14", "2024-01-31"):
        fx_service_stream(spark, fetch, lambda day=DAY(last): day, "2024-01-01", target, offsets, window_days=4).awaitTermination()
    assert asked() == _days("2024-01-01", "2024-01-31")
    found = sorted(r.quote_date for r in spark.read.parquet(target).collect())
    assert found == [d for d in _days("2024-01-01", "2024-01-31") if d.weekday() < 5]


def test_only_missing_days_are_asked_for(spark, service):
    fetch, asked = service
    fact = f"{new_database(spark, 't_gaps')}.fx"
    held = spark.createDataFrame([("2024-03-05",), ("2024-03-05",), ("2024-03-07",)], "day string").selectExpr(
        "CAST(day AS date) AS Data", "5.1BD AS CotacaoCompra", "5.2BD AS CotacaoVenda")
    T.replace(fx_fact(held).withColumn("origin", F.lit("staging")), fact)
    files = set(spark.table(fact).inputFiles())
    assert fx.fill_missing_days(spark, fetch, fact, "2024-03-04", "2024-03-10", window_days=2) == 3
    assert asked() == [d for d in _days("2024-03-04", "2024-03-10") if d.day not in (5, 7)]
    assert files < set(spark.table(fact).inputFiles())
    assert fx.fill_missing_days(spark, fetch, fact, "2024-03-04", "2024-03-10") == 0  # the weekend has no quotes
    assert fx.fill_missing_days(spark, fetch, fact, "2024-03-04", "2024-03-08") == 0
    assert spark.table(fact).groupBy("date_id").agg(F.countDistinct("origin").alias("n")).where("n > 1").isEmpty()


@pytest.mark.parametrize("condition, days", [
    ("day BETWEEN '2024-01-09' AND '2024-01-11'", ("2024-01-09", "2024-01-11")),
    ("day > '2024-01-28' AND day < '2024-02-02'", ("2024-01-29", "2024-01-31")),
    ("day = '2024-01-17'", ("2024-01-17", "2024-01-17")),
    ("day IN ('2024-01-17', '2024-01-18', '2025-01-01')", ("2024-01-17", "2024-01-18")),
    ("day > '2024-02-01'", None),
    ("sell LIKE '5,%'", ("2024-01-01", "2024-01-31"))])
def test_conditions_on_the_day_reach_the_service(spark, service, condition, days):
    fetch, asked = service
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        quotes = read_windows(spark, fetch, date_windows("2024-01-01", "2024-01-31", 10), "buy string, sell string, at string",
                              day_of=lambda row: DAY(row[2][:10]))
        found = sorted(r.day for r in quotes.where(condition).collect())
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")
    wanted = _days(*days) if days else []
    assert asked() == wanted and found == [d for d in wanted if d.weekday() < 5]
    everything = read_windows(spark, fetch, date_windows("2024-01-01", "2024-01-31", 10), "buy string, sell string, at string",
                              day_of=lambda row: DAY(row[2][:10]))
    assert sorted(r.day for r in everything.where(condition).collect()) == found  # the same without the setting


class BusyService:
    """A made-up service: five quotes a day, of which it returns two at most per request."""

    paged = True

    def __call__(self, lo, hi, skip=0):
        days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
        return [("5,1", f"5,{i}", f"{d} 13:00:00.000") for d in days for i in range(5)][skip:skip + 2]


def test_missing_days_are_filled_from_all_pages(spark):
    fact = f"{new_database(spark, 't_busy')}.fx"
    held = spark.sql("SELECT DATE'2024-03-05' AS Data, 5.1BD AS CotacaoCompra, 5.2BD AS CotacaoVenda")
    T.replace(fx_fact(held).withColumn("origin", F.lit("staging")), fact)
    assert fx.fill_missing_days(spark, BusyService(), fact, "2024-03-04", "2024-03-07", top=2) == 15
    assert spark.table(fact).groupBy("date_id").count().where("count = 5").count() == 3


def test_followed_days_are_taken_from_all_pages(spark):
    target, offsets = new_folder(spark, "t_busy"), new_folder(spark, "t_busy_offsets")
    for last in ("2024-01-03", "2024-01-07"):
        fx_service_stream(spark, BusyService(), lambda day=DAY(last): day, "2024-01-01", target, offsets, top=2).awaitTermination()
    found = spark.read.parquet(target).groupBy("quote_date").count().collect()
    assert sorted(map(tuple, found)) == [(d, 5) for d in _days("2024-01-01", "2024-01-07")]
