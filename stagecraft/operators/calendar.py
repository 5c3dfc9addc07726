"""Day spines and the calendar (date) dimension."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates as D
from ..functions.text import zero_pad


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


@dataclass(frozen=True)
class Calendar:
    """A dense run of days ``[start, end)``; the id of a day is days since ``start`` plus 1.

    Because the calendar has no gaps, a day's id is a function of the date alone, so facts
    resolve their date key with arithmetic and a range test instead of a join.
    """

    start: dt.date = dt.date(2009, 1, 1)
    end: dt.date = dt.date(2025, 1, 1)

    def __post_init__(self):
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))

    @property
    def days(self) -> int:
        return max(0, (self.end - self.start).days)

    def contains(self, c) -> Column:
        """True for days inside the calendar. On a date column this is a plain range test
        that the Parquet scan receives as pushed filters (skipping row groups outside)."""
        day = F.col(c) if isinstance(c, str) else c
        return (day >= F.lit(self.start)) & (day < F.lit(self.end))

    def date_id(self, c) -> Column:
        """The id of the day containing ``c`` (a date or timestamp); NULL outside the calendar."""
        day = F.to_date(F.col(c) if isinstance(c, str) else c)
        start, end = F.lit(self.start), F.lit(self.end)
        return F.when((day >= start) & (day < end),
                      (F.datediff(day, start) + 1).cast("bigint"))


DEFAULT_CALENDAR = Calendar()


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day in ``[start, end)`` with its 0-based offset; reversed bounds give no rows."""
    start, end = _as_date(start), _as_date(end)
    n = max(0, (end - start).days)
    return spark.range(n).select(F.col("id").alias("offset"),
                                 F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def build_calendar(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR,
                   weekdays=D.WEEKDAYS_PT, months=D.MONTHS_PT, quarters=D.QUARTERS_PT) -> DataFrame:
    """The date dimension: id, date, padded day and month, labels, quarter, year and key."""
    spine = date_spine(spark, calendar.start, calendar.end)
    d = F.col("date")
    return spine.select(
        (F.col("offset") + 1).cast("bigint").alias("date_id"),
        d,
        zero_pad(F.dayofmonth(d).cast("string")).alias("day"),
        D.weekday_name(d, weekdays).alias("weekday_name"),
        zero_pad(F.month(d).cast("string")).alias("month"),
        D.month_name(d, months).alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        D.quarter_name(d, quarters).alias("quarter_name"),
        F.year(d).cast("string").alias("year"),
        D.date_key(d).alias("date_key"),
    )
