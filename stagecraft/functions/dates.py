"""Date and time parsing and calendar attributes as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, _guard

# ISO local date-time: date, a space or 'T', time, and an optional fraction of 1-6 digits.
ISO_LOCAL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# A text that begins with an ISO date.
ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Day-first dates with two-digit day and month, and the lenient one-or-two-digit form.
DAY_FIRST_STRICT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DAY_FIRST_LENIENT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Portuguese calendar labels: weekdays from Sunday (day 1), months from January, quarters.
WEEKDAYS_PT = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")
MONTHS_PT = ("Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto",
             "Setembro", "Outubro", "Novembro", "Dezembro")
QUARTERS_PT = ("Primeiro", "Segundo", "Terceiro", "Quarto")


def parse_timestamp(c, on_error: str = "null") -> Column:
    """Read ISO local date-time text (``2024-01-02 13:05:10.250`` or with ``T``) as timestamp_ntz.

    Anything else (other layouts, impossible dates or times, surrounding text) is invalid.
    """
    raw = _col(c)
    value = F.translate(raw, "T", " ").try_cast("timestamp_ntz")
    valid = raw.rlike(ISO_LOCAL_DATETIME) & value.isNotNull()
    return _guard(valid, value, raw, on_error, "timestamp")


def as_date(c) -> Column:
    """The calendar day of a timestamp, or of ISO text with or without a time; other text gives NULL."""
    text = _col(c).cast("string")
    return F.coalesce(F.when(text.rlike(ISO_DATE_PREFIX + r"\z"), text.try_cast("date")),
                      F.to_date(parse_timestamp(text)))


def iso_date_prefix(c) -> Column:
    """The date a text starts with (``2024-01-05T10:00`` gives 2024-01-05); NULL if not a real date."""
    raw = _col(c)
    head = F.substring(raw, 1, 10)
    value = head.try_cast("date")
    return F.when(raw.rlike(ISO_DATE_PREFIX) & value.isNotNull(), value)


def parse_date(c, fmt: str = "dd/MM/yyyy", lenient: bool = False, on_error: str = "null") -> Column:
    """Read a day-first date (``05/03/2020``); it must be a real date.

    By default day and month have exactly two digits. With ``lenient=True`` they may have one
    or two (``5/3/2020``). Surrounding white space is not accepted.
    """
    raw = _col(c)
    pattern = DAY_FIRST_LENIENT if lenient else DAY_FIRST_STRICT
    value = F.try_to_date(raw, "d/M/yyyy" if lenient else fmt)
    # The parsed day and month must be the written ones, so an impossible date is rejected
    # even where a lenient (legacy) parser policy would roll it over into the next month.
    day = F.substring_index(raw, "/", 1).try_cast("int")
    month = F.substring_index(F.substring_index(raw, "/", 2), "/", -1).try_cast("int")
    valid = (raw.rlike(pattern) & value.isNotNull()
             & (F.dayofmonth(value) == day) & (F.month(value) == month))
    return _guard(valid, value, raw, on_error, "date")


def _label(labels, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index)


def weekday_name(c, labels=WEEKDAYS_PT) -> Column:
    """Weekday label looked up by number, Sunday first; NULL date gives NULL."""
    return _label(labels, F.dayofweek(_col(c)))


def month_name(c, labels=MONTHS_PT) -> Column:
    """Month label looked up by number, January first."""
    return _label(labels, F.month(_col(c)))


def quarter_name(c, labels=QUARTERS_PT) -> Column:
    """Quarter label looked up by number."""
    return _label(labels, F.quarter(_col(c)))


def date_key(c) -> Column:
    """Compact ``yyyyMMdd`` text key of a date."""
    return F.date_format(_col(c), "yyyyMMdd")
