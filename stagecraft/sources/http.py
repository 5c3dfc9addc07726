"""A windowed HTTP quote source: a date period read as a distributed table.

The period is cut into inclusive date windows that do not overlap and together cover it.
Each window is one request, made on an executor inside one read task (several windows per
task only when the number of parallel requests is capped). The service returns at most
``top`` rows per request. A window that comes back full is read on page by page if the fetch
can skip rows. Otherwise it raises instead of silently losing rows; use shorter windows then,
or let full windows be fetched again in halves.

The fetch itself is a callable ``fetch(start, end) -> list of row tuples``. One with a true
``paged`` attribute also takes the number of rows to skip: ``fetch(start, end, skip)``.
``HttpCsvFetch`` is the one for an HTTP endpoint answering CSV: timeouts, bounded retries with
backoff, and a check of the header line.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, GreaterThan,
                                    GreaterThanOrEqual, In, InputPartition, LessThan, LessThanOrEqual)

Window = tuple[dt.date, dt.date]


class WindowFullError(RuntimeError):
    """A window returned as many rows as the per-request cap: rows may be missing."""


class HeaderMismatchError(RuntimeError):
    """The service answered with columns other than the expected ones."""


def date_windows(start, end, days: int) -> list[Window]:
    """Inclusive windows of ``days`` days from ``start`` to ``end`` (the last may be shorter)."""
    start = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    end = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
    if days < 1:
        raise ValueError("window length must be at least one day")
    out, lo = [], start
    while lo <= end:
        hi = min(end, lo + dt.timedelta(days=days - 1))
        out.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


class HttpCsvFetch:
    """Fetch one window from a CSV-answering HTTP endpoint.

    ``url_template`` is formatted with ``start``, ``end`` (as ``date_format``) and ``top``. With
    ``skip`` in it too, full windows are read in pages; it must then ask for a fixed order of rows.
    Each request has a ``timeout``; failures are retried up to ``retries`` times with
    exponential backoff, except for answers that say the request itself is wrong. The first line
    must equal ``columns``. An empty field is NULL, a quoted one an empty text.
    """

    def __init__(self, url_template: str, columns: Sequence[str], top: int = 9000,
                 date_format: str = "%m-%d-%Y", timeout: float = 30.0, retries: int = 3,
                 backoff: float = 1.0, opener: Callable | None = None):
        self.url_template = url_template
        self.columns = list(columns)
        self.top = top
        self.date_format = date_format
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff
        self.opener = opener

    @property
    def paged(self) -> bool:
        return "{skip}" in self.url_template

    def url(self, start: dt.date, end: dt.date, skip: int = 0) -> str:
        return self.url_template.format(start=start.strftime(self.date_format),
                                        end=end.strftime(self.date_format), top=self.top, skip=skip)

    def _get(self, url: str) -> str:
        open_url = self.opener or urllib.request.urlopen
        last: Exception | None = None
        for attempt in range(self.retries + 1):
            try:
                with open_url(url, timeout=self.timeout) as resp:
                    return resp.read().decode("utf-8")
            except Exception as exc:  # network errors and timeouts are retried
                if isinstance(exc, urllib.error.HTTPError) and exc.code < 500 and exc.code not in (408, 429):
                    raise  # the same request will fail again
                last = exc
                if attempt < self.retries:
                    time.sleep(self.backoff * (2 ** attempt))
        raise RuntimeError(f"giving up on {url} after {self.retries + 1} attempts") from last

    def __call__(self, start: dt.date, end: dt.date, skip: int = 0) -> list[tuple]:
        url = self.url(start, end, skip)
        rows = list(csv.reader(io.StringIO(self._get(url)), quoting=csv.QUOTE_NOTNULL))
        if not rows or [(c or "").strip() for c in rows[0]] != self.columns:
            raise HeaderMismatchError(f"{url}: header {rows[:1]} is not {self.columns}")
        return [tuple(r) for r in rows[1:]]


class _WindowPartition(InputPartition):
    def __init__(self, windows: list[Window]):
        super().__init__(windows)
        self.windows = windows


def fetch_window(fetch, lo: dt.date, hi: dt.date, top: int, split_full: bool = False) -> Iterator[tuple]:
    """Rows of one window. An answer of ``top`` rows may be truncated: a paged fetch is asked for
    the rows after it. With any other the window raises, or with ``split_full`` is fetched again
    as two halves (down to single days, which raise)."""
    rows = fetch(lo, hi)
    skip = 0
    while len(rows) >= top and getattr(fetch, "paged", False):
        yield from rows
        skip += len(rows)
        rows = fetch(lo, hi, skip)
    if len(rows) < top:
        yield from rows
        return
    if not split_full or lo == hi:
        raise WindowFullError(f"window {lo}..{hi} returned {len(rows)} rows, the cap; "
                              "use shorter windows")
    mid = lo + dt.timedelta(days=(hi - lo).days // 2)
    yield from fetch_window(fetch, lo, mid, top, split_full)
    yield from fetch_window(fetch, mid + dt.timedelta(days=1), hi, top, split_full)


def windows_within(windows: Sequence[Window], condition: Filter) -> list[Window]:
    """The parts of ``windows`` whose days can meet a condition on the day; all of them if it says nothing."""
    day, value = dt.timedelta(days=1), getattr(condition, "value", None)
    if isinstance(condition, In):
        return [(d, d) for d in sorted({d for d in condition.value if d}) if any(lo <= d <= hi for lo, hi in windows)]
    if not isinstance(value, dt.date):
        return list(windows)
    first, last = {
        EqualTo: (value, value), GreaterThanOrEqual: (value, dt.date.max), LessThanOrEqual: (dt.date.min, value),
        GreaterThan: (min(value, dt.date.max - day) + day, dt.date.max),
        LessThan: (dt.date.min, max(value, dt.date.min + day) - day)}.get(type(condition), (dt.date.min, dt.date.max))
    return [(max(lo, first), min(hi, last)) for lo, hi in windows if lo <= last and hi >= first]


def _grouped(windows: list[Window], tasks: int | None) -> list[_WindowPartition]:
    """Windows in order, dealt out to one task each or to ``tasks`` tasks at most; no windows give an idle task."""
    size = -(-len(windows) // tasks) if tasks and windows else 1
    return [_WindowPartition(windows[i:i + size]) for i in range(0, len(windows), size)] or [_WindowPartition([])]


class _WindowReader(DataSourceReader):
    def __init__(self, fetch, windows: list[Window], top: int, max_parallel: int | None,
                 with_window: bool, split_full: bool = False, day_of=None):
        self.fetch = fetch
        self.windows = windows
        self.top = top
        self.max_parallel = max_parallel
        self.with_window = with_window
        self.split_full = split_full
        self.day_of = day_of

    def partitions(self):
        return _grouped(self.windows, self.max_parallel)

    def read(self, partition: _WindowPartition):
        for lo, hi in partition.windows:
            for row in fetch_window(self.fetch, lo, hi, self.top, self.split_full):
                head = (self.day_of(row),) if self.day_of else (lo.isoformat(),) if self.with_window else ()
                yield head + tuple(row)


class _DayWindowReader(_WindowReader):
    """Fetches only the days that conditions on ``day`` admit."""

    def pushFilters(self, filters):
        for condition in filters:
            if getattr(condition, "attribute", None) == ("day",):
                self.windows = windows_within(self.windows, condition)
        return filters  # Spark still applies them to the rows


class _DayStreamReader(DataSourceStreamReader):
    """Days of the service as a stream; its offset is the last day taken."""

    def __init__(self, fetch, latest_day, start: dt.date, window_days: int, top: int, max_parallel: int | None):
        self.fetch, self.latest_day, self.start = fetch, latest_day, start
        self.window_days, self.top, self.max_parallel = window_days, top, max_parallel

    def initialOffset(self):
        return {"day": (self.start - dt.timedelta(days=1)).isoformat()}

    def latestOffset(self):
        return max(self.initialOffset(), {"day": self.latest_day().isoformat()}, key=lambda offset: offset["day"])

    def partitions(self, start, end):
        first = dt.date.fromisoformat(start["day"]) + dt.timedelta(days=1)
        return _grouped(date_windows(first, end["day"], self.window_days), self.max_parallel)

    def read(self, partition: _WindowPartition):
        for lo, hi in partition.windows:
            yield from map(tuple, fetch_window(self.fetch, lo, hi, self.top))


def read_windows(spark: SparkSession, fetch: Callable[[dt.date, dt.date], list[tuple]],
                 windows: Sequence[Window], schema: str, top: int = 9000,
                 max_parallel: int | None = None, with_window: bool = False,
                 split_full_windows: bool = False,
                 day_of: Callable[[tuple], dt.date | None] | None = None) -> DataFrame:
    """Read ``windows`` through ``fetch`` as a DataFrame with one read task per window.

    ``max_parallel`` caps the number of tasks (and so of concurrent requests); windows are
    then grouped, in order, into that many tasks. With ``with_window`` each row starts with
    its window's first day (``window_start`` string), for idempotent per-window staging.
    A window answered with ``top`` rows is read on in pages if ``fetch`` is paged. Otherwise it
    raises, unless ``split_full_windows`` asks for it to be fetched again in halves.

    With ``day_of``, which gives the day of a row, rows start with a ``day`` column instead. Conditions
    on it reach the service: only the days they admit are fetched, provided the session has
    ``spark.sql.python.filterPushdown.enabled`` set when this is called.
    """
    windows = list(windows)
    head = "day date, " if day_of else "window_start string, " if with_window else ""
    full_schema = head + schema
    pushes = day_of is not None and spark.conf.get("spark.sql.python.filterPushdown.enabled") == "true"
    reader_class = _DayWindowReader if pushes else _WindowReader
    source_name = f"quote_windows_{uuid.uuid4().hex[:12]}"

    class _Source(DataSource):
        @classmethod
        def name(cls):
            return source_name

        def schema(self):
            return full_schema

        def reader(self, schema):
            return reader_class(fetch, windows, top, max_parallel, with_window, split_full_windows, day_of)

    spark.dataSource.register(_Source)
    return spark.read.format(source_name).load()


def follow_days(spark: SparkSession, fetch: Callable[[dt.date, dt.date], list[tuple]],
                latest_day: Callable[[], dt.date], start, schema: str, window_days: int = 1, top: int = 9000,
                max_parallel: int | None = None) -> DataFrame:
    """Follow the service as a stream of whole days, from ``start`` to ``latest_day()`` and on.

    The stream's checkpoint keeps the last day taken, so a restarted query fetches only later
    days. ``latest_day`` must name a day that is complete, as no day is fetched twice.
    """
    source_name = f"quote_days_{uuid.uuid4().hex[:12]}"
    first = dt.date.fromisoformat(str(start))

    class _Source(DataSource):
        @classmethod
        def name(cls):
            return source_name

        def schema(self):
            return schema

        def streamReader(self, schema):
            return _DayStreamReader(fetch, latest_day, first, window_days, top, max_parallel)

    spark.dataSource.register(_Source)
    return spark.readStream.format(source_name).load()


def read_period(spark: SparkSession, fetch: Callable[[dt.date, dt.date], list[tuple]], start, end,
                window_days: int, schema: str, top: int = 9000,
                max_parallel: int | None = None, split_full_windows: bool = False) -> DataFrame:
    """Read the whole period ``[start, end]`` (inclusive) in windows of ``window_days`` days."""
    return read_windows(spark, fetch, date_windows(start, end, window_days), schema, top, max_parallel,
                        split_full_windows=split_full_windows)
