"""Files, tables, JDBC and the windowed HTTP source, with hand-made hostile rows."""

from __future__ import annotations

import datetime as dt
import io
import uuid

import pytest
from stagecraft.sources import  tables
from stagecraft.sources.http import (HeaderMismatchError, HttpCsvFetch, WindowFullError, date_windows,
                                     read_period, read_windows)
from stagecraft.workspace import new_database, new_folder

# Made-up text values covering commas, quotes, line breaks, tabs, accents, emoji and edge spaces.
HOSTILE = [("a, b", 'say "hi"'), ("line\nbreak", "\ttab"), ("ação 😀", "  edge  "), ("", None),
           (None, ""), ("\r\nwindows", "x")]


def test_append_names_columns_and_drain(spark):
    db = new_database(spark, "t_tables")
    tables.create_empty(spark, f"{db}.t", "a bigint, b string, c string")
    src = spark.createDataFrame([("x", 1)], "b string, a int")
    tables.append(src, f"{db}.t", ["b", "a"])
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [(1, "x", None)]
    tables.drain(spark, [f"{db}.t"])
    assert spark.table(f"{db}.t").count() == 0 and spark.table(f"{db}.t").columns == ["a", "b", "c"]


def test_replace_with_partitions_and_again(spark):
    db = new_database(spark, "t_part")
    df = spark.range(100).selectExpr("id", "id % 5 as p")
    tables.replace(df, f"{db}.t", partition_by=["p"])
    tables.replace(df.where("id < 50"), f"{db}.t", partition_by=["p"])
    assert spark.table(f"{db}.t").count() == 50
    assert [c.name for c in spark.catalog.listColumns(f"{db}.t") if c.isPartition] == ["p"]


def test_date_windows_cover_once():
    ws = date_windows("2024-01-05", "2024-01-20", 3)
    days = [w[0] + dt.timedelta(days=i) for w in ws for i in range((w[1] - w[0]).days + 1)]
    assert days == [dt.date(2024, 1, 5) + dt.timedelta(days=i) for i in range(16)]
    assert ws[-1] == (dt.date(2024, 1, 20), dt.date(2024, 1, 20))


class DayService:
    """Made-up quote service: one row per day."""

    def __call__(self, start, end):
        out, d = [], start
        while d <= end:
            out.append(("1,0", "1,1", f"{d.isoformat()} 10:00:00"))
            d += dt.timedelta(days=1)
        return out


def test_windowed_read_one_task_per_window(spark):
    df = read_period(spark, DayService(), "2024-01-05", "2024-01-20", 3, "a string, b string, t string")
    assert df.rdd.getNumPartitions() == 6
    assert df.count() == 16
    capped = read_period(spark, DayService(), "2024-01-05", "2024-01-20", 3, "a string, b string, t string",
                         max_parallel=2)
    assert capped.rdd.getNumPartitions() == 2 and capped.count() == 16


def test_full_window_raises(spark):
    df = read_windows(spark, DayService(), date_windows("2024-01-01", "2024-01-10", 5),
                      "a string, b string, t string", top=5)
    with pytest.raises(Exception, match="WindowFullError|cap"):
        df.collect()
    split = read_windows(spark, DayService(), date_windows("2024-01-01", "2024-01-10", 5),
                         "a string, b string, t string", top=5, split_full_windows=True)
    assert split.count() == 10
    one_day_full = read_windows(spark, DayService(), date_windows("2024-01-01", "2024-01-10", 5),
                                "a string, b string, t string", top=1, split_full_windows=True)
    with pytest.raises(Exception, match="WindowFullError|cap"):
        one_day_full.collect()
    assert WindowFullError


class PagedService:
    """Made-up quote service: seven quotes per day, two of them equal, three at most per answer."""

    paged = True

    def __call__(self, start, end, skip=0):
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        return [("1,0", f"1,{max(i, 1)}", f"{d} 10:00:00") for d in days for i in range(7)][skip:skip + 3]


@pytest.mark.parametrize("window_days", [1, 3])  # 21 quotes fill their last page
def test_full_windows_are_read_in_pages(spark, window_days):
    df = read_period(spark, PagedService(), "2024-01-01", "2024-01-06", window_days, "a string, b string, t string", top=3)
    wanted = [q for d in range(1, 7) for q in [("1,0", f"1,{max(i, 1)}", f"2024-01-0{d} 10:00:00") for i in range(7)]]
    assert sorted(map(tuple, df.collect())) == sorted(wanted)


def test_http_fetch_asks_for_later_pages():
    cols = ["cotacaoCompra", "cotacaoVenda", "dataHoraCotacao"]
    fetch = HttpCsvFetch("http://x/q?s={start}&e={end}&top={top}&skip={skip}", cols, top=50)
    assert fetch.paged and not HttpCsvFetch("http://x/q?s={start}&e={end}&top={top}", cols).paged
    assert fetch.url(dt.date(2024, 1, 2), dt.date(2024, 1, 3), 100) == "http://x/q?s=01-02-2024&e=01-03-2024&top=50&skip=100"


class FakeOpener:
    """Made-up HTTP responses: fails a given number of times, then answers CSV."""

    def __init__(self, failures, header="cotacaoCompra,cotacaoVenda,dataHoraCotacao"):
        self.failures = failures
        self.header = header
        self.calls = 0

    def __call__(self, url, timeout):
        self.calls += 1
        if self.calls <= self.failures:
            raise TimeoutError("made-up timeout")
        return io.BytesIO(f"{self.header}\n4,1,4,2\n".replace("4,1,4,2", '"4,1","4,2","2024-01-02 10:00:00"').encode())


def test_http_fetch_retries_then_succeeds():
    opener = FakeOpener(failures=2)
    fetch = HttpCsvFetch("http://x/q?s={start}&e={end}&top={top}", ["cotacaoCompra", "cotacaoVenda", "dataHoraCotacao"],
                         retries=2, backoff=0, opener=opener)
    assert fetch(dt.date(2024, 1, 2), dt.date(2024, 1, 2)) == [("4,1", "4,2", "2024-01-02 10:00:00")]
    assert opener.calls == 3
    assert fetch.url(dt.date(2024, 1, 2), dt.date(2024, 1, 3)) == "http://x/q?s=01-02-2024&e=01-03-2024&top=9000"


def test_http_fetch_gives_up_and_checks_header():
    cols = ["cotacaoCompra", "cotacaoVenda", "dataHoraCotacao"]
    with pytest.raises(RuntimeError, match="giving up"):
        HttpCsvFetch("http://x/{start}{end}{top}", cols, retries=1, backoff=0,
                     opener=FakeOpener(failures=5))(dt.date(2024, 1, 1), dt.date(2024, 1, 1))
    with pytest.raises(HeaderMismatchError):
        HttpCsvFetch("http://x/{start}{end}{top}", cols, retries=0, backoff=0,
                     opener=FakeOpener(failures=0, header="a,b"))(dt.date(2024, 1, 1), dt.date(2024, 1, 1))


def test_resumable_staging_stages_each_window_once(spark):
    from stagecraft.plans import fx

    db = new_database(spark, "t_resume")
    staging, manifest = new_folder(spark, "t_resume_stage"), f"{db}.windows"

    class QuoteDays:
        """Made-up quote service: two quotes per day, one of them with a NULL rate."""

        def __call__(self, start, end):
            out, d = [], start
            while d <= end:
                out += [("4,1", None, f"{d.isoformat()} 10:00:00"), ("4,2", "4,3", f"{d.isoformat()}T11:00:00")]
                d += dt.timedelta(days=1)
            return out

    part = fx.stage_from_service_resumable(spark, QuoteDays(), "2024-01-01", "2024-03-31", 10, staging, manifest,
                                           max_windows=3)
    assert part.count() == 2 * 30
    assert fx.windows_left(spark, "2024-01-01", "2024-03-31", 10, manifest) == 7
    # A repeated run over already staged windows re-stages nothing and duplicates nothing.
    whole = fx.stage_from_service_resumable(spark, QuoteDays(), "2024-01-01", "2024-03-31", 10, staging, manifest)
    assert whole.count() == 2 * 91
    assert fx.windows_left(spark, "2024-01-01", "2024-03-31", 10, manifest) == 0
    assert whole.where("cotacaoVenda is null").count() == 91
    # Windows staged but never recorded (a lost manifest) are re-fetched and replace their
    # partitions instead of adding to them.
    again = fx.stage_from_service_resumable(spark, QuoteDays(), "2024-01-01", "2024-03-31", 10, staging,
                                            f"{db}.windows_lost")
    assert again.count() == 2 * 91


@pytest.mark.parametrize("first,then", [(10, 30), (30, 10)])
def test_resuming_with_another_window_length_keeps_every_day_once(spark, first, then):
    from stagecraft.plans import fx

    class OneADay:
        """Made-up quote service with one quote a day; it can be told to fail from a date on."""

        def __init__(self, broken_from=None):
            self.broken_from = broken_from

        def __call__(self, start, end):
            if self.broken_from and end >= self.broken_from:
                raise RuntimeError("made-up outage")
            days = (end - start).days + 1
            return [("4,1", "4,2", f"{start + dt.timedelta(days=i)} 10:00:00") for i in range(days)]

    db = new_database(spark, "t_resume_length")
    staging, manifest = new_folder(spark, "t_resume_length"), f"{db}.windows"
    period = ("2024-01-01", "2024-03-30")
    fx.stage_from_service_resumable(spark, OneADay(), *period, first, staging, manifest, max_windows=2)
    with pytest.raises(Exception, match="made-up outage"):
        fx.stage_from_service_resumable(spark, OneADay(dt.date(2024, 3, 1)), *period, 1, staging, manifest)
    whole = fx.stage_from_service_resumable(spark, OneADay(), *period, then, staging, manifest)
    assert whole.count() == whole.distinct().count() == 90
    assert fx.windows_left(spark, *period, 1, manifest) == 0


def test_fetched_nulls_stay_apart_from_empty_text():
    import io

    # A made-up answer with a missing and an empty field.
    answer = b'a,b\n,""\n'
    fetch = HttpCsvFetch("made-up://{start}", ["a", "b"], opener=lambda url, timeout: io.BytesIO(answer))
    assert fetch(dt.date(2024, 1, 1), dt.date(2024, 1, 1)) == [(None, "")]


def test_http_fetch_default_opener_reads_file_urls():
    import pathlib
    import tempfile

    folder = pathlib.Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Made-up service answers stored as files, one per window.
    (folder / "q_01-02-2024_01-03-2024.csv").write_text(
        'cotacaoCompra,cotacaoVenda,dataHoraCotacao\n"4,1","4,2",2024-01-02 10:00:00\n', encoding="utf-8")
    fetch = HttpCsvFetch(f"file://{folder}/q_{{start}}_{{end}}.csv",
                         ["cotacaoCompra", "cotacaoVenda", "dataHoraCotacao"], retries=0, backoff=0)
    assert fetch(dt.date(2024, 1, 2), dt.date(2024, 1, 3)) == [("4,1", "4,2", "2024-01-02 10:00:00")]
