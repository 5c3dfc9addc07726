"""Column functions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stagecraft.functions import (array_text, char_length, iso_date_prefix, parse_count, parse_date,
                                  parse_decimal, parse_timestamp, parse_whole, split_item, spread,
                                  strip_chars, zero_pad)


def values(spark, data, ddl, expr):
    df = spark.createDataFrame([(v,) for v in data], ddl)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_parse_decimal_comma_point_and_junk(spark):
    got = values(spark, ["4,1234", "12.5", "", "1.234,56", " 3,85 ", "N/D", None, "1e3", "\t7,1\n"],
                 "s string", parse_decimal("s", 18, 4))
    assert got == [Decimal("4.1234"), Decimal("12.5"), None, None, Decimal("3.85"), None, None, None,
                   Decimal("7.1")]


def test_parse_decimal_thousands_opt_in(spark):
    got = values(spark, ["1.234,56", "12.5"], "s string", parse_decimal("s", 18, 2, thousands="."))
    assert got == [Decimal("1234.56"), Decimal("125")]


def test_parse_decimal_rounds_half_up(spark):
    assert values(spark, ["1,23456", "2,00005"], "s string", parse_decimal("s", 18, 4)) == \
        [Decimal("1.2346"), Decimal("2.0001")]


def test_parse_decimal_raise_mode(spark):
    df = spark.createDataFrame([("abc",)], "s string")
    with pytest.raises(Exception):
        df.select(parse_decimal("s", on_error="raise")).collect()
    ok = spark.createDataFrame([("1,5",), (None,)], "s string")
    assert [r[0] for r in ok.select(parse_decimal("s", on_error="raise")).collect()] == [Decimal("1.5"), None]


def test_parse_count_drops_only_zero_fractions(spark):
    got = values(spark, ["120.0", "100.00", "7", "10.05", "", None, "abc", "120."],
                 "s string", parse_count("s"))
    assert got == [120, 100, 7, None, None, None, None, None]


def test_parse_whole(spark):
    got = values(spark, [" 17000001260", "12.0", "", "99999999999999999999", "-3"],
                 "s string", parse_whole("s"))
    assert got == [17000001260, None, None, None, -3]


def test_split_item(spark):
    got = [values(spark, ["a, b"], "s string", split_item("s", i))[0] for i in range(3)]
    assert got == ["a", " b", None]


def test_strip_brackets(spark):
    assert values(spark, ["[a [b]]"], "s string", strip_chars("s", "[]")) == ["a b"]


def test_zero_pad(spark):
    assert values(spark, ["5", "12", "123", None], "s string", zero_pad("s")) == ["05", "12", "123", None]


def test_parse_date_strict_and_lenient(spark):
    data = ["05/03/2020", "31/02/2020", "12/25/2020", "5/3/2020", "2020-03-05", " 05/03/2020", "n/a", None]
    strict = values(spark, data, "s string", parse_date("s"))
    lenient = values(spark, data, "s string", parse_date("s", lenient=True))
    d = dt.date(2020, 3, 5)
    assert strict == [d, None, None, None, None, None, None, None]
    assert lenient == [d, None, None, d, None, None, None, None]


def test_parse_date_under_legacy_parser_policy(spark):
    data = ["05/03/2020", "31/02/2020", "15/13/2018", "5/3/2020"]
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        strict = values(spark, data, "s string", parse_date("s"))
        lenient = values(spark, data, "s string", parse_date("s", lenient=True))
    finally:
        spark.conf.unset("spark.sql.legacy.timeParserPolicy")
    d = dt.date(2020, 3, 5)
    assert strict == [d, None, None, None]
    assert lenient == [d, None, None, d]


def test_parse_timestamp(spark):
    data = ["2024-01-02 13:05:10.250", "2024-01-02T13:05:10", "2024-01-02 13:05", "02/01/2024 13:05",
            "2024-02-30 10:00:00", "2024-01-02 13:05:10.1234567", "", None, "2024-01-02 13:05:10\n"]
    got = values(spark, data, "s string", parse_timestamp("s"))
    assert got[0] == dt.datetime(2024, 1, 2, 13, 5, 10, 250000)
    assert got[1] == dt.datetime(2024, 1, 2, 13, 5, 10)
    assert got[2:] == [None] * 7


def test_iso_date_prefix(spark):
    got = values(spark, ["2024-01-05T10:00", "2024-13-01 x", "05/01/2024", None], "s string",
                 iso_date_prefix("s"))
    assert got == [dt.date(2024, 1, 5), None, None, None]


def test_array_text_and_spread(spark):
    df = spark.createDataFrame([(["a", None, "b"],), ([],), (None,), (["Arte, Moda", "[X]"],),
                                (["1", "2", "3", "4"],)], "a array<string>")
    rows = df.select(array_text("a"), *spread("a", 3)).collect()
    assert [tuple(r) for r in rows] == [
        ("a, b", "a", None, "b"), ("", None, None, None), (None, None, None, None),
        ("Arte, Moda, [X]", "Arte, Moda", "[X]", None), ("1, 2, 3, 4", "1", "2", "3")]


def test_char_length_counts_code_points(spark):
    assert values(spark, ["ação", "a ", "😀"], "s string", char_length("s")) == [4, 2, 1]


def test_functions_stay_in_codegen(spark):
    df = spark.createDataFrame([("4,1",)], "s string").select(parse_decimal("s"), parse_count("s"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_of_text_and_timestamps(spark):
    from stagecraft.functions.dates import as_date

    texts = ["2024-02-29", "2024-02-29T23:59:59", "2024-02-29 00:00:00.5", "2023-02-29", "2024-02-29x", "n/a", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [str(r[0]) for r in df.select(as_date("t")).collect()] == ["2024-02-29"] * 3 + ["None"] * 5
    assert str(spark.sql("SELECT TIMESTAMP '2024-02-29 23:30:00' AS t").select(as_date("t")).first()[0]) == "2024-02-29"
