"""Properties checked over many generated values in one Spark job each."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from stagecraft.functions import parse_date, parse_decimal


def comma_text(d: Decimal, scale: int) -> str:
    return f"{d:.{scale}f}".replace(".", ",")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("-99999999"), max_value=Decimal("99999999"),
                            places=4, allow_nan=False, allow_infinity=False), min_size=1, max_size=200))
def test_comma_format_then_parse_is_identity(spark_session, values):
    df = spark_session.createDataFrame([(comma_text(v, 4), v) for v in values], "s string, v decimal(18,4)")
    rows = df.select(parse_decimal("s", 18, 4).alias("p"), "v").collect()
    assert all(r.p == r.v for r in rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2199, 12, 31)), min_size=1, max_size=200))
def test_day_first_format_then_parse_is_identity(spark_session, days):
    df = spark_session.createDataFrame([(d.strftime("%d/%m/%Y"), d.strftime("%-d/%-m/%Y"), d) for d in days],
                                       "strict string, loose string, d date")
    rows = df.select(parse_date("strict").alias("a"), parse_date("loose", lenient=True).alias("b"), "d").collect()
    assert all(r.a == r.d and r.b == r.d for r in rows)
