"""DataFrame operators: keys, lookups, NOT IN, calendar, profiles, renames."""

from __future__ import annotations

import datetime as dt

import pytest

from stagecraft.operators import (Calendar, build_calendar, date_spine, new_keys_only, not_in, profile,
                                  rename_columns, union_members, with_dense_ids)
from stagecraft.plans.warehouse import build_asset_dim, collated_name, market_fact


def keys(df, col="k"):
    return sorted((r[0] for r in df.select(col).collect()), key=lambda x: (x is None, x))


def test_not_in_sql_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")

    def s(rows):
        return spark.createDataFrame([(r,) for r in rows], "k int")

    assert keys(not_in(left, "k", s([1]), "k")) == [2]
    assert keys(not_in(left, "k", s([1, None]), "k")) == []
    assert keys(not_in(left, "k", s([]), "k")) == [1, 2, None]
    assert keys(not_in(left, "k", s([1, None]), "k", null_aware=False)) == [2, None]


def test_new_keys_only_keeps_batch_repeats(spark):
    target = spark.createDataFrame([(1,)], "k int")
    batch = spark.createDataFrame([(1,), (2,), (2,)], "k int")
    assert keys(new_keys_only(batch, target, ["k"])) == [2, 2]


def test_date_spine_bounds(spark):
    assert date_spine(spark, "2020-02-28", "2020-03-01").count() == 2
    assert date_spine(spark, "2020-03-01", "2020-03-01").count() == 0
    assert date_spine(spark, "2020-03-02", "2020-03-01").count() == 0


def test_default_calendar_rows(spark):
    cal = build_calendar(spark)
    assert cal.count() == 5844
    rows = {r.date_id: tuple(r) for r in cal.where("date_id in (1, 4077, 4444, 5844)").collect()}
    assert rows[1] == (1, dt.date(2009, 1, 1), "01", "Quinta", "01", "Janeiro", 1, "Primeiro", "2009", "20090101")
    assert rows[4077] == (4077, dt.date(2020, 2, 29), "29", "Sábado", "02", "Fevereiro", 1, "Primeiro", "2020", "20200229")
    assert rows[4444] == (4444, dt.date(2021, 3, 2), "02", "Terça", "03", "Março", 1, "Primeiro", "2021", "20210302")
    assert rows[5844] == (5844, dt.date(2024, 12, 31), "31", "Terça", "12", "Dezembro", 4, "Quarto", "2024", "20241231")
    ids = [r[0] for r in cal.orderBy("date").select("date_id").collect()]
    assert ids == list(range(1, 5845))


def test_asset_dimension_order(spark):
    # Asset names and rows here are made up for the test.
    market = spark.createDataFrame([("ETH",), ("BTC",), ("BTC",), (None,)], "Criptomoeda string")
    activity = spark.createDataFrame([("BTC",), ("ADA",)], "Criptomoeda string")
    dim = {r.asset: r.asset_id for r in build_asset_dim(market, activity).collect()}
    assert dim == {"BTC": 1, "ETH": 2, "ADA": 3}


def test_collated_names(spark):
    market = spark.createDataFrame([("Quibit",), ("QUIBIT",), ("Quibit ",), (" Quibit",)], "Criptomoeda string")
    activity = spark.createDataFrame([("quibit",)], "Criptomoeda string")
    dim = {r.asset: r.asset_id for r in build_asset_dim(market, activity, collated_name).collect()}
    assert dim == {" quibit": 1, "quibit": 2}


def test_market_fact_resolution(spark):
    # Made-up staging rows: a known asset, an unknown one, a date past the calendar, no date.
    market = spark.createDataFrame(
        [("BTC", dt.date(2024, 1, 2), "120.0"), ("DOGE", dt.date(2024, 1, 2), "1"),
         ("BTC", dt.date(2025, 1, 1), "1"), ("BTC", None, "1"), ("BTC", dt.date(2024, 1, 2), "10.05")],
        "Criptomoeda string, Data date, QtdeTransacoes string")
    for c in ["Abertura", "Fechamento", "MinDia", "MaxDia", "Volume", "QtdeMoeda", "PrecoMedio"]:
        market = market.withColumn(c, market["QtdeTransacoes"].try_cast("decimal(28,8)"))
    assets = spark.createDataFrame([(1, "BTC"), (2, "ETH")], "asset_id bigint, asset string")
    rows = sorted(((r.asset_id, r.date_id, r.trade_count) for r in market_fact(market, assets, 2).collect()),
                  key=repr)
    assert rows == [(1, 5480, 120), (1, 5480, None)]


def test_dense_ids_independent_of_partitioning(spark):
    data = [(f"k{i:05d}",) for i in range(2000)]
    a = spark.createDataFrame(data, "k string").repartition(7)
    b = spark.createDataFrame(list(reversed(data)), "k string").repartition(3)
    ra = {r.k: r.id for r in with_dense_ids(a, ["k"], "id").collect()}
    rb = {r.k: r.id for r in with_dense_ids(b, ["k"], "id", partitions=5).collect()}
    assert ra == rb
    assert sorted(ra.values()) == list(range(1, 2001))
    assert ra["k00000"] == 1 and ra["k01999"] == 2000


def test_union_members_rank(spark):
    a = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    b = spark.createDataFrame([("y",), ("z",), ("z",)], "k string")
    got = {r.k: r.source_rank for r in union_members([a, b], "k").collect()}
    assert got == {"x": 1, "y": 1, "z": 2}


def test_profile_widths(spark):
    df = spark.createDataFrame([("ação",), ("a ",), (None,)], "s string")
    assert [tuple(r) for r in profile(df).collect()] == [("s", 4, 3)]
    empty = spark.createDataFrame([], "s string")
    assert [tuple(r) for r in profile(empty).collect()] == [("s", None, 0)]


def test_rename_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`Item Type` int, `Order ID` int")
    assert rename_columns(df).columns == ["Item_Type", "Order_ID"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        rename_columns(clash)


def test_calendar_date_id_truncates_timestamps(spark):
    cal = Calendar()
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 13, 5),), (dt.datetime(2025, 1, 1, 0, 0),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(cal.date_id("t")).collect()] == [5480, None]


def test_conform_flatten_update_where(spark):
    from pyspark.sql import functions as F
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from stagecraft.operators import conform, flatten, update_where

    df = spark.createDataFrame([("12", "x", {"a": "1"}), ("1.5", "y", None)], "n string, s string, st struct<a: string>")
    typed = conform(df, StructType([StructField("n", IntegerType()), StructField("s", StringType())]))
    assert typed.columns == ["n", "s"] and [r.n for r in typed.collect()] == [12, None]
    with pytest.raises(Exception):
        conform(df, StructType([StructField("n", IntegerType())]), on_error="raise").collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="cannot cast n"):
            conform(df, StructType([StructField("n", IntegerType())]), on_error="raise").collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [r.a for r in flatten(df, {"a": "st.a"}).collect()] == ["1", None]
    updated = update_where(df, F.col("s") == "x", {"n": F.lit("0")})
    assert [r.n for r in updated.collect()] == ["0", "1.5"]


def test_shuffled_lookup_with_hot_key_matches_broadcast(spark):
    from pyspark.sql import functions as F

    from stagecraft.operators import lookup

    # Made-up skewed input: one key holds a third of the rows, plus unknown and NULL keys.
    n = 30_000
    facts = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 101 == 0, F.lit(None))
         .otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("name"),
        F.col("id").alias("v"))
    dim = spark.range(990).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("name"),
                                  (F.col("id") + 1).alias("key"))
    dim = dim.unionByName(spark.createDataFrame([("hot", 5000)], "name string, key bigint"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = lookup(facts, dim, "name", "name", "key", dim_rows=991, max_broadcast_rows=0)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        got = sorted((r.v, r.key) for r in shuffled.select("v", "key").collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = sorted((r.v, r.key) for r in lookup(facts, dim, "name", "name", "key", dim_rows=991)
                  .select("v", "key").collect())
    assert got == want and len(got) == sum(1 for i in range(n) if i % 3 == 0 or (i % 101 != 0 and i % 997 < 990))
    from stagecraft.operators import hot_keys

    assert hot_keys(facts, "name") == ["hot"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = lookup(facts, dim, "name", "name", "key", dim_rows=991, max_broadcast_rows=0, salt_hot_keys=True)
        plan = salted._jdf.queryExecution().executedPlan().toString()
        assert "Generate" in plan and "BroadcastHashJoin" not in plan
        assert sorted((r.v, r.key) for r in salted.select("v", "key").collect()) == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dense_ids_on_empty_and_single_row_input(spark):
    empty = spark.createDataFrame([], "k string")
    assert with_dense_ids(empty, ["k"], "id").count() == 0
    one = spark.createDataFrame([("only",)], "k string")
    assert [tuple(r) for r in with_dense_ids(one, ["k"], "id").collect()] == [("only", 1)]
    market = spark.createDataFrame([(None,), (None,)], "Criptomoeda string")
    assert build_asset_dim(market, market).count() == 0


def test_approx_profile_rows_per_column_even_when_empty(spark):
    from stagecraft.operators import approx_profile

    df = spark.createDataFrame([("a", None), ("a", "x"), ("b", "y")], "p string, q string")
    got = {r.column_name: (r.approx_distinct, r.null_count, r.row_count) for r in approx_profile(df).collect()}
    assert got == {"p": (2.0, 0, 3), "q": (2.0, 1, 3)}
    empty = approx_profile(spark.createDataFrame([], "p string, q string")).collect()
    assert sorted(tuple(r) for r in empty) == [("p", 0.0, 0, 0), ("q", 0.0, 0, 0)]


def test_hot_keys_ignores_nulls_and_small_shares(spark):
    from stagecraft.operators import hot_keys

    # Made-up keys: NULL is the most frequent value, "a" holds 40%, "b" 1 row in 100.
    rows = [(None,)] * 50 + [("a",)] * 40 + [("b",)] + [(f"k{i}",) for i in range(9)]
    df = spark.createDataFrame(rows, "k string")
    assert hot_keys(df, "k", min_share=0.05) == ["a"]
    assert set(hot_keys(df, "k", min_share=0.0)) == {"a", "b", *[f"k{i}" for i in range(9)]}
    assert len(hot_keys(df, "k", top=3, min_share=0.0)) == 3


def test_hot_key_is_split_beyond_the_broadcast_bound(spark):
    """A key with most of the rows is split over tasks, though the other side is aggregated."""
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    rows = spark.range(0, 80_000, 1, 8).selectExpr("if(id % 10 < 7, 0, id) AS k", "uuid() AS payload")
    known = spark.range(1, 40_000).selectExpr("id AS k")
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        kept = not_in(rows, "k", known, "k", max_broadcast_rows=0)
        assert len(kept.collect()) == 56_000 + 12_000
        assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
