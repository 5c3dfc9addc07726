"""Summaries that answer later questions, and the structure of unknown documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from stagecraft.operators.documents import json_structure, json_type
from stagecraft.plans import reports
from stagecraft.sources import tables as T
from tests.oracle import duck


def test_active_assets_are_near_the_exact_numbers(spark, sf_dir):
    exact = duck(sf_dir).execute("""
        WITH named AS (SELECT Criptomoeda AS asset, date_trunc('month', Data) AS month FROM stg_market
                       WHERE Criptomoeda IS NOT NULL AND Data IS NOT NULL)
        SELECT strftime(m.month, '%Y'), strftime(m.month, '%m'), count(*), count(DISTINCT asset)
        FROM (SELECT DISTINCT month FROM named) m JOIN named n
          ON n.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month GROUP BY m.month""").fetchall()
    found = {(r.year, r.month): (r.market_rows, r.active_assets) for r in reports.active_assets_job(spark, sf_dir).collect()}
    assert len(found) == len(exact)
    for year, month, rows, assets in exact:
        assert found[year, month][0] == rows and abs(found[year, month][1] - assets) <= 0.05 * assets


def test_sketches_of_many_assets_stay_within_their_error(spark):
    # Made-up trades: 100 new assets a day, each traded twice.
    market = spark.range(60_000).selectExpr(
        "concat('asset ', id % 30000) AS Criptomoeda", "date_add(DATE '2020-01-15', CAST(id % 30000 / 100 AS INT)) AS Data")
    months = {(r.year, r.month): r for r in reports.active_assets(reports.daily_assets(market)).collect()}
    assert months["2020", "11"].market_rows == 60_000
    assert abs(months["2020", "11"].active_assets - 30_000) < 0.04 * 30_000
    assert abs(months["2020", "01"].active_assets - 1_700) < 0.04 * 1_700


def _parsed(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "text string").select(F.parse_json("text").alias("document"))


def test_structure_of_odd_documents(spark):
    docs = _parsed(spark, ['{"a": 1, "b": {"c": [1, "x", null, [true]]}}', '{"a": null, "b": []}', '{"a": {"a": 2.5}}',
                           "{}", "7", None])
    found = {r.path: (r.json_types, r.value_count, r.null_count) for r in json_structure(docs, "document").collect()}
    assert found == {
        "a": ("null, number, object", 3, 1), "a.a": ("number", 1, 0), "b": ("array, object", 2, 0), "b.c": ("array", 1, 0),
        "b.c[]": ("array, null, number, string", 4, 1), "b.c[][]": ("boolean", 1, 0)}


def test_structure_names_the_json_type_of_every_sql_type(spark):
    values = {"null": ["CAST(NULL AS INT)"], "boolean": ["true"], "array": ["array(1)", "filter(array(1), x -> x > 1)"], "object": ["named_struct('x', 1)"],
              "string": ["'1'", "''", "DATE '2024-01-02'", "TIMESTAMP '2024-01-02 03:04:05'",
                         "TIMESTAMP_NTZ '2024-01-02 03:04:05'", "X'01'"],
              "number": ["1", "1Y", "3000000000", "1.5", "CAST(2 AS DOUBLE)", "CAST('NaN' AS FLOAT)"]}
    fields = {f"{kind}{i}": sql for kind, sqls in values.items() for i, sql in enumerate(sqls)}
    row = spark.range(1).select(F.struct(*[F.expr(sql).alias(name) for name, sql in fields.items()]).alias("row"))
    found = json_structure(row.select(F.to_variant_object("row").alias("document")), "document").collect()
    types = {r.path: r.json_types for r in found if r.path in fields}
    assert types == {name: name[:-1] for name in fields}


def test_type_of_a_value_is_looked_up_once(spark):
    # Looking it up reads all that lies below the value.
    assert str(json_type(F.col("value"))).count("schema_of_variant") == 1


def test_too_deep_documents_fail_instead_of_being_cut(spark):
    import pytest

    with pytest.raises(Exception, match="nested deeper than 3"):
        json_structure(_parsed(spark, ['{"a": [[[[1]]]]}']), "document", deepest=3).collect()
    assert json_structure(_parsed(spark, ['{"a": [[1]]}']), "document", deepest=3).count() == 3
    assert json_structure(_parsed(spark, ["{}", "[]", "7"]), "document", deepest=0).count() == 0
    with pytest.raises(Exception, match="nested deeper than 0"):
        json_structure(_parsed(spark, ["[7]"]), "document", deepest=0).collect()
