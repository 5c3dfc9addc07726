"""Physical plans: pushdown, pruning, no Python in the hot path, no cartesian products."""

from __future__ import annotations

from stagecraft.plans import fx, warehouse


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_fact_join_broadcasts_small_dimension_and_prunes(spark, sf_dir):
    job = warehouse.StarJob(spark, sf_dir)
    assets, n = job.assets()
    fact = warehouse.news_fact(job.staging("stg_news"), assets, n)
    p = plan(fact)
    assert "BroadcastHashJoin" in p and "CartesianProduct" not in p and "NestedLoop" not in p
    assert "GreaterThanOrEqual(Data,2009-01-01), LessThan(Data,2025-01-01)" in p
    assert "ReadSchema: struct<Criptomoeda:string,Data:date,Noticia:string>" in p
    big = warehouse.news_fact(job.staging("stg_news"), assets, n, max_broadcast_rows=0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in plan(big) or "ShuffledHashJoin" in plan(big)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_date_filter_reaches_scan(spark, sf_dir):
    df = warehouse.fx_fact(spark.read.parquet(f"{sf_dir}/stg_fx.parquet"))
    assert "LessThan(Data,2025-01-01)" in plan(df)


def test_profile_scans_once(spark, sf_dir):
    from stagecraft.operators import profile

    import re

    p = plan(profile(spark.read.parquet(f"{sf_dir}/sales_orders_raw.parquet")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", p, re.M)) == 1


def test_collated_names_lose_trailing_spaces_only(spark):
    from pyspark.sql import functions as F

    from stagecraft.plans.warehouse import collated_name

    found = spark.range(1).select(collated_name(F.lit(" A \n")), collated_name(F.lit("B  "))).first()
    assert tuple(found) == (" a \n", "b")
