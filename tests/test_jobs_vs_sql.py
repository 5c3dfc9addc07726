"""Library jobs over the test tables, compared with their reference SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from stagecraft.plans import fx, reference_sql
from tests.oracle import assert_same


def test_enrich_salted_when_adaptive_skew_is_off(spark, sf_dir):
    from stagecraft.plans import venues as V

    events = spark.read.parquet(f"{sf_dir}/venue_events_raw.parquet")
    docs = spark.read.parquet(f"{sf_dir}/venue_docs_raw.parquet")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        df = V.enrich_events(events, docs, max_broadcast_rows=0)
        assert "Generate" in df._jdf.queryExecution().executedPlan().toString()
        assert_same(df, reference_sql("venue_events_enriched"), sf_dir)
    finally:
        spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")
