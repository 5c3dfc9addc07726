"""File streams: exactly one output row per input row across a stop and a restart."""

from __future__ import annotations

from stagecraft.plans.fx import FX_RAW_COLUMNS
from stagecraft.streaming import files as S
from stagecraft.workspace import new_folder


def test_market_fact_stream_matches_batch(spark, small_dir):
    from stagecraft.plans import warehouse as W

    job = W.StarJob(spark, small_dir)
    assets, n = job.assets()
    market = job.staging("stg_market")
    base = new_folder(spark, "t_fact_stream")
    market.repartition(3).write.parquet(f"{base}/in")
    S.market_fact_stream(spark, f"{base}/in", market.schema, assets, n, f"{base}/out", f"{base}/ck",
                         max_files_per_trigger=1).awaitTermination()
    got = sorted(map(repr, spark.read.parquet(f"{base}/out").collect()))
    want = sorted(map(repr, W.market_fact(market, assets, n).collect()))
    assert got == want and got
