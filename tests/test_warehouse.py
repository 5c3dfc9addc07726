"""The star-schema refresh: swap-in after all writes, refusal on empty staging, recovery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stagecraft.plans import corrections, fx, incremental
from stagecraft.plans import warehouse as W
from stagecraft.sources import tables as T
from stagecraft.workspace import new_database


def staging_copies(spark, sf_dir, db):
    out = {}
    for name in W.STAGING_TABLES:
        T.replace(spark.read.parquet(f"{sf_dir}/{name}.parquet"), f"{db}.{name}")
        out[name] = f"{db}.{name}"
    return out


def counts(spark, db):
    return {r.table_name: r.loaded_rows for r in W.warehouse_counts(spark, db).collect()}


def test_refresh_rerun_and_restart(spark, small_dir):
    db = new_database(spark, "t_dw")
    staging = staging_copies(spark, small_dir, db)
    before = {n: spark.table(t).count() for n, t in staging.items()}

    class Boom(RuntimeError):
        pass

    def fail(name):
        if name == "fact_market":
            raise Boom("made-up failure")

    with pytest.raises(Boom):
        W.refresh_warehouse(spark, staging, db, on_written=fail)
    assert {n: spark.table(t).count() for n, t in staging.items()} == before
    assert not any(spark.catalog.tableExists(f"{db}.{t}") for t in W.TARGETS)
    assert not any(spark.catalog.tableExists(f"{db}.__new_{t}") for t in W.TARGETS)

    report = {r.table_name: (r.staged_rows, r.loaded_rows) for r in W.refresh_warehouse(spark, staging, db).collect()}
    assert report["dim_date"] == (None, 5844)
    for fact, stg in W.FACT_SOURCES.items():
        assert report[fact][0] == before[stg] and report[fact][1] <= before[stg]
    assert all(spark.table(t).count() == 0 for t in staging.values())
    first = counts(spark, db)

    with pytest.raises(W.EmptyStagingError):
        W.refresh_warehouse(spark, staging, db)
    assert counts(spark, db) == first

    facts = {name: spark.table(f"{db}.{name}") for name in W.FACT_SOURCES}
    check = W.integrity(facts, spark.table(f"{db}.dim_asset"), spark.table(f"{db}.dim_date"),
                        first["dim_asset"], 5844).collect()
    assert all(r.orphan_rows == 0 for r in check)


def test_load_loss_reconciles(spark, small_dir):
    job = W.StarJob(spark, small_dir)
    loss = {}
    for r in W.load_loss_job(spark, small_dir).collect():
        loss[r.fact_name] = loss.get(r.fact_name, 0) + r.dropped_rows
    loaded = {"fact_market": job.market().count(), "fact_activity": job.activity().count(),
              "fact_news": job.news().count(), "fact_fx": job.fx().count()}
    for fact, stg in W.FACT_SOURCES.items():
        assert job.staging(stg).count() - loss.get(fact, 0) == loaded[fact]


def test_fx_append_is_idempotent(spark, small_dir):
    added = W.fx_fact_append_job(spark, small_dir)
    assert added.where("date_id < 4749").count() == 0


def test_refresh_with_one_empty_staging_table(spark, small_dir):
    db = new_database(spark, "t_dw_partial")
    staging = staging_copies(spark, small_dir, db)
    spark.sql(f"TRUNCATE TABLE {staging['stg_news']}")
    report = {r.table_name: (r.staged_rows, r.loaded_rows) for r in W.refresh_warehouse(spark, staging, db).collect()}
    assert report["fact_news"] == (0, 0)
    assert report["fact_market"][1] > 0


def test_second_refresh_replaces_existing_targets(spark, small_dir):
    db = new_database(spark, "t_dw_twice")
    staging = staging_copies(spark, small_dir, db)
    first = {r.table_name: r.loaded_rows for r in W.refresh_warehouse(spark, staging, db).collect()}
    staging = staging_copies(spark, small_dir, db)
    second = {r.table_name: r.loaded_rows for r in W.refresh_warehouse(spark, staging, db).collect()}
    assert first == second == counts(spark, db)
    names = [t.name for t in spark.catalog.listTables(db)]
    assert not [n for n in names if "__old_" in n or n.startswith("__new_")]


def test_failed_swap_restores_every_target(spark):
    db = new_database(spark, "swap")
    for name, value in {"a": 1, "b": 2, "new_a": 10}.items():
        T.replace(spark.range(value, value + 1), f"{db}.{name}")
    with pytest.raises(Exception, match="new_b"):
        T.swap_in(spark, {f"{db}.a": f"{db}.new_a", f"{db}.b": f"{db}.new_b"})
    assert {t.name: spark.table(f"{db}.{t.name}").first().id for t in spark.catalog.listTables(db)} == {
        "a": 1, "b": 2, "new_a": 10}


def test_rows_that_arrive_during_a_load_are_not_drained(spark):
    table = f"{new_database(spark, 'arrivals')}.t"
    T.replace(spark.range(5), table)
    T.append(spark.range(5, 6), table)
    assert not T.drain_loaded(spark, {table: 5})
    assert spark.table(table).count() == 6
    assert T.drain_loaded(spark, {table: 6})
    assert spark.table(table).count() == 0


def test_partitioned_facts_are_replaced_and_read_by_range(spark, small_dir):
    db = new_database(spark, "t_dw_parts")
    plain = new_database(spark, "t_dw_plain")
    W.refresh_warehouse(spark, staging_copies(spark, small_dir, plain), plain)
    for _ in range(2):
        W.refresh_warehouse(spark, staging_copies(spark, small_dir, db), db, partition_by_date=["fact_market"])
        found, wanted = spark.table(f"{db}.fact_market"), spark.table(f"{plain}.fact_market")
        assert found.count() == wanted.count() and found.select(wanted.columns).exceptAll(wanted).count() == 0
    inside = found.where("date_id BETWEEN 4018 AND 4383")
    assert inside.count() == wanted.where("date_id BETWEEN 4018 AND 4383").count() > 0
    assert "PartitionFilters: [isnotnull(date_id" in inside._jdf.queryExecution().toString()


def test_batch_that_failed_part_way_is_loaded_again_without_repeats(spark, small_dir):
    db = new_database(spark, "t_batches")
    staging = staging_copies(spark, small_dir, db)

    def fail(name):
        if name == "fact_activity":
            raise RuntimeError("made-up failure")

    with pytest.raises(RuntimeError, match="made-up"):
        incremental.load_batch(spark, staging, db, 1, on_written=fail)
    incremental.load_batch(spark, staging, db, 1)
    plain = new_database(spark, "t_batches_plain")
    W.refresh_warehouse(spark, staging_copies(spark, small_dir, plain), plain)
    tables = ["dim_asset", *W.FACT_SOURCES]
    first = {t: spark.table(f"{db}.{t}").count() for t in tables}
    assert first == {t: spark.table(f"{plain}.{t}").count() for t in tables}
    assert all(spark.table(t).count() == 0 for t in staging.values())

    incremental.load_batch(spark, staging, db, 1)  # already loaded and drained: nothing to do
    with pytest.raises(W.EmptyStagingError):
        incremental.load_batch(spark, staging, db, 2)
    staging = staging_copies(spark, small_dir, db)
    incremental.load_batch(spark, staging, db, 2)
    second = {t: spark.table(f"{db}.{t}").count() for t in tables}
    assert second == {t: n if t in ("dim_asset", "fact_fx") else 2 * n for t, n in first.items()}
    staging = staging_copies(spark, small_dir, db)
    T.append(spark.read.parquet(f"{small_dir}/stg_fx.parquet").limit(1), staging["stg_fx"])
    with pytest.raises(ValueError, match="already loaded"):  # other rows than those of that batch
        incremental.load_batch(spark, staging, db, 1)


def test_another_batch_of_the_same_size_is_not_taken_for_a_loaded_one(spark, small_dir):
    db = new_database(spark, "t_same_size")
    incremental.load_batch(spark, staging_copies(spark, small_dir, db), db, 1)
    staging = staging_copies(spark, small_dir, db)
    rows = spark.table(staging["stg_fx"]).withColumn("CotacaoVenda", F.col("CotacaoVenda") + 1).collect()
    T.replace(spark.createDataFrame(rows, spark.table(staging["stg_fx"]).schema), staging["stg_fx"])
    with pytest.raises(ValueError, match="already loaded"):
        incremental.load_batch(spark, staging, db, 1)
    assert spark.table(staging["stg_fx"]).count() == len(rows)


def test_a_busy_day_is_split_over_writers(spark):
    fact = spark.range(1000).selectExpr("id AS value", "IF(id < 900, 1, id % 5) AS date_id")
    dealt = W.dealt_by_date(fact, fact.groupBy("date_id").count(), file_rows=50)
    parts = dealt.groupBy("date_id", F.spark_partition_id().alias("part")).count()
    assert parts.where("date_id = 1").count() > 5
    assert parts.where("date_id = 2").count() == 1
    assert dealt.exceptAll(fact).count() == 0 and dealt.count() == 1000


@pytest.fixture
def stored_fact(spark):
    """A made-up fact of four days, partitioned by date: (asset_id, price) by date_id."""
    table = f"{new_database(spark, 't_corrections')}.fact"
    rows = [(1, 10, 1), (1, 10, 1), (2, 20, 1), (1, 11, 2), (2, 21, 3), (None, 5, 3), (1, 12, 4)]
    T.replace(spark.createDataFrame(rows, "asset_id bigint, price int, date_id bigint"), table, ["date_id"],
              T.run_folder(spark, table))
    return table


DELIVERY = [(1, 99, 1), (1, 98, 1), (3, 30, 3), (1, 50, 5)]
CORRECTED = [(1, 99, 1), (1, 98, 1), (2, 20, 1), (1, 11, 2), (2, 21, 3), (None, 5, 3), (3, 30, 3), (1, 12, 4), (1, 50, 5)]


def _content(spark, table):
    return sorted(map(tuple, spark.table(table).collect()), key=repr)


def test_corrections_rewrite_only_the_days_they_touch(spark, stored_fact):
    untouched = set(spark.table(stored_fact).where("date_id IN (2, 4)").inputFiles())
    delivery = spark.createDataFrame(DELIVERY, "asset_id bigint, price int, date_id bigint")
    for _ in range(2):  # the second time changes nothing
        corrections.replace_rows(delivery, stored_fact, ["asset_id", "date_id"])
        assert _content(spark, stored_fact) == sorted(CORRECTED, key=repr)
    assert untouched == set(spark.table(stored_fact).where("date_id IN (2, 4)").inputFiles())
    corrections.replace_rows(delivery.limit(0), stored_fact, ["asset_id", "date_id"])
    assert _content(spark, stored_fact) == sorted(CORRECTED, key=repr)


def test_a_correction_that_stopped_is_finished_by_the_next(spark, stored_fact, monkeypatch):
    delivery = spark.createDataFrame(DELIVERY, "asset_id bigint, price int, date_id bigint")

    def fail(content, table):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (date_id = 1)")  # as if replaced half way
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as broken:
        broken.setattr(T, "replace_partitions", fail)
        with pytest.raises(RuntimeError, match="made-up"):
            corrections.replace_rows(delivery, stored_fact, ["asset_id", "date_id"])
    corrections.replace_rows(delivery, stored_fact, ["asset_id", "date_id"])
    assert _content(spark, stored_fact) == sorted(CORRECTED, key=repr)


QUOTES = "cotacaoCompra string, cotacaoVenda string, dataHoraCotacao string"


def test_quotes_that_arrive_during_a_load_wait_for_the_next(spark):
    db = new_database(spark, "t_arrivals")
    stage, target = f"{db}.stage", f"{db}.rates"

    def quotes(*prices):
        return spark.createDataFrame([(str(p), None, None) for p in prices], QUOTES)

    def loads():
        return sorted((r.load_no, int(r.buy_rate)) for r in spark.table(target).collect())

    T.replace(quotes(1, 2, 2), stage)
    assert fx.load_arrived(spark, stage, target, on_claimed=lambda: T.append(quotes(3), stage)) == 1
    assert loads() == [(1, 1), (1, 2), (1, 2)] and spark.table(stage).count() == 1

    def fail():
        T.append(quotes(4), stage)
        raise RuntimeError("made-up failure")

    with pytest.raises(RuntimeError, match="made-up"):
        fx.load_arrived(spark, stage, target, on_claimed=fail)
    assert fx.load_arrived(spark, stage, target) == 2  # what was set aside before the failure
    assert fx.load_arrived(spark, stage, target) == 3
    assert fx.load_arrived(spark, stage, target) is None
    assert loads() == [(1, 1), (1, 2), (1, 2), (2, 3), (3, 4)]

    T.append(quotes(5), stage)  # a claim that stopped between its renames
    spark.sql(f"CREATE TABLE {stage}__next LIKE {stage}")
    spark.sql(f"ALTER TABLE {stage} RENAME TO {stage}__load_4")
    assert fx.load_arrived(spark, stage, target) == 4
    assert loads()[-1] == (4, 5) and spark.table(stage).isEmpty()
