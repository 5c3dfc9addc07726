"""Catalog tables: read, replace, append to listed columns, drain, and swap in a set of new tables.

Parquet tables have no transactions, so a multi-table load writes every output under a
private name first and swaps the new tables in only after all writes succeeded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by its (qualified) name."""
    return spark.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether a catalog table exists."""
    return spark.catalog.tableExists(name)


def replace(df: DataFrame, table: str, partition_by: Sequence[str] | None = None,
            path: str | None = None) -> None:
    """Replace ``table`` with the rows of ``df`` (a full refresh).

    ``partition_by`` lays the table out in one folder per value of those columns, so readers
    filtering on them (a date id, say) skip the other folders; partition columns come last
    in the table's schema. With ``path`` the files lie in that folder whatever the table is
    called, as ``swap_in`` needs for partitioned tables; dropping the table keeps them.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def replace_counted(df: DataFrame, table: str, partition_by: Sequence[str] | None = None,
                    path: str | None = None) -> int:
    """``replace`` that also returns the number of rows, counted while they are written."""
    seen = Observation()
    replace(df.observe(seen, F.count(F.lit(1)).alias("rows")), table, partition_by, path)
    return seen.get["rows"]


def create_empty(spark: SparkSession, table: str, schema: str) -> None:
    """Create an empty managed table with a declared schema (``"a bigint, b string"``)."""
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet")


def append(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> None:
    """Append ``df`` to an existing table, as ``INSERT INTO table (columns) SELECT ...``.

    The query's columns are matched to ``columns`` by position; target columns not listed get
    NULL; values are cast to the target's types, so the table keeps its schema.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    columns = list(columns) if columns is not None else [f.name for f in target.fields]
    if len(columns) != len(df.columns):
        raise ValueError(f"{len(df.columns)} query columns for {len(columns)} listed columns")
    unknown = [c for c in columns if c not in target.fieldNames()]
    if unknown:
        raise ValueError(f"not columns of {table}: {unknown}")
    source = dict(zip(columns, df.columns))
    out = [(F.col(source[f.name]) if f.name in source else F.lit(None)).cast(f.dataType).alias(f.name)
           for f in target.fields]
    df.select(*out).write.insertInto(table)


def drain(spark: SparkSession, tables: Iterable[str]) -> None:
    """Empty consumed staging tables; the tables and their schemas remain."""
    for t in tables:
        spark.sql(f"TRUNCATE TABLE {t}")


def drain_loaded(spark: SparkSession, loaded: Mapping[str, int]) -> bool:
    """Empty staging tables after a full load, unless rows arrived since they were counted.

    ``loaded`` maps each table to the rows the load found. If any table holds another number
    now, none is emptied, so the next full load finds the new rows beside the old; returns
    whether the tables were emptied. Writers should still pause for the emptying itself.
    """
    for table in loaded:
        spark.catalog.refreshTable(table)
    if any(row_count(spark, table) != rows for table, rows in loaded.items()):
        return False
    drain(spark, loaded)
    return True


def claim(spark: SparkSession, table: str, claimed: str) -> None:
    """Set the present rows of a managed staging table aside as table ``claimed``.

    An empty table of the same schema takes its place, so rows that arrive from now on wait for
    the next load. Two renames do it; an append that runs into them fails and must be repeated.
    If an earlier call stopped between them, ``restore`` puts the staging table back.
    """
    restore(spark, table)
    spark.sql(f"CREATE TABLE {table}__next LIKE {table}")
    spark.sql(f"ALTER TABLE {table} RENAME TO {claimed}")
    restore(spark, table)


def restore(spark: SparkSession, table: str) -> None:
    """Finish a ``claim`` of ``table`` that stopped half way; otherwise change nothing."""
    if table_exists(spark, f"{table}__next"):
        if table_exists(spark, table):
            spark.sql(f"DROP TABLE {table}__next")
        else:
            spark.sql(f"ALTER TABLE {table}__next RENAME TO {table}")


def tables_named(spark: SparkSession, prefix: str) -> list[str]:
    """Qualified names of the tables whose qualified name starts with ``prefix``, in order."""
    database, start = prefix.rsplit(".", 1)
    names = [t.name for t in spark.catalog.listTables(database)]
    return sorted(f"{database}.{name}" for name in names if name.startswith(start.lower()))


def replace_partitions(df: DataFrame, table: str) -> None:
    """Overwrite the partitions of ``table`` that ``df`` has rows for; the others keep their files."""
    conf, mode = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    earlier = conf.get(mode)
    conf.set(mode, "dynamic")
    try:
        df.select(*df.sparkSession.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        conf.set(mode, earlier)


def swap_in(spark: SparkSession, staged: Mapping[str, str]) -> None:
    """Make each staged table (value) the target (key).

    The earlier target is first renamed aside and dropped only when all tables are in place. If
    any rename fails, those already done are undone, so every target is back as it was. A
    managed table's folder is renamed with it, but its partition entries still point at the former
    one, so a partitioned table must have a folder of its own (``replace`` with ``path``).
    """
    done: list[tuple[str, str]] = []

    def rename(table: str, name: str) -> None:
        spark.sql(f"ALTER TABLE {table} RENAME TO {name}")
        done.append((table, name))

    aside = []
    try:
        for target, new in staged.items():
            if spark.catalog.tableExists(target):
                aside.append(f"{target}__old_{uuid.uuid4().hex[:8]}")
                rename(target, aside[-1])
            rename(new, target)
    except BaseException:
        for table, name in reversed(done):
            spark.sql(f"ALTER TABLE {name} RENAME TO {table}")
        raise
    for old in aside:
        spark.sql(f"DROP TABLE {old}")


def run_folder(spark: SparkSession, table: str) -> str:
    """A fresh folder for one version of ``table`` (``database.name``), inside its database's folder."""
    database, name = table.rsplit(".", 1)
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/versions/{name}-{uuid.uuid4().hex[:12]}"


#: The ``content`` of a table without rows.
NOTHING = "0 rows, 0"


def content(df: DataFrame) -> str:
    """Row count and checksum of ``df``, equal for the same rows in any order."""
    rows, total = df.agg(F.count("*"), F.sum(
        F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(38,0)"))).first()
    return f"{rows} rows, {total or 0}"


def row_count(spark: SparkSession, table: str) -> int:
    """The row count of a catalog table."""
    return spark.table(table).count()
