"""Sales orders as a star: one fact row per order, five dimensions of text values and the calendar.

Orders are loaded by id. An id delivered with differing content cannot be, so its rows go to a
table of their own, and so do rows without an id. Nothing is dropped: every staged row is in
the fact (exact repeats once), among the conflicts, or among those without an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.calendar import DEFAULT_CALENDAR, Calendar, build_calendar
from ..operators.joins import DEFAULT_BROADCAST_ROWS, sized
from ..operators.keys import with_dense_ids
from ..sources import tables as T
from ..workspace import new_database
from .sales import MONEY_COLUMNS, SALES_COLUMNS, TEXT_COLUMNS, clean_sales


def write_dimensions(staged: DataFrame, target_db: str) -> dict[str, int]:
    """Write ``dim_<column>`` for every text column: its distinct values, numbered from 1 in order.

    All values are gathered in one pass and numbered together. Returns the rows of each dimension.
    """
    spark = staged.sparkSession
    values = staged.select(F.explode(F.array(
        *(F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in TEXT_COLUMNS))).alias("v")).select("v.*")
    numbered = with_dense_ids(values.where("value IS NOT NULL").distinct(), ["column", "value"], "n")
    first = {r.column: r.n for r in numbered.groupBy("column").agg(F.min("n").alias("n")).collect()}
    return {c: T.replace_counted(numbered.where(F.col("column") == c).select(
        (F.col("n") - first.get(c, 1) + 1).alias(f"{c}_id"), F.col("value").alias(c)), f"{target_db}.dim_{c}")
        for c in TEXT_COLUMNS}


def load_sales_star(spark: SparkSession, staging_table: str, target_db: str, calendar: Calendar = DEFAULT_CALENDAR,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Load staged sales orders into ``target_db``; return the fact.

    Writes the dimensions, ``dim_date``, ``fact_sales``, ``sales_conflicts`` and ``sales_without_id``. A
    missing text value and a date outside the calendar give a NULL id; the order still loads.
    """
    staged = spark.table(staging_table)
    sizes = write_dimensions(staged, target_db)
    T.replace(build_calendar(spark, calendar), f"{target_db}.dim_date")
    T.replace(staged.where("order_id IS NULL"), f"{target_db}.sales_without_id")

    # Equal rows are counted together first, so an id repeated many times is a few rows from here on.
    versions = staged.where("order_id IS NOT NULL").groupBy(*SALES_COLUMNS).agg(F.count("*").alias("copies"))
    versions = versions.withColumn("versions", F.count("*").over(Window.partitionBy("order_id")))
    T.replace(versions, f"{target_db}.sales_versions")
    versions = spark.table(f"{target_db}.sales_versions")
    T.replace(versions.where("versions > 1").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
              .select(*SALES_COLUMNS), f"{target_db}.sales_conflicts")

    orders = versions.where("versions = 1")
    for c in TEXT_COLUMNS:
        orders = orders.join(sized(spark.table(f"{target_db}.dim_{c}"), sizes[c], max_broadcast_rows), c, "left")
    T.replace(orders.select(
        "order_id", calendar.date_id("order_date").alias("order_date_id"), calendar.date_id("ship_date").alias("ship_date_id"),
        *(f"{c}_id" for c in TEXT_COLUMNS), "units_sold", *MONEY_COLUMNS), f"{target_db}.fact_sales")
    spark.sql(f"DROP TABLE {target_db}.sales_versions")
    return spark.table(f"{target_db}.fact_sales")


def sales_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw sales rows and load them into a star schema; return its fact."""
    db = new_database(spark, "sales_star")
    T.replace(clean_sales(spark.read.parquet(f"{source_dir}/sales_orders_raw.parquet")), f"{db}.sales_stage")
    return load_sales_star(spark, f"{db}.sales_stage", db)
