"""Stream versions of the refine, stage and flatten jobs, a streaming fact load and a followed quote service.

Each stream reads arriving files with a declared schema, applies the same column rules as
its batch job, and appends to a Parquet table through the file sink. The sink's commit
log and the checkpoint make every input file count exactly once: a batch that is retried
after a failure or restart rewrites nothing twice, and readers of the table see only
committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.calendar import DEFAULT_CALENDAR, Calendar
from ..operators.joins import DEFAULT_BROADCAST_ROWS
from ..plans.fx import FX_RAW_SCHEMA, refine_fx, to_warehouse_rows
from ..plans.sales import SALES_RAW_SCHEMA, clean_sales
from ..plans.venues import EVENT_SCHEMA, flatten_events
from ..plans.warehouse import market_fact
from ..sources.files import CSV_READ_OPTIONS
from ..sources.http import follow_days


def csv_stream(spark: SparkSession, folder: str, schema: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of arriving CSV files read with a declared schema and the round-trip options."""
    reader = spark.readStream.options(**CSV_READ_OPTIONS).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def json_stream(spark: SparkSession, folder: str, schema,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of arriving JSON-lines files read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(folder)


def parquet_stream(spark: SparkSession, folder: str, schema,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of arriving Parquet files read with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def append_to_table(stream: DataFrame, target: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Start appending ``stream`` to the Parquet table at ``target``.

    ``available_now`` processes what has arrived and stops; otherwise the query keeps
    running with micro-batches every ``processing_time`` (as soon as possible when None).
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(target)


def fx_refine_stream(spark: SparkSession, input_folder: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Raw quote CSV files -> refined quotes, appended to ``target``."""
    raw = csv_stream(spark, input_folder, FX_RAW_SCHEMA, max_files_per_trigger)
    return append_to_table(refine_fx(raw), target, checkpoint, **trigger)


def fx_service_stream(spark: SparkSession, fetch, latest_day, start, target: str, checkpoint: str,
                      window_days: int = 31, top: int = 9000, max_parallel: int | None = None, **trigger) -> StreamingQuery:
    """New days of the quote service -> warehouse FX rows, appended to ``target`` once each."""
    quotes = follow_days(spark, fetch, latest_day, start, FX_RAW_SCHEMA, window_days, top, max_parallel)
    return append_to_table(to_warehouse_rows(quotes), target, checkpoint, **trigger)


def sales_stage_stream(spark: SparkSession, input_folder: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Sales CSV files -> typed staging rows, appended to ``target`` (never merged by id)."""
    raw = csv_stream(spark, input_folder, SALES_RAW_SCHEMA, max_files_per_trigger)
    return append_to_table(clean_sales(raw), target, checkpoint, **trigger)


def events_flatten_stream(spark: SparkSession, input_folder: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Event JSON documents -> six text columns per event, appended to ``target``."""
    docs = json_stream(spark, input_folder, EVENT_SCHEMA, max_files_per_trigger)
    return append_to_table(flatten_events(docs), target, checkpoint, **trigger)


def market_fact_stream(spark: SparkSession, input_folder: str, market_schema, assets: DataFrame,
                       asset_rows: int, target: str, checkpoint: str,
                       calendar: Calendar = DEFAULT_CALENDAR,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_files_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    """Arriving market staging files -> market fact rows, resolved against a written asset
    dimension (a stream-static join) and the calendar, appended to ``target``."""
    staged = parquet_stream(spark, input_folder, market_schema, max_files_per_trigger)
    fact = market_fact(staged, assets, asset_rows, calendar, max_broadcast_rows=max_broadcast_rows)
    return append_to_table(fact, target, checkpoint, **trigger)
