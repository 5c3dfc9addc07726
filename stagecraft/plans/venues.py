"""Museum (venue) and event documents: flatten nested JSON into text tables, enrich events
with their first venue, profile the outputs, and publish them as named CSV files.

Flattening works on the real arrays and structs (no explode, no sort), so each document
gives exactly one row in a single narrow stage. Only ``enrich`` and ``distinct_documents``
shuffle: the first on the venue id (broadcasting the venues when their measured count is
small), the second on the document id with map-side de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DecimalType, LongType, StringType, StructField, StructType)

from ..functions.arrays import array_text, bracketed_text, first_element, pluck, spread
from ..functions.dates import as_date
from ..functions.text import parse_decimal, split_item, strip_chars
from ..operators.columns import conform
from ..operators.documents import json_structure
from ..operators.joins import (DEFAULT_BROADCAST_ROWS, adaptive_skew_join, hot_keys, salted_lookup,
                               settled)
from ..operators.profiling import profile_tables
from ..sources import files
from ..workspace import new_folder

VENUE_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("shortDescription", StringType()),
    StructField("En_Estado", StringType()),
    StructField("geoEstado", StringType()),
    StructField("endereco", StringType()),
    StructField("terms", StructType([StructField("mus_area", ArrayType(StringType()))])),
    StructField("location", StructType([StructField("latitude", StringType()),
                                        StructField("longitude", StringType())])),
])

EVENT_SCHEMA = StructType([
    StructField("id", LongType()),
    StructField("occurrences", ArrayType(StructType([
        StructField("space", StructType([StructField("id", LongType()),
                                         StructField("En_Estado", StringType())])),
        StructField("rule", StructType([StructField("startsOn", StringType()),
                                        StructField("description", StringType())])),
    ]))),
    StructField("shortDescription", StringType()),
    StructField("owner", StructType([StructField("name", StringType())])),
])

PLACE_SCHEMA = StructType([
    StructField("venue_id", LongType()),
    StructField("venue_name", StringType()),
    StructField("state", StringType()),
    StructField("latitude", DecimalType(9, 6)),
    StructField("longitude", DecimalType(9, 6)),
])

VENUE_COLUMNS = ("venue_id", "venue_name", "summary", "state", "geo_state", "address", "areas",
                 "latitude", "longitude", "area_1", "area_2", "area_3")
EVENT_COLUMNS = ("venue_id", "starts_on", "schedule", "summary", "state", "owner_name")
VENUE_TEXT_SCHEMA = ", ".join(f"{c} string" for c in VENUE_COLUMNS)
EVENT_TEXT_SCHEMA = ", ".join(f"{c} string" for c in EVENT_COLUMNS)


def flatten_venues(docs: DataFrame) -> DataFrame:
    """Twelve text columns per museum document.

    ``areas`` joins the non-NULL area labels with ``', '``; ``area_1..3`` are the first three
    labels exactly as stored (commas and brackets inside a label are kept).
    """
    areas = F.col("terms.mus_area")
    a1, a2, a3 = spread(areas, 3)
    return docs.select(
        F.col("id").cast("string").alias("venue_id"),
        F.col("name").alias("venue_name"),
        F.col("shortDescription").alias("summary"),
        F.col("En_Estado").alias("state"),
        F.col("geoEstado").alias("geo_state"),
        F.col("endereco").alias("address"),
        array_text(areas).alias("areas"),
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        a1.alias("area_1"), a2.alias("area_2"), a3.alias("area_3"),
    )


def flatten_events(events: DataFrame) -> DataFrame:
    """Six text columns per event: first occurrence's venue, start and state, the whole
    schedule (all descriptions joined in order), summary and owner."""
    first = first_element("occurrences")
    return events.select(
        first.getField("space").getField("id").cast("string").alias("venue_id"),
        first.getField("rule").getField("startsOn").alias("starts_on"),
        array_text(pluck("occurrences", "rule", "description")).alias("schedule"),
        F.col("shortDescription").alias("summary"),
        first.getField("space").getField("En_Estado").alias("state"),
        F.col("owner.name").alias("owner_name"),
    )


def venue_ids(events: DataFrame) -> DataFrame:
    """Each event's occurrence venue ids as one array, in stored order (NULLs in place)."""
    return events.select(F.col("id").alias("event_id"),
                         pluck("occurrences", "space", "id").alias("venue_ids"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One copy of each document id (copies are identical in every field)."""
    return docs.dropDuplicates(["id"])


def enrich_events(events: DataFrame, venues: DataFrame, venue_rows: int | None = None,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach the name and state of each event's first venue; unknown venues give NULLs.

    Venue documents delivered more than once count once. The venues are broadcast when
    their measured count (``venue_rows``, at least the number of distinct venues) is within
    the bound; otherwise the join shuffles, and the partitions of popular venues are split
    by adaptive execution or, when its skew handling is off, salted (``salted_lookup``).
    """
    if venue_rows is None:
        venue_rows = venues.count()
    named = _one_name_each(venues, {"name": "venue_name", "En_Estado": "venue_state"}, venue_rows, max_broadcast_rows)
    left = events.select(F.col("id").alias("event_id"),
                         first_element("occurrences").getField("space").getField("id").alias("venue_id"))
    if venue_rows > max_broadcast_rows and not adaptive_skew_join(events.sparkSession):
        joined = salted_lookup(left, named, "venue_id", "__vid", ["venue_name", "venue_state"],
                               hot_keys(left, "venue_id"), how="left")
        return joined.select("event_id", "venue_id", "venue_name", "venue_state")
    return (left.join(named, left["venue_id"] == named["__vid"], "left")
            .select("event_id", "venue_id", "venue_name", "venue_state"))


def agenda(events: DataFrame, venues: DataFrame, venue_rows: int | None = None,
           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every occurrence of every event with its day, venue and owner, numbered from 1.

    Documents delivered more than once count once. Events without occurrences give no row.
    """
    once = distinct_documents(events.select("id", "occurrences", "owner"))
    o = F.col("_occurrence")
    listed = once.select("id", F.col("owner.name").alias("owner_name"),
                         F.posexplode("occurrences").alias("_place", "_occurrence")).select(
        F.col("id").alias("event_id"), (F.col("_place") + 1).alias("occurrence_no"),
        as_date(o["rule"]["startsOn"]).alias("starts_on"), o["space"]["id"].alias("venue_id"),
        o["space"]["En_Estado"].alias("state"), o["rule"]["description"].alias("schedule"), "owner_name")
    named = _one_name_each(venues, {"name": "venue_name"}, venue_rows, max_broadcast_rows)
    return listed.join(named, listed["venue_id"] == named["__vid"], "left").select(
        "event_id", "occurrence_no", "starts_on", "venue_id", "venue_name", "state", "schedule", "owner_name")


def _one_name_each(venues: DataFrame, columns: dict[str, str], venue_rows: int | None,
                   max_broadcast_rows: int) -> DataFrame:
    """One row for each venue id (``__vid``), to be joined on the right."""
    named = distinct_documents(venues.select("id", *columns)).select(
        F.col("id").alias("__vid"), *[F.col(c).alias(name) for c, name in columns.items()])
    # The raw row count bounds the distinct count and is read from file metadata.
    return settled(named, venues.count() if venue_rows is None else venue_rows, max_broadcast_rows)


def legacy_areas_text(docs: DataFrame) -> DataFrame:
    """The legacy text handling of areas: render ``[a, b]``, strip brackets, split on commas.

    Pieces keep their leading spaces and a label with a comma splits in two; this exists to
    reproduce older outputs, not as the recommended flattening (see ``flatten_venues``).
    """
    areas = F.col("terms.mus_area")
    text = strip_chars(bracketed_text(areas), "[]")
    return docs.select(F.col("id").alias("venue_id"), text.alias("areas_text"),
                       *[split_item(text, i).alias(f"area_{i + 1}") for i in range(3)])


def place_coordinate(c: str, limit: int) -> Column:
    """Degrees from text with a decimal comma or point; NULL beyond ``limit`` either way."""
    degrees = parse_decimal(c, 38, 20)
    return F.when(F.abs(degrees) <= limit, degrees)


def typed_places(docs: DataFrame) -> DataFrame:
    """One row per museum with numeric coordinates, in the types and order of ``PLACE_SCHEMA``."""
    named = distinct_documents(docs.select("id", "name", "En_Estado", "location")).select(
        F.col("id").alias("venue_id"), F.col("name").alias("venue_name"), F.col("En_Estado").alias("state"),
        place_coordinate("location.latitude", 90).alias("latitude"),
        place_coordinate("location.longitude", 180).alias("longitude"))
    return conform(named, PLACE_SCHEMA)


# ---------------------------------------------------------------- jobs


def publish_flat(spark: SparkSession, json_path: str, target_file: str, kind: str = "venues") -> DataFrame:
    """Read JSON documents with the declared nested schema, flatten them and publish one CSV.

    The flat rows are written in parallel first, and the named file is made from those.
    Returns them, so that readers do not depend on the single file.
    """
    if kind == "venues":
        flat, schema = flatten_venues(files.read_json(spark, json_path, VENUE_SCHEMA)), VENUE_TEXT_SCHEMA
    else:
        flat, schema = flatten_events(files.read_json(spark, json_path, EVENT_SCHEMA)), EVENT_TEXT_SCHEMA
    folder = new_folder(spark, f"flat_{kind}")
    flat.write.parquet(folder)
    rows = spark.read.schema(schema).parquet(folder)
    files.export_csv(rows, target_file)
    return rows


def _docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/venue_docs_raw.parquet")


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/venue_events_raw.parquet")


def export_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest value per column and row count of both flattened venue outputs."""
    return profile_tables({"venues": flatten_venues(_docs(spark, source_dir)),
                           "venue_events": flatten_events(_events(spark, source_dir))})


def enrich_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event with the name and state of its first venue."""
    return enrich_events(_events(spark, source_dir), _docs(spark, source_dir))


def agenda_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every occurrence of every event with its day and venue."""
    return agenda(_events(spark, source_dir), _docs(spark, source_dir))


def venue_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The venue ids of every occurrence of each event, as one array."""
    return venue_ids(_events(spark, source_dir))


def legacy_areas_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Museum areas in the legacy text form (bracketed, stripped, split on commas)."""
    return legacy_areas_text(_docs(spark, source_dir))


def typed_places_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Museums with numeric coordinates, for maps and distances."""
    return typed_places(_docs(spark, source_dir))


def document_structure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every path and type that occurs in the museum and event documents."""
    sources = {"venues": _docs(spark, source_dir), "events": _events(spark, source_dir)}
    found = [json_structure(docs.select(F.to_variant_object(F.struct("*")).alias("document")), "document")
             .select(F.lit(name).alias("source"), "*") for name, docs in sources.items()]
    return found[0].unionByName(found[1])


def distinct_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One copy of each museum document."""
    return distinct_documents(_docs(spark, source_dir))


def json_round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the museum documents as JSON lines into a fresh folder and read them back."""
    folder = new_folder(spark, "venues_json")
    files.write_json(_docs(spark, source_dir), folder)
    return files.read_json(spark, folder, VENUE_SCHEMA)
