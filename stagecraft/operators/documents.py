"""The structure of JSON documents, found from the documents themselves.

Documents are VARIANT values: parsed JSON text (``parse_json``), or rows turned into objects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Levels of nesting that are followed; a deeper document fails the job instead of being cut.
DEEPEST = 64
_FOUND = "array<struct<path: string, type: string>>"
_OPEN = "array<struct<path: string, type: string, value: variant>>"
#: JSON types of the SQL types that a VARIANT value can have; all others are numbers.
_JSON_TYPES = {"VOID": "null", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "STRING": "string",
               "DATE": "string", "TIMESTAMP": "string", "BINARY": "string", "UUID": "string"}


def json_type(value: Column) -> Column:
    """The JSON type of a VARIANT value: array, boolean, null, number, object or string."""
    names = F.create_map(*[F.lit(name) for pair in _JSON_TYPES.items() for name in pair])
    return F.coalesce(names[F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)], F.lit("number"))


def _node(path: Column, value: Column) -> Column:
    """A value with its path and type. Finding the type reads all that lies below, so it is kept."""
    return F.struct(path.alias("path"), json_type(value).alias("type"), value.alias("value"))


def _members(node: Column) -> Column:
    """The nodes right below a node of a document."""
    value, path, kind = node["value"], node["path"], node["type"]
    members = F.transform(F.map_entries(value.cast("map<string, variant>")), lambda e: _node(
        F.concat(path, F.when(path == "", "").otherwise("."), e["key"]), e["value"]))
    elements = F.transform(value.cast("array<variant>"), lambda e: _node(F.concat(path, F.lit("[]")), e))
    return F.when(kind == "object", members).when(kind == "array", elements).otherwise(F.array().cast(_OPEN))


def json_structure(documents: DataFrame, document: str, deepest: int = DEEPEST) -> DataFrame:
    """Every path that occurs in the VARIANT column ``document``, with its types and values.

    A path joins member names by ``.``; ``[]`` stands for the elements of an array. Returns ``path``,
    ``json_types`` (in alphabetical order), ``value_count`` and ``null_count``. Documents are taken apart
    where they are read, in one pass; only counts are shuffled. NULL documents have no paths.
    """
    start = F.struct(F.array().cast(_FOUND).alias("found"), _members(_node(F.lit(""), F.col(document))).alias("open"))

    def descend(state: Column, _level: Column) -> Column:
        named = F.transform(state["open"], lambda n: F.struct(n["path"].alias("path"), n["type"].alias("type")))
        below = F.flatten(F.transform(state["open"], _members))
        return F.when(F.size(state["open"]) == 0, state).otherwise(
            F.struct(F.concat(state["found"], named).alias("found"), below.alias("open")))

    def whole(state: Column) -> Column:
        return F.when(F.size(state["open"]) == 0, state["found"]).otherwise(
            F.raise_error(F.lit(f"a document is nested deeper than {deepest} levels")).cast(_FOUND))

    found = F.aggregate(F.array_repeat(F.lit(0), deepest), start, descend, whole)
    values = documents.where(F.isnotnull(document)).select(F.inline(found))
    counts = values.groupBy("path", "type").agg(F.count("*").alias("n"))
    return counts.groupBy("path").agg(
        F.array_join(F.sort_array(F.collect_set("type")), ", ").alias("json_types"), F.sum("n").alias("value_count"),
        F.coalesce(F.sum(F.when(F.col("type") == "null", F.col("n"))), F.lit(0)).alias("null_count"))


def discovered_schema(documents: DataFrame, document: str) -> str:
    """A schema that fits all values of the VARIANT column ``document``, to read such JSON with.

    Members that are always null become text; members of several types stay VARIANT.
    """
    found = documents.agg(F.schema_of_variant_agg(document)).first()[0]
    return found.replace("OBJECT<", "STRUCT<").replace("VOID", "STRING")
