"""Column-level DataFrame operators: rename, conform to a schema, flatten, conditional update."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns in one projection.

    Without a mapping, every space in a header becomes ``_`` and case is kept
    (``Item Type`` -> ``Item_Type``). Renames that would give two columns one name are rejected.
    """
    if mapping is None:
        mapping = {c: c.replace(" ", "_") for c in df.columns if " " in c}
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    final = [mapping.get(c, c) for c in df.columns]
    dupes = sorted({c for c in final if final.count(c) > 1})
    if dupes:
        raise ValueError(f"renaming would repeat column names: {dupes}")
    return df.withColumnsRenamed(dict(mapping))


def conform(df: DataFrame, schema: StructType, on_error: str = "null") -> DataFrame:
    """Cast each column named in ``schema`` to its type and drop every other column.

    ``on_error="null"`` turns values that do not cast into NULL; ``"raise"`` fails the job,
    whatever the session's ANSI setting.
    """
    if on_error not in ("null", "raise"):
        raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        cast = c.try_cast(field.dataType)
        if on_error == "raise":
            failure = F.raise_error(F.concat(F.lit(f"cannot cast {field.name}: "), c.cast("string")))
            cast = F.when(c.isNotNull() & cast.isNull(), failure).otherwise(cast)
        cols.append(cast.alias(field.name))
    return df.select(*cols)


def flatten(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Lift nested struct fields to top-level columns: ``{"latitude": "location.latitude"}``."""
    return df.select(*[F.col(path).alias(name) for name, path in paths.items()])


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rewrite columns on rows matching ``predicate`` and keep the other rows as they are."""
    return df.withColumns({name: F.when(predicate, value).otherwise(F.col(name))
                           for name, value in assignments.items()})
