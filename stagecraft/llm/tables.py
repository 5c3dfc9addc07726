"""Intermediate tables in the shared folder, which outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..workspace import new_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint location and read it back."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
