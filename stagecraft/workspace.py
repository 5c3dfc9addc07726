"""Shared working folders and databases for jobs that write tables.

Jobs that materialise intermediate data or write targets take a folder under the
cluster's shared checkpoint location (``spark.checkpoint.dir``), never a machine-local
temporary folder, so that any executor can read what another one wrote and a lost
executor does not lose data.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    When neither is set, a folder under the session's warehouse directory (where managed
    tables live, so shared by the cluster) becomes the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_stagecraft_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_context_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, private folder path under the shared checkpoint root."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{checkpoint_root(spark)}/stagecraft/{safe}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create a private database whose managed tables live in a fresh shared folder."""
    safe = re.sub(r"[^a-z0-9_]+", "_", label.lower())
    name = f"{safe}_{uuid.uuid4().hex[:10]}"
    location = new_folder(spark, f"db_{safe}")
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{location}'")
    return name
