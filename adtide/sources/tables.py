"""Loading the input tables and choosing work folders for written tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``; where that is unset, the
    warehouse folder takes its place.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return found or spark.conf.get("spark.sql.warehouse.dir")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/adtide/{purpose}/{uuid.uuid4().hex}"


def saved(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as a Parquet table and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
