"""Shared helpers for plans: reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.session import checkpoint_root, new_database_name, new_run_dir, stored
from tierline.sources.tables import Lakehouse, ensure_database


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_lakehouse(spark: SparkSession, label: str) -> Lakehouse:
    """A fresh database with its storage under the session's checkpoint folder."""
    lake = Lakehouse(spark, f"{checkpoint_root(spark)}/lakehouse", new_database_name(label))
    ensure_database(lake)
    return lake


__all__ = ["read_input", "new_lakehouse", "new_run_dir", "stored"]
