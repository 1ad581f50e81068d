"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import new_run_dir


class Scratch:
    """Parquet tables of one run, in a new folder under ``spark.checkpoint.dir``.

    Writing a table and reading it back cuts lineage, so the loss of an
    executor never repeats the work before it, and a later step reads only the
    columns it needs. The tables stay until the shared folder is cleared,
    because results are read lazily from them.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._folder, self._tables = spark, new_run_dir(spark, label), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self._folder}/{self._tables:03d}"
        df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_small(self, df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
        """Keep a table of a few fixed-width columns, marked for broadcast while it has few rows.

        Past ``max_rows`` it is left to a shuffle join.
        """
        table = self.keep(df)
        return F.broadcast(table) if table.count() <= max_rows else table
