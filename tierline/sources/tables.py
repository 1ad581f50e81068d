"""Catalog tables over Parquet folders.

A ``Lakehouse`` names one catalog database and the storage folder under which
its tables live. Every write of a whole table goes to a new version folder, and
the table is a view of its last version. Replacing the view is one step, also when
the columns change: readers find the table before it or after it, and always find
one. An overwrite is safe even when the new rows are computed from the table itself
(Spark refuses to overwrite a path it is reading), and a failed write never leaves
a half-written table. Old version folders are left in place for the owner to expire.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Lakehouse:
    """One catalog database whose tables are stored under ``root``."""

    spark: SparkSession
    root: str
    database: str

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{self.database}/{name}"

    def new_version_dir(self, name: str) -> str:
        return f"{self.table_dir(name)}/v-{uuid.uuid4().hex[:12]}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def refresh(self, name: str) -> None:
        """Drop cached file listings of a table whose folder was written outside the catalog."""
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return table_scan(self.spark, self.qualified(name))


def ensure_database(lake: Lakehouse) -> None:
    """Create the namespace if it is missing."""
    lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{lake.database}`")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table."""
    return spark.table(name)


def _show_version(lake: Lakehouse, name: str, path: str) -> None:
    """Let a table show the version stored at ``path``."""
    lake.spark.sql(f"CREATE OR REPLACE VIEW {lake.qualified(name)} TBLPROPERTIES ('location' = '{path}') AS SELECT * FROM parquet.`{path}`")


def overwrite_table(df: DataFrame, lake: Lakehouse, name: str) -> DataFrame:
    """Replace all rows (and the schema) of a table; reruns give the same table."""
    path = lake.new_version_dir(name)
    df.write.mode("errorifexists").parquet(path)
    ensure_database(lake)
    _show_version(lake, name, path)
    return lake.table(name)


def overwrite_replace_schema(df: DataFrame, lake: Lakehouse, name: str) -> DataFrame:
    """Replace the rows and the schema; for Parquet tables this is ``overwrite_table``."""
    return overwrite_table(df, lake, name)


def overwrite_merge_schema(df: DataFrame, lake: Lakehouse, name: str) -> DataFrame:
    """Replace the rows; the schema becomes the union of the old and the new.

    New columns come first in their own order; columns only the old table has
    follow and are NULL.
    """
    if lake.exists(name):
        old = lake.table(name).schema
        df = df.unionByName(lake.spark.createDataFrame([], old), allowMissingColumns=True)
    return overwrite_table(df, lake, name)


def ensure_table(lake: Lakehouse, name: str, schema: T.StructType | str) -> DataFrame:
    """Create an empty typed table if it is missing; existing data is kept."""
    ensure_database(lake)
    if not lake.exists(name):
        empty = lake.spark.createDataFrame([], schema)
        overwrite_table(empty, lake, name)
    return lake.table(name)


def insert_select(df: DataFrame, lake: Lakehouse, name: str) -> DataFrame:
    """Append rows to the last version of a table, matching columns by name."""
    columns = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in lake.table(name).schema.fields]
    location = lake.spark.sql(f"SHOW TBLPROPERTIES {lake.qualified(name)} ('location')").first()["value"]
    df.select(*columns).write.mode("append").parquet(location)
    return lake.table(name)


def register_external_table(lake: Lakehouse, name: str, path: str, schema: T.StructType | str, partition: str, values: Iterable[int] | None = None) -> DataFrame:
    """Expose the partitioned Parquet files under ``path`` as a table, and let it follow them as they grow.

    ``schema`` has all columns, the one that names the partitions included. A
    table that exists is kept: columns that it lacks are added to it, and the
    partitions ``values``, or without these all that are found under ``path``.
    """
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    ddl = lambda some: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in some)
    ensure_database(lake)
    table = lake.qualified(name)
    if not lake.exists(name):
        lake.spark.sql(f"CREATE TABLE {table} ({ddl(fields)}) USING parquet PARTITIONED BY (`{partition}`) LOCATION '{path}'")
    known = {c.lower() for c in lake.table(name).columns}
    if new := [f for f in fields if f.name.lower() not in known]:
        lake.spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({ddl(new)})")
    if values is None:
        lake.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    elif added := " ".join(f"PARTITION (`{partition}` = {v})" for v in values):
        lake.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
    lake.refresh(name)
    return lake.table(name)


def show_query(lake: Lakehouse, name: str, sql: str) -> DataFrame:
    """Let a table show what ``sql`` finds, in one step for its readers."""
    lake.spark.sql(f"CREATE OR REPLACE VIEW {lake.qualified(name)} AS {sql}")
    return lake.table(name)


def query_temp_view(df: DataFrame, view: str, sql: str, args: dict | None = None) -> DataFrame:
    """Make a frame queryable from SQL under ``view`` and run ``sql`` with bound parameters."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql, args=args or {})
