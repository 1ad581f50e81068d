"""Stored dimension history that a refresh adds to, without writing closed versions again.

All versions lie in one table, in partitions by the refresh that wrote them and by
whether they were current then. A refresh writes the current versions anew and,
beside them, only those that it closes. A view shows the current versions of the
last refresh and the closed ones of all. Replacing the view ends the refresh, in
one step: readers see the history before it or after it.

The versions are bucketed by key, so a refresh joins them with its updates
without shuffling the history.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.sources.tables import Lakehouse, ensure_database

_REFRESH = "_refresh"
_LAST = "last_refresh"


@dataclass(frozen=True)
class HistoryTable:
    """The history called ``name``; its columns are those of ``schema``, with ``key`` and ``is_current`` among them.

    One refresh may run at a time. A refresh that failed leaves versions that no
    view shows, and the next one takes them out of the table.
    """

    lake: Lakehouse
    name: str
    schema: str
    key: str

    @property
    def versions(self) -> str:
        return f"{self.name}_versions"

    @property
    def columns(self) -> list[str]:
        return T.StructType.fromDDL(self.schema).fieldNames()

    def read(self) -> DataFrame:
        """All versions; the history is created, empty, if it is missing."""
        if not self.lake.exists(self.name):
            self._create()
        return self.lake.table(self.name)

    def current(self) -> DataFrame:
        """The current versions alone, read from their own partition in buckets."""
        self.read()
        return self.lake.table(self.versions).where((F.col(_REFRESH) == self._last_refresh()) & F.col("is_current")).select(*self.columns)

    def refresh(self, next_versions: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the current versions by ``next_versions(current)``: those current from now on, and those closed by it."""
        current = self.current()
        self._forget_unfinished()
        return self._add(next_versions(current))

    def _create(self) -> None:
        spark = self.lake.spark
        ensure_database(self.lake)
        stored = [f"`{f.name}` {f.dataType.simpleString()}" for f in T.StructType.fromDDL(self.schema).fields if f.name != "is_current"]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.lake.qualified(self.versions)} ({', '.join(stored)}, {_REFRESH} BIGINT, is_current BOOLEAN) USING parquet "
            f"PARTITIONED BY ({_REFRESH}, is_current) CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) "
            f"INTO {spark.conf.get('spark.sql.shuffle.partitions')} BUCKETS LOCATION '{self.lake.table_dir(self.versions)}'"
        )
        self._show(0)

    def _add(self, versions: DataFrame) -> DataFrame:
        refresh = max(time.time_ns() // 1000, self._last_refresh() + 1)
        stored = [F.col(f"`{c}`") for c in self.columns if c != "is_current"]
        versions.select(*stored, F.lit(refresh).alias(_REFRESH), "is_current").write.insertInto(self.lake.qualified(self.versions))
        self._show(refresh)
        return self.read()

    def _show(self, refresh: int) -> None:
        columns = ", ".join(f"`{c}`" for c in self.columns)
        self.lake.spark.sql(
            f"CREATE OR REPLACE VIEW {self.lake.qualified(self.name)} TBLPROPERTIES ('{_LAST}' = '{refresh}') AS "
            f"SELECT {columns} FROM {self.lake.qualified(self.versions)} WHERE {_REFRESH} = {refresh} OR ({_REFRESH} < {refresh} AND NOT is_current)"
        )

    def _last_refresh(self) -> int:
        return int(self.lake.spark.sql(f"SHOW TBLPROPERTIES {self.lake.qualified(self.name)} ('{_LAST}')").first()["value"])

    def _forget_unfinished(self) -> None:
        """Take out what a failed refresh wrote: the partitions after the last refresh that the view shows."""
        table, last = self.lake.qualified(self.versions), self._last_refresh()
        for (partition,) in self.lake.spark.sql(f"SHOW PARTITIONS {table}").collect():
            refresh, is_current = (part.split("=")[1] for part in partition.split("/"))
            if int(refresh) > last:
                self.lake.spark.sql(f"ALTER TABLE {table} DROP PARTITION ({_REFRESH} = {refresh}, is_current = {is_current})")
