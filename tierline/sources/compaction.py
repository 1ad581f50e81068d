"""Folders that a stream appends to, and the merging of their many small files into few large ones.

Each micro-batch is a partition of its own, named by its batch id. A compaction
writes the rows of several partitions anew as one partition with a negative
number, then notes in the folder's layout log which partitions it replaces. That
note is one small file: readers see the old partitions before it and the new one
after it, so they find each row once at any time. A replaced partition is never
read again, so a micro-batch that is replayed after its compaction adds nothing.

Files that are large enough are never written again. Replaced partitions are left in
place, since readers may still use them, for the owner to expire. Run one
compaction of a folder at a time; streams may append meanwhile.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tierline.sources.storage import Storage, write_small_file

# The micro-batch that brought a row of a merged partition; NULL elsewhere.
MERGED_BATCH = "_merged_batch"
TARGET_BYTES = 128 * 2**20
# Merged files are planned this much larger than the target, as merged rows compress better.
HEADROOM = 1.25
LAYOUT_SCHEMA = "version long, replaced array<long>"


def _ranges(numbers: Iterable[int]) -> list[tuple[int, int]]:
    """Whole numbers as first and last of each run without a gap."""
    out: list[tuple[int, int]] = []
    for n in sorted(set(numbers)):
        if out and out[-1][1] == n - 1:
            out[-1] = (out[-1][0], n)
        else:
            out.append((n, n))
    return out


@dataclass(frozen=True)
class BatchFolder:
    """A Parquet folder with one partition ``column=<batch id>`` for each micro-batch."""

    spark: SparkSession
    path: str
    column: str

    def _layout(self) -> tuple[int, set[int]]:
        """Number of the last compaction and all partitions replaced so far."""
        try:
            log = self.spark.read.schema(LAYOUT_SCHEMA).json(f"{self.path}/_layout").collect()
        except AnalysisException:
            log = []
        return max((r["version"] for r in log), default=0), {n for r in log for n in r["replaced"]}

    def live(self) -> str:
        """SQL condition on the partition column that holds for the partitions to read."""
        last, replaced = self._layout()
        gone = "".join(f" AND NOT `{self.column}` BETWEEN {a} AND {b}" for a, b in _ranges(replaced))
        return f"`{self.column}` >= {-last}{gone}"

    def files(self) -> DataFrame:
        """The data files to read: ``path``, ``length`` in bytes and partition."""
        found = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.path)
        partition = F.regexp_extract("path", f"/{self.column}=(-?[0-9]+)/", 1).cast("long").alias(self.column)
        return found.select("path", "length", partition).where(self.live())

    def compact(self, rows: DataFrame, target_bytes: int = TARGET_BYTES, complete: DataFrame | None = None) -> list[int]:
        """Merge small files until no two of them together are smaller than ``target_bytes``; returns the partitions written.

        ``rows`` reads the whole folder, with the columns ``MERGED_BATCH`` and the
        partition. Only the batch ids in ``complete``, a frame of one column, take
        part; without it all do.
        """
        written = []
        # Every pass leaves fewer files below the target, so this ends.
        while short := self._short_partitions(target_bytes, complete):
            written.append(self._merge(rows, short, target_bytes))
        return written

    def _short_partitions(self, target_bytes: int, complete: DataFrame | None) -> dict[int, int]:
        """Partitions with a file that is too small beside the smallest one, and their bytes; none if no two files are."""
        files = self.files()
        if complete is not None:
            ids = complete.toDF(self.column).distinct().withColumn("complete", F.lit(True))
            files = files.join(ids, self.column, "left").where((F.col(self.column) < 0) | F.col("complete"))
        smallest = [r["length"] for r in files.orderBy("length").limit(2).collect()]
        if len(smallest) < 2 or sum(smallest) >= target_bytes:
            return {}
        sizes = files.groupBy(self.column).agg(F.min("length").alias("least"), F.sum("length").alias("bytes"))
        return {r[self.column]: r["bytes"] for r in sizes.where(F.col("least") < target_bytes - smallest[0]).collect()}

    def _merge(self, rows: DataFrame, partitions: dict[int, int], target_bytes: int) -> int:
        storage = Storage(self.spark, self.path)
        numbers = [int(name.split("=")[1]) for name in storage.folder_names(self.path) if name.startswith(f"{self.column}=")]
        last = self._layout()[0]
        # Partitions that an interrupted compaction left behind are passed over for good.
        abandoned = [n for n in numbers if n < -last]
        version = 1 - min([-last, *abandoned])
        merged = rows.where(F.col(self.column).isin(list(partitions))).withColumn(MERGED_BATCH, F.coalesce(MERGED_BATCH, self.column)).drop(self.column)
        planned = lambda size: max(1, int(size / (HEADROOM * target_bytes)))
        count = planned(sum(partitions.values()))
        with storage.hidden_folder(self.path) as hidden:
            merged.repartition(count).write.parquet(f"{hidden}/{count}")
            while count > 1:
                found = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{hidden}/{count}")
                least, size = found.agg(F.min("length"), F.sum("length")).first()
                if least >= target_bytes:
                    break
                fewer = min(count - 1, planned(size))
                self.spark.read.parquet(f"{hidden}/{count}").repartition(fewer).write.parquet(f"{hidden}/{fewer}")
                count = fewer
            storage.put_in_place(f"{hidden}/{count}", f"{self.path}/{self.column}={-version}")
        record = {"version": version, "replaced": [*partitions, *abandoned]}
        storage.make_folder(f"{self.path}/_layout")
        write_small_file(self.spark, f"{self.path}/_layout/{version:010d}.json", json.dumps(record) + "\n")
        return -version
