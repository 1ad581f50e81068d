"""Stream sinks that write each micro-batch to its own partition of a Parquet folder.

Overwriting the partition of a batch id makes a micro-batch replayed after a
failure replace its own output, and since every batch writes its own files,
a batch may bring new columns; readers merge the schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.sources.compaction import MERGED_BATCH, TARGET_BYTES, BatchFolder
from tierline.streaming.triggers import AVAILABLE_NOW, run_with_trigger

BATCH_COLUMN = "_ingest_batch"


def write_batch_partition(df: DataFrame, path: str, batch_id: int, column: str = BATCH_COLUMN) -> None:
    """Write ``df`` as the partition ``column=batch_id`` of ``path``, replacing any earlier attempt."""
    # Spark puts numbers into the code it compiles, but not text: as text, all batches share that code.
    (
        df.withColumn(column, F.lit(str(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def stream_append_path(rows: DataFrame, path: str, checkpoint: str, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Append a stream to a Parquet folder, one partition per micro-batch, accepting new columns."""
    writer = rows.writeStream.foreachBatch(lambda df, batch_id: write_batch_partition(df, path, batch_id)).option(
        "checkpointLocation", checkpoint
    )
    return run_with_trigger(writer, trigger)


def _appended_rows(spark, path: str) -> DataFrame:
    rows = spark.read.option("mergeSchema", True).parquet(path)
    return rows if MERGED_BATCH in rows.columns else rows.withColumn(MERGED_BATCH, F.lit(None).cast("long"))


def read_appended(spark, path: str) -> DataFrame:
    """Everything appended under ``path``, with the columns of all batches merged."""
    live = BatchFolder(spark, path, BATCH_COLUMN).live()
    rows = _appended_rows(spark, path).where(live)
    return rows.withColumn(BATCH_COLUMN, F.coalesce(MERGED_BATCH, BATCH_COLUMN)).drop(MERGED_BATCH)


def compact_appended(spark, path: str, target_bytes: int = TARGET_BYTES) -> list[int]:
    """Merge the small files appended under ``path``; returns the partitions written."""
    return BatchFolder(spark, path, BATCH_COLUMN).compact(_appended_rows(spark, path), target_bytes)
