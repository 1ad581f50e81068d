"""Sorting, top-k and positions.

Positions over a whole sorted frame are assigned without funnelling rows into
one task: the frame is range-partitioned, sorted and stored once, and each
partition adds the row count of the partitions before it to a local row index.
Only one small count per partition is aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.session import stored


def asc(c: str) -> Column:
    """Ascending, NULLs first (Spark's default)."""
    return F.col(c).asc_nulls_first()


def desc(c: str) -> Column:
    """Descending, NULLs last (Spark's default)."""
    return F.col(c).desc_nulls_last()


def sort_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Total sort; range-partitioned, so it scales with the data."""
    return df.orderBy(*order_by)


def with_positions(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based 64-bit position in ``order_by`` order to every row of ``df``.

    Rows that tie on every ordering column get consecutive positions in input
    order, so callers order by enough columns to make ties interchangeable.
    """
    cols = df.columns
    # A unique last sort key lets the range partitioner split a long run of rows
    # that are equal on every ordering column, instead of sorting it in one task.
    ordered = stored(
        df.withColumn("_tie", F.monotonically_increasing_id())
        .orderBy(*order_by, F.col("_tie"))
        .select(*[F.col(f"`{c}`") for c in cols], F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")),
        "positions",
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition of `ordered`: bounded by the partition count
    shifts = counts.select("_pid", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return ordered.join(F.broadcast(shifts), "_pid").select(
        (F.col("_mid") + F.col("_shift")).alias(name), *[F.col(f"`{c}`") for c in cols]
    )


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str | None = "position") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, with 1-based positions.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task, so the input is never fully sorted.
    """
    head = df.orderBy(*order_by).limit(k)
    if name is None:
        return head
    # numbering at most k rows: one small task
    return head.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias(name), *[F.col(f"`{c}`") for c in df.columns])


def top_k_per_group(df: DataFrame, group: str, order_by: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of each group, with positions from 1 within the group.

    Spark plans the rank filter as a per-task group limit before the shuffle,
    so a large group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)


def sort_sentinel_first(df: DataFrame, col: str, sentinel: str, name: str = "position") -> DataFrame:
    """Rows equal to ``sentinel`` first, then the rest ascending, with positions."""
    return with_positions(df, [F.when(F.col(col) == sentinel, 0).otherwise(1).asc(), asc(col)], name)


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, as a preview."""
    return df.limit(n)
