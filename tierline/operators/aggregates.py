"""Aggregations.

All of them are plain ``groupBy``/``agg`` plans, so Spark aggregates partially
on the map side before any shuffle; a hot group is reduced to one row per task
before it moves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_totals(df: DataFrame, group: str, measure: str, counted: str, total_name: str, count_name: str) -> DataFrame:
    """64-bit sum of ``measure`` and count of non-NULL ``counted`` per group (NULL group included)."""
    return df.groupBy(group).agg(
        F.sum(measure).cast("bigint").alias(total_name),
        F.count(counted).cast("bigint").alias(count_name),
    )


def arg_max(label: str, measure: str) -> Column:
    """Label of the row with the largest measure; ties go to the greatest label.

    Rows with a NULL measure take no part, so the result is NULL when every
    measure is NULL.
    """
    m = F.col(measure)
    return F.max_by(F.col(label), F.when(m.isNotNull(), F.struct(m, F.col(label))))


def global_summary(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """One ungrouped row of aggregates; with no input rows, NULLs and zero counts."""
    return df.agg(*[e.alias(n) for n, e in exprs.items()])


def count_distinct(col: str) -> Column:
    """Exact distinct count of non-NULL values."""
    return F.count_distinct(F.col(col))


def row_counts(frames: Mapping[str, DataFrame], name_col: str = "table_name", count_col: str = "row_count") -> DataFrame:
    """Row count of each named frame, as one small table."""
    parts = [f.agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).select(F.lit(n).alias(name_col), count_col) for n, f in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def facet_counts(df: DataFrame, col: str | None, predicate: Column) -> DataFrame:
    """Per value of ``col`` (or over all rows when ``col`` is None): rows, and rows satisfying ``predicate``.

    A NULL predicate counts as false.
    """
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("option_rows"),
        F.count_if(F.coalesce(predicate, F.lit(False))).cast("bigint").alias("matching_rows"),
    ]
    return df.groupBy(col).agg(*aggs) if col else df.agg(*aggs)


def reaggregate(df: DataFrame, dims: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Second-level 64-bit ``SUM`` of measures by zero or more dimensions."""
    aggs = [F.sum(m).cast("bigint").alias(m) for m in measures]
    return df.groupBy(*dims).agg(*aggs) if dims else df.agg(*aggs)
