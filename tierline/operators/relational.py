"""Projections, filters and row stamps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions import simple_lower


def project(df: DataFrame, keep: Sequence[str | Column], drop: Iterable[str] = ()) -> DataFrame:
    """Select (and alias) columns, then drop any listed names."""
    out = df.select(*keep)
    dropped = list(drop)
    return out.drop(*dropped) if dropped else out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns from a dictionary in one projection."""
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient: bool = False) -> DataFrame:
    """Cast columns to target types; ``lenient`` turns unreadable values into NULL."""
    return df.withColumns({c: (F.col(c).try_cast(t) if lenient else F.col(c).cast(t)) for c, t in types.items()})


def drop_null_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row when any listed column is NULL; empty strings stay."""
    return df.dropna(subset=list(cols))


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Filter with SQL three-valued logic: a NULL predicate drops the row."""
    return df.filter(predicate)


def filter_all_or_value(df: DataFrame, col: str, value: str | None, all_value: str = "All") -> DataFrame:
    """Keep every row for the ``all_value`` option, otherwise rows equal to ``value``.

    The choice is made on the parameter, before planning, so the ``All`` case
    carries no filter at all and a specific value becomes a pushed-down equality.
    """
    if value == all_value:
        return df
    return df.filter(F.col(col) == F.lit(value))


def search_columns(df: DataFrame, cols: Sequence[str], term: str) -> DataFrame:
    """Rows where ``term`` is a substring of any listed column, ignoring case.

    Both sides are lower-cased by Unicode simple case mapping; NULL columns never
    match; there is no trimming or accent folding.
    """
    needle = simple_lower(F.lit(term))
    cond = None
    for c in cols:
        hit = F.coalesce(simple_lower(F.col(c)).contains(needle), F.lit(False))
        cond = hit if cond is None else (cond | hit)
    return df.filter(cond)


def stamp_ingestion(df: DataFrame, col: str, at=None) -> DataFrame:
    """Add the processing time: one value per query or micro-batch, or a given ``at``."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(col, value)


def stamp_provenance(df: DataFrame, batch_id: Column | int, source: str, at) -> DataFrame:
    """Add ``batch_id``, ``source_file`` and ``created_at`` columns."""
    batch = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    return df.withColumns(
        {
            "batch_id": batch.cast("int"),
            "source_file": F.lit(source),
            "created_at": F.lit(at).cast("timestamp"),
        }
    )


def rekey_and_tag(df: DataFrame, key: str, offset: int, tag_col: str | None = None, tag: str | None = None) -> DataFrame:
    """Shift an id by ``offset``; add a constant tag column only when a tag is given."""
    out = df.withColumn(key, F.col(key) + F.lit(offset))
    if tag is not None and tag_col is not None:
        out = out.withColumn(tag_col, F.lit(tag))
    return out


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by position (``UNION ALL``)."""
    first, *rest = frames
    for f in rest:
        first = first.union(f)
    return first


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Remove full-row duplicates, optionally after projecting to ``cols``."""
    return (df.select(*cols) if cols else df).dropDuplicates()


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Spread rows round-robin over the session's cores when ``df`` has fewer partitions.

    For per-row work (such as encoding payloads) right after reading an input
    stored as one unsplittable block. An input with at least as many
    partitions as cores, as any large input has, is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def spread_by_key(df: DataFrame, key: str, rows: int, rows_per_task: int = 200_000) -> DataFrame:
    """``df`` dealt by ``key`` over as many tasks as ``rows`` need, so that larger tables make more tasks and not larger ones.

    Groupings that include the key, and joins on it with a frame spread for the
    same number of rows, then need no other shuffle.
    """
    return df.repartition(max(1, -(-rows // rows_per_task)), key)
