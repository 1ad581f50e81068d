"""Joins.

Broadcasting is only ever decided by a measured row count of the small side
(``broadcast_if_small``). Beyond the limit the join stays a shuffle join, where
adaptive query execution splits skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.session import stored

# Largest lookup side broadcast to every task: a row limit and an estimated size limit.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 << 20


def estimated_row_bytes(df: DataFrame) -> Column:
    """Per-row size estimate: text and binary by their length, other values at 8 bytes."""
    sizes = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    return total


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> tuple[DataFrame, bool]:
    """Return ``df`` marked for broadcast when its measured size is within both limits.

    The side is stored first, so the join reuses the measured rows instead of
    computing them again. Past either limit it is returned unmarked, for a
    shuffle join.
    """
    materialised = stored(df, "lookup")
    measured = materialised.agg(F.count(F.lit(1)).alias("n"), F.sum(estimated_row_bytes(materialised)).alias("b")).first()
    if measured["n"] <= max_rows and (measured["b"] or 0) <= max_bytes:
        return F.broadcast(materialised), True
    return materialised, False


def enrich_left(
    df: DataFrame,
    other: DataFrame,
    left_key: str,
    right_key: str,
    cols: Sequence[str],
    left_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Left equi-join on differently named keys; unmatched rows get NULLs in ``cols``.

    A left row matching k right rows yields k rows, as in SQL.
    """
    left = df.alias("_l")
    right = other.alias("_r")
    keep = [F.col(f"_l.`{c}`") for c in (left_cols or df.columns)]
    return left.join(right, F.col(f"_l.`{left_key}`") == F.col(f"_r.`{right_key}`"), "left").select(
        *keep, *[F.col(f"_r.`{c}`") for c in cols]
    )


def attach_group_totals(
    df: DataFrame,
    totals: DataFrame,
    group: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join per-group totals back onto every detail row, key column first.

    A NULL group never matches, so its rows get NULL totals. The totals have one
    row per group; they are broadcast when their measured size allows, which
    avoids shuffling the detail rows on a low-cardinality key.
    """
    small, _ = broadcast_if_small(totals, max_broadcast_rows)
    return df.join(small, on=[group], how="left")


def lookup_enrich(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    cols: Sequence[str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add dimension attributes to each fact row; a miss gives NULLs.

    ``dim`` must hold at most one row per ``dim_key``. It is broadcast when its
    measured size allows; otherwise a shuffle join runs, with skewed fact keys
    split by adaptive execution.
    """
    small, _ = broadcast_if_small(dim.select(F.col(dim_key).alias("_lookup_key"), *cols), max_broadcast_rows)
    joined = facts.join(small, F.col(fact_key) == F.col("_lookup_key"), "left")
    return joined.drop("_lookup_key")


def null_safe_match(left: str, right: str, cols: Sequence[str]) -> Column:
    """Conjunction of NULL-safe equalities between two aliased frames."""
    cond = None
    for c in cols:
        eq = F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`"))
        cond = eq if cond is None else cond & eq
    return cond


def anti_join_current(source: DataFrame, target: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Source rows with no target row of equal key and NULL-safe equal tracked values."""
    s = source.alias("_s")
    t = target.select(*keys, *tracked).alias("_t")
    cond = None
    for k in keys:
        eq = F.col(f"_s.`{k}`") == F.col(f"_t.`{k}`")
        cond = eq if cond is None else cond & eq
    cond = cond & null_safe_match("_s", "_t", tracked)
    return s.join(t, cond, "left_anti")
