"""Slowly changing dimension history without row-level updates.

A history table has one row per version of a key: the key, the overwritten
attribute (type 1: changed in place on the current row), the tracked attribute
(type 2: a change closes the current version and opens a new one), a validity
interval ``[valid_from, valid_to)``, ``is_current`` and ``_processed_timestamp``.

Two ways to compute it are provided, and they agree:

- ``next_versions`` applies one snapshot of updates to the current rows by one
  full outer join. This is the incremental refresh, run once per snapshot; closed
  versions take no part in it. ``apply_scd`` returns them too.
- ``replay_history`` rebuilds the whole history from every snapshot at once.
  Because each applied snapshot leaves the current tracked value equal to the
  snapshot's value, a new version opens exactly where a key's tracked value
  differs (NULL-safe) from its value in the key's previous snapshot, and a
  version's final name is the one in its last snapshot. That turns the
  sequential replay into window functions partitioned by key.

Comparisons are NULL-safe: a NULL price equals a NULL price and differs from
any number; a NULL key is never stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.joins import anti_join_current
from tierline.operators.windows import latest_per_key

HISTORY_TAIL = ["valid_from", "valid_to", "is_current", "_processed_timestamp"]


def history_columns(key: str, overwritten: str, tracked: str) -> list[str]:
    return [key, overwritten, tracked, *HISTORY_TAIL]


def _ts(at: datetime | str | Column) -> Column:
    return at.cast("timestamp") if isinstance(at, Column) else F.lit(at).cast("timestamp")


def _row(names: Sequence[str], values: Sequence[Column]) -> Column:
    return F.struct(*[v.alias(n) for n, v in zip(names, values)])


def _open_versions(rows: DataFrame, when: Column, key: str, overwritten: str, tracked: str) -> DataFrame:
    """New current versions of ``rows``, valid and processed from ``when``."""
    return rows.select(
        key,
        overwritten,
        tracked,
        when.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        when.alias("_processed_timestamp"),
    )


def classify_changes(current: DataFrame, source: DataFrame, key: str, tracked: str, overwritten: str) -> DataFrame:
    """Match source rows to current rows by key: new, missing, repriced, renamed or unchanged.

    ``repriced`` wins over a simultaneous rename. Old values come from the
    current rows, new values from the source.
    """
    c = current.select(key, overwritten, tracked).alias("c")
    s = source.dropna(subset=[key]).select(key, overwritten, tracked).alias("s")
    j = c.join(s, F.col(f"c.{key}") == F.col(f"s.{key}"), "full_outer")
    in_c = F.col(f"c.{key}").isNotNull()
    in_s = F.col(f"s.{key}").isNotNull()
    change = (
        F.when(~in_c, F.lit("new"))
        .when(~in_s, F.lit("missing"))
        .when(~F.col(f"c.{tracked}").eqNullSafe(F.col(f"s.{tracked}")), F.lit("repriced"))
        .when(~F.col(f"c.{overwritten}").eqNullSafe(F.col(f"s.{overwritten}")), F.lit("renamed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"c.{key}")).alias(key),
        change.alias("change_type"),
        F.col(f"c.{overwritten}").alias(f"old_{overwritten}"),
        F.col(f"c.{tracked}").alias(f"old_{tracked}"),
        F.col(f"s.{overwritten}").alias(f"new_{overwritten}"),
        F.col(f"s.{tracked}").alias(f"new_{tracked}"),
    )


def next_versions(
    current: DataFrame,
    updates: DataFrame,
    at: datetime | str | Column,
    key: str = "menu_item_id",
    tracked: str = "price",
    overwritten: str = "item_name",
) -> DataFrame:
    """What becomes of the current rows of a history when one snapshot of updates is applied at time ``at``.

    ``updates`` holds at most one row per key. Per key: no current row inserts
    a version; a changed tracked value closes the current row (keeping its
    name and processing time) and opens a new one; a changed name only
    overwrites the current row's name; keys absent from the updates stay.
    """
    names = history_columns(key, overwritten, tracked)
    when = _ts(at)
    src = updates.dropna(subset=[key]).select(key, overwritten, tracked)
    j = current.alias("t").join(src.alias("s"), F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")

    def t(c: str) -> Column:
        return F.col(f"t.{c}")

    def s(c: str) -> Column:
        return F.col(f"s.{c}")

    null_ts = F.lit(None).cast("timestamp")
    kept = _row(names, [t(key), t(overwritten), t(tracked), t("valid_from"), t("valid_to"), t("is_current"), t("_processed_timestamp")])
    closing = _row(names, [t(key), t(overwritten), t(tracked), t("valid_from"), when, F.lit(False), t("_processed_timestamp")])
    renamed = _row(names, [t(key), s(overwritten), t(tracked), t("valid_from"), t("valid_to"), t("is_current"), t("_processed_timestamp")])
    opened = _row(names, [s(key), s(overwritten), s(tracked), when, null_ts, F.lit(True), when])
    rows = (
        F.when(s(key).isNull(), F.array(kept))
        .when(t(key).isNull(), F.array(opened))
        .when(~t(tracked).eqNullSafe(s(tracked)), F.array(closing, opened))
        .when(~t(overwritten).eqNullSafe(s(overwritten)), F.array(renamed))
        .otherwise(F.array(kept))
    )
    return j.select(F.inline(rows))


def apply_scd(
    history: DataFrame,
    updates: DataFrame,
    at: datetime | str | Column,
    key: str = "menu_item_id",
    tracked: str = "price",
    overwritten: str = "item_name",
) -> DataFrame:
    """The next history after applying one snapshot of updates at time ``at``: ``next_versions`` and all closed ones."""
    closed = history.filter(~F.coalesce(F.col("is_current"), F.lit(False))).select(*history_columns(key, overwritten, tracked))
    return next_versions(history.filter(F.col("is_current")), updates, at, key, tracked, overwritten).unionByName(closed)


def scd2_close_and_insert(
    history: DataFrame, updates: DataFrame, at, key="menu_item_id", tracked="price", overwritten="item_name"
) -> DataFrame:
    """First step of a refresh: close current rows whose tracked value changed and insert unseen keys."""
    names = history_columns(key, overwritten, tracked)
    when = _ts(at)
    current = history.filter(F.col("is_current"))
    src = updates.dropna(subset=[key]).select(key, overwritten, tracked)
    changed = current.alias("t").join(src.alias("s"), F.col(f"t.{key}") == F.col(f"s.{key}"), "left").select(
        *[F.col(f"t.{c}") for c in names], F.col(f"s.{tracked}").alias("_new"), F.col(f"s.{key}").isNotNull().alias("_seen")
    )
    close = F.col("_seen") & ~F.col(tracked).eqNullSafe(F.col("_new"))
    updated = changed.select(
        key,
        overwritten,
        tracked,
        "valid_from",
        F.when(close, when).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(close, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        "_processed_timestamp",
    )
    inserted = _open_versions(src.join(current.select(key), key, "left_anti"), when, key, overwritten, tracked)
    closed = history.filter(~F.coalesce(F.col("is_current"), F.lit(False))).select(*names)
    return updated.unionByName(inserted).unionByName(closed)


def scd2_open_versions(
    history: DataFrame, updates: DataFrame, at, key="menu_item_id", tracked="price", overwritten="item_name"
) -> DataFrame:
    """Second step: open a current version for each update lacking a current row at its tracked value."""
    when = _ts(at)
    src = updates.dropna(subset=[key]).select(key, overwritten, tracked)
    missing = anti_join_current(src, history.filter(F.col("is_current")), [key], [tracked])
    opened = _open_versions(missing, when, key, overwritten, tracked)
    return history.select(*history_columns(key, overwritten, tracked)).unionByName(opened)


def scd1_overwrite(history: DataFrame, updates: DataFrame, key="menu_item_id", tracked="price", overwritten="item_name") -> DataFrame:
    """Third step: overwrite the name on the current row only, where the tracked value is unchanged."""
    names = history_columns(key, overwritten, tracked)
    src = updates.dropna(subset=[key]).select(
        key, F.col(overwritten).alias("_name"), F.col(tracked).alias("_tracked"), F.lit(True).alias("_matched")
    )
    j = history.join(src, key, "left")
    hit = F.col("is_current") & F.coalesce(F.col("_matched"), F.lit(False)) & F.col(tracked).eqNullSafe(F.col("_tracked"))
    return j.withColumn(overwritten, F.when(hit, F.col("_name")).otherwise(F.col(overwritten))).select(*names)


def replay_history(
    snapshots: DataFrame,
    time_col: str,
    tie_cols: Sequence[str],
    key: str = "menu_item_id",
    tracked: str = "price",
    overwritten: str = "item_name",
) -> DataFrame:
    """Whole history from applying every snapshot in ``time_col`` order to an empty history.

    Each snapshot contributes one row per non-NULL key: the one greatest in
    ``tie_cols``. Equal to folding ``apply_scd`` over the snapshots with
    ``at`` = the snapshot time.
    """
    names = history_columns(key, overwritten, tracked)
    per_snapshot = latest_per_key(snapshots.select(key, time_col, *tie_cols, overwritten, tracked), [key, time_col], list(tie_cols))
    by_time = Window.partitionBy(key).orderBy(time_col)
    starts = per_snapshot.select(
        key,
        time_col,
        overwritten,
        tracked,
        F.when(F.row_number().over(by_time) == 1, F.lit(1))
        .when(~F.col(tracked).eqNullSafe(F.lag(tracked).over(by_time)), F.lit(1))
        .otherwise(F.lit(0))
        .alias("_start"),
    )
    runs = starts.withColumn("_run", F.sum("_start").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = runs.groupBy(key, "_run").agg(
        F.min(time_col).alias("valid_from"),
        F.max_by(F.col(overwritten), F.col(time_col)).alias(overwritten),
        F.max_by(F.col(tracked), F.col(time_col)).alias(tracked),
    )
    by_run = Window.partitionBy(key).orderBy("_run")
    nxt = F.lead("valid_from").over(by_run)
    return versions.select(
        key,
        overwritten,
        tracked,
        F.col("valid_from").cast("timestamp").alias("valid_from"),
        nxt.cast("timestamp").alias("valid_to"),
        nxt.isNull().alias("is_current"),
        F.col("valid_from").cast("timestamp").alias("_processed_timestamp"),
    ).select(*names)
