"""Restaurant menu: bronze reload of landed snapshot files and the silver history.

Menu files land as weekly full snapshots. Bronze is reloaded from all files
with the file path and one load time. Silver keeps the dimension history:
a price change opens a new version (type 2), a name change overwrites the
current version's name (type 1), nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.operators.history import classify_changes, next_versions, replay_history
from tierline.operators.joins import anti_join_current, broadcast_if_small
from tierline.operators.relational import stamp_ingestion
from tierline.operators.windows import latest_per_key
from tierline.plans.common import new_lakehouse, read_input
from tierline.sources.files import csv_scan_declared
from tierline.sources.history_tables import HistoryTable
from tierline.sources.tables import Lakehouse, overwrite_merge_schema

# Declared schema of a menu CSV file, bound by position.
MENU_SCHEMA = "menu_item_id bigint, item_name string, category string, price double"

KEY = "menu_item_id"
TRACKED = "price"
OVERWRITTEN = "item_name"
SNAPSHOT_TIME = "snapshot_at"
# Within one snapshot time, the row of the greatest file, then the greatest line, wins.
TIE_BREAK = ["source_file", "line_no"]

BRONZE_MENU = "brz_menu_items"
SILVER_MENU = "slv_menu_items"
HISTORY_SCHEMA = (
    "menu_item_id bigint, item_name string, price double, "
    "valid_from timestamp, valid_to timestamp, is_current boolean, _processed_timestamp timestamp"
)


def bronze_snapshot(spark: SparkSession, path: str, lake: Lakehouse, at: datetime | None = None, table: str = BRONZE_MENU) -> DataFrame:
    """Reload every menu CSV file under ``path`` into the bronze table.

    Values are kept exactly as written; ``_source_file`` is the full file path
    and ``_ingestion_timestamp`` one load time for all rows. Columns the table
    already has but the files lack are kept, as NULL.
    """
    rows = csv_scan_declared(spark, path, MENU_SCHEMA, source_path_col="_source_file")
    rows = stamp_ingestion(rows, "_ingestion_timestamp", at)
    return overwrite_merge_schema(rows, lake, table)


def latest_updates(snapshots: DataFrame, columns: Sequence[str] = (OVERWRITTEN, TRACKED)) -> DataFrame:
    """Newest listed row per menu item across all snapshots: the change set of a refresh."""
    needed = snapshots.select(KEY, SNAPSHOT_TIME, *TIE_BREAK, *columns)
    return latest_per_key(needed, [KEY], [SNAPSHOT_TIME, *TIE_BREAK]).select(KEY, *columns)


def snapshot_rows(snapshots: DataFrame, at: Column) -> DataFrame:
    """One row per key of the snapshot taken at ``at``."""
    rows = snapshots.filter(F.col(SNAPSHOT_TIME) == at).select(KEY, *TIE_BREAK, OVERWRITTEN, TRACKED)
    return latest_per_key(rows, [KEY], TIE_BREAK).select(KEY, OVERWRITTEN, TRACKED)


def history(snapshots: DataFrame) -> DataFrame:
    """Full dimension history from replaying every snapshot in time order."""
    return replay_history(snapshots, SNAPSHOT_TIME, TIE_BREAK, KEY, TRACKED, OVERWRITTEN)


def last_snapshot_time(snapshots: DataFrame) -> Column:
    """Time of the last snapshot, as a scalar subquery."""
    return snapshots.agg(F.max(SNAPSHOT_TIME)).scalar()


def current_rows(hist: DataFrame) -> DataFrame:
    return hist.filter(F.col("is_current"))


def silver_menu(lake: Lakehouse, table: str = SILVER_MENU) -> HistoryTable:
    """The stored menu history."""
    return HistoryTable(lake, table, HISTORY_SCHEMA, KEY)


def refresh_history(lake: Lakehouse, updates: DataFrame, at: datetime | Column, table: str = SILVER_MENU) -> DataFrame:
    """Apply one snapshot of updates to the stored history; versions closed before are not written again."""
    return silver_menu(lake, table).refresh(lambda current: next_versions(current, updates, at, KEY, TRACKED, OVERWRITTEN))


def refresh_from_bronze(lake: Lakehouse, bronze: str = BRONZE_MENU, table: str = SILVER_MENU) -> DataFrame:
    """Apply the stored bronze snapshot to the stored history at its load time; the history is created if missing.

    Bronze rows carry no line number, so of the rows of one item the greatest
    file wins, then the greatest price and name. Repeating a refresh changes nothing.
    """
    rows = lake.table(bronze)
    order = ["_source_file", TRACKED, OVERWRITTEN]
    updates = latest_per_key(rows.select(KEY, *order), [KEY], order).select(KEY, OVERWRITTEN, TRACKED)
    return refresh_history(lake, updates, rows.agg(F.max("_ingestion_timestamp")).scalar(), table)


def with_menu_version(rows: DataFrame, menu_history: DataFrame, at: str) -> DataFrame:
    """Left-join the menu version of each row's ``item_id`` that was valid at its time ``at``.

    Adds ``item_name``, ``price`` and ``valid_from``, NULL when no version fits.
    Versions of an item do not overlap, so a row meets at most one. The menu
    history is broadcast when its measured size allows.
    """
    versions, _ = broadcast_if_small(menu_history.select(KEY, OVERWRITTEN, TRACKED, "valid_from", "valid_to"))
    valid = (F.col("valid_from") <= F.col(at)) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    return rows.join(versions, (F.col("item_id") == F.col(KEY)) & valid, "left").drop(KEY, "valid_to")


def change_classification(snapshots: DataFrame) -> DataFrame:
    """Each key of the last snapshot or of the current history, classified against the other."""
    last_at = last_snapshot_time(snapshots)
    source = snapshot_rows(snapshots, last_at)
    current = current_rows(history(snapshots.filter(F.col(SNAPSHOT_TIME) < last_at)))
    return classify_changes(current, source, KEY, TRACKED, OVERWRITTEN).withColumnsRenamed(
        {f"old_{OVERWRITTEN}": "old_name", f"new_{OVERWRITTEN}": "new_name"}
    )


def versions_to_open(snapshots: DataFrame) -> DataFrame:
    """Last-snapshot rows with no current history row of equal key and price."""
    last_at = last_snapshot_time(snapshots)
    source = snapshot_rows(snapshots, last_at)
    current = current_rows(history(snapshots.filter(F.col(SNAPSHOT_TIME) < last_at)))
    return anti_join_current(source, current, [KEY], [TRACKED]).select(KEY, OVERWRITTEN, TRACKED)


def change_summary(snapshots: DataFrame) -> DataFrame:
    """Per snapshot time: items new, repriced, renamed, unchanged and missing against the history before it.

    After a snapshot is applied, a key's current price and name are the ones
    it had in its last listing, so each listing compares with the key's
    previous listing (window partitioned by key). Missing items are those
    listed before but not in this snapshot: the running count of new items up
    to the previous snapshot minus the items listed again. That last step runs
    over one row per snapshot time.
    """
    per = latest_per_key(snapshots.select(KEY, SNAPSHOT_TIME, *TIE_BREAK, OVERWRITTEN, TRACKED), [KEY, SNAPSHOT_TIME], TIE_BREAK)
    by_key = Window.partitionBy(KEY).orderBy(SNAPSHOT_TIME)
    change = (
        F.when(F.row_number().over(by_key) == 1, F.lit("new"))
        .when(~F.col(TRACKED).eqNullSafe(F.lag(TRACKED).over(by_key)), F.lit("repriced"))
        .when(~F.col(OVERWRITTEN).eqNullSafe(F.lag(OVERWRITTEN).over(by_key)), F.lit("renamed"))
        .otherwise(F.lit("unchanged"))
    )
    marked = per.select(SNAPSHOT_TIME, change.alias("change"))
    counts = marked.groupBy(SNAPSHOT_TIME).agg(
        *[F.count_if(F.col("change") == c).cast("bigint").alias(f"{c}_count") for c in ("new", "repriced", "renamed", "unchanged")]
    )
    # one row per snapshot time: a bounded, unpartitioned running sum
    earlier = Window.orderBy(SNAPSHOT_TIME).rowsBetween(Window.unboundedPreceding, -1)
    known_before = F.coalesce(F.sum("new_count").over(earlier), F.lit(0))
    listed_again = F.col("repriced_count") + F.col("renamed_count") + F.col("unchanged_count")
    return counts.select(
        SNAPSHOT_TIME,
        "new_count",
        "repriced_count",
        "renamed_count",
        "unchanged_count",
        (known_before - listed_again).cast("bigint").alias("missing_count"),
    )


# ---------------------------------------------------------------- queries over a data folder


def menu_latest_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_updates(read_input(spark, data_dir, "menu_snapshots"))


def menu_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver history from every snapshot, store it, then re-apply the last snapshot.

    Re-applying the last snapshot through the incremental refresh must leave
    the stored history unchanged; the job stores that result, so a broken
    refresh shows up in the table.
    """
    snapshots = read_input(spark, data_dir, "menu_snapshots")
    lake = new_lakehouse(spark, "menu")
    silver_menu(lake).refresh(lambda _: history(snapshots))
    last_at = last_snapshot_time(snapshots)
    return refresh_history(lake, snapshot_rows(snapshots, last_at), last_at)


def menu_current_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = history(read_input(spark, data_dir, "menu_snapshots"))
    return current_rows(hist).select(KEY, OVERWRITTEN, TRACKED, "valid_from")


def menu_change_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_classification(read_input(spark, data_dir, "menu_snapshots"))


def menu_versions_to_open(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions_to_open(read_input(spark, data_dir, "menu_snapshots"))


def menu_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_summary(read_input(spark, data_dir, "menu_snapshots"))


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by tests

MENU_LATEST_UPDATES_SQL = """
SELECT menu_item_id, item_name, price FROM menu_snapshots WHERE menu_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY menu_item_id ORDER BY snapshot_at DESC, source_file DESC, line_no DESC) = 1
"""


def _history_sql(where: str) -> str:
    return f"""
WITH per AS (
  SELECT menu_item_id, snapshot_at, item_name, price FROM menu_snapshots
  WHERE menu_item_id IS NOT NULL AND {where}
  QUALIFY row_number() OVER (PARTITION BY menu_item_id, snapshot_at ORDER BY source_file DESC, line_no DESC) = 1),
marked AS (
  SELECT *, CASE WHEN lag(price) OVER w IS NOT DISTINCT FROM price AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS s
  FROM per WINDOW w AS (PARTITION BY menu_item_id ORDER BY snapshot_at)),
runs AS (
  SELECT *, sum(s) OVER (PARTITION BY menu_item_id ORDER BY snapshot_at ROWS UNBOUNDED PRECEDING) AS run FROM marked),
versions AS (
  SELECT menu_item_id, run, min(snapshot_at) AS valid_from, arg_max_null(item_name, snapshot_at) AS item_name,
         arg_max_null(price, snapshot_at) AS price
  FROM (SELECT * FROM runs) GROUP BY menu_item_id, run)
SELECT menu_item_id, item_name, price, valid_from,
       lead(valid_from) OVER (PARTITION BY menu_item_id ORDER BY run) AS valid_to,
       lead(valid_from) OVER (PARTITION BY menu_item_id ORDER BY run) IS NULL AS is_current,
       valid_from AS _processed_timestamp
FROM versions
"""


MENU_HISTORY_REPLAY_SQL = _history_sql("TRUE")

MENU_CURRENT_LOOKUP_SQL = f"""
SELECT menu_item_id, item_name, price, valid_from FROM ({MENU_HISTORY_REPLAY_SQL}) h WHERE is_current
"""

_LAST_SNAPSHOT_SQL = """
SELECT menu_item_id, item_name, price FROM menu_snapshots
WHERE menu_item_id IS NOT NULL AND snapshot_at = (SELECT max(snapshot_at) FROM menu_snapshots)
QUALIFY row_number() OVER (PARTITION BY menu_item_id ORDER BY source_file DESC, line_no DESC) = 1
"""

_EARLIER_CURRENT_SQL = (
    "SELECT * FROM ("
    + _history_sql("snapshot_at < (SELECT max(snapshot_at) FROM menu_snapshots)")
    + ") h WHERE is_current"
)

MENU_CHANGE_CLASSIFICATION_SQL = f"""
WITH s AS ({_LAST_SNAPSHOT_SQL}), c AS ({_EARLIER_CURRENT_SQL})
SELECT coalesce(s.menu_item_id, c.menu_item_id) AS menu_item_id,
       CASE WHEN c.menu_item_id IS NULL THEN 'new'
            WHEN s.menu_item_id IS NULL THEN 'missing'
            WHEN c.price IS DISTINCT FROM s.price THEN 'repriced'
            WHEN c.item_name IS DISTINCT FROM s.item_name THEN 'renamed'
            ELSE 'unchanged' END AS change_type,
       c.item_name AS old_name, c.price AS old_price, s.item_name AS new_name, s.price AS new_price
FROM c FULL OUTER JOIN s ON c.menu_item_id = s.menu_item_id
"""

MENU_VERSIONS_TO_OPEN_SQL = f"""
WITH s AS ({_LAST_SNAPSHOT_SQL}), c AS ({_EARLIER_CURRENT_SQL})
SELECT s.menu_item_id, s.item_name, s.price FROM s
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.menu_item_id = s.menu_item_id AND c.price IS NOT DISTINCT FROM s.price)
"""

MENU_CHANGE_SUMMARY_SQL = """
WITH per AS (
  SELECT menu_item_id, snapshot_at, item_name, price FROM menu_snapshots WHERE menu_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY menu_item_id, snapshot_at ORDER BY source_file DESC, line_no DESC) = 1),
m AS (
  SELECT snapshot_at,
         CASE WHEN row_number() OVER w = 1 THEN 'new'
              WHEN price IS DISTINCT FROM lag(price) OVER w THEN 'repriced'
              WHEN item_name IS DISTINCT FROM lag(item_name) OVER w THEN 'renamed'
              ELSE 'unchanged' END AS change
  FROM per WINDOW w AS (PARTITION BY menu_item_id ORDER BY snapshot_at)),
c AS (
  SELECT snapshot_at, count_if(change = 'new') AS new_count, count_if(change = 'repriced') AS repriced_count,
         count_if(change = 'renamed') AS renamed_count, count_if(change = 'unchanged') AS unchanged_count
  FROM m GROUP BY snapshot_at)
SELECT snapshot_at, CAST(new_count AS BIGINT) AS new_count, CAST(repriced_count AS BIGINT) AS repriced_count,
       CAST(renamed_count AS BIGINT) AS renamed_count, CAST(unchanged_count AS BIGINT) AS unchanged_count,
       CAST(coalesce(sum(new_count) OVER (ORDER BY snapshot_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            - (repriced_count + renamed_count + unchanged_count) AS BIGINT) AS missing_count
FROM c
"""
