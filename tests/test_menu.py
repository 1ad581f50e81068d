"""Menu history: DuckDB SQL, a brute-force fold of the incremental refresh, and laws."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from pathlib import Path

import pytest
from support import assert_same_bag, data_dir, duck_for, rows_of_spark
from pyspark.sql import functions as F

from tierline.operators import history as h
from tierline.plans import menu
from tierline.plans.common import new_lakehouse
from tierline.sources.history_tables import HistoryTable

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


@pytest.mark.parametrize(
    "query,sql",
    [
        (menu.menu_latest_updates, menu.MENU_LATEST_UPDATES_SQL),
        (menu.menu_history_replay, menu.MENU_HISTORY_REPLAY_SQL),
        (menu.menu_current_lookup, menu.MENU_CURRENT_LOOKUP_SQL),
        (menu.menu_change_classification, menu.MENU_CHANGE_CLASSIFICATION_SQL),
        (menu.menu_versions_to_open, menu.MENU_VERSIONS_TO_OPEN_SQL),
    ],
)
def test_menu_queries_match_duckdb(spark, folder, duck, query, sql):
    assert_same_bag(query(spark, folder), duck, sql)


def empty_history(spark):
    return spark.createDataFrame(
        [],
        "menu_item_id bigint, item_name string, price double, valid_from timestamp, valid_to timestamp, "
        "is_current boolean, _processed_timestamp timestamp",
    )


def fold_refresh(spark, snapshots, stepwise=False):
    """Apply snapshots one at a time, the way a scheduled refresh would."""
    hist = empty_history(spark)
    times = sorted(r[0] for r in snapshots.select("snapshot_at").distinct().collect())
    for t in times:
        updates = menu.snapshot_rows(snapshots, F.lit(t))
        if stepwise:
            hist = h.scd2_close_and_insert(hist, updates, t)
            hist = h.scd2_open_versions(hist, updates, t)
            hist = h.scd1_overwrite(hist, updates)
        else:
            hist = h.apply_scd(hist, updates, t)
        hist = hist.checkpoint(eager=True)
    return hist


def test_replay_equals_folded_refresh(spark):
    snapshots = spark.read.parquet(data_dir("odd") + "/menu_snapshots.parquet")
    assert rows_of_spark(menu.history(snapshots)) == rows_of_spark(fold_refresh(spark, snapshots))


def test_three_step_refresh_equals_one_step(spark):
    snapshots = spark.read.parquet(data_dir("sf0.001") + "/menu_snapshots.parquet")
    assert rows_of_spark(fold_refresh(spark, snapshots, stepwise=True)) == rows_of_spark(fold_refresh(spark, snapshots))


def test_history_laws(spark):
    snapshots = spark.read.parquet(data_dir("odd") + "/menu_snapshots.parquet")
    hist = menu.history(snapshots).checkpoint(eager=True)
    per_key = hist.groupBy("menu_item_id").agg(F.count_if("is_current").alias("cur"))
    assert per_key.filter("cur <> 1").count() == 0
    # versions of a key are contiguous: each valid_to is the next version's valid_from
    gaps = hist.alias("a").join(
        hist.alias("b"),
        (F.col("a.menu_item_id") == F.col("b.menu_item_id")) & (F.col("a.valid_to") == F.col("b.valid_from")),
        "left_anti",
    ).filter(F.col("valid_to").isNotNull())
    assert gaps.count() == 0
    # re-applying the last snapshot changes nothing
    last = menu.last_snapshot_time(snapshots)
    again = h.apply_scd(hist, menu.snapshot_rows(snapshots, last), last)
    assert rows_of_spark(again) == rows_of_spark(hist)


# The rows below are made up for this test: one key per case of the refresh rules.
T0 = dt.datetime(2026, 9, 1)
T1 = dt.datetime(2026, 9, 8)


def test_refresh_cases_by_hand(spark):
    hist = h.apply_scd(
        empty_history(spark),
        spark.createDataFrame(
            [(1, "a", 1.0), (2, "b", 2.0), (3, "c", 3.0), (4, "d", None), (5, None, 5.0), (6, "f", 6.0)],
            "menu_item_id bigint, item_name string, price double",
        ),
        T0,
    )
    updates = spark.createDataFrame(
        [(1, "a", 1.0), (2, "b", 2.5), (3, "C", 3.0), (4, "d", None), (5, "e", 5.0), (7, "g", None), (None, "x", 1.0)],
        "menu_item_id bigint, item_name string, price double",
    )
    out = {(r.menu_item_id, r.valid_from): r for r in h.apply_scd(hist, updates, T1).collect()}
    assert out[(1, T0)].is_current and out[(1, T0)].valid_to is None
    assert not out[(2, T0)].is_current and out[(2, T0)].valid_to == T1 and out[(2, T0)].item_name == "b"
    assert out[(2, T1)].is_current and out[(2, T1)].price == 2.5
    assert out[(3, T0)].item_name == "C" and out[(3, T0)].is_current
    assert out[(4, T0)].is_current and (4, T1) not in out
    assert out[(5, T0)].item_name == "e"
    assert out[(6, T0)].is_current
    assert out[(7, T1)].is_current and out[(7, T1)].price is None
    assert len(out) == 8


def test_change_summary_matches_duckdb(spark, folder, duck):
    assert_same_bag(menu.menu_change_summary(spark, folder), duck, menu.MENU_CHANGE_SUMMARY_SQL)


def test_change_summary_last_row_equals_classification(spark, folder):
    summary = menu.menu_change_summary(spark, folder).orderBy(F.desc("snapshot_at")).first()
    classes = {r.change_type: r["count"] for r in menu.menu_change_classification(spark, folder).groupBy("change_type").count().collect()}
    for change in ("new", "repriced", "renamed", "unchanged", "missing"):
        assert summary[f"{change}_count"] == classes.get(change, 0)


def test_refresh_with_empty_history_or_empty_snapshot(spark):
    updates_schema = "menu_item_id bigint, item_name string, price double"
    empty_updates = spark.createDataFrame([], updates_schema)
    assert h.apply_scd(empty_history(spark), empty_updates, T0).count() == 0
    hist = h.apply_scd(empty_history(spark), spark.createDataFrame([(1, "a", 1.0)], updates_schema), T0).checkpoint(eager=True)
    assert rows_of_spark(h.apply_scd(hist, empty_updates, T1)) == rows_of_spark(hist)  # nothing is deleted


def stored_files(lake, is_current):
    root = lake.table_dir(f"{menu.SILVER_MENU}_versions").removeprefix("file:")
    return {(str(p), p.stat().st_mtime_ns) for p in Path(root).rglob(f"is_current={is_current}/*.parquet")}


def test_a_stored_refresh_adds_only_what_it_closes(spark):
    snapshots = spark.read.parquet(data_dir("odd") + "/menu_snapshots.parquet")
    lake = new_lakehouse(spark, "menu")
    times = sorted(r[0] for r in snapshots.select("snapshot_at").distinct().collect())
    for t in times:
        before = stored_files(lake, "false")
        stored = menu.refresh_history(lake, menu.snapshot_rows(snapshots, F.lit(t)), t)
        assert before <= stored_files(lake, "false")
    want = rows_of_spark(menu.history(snapshots))
    assert rows_of_spark(stored) == want
    closed = stored_files(lake, "false")
    assert rows_of_spark(menu.refresh_history(lake, menu.snapshot_rows(snapshots, F.lit(times[-1])), times[-1])) == want
    assert stored_files(lake, "false") == closed


def test_a_failed_refresh_leaves_no_trace(spark, monkeypatch):
    lake = new_lakehouse(spark, "menu")
    rows = lambda *r: spark.createDataFrame(list(r), "menu_item_id bigint, item_name string, price double")
    menu.refresh_history(lake, rows((1, "a", 1.0), (2, "b", 1.0)), T0)
    with monkeypatch.context() as broken:
        broken.setattr(HistoryTable, "_show", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            menu.refresh_history(lake, rows((1, "a", 2.0)), T1)
    assert {(r.menu_item_id, r.price) for r in menu.silver_menu(lake).read().collect()} == {(1, 1.0), (2, 1.0)}
    after = menu.refresh_history(lake, rows((2, "b", 3.0)), T1).collect()
    assert {(r.menu_item_id, r.price, r.is_current) for r in after} == {(1, 1.0, True), (2, 1.0, False), (2, 3.0, True)}
    assert len(after) == 3


def test_only_the_updates_are_shuffled(spark):
    lake = new_lakehouse(spark, "menu")
    updates = spark.createDataFrame([(i, "a", 1.0) for i in range(100)], "menu_item_id bigint, item_name string, price double")
    menu.refresh_history(lake, updates, T0)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        h.next_versions(menu.silver_menu(lake).current(), updates.hint("merge"), T1).explain()
    assert "SortMergeJoin" in out.getvalue() and out.getvalue().count("Exchange") == 1
