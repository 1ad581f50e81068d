"""Priced order lines, revenue, price changes, baskets, hourly sales and code mismatches."""

import functools
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from support import assert_same_bag, data_dir, duck_for

from tierline.functions import event_instant
from tierline.plans import events, population, sales


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (sales.order_lines_at_order_price, sales.ORDER_LINES_AT_ORDER_PRICE_SQL),
        (sales.order_revenue_job, sales.ORDER_REVENUE_SQL),
        (sales.menu_price_change_effect, sales.MENU_PRICE_CHANGE_EFFECT_SQL),
        (sales.menu_items_ordered_together, sales.MENU_ITEMS_ORDERED_TOGETHER_SQL),
        (sales.sales_dashboard_job, sales.SALES_DASHBOARD_SQL),
        (sales.menu_price_index, sales.MENU_PRICE_INDEX_SQL),
        (events.order_events_silver_job, events.ORDER_EVENTS_SILVER_SQL),
        (events.order_event_price_audit, events.ORDER_EVENT_PRICE_AUDIT_SQL),
        (events.order_sales_hourly_stream, events.ORDER_SALES_HOURLY_SQL),
        (population.population_rank_history, population.POPULATION_RANK_HISTORY_SQL),
        (population.population_code_mismatches, population.POPULATION_CODE_MISMATCHES_SQL),
    ],
)
def test_matches_sql(spark, folder, query, sql):
    assert_same_bag(query(spark, data_dir(folder)), duck_for(data_dir(folder)), sql)


def test_a_line_at_the_moment_of_a_change_gets_the_new_price(spark):
    history = spark.createDataFrame(
        [(1, "Soup", 3.0, datetime(2026, 1, 1), datetime(2026, 1, 8)), (1, "Soup", 4.0, datetime(2026, 1, 8), None)],
        "menu_item_id long, item_name string, price double, valid_from timestamp, valid_to timestamp",
    )
    times = [datetime(2025, 12, 31), datetime(2026, 1, 7), datetime(2026, 1, 8), None]
    lines = spark.createDataFrame([(i, i, 1, t) for i, t in enumerate(times)], "order_details_id long, order_id long, item_id long, ordered_at timestamp")
    priced = sales.lines_at_order_price(lines, history)
    assert {r.order_id: r.price for r in priced.collect()} == {0: None, 1: 3.0, 2: 4.0, 3: None}
    effect = sales.price_change_effect(lines, history).first()
    assert (effect.old_price, effect.new_price, effect.lines_before, effect.lines_after) == (3.0, 4.0, 1, 1)


def test_event_instants_need_seconds_and_an_offset(spark):
    texts = ["2026-01-01T10:00:00Z", "2026-01-01T12:00:00.5+02:00", "2026-01-01T10:00:00", "2026-01-01T10:00Z", "2026-13-01T10:00:00Z", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(event_instant("t").alias("at")).collect()
    assert [r["at"] for r in rows] == [datetime(2026, 1, 1, 10), datetime(2026, 1, 1, 10, 0, 0, 500000), None, None, None, None, None]


def test_near_codes_differ_in_case_or_outer_white_space(spark):
    population_rows = spark.createDataFrame([("ABC", "A"), ("xyz\t", "X"), ("QQQ", "Q")], "CCA3 string, Country_Territory string")
    others = population.POPULATION_SCHEMA.fieldNames()
    full = population_rows.select(*[population_rows[c] if c in population_rows.columns else F.lit(None).cast(population.POPULATION_SCHEMA[c].dataType).alias(c) for c in others])
    countries = spark.createDataFrame([("abc ", None, None, None, []), ("XYZ", None, None, None, []), ("QQQ", None, None, None, [])], population.COUNTRY_SCHEMA)
    got = {(r.code, r.side, r.near_code) for r in population.code_mismatches(full, countries).collect()}
    assert got == {("ABC", "population", "abc "), ("abc ", "country", "ABC"), ("xyz\t", "population", "XYZ"), ("XYZ", "country", "xyz\t")}


def test_a_dashboard_without_lines_keeps_the_headline_row(spark):
    lines = spark.createDataFrame([], "order_id long, item_id long, ordered_at timestamp, price double")
    categories = spark.createDataFrame([(1, "Soups")], "menu_item_id long, category string")
    assert [tuple(r) for r in sales.sales_dashboard(lines, categories).collect()] == [("kpis", "All", 1, None, 0, 0, None)]


def test_the_index_moves_with_compared_items_only(spark):
    """Item 1 rises by half; item 2 is first listed later; item 3 is never ordered; item 4 has no usable price."""
    days = [datetime(2026, 1, d) for d in (1, 8, 15)]
    snapshots = spark.createDataFrame([(d,) for d in days], "snapshot_at timestamp")
    versions = [(1, 2.0, days[0], days[1]), (1, 3.0, days[1], None), (2, 50.0, days[1], None), (3, 1.0, days[0], days[2]), (3, 9.0, days[2], None), (4, float("nan"), days[0], None)]
    history = spark.createDataFrame([(i, "x", *v) for i, *v in versions], "menu_item_id long, item_name string, price double, valid_from timestamp, valid_to timestamp")
    lines = spark.createDataFrame([(1,), (1,), (2,), (4,)], "item_id long")
    got = [(r.item_count, r.change, r.price_index) for r in sales.price_index(snapshots, history, lines).orderBy("snapshot_at").collect()]
    assert got == [(0, 1.0, 100.0), (1, 1.5, 150.0), (2, 1.0, 150.0)]


def test_more_order_lines_take_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(sales, "spread_by_key", functools.partial(sales.spread_by_key, rows_per_task=50))
    times = spark.createDataFrame([(i, datetime(2026, 1, 1)) for i in range(100)], "order_id long, ordered_at timestamp")
    for rows in (200, 600):
        details = spark.createDataFrame([(i, i % 100, i % 7) for i in range(rows)], "order_details_id long, order_id long, item_id long")
        lines = sales.timed_lines(details, times)
        assert lines.count() == rows and lines.rdd.getNumPartitions() == rows // 50
