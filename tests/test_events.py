"""Topic ingestion: recorded feeds against DuckDB, restarts, and publish-then-ingest jobs."""

from __future__ import annotations

import json

import pytest
from support import assert_same_bag, data_dir, duck_for
from pyspark.sql import functions as F

from tierline.plans import events, orders
from tierline.plans.common import new_lakehouse, new_run_dir, read_input
from tierline.sources.topics import publish_events, topic_stream_scan
from tierline.streaming.topic_ingest import RAW_TABLE, ingest_topic_raw, typed_records

FOLDERS = ["sf0.01", "odd"]
RAW_COLS = ["raw_json", "topic", "partition", "offset", "timestamp"]
TYPED_COLS = ["order_id", "item_id", "item_name", "price", "event_timestamp"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


def test_raw_ingest_matches_feed(spark, folder, duck):
    out = events.order_events_raw_ingest(spark, folder)
    assert out.columns == RAW_COLS + ["_ingestion_timestamp"]
    assert_same_bag(out, duck, events.ORDER_EVENTS_RAW_INGEST_SQL, RAW_COLS)
    assert out.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0


def test_typed_ingest_matches_feed(spark, folder, duck):
    out = events.order_events_typed_ingest(spark, folder)
    assert out.columns == TYPED_COLS + ["_ingest_timestamp"]
    assert_same_bag(out, duck, events.ORDER_EVENTS_TYPED_INGEST_SQL, TYPED_COLS)


def test_raw_ingest_restart_adds_nothing(spark):
    folder = data_dir("odd")
    lake = new_lakehouse(spark, "events")
    ckpt = new_run_dir(spark, "raw-restart") + "/checkpoint"
    ingest_topic_raw(events.recorded_topic(spark, folder, orders.TOPIC_KEYED), lake, ckpt)
    first = lake.table(RAW_TABLE).count()
    ingest_topic_raw(events.recorded_topic(spark, folder, orders.TOPIC_KEYED), lake, ckpt, trigger="once")
    lake.refresh(RAW_TABLE)
    assert lake.table(RAW_TABLE).count() == first > 0


def test_processing_time_trigger_runs_until_stopped(spark):
    folder = data_dir("odd")
    lake = new_lakehouse(spark, "events")
    ckpt = new_run_dir(spark, "raw-continuous") + "/checkpoint"
    query = ingest_topic_raw(events.recorded_topic(spark, folder, orders.TOPIC_KEYED), lake, ckpt, trigger="processingTime")
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    lake.refresh(RAW_TABLE)
    assert lake.table(RAW_TABLE).count() == read_input(spark, folder, "order_events").filter("topic = 'orders-keyed'").count()


def test_second_scenario_appends_without_touching_earlier_rows(spark):
    folder = data_dir("odd")
    details = read_input(spark, folder, "order_details")
    run = new_run_dir(spark, "keyed-scenarios")
    topic_dir = f"{run}/topic"
    lake = new_lakehouse(spark, "events")
    at = orders.DEFAULT_SEND_TIME
    publish_events(orders.keyed_events(details, at), orders.TOPIC_KEYED, at, path=topic_dir)
    ingest_topic_raw(topic_stream_scan(spark, orders.TOPIC_KEYED, path=topic_dir), lake, f"{run}/ckpt")
    before = sorted(map(tuple, lake.table(RAW_TABLE).select(*RAW_COLS).collect()))
    publish_events(orders.keyed_events(details, at, 200000, "PROMO10"), orders.TOPIC_KEYED, at, path=topic_dir)
    ingest_topic_raw(topic_stream_scan(spark, orders.TOPIC_KEYED, path=topic_dir), lake, f"{run}/ckpt")
    after = lake.table(RAW_TABLE)
    with_item = details.filter(F.col("item_id").isNotNull()).count()
    assert after.count() == 2 * with_item == 2 * len(before)
    kept = after.join(spark.createDataFrame(before, after.select(*RAW_COLS).schema), RAW_COLS, "left_semi").count()
    assert kept == len(before)
    assert after.groupBy("partition", "offset").count().filter("count > 1").count() == 0
    promo = after.filter(F.col("raw_json").contains("PROMO10")).count()
    assert promo == with_item


def test_keyed_job_payloads_equal_published_rows(spark):
    folder = data_dir("odd")
    bronze = events.order_events_keyed_job(spark, folder)
    published = orders.order_events_publish_keyed(spark, folder)
    parsed = bronze.select(F.from_json("raw_json", orders.KEYED_FIELDS).alias("e")).select("e.*")
    want = published.select("order_id", "item_id", "event_timestamp", "discount_code")
    assert parsed.exceptAll(want).count() == 0 and want.exceptAll(parsed).count() == 0
    assert {r.topic for r in bronze.select("topic").distinct().collect()} == {orders.TOPIC_KEYED}


def test_enriched_job_stores_every_published_record(spark):
    folder = data_dir("odd")
    bronze = events.order_events_enriched_job(spark, folder)
    lines = read_input(spark, folder, "order_details").filter(F.col("item_id").isNotNull()).count()
    assert bronze.count() == lines
    sample = bronze.filter(F.col("item_name").isNotNull()).first()
    assert sample.event_timestamp == "2026-12-01T00:00:00.000000+00:00"
    published = orders.order_events_publish_enriched(spark, folder)
    first = json.loads(published.first().value)
    assert set(first) == {"order_id", "item_id", "item_name", "price", "event_timestamp"}


@pytest.mark.parametrize(
    "query,sql",
    [
        (events.order_events_redeliveries, events.ORDER_EVENTS_REDELIVERIES_SQL),
        (events.order_events_lateness, events.ORDER_EVENTS_LATENESS_SQL),
    ],
)
def test_feed_quality_reports(spark, folder, duck, query, sql):
    assert_same_bag(query(spark, folder), duck, sql)


# Payloads made up for this test, deliberately damaged ones among them.
PAYLOADS = {
    '{"order_id":1,"item_name":5,"price":2}': (1, None, None, 2.0, None),
    '{"order_id":"1","item_id":2,"item_name":true,"price":"2.5","event_timestamp":{"at":1}}': (None, 2, None, None, None),
    ' {"order_id":1.5,"item_id":12345678901234567890,"price":1e3,"item_name":"é","more":[1]}\n': (None, None, "é", 1000.0, None),
    '{"order_id":null,"event_timestamp":""}': (None, None, None, None, ""),
    '{"order_id":1} xyz': (None,) * 5,
    '{"order_id":1},{"order_id":2}': (None,) * 5,
    '{"order_id":1}],[2': (None,) * 5,
    "{'order_id':1}": (None,) * 5,
    '{"order_id":1': (None,) * 5,
    '[{"order_id":1}]': (None,) * 5,
    "1": (None,) * 5,
    "": (None,) * 5,
    None: (None,) * 5,
}


def test_only_values_of_the_right_type_are_read(spark):
    records = spark.createDataFrame([(v,) for v in PAYLOADS], "value string")
    typed = typed_records(records.repartition(1)).drop("_ingest_timestamp")
    assert sorted(map(tuple, typed.collect()), key=repr) == sorted(PAYLOADS.values(), key=repr)
