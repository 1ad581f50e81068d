"""Order reports, events, shard export and scenario batches."""

from __future__ import annotations

import glob
import json
import os

import pytest
from support import assert_same_bag, data_dir, duck_for
from pyspark.sql import functions as F

from tierline.operators.windows import assign_shards
from tierline.plans import orders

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
        (orders.order_lines_by_item_top10, orders.ORDER_LINES_BY_ITEM_TOP10_SQL),
        (orders.order_files_load_summary, orders.ORDER_FILES_LOAD_SUMMARY_SQL),
        (orders.order_events_publish_keyed, orders.ORDER_EVENTS_PUBLISH_KEYED_SQL),
        (orders.order_shard_export, orders.ORDER_SHARD_EXPORT_SQL),
    ],
)
def test_order_queries_match_duckdb(spark, folder, duck, query, sql):
    assert_same_bag(query(spark, folder), duck, sql)


def test_enriched_events_round_trip(spark, folder, duck):
    out = orders.order_events_publish_enriched(spark, folder)
    n = duck.execute("SELECT count(*) FROM order_details WHERE item_id IS NOT NULL").fetchone()[0]
    assert out.count() == n
    for r in out.limit(200).collect():
        payload = json.loads(r.value)
        assert list(payload) == ["order_id", "item_id", "item_name", "price", "event_timestamp"]
        assert payload["item_name"] == r.item_name and payload["price"] == r.price
    misses = out.filter(F.col("item_name").isNull() & F.col("price").isNull()).count()
    assert misses > 0  # unknown items keep explicit nulls


def test_keyed_scenario_carries_discount(spark):
    out = orders.order_events_publish_keyed(spark, data_dir("odd"), id_offset=200000, discount_code="PROMO10")
    r = out.first()
    payload = json.loads(r.value)
    assert payload["discount_code"] == "PROMO10" and int(r.key) == r.order_id == payload["order_id"]


# 23 rows in 5 shards: sizes 5, 5, 5, 4, 4 (made-up ids for this test)
def test_shard_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(23)], "id long")
    out = assign_shards(df, [F.col("id").asc()], 5, 2)
    sizes = {r.shard: r.c for r in out.groupBy("shard").agg(F.count("*").alias("c")).collect()}
    assert sizes == {0: 5, 1: 5, 2: 5, 3: 4, 4: 4}
    batches = {r.shard: r.batch_id for r in out.select("shard", "batch_id").distinct().collect()}
    assert batches == {0: 1, 1: 1, 2: 2, 3: 2, 4: 3}
    # contiguous: max id of a shard is below min id of the next
    bounds = sorted((r.shard, r.lo, r.hi) for r in out.groupBy("shard").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).collect())
    assert all(bounds[i][2] < bounds[i + 1][1] for i in range(4))


def test_fewer_rows_than_shards(spark):
    df = spark.createDataFrame([(i,) for i in range(3)], "id long")
    out = assign_shards(df, [F.col("id").asc()], 5, 2)
    assert sorted(r.shard for r in out.collect()) == [0, 1, 2]


def test_export_writes_one_file_per_shard(spark, tmp_path):
    rows = orders.shard_export_rows(spark.read.parquet(data_dir("sf0.001") + "/order_details.parquet"), shards=7, per_batch=3)
    orders.export_sharded_csv(rows, str(tmp_path)).collect()
    files = sorted(glob.glob(str(tmp_path) + "/batch_*/*.csv"))
    assert [os.path.relpath(f, tmp_path) for f in files][:3] == [
        "batch_001/order_details_0000.csv",
        "batch_001/order_details_0001.csv",
        "batch_001/order_details_0002.csv",
    ]
    assert len(files) == 7
    total = sum(len(open(f).read().splitlines()) - 1 for f in files)
    assert total == rows.count()
    assert open(files[0]).readline().strip() == orders.EXPORT_HEADER


@pytest.mark.parametrize("query,n,offset", [(orders.order_batch_reload, 20, 100000), (orders.order_batch_schema_change, 10, 200000)])
def test_scenario_batches(spark, duck, folder, query, n, offset):
    first = query(spark, folder)
    again = query(spark, folder)
    key = ["order_details_id", "order_id", "item_id"]
    assert sorted(first.select(*key).collect()) == sorted(again.select(*key).collect())
    assert first.count() == min(n, duck.execute("SELECT count(*) FROM order_details").fetchone()[0])
    back = first.withColumn("order_details_id", F.col("order_details_id") - offset).select(*key)
    source = spark.read.parquet(folder + "/order_details.parquet").select(*key)
    assert back.exceptAll(source).count() == 0  # a sub-bag of the source
    want = duck.execute(
        "SELECT 'batch_' || lpad(CAST(coalesce(max(TRY_CAST(regexp_extract(split_part(file_path, '/', -2), '^batch_([0-9]+)$', 1) AS BIGINT)) + 1, 1) AS VARCHAR), 3, '0') FROM landing_files"
    ).fetchone()[0]
    assert {r.batch_folder for r in first.collect()} == {want}
