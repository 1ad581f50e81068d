"""Merging the small files of appended folders, between and after ingests."""

import pytest
from pyspark.sql import functions as F

from tierline.plans import order_files
from tierline.plans.common import new_lakehouse
from tierline.sources.compaction import BatchFolder
from tierline.streaming.sinks import BATCH_COLUMN, compact_appended, read_appended, write_batch_partition


def _land(root, names):
    folder = root / "in"
    folder.mkdir(exist_ok=True)
    for n in names:
        lines = "".join(f"{n * 100 + i},{i},{i % 7}.0\n" for i in range(50))
        (folder / f"{n}.csv").write_text("order_details_id,order_id,item_id\n" + lines)


def _rows(df):
    return sorted((r.order_details_id, r._source_file, r._ingest_timestamp) for r in df.collect())


@pytest.mark.parametrize("target", [1, 9_000, 10**9])
def test_ingest_goes_on_after_a_compaction(spark, tmp_path, target):
    lake = new_lakehouse(spark, "compaction")
    held = None
    for n in (0, 1):
        _land(tmp_path, range(n * 6, n * 6 + 6))
        ingest = order_files.order_file_ingest(spark, str(tmp_path / "in"), lake, str(tmp_path / "state"), max_files_per_trigger=1)
        before = order_files.run_order_file_ingest(ingest, lake)
        rows = _rows(before)
        assert len(rows) == 300 * (n + 1)
        held = order_files.compact_order_files(ingest, lake, target)
        assert _rows(held) == rows == _rows(before) == _rows(lake.table(order_files.BRONZE_ORDERS))
        sizes = sorted(r.length for r in ingest.folder.files().collect())
        assert len(sizes) == 1 or sum(sizes[:2]) >= target
        assert ingest.compact(target) == []
    assert held.select("data_file").distinct().count() == len(sizes)
    assert len(sizes) == {1: 12, 10**9: 1}.get(target, len(sizes)) <= 12
    assert ingest.read_bronze().select(BATCH_COLUMN).distinct().count() == 12


def _appended(spark, path, batches):
    for n in batches:
        write_batch_partition(spark.range(n * 10, n * 10 + 10), path, n)


def test_a_replayed_batch_adds_nothing_and_new_columns_are_kept(spark, tmp_path):
    path = str(tmp_path / "out")
    _appended(spark, path, range(4))
    write_batch_partition(spark.range(40, 50).withColumn("code", F.lit("x")), path, 4)
    assert compact_appended(spark, path) == [-1]
    _appended(spark, path, [2, 5])
    rows = read_appended(spark, path)
    assert sorted(r.id for r in rows.collect()) == list(range(60))
    assert rows.filter("code = 'x'").count() == 10
    assert {r[0] for r in rows.select(BATCH_COLUMN).distinct().collect()} == set(range(6))
    assert compact_appended(spark, path) == [-2] and read_appended(spark, path).count() == 60


def test_what_an_interrupted_compaction_left_is_never_read(spark, tmp_path):
    path = str(tmp_path / "out")
    _appended(spark, path, range(3))
    write_batch_partition(spark.range(30), path, -1)  # complete, but not yet noted as a replacement
    assert read_appended(spark, path).count() == 30
    assert compact_appended(spark, path) == [-2]
    assert read_appended(spark, path).count() == 30
    assert BatchFolder(spark, path, BATCH_COLUMN).files().count() == 1


def test_unfinished_batches_stay_as_they_are(spark, tmp_path):
    path = str(tmp_path / "out")
    _appended(spark, path, range(3))
    folder = BatchFolder(spark, path, BATCH_COLUMN)
    rows = spark.read.schema("id long, _merged_batch long, _ingest_batch long").parquet(path)
    folder.compact(rows, complete=spark.createDataFrame([(0,), (1,)], "batch_id long"))
    assert {r[BATCH_COLUMN] for r in folder.files().collect()} == {-1, 2}
