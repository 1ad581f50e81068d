"""Queries answer from the input as it is now, in one file or in a folder of part files."""

from __future__ import annotations

import os
import shutil

import pytest
from support import data_dir

from tierline.plans import events, orders, reports
from tierline.sources.files import csv_scan_declared, csv_scan_inferred


@pytest.mark.parametrize("query", [reports.report_kpis_query, orders.order_lines_by_item_top10])
def test_replaced_input_gives_a_new_answer(spark, tmp_path, query):
    folder = tmp_path / "data"
    shutil.copytree(data_dir("odd"), folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    before = query(spark, str(folder)).collect()
    for name in os.listdir(folder):
        shutil.copyfile(os.path.join(data_dir("sf0.001"), name), folder / name)
    after = query(spark, str(folder)).collect()
    assert after != before
    assert after == query(spark, data_dir("sf0.001")).collect()


def test_topic_is_read_from_a_folder_of_part_files(spark, tmp_path):
    spark.read.parquet(f"{data_dir('sf0.001')}/order_events.parquet").repartition(3).write.parquet(f"{tmp_path}/order_events.parquet")
    for ingest in (events.order_events_raw_ingest, events.order_events_typed_ingest):
        rows = ingest(spark, str(tmp_path)).count()
        assert rows == ingest(spark, data_dir("sf0.001")).count() > 0


def test_quoted_csv_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('text,n\n"say ""hi"", ok",1\n"two\nlines",2\n')
    want = [('say "hi", ok', 1), ("two\nlines", 2)]
    assert [tuple(r) for r in csv_scan_declared(spark, str(tmp_path), "text string, n int").collect()] == want
    assert [tuple(r) for r in csv_scan_inferred(spark, str(tmp_path)).collect()] == want


def test_report_takes_a_continent(spark):
    everywhere, asia, nowhere = (reports.report_country_detail_query(spark, data_dir("odd"), c).count() for c in ("All", "Asia", "Atlantis"))
    assert everywhere > asia > 0 == nowhere
