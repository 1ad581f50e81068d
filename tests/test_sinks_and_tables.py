"""Table helpers, stream sinks and numbered batches on small made-up rows."""

from __future__ import annotations

import os
import threading

from pyspark.sql import functions as F

from tierline.functions import encode_events, parse_json
from tierline.plans.common import new_lakehouse, new_run_dir
from tierline.plans.orders import append_numbered_batch
from tierline.sources.files import file_stream_scan, write_named_text_files
from tierline.sources.storage import Storage, write_small_file
from tierline.sources.tables import ensure_table, insert_select, overwrite_merge_schema, overwrite_table, query_temp_view
from tierline.streaming.sinks import read_appended, stream_append_path
from tierline.streaming.triggers import run_with_trigger


def test_tables_create_append_and_query(spark):
    lake = new_lakehouse(spark, "tables")
    ensure_table(lake, "t", "id bigint, name string")
    ensure_table(lake, "t", "id bigint, name string")  # existing table kept
    insert_select(spark.createDataFrame([("a", 1)], "name string, id bigint"), lake, "t")  # by name
    assert [tuple(r) for r in lake.table("t").collect()] == [(1, "a")]
    out = query_temp_view(lake.table("t"), "t_view", "SELECT id + :n AS x FROM t_view", {"n": 10})
    assert out.first().x == 11
    # an overwrite reading its own table is safe: it writes a new version
    again = overwrite_table(lake.table("t").withColumn("id", F.col("id") * 2), lake, "t")
    assert [tuple(r) for r in again.collect()] == [(2, "a")]
    merged = overwrite_merge_schema(spark.createDataFrame([(5,)], "id bigint"), lake, "t")
    assert merged.columns == ["id", "name"] and [tuple(r) for r in merged.collect()] == [(5, None)]


def test_file_stream_reads_nested_folders(spark, tmp_path):
    for folder, rows in [("batch_001", "1,a\n2,b\n"), ("batch_002", "3,c\n")]:
        write_small_file(spark, str(tmp_path / "in" / folder / "f.csv"), "id,name\n" + rows)
    stream = file_stream_scan(spark, str(tmp_path / "in"), "id int, name string")
    writer = stream.writeStream.format("memory").queryName("nested_files").option("checkpointLocation", str(tmp_path / "ck"))
    run_with_trigger(writer)
    assert sorted(r.id for r in spark.table("nested_files").collect()) == [1, 2, 3]


def test_stream_append_path_accepts_new_columns_and_resumes(spark, tmp_path):
    landing = tmp_path / "in"
    write_small_file(spark, str(landing / "a.json"), '{"id": 1}\n')
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = spark.readStream.schema("id long, code string").json(str(landing))
    stream_append_path(stream.select("id"), out, ck)
    write_small_file(spark, str(landing / "b.json"), '{"id": 2, "code": "X"}\n')
    stream_append_path(spark.readStream.schema("id long, code string").json(str(landing)), out, ck)
    rows = sorted((r.id, r.code) for r in read_appended(spark, out).collect())
    assert rows == [(1, None), (2, "X")]


def test_append_numbered_batch_takes_the_next_number(spark):
    root = new_run_dir(spark, "numbered")
    rows = spark.createDataFrame([(1, 10, 5)], "order_details_id long, order_id long, item_id long")
    first = append_numbered_batch(rows, root, "extra")
    assert {r.batch_folder for r in first.collect()} == {"batch_001"}
    local = root.split(":", 1)[1] if root.startswith("file:") else root
    os.makedirs(os.path.join(local, "batch_tmp"))
    os.makedirs(os.path.join(local, "batch_009"))
    second = append_numbered_batch(rows, root, "extra")
    assert {r.batch_folder for r in second.collect()} == {"batch_010"}
    with open(os.path.join(local, "batch_010", "extra.csv")) as f:
        assert f.read().splitlines() == ["order_details_id,order_id,item_id", "1,10,5"]


def test_encode_then_parse_round_trips(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, 3.5, None)], "id long, price double, code string")
    encoded = encode_events(df, ["id", "price"], optional="code", key_col="id", explicit_nulls=True)
    values = [r.value for r in encoded.orderBy("key").collect()]
    assert values == ['{"id":1,"price":null,"code":"x"}', '{"id":2,"price":3.5}']
    back = parse_json(encoded, "value", "id long, price double, code string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_file_ingest_infers_unhinted_columns_and_rescues(spark, tmp_path):
    from tierline.streaming.file_ingest import CsvFileIngest

    landing = tmp_path / "land"
    # made-up files: a second file brings two new columns and an unreadable id
    write_small_file(spark, str(landing / "batch_001" / "a.csv"), "id,name\n1,x\n2,y\n")
    state = new_run_dir(spark, "infer")
    ingest = CsvFileIngest(spark, str(landing), f"{state}/bronze", f"{state}/ck", f"{state}/schema", f"{state}/audit", {"id": "bigint"})
    ingest.run()
    write_small_file(spark, str(landing / "batch_002" / "b.csv"), '\ufeff"name",id,promo_count,note\nz,n/a,3,"a,b"\nw,4,,\n')
    ingest.run()
    assert ingest.stored_columns() == [("id", "bigint"), ("name", "string"), ("note", "string"), ("promo_count", "bigint")]
    rows = sorted(((r.id, r.name, r.promo_count, r.note, r._rescued_data) for r in ingest.read_bronze().collect()), key=repr)
    assert rows == sorted([(1, "x", None, None, None), (2, "y", None, None, None), (None, "z", 3, "a,b", '{"id":"n/a"}'), (4, "w", None, None, None)], key=repr)


def test_broadcast_only_within_measured_limits(spark):
    from tierline.operators.joins import broadcast_if_small

    small = spark.createDataFrame([(i, "x" * 10) for i in range(100)], "id long, name string")
    _, chosen = broadcast_if_small(small)
    assert chosen
    _, by_rows = broadcast_if_small(small, max_rows=50)
    _, by_bytes = broadcast_if_small(small, max_bytes=1000)
    assert not by_rows and not by_bytes


def test_command_line_runner_writes_the_result(spark, tmp_path):
    from support import data_dir

    from tierline.__main__ import main

    out = str(tmp_path / "kpis")
    assert main(["reports.report_kpis_query", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert main(["only-two", "args"]) == 2


def test_a_table_is_never_missing_while_its_columns_change(spark):
    lake = new_lakehouse(spark, "tables")
    overwrite_table(spark.range(3), lake, "t")
    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            seen.append(tuple(lake.table("t").columns))

    reader = threading.Thread(target=read)
    reader.start()
    try:
        for n in range(8):
            overwrite_table(spark.range(3).withColumnRenamed("id", f"c{n}"), lake, "t")
    finally:
        done.set()
        reader.join()
    assert len(seen) > 8 and set(seen) <= {("id",), *((f"c{n}",) for n in range(8))}
    assert lake.table("t").columns == ["c7"] and reader.is_alive() is False


def test_named_files_appear_whole_and_replace_older_ones(spark, tmp_path):
    rows = lambda text: spark.createDataFrame([("d/a.csv", text, 1), ("d/a.csv", "last", 2), ("e/é b.csv", None, 1)], "file string, line string, n int")
    for text in ("first", "other"):
        written = write_named_text_files(rows(text), str(tmp_path), "file", "line", ["n"], header="h")
        assert {tuple(r) for r in written.collect()} == {("d/a.csv", 2), ("e/é b.csv", 0)}
        assert (tmp_path / "d/a.csv").read_text() == f"h\n{text}\nlast\n" and (tmp_path / "e/é b.csv").read_text() == "h\n"
    assert sorted(p.name for p in tmp_path.iterdir()) == ["d", "e"]
    storage = Storage(spark, str(tmp_path))
    with storage.hidden_folder(str(tmp_path)) as hidden:
        storage.write_text(f"{hidden}/half.csv", "half a li")
        assert spark.read.option("recursiveFileLookup", True).text(str(tmp_path)).count() == 4
