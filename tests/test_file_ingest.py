"""Incremental CSV ingestion of files whose headers drift."""

import os

import pytest
from tierline.streaming import file_ingest
from tierline.streaming.file_ingest import CsvFileIngest
from tierline.streaming.sinks import write_batch_partition


def _ingest(spark, root):
    return CsvFileIngest(spark, f"{root}/in", f"{root}/out", f"{root}/checkpoint", f"{root}/schema", f"{root}/audit", {"id": "bigint"})


def test_names_that_differ_in_case_are_one_column(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in {"a.csv": "ID,note\n1,x\n", "b.csv": "Note,id\ny,2\n"}.items():
        (tmp_path / "in" / name).write_text(text)
        _ingest(spark, tmp_path).run()
    ingest = _ingest(spark, tmp_path)
    assert ingest.stored_columns() == [("id", "bigint"), ("note", "string")]
    assert {(r.id, r.note) for r in ingest.read_bronze().collect()} == {(1, "x"), (2, "y")}


def test_a_failed_write_stores_no_schema(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("id,note\n1,x\n")

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(file_ingest, "write_batch_partition", fail)
        with pytest.raises(Exception, match="disk full"):
            _ingest(spark, tmp_path).run()
    assert _ingest(spark, tmp_path).stored_columns() == []
    _ingest(spark, tmp_path).run()
    assert [(r.id, r.note) for r in _ingest(spark, tmp_path).read_bronze().collect()] == [(1, "x")]


def test_nothing_of_a_line_is_lost(spark, tmp_path):
    """Fields beyond the header, an empty line and a column named like a lineage column."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("id,_source_file\n1,mine\n\n2,,extra,more\n3,,\n")
    ingest = _ingest(spark, tmp_path)
    ingest.run()
    rows = {(r.id, r._source_file, r._rescued_data) for r in ingest.read_bronze().collect()}
    assert rows == {
        (1, "a.csv", '{"_source_file":"mine"}'),
        (None, "a.csv", None),
        (2, "a.csv", '{"_line":"2,,extra,more"}'),
        (3, "a.csv", None),
    }


# Made-up files whose values widen the types of "a" and "b" in every order.
WIDENING = {
    "1.csv": "id,a,b,c\n1,007,2026-01-01 10:00:00,1\n",
    "2.csv": "id,a,b\n2,2.50,2026-01-02T10:00:00Z\n",
    "3.csv": "B,id,A\n,3,-1e3\n",
    "4.csv": "id,d,b\n4,x,\n5, 7,soon\n",
}


def test_order_and_batch_size_do_not_matter(spark, tmp_path):
    results = set()
    for n, (order, size, trigger) in enumerate([("1234", 1, "availableNow"), ("4321", 1, "availableNow"), ("2413", 3, "once"), ("3142", 9, "once")]):
        root = tmp_path / str(n)
        (root / "in").mkdir(parents=True)
        for age, name in enumerate(order):
            (root / "in" / f"{name}.csv").write_text(WIDENING[f"{name}.csv"])
            os.utime(root / "in" / f"{name}.csv", (1_000_000 + age, 1_000_000 + age))
        ingest = _ingest(spark, root)
        ingest.max_files_per_trigger = size
        ingest.run(trigger)
        assert ingest.read_audit().count() == -(-4 // size)
        rows = ingest.read_bronze().drop("_ingest_timestamp", "_source_path", "_ingest_batch")
        results.add((rows.schema.simpleString(), tuple(sorted(map(repr, rows.collect())))))
    ((schema, rows),) = results
    assert schema.startswith("struct<id:bigint,a:double,b:string,c:bigint,d:string,") and len(rows) == 5
    assert "b='2026-01-02T10:00:00Z'" in rows[1] and "d=' 7'" in rows[4]


def test_micro_batches_share_compiled_code(spark, tmp_path, monkeypatch):
    """What a micro-batch costs besides its rows must not include compiling the same query again."""
    (tmp_path / "in").mkdir()
    for n in range(5):
        (tmp_path / "in" / f"{n}.csv").write_text(f"id,note\n{n},x\n")
    compiled = []

    def write(*args):
        write_batch_partition(*args)
        compiled.append(spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME().getCount())

    monkeypatch.setattr(file_ingest, "write_batch_partition", write)
    ingest = _ingest(spark, tmp_path)
    ingest.schema_hints = {"id": "bigint", "note": "string"}
    ingest.max_files_per_trigger = 1
    ingest.run()
    assert len(compiled) == 5 and compiled[2] == compiled[4]
    started = {r.batch_id: r.started_at for r in ingest.read_audit().collect()}
    rows = ingest.read_bronze().collect()
    assert sorted(r.id for r in rows) == [0, 1, 2, 3, 4] and all(r._ingest_timestamp == started[r._ingest_batch] for r in rows)


def test_files_are_listed_by_one_task_per_core(spark, tmp_path, monkeypatch):
    """The micro-batches run with that setting, and the session has its own value again afterwards."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("id\n1\n")
    key, seen = "spark.sql.sources.parallelPartitionDiscovery.parallelism", []
    before = spark.conf.get(key)

    def write(df, *args):
        seen.append(df.sparkSession.conf.get(key))
        write_batch_partition(df, *args)

    monkeypatch.setattr(file_ingest, "write_batch_partition", write)
    _ingest(spark, tmp_path).run()
    assert seen == [str(spark.sparkContext.defaultParallelism)] and spark.conf.get(key) == before != seen[0]


def test_unusual_column_names_and_several_rescued_values(spark, tmp_path):
    """Made-up names with quotes and a backslash; of a name that a header has twice, the first column counts."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("it's,ID,a\\b,id,_Source_Path\nq,x1,7,5,p\n,2,8,,\n")
    ingest = _ingest(spark, tmp_path)
    ingest.schema_hints = {"id": "bigint", "a\\b": "int", "it's": "double"}
    ingest.run()
    rows = {(r["id"], r["a\\b"], r["it's"], r["_rescued_data"]) for r in ingest.read_bronze().collect()}
    assert rows == {(None, 7, None, '{"id":"x1","it\'s":"q","_Source_Path":"p"}'), (2, 8, None, None)}
