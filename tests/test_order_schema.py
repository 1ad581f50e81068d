"""Column types of landed order files, against a plain reading of every line."""

import csv
import io
import re
from datetime import datetime

import pytest
from support import data_dir, duck_for

from tierline.plans import order_files

ALL = ["bigint", "double", "timestamp", "string"]


def fitting(text):
    out = {"string"}
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
        out.add("bigint")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        out.add("double")
    if re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?", text):
        try:
            datetime.fromisoformat(text)
            out.add("timestamp")
        except ValueError:
            pass
    return out


def expected(files, lines):
    seen = {}
    names_of = {}
    for path, header, arrived in files:
        names_of[path] = [n.strip().strip('"') for n in header.lstrip("\ufeff").split(",")]
        for n in names_of[path]:
            column = seen.setdefault(n, {"fits": set(ALL), "values": 0, "text": 0, "files": 0, "first": arrived})
            column["files"] += 1
            column["first"] = min(column["first"], arrived)
    for path, line in lines:
        for name, value in zip(names_of.get(path, []), next(csv.reader(io.StringIO(line)), [])):
            if value:
                fits = fitting(value)
                seen[name]["values"] += 1
                seen[name]["text"] += fits == {"string"}
                seen[name]["fits"] &= fits
    kind = lambda c: next(t for t in ALL if t in c["fits"]) if c["values"] else "string"
    return {(n, kind(c), c["values"], c["text"], c["files"], c["first"].replace(tzinfo=None)) for n, c in seen.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reading_every_line(spark, folder):
    duck = duck_for(data_dir(folder))
    files = duck.execute("SELECT file_path, header, arrived_at FROM landing_files").fetchall()
    lines = duck.execute("SELECT file_path, line FROM landed_order_lines").fetchall()
    assert {tuple(r) for r in order_files.order_files_schema_job(spark, data_dir(folder)).collect()} == expected(files, lines)


def test_every_form_of_value(spark):
    """Made-up values, one column for each."""
    values = ["+7", "-9223372036854775808", "9223372036854775808", "1.", ".5e-3", "1e400", " 1", "2026-02-30 10:00:00", "2026-02-28T10:00:00.1234567+01", "2026-02-28", "NaN", "1f", "", "tr\u00fce", "\u0661"]
    at = datetime(2026, 1, 1)
    names = [f"c{i:02}" for i in range(len(values))]
    files = [("a", ",".join(names), at), ("b", "C00,only_named", at)]
    frames = spark.createDataFrame(files, "file_path string, header string, arrived_at timestamp"), spark.createDataFrame([("a", ",".join(values))], "file_path string, line string")
    got = {r.column_name.lower(): (r.data_type, r.value_count, r.file_count) for r in order_files.infer_file_schema(*frames).collect()}
    kinds = ["bigint", "bigint", "double", "double", "double", "double", "string", "string", "timestamp", "string", "string", "string", "string", "string", "string"]
    assert got == {n: (k, int(v != ""), 2 if n == "c00" else 1) for n, k, v in zip(names, kinds, values)} | {"only_named": ("string", 0, 1)}
    empty = order_files.infer_file_schema(*(f.limit(0) for f in frames))
    assert empty.count() == 0


def test_stored_types_serve_an_ingestion(spark, tmp_path):
    from tierline.plans.common import new_lakehouse
    from tierline.sources.storage import write_small_file
    from tierline.sources.tables import overwrite_table

    lake = new_lakehouse(spark, "orders")
    overwrite_table(spark.createDataFrame([("item_id", "double"), ("note", "string")], "column_name string, data_type string"), lake, order_files.ORDER_SCHEMA)
    write_small_file(spark, f"{tmp_path}/in/a.csv", "note,item_id\nx,5\n")
    ingest = order_files.order_file_ingest(spark, f"{tmp_path}/in", lake, f"{tmp_path}/state", types=order_files.stored_types(lake))
    rows = order_files.run_order_file_ingest(ingest, lake)
    assert rows.dtypes[:2] == [("item_id", "double"), ("note", "string")] and rows.first()[:2] == (5.0, "x")
