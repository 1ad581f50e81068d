"""CSV files with quoted line breaks, read by many tasks, against Python's reader."""

import csv
import io
import random

import pytest

from tierline.sources.csv_records import csv_records, has_quoted_line_breaks
from tierline.sources.files import csv_scan_declared, csv_scan_inferred

SCHEMA = "number int, text string, more string"


@pytest.fixture
def small_blocks(spark):
    """Cut files into blocks of 2 KB, each read by a task of its own."""
    settings = {"spark.sql.files.maxPartitionBytes": "2048", "spark.sql.files.openCostInBytes": "2048"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def write(path, rows, line_end="\n"):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=line_end).writerows(rows)
    path.write_text(out.getvalue(), newline="")


def made_up_rows(seed, n):
    r = random.Random(seed)
    piece = lambda: r.choice(["plain", "a,b", 'say "hi"', '"', "\n", "two\nlines", "é\n\n", " padded ", "\n,1,\n"])
    long = "\n".join(f'line "{i}" of a long text, still the same field' for i in range(200))  # longer than a block
    return [[i, "".join(piece() for _ in range(r.randint(1, 5))), long if i % 97 == 5 else "x"] for i in range(n)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_blocks_that_begin_within_a_field(spark, tmp_path, small_blocks, line_end):
    want = []
    for name in ("a", "b"):
        rows = made_up_rows(name, 700)
        write(tmp_path / f"{name}.csv", [['a\n"header"', "text", "more"], *rows], line_end)
        want += [(f"{name}.csv", *row) for row in rows]
    got = csv_scan_declared(spark, str(tmp_path), SCHEMA, source_path_col="path")
    assert sorted((r.path.rsplit("/", 1)[1], r.number, r.text, r.more) for r in got.collect()) == sorted(want)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    assert [t for _, t in csv_scan_inferred(spark, str(tmp_path)).dtypes] == ["bigint", "string", "string"]


def test_files_without_line_breaks_in_fields_are_read_in_blocks_too(spark, tmp_path, small_blocks):
    rows = [[i, f'"{i}", quoted', ""] for i in range(2000)]
    write(tmp_path / "a.csv", [["n", "text", "more"], *rows])
    assert not has_quoted_line_breaks(spark, str(tmp_path))
    scan = csv_scan_declared(spark, str(tmp_path), SCHEMA)
    assert scan.rdd.getNumPartitions() > 10
    assert sorted((r.number, r.text) for r in scan.collect()) == [(n, text) for n, text, _ in rows]


def test_header_only_and_blank_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n")
    (tmp_path / "b.csv").write_text('a,b\n\n1,"x\ny"\n  \n')
    assert [r.record for r in csv_records(spark, str(tmp_path)).collect()] == ['1,"x\ny"']
    (tmp_path / "c").mkdir()
    (tmp_path / "c" / "a.csv").write_text("a,b\n")
    assert csv_scan_inferred(spark, str(tmp_path / "c")).dtypes == [("a", "string"), ("b", "string")]
