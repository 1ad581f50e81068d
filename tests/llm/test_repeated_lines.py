"""Dropping lines that documents share, against DuckDB and by hand. All texts are made up for the tests."""

import contextlib
import io

import duckdb
import pytest
from support import assert_same_bag, data_dir

from tierline.llm import repeated_lines

FOOTER = "Subscribe to our newsletter"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir(folder)}/documents.parquet')")
    found = repeated_lines.repeated_lines_query(spark, data_dir(folder))
    assert_same_bag(found, con, repeated_lines.REPEATED_LINES_SQL)
    assert found.where("n_dropped > 0").count() > 0


def cleaned(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "'x' AS hash", "2 AS n_lines").repartition(3)
    return sorted(map(tuple, repeated_lines.drop_repeated_lines(docs, **options).collect()), key=repr)


def test_lines_stay_in_the_last_document_only(spark):
    rows = [
        (1, f"a\n{FOOTER}\nb\n\t{FOOTER.upper()} \x0b"),
        (2, f"{FOOTER}\r"),
        (3, f"{FOOTER}\nc\n{FOOTER}\n"),
        (4, "short\nÉ line of some length here"),
        (5, "short\né line of some length here"),
        (6, "short\né line of some length here"),
    ]
    unchanged = [(4, rows[3][1], 2, 0), (5, rows[4][1], 2, 0), (6, rows[5][1], 2, 0)]
    assert cleaned(spark, rows) == [(1, "a\nb", 4, 2), (2, "", 1, 1), (3, rows[2][1], 4, 0), *unchanged]


def test_missing_ids_texts_and_repeated_rows(spark):
    rows = [(None, FOOTER), (None, None), (7, FOOTER), (7, FOOTER), (8, "")]
    assert cleaned(spark, rows) == [(7, FOOTER, 1, 0), (7, FOOTER, 1, 0), (8, "", 1, 0), (None, "", 1, 0), (None, "", 1, 1)]
    assert cleaned(spark, [(None, FOOTER)] * 3) == [(None, FOOTER, 1, 0)] * 3
    assert cleaned(spark, []) == []


def test_a_very_long_document(spark):
    lines = [f"this is line number {i} of many" for i in range(50_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(lines[::2])), (3, "\n".join(lines[:2]))]
    first, second, third = cleaned(spark, rows, min_documents=2)
    assert first == (1, "\n".join(lines[1::2][1:]), 50_000, 25_001)
    assert second == (2, "\n".join(lines[2::2]), 25_000, 1) and third == (3, rows[2][1], 2, 0)


def test_no_python_in_the_plan(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        repeated_lines.repeated_lines_query(spark, data_dir("sf0.001")).explain()
    assert "Python" not in out.getvalue() and "InPandas" not in out.getvalue() and "InArrow" not in out.getvalue()
