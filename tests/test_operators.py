"""Relational building blocks on small made-up frames."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierline.operators.aggregates import arg_max, count_distinct, global_summary, group_totals, row_counts
from tierline.operators.ordering import asc, desc, limit_rows, sort_rows, top_k_per_group, with_positions
from tierline.operators.relational import cast_columns, distinct_rows, filter_rows, project, stamp_ingestion, stamp_provenance, union_all
from tierline.operators.windows import latest_per_key


def frame(spark):
    return spark.createDataFrame(
        [("a", "1", 3), ("a", "x", None), ("b", "2", 5), ("b", "2", 5), (None, "4", 1)],
        "g string, txt string, v int",
    )


def test_project_cast_filter(spark):
    df = frame(spark)
    out = project(df, ["g", F.col("v").alias("value")], drop=["g"])
    assert out.columns == ["value"]
    cast = cast_columns(df, {"txt": "int"}, lenient=True)
    assert [r.txt for r in cast.orderBy(asc("v")).collect()] == [None, 4, 1, 2, 2]
    assert filter_rows(df, F.col("v") > 2).count() == 3  # NULL predicate drops the row


def test_distinct_union_and_counts(spark):
    df = frame(spark)
    assert distinct_rows(df).count() == 4
    assert distinct_rows(df, ["g"]).count() == 3
    assert union_all(df, df).count() == 10
    counts = {r.table_name: r.row_count for r in row_counts({"x": df, "y": df.limit(2)}).collect()}
    assert counts == {"x": 5, "y": 2}


def test_totals_summary_and_arg_max(spark):
    df = frame(spark)
    totals = {r.g: (r.t, r.c) for r in group_totals(df, "g", "v", "txt", "t", "c").collect()}
    assert totals == {"a": (3, 2), "b": (10, 2), None: (1, 1)}
    s = global_summary(df, {"total": F.sum("v"), "top": arg_max("g", "v"), "groups": count_distinct("g")}).first()
    assert (s.total, s.top, s.groups) == (14, "b", 2)
    empty = global_summary(df.filter("false"), {"total": F.sum("v"), "groups": count_distinct("g")}).first()
    assert (empty.total, empty.groups) == (None, 0)


def test_sorting_and_positions(spark):
    df = frame(spark)
    ordered = [r.v for r in sort_rows(df, [desc("v")]).collect()]
    assert ordered == [5, 5, 3, 1, None]  # NULLs last when descending
    assert limit_rows(df, 2).count() == 2
    pos = with_positions(df.repartition(3), [asc("v"), asc("g"), asc("txt")])
    got = [(r.position, r.v) for r in pos.orderBy("position").collect()]
    assert got == [(1, None), (2, 1), (3, 3), (4, 5), (5, 5)]  # NULLs first when ascending
    per = top_k_per_group(df.filter(F.col("g").isNotNull()), "g", [desc("v")], 1).collect()
    assert sorted((r.g, r.v, r.position) for r in per) == [("a", 3, 1), ("b", 5, 1)]


def test_latest_per_key_and_stamps(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 2, "new"), (2, 1, "only"), (None, 9, "dropped")], "k long, t int, v string")
    assert sorted(map(tuple, latest_per_key(df, ["k"], ["t"]).collect())) == [(1, 2, "new"), (2, 1, "only")]
    stamped = stamp_provenance(stamp_ingestion(df, "_at", "2026-09-01 00:00:00"), 3, "/src.csv", "2026-09-02 00:00:00").first()
    assert stamped.batch_id == 3 and stamped.source_file == "/src.csv" and str(stamped._at) == "2026-09-01 00:00:00"


def test_positions_split_a_run_of_equal_rows(spark):
    # made-up rows: a third of them identical
    rows = [(0,)] * 3000 + [(i,) for i in range(1, 6001)]
    df = spark.createDataFrame(rows, "v long").repartition(4)
    # keep the range partitions as planned: small data would otherwise be coalesced into one
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        pos = with_positions(df, [asc("v")])
        assert [r.position for r in pos.orderBy("position").collect()] == list(range(1, 9001))
        per_partition = pos.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(r["count"] for r in per_partition) < 3000 + 6000 / 2
