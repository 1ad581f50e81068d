"""Small hand-made inputs for the corner cases of each operator.

All rows here are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tierline.functions import batch_number, first_element_field, iso_timestamp_utc, simple_lower
from tierline.operators.sampling import sample_exact
from tierline.plans import orders, population, reports
from tierline.sources.files import csv_scan_declared, csv_scan_inferred, json_records_scan
from tierline.streaming.topic_ingest import typed_records


def write(path, text):
    path.write_text(text)


# ---------------------------------------------------------------- files


def test_declared_csv_binds_by_position_and_keeps_values(spark, tmp_path):
    write(tmp_path / "a.csv", '\ufeffFirst Name,2022 Value,Note\n" padded ",5,"x,y"\n"",,\n\tTab,7,""\n')
    write(tmp_path / "empty.csv", "First Name,2022 Value,Note\n")
    rows = csv_scan_declared(spark, str(tmp_path), "name string, value int, note string").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([(" padded ", 5, "x,y"), ("", None, None), ("\tTab", 7, "")], key=repr)


def test_inferred_csv_reads_trailing_zero_ids_as_double(spark, tmp_path):
    write(tmp_path / "p1.csv", "order_details_id,order_id,item_id\n1,10,109.0\n2,10,\n")
    write(tmp_path / "p2.csv", "order_details_id,order_id,item_id\n3,11,110\n")
    df = csv_scan_inferred(spark, str(tmp_path))
    assert dict(df.dtypes) == {"order_details_id": "bigint", "order_id": "bigint", "item_id": "double"}
    assert sorted(map(tuple, df.collect()), key=repr) == sorted([(1, 10, 109.0), (2, 10, None), (3, 11, 110.0)], key=repr)


def test_json_arrays_keep_empty_and_null_currencies(spark, tmp_path):
    write(tmp_path / "c.json", '[{"alpha3Code":"AAA","currencies":[]},{"alpha3Code":"BBB","currencies":null,"capital":"X"},'
          '{"alpha3Code":"CCC","currencies":[{"code":null},{"code":"EUR"}]},{"alpha3Code":"DDD"}]')
    df = json_records_scan(spark, str(tmp_path), population.COUNTRY_SCHEMA)
    got = {r.alpha3Code: r for r in df.select("alpha3Code", "capital", "currencies", first_element_field("currencies", "code").alias("c")).collect()}
    assert got["AAA"].currencies == [] and got["AAA"].c is None
    assert got["BBB"].currencies is None and got["BBB"].capital == "X"
    assert got["CCC"].c is None and got["DDD"].currencies is None


# ---------------------------------------------------------------- silver and gold

POP_ROWS = [
    # rank, cca3, country, capital, continent, pop2022, area, density, growth, pct
    (1, "AAA", "Alpha", "A1", "Asia", 2_000_000_000, 10, 5.0, 1.0, 0.1),
    (1, "AAA", "Alpha ", "A1", "Asia", 2_000_000_000, 10, 5.0, 1.0, 0.1),  # equal after trimming
    (2, "BBB", "\tBeta", "B1", "Asia", 2_000_000_000, 10, 7.0, 1.0, 0.1),  # tab stays
    (3, "CCC", "", "C1", None, 5, 1, 1.0, 1.0, 0.1),  # empty name kept, NULL continent
    (4, None, "Gamma", "G1", "Asia", 9, 1, 1.0, 1.0, 0.1),  # NULL key dropped
    (5, "DDD", None, "D1", "Asia", 9, 1, 1.0, 1.0, 0.1),  # NULL name dropped
    (6, "EEE", "Epsilon", "E1", "asia", None, 1, None, 1.0, 0.1),  # lower-case continent, NULL population
]
COUNTRY_ROWS = [
    ("AAA", "Alpha", "Cap1", "R1", [("USD", "d", "$")]),
    ("AAA", "Alpha", "Cap2", "R1", [("USD", "d", "$")]),  # second capital: multiplies the join
    ("BBB", "Beta", "CapB", "R2", []),
    ("aaa", "lower", "X", "R9", None),
]


@pytest.fixture(scope="module")
def tiny_gold(spark):
    pop_schema = ", ".join(
        f"{n} {t}"
        for n, t in zip(
            ["rank", "cca3", "country_territory", "capital", "continent", "population_2022", "area_km2", "density_per_km2", "growth_rate", "world_population_percentage"],
            ["int", "string", "string", "string", "string", "int", "int", "double", "double", "double"],
        )
    )
    pop = spark.createDataFrame(POP_ROWS, pop_schema)
    full = pop.select(
        "rank", "cca3", "country_territory", "capital", "continent", "population_2022",
        *[F.lit(None).cast("int").alias(f"p{y}") for y in (2020, 2015, 2010, 2000, 1990, 1980, 1970)],
        "area_km2", "density_per_km2", "growth_rate", "world_population_percentage",
    )
    countries = spark.createDataFrame(
        COUNTRY_ROWS, "alpha3code string, name string, capital string, region string, currencies array<struct<code:string,name:string,symbol:string>>"
    )
    silver = population.silver_conform(population.population_bronze_from_rows(full), population.country_bronze_from_records(countries))
    return population.gold_population(silver).persist()


def test_silver_cleaning_rules(tiny_gold):
    rows = tiny_gold.collect()
    by_code = {}
    for r in rows:
        by_code.setdefault(r.CCA3, []).append(r)
    assert sorted(r.capital for r in by_code["AAA"]) == ["Cap1", "Cap2"]  # one deduped row, two matches
    assert by_code["BBB"][0].country == "\tBeta" and by_code["BBB"][0].currency_code is None
    assert by_code["CCC"][0].country == "" and by_code["CCC"][0].region is None
    assert None not in by_code and "DDD" not in by_code


def test_gold_totals_are_64_bit_and_null_group_has_none(tiny_gold):
    totals = {r.Continent: (r.continent_total_population, r.continent_num_countries) for r in tiny_gold.collect()}
    assert totals["Asia"] == (6_000_000_000, 3)
    assert totals[None] == (None, None)
    assert totals["asia"] == (None, 1)


def test_kpis_ties_null_measures_and_unknown_filter(tiny_gold):
    k = reports.report_kpis(tiny_gold).first()
    assert k.Continent == "asia"  # greatest in code-point order
    assert k.most_populous_country == "Alpha"  # tie on population: greatest name wins over "\tBeta"
    assert k.world_total_population == 6_000_000_005
    none = reports.report_kpis(tiny_gold, "asia").first()
    assert none.most_populous_country is None and none.avg_population_density is None
    unknown = reports.report_kpis(tiny_gold, "Atlantis").collect()
    assert len(unknown) == 1 and unknown[0].country_count == 0 and unknown[0].world_total_population is None
    assert reports.report_country_detail(tiny_gold, "Atlantis").count() == 0


def test_top_k_ties_follow_the_detail_order(tiny_gold):
    top = reports.report_top10_countries(tiny_gold, k=2).collect()
    assert [r.position for r in top] == [1, 2]
    assert [r.country for r in top] == ["\tBeta", "Alpha"]  # equal population: country ascending


def test_filter_options_put_all_first(tiny_gold):
    opts = [r.Continent for r in reports.report_continent_filter_options(tiny_gold).orderBy("position").collect()]
    assert opts == ["All", "Asia", "asia"]


def test_search_ignores_case_by_simple_mapping(spark):
    df = spark.createDataFrame([("ΟΔΟΣ",), ("İzmir",), ("plain",), (None,)], "country string")
    got = df.select(simple_lower("country").alias("l")).collect()
    assert [r.l for r in got] == ["οδοσ", "izmir", "plain", None]


# ---------------------------------------------------------------- events


def test_typed_parse_is_field_by_field(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    values = [
        '{"order_id": 1, "item_id": "12x", "item_name": " Café ", "price": 2.5, "event_timestamp": "t", "extra": 1}',
        '{"order_id": 2, "item_id": 3, "item_name": null, "price": null, "event_timestamp": "t"}',
        "order 3 ??",
        None,
    ]
    stream = spark.createDataFrame([(None, None if v is None else bytearray(v.encode()), "t", 0, i, None, 0) for i, v in enumerate(values)], schema)
    rows = typed_records(stream).drop("_ingest_timestamp").collect()
    assert tuple(rows[0]) == (1, None, " Café ", 2.5, "t")
    assert tuple(rows[1]) == (2, 3, None, None, "t")
    assert tuple(rows[2]) == (None,) * 5 and tuple(rows[3]) == (None,) * 5


def test_keyed_payload_leaves_out_absent_discount(spark):
    details = spark.createDataFrame([(1, 7, 101), (2, 7, None)], "order_details_id long, order_id long, item_id long")
    at = dt.datetime(2026, 9, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
    plain = orders.keyed_events(details, at).collect()
    assert len(plain) == 1 and plain[0].key == "7"
    assert plain[0].value == '{"order_id":7,"item_id":101,"event_timestamp":"2026-09-01T12:00:00.123456+00:00"}'
    tagged = orders.keyed_events(details, at, 100000, "PROMO10").first()
    assert tagged.key == "100007" and tagged.value.endswith(',"discount_code":"PROMO10"}')


def test_iso_timestamp_does_not_depend_on_session_zone(spark):
    ts = dt.datetime(2026, 9, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = df.select(iso_timestamp_utc("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert text == "2026-09-01T00:00:00.000000+00:00"


# ---------------------------------------------------------------- batches and sampling


def test_batch_numbers_ignore_non_numeric_folders(spark):
    df = spark.createDataFrame([("batch_007",), ("batch_tmp",), ("batch_12a",), ("batch_0100",)], "f string")
    assert [r[0] for r in df.select(batch_number("f")).collect()] == [7, None, None, 100]
    files = spark.createDataFrame([("landing/orders/batch_tmp/a.csv",)], "file_path string")
    assert spark.range(1).select(orders.next_batch_number(files)).first()[0] == 1


def test_sample_returns_all_rows_when_asking_for_more(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "k long")
    assert sorted(r.k for r in sample_exact(df, 10, ["k"], 7).collect()) == [1, 1, 2]
    assert sample_exact(df, 2, ["k"], 7).count() == 2


# ---------------------------------------------------------------- plans


def plan_of(df):
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_plans_push_filters_and_use_no_python(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "Asia", 5)], "k int, Continent string, population_2022 int").write.parquet(path)
    df = spark.read.parquet(path)
    filtered = plan_of(reports.filter_all_or_value(df, "Continent", "Asia").select("k"))
    assert "PushedFilters: [IsNotNull(Continent), EqualTo(Continent,Asia)]" in filtered
    assert "ReadSchema: struct<k:int,Continent:string>" in filtered
    top = plan_of(df.orderBy(F.desc("population_2022")).limit(10))
    assert "TakeOrderedAndProject" in top
    for p in (filtered, top):
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p
