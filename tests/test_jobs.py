"""Whole jobs: scenario batches into one growing table, clean order lines, dashboard datasets."""

from support import data_dir, rows_of_spark

from tierline.plans import order_files, population, reports
from tierline.plans.common import new_lakehouse, read_input


def test_scenario_batches_add_only_their_own_rows(spark):
    folder = data_dir("sf0.001")
    bronze = order_files.order_scenario_ingestion_job(spark, folder)
    details = {tuple(r) for r in read_input(spark, folder, "order_details").collect()}
    by_code = {code: bronze.filter(bronze.batch_id.isNull() & bronze.discount_code.eqNullSafe(code)).collect() for code in (None, "PROMO10")}
    assert (len(by_code[None]), len(by_code["PROMO10"])) == (20, 10)
    for code, offset in ((None, 100_000), ("PROMO10", 200_000)):
        drawn = {(r.order_details_id - offset, r.order_id, None if r.item_id is None else int(r.item_id)) for r in by_code[code]}
        assert drawn <= details
    assert bronze.count() == read_input(spark, folder, "order_details").count() + 30


def test_unreadable_order_rows_are_set_apart(spark):
    bronze = spark.createDataFrame(
        [
            (1, 1, 5.0, None, "a"),
            (1, 1, 5.0, None, "b"),
            (1, 1, None, None, "a"),
            (2, 1, 5.5, None, "a"),
            (3, 1, float("nan"), None, "a"),
            (4, 1, 2.0**63, None, "a"),
            (5, 1, None, '{"item_id":"x"}', "a"),
            (None, 1, 5.0, None, "a"),
        ],
        "order_details_id long, order_id long, item_id double, _rescued_data string, _source_path string",
    )
    lake = new_lakehouse(spark, "orders")
    silver = order_files.conform_order_lines(bronze, lake)
    assert {tuple(r) for r in silver.collect()} == {(1, 1, 5, None, 2, 2), (1, 1, None, None, 1, 1)}
    assert lake.table(order_files.QUARANTINED_ORDERS).count() == 5


def test_each_dashboard_dataset_equals_its_report(spark):
    gold = population.gold_from_tables(spark, data_dir("odd"))
    table = reports.dashboard(gold)
    for option in ("All", "Asia"):
        rows = table.filter(table.continent_filter == option)
        detail = rows.filter("dataset = 'country_detail'").withColumnRenamed("population", "population_2022")
        columns = ["position", *reports.DETAIL_COLUMNS]
        assert rows_of_spark(detail, columns) == rows_of_spark(reports.report_country_detail(gold, option), columns)
        bars = rows.filter("dataset = 'by_continent'").withColumnRenamed("population", "continent_total_population")
        columns = ["position", "Continent", "continent_total_population"]
        assert rows_of_spark(bars, columns) == rows_of_spark(reports.report_population_by_continent(gold, option), columns)


def test_an_empty_dashboard_has_one_row(spark):
    gold = population.gold_from_tables(spark, data_dir("odd")).limit(0)
    assert [(r.dataset, r.continent_filter, r.countries) for r in reports.dashboard(gold).collect()] == [("kpis", "All", 0)]
