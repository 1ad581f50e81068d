"""Population silver, gold and reports against DuckDB SQL."""

from __future__ import annotations

import pytest
from support import assert_same_bag, data_dir, duck_for

from tierline.plans import population as pop
from tierline.plans import reports as rep

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


@pytest.fixture(scope="module")
def gold(spark, folder):
    return pop.gold_from_tables(spark, folder).checkpoint(eager=True)


def test_silver_matches_duckdb(spark, folder, duck):
    assert_same_bag(pop.population_silver_conform(spark, folder), duck, pop.SILVER_SQL)


def test_continent_totals(spark, folder, duck):
    assert_same_bag(pop.continent_totals_query(spark, folder), duck, pop.CONTINENT_TOTALS_SQL)


def test_gold_matches_duckdb(spark, folder, duck, gold):
    assert gold.columns == pop.GOLD_COLUMNS
    assert_same_bag(gold, duck, pop.GOLD_SQL)


def test_bronze_row_counts(spark, folder, duck):
    assert_same_bag(pop.bronze_row_counts(spark, folder), duck, pop.BRONZE_ROW_COUNTS_SQL)


def test_largest_with_totals(spark, folder, duck):
    assert_same_bag(pop.largest_countries_with_totals(spark, folder), duck, pop.LARGEST_COUNTRIES_WITH_TOTALS_SQL)


@pytest.mark.parametrize(
    "build,sql",
    [
        (rep.report_kpis, rep.REPORT_KPIS_SQL),
        (rep.report_country_detail, rep.REPORT_COUNTRY_DETAIL_SQL),
        (rep.report_by_continent, rep.REPORT_BY_CONTINENT_SQL),
        (rep.report_top10_countries, rep.REPORT_TOP10_COUNTRIES_SQL),
        (rep.report_continent_filter_options, rep.REPORT_CONTINENT_FILTER_OPTIONS_SQL),
        (rep.report_population_by_country, rep.REPORT_POPULATION_BY_COUNTRY_SQL),
        (rep.report_countries_by_continent, rep.REPORT_COUNTRIES_BY_CONTINENT_SQL),
        (rep.report_population_by_continent, rep.REPORT_POPULATION_BY_CONTINENT_SQL),
        (lambda g: rep.report_country_search(g, rep.DEFAULT_SEARCH_TERM), rep.REPORT_COUNTRY_SEARCH_SQL),
        (rep.report_filter_facet_counts, rep.REPORT_FILTER_FACET_COUNTS_SQL),
        (rep.report_kpis_by_continent, rep.REPORT_KPIS_BY_CONTINENT_SQL),
        (rep.report_top10_by_continent, rep.REPORT_TOP10_BY_CONTINENT_SQL),
    ],
)
def test_reports_match_duckdb(gold, duck, build, sql):
    assert_same_bag(build(gold), duck, sql)


def test_population_history_matches_duckdb(spark, folder, duck):
    assert_same_bag(pop.population_history_by_continent(spark, folder), duck, pop.POPULATION_HISTORY_BY_CONTINENT_SQL)



def test_precomputed_options_equal_single_filter_reports(gold):
    options = [r.Continent for r in rep.report_continent_filter_options(gold).collect()]
    kpis = {r.continent_filter: r for r in rep.report_kpis_by_continent(gold).collect()}
    tops = rep.report_top10_by_continent(gold).collect()
    assert set(kpis) == set(options)
    for option in set(options):
        single = rep.report_kpis(gold, option).first()
        assert _same_kpis(kpis[option], single)
        want = sorted((tuple(r) for r in rep.report_top10_countries(gold, option).collect()), key=repr)
        got = sorted((tuple(r)[1:] for r in tops if r.continent_filter == option), key=repr)
        assert got == want


def _same_kpis(precomputed, single):
    a, b = tuple(precomputed)[1:], tuple(single)
    return all((x == y) or (isinstance(x, float) and abs(x - y) < 1e-9 * max(1.0, abs(y))) for x, y in zip(a, b))
