"""Dashboard reports over the gold population table.

Each report takes the gold frame and a continent filter value: ``All`` keeps
every row (NULL continents included), any other value keeps rows whose
Continent equals it exactly. The ``*_by_continent`` variants compute a report
for every picker option in one pass, so a dashboard can be served from a small
precomputed table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.aggregates import arg_max, count_distinct, facet_counts, reaggregate
from tierline.operators.ordering import asc, desc, sort_sentinel_first, top_k, top_k_per_group, with_positions
from tierline.operators.relational import filter_all_or_value, search_columns, union_all
from tierline.plans.population import GOLD_SQL, gold_from_tables

ALL = "All"
DETAIL_COLUMNS = ["country", "Continent", "capital", "region", "population_2022", "density_km2"]
TOP_COLUMNS = ["country", "Continent", "capital", "region", "population_2022"]
SEARCHED_COLUMNS = ["country", "Continent", "capital", "region"]


def detail_order() -> list[Column]:
    """Largest population first, then the text columns and density ascending."""
    return [desc("population_2022"), asc("country"), asc("Continent"), asc("capital"), asc("region"), asc("density_km2")]


def kpi_exprs() -> dict[str, Column]:
    """Headline figures of a set of gold rows."""
    return {
        "Continent": F.max("Continent"),
        "world_total_population": F.sum("population_2022").cast("bigint"),
        "most_populous_country": arg_max("country", "population_2022"),
        "avg_population_density": F.avg("density_km2"),
        "country_count": count_distinct("country").cast("bigint"),
    }


# ---------------------------------------------------------------- single-filter reports


def report_kpis(gold: DataFrame, continent_filter: str = ALL) -> DataFrame:
    """Exactly one row of headline figures for the filter, even when nothing is kept."""
    kept = filter_all_or_value(gold, "Continent", continent_filter, ALL)
    return kept.agg(*[e.alias(n) for n, e in kpi_exprs().items()])


def report_country_detail(gold: DataFrame, continent_filter: str = ALL) -> DataFrame:
    """Detail rows for the filter, numbered largest population first."""
    kept = filter_all_or_value(gold, "Continent", continent_filter, ALL).select(*DETAIL_COLUMNS)
    return with_positions(kept, detail_order()).withColumn("position", F.col("position").cast("int"))


def report_by_continent(gold: DataFrame, continent_filter: str = ALL) -> DataFrame:
    """One row per kept continent with the totals stored in gold."""
    kept = filter_all_or_value(gold, "Continent", continent_filter, ALL)
    return kept.select("Continent", "continent_total_population", "continent_num_countries").distinct()


def report_top10_countries(gold: DataFrame, continent_filter: str = ALL, k: int = 10) -> DataFrame:
    """The ``k`` most populous kept rows, in detail order."""
    kept = filter_all_or_value(gold, "Continent", continent_filter, ALL).select(*DETAIL_COLUMNS)
    return top_k(kept, detail_order(), k).select("position", *TOP_COLUMNS)


def report_continent_filter_options(gold: DataFrame) -> DataFrame:
    """``All`` first, then each distinct known continent in code-point order."""
    known = gold.select("Continent").filter(F.col("Continent").isNotNull()).distinct()
    options = union_all(gold.sparkSession.createDataFrame([(ALL,)], "Continent string"), known)
    return sort_sentinel_first(options, "Continent", ALL).select(F.col("position").cast("int"), "Continent")


def report_population_by_country(gold: DataFrame, continent_filter: str = ALL) -> DataFrame:
    """Population summed per distinct country value of the detail rows (map widget)."""
    kept = filter_all_or_value(gold, "Continent", continent_filter, ALL)
    return reaggregate(kept.select("country", "population_2022"), ["country"], ["population_2022"])


def report_countries_by_continent(gold: DataFrame, continent_filter: str = ALL) -> DataFrame:
    """Country count per continent (pie widget)."""
    return reaggregate(report_by_continent(gold, continent_filter), ["Continent"], ["continent_num_countries"])


def report_population_by_continent(gold: DataFrame, continent_filter: str = ALL) -> DataFrame:
    """Population per continent, largest first (bar widget)."""
    sums = reaggregate(report_by_continent(gold, continent_filter), ["Continent"], ["continent_total_population"])
    return with_positions(sums, [desc("continent_total_population"), asc("Continent")]).select(
        F.col("position").cast("int"), "Continent", "continent_total_population"
    )


def report_country_search(gold: DataFrame, term: str, continent_filter: str = ALL) -> DataFrame:
    """Detail rows whose country, continent, capital or region contains ``term``, ignoring case."""
    kept = filter_all_or_value(gold, "Continent", continent_filter, ALL).select(*DETAIL_COLUMNS)
    return search_columns(kept, SEARCHED_COLUMNS, term)


# ---------------------------------------------------------------- every option at once


def _option_rows(gold: DataFrame) -> Column:
    """True for rows whose Continent is a picker option of its own (not NULL, not ``All``)."""
    return F.col("Continent").isNotNull() & (F.col("Continent") != ALL)


def report_kpis_by_continent(gold: DataFrame) -> DataFrame:
    """Headline figures for ``All`` and for every known continent.

    ``All`` has its row even if there are no countries.
    """
    figures = [e.alias(f"_{n}") for n, e in kpi_exprs().items()]
    overall = gold.agg(*figures).select(F.lit(ALL).alias("continent_filter"), "*")
    per = gold.filter(_option_rows(gold)).groupBy(F.col("Continent").alias("continent_filter")).agg(*figures)
    return overall.unionByName(per).select("continent_filter", *[F.col(f"_{n}").alias(n) for n in kpi_exprs()])


def report_top10_by_continent(gold: DataFrame, k: int = 10) -> DataFrame:
    """The top-``k`` table for ``All`` and for every known continent."""
    rows = gold.select(*DETAIL_COLUMNS)
    overall = top_k(rows, detail_order(), k).select(F.lit(ALL).alias("continent_filter"), "position", *TOP_COLUMNS)
    per = top_k_per_group(rows.filter(_option_rows(rows)), "Continent", detail_order(), k)
    per = per.select(F.col("Continent").alias("continent_filter"), "position", *TOP_COLUMNS)
    return overall.unionByName(per)


def report_filter_facet_counts(gold: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Per picker option: rows the option keeps, and how many of them satisfy ``predicate``.

    The default predicate is the cross filter the dashboard applies to its
    widgets: a row counts when it has a population to show. Options are ``All``
    and every known continent, as the picker offers them.
    """
    pred = predicate if predicate is not None else F.col("population_2022").isNotNull()
    overall = facet_counts(gold, None, pred).select(F.lit(ALL).alias("Continent"), "option_rows", "matching_rows")
    per = facet_counts(gold.filter(_option_rows(gold)), "Continent", pred)
    out = overall.unionByName(per.select("Continent", "option_rows", "matching_rows"))
    return out.withColumnRenamed("Continent", "continent_filter")


DASHBOARD_COLUMNS = {
    "position": "int",
    "Continent": "string",
    "country": "string",
    "capital": "string",
    "region": "string",
    "population": "bigint",
    "density_km2": "double",
    "countries": "bigint",
}


def _positions_by_option(rows: DataFrame, order_by: list[Column]) -> DataFrame:
    """``rows`` numbered for ``All``, and once more within each known continent.

    The rows of a continent are a run of one distributed sort, so a large
    continent is not sorted in one task.
    """
    overall = with_positions(rows, order_by).withColumn("continent_filter", F.lit(ALL))
    sorted_runs = with_positions(rows.filter(_option_rows(rows)), [asc("Continent"), *order_by])
    starts = sorted_runs.groupBy(F.col("Continent").alias("continent_filter")).agg((F.min("position") - 1).alias("_before"))
    per = sorted_runs.join(starts, F.col("Continent") == F.col("continent_filter"))
    return overall.unionByName(per.withColumn("position", F.col("position") - F.col("_before")).drop("_before"))


def dashboard(gold: DataFrame) -> DataFrame:
    """The four filtered datasets of the dashboard for every picker option, in one table."""
    figures = report_kpis_by_continent(gold).select(
        "continent_filter",
        F.lit(1).alias("position"),
        "Continent",
        F.col("most_populous_country").alias("country"),
        F.col("world_total_population").alias("population"),
        F.col("avg_population_density").alias("density_km2"),
        F.col("country_count").alias("countries"),
    )
    totals = {"continent_total_population": "population", "continent_num_countries": "countries"}
    datasets = {
        "kpis": figures,
        "country_detail": _positions_by_option(gold.select(*DETAIL_COLUMNS), detail_order()).withColumnRenamed("population_2022", "population"),
        "top_10_countries": report_top10_by_continent(gold).withColumnRenamed("population_2022", "population"),
        "by_continent": _positions_by_option(
            report_by_continent(gold).withColumnsRenamed(totals), [desc("population"), asc("Continent")]
        ),
    }
    tables = []
    for name, df in datasets.items():
        values = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in DASHBOARD_COLUMNS.items()]
        tables.append(df.select(F.lit(name).alias("dataset"), "continent_filter", *values))
    return union_all(*tables)


# ---------------------------------------------------------------- queries over a data folder


def report_kpis_query(spark: SparkSession, data_dir: str, continent_filter: str = ALL) -> DataFrame:
    return report_kpis(gold_from_tables(spark, data_dir), continent_filter)


def report_country_detail_query(spark: SparkSession, data_dir: str, continent_filter: str = ALL) -> DataFrame:
    return report_country_detail(gold_from_tables(spark, data_dir), continent_filter)


def report_by_continent_query(spark: SparkSession, data_dir: str, continent_filter: str = ALL) -> DataFrame:
    return report_by_continent(gold_from_tables(spark, data_dir), continent_filter)


def report_top10_countries_query(spark: SparkSession, data_dir: str, continent_filter: str = ALL) -> DataFrame:
    return report_top10_countries(gold_from_tables(spark, data_dir), continent_filter)


def report_continent_filter_options_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_continent_filter_options(gold_from_tables(spark, data_dir))


def report_population_by_country_query(spark: SparkSession, data_dir: str, continent_filter: str = ALL) -> DataFrame:
    return report_population_by_country(gold_from_tables(spark, data_dir), continent_filter)


def report_countries_by_continent_query(spark: SparkSession, data_dir: str, continent_filter: str = ALL) -> DataFrame:
    return report_countries_by_continent(gold_from_tables(spark, data_dir), continent_filter)


def report_population_by_continent_query(spark: SparkSession, data_dir: str, continent_filter: str = ALL) -> DataFrame:
    return report_population_by_continent(gold_from_tables(spark, data_dir), continent_filter)


# Search term used when the report runs without one: a common letter pair, so
# the result exercises matches in several columns.
DEFAULT_SEARCH_TERM = "an"


def report_country_search_query(spark: SparkSession, data_dir: str, term: str = DEFAULT_SEARCH_TERM, continent_filter: str = ALL) -> DataFrame:
    return report_country_search(gold_from_tables(spark, data_dir), term, continent_filter)


def report_filter_facet_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_filter_facet_counts(gold_from_tables(spark, data_dir))


def report_kpis_by_continent_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_kpis_by_continent(gold_from_tables(spark, data_dir))


def report_top10_by_continent_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_top10_by_continent(gold_from_tables(spark, data_dir))


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by tests
# Each query reads the gold rows (GOLD_SQL) with the default filter 'All'.



_DETAIL_ORDER_SQL = (
    "population_2022 DESC NULLS LAST, country ASC NULLS FIRST, Continent ASC NULLS FIRST, "
    "capital ASC NULLS FIRST, region ASC NULLS FIRST, density_km2 ASC NULLS FIRST"
)

REPORT_KPIS_SQL = f"""
SELECT max(Continent) AS Continent, CAST(sum(population_2022) AS BIGINT) AS world_total_population,
       arg_max(country, struct_pack(p := population_2022, c := country)) FILTER (WHERE population_2022 IS NOT NULL)
         AS most_populous_country,
       avg(density_km2) AS avg_population_density, CAST(count(DISTINCT country) AS BIGINT) AS country_count
FROM ({GOLD_SQL}) g
"""

REPORT_COUNTRY_DETAIL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_DETAIL_ORDER_SQL}) AS INTEGER) AS position,
       country, Continent, capital, region, population_2022, density_km2
FROM ({GOLD_SQL}) g
"""

REPORT_BY_CONTINENT_SQL = f"""
SELECT DISTINCT Continent, continent_total_population, continent_num_countries FROM ({GOLD_SQL}) g
"""

REPORT_TOP10_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_DETAIL_ORDER_SQL}) AS INTEGER) AS position,
       country, Continent, capital, region, population_2022
FROM ({GOLD_SQL}) g ORDER BY {_DETAIL_ORDER_SQL} LIMIT 10
"""

REPORT_CONTINENT_FILTER_OPTIONS_SQL = f"""
WITH o AS (SELECT 'All' AS Continent UNION ALL SELECT DISTINCT Continent FROM ({GOLD_SQL}) g WHERE Continent IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN Continent = 'All' THEN 0 ELSE 1 END, Continent) AS INTEGER) AS position,
       Continent FROM o
"""

REPORT_POPULATION_BY_COUNTRY_SQL = f"""
SELECT country, CAST(sum(population_2022) AS BIGINT) AS population_2022 FROM ({GOLD_SQL}) g GROUP BY country
"""

REPORT_COUNTRIES_BY_CONTINENT_SQL = f"""
SELECT Continent, CAST(sum(continent_num_countries) AS BIGINT) AS continent_num_countries
FROM ({REPORT_BY_CONTINENT_SQL}) b GROUP BY Continent
"""

REPORT_POPULATION_BY_CONTINENT_SQL = f"""
WITH s AS (SELECT Continent, CAST(sum(continent_total_population) AS BIGINT) AS continent_total_population
           FROM ({REPORT_BY_CONTINENT_SQL}) b GROUP BY Continent)
SELECT CAST(row_number() OVER (ORDER BY continent_total_population DESC NULLS LAST, Continent ASC NULLS FIRST) AS INTEGER)
         AS position, Continent, continent_total_population
FROM s
"""

REPORT_COUNTRY_SEARCH_SQL = f"""
SELECT country, Continent, capital, region, population_2022, density_km2 FROM ({GOLD_SQL}) g
WHERE coalesce(contains(lower(country), lower('{DEFAULT_SEARCH_TERM}')), false)
   OR coalesce(contains(lower(Continent), lower('{DEFAULT_SEARCH_TERM}')), false)
   OR coalesce(contains(lower(capital), lower('{DEFAULT_SEARCH_TERM}')), false)
   OR coalesce(contains(lower(region), lower('{DEFAULT_SEARCH_TERM}')), false)
"""

REPORT_FILTER_FACET_COUNTS_SQL = f"""
WITH g AS ({GOLD_SQL})
SELECT 'All' AS continent_filter, CAST(count(*) AS BIGINT) AS option_rows,
       CAST(count_if(population_2022 IS NOT NULL) AS BIGINT) AS matching_rows FROM g
UNION ALL
SELECT Continent, CAST(count(*) AS BIGINT), CAST(count_if(population_2022 IS NOT NULL) AS BIGINT)
FROM g WHERE Continent IS NOT NULL AND Continent <> 'All' GROUP BY Continent
"""

REPORT_KPIS_BY_CONTINENT_SQL = f"""
WITH g AS ({GOLD_SQL}),
opts AS (SELECT 'All' AS continent_filter UNION SELECT DISTINCT Continent FROM g WHERE Continent IS NOT NULL)
SELECT o.continent_filter, max(g.Continent) AS Continent, CAST(sum(g.population_2022) AS BIGINT) AS world_total_population,
       arg_max(g.country, struct_pack(p := g.population_2022, c := g.country)) FILTER (WHERE g.population_2022 IS NOT NULL)
         AS most_populous_country,
       avg(g.density_km2) AS avg_population_density, CAST(count(DISTINCT g.country) AS BIGINT) AS country_count
FROM opts o LEFT JOIN g ON o.continent_filter = 'All' OR g.Continent = o.continent_filter
GROUP BY o.continent_filter
"""

REPORT_TOP10_BY_CONTINENT_SQL = f"""
WITH g AS ({GOLD_SQL}),
opts AS (SELECT 'All' AS continent_filter UNION SELECT DISTINCT Continent FROM g WHERE Continent IS NOT NULL),
r AS (SELECT o.continent_filter, g.*,
             row_number() OVER (PARTITION BY o.continent_filter ORDER BY {_DETAIL_ORDER_SQL}) AS rn
      FROM opts o JOIN g ON o.continent_filter = 'All' OR g.Continent = o.continent_filter)
SELECT continent_filter, CAST(rn AS INTEGER) AS position, country, Continent, capital, region, population_2022
FROM r WHERE rn <= 10
"""
