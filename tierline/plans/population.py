"""Population refinement: bronze population and country tables to silver and gold.

Silver cleans the population rows (space trimming, de-duplication of whole
rows, NULL keys dropped) and enriches them with capital, region and first
currency code from the country records. Gold repeats each continent's
population total and country count on every silver row, so reports need no
further join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions import first_element_field, simple_lower, trim_strings
from tierline.operators.aggregates import group_totals, row_counts
from tierline.operators.joins import attach_group_totals, enrich_left
from tierline.operators.ordering import asc, desc, top_k, with_positions
from tierline.operators.relational import drop_null_keys, rename_columns
from tierline.plans.common import new_lakehouse, read_input, stored
from tierline.sources.files import csv_scan_declared, json_records_scan
from tierline.sources.tables import Lakehouse, overwrite_replace_schema, overwrite_table

# Declared schema of the population CSV, bound by position; the file's own
# header names (such as "2022 Population") are ignored.
POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("Rank", T.IntegerType()),
        T.StructField("CCA3", T.StringType()),
        T.StructField("Country_Territory", T.StringType()),
        T.StructField("Capital", T.StringType()),
        T.StructField("Continent", T.StringType()),
        T.StructField("Population_2022", T.IntegerType()),
        T.StructField("Population_2020", T.IntegerType()),
        T.StructField("Population_2015", T.IntegerType()),
        T.StructField("Population_2010", T.IntegerType()),
        T.StructField("Population_2000", T.IntegerType()),
        T.StructField("Population_1990", T.IntegerType()),
        T.StructField("Population_1980", T.IntegerType()),
        T.StructField("Population_1970", T.IntegerType()),
        T.StructField("Area_km2", T.IntegerType()),
        T.StructField("Density_per_km2", T.DoubleType()),
        T.StructField("Growth_Rate", T.DoubleType()),
        T.StructField("World_Population_Percentage", T.DoubleType()),
    ]
)

# Country records as the JSON list gives them.
COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("alpha3Code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("capital", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField(
            "currencies",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("code", T.StringType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("symbol", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

# Bronze to silver renames of the population columns.
SILVER_RENAMES = {
    "Country_Territory": "country",
    "Population_2022": "population_2022",
    "Area_km2": "area_km2",
    "Density_per_km2": "density_km2",
    "Growth_Rate": "growth_rate",
    "World_Population_Percentage": "world_population_pct",
}

SILVER_COLUMNS = [
    "CCA3",
    "country",
    "Continent",
    "population_2022",
    "area_km2",
    "density_km2",
    "growth_rate",
    "capital",
    "currency_code",
    "region",
]

GOLD_COLUMNS = ["Continent"] + [c for c in SILVER_COLUMNS if c != "Continent"] + [
    "continent_total_population",
    "continent_num_countries",
]

BRONZE_POPULATION = "brz_world_population"
BRONZE_COUNTRIES = "brz_countries_api"
SILVER_POPULATION = "slv_population"
GOLD_POPULATION = "gld_population"


# ---------------------------------------------------------------- bronze


def population_bronze_from_rows(rows: DataFrame) -> DataFrame:
    """Population rows already typed as declared, given the declared names by position."""
    return rows.toDF(*POPULATION_SCHEMA.fieldNames())


def country_bronze_from_records(records: DataFrame) -> DataFrame:
    """Country records with the key named as the JSON list names it."""
    return records.withColumnRenamed("alpha3code", "alpha3Code").select(*COUNTRY_SCHEMA.fieldNames())


def load_population_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bronze population from landed CSV files, declared schema bound by position."""
    return csv_scan_declared(spark, path, POPULATION_SCHEMA)


def load_country_json(spark: SparkSession, path: str) -> DataFrame:
    """Bronze countries from landed files, each one JSON array of records."""
    return json_records_scan(spark, path, COUNTRY_SCHEMA)


# ---------------------------------------------------------------- silver


def conform_population(bronze: DataFrame) -> DataFrame:
    """Population side of silver: renamed, space-trimmed, whole-row distinct, keys present."""
    # trim(x) is NULL exactly when x is, so the key check can run on the raw
    # columns, where the Parquet scan can apply it.
    present = drop_null_keys(bronze, ["CCA3", "Country_Territory"])
    renamed = trim_strings(rename_columns(present, SILVER_RENAMES))
    kept = renamed.select(
        "CCA3",
        "country",
        "Capital",
        "Continent",
        "population_2022",
        "area_km2",
        "density_km2",
        "growth_rate",
        "world_population_pct",
    )
    return kept.dropDuplicates()


def conform_countries(bronze: DataFrame) -> DataFrame:
    """Country side of silver: untrimmed key, capital, region and first currency code."""
    kept = bronze.select(
        "alpha3Code",
        "capital",
        "region",
        first_element_field("currencies", "code").alias("currency_code"),
    )
    return drop_null_keys(kept, ["alpha3Code"]).dropDuplicates()


def silver_conform(population_bronze: DataFrame, country_bronze: DataFrame) -> DataFrame:
    """Silver population: cleaned rows left-joined to country attributes on the exact code.

    A population row matching k country rows yields k rows; an unmatched row
    keeps NULL capital, currency code and region.
    """
    pop = conform_population(population_bronze)
    countries = conform_countries(country_bronze)
    joined = enrich_left(
        pop,
        countries,
        "CCA3",
        "alpha3Code",
        ["capital", "currency_code", "region"],
        left_cols=["CCA3", "country", "Continent", "population_2022", "area_km2", "density_km2", "growth_rate"],
    )
    return joined.select(*SILVER_COLUMNS)


def code_mismatches(population_bronze: DataFrame, country_bronze: DataFrame) -> DataFrame:
    """Codes found on one side of the silver join only, with the near-identical code of the other side.

    Codes are near-identical when they are equal without spaces and tabs at
    their ends, ignoring case; the least such code is given.
    """
    sides = {
        "population": conform_population(population_bronze).select(F.col("CCA3").alias("code")),
        "country": conform_countries(country_bronze).select(F.col("alpha3Code").alias("code")),
    }
    counts = [df.groupBy("code").agg(F.lit(side).alias("side"), F.count(F.lit(1)).alias("row_count")) for side, df in sides.items()]
    codes = counts[0].union(counts[1]).withColumn("_form", simple_lower(F.btrim("code", F.lit(" \t"))))
    alone = codes.groupBy("code", "_form").agg(F.count(F.lit(1)).alias("_sides"), F.max("side").alias("side"), F.sum("row_count").alias("row_count"))
    least = codes.groupBy("_form").agg(*[F.min(F.when(F.col("side") == side, F.col("code"))).alias(f"_{side}") for side in sides])
    near = F.when(F.col("side") == "population", F.col("_country")).otherwise(F.col("_population"))
    return alone.filter(F.col("_sides") == 1).join(least, "_form").select("code", "side", "row_count", near.alias("near_code"))


# ---------------------------------------------------------------- gold


def continent_totals(silver: DataFrame) -> DataFrame:
    """Population total and non-NULL country count per exact Continent value, NULL included."""
    return group_totals(silver, "Continent", "population_2022", "country", "continent_total_population", "continent_num_countries")


def gold_population(silver: DataFrame) -> DataFrame:
    """Silver rows with their continent's totals; NULL continents get NULL totals."""
    return attach_group_totals(silver, continent_totals(silver), "Continent").select(*GOLD_COLUMNS)


def largest_with_totals(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most populous gold rows with their continents' totals."""
    order = [desc("population_2022"), asc("country"), asc("CCA3"), asc("capital"), asc("region")]
    picked = gold.select(
        "country",
        "CCA3",
        "Continent",
        "population_2022",
        "continent_total_population",
        "continent_num_countries",
        "capital",
        "region",
    )
    return top_k(picked, order, k).drop("capital", "region")


# Census years carried by the population CSV, newest first.
CENSUS_YEARS = [2022, 2020, 2015, 2010, 2000, 1990, 1980, 1970]


def population_by_year(bronze: DataFrame) -> DataFrame:
    """Per Continent and census year: total population and number of reporting territories.

    Rows are cleaned as for silver: spaces trimmed, rows with a NULL code or
    name dropped, and repeats of (code, name, continent, yearly figures)
    dropped. The year columns are then unpivoted into rows, so the aggregate
    is one ``groupBy`` over (Continent, year).
    """
    present = drop_null_keys(bronze, ["CCA3", "Country_Territory"])
    cleaned = trim_strings(present.select("CCA3", "Country_Territory", "Continent", *[f"Population_{y}" for y in CENSUS_YEARS])).dropDuplicates()
    long = cleaned.unpivot(["CCA3", "Continent"], [f"Population_{y}" for y in CENSUS_YEARS], "census", "population")
    year = F.substring(F.col("census"), len("Population_") + 1, 4).cast("int")
    return long.groupBy("Continent", year.alias("year")).agg(
        F.sum("population").cast("bigint").alias("total_population"),
        F.count_distinct(F.when(F.col("population").isNotNull(), F.col("CCA3"))).cast("bigint").alias("reporting_territories"),
    )


def rank_history(bronze: DataFrame) -> DataFrame:
    """World rank of each territory in each census year, and the places gained since the census before.

    A territory is a distinct code; equal populations share a rank. Ranks come from
    positions in one distributed sort, so no year is ranked in a single task.
    """
    years = sorted(CENSUS_YEARS)
    named = drop_null_keys(trim_strings(bronze.select("CCA3", "Country_Territory", *[f"Population_{y}" for y in years])), ["CCA3", "Country_Territory"])
    territories = named.groupBy(F.col("CCA3").alias("cca3")).agg(
        F.max("Country_Territory").alias("country"), *[F.max(f"Population_{y}").cast("bigint").alias(str(y)) for y in years]
    )
    censuses = F.explode(F.array(*[F.struct(F.lit(y).alias("year"), F.lit(n).alias("census"), F.col(str(y)).alias("population")) for n, y in enumerate(years)]))
    counted = territories.select("cca3", "country", censuses.alias("c")).select("cca3", "country", "c.*").filter(F.col("population").isNotNull())
    placed = with_positions(counted, [F.asc("census"), F.desc("population")])
    first = placed.groupBy("census", "population").agg(F.min("position").alias("first"))
    starts = placed.groupBy("census").agg(F.min("position").alias("start"))  # one row per census
    ranked = placed.join(first, ["census", "population"]).join(F.broadcast(starts), "census").withColumn("world_rank", F.col("first") - F.col("start") + 1)
    by_census = Window.partitionBy("cca3").orderBy("census")
    before = F.when(F.lag("census").over(by_census) == F.col("census") - 1, F.lag("world_rank").over(by_census))
    return ranked.select("cca3", "year", "country", "population", "world_rank", (before - F.col("world_rank")).alias("places_gained"))


def population_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_history(population_bronze_from_rows(read_input(spark, data_dir, "population_rows")))


def population_history_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per continent for every census year of the landed rows."""
    return population_by_year(population_bronze_from_rows(read_input(spark, data_dir, "population_rows")))


# ---------------------------------------------------------------- whole job


def medallion_pipeline(spark: SparkSession, csv_path: str, json_path: str, lake: Lakehouse) -> dict[str, DataFrame]:
    """Land population CSV and country JSON in bronze, then build silver and gold.

    Every table is replaced, so a rerun on the same input leaves the same
    tables. Returns the four tables and the bronze row counts.
    """
    population = overwrite_replace_schema(load_population_csv(spark, csv_path), lake, BRONZE_POPULATION)
    countries = overwrite_table(load_country_json(spark, json_path), lake, BRONZE_COUNTRIES)
    counts = row_counts({BRONZE_POPULATION: population, BRONZE_COUNTRIES: countries})
    silver = overwrite_table(silver_conform(population, countries), lake, SILVER_POPULATION)
    gold = overwrite_table(gold_population(silver), lake, GOLD_POPULATION)
    return {
        BRONZE_POPULATION: population,
        BRONZE_COUNTRIES: countries,
        SILVER_POPULATION: silver,
        GOLD_POPULATION: gold,
        "bronze_row_counts": counts,
    }


# ---------------------------------------------------------------- queries over a data folder


def silver_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver built from the typed population rows and country records of a data folder."""
    population = population_bronze_from_rows(read_input(spark, data_dir, "population_rows"))
    countries = country_bronze_from_records(read_input(spark, data_dir, "country_records"))
    return silver_conform(population, countries)


def population_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territory codes that keep population rows and country records from matching."""
    population = population_bronze_from_rows(read_input(spark, data_dir, "population_rows"))
    return code_mismatches(population, country_bronze_from_records(read_input(spark, data_dir, "country_records")))


def gold_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold built from the typed input tables of a data folder.

    Silver feeds both the totals and the detail rows, so it is stored
    rather than cleaned and joined twice.
    """
    return gold_population(stored(silver_from_tables(spark, data_dir), "silver"))


def population_silver_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver population, written to its table by overwrite and read back."""
    lake = new_lakehouse(spark, "population")
    return overwrite_table(silver_from_tables(spark, data_dir), lake, SILVER_POPULATION)


def continent_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-continent totals of silver, the unknown (NULL) continent included."""
    return continent_totals(silver_from_tables(spark, data_dir))


def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each bronze table the batch job loads, every row counted."""
    return row_counts(
        {
            BRONZE_POPULATION: population_bronze_from_rows(read_input(spark, data_dir, "population_rows")),
            BRONZE_COUNTRIES: country_bronze_from_records(read_input(spark, data_dir, "country_records")),
        }
    )


def largest_countries_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most populous gold rows with their continents' totals."""
    return largest_with_totals(gold_from_tables(spark, data_dir))


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by tests

SILVER_SQL = """
WITH p AS (
  SELECT DISTINCT trim(cca3, ' ') AS CCA3, trim(country_territory, ' ') AS country,
         trim(capital, ' ') AS Capital, trim(continent, ' ') AS Continent,
         population_2022, area_km2, density_per_km2 AS density_km2, growth_rate,
         world_population_percentage AS world_population_pct
  FROM population_rows),
p2 AS (SELECT * FROM p WHERE CCA3 IS NOT NULL AND country IS NOT NULL),
a AS (
  SELECT DISTINCT alpha3code AS alpha3Code, capital, region, currencies[1].code AS currency_code
  FROM country_records),
a2 AS (SELECT * FROM a WHERE alpha3Code IS NOT NULL)
SELECT p2.CCA3, p2.country, p2.Continent, p2.population_2022, p2.area_km2, p2.density_km2,
       p2.growth_rate, a2.capital, a2.currency_code, a2.region
FROM p2 LEFT JOIN a2 ON p2.CCA3 = a2.alpha3Code
"""

CONTINENT_TOTALS_SQL = f"""
SELECT Continent, CAST(sum(population_2022) AS BIGINT) AS continent_total_population,
       CAST(count(country) AS BIGINT) AS continent_num_countries
FROM ({SILVER_SQL}) s GROUP BY Continent
"""

GOLD_SQL = f"""
WITH s AS ({SILVER_SQL}), t AS ({CONTINENT_TOTALS_SQL})
SELECT s.Continent, s.CCA3, s.country, s.population_2022, s.area_km2, s.density_km2, s.growth_rate,
       s.capital, s.currency_code, s.region, t.continent_total_population, t.continent_num_countries
FROM s LEFT JOIN t ON s.Continent = t.Continent
"""

BRONZE_ROW_COUNTS_SQL = """
SELECT 'brz_world_population' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM population_rows
UNION ALL
SELECT 'brz_countries_api', CAST(count(*) AS BIGINT) FROM country_records
"""

LARGEST_COUNTRIES_WITH_TOTALS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY population_2022 DESC NULLS LAST, country ASC NULLS FIRST,
         CCA3 ASC NULLS FIRST, capital ASC NULLS FIRST, region ASC NULLS FIRST) AS INTEGER) AS position,
       country, CCA3, Continent, population_2022, continent_total_population, continent_num_countries
FROM ({GOLD_SQL}) g
ORDER BY population_2022 DESC NULLS LAST, country ASC NULLS FIRST, CCA3 ASC NULLS FIRST,
         capital ASC NULLS FIRST, region ASC NULLS FIRST
LIMIT 10
"""

POPULATION_HISTORY_BY_CONTINENT_SQL = """
WITH c AS (
  SELECT DISTINCT trim(cca3, ' ') AS cca3, trim(country_territory, ' ') AS country, trim(continent, ' ') AS Continent,
         population_2022, population_2020, population_2015, population_2010, population_2000, population_1990,
         population_1980, population_1970
  FROM population_rows WHERE cca3 IS NOT NULL AND country_territory IS NOT NULL),
l AS (
  SELECT cca3, Continent, CAST(substr(census, 12, 4) AS INTEGER) AS year, population
  FROM c UNPIVOT INCLUDE NULLS (population FOR census IN (population_2022, population_2020, population_2015,
        population_2010, population_2000, population_1990, population_1980, population_1970)))
SELECT Continent, year, CAST(sum(population) AS BIGINT) AS total_population,
       CAST(count(DISTINCT cca3) FILTER (population IS NOT NULL) AS BIGINT) AS reporting_territories
FROM l GROUP BY Continent, year
"""

POPULATION_CODE_MISMATCHES_SQL = """
WITH p AS (
  SELECT DISTINCT trim(cca3, ' ') AS code, trim(country_territory, ' '), trim(capital, ' '), trim(continent, ' '),
         population_2022, area_km2, density_per_km2, growth_rate, world_population_percentage
  FROM population_rows WHERE cca3 IS NOT NULL AND country_territory IS NOT NULL),
a AS (SELECT DISTINCT alpha3code AS code, capital, region, currencies[1].code FROM country_records WHERE alpha3code IS NOT NULL),
c AS (SELECT code, 'population' AS side, count(*) AS row_count FROM p GROUP BY code
      UNION ALL SELECT code, 'country', count(*) FROM a GROUP BY code)
SELECT code, side, row_count,
       (SELECT min(o.code) FROM c o WHERE o.side <> c.side AND lower(trim(o.code, ' \t')) = lower(trim(c.code, ' \t'))) AS near_code
FROM c WHERE NOT EXISTS (SELECT 1 FROM c o WHERE o.side <> c.side AND o.code = c.code)
"""

POPULATION_RANK_HISTORY_SQL = """
WITH p AS (
  UNPIVOT (SELECT trim(cca3, ' ') AS cca3, max(trim(country_territory, ' ')) AS country, max(population_1970) AS "1970", max(population_1980) AS "1980",
                  max(population_1990) AS "1990", max(population_2000) AS "2000", max(population_2010) AS "2010", max(population_2015) AS "2015",
                  max(population_2020) AS "2020", max(population_2022) AS "2022"
           FROM population_rows WHERE cca3 IS NOT NULL AND country_territory IS NOT NULL GROUP BY trim(cca3, ' '))
  ON "1970", "1980", "1990", "2000", "2010", "2015", "2020", "2022" INTO NAME year VALUE population),
r AS (SELECT cca3, CAST(year AS INT) AS year, country, population, rank() OVER (PARTITION BY year ORDER BY population DESC) AS world_rank,
             list_position(['1970', '1980', '1990', '2000', '2010', '2015', '2020', '2022'], year) AS census FROM p)
SELECT r.cca3, r.year, r.country, r.population, r.world_rank, b.world_rank - r.world_rank AS places_gained
FROM r LEFT JOIN r b ON b.cca3 = r.cca3 AND b.census = r.census - 1
"""
