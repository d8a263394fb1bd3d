"""National roll-up of regional results and nearest-year country indicators.

Regional weighted counts are summed per survey file and the rates recomputed
from the sums (regional rates are never averaged).  Country indicator series
arrive wide, one column per year; they are unpivoted to one row per
indicator, country and year, and each survey takes, per indicator, the value
of the year nearest its last fieldwork year (the earlier year on a tie).

Scale notes: the nearest-year pick is an equi-join on the country code
followed by a grouped ``min`` over (distance, year, value) structs, which
Spark pre-aggregates before the shuffle; each survey meets at most one row per
indicator and year, a bound fixed by the indicator list and the year range.
The wide result uses conditional aggregation over the known indicator names,
so no job runs to discover pivot values.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.text import leading_number, year_range
from surveyframe.operators.matching import lookup_first, match_sets, nearest_join
from surveyframe.operators.relational import pivot_fixed, ratio, sum_by, unpivot_columns
from surveyframe.sources.tables import SurveyTables

# Weighted counts reported per region and summed per survey file.
COUNTS = ["total_children", "total_young", "fever_occurrence", "fever_full_treat", "fever_any_treat"]

# Short names of the country indicator series, in output order.
INDICATORS = ["ClinicStaff", "Vaccination", "PowerAccess", "OutputTotal", "OutputGrowth", "OutputPerHead",
              "IncomePerHead", "HealthSpendHead", "HealthSpendPublic", "HealthSpendAll", "ReadingRate", "Midwives",
              "AntenatalCare", "SchoolComplete", "RuralShare", "UrbanShare"]


def rollup_regions(regional: DataFrame) -> DataFrame:
    """One national row per survey file: summed counts and rates recomputed from the sums.

    The fever rate divides by young children, not all children.  A rate is
    null when either side is null or the denominator is zero.
    """
    sums = sum_by(regional.select("filecode", *[F.col(f"{c}_region_count").alias(c) for c in COUNTS]),
                  ["filecode"], COUNTS)
    return sums.select(
        "filecode", *[f"{c}_sum" for c in COUNTS],
        ratio(F.col("fever_full_treat_sum"), F.col("fever_occurrence_sum")).alias("fever_full_treat_total_prop"),
        ratio(F.col("fever_any_treat_sum"), F.col("fever_occurrence_sum")).alias("fever_any_treat_total_prop"),
        ratio(F.col("fever_occurrence_sum"), F.col("total_young_sum")).alias("fever_occurrence_total_prop"),
    )


def national_fever_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """National counts and rates per survey file."""
    return rollup_regions(SurveyTables(spark, base_dir).regional_results)


NATIONAL_FEVER_ROLLUP_SQL = """
SELECT filecode,
       sum(total_children_region_count) AS total_children_sum, sum(total_young_region_count) AS total_young_sum,
       sum(fever_occurrence_region_count) AS fever_occurrence_sum,
       sum(fever_full_treat_region_count) AS fever_full_treat_sum,
       sum(fever_any_treat_region_count) AS fever_any_treat_sum,
       sum(fever_full_treat_region_count) / nullif(sum(fever_occurrence_region_count), 0) AS fever_full_treat_total_prop,
       sum(fever_any_treat_region_count) / nullif(sum(fever_occurrence_region_count), 0) AS fever_any_treat_total_prop,
       sum(fever_occurrence_region_count) / nullif(sum(total_young_region_count), 0) AS fever_occurrence_total_prop
FROM regional_results GROUP BY filecode
"""


def long_series(indicator_series: DataFrame) -> DataFrame:
    """Indicator series as one row per indicator, country and year with a value."""
    years = [c for c in indicator_series.columns if re.fullmatch("y[0-9]+", c)]
    long = unpivot_columns(
        indicator_series.select(F.col("indicator_file").alias("indicator"), "country_code", "country_name",
                                *[F.col(y).cast("double") for y in years]),
        ["indicator", "country_code", "country_name"], years, "__col", "value")
    return long.select("indicator", "country_code", "country_name",
                       F.substr("__col", F.lit(2)).cast("int").alias("year"), "value")


def indicator_long_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form of the country indicator series."""
    return long_series(SurveyTables(spark, base_dir).indicator_series)


INDICATOR_LONG_SERIES_SQL = """
SELECT indicator_file AS indicator, country_code, country_name,
       CAST(substr(col, 2, 4) AS INT) AS year, CAST(value AS DOUBLE) AS value
FROM (UNPIVOT (SELECT indicator_file, country_code, country_name, COLUMNS('^y[0-9]{4}$') FROM indicator_series)
      ON COLUMNS('^y[0-9]{4}$') INTO NAME col VALUE value)
WHERE value IS NOT NULL
"""


def year_ranges(catalog: DataFrame) -> DataFrame:
    """First and last fieldwork year per distinct (survey, year text)."""
    first, last = year_range("year")
    return catalog.select("survey_num", "year").distinct().select(
        "survey_num", "year", first.alias("yr_from"), last.alias("yr_to"))


def survey_year_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed fieldwork years per survey."""
    return year_ranges(SurveyTables(spark, base_dir).survey_catalog)


_YEAR_SQL = """
  CASE WHEN regexp_matches(trim({y}), '^[0-9]{{4}}(-[0-9]{{2}}|-[0-9]{{4}})?$') THEN CAST(substr(trim({y}), 1, 4) AS INT) END
"""
_YEAR_TO_SQL = """
  CASE WHEN regexp_matches(trim({y}), '^[0-9]{{4}}$') THEN CAST(trim({y}) AS INT)
       WHEN regexp_matches(trim({y}), '^[0-9]{{4}}-[0-9]{{2}}$') THEN
         CASE WHEN (CAST(substr(trim({y}), 1, 2) AS INT) * 100 + CAST(substr(trim({y}), 6, 2) AS INT))
                   < CAST(substr(trim({y}), 1, 4) AS INT)
              THEN CAST(substr(trim({y}), 1, 2) AS INT) * 100 + CAST(substr(trim({y}), 6, 2) AS INT) + 100
              ELSE CAST(substr(trim({y}), 1, 2) AS INT) * 100 + CAST(substr(trim({y}), 6, 2) AS INT) END
       WHEN regexp_matches(trim({y}), '^[0-9]{{4}}-[0-9]{{4}}$') THEN CAST(substr(trim({y}), 6, 4) AS INT) END
"""
SURVEY_YEAR_RANGE_SQL = f"""
SELECT survey_num, year, {_YEAR_SQL.format(y='year')} AS yr_from, {_YEAR_TO_SQL.format(y='year')} AS yr_to
FROM (SELECT DISTINCT survey_num, year FROM survey_catalog)
"""

SURVEY_KEY = ["survey_num", "country", "year", "country_survey_code"]


def surveys_with_iso3(catalog: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Distinct surveys with a known country code, their ISO3 code and last fieldwork year."""
    cc = country_codes.filter(F.col("survey_cc").isNotNull()).select(F.col("survey_cc").alias("__cc"), "iso3")
    _, last = year_range("year")
    s = catalog.select("survey_num", "country", "year", "country_code_short").distinct()
    return s.join(cc, F.col("country_code_short") == F.col("__cc")).select(
        "survey_num", "country", "year", F.col("country_code_short").alias("country_survey_code"),
        last.alias("yr_to"), F.col("iso3").alias("country_iso3_code"))


def nearest_pairs(surveys: DataFrame, series: DataFrame) -> DataFrame:
    """Per survey and indicator, the value from the year nearest the survey's last year; ties take the earlier year.

    Surveys without a last year and indicators without a value give no row.
    """
    pairs = nearest_join(surveys, series, ["country_iso3_code"], ["country_code"], "yr_to", "year",
                         per=["indicator"], values=["value"])
    return pairs.select(*SURVEY_KEY, "yr_to", "country_iso3_code", "indicator", "value",
                        F.col("pos_used").alias("year_used"), "offset")


def _pairs(t: SurveyTables) -> DataFrame:
    return nearest_pairs(surveys_with_iso3(t.survey_catalog, t.country_codes), long_series(t.indicator_series))


def survey_indicator_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-year indicator value per survey and indicator."""
    return _pairs(SurveyTables(spark, base_dir)).select(*SURVEY_KEY, "indicator", "value", "year_used", "offset")


def nearest_indicators_wide(pairs: DataFrame, names: list[str] = INDICATORS) -> DataFrame:
    """One wide row per survey: for each indicator its value and ``<name>_IndicatorYearUsed``."""
    return pivot_fixed(pairs, [*SURVEY_KEY, "yr_to", "country_iso3_code"], "indicator", names,
                       {"value": "", "year_used": "_IndicatorYearUsed"})


def survey_nearest_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-year indicators per survey, wide."""
    return nearest_indicators_wide(_pairs(SurveyTables(spark, base_dir)))


_PAIRS_SQL = f"""
WITH s AS (
  SELECT d.survey_num, d.country, d.year, d.country_code_short AS country_survey_code,
         {_YEAR_TO_SQL.format(y='d.year')} AS yr_to, c.iso3 AS country_iso3_code
  FROM (SELECT DISTINCT survey_num, country, year, country_code_short FROM survey_catalog) d
  JOIN country_codes c ON c.survey_cc = d.country_code_short),
l AS ({INDICATOR_LONG_SERIES_SQL}),
ranked AS (
  SELECT s.*, l.indicator, l.value, l.year AS year_used, l.year - s.yr_to AS "offset",
         row_number() OVER (PARTITION BY s.survey_num, s.country, s.year, s.country_survey_code, l.indicator
                            ORDER BY abs(l.year - s.yr_to), l.year) AS rn
  FROM s JOIN l ON l.country_code = s.country_iso3_code WHERE s.yr_to IS NOT NULL)
"""
SURVEY_INDICATOR_PAIRS_SQL = _PAIRS_SQL + """
SELECT survey_num, country, year, country_survey_code, indicator, value, year_used, "offset" FROM ranked WHERE rn = 1
"""
SURVEY_NEAREST_INDICATORS_SQL = _PAIRS_SQL + """
SELECT survey_num, country, year, country_survey_code, yr_to, country_iso3_code, """ + ", ".join(
    f"max(value) FILTER (WHERE indicator = '{n}') AS {n}, "
    f"max(year_used) FILTER (WHERE indicator = '{n}') AS {n}_IndicatorYearUsed" for n in INDICATORS) + """
FROM ranked WHERE rn = 1 GROUP BY survey_num, country, year, country_survey_code, yr_to, country_iso3_code
"""


def national_report(rollup: DataFrame, nearest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(final table, unmatched rollup rows): each national row with its survey's nearest-year indicators.

    A file code meets the surveys whose number equals its leading digits; the
    first survey row by (country, year, country code) is used, so rows never
    multiply.  Rollup rows without a match go to the second output.
    """
    keyed = rollup.withColumn("__sn", leading_number("filecode"))
    right = nearest.withColumn("__m", F.col("survey_num"))
    final = lookup_first(keyed, right, ["__sn"], ["__m"],
                         order=[F.col("country").asc(), F.col("year").asc(), F.col("country_survey_code").asc()])
    unmatched = match_sets(keyed, right, ["__sn"], ["__m"]).unmatched
    return final.drop("__sn"), unmatched


def _report(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t = SurveyTables(spark, base_dir)
    return national_report(rollup_regions(t.regional_results), nearest_indicators_wide(_pairs(t)))


def unmatched_audit(unmatched: DataFrame, catalog: DataFrame) -> DataFrame:
    """National rows left without indicators, and whether the catalog knows their survey."""
    known = catalog.select(F.col("survey_num").alias("__c")).distinct().withColumn("__hit", F.lit(True))
    return unmatched.join(known, F.col("__sn") == F.col("__c"), "left").select(
        "filecode", F.coalesce("__hit", F.lit(False)).alias("has_catalog_row"))


def national_fever_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final national table with nearest-year indicators."""
    return _report(spark, base_dir)[0]


def national_report_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """National rows without a survey with indicators, and whether the catalog knows their survey."""
    return unmatched_audit(_report(spark, base_dir)[1], SurveyTables(spark, base_dir).survey_catalog)


_SN_SQL = "CAST(nullif(regexp_extract(r.filecode, '^([0-9]+)', 1), '') AS BIGINT)"


def national_fever_report_sql(regional: str = "regional_results") -> str:
    """Expected-result SQL for the final national table over a table (or bracketed query) of regional results."""
    return f"""
WITH r AS ({NATIONAL_FEVER_ROLLUP_SQL.replace("FROM regional_results", f"FROM {regional}")}),
n AS (SELECT * FROM ({SURVEY_NEAREST_INDICATORS_SQL})
      QUALIFY row_number() OVER (PARTITION BY survey_num ORDER BY country, year, country_survey_code) = 1)
SELECT r.*, n.* FROM r JOIN n ON n.survey_num = {_SN_SQL}
"""


NATIONAL_FEVER_REPORT_SQL = national_fever_report_sql()
NATIONAL_REPORT_UNMATCHED_SQL = f"""
WITH r AS ({NATIONAL_FEVER_ROLLUP_SQL}),
n AS ({SURVEY_NEAREST_INDICATORS_SQL})
SELECT r.filecode, EXISTS (SELECT 1 FROM survey_catalog c WHERE c.survey_num = {_SN_SQL}) AS has_catalog_row
FROM r WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.survey_num = {_SN_SQL})
"""
