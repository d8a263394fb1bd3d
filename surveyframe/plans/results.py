"""The final national table from result files: regional CSVs of each survey file and yearly country indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.plans import indicators
from surveyframe.sources.indicators import read_indicators
from surveyframe.sources.records import read_records

REGIONAL_SUFFIX = "_Fever_By_Region_Table_Weighted.csv"


def read_regional_results(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Regional counts of every result file in ``files`` (``path_unix``); the survey file is named by the file's name."""
    code = F.regexp_extract("path_unix", f"([^/]*){REGIONAL_SUFFIX}$", 1)
    counts = [f"{c}_region_count" for c in indicators.COUNTS]
    rows = read_records(spark, files.select("path_unix", code.alias("filecode")), counts, keep=["filecode"])
    return rows.select("filecode", *[F.col(c).try_cast("double").alias(c) for c in counts])


def national_report_from_files(spark: SparkSession, regional_files: DataFrame, indicator_files: DataFrame,
                               catalog: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Each survey's national rates with its nearest-year country indicators, read from files (``path_unix``)."""
    rollup = indicators.rollup_regions(read_regional_results(spark, regional_files))
    series = indicators.long_series(read_indicators(spark, indicator_files))
    pairs = indicators.nearest_pairs(indicators.surveys_with_iso3(catalog, country_codes), series)
    return indicators.national_report(rollup, indicators.nearest_indicators_wide(pairs))[0]
