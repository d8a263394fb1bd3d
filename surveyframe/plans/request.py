"""Flat extracts for any variable request: any master record, survey list, linked records and join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.text import parent_key, whole_number
from surveyframe.operators.records import Link, flatten
from surveyframe.operators.relational import salted_lookup
from surveyframe.plans.screening import ELIGIBLE_SURVEYS_SQL, eligible_surveys
from surveyframe.sources.tables import SurveyTables


def filled_surveys(link: Link, survey: str = "survey_num") -> DataFrame:
    """Per survey of a linked record: whether any row has a requested value (``filled``)."""
    has = reduce(lambda a, b: a | b, (F.col(c).isNotNull() for c in link.columns), F.lit(False))
    return link.table.groupBy(survey).agg(F.max(has).alias("filled"))


def skipped_tables(links: Sequence[Link], surveys: DataFrame, survey: str = "survey_num") -> DataFrame:
    """``(survey_num, record)`` of the linked records that hold no requested value for a listed survey."""
    parts = [filled_surveys(link, survey).filter("not filled").select(survey, F.lit(link.prefix).alias("record")) for link in links]
    return reduce(DataFrame.unionByName, parts).join(surveys.select(survey).distinct(), survey, "left_semi")


def recode_request(master: DataFrame, prefix: str, keys: Sequence[str], columns: Sequence[str], links: Sequence[Link],
                   surveys: DataFrame, skip_blank: bool = False, survey: str = "survey_num") -> DataFrame:
    """One row per master row of the listed surveys, with the requested columns of every linked record.

    ``links`` name their join keys, so keys can be added to those that the
    records share; a link marked as not unique is reported as one that can
    multiply rows.  With ``skip_blank``, a linked record that holds no
    requested value for a survey counts as missing there: its columns are null
    instead of ``N/A``.
    """
    rows = salted_lookup(master, surveys.select(F.col(survey).alias("__listed")).distinct(), survey, "__listed", keys, "left_semi")
    if skip_blank:
        links = [replace(link, table=salted_lookup(
            link.table, filled_surveys(link, survey).filter("filled").select(F.col(survey).alias("__filled")),
            survey, "__filled", link.columns, "left_semi")) for link in links]
    return flatten(rows, prefix, keys, columns, links, survey)


def member_request(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[Link]]:
    """Household members as master, with the records linked to them.

    A woman meets her own line in the roster: to the household's key in her
    case id, her line number is added as a second key.
    """
    t = SurveyTables(spark, base_dir)
    women = Link("rec01", t.women, [(F.col("hhid"), parent_key("caseid")), (whole_number("hvidx").cast("string"), whole_number("v003").cast("string"))], ["v005", "v012"])
    return t.household_members, [women, Link("rech0", t.households, [(F.col("hhid"), "hhid")], ["hv270"])]


def requested_recode_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sex and age of every household member of the eligible surveys, with the woman's weight and age and the household's wealth."""
    members, links = member_request(spark, base_dir)
    return recode_request(members, "rech1", ["hhid", "hvidx"], ["hv104", "hv105"], links, eligible_surveys(spark, base_dir), skip_blank=True)


REQUESTED_RECODE_EXTRACT_SQL = f"""
WITH listed AS (SELECT DISTINCT survey_num FROM ({ELIGIBLE_SURVEYS_SQL})),
w AS (SELECT *, TRY_CAST(trim(v003) AS BIGINT) AS line FROM women
      WHERE survey_num IN (SELECT survey_num FROM women WHERE v005 IS NOT NULL OR v012 IS NOT NULL)),
h AS (SELECT * FROM households WHERE survey_num IN (SELECT survey_num FROM households WHERE hv270 IS NOT NULL))
SELECT m.survey_num, m.hhid AS rech1_hhid, m.hvidx AS rech1_hvidx,
       coalesce(m.hv104, 'N/A') AS rech1_hv104, coalesce(m.hv105, 'N/A') AS rech1_hv105,
       CASE WHEN w.caseid IS NOT NULL THEN coalesce(w.v005, 'N/A') END AS rec01_v005,
       CASE WHEN w.caseid IS NOT NULL THEN coalesce(w.v012, 'N/A') END AS rec01_v012,
       CASE WHEN h.hhid IS NOT NULL THEN coalesce(h.hv270, 'N/A') END AS rech0_hv270
FROM household_members m JOIN listed USING (survey_num)
LEFT JOIN w ON w.survey_num = m.survey_num AND left(w.caseid, length(w.caseid) - 3) = m.hhid AND w.line = TRY_CAST(trim(m.hvidx) AS BIGINT)
LEFT JOIN h ON h.survey_num = m.survey_num AND h.hhid = m.hhid
"""
