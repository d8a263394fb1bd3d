"""The two whole studies from raw tables to national rates, and what became of every survey.

Every stage is written under an output folder and read back by the next one.
A rerun replaces all of it, so a survey gone from the input is gone from every
output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.text import leading_number
from surveyframe.plans import indicators, manifests, medicines, screening, weighted
from surveyframe.plans.chain import study_dir
from surveyframe.sources.sinks import write_csv, write_table
from surveyframe.sources.tables import SurveyTables


def write_national(regional: DataFrame, nearest: DataFrame, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write and return the final national table made of regional results and country indicators.

    The national roll-up, the indicators and the audit of national rows without
    indicators are written beside it.
    """
    rollup = write_table(indicators.rollup_regions(regional), f"{out_dir}/national_fever_rollup")
    nearest = write_table(nearest, f"{out_dir}/survey_nearest_indicators")
    final, unmatched = indicators.national_report(rollup, nearest)
    write_csv(indicators.unmatched_audit(unmatched, catalog), f"{out_dir}/national_report_unmatched", single=True)
    write_csv(final, f"{out_dir}/national_fever_report", single=True)
    return final


def run_fever_study(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The fever study: job manifest, regional results (one folder per survey file), then the national tables."""
    t = SurveyTables(spark, base_dir)
    manifest = write_table(manifests.fever_job_manifest(spark, base_dir), f"{out_dir}/fever_job_manifest")
    regional = write_table(weighted.summarise_fever(t, manifest), f"{out_dir}/weighted_fever_summary", by="filecode")
    return write_national(regional, indicators.survey_nearest_indicators(spark, base_dir), t.survey_catalog, out_dir)


def fever_study_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """National fever and treatment rates with country indicators, computed from the raw record tables."""
    return run_fever_study(spark, base_dir, study_dir(spark, "fever_study_chain", base_dir))


FEVER_STUDY_SQL = indicators.national_fever_report_sql(f"({weighted.WEIGHTED_FEVER_SUMMARY_SQL})")


def run_act_study(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """The antimalarial study: both job manifests, the table by child, the regional summary, the national table."""
    write_table(manifests.act_job_manifest(spark, base_dir), f"{out_dir}/act_job_manifest")
    write_table(manifests.act_by_child_manifest(spark, base_dir), f"{out_dir}/act_by_child_manifest")
    t = SurveyTables(spark, base_dir)
    children = write_table(medicines.treated_children(t), f"{out_dir}/young_children")
    lists = medicines.survey_medicines(t.file_listing, t.medicine_flags)
    write_table(medicines.fever_children(children, lists), f"{out_dir}/act_treatment_by_child")
    regional = write_table(medicines.summarise_regions(children, lists), f"{out_dir}/weighted_act_summary")
    return write_table(medicines.national_treatment(regional), f"{out_dir}/national_treatment")


def act_study_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """National antimalarial treatment rates per survey file, computed from the raw tables."""
    return run_act_study(spark, base_dir, study_dir(spark, "act_study_chain", base_dir))


def survey_exits(surveys: DataFrame, steps: list[tuple[str, DataFrame]]) -> DataFrame:
    """Per survey, the outcome named by the first step whose table lacks it, or 'reported'."""
    outcome = F.lit("reported")
    for i, (name, table) in reversed(list(enumerate(steps))):
        surveys = surveys.join(table.select("survey_num").distinct().withColumn(f"__{i}", F.lit(True)), "survey_num", "left")
        outcome = F.when(F.col(f"__{i}").isNull(), name).otherwise(outcome)
    return surveys.select("survey_num", outcome.alias("outcome"))


def survey_exit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stage of the fever study at which each downloaded survey drops out."""
    t = SurveyTables(spark, base_dir)
    out_dir = study_dir(spark, "survey_exit_report", base_dir)
    # Written once: three later steps start from these two small tables.
    availability = write_table(screening.data_availability(t.record_spec, t.child_health)[0], f"{out_dir}/fever_data_availability")
    eligible = write_table(screening.select_eligible(t.survey_catalog, t.country_codes, availability), f"{out_dir}/eligible_surveys")
    questions = write_table(screening.question_flags(t.record_spec, eligible, t.earlier_flags), f"{out_dir}/treatment_question_flags")
    manifest = write_table(manifests.fever_manifest(t.file_listing, questions, availability)[0], f"{out_dir}/fever_job_manifest")

    def coded(df: DataFrame, code: str = "file_code") -> DataFrame:
        return df.select(leading_number(code).alias("survey_num"))

    known = t.survey_catalog.join(t.country_codes, F.col("country_code_short") == F.col("survey_cc"), "left_semi")
    return write_table(survey_exits(t.survey_catalog.select("survey_num").distinct(), [
        ("unknown country code", known),
        ("no fever or respiratory data", coded(availability.filter("has_fever_data = 1 OR has_ari_data = 1"))),
        ("not endemic", eligible),
        ("no treatment questions", coded(questions)),
        ("no record file", manifest),
        ("no weighted children", coded(weighted.summarise_fever(t, manifest), "filecode")),
        ("no indicators", indicators.survey_nearest_indicators(spark, base_dir)),
    ]), f"{out_dir}/survey_exit_report")


def _codes_sql(sql: str, code: str = "file_code") -> str:
    return f"SELECT TRY_CAST(regexp_extract({code}, '^([0-9]+)', 1) AS BIGINT) FROM ({sql})"


SURVEY_EXIT_REPORT_SQL = f"""
SELECT survey_num, CASE
  WHEN survey_num NOT IN (SELECT survey_num FROM survey_catalog WHERE country_code_short IN (SELECT survey_cc FROM country_codes WHERE survey_cc IS NOT NULL))
    THEN 'unknown country code'
  WHEN survey_num NOT IN ({_codes_sql(screening.FEVER_DATA_AVAILABILITY_SQL)} WHERE has_fever_data = 1 OR has_ari_data = 1) THEN 'no fever or respiratory data'
  WHEN survey_num NOT IN (SELECT survey_num FROM ({screening.ELIGIBLE_SURVEYS_SQL})) THEN 'not endemic'
  WHEN survey_num NOT IN ({_codes_sql(screening.TREATMENT_QUESTION_FLAGS_SQL)}) THEN 'no treatment questions'
  WHEN survey_num NOT IN (SELECT survey_num FROM ({manifests.FEVER_JOB_MANIFEST_SQL})) THEN 'no record file'
  WHEN survey_num NOT IN ({_codes_sql(weighted.WEIGHTED_FEVER_SUMMARY_SQL, 'filecode')}) THEN 'no weighted children'
  WHEN survey_num NOT IN (SELECT survey_num FROM ({indicators.SURVEY_NEAREST_INDICATORS_SQL})) THEN 'no indicators'
  ELSE 'reported' END AS outcome
FROM (SELECT DISTINCT survey_num FROM survey_catalog)
"""
