"""The whole fever screening as one job: availability, eligible surveys, treatment questions, manifest.

Each stage is written to its own folder under the output folder and read back
before the next stage uses it.  Writing cuts the lineage (a lost executor
recomputes from the last written stage, not from the raw tables) and gives
reviewers every intermediate table.  Every write replaces the folder, so a
rerun on the same input replaces, never appends to, earlier outputs.

Stages (folder names): ``fever_data_availability`` and
``availability_left_out``; ``eligible_surveys`` and
``latest_survey_per_country``; ``endemic_country_coverage`` with the audits
``unknown_country_code_audit``, ``country_name_mismatch_audit`` and
``non_endemic_surveys_audit``; ``treatment_question_flags`` (also as CSV under
``review/`` for people to edit); ``fever_job_manifest`` and
``fever_manifest_unmatched``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from surveyframe.plans import manifests, screening
from surveyframe.session import shared_dir
from surveyframe.sources.sinks import write_csv, write_table
from surveyframe.sources.tables import SurveyTables


def study_dir(spark: SparkSession, study: str, base_dir: str) -> str:
    """Output folder of a study in the session's shared folder, one for each input folder, so that reruns replace it."""
    key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{study}/{key}"


def run_fever_screening(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run every screening stage from the raw tables under ``base_dir``, writing each under ``out_dir``.

    Returns the job manifest as read back from its written stage.
    """
    t = SurveyTables(spark, base_dir)
    # The child health records are read once, for the availability table and its audit.
    full = write_table(screening.availability_with_audit(t.record_spec, t.child_health), f"{out_dir}/availability_all")
    availability, left_out = screening.split_availability(full)
    availability = write_table(availability, f"{out_dir}/fever_data_availability")
    write_table(left_out, f"{out_dir}/availability_left_out")
    write_csv(availability, f"{out_dir}/review/fever_data_availability", single=True)

    eligible = write_table(screening.select_eligible(t.survey_catalog, t.country_codes, availability), f"{out_dir}/eligible_surveys")
    write_table(screening.latest_per_country(eligible), f"{out_dir}/latest_survey_per_country")
    coverage = screening.coverage_by_country(t.survey_catalog, t.country_codes, availability)
    write_table(coverage.select("iso3", "name", "survey_data"), f"{out_dir}/endemic_country_coverage")
    write_table(screening.unknown_country_codes(t.survey_catalog, t.country_codes), f"{out_dir}/unknown_country_code_audit")
    write_table(screening.country_name_mismatches(t.survey_catalog, t.country_codes), f"{out_dir}/country_name_mismatch_audit")
    write_table(screening.non_endemic_surveys(t.survey_catalog, t.country_codes, availability), f"{out_dir}/non_endemic_surveys_audit")

    questions = write_table(screening.question_flags(t.record_spec, eligible, t.earlier_flags), f"{out_dir}/treatment_question_flags")
    write_csv(questions, f"{out_dir}/review/treatment_question_flags", single=True)

    manifest, unmatched = manifests.fever_manifest(t.file_listing, questions, availability)
    write_table(unmatched, f"{out_dir}/fever_manifest_unmatched")
    return write_table(manifest, f"{out_dir}/fever_job_manifest")


def fever_screening_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the screening chain into the session's shared folder and return the manifest.

    Reruns on the same input replace the same outputs.
    """
    return run_fever_screening(spark, base_dir, study_dir(spark, "fever_screening_chain", base_dir))
