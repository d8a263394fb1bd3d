"""Screening jobs against their expected-result SQL (DuckDB), on the regular and the odd-row table sets."""

import pytest

from surveyframe.plans import screening as s
from tests.oracle import assert_same_rows

CASES = [
    (s.child_symptom_flags, s.CHILD_SYMPTOM_FLAGS_SQL),
    (s.fever_data_availability, s.FEVER_DATA_AVAILABILITY_SQL),
    (s.availability_left_out, s.AVAILABILITY_LEFT_OUT_SQL),
    (s.health_record_presence, s.HEALTH_RECORD_PRESENCE_SQL),
    (s.eligible_surveys, s.ELIGIBLE_SURVEYS_SQL),
    (s.latest_survey_per_country, s.LATEST_SURVEY_PER_COUNTRY_SQL),
    (s.endemic_country_coverage, s.ENDEMIC_COUNTRY_COVERAGE_SQL),
    (s.endemic_countries_without_surveys, s.ENDEMIC_COUNTRIES_WITHOUT_SURVEYS_SQL),
    (s.unknown_country_code_audit, s.UNKNOWN_COUNTRY_CODE_AUDIT_SQL),
    (s.country_name_mismatch_audit, s.COUNTRY_NAME_MISMATCH_AUDIT_SQL),
    (s.non_endemic_surveys_audit, s.NON_ENDEMIC_SURVEYS_AUDIT_SQL),
    (s.catalog_repeats_audit, s.CATALOG_REPEATS_AUDIT_SQL),
    (s.survey_country_lookup, s.SURVEY_COUNTRY_LOOKUP_SQL),
    (s.treatment_label_guess, s.TREATMENT_LABEL_GUESS_SQL),
    (s.treatment_question_flags, s.TREATMENT_QUESTION_FLAGS_SQL),
    (s.survey_details_current, s.SURVEY_DETAILS_CURRENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, odd_dir, job, sql):
    for base in (small_dir, odd_dir):
        assert_same_rows(job(spark, base), base, sql)
