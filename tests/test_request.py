"""The general recode against expected-result SQL and rows worked out by hand."""
from surveyframe.plans.request import REQUESTED_RECODE_EXTRACT_SQL, requested_recode_extract, skipped_tables
from tests.oracle import assert_same_rows


def test_matches_sql(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        assert_same_rows(requested_recode_extract(spark, base), base, REQUESTED_RECODE_EXTRACT_SQL)
