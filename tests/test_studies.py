"""The whole studies: results, written stages, and what a rerun on fewer surveys leaves."""

import os
import tempfile

from surveyframe.plans import studies
from tests.oracle import assert_same_rows, rows_of


def _same(a, b):
    assert a.columns == b.columns
    assert sorted(rows_of(a), key=repr) == sorted(rows_of(b), key=repr)


def test_fever_study(spark, odd_dir):
    assert_same_rows(studies.fever_study_chain(spark, odd_dir), odd_dir, studies.FEVER_STUDY_SQL)


def test_reported_surveys_are_those_of_the_study(spark, odd_dir):
    exits = studies.survey_exit_report(spark, odd_dir)
    assert_same_rows(exits, odd_dir, studies.SURVEY_EXIT_REPORT_SQL)
    reported = {r.survey_num for r in exits.filter("outcome = 'reported'").collect()}
    assert reported == {r.survey_num for r in studies.fever_study_chain(spark, odd_dir).collect()}
