"""National roll-up and nearest-year indicator jobs against their expected-result SQL (DuckDB)."""

import pytest

from surveyframe.plans import indicators as i
from tests.oracle import assert_same_rows

CASES = [
    (i.national_fever_rollup, i.NATIONAL_FEVER_ROLLUP_SQL),
    (i.indicator_long_series, i.INDICATOR_LONG_SERIES_SQL),
    (i.survey_year_range, i.SURVEY_YEAR_RANGE_SQL),
    (i.survey_indicator_pairs, i.SURVEY_INDICATOR_PAIRS_SQL),
    (i.survey_nearest_indicators, i.SURVEY_NEAREST_INDICATORS_SQL),
    (i.national_fever_report, i.NATIONAL_FEVER_REPORT_SQL),
    (i.national_report_unmatched, i.NATIONAL_REPORT_UNMATCHED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, odd_dir, job, sql):
    for base in (small_dir, odd_dir):
        assert_same_rows(job(spark, base), base, sql)


def test_year_range_forms(spark):
    
    from surveyframe.functions.text import year_range

    df = spark.createDataFrame([(t,) for t in ["2003", "2008-09", "1999-02", "2008-2009", "n/a", " 2001 ", ""]], "y string")
    first, last = year_range("y")
    got = {r.y: (r.a, r.b) for r in df.select("y", first.alias("a"), last.alias("b")).collect()}
    assert got == {"2003": (2003, 2003), "2008-09": (2008, 2009), "1999-02": (1999, 2002),
                   "2008-2009": (2008, 2009), "n/a": (None, None), " 2001 ": (2001, 2001), "": (None, None)}
