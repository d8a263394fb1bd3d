"""File listing, manifest and GPS matching jobs against their expected-result SQL (DuckDB)."""

import pytest

from surveyframe.plans import manifests as m
from tests.oracle import assert_same_rows

CASES = [
    (m.rec43_file_listing, m.REC43_FILE_LISTING_SQL),
    (m.fever_job_manifest, m.FEVER_JOB_MANIFEST_SQL),
    (m.fever_manifest_unmatched, m.FEVER_MANIFEST_UNMATCHED_SQL),
    (m.gps_version_candidates, m.GPS_VERSION_CANDIDATES_SQL),
    (m.gps_file_match, m.GPS_FILE_MATCH_SQL),
    (m.act_job_manifest, m.ACT_JOB_MANIFEST_SQL),
    (m.act_by_child_manifest, m.ACT_BY_CHILD_MANIFEST_SQL),
    (m.resolve_record_files, m.RESOLVE_RECORD_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small_dir, odd_dir, job, sql):
    for base in (small_dir, odd_dir):
        assert_same_rows(job(spark, base), base, sql)


def test_version_distance_limit(spark):
    from pyspark.sql import functions as F

    from surveyframe.functions.text import version_distance

    row = spark.range(1).select(
        version_distance(F.lit("9"), F.lit("A")).alias("a"),
        version_distance(F.lit(""), F.lit("1")).alias("b"),
        version_distance(F.lit("3"), F.lit("1")).alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == (8, 50, 2)
