"""The screening chain: returned manifest and every written stage equal their own queries; reruns replace."""

import tempfile

from surveyframe.plans import chain, manifests, screening
from tests.oracle import rows_of


def _same(a, b):
    assert a.columns == b.columns
    assert sorted(rows_of(a), key=repr) == sorted(rows_of(b), key=repr)


def test_chain_stages_equal_queries(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="chain-")
    for _ in range(2):
        manifest = chain.run_fever_screening(spark, odd_dir, out)
        _same(manifest, manifests.fever_job_manifest(spark, odd_dir))
    stages = {
        "fever_data_availability": screening.fever_data_availability,
        "availability_left_out": screening.availability_left_out,
        "eligible_surveys": screening.eligible_surveys,
        "latest_survey_per_country": screening.latest_survey_per_country,
        "endemic_country_coverage": screening.endemic_country_coverage,
        "treatment_question_flags": screening.treatment_question_flags,
        "unknown_country_code_audit": screening.unknown_country_code_audit,
        "country_name_mismatch_audit": screening.country_name_mismatch_audit,
        "non_endemic_surveys_audit": screening.non_endemic_surveys_audit,
        "fever_manifest_unmatched": manifests.fever_manifest_unmatched,
    }
    for name, job in stages.items():
        _same(spark.read.parquet(f"{out}/{name}"), job(spark, odd_dir))
    review = spark.read.option("header", True).csv(f"{out}/review/treatment_question_flags")
    assert review.count() == screening.treatment_question_flags(spark, odd_dir).count()
