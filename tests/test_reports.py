"""Fever reports against their expected-result SQL (DuckDB), and their sums against the regional results."""

import pytest

from surveyframe.plans import reports as r
from tests.oracle import assert_same_rows

CASES = [
    (r.fever_treatment_by_child, r.FEVER_TREATMENT_BY_CHILD_SQL),
    (r.fever_by_background, r.FEVER_BY_BACKGROUND_SQL),
    (r.fever_by_cluster, r.FEVER_BY_CLUSTER_SQL),
    (r.care_place_report, r.CARE_PLACE_REPORT_SQL),
    (r.fever_rate_errors, r.FEVER_RATE_ERRORS_SQL),
    (r.country_fever_trend, r.COUNTRY_FEVER_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_places_of_care(spark):
    """Made-up children with fever: two went to place A, one of them also to B, which nobody has judged yet; one went nowhere."""
    children = spark.createDataFrame([("f", 1, True, True, 2_000_000), ("f", 3, True, True, 1_000_000), ("f", 2, True, False, 4_000_000), ("f", None, True, False, 1_000_000),
                                      ("f", 2, False, False, 9_000_000)], "file_code string, sources long, case boolean, full boolean, weight_units long")
    questions = spark.createDataFrame([("f", "H32A", "a", 1, "Yes", None), ("f", "H32B", "late", 9, None, "?"), ("f", "H32B", "b", 2, None, "No"), ("f", "H32C", None, None, None, None),
                                       ("g", "H32A", "a", 1, "Yes", None)],
                                      "file_code string, name string, label string, start int, output_count_as_treatment_sought string, count_as_treatment_guess string")
    assert sorted(tuple(x) for x in r.care_places(children, questions).collect()) == [
        ("f", "H32A", "a", "Yes", 3.0, 0.375, 0.0), ("f", "H32B", "b", "?", 5.0, 0.625, 4.0), ("f", "H32C", None, None, 0.0, 0.0, 0.0)]


def test_jackknife(spark):
    """Made-up children of three clusters; the error is worked out here by leaving out each cluster."""
    clusters = {"1": [1, 0, 0, 1], "2": [1, 1, 0, 0, 0], None: [0, 0, 1]}
    rows = [("f", c, 2_000_000, v, None, None) for c, values in clusters.items() for v in values]
    got = {x.rate_name: x for x in r.rate_errors(spark.createDataFrame(rows, "filecode string, v001 string, weight_units long, fever int, full_treat int, any_treat int")).collect()}
    everyone = [v for values in clusters.values() for v in values]
    rate, k = sum(everyone) / len(everyone), len(clusters)
    pseudo = [k * rate - (k - 1) * (sum(everyone) - sum(v)) / (len(everyone) - len(v)) for v in clusters.values()]
    error = (sum((p - rate) ** 2 for p in pseudo) / (k * (k - 1))) ** 0.5
    assert got["fever_occurrence"].rate == round(rate, 9) and abs(got["fever_occurrence"].standard_error - error) < 1e-8
    assert got["fever_full_treat"].rate == 0 and got["fever_full_treat"].clusters == 3


@pytest.mark.parametrize("report", ["places", "errors"])
def test_children_are_read_once(spark, tmp_path, report):
    """What a report sums up from the children is written, so its later steps do not read them again.  The child is made up."""
    kinds = "filecode string, file_code string, v001 string, sources long, case boolean, full boolean, fever int, full_treat int, any_treat int, weight_units long"
    spark.createDataFrame([("f", "f", "1", 1, True, True, 1, 1, 1, 2_000_000)], kinds).write.parquet(str(tmp_path / "children"))
    children = spark.read.parquet(str(tmp_path / "children"))
    if report == "places":
        asked = "file_code string, name string, label string, start int, output_count_as_treatment_sought string, count_as_treatment_guess string"
        out = r.care_places(children.drop("filecode"), spark.createDataFrame([("f", "H32A", "a", 1, "Yes", None)], asked))
    else:
        out = r.rate_errors(children)
    assert out.count() == (1 if report == "places" else 3)
    assert not [f for f in out.inputFiles() if "/children/" in f]
