"""Record tables may be far larger than their files suggest, so no join gathers one in the driver."""

from __future__ import annotations

import re

import pytest
from surveyframe.plans import  reports
from surveyframe.sources.tables import SurveyTables


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """One made-up household with a mother and two children, in files small enough to broadcast."""
    folder = str(tmp_path_factory.mktemp("records"))
    rows = {
        "households": [{"survey_num": 1, "hhid": "h1", "hv024": "3", "hv025": "1", "hv270": "2"}],
        "women": [{"survey_num": 1, "caseid": "h1  1", "v001": "1", "v005": "1000000", "v012": "30", "v024": "4"}],
        "births": [{"survey_num": 1, "caseid": "h1  1", "bidx": b, "b2": "2010", "b4": "1", "b5": "1", "b8": "2"} for b in (" 1", " 2")],
        "child_health": [{"survey_num": 1, "caseid": "h1  1", "hidx": " 2", "h22": "1", "h31": "0", "h31b": "", "h31c": "", "h32a": "1"}],
        "child_medicines": [{"survey_num": 1, "caseid": "h1  1", "hidx": " 2", "h37a": "1"}],
    }
    for name, table in rows.items():
        kinds = ", ".join(f"{c} {'long' if c == 'survey_num' else 'string'}" for c in table[0])
        spark.createDataFrame([tuple(r.values()) for r in table], kinds).write.parquet(f"{folder}/{name}.parquet")
    return SurveyTables(spark, folder)


def planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clusters_meet_their_totals_by_a_shuffle(spark):
    """Two made-up clusters of one survey file: the written clusters look small, but there may be very many."""
    children = spark.createDataFrame([("1.AA", v, 1_000_000, f, 0, 0) for v, f in (("1", 1), ("1", 0), ("2", 0), ("2", 0))],
                                     "filecode string, v001 string, weight_units long, fever int, full_treat int, any_treat int")
    errors = reports.rate_errors(children)
    assert "Inner, Build" not in planned(errors)
    got = {r.rate_name: (r.rate, r.clusters, r.standard_error) for r in errors.collect()}
    assert got == {"fever_occurrence": (0.25, 2, 0.25), "fever_full_treat": (0.0, 1, None), "fever_any_treat": (0.0, 1, None)}
