"""Sources against files the tests write: listings, archive members, indicator files, listed reads."""

import csv
import math
import os
import tempfile
import zipfile

import pandas as pd

from surveyframe.functions.text import whole_number
from surveyframe.operators.relational import sum_by
from surveyframe.sources.sinks import write_csv


def test_per_survey_output_follows_the_data(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = spark.range(0, 4000, 1, 16).selectExpr("id", "id % 5 as survey_num")
    write_csv(rows, out, by="survey_num")
    write_csv(rows.filter("survey_num != 2"), out, by="survey_num")
    folders = [p for p in os.listdir(out) if p.startswith("survey_num=")]
    assert sorted(folders) == [f"survey_num={k}" for k in (0, 1, 3, 4)]
    assert sum(name.startswith("part-") for f in folders for name in os.listdir(os.path.join(out, f))) <= 8


def test_sums_and_whole_numbers_have_no_size_limit(spark):
    values = spark.createDataFrame([(1, 1e-13), (1, None), (2, 1e27), (2, 1e27), (3, float("nan"))], "k int, x double")
    got = {r.k: r.x_sum for r in sum_by(values, ["k"], ["x"]).collect()}
    assert got[1] == 1e-13 and got[2] == 2e27 and got[3] != got[3]
    texts = spark.createDataFrame([("0" * 30 + "12",), (" -7 ",), ("9" * 30,), ("1.5",), ("",)], "t string")
    assert [r[0] for r in texts.select(whole_number("t")).collect()] == [12, -7, None, None, None]
