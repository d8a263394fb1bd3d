"""The final national table read from result files equals the one made from the tables."""

import os
import tempfile

import pandas as pd

from surveyframe.plans import indicators, results
from surveyframe.sources.tables import SurveyTables
from tests.oracle import assert_same_rows


def test_report_from_files_matches_tables(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="results-")
    regional = pd.read_parquet(os.path.join(tiny_dir, "regional_results.parquet"))
    paths = []
    for i, (code, rows) in enumerate(regional.groupby("filecode")):
        paths.append((os.path.join(root, f"{code}{results.REGIONAL_SUFFIX}"),))
        columns = [c for c in rows.columns if c != "filecode"]
        # Files may order their columns differently.
        rows[columns[::-1] if i == 0 else columns].to_csv(paths[-1][0], index=False)
    series = pd.read_parquet(os.path.join(tiny_dir, "indicator_series.parquet"))
    heads = {"country_name": "Country Name", "country_code": "Country Code", "indicator_name": "Indicator Name", "indicator_code": "Indicator Code"}
    series = series.rename(columns=heads | {c: c[1:] for c in series.columns if c[1:].isdecimal()})
    indicator_paths = []
    for name, rows in series.groupby("indicator_file"):
        indicator_paths.append((os.path.join(root, f"{name}.csv"),))
        with open(indicator_paths[-1][0], "w") as f:
            f.write("Source\nUpdated\n\n")
            rows.drop(columns="indicator_file").to_csv(f, index=False)
    t = SurveyTables(spark, tiny_dir)
    report = results.national_report_from_files(spark, spark.createDataFrame(paths, "path_unix string"),
                                                spark.createDataFrame(indicator_paths, "path_unix string"), t.survey_catalog, t.country_codes)
    assert_same_rows(report, tiny_dir, indicators.NATIONAL_FEVER_REPORT_SQL)
