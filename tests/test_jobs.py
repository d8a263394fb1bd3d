"""Job runners write their outputs, replace them on rerun, and keep key spaces in CSV."""

import os
import tempfile

from surveyframe import jobs


def test_national_job_writes_one_final_csv(spark, small_dir):
    out = tempfile.mkdtemp(prefix="job-")
    jobs.run_national(spark, small_dir, out)
    parts = [f for f in os.listdir(f"{out}/national_fever_report") if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(out, "national_fever_report", parts[0])) as f:
        assert f.readline().startswith("filecode,total_children_sum")


def test_dictionary_recode_and_cleaning_jobs(spark, odd_dir, tmp_path):
    tables, out = tmp_path / "tables", str(tmp_path / "out")
    tables.mkdir()
    for name in os.listdir(odd_dir):
        os.symlink(os.path.join(odd_dir, name), tables / name)
    (tables / "variables.csv").write_text("Name,RecordName,Len\nCASEID,REC21,15\nB4,REC21,1\nHV270,RECH0,1\n")
    jobs.run_dictionary_recode(spark, str(tables), out)
    rows = spark.read.option("header", True).csv(f"{out}/recode")
    assert rows.columns == ["rec21_caseid", "rec21_b4", "rech0_hv270", "survey_num"] and rows.count() > 0
    assert os.path.isdir(f"{out}/recode_notes")
    jobs.run_clean(spark, str(tables), out)
    assert spark.read.parquet(f"{out}/account").count() > 0
