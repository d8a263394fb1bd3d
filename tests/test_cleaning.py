"""Clean record tables: the account equals its SQL, files are sorted, and cleaning again removes nothing."""

import glob

import pyarrow.parquet as pq

from surveyframe.plans import cleaning
from surveyframe.sources.tables import SurveyTables
from tests.oracle import assert_same_rows


def test_account_and_sorted_files(spark, odd_dir, tmp_path):
    t = SurveyTables(spark, odd_dir)
    tables = {r.name: getattr(t, r.name) for r in cleaning.record_tables()}
    account = cleaning.clean_tables(tables, str(tmp_path / "first"))
    assert_same_rows(account, odd_dir, cleaning.CLEAN_RECORD_TABLES_SQL)
    clean = {}
    for table in cleaning.record_tables():
        files = sorted(glob.glob(str(tmp_path / "first" / table.name / "outcome=kept" / "*.parquet")))
        rows = [tuple(r.values()) for f in files for r in pq.ParquetFile(f).read(["survey_num", *table.keys]).to_pylist()]
        assert rows == sorted(set(rows)) and len(rows) > 0
        clean[table.name] = spark.read.parquet(str(tmp_path / "first" / table.name / "outcome=kept"))
        assert clean[table.name].columns == tables[table.name].columns
    again = cleaning.clean_tables(clean, str(tmp_path / "second"))
    assert again.filter("row_count != kept or repeated + no_parent > 0").count() == 0


def test_hot_copies_and_missing_parents(spark, tmp_path):
    schema = {"households": "hhid string, hv001 string", "household_members": "hhid string, hvidx string", "women": "caseid string", "births": "caseid string, bidx string",
              "child_health": "caseid string, hidx string", "child_medicines": "caseid string, hidx string"}
    rows = {"households": [(1, "h1", None)] * 3 + [(1, "h2", "b"), (1, "h2", "a")], "household_members": [(1, "h1", "1"), (1, "h3", "1")], "women": [(1, "h1  1"), (1, "h3  1")],
            "births": [(1, "h1  1", "1")] * 2000 + [(1, "h3  1", "1"), (1, "h1  1", "2")], "child_health": [(1, "h1  1", "1"), (1, "h1  1", "3")], "child_medicines": []}
    tables = {n: spark.createDataFrame(rows[n], f"survey_num long, {s}") for n, s in schema.items()}
    got = {r.table_name: tuple(r)[2:] for r in cleaning.clean_tables(tables, str(tmp_path)).collect()}
    assert got == {"households": (5, 2, 3, 0), "household_members": (2, 1, 0, 1), "women": (2, 1, 0, 1), "births": (2002, 2, 1999, 1), "child_health": (2, 1, 0, 1)}
    copies = spark.read.parquet(str(tmp_path / "births_repeated")).collect()
    assert [(r.bidx, r.copies) for r in copies] == [("1", 1999)]
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "households_repeated")).collect()} == {(1, "h1", None, 2), (1, "h2", "b", 1)}
