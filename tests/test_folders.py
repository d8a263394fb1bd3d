"""Fever screening from folders that the test writes: loose, zipped, damaged and missing health records."""

import os
import zipfile

from surveyframe.plans import folders

SPEC = "record_name,name,label,item_seq\nREC43,H22,Fever?,2\nREC43,H22,Later,10\nREC43,H31,,3\nREC01,H31B,other record,4\n"


def test_screening_from_folders(spark, tmp_path):
    root = tmp_path / "surveys"

    def survey(code, health=None, packed=False, cut=None, below="", spec=SPEC):
        folder = root / below / code
        folder.mkdir(parents=True)
        (folder / f"{code}.FlatRecordSpec.CSV").write_text(spec)
        if health is not None and packed:
            with zipfile.ZipFile(folder / f"{code}.ZIP", "w") as archive:
                archive.writestr(f"{code}.rec43.csv", health)
            whole = (folder / f"{code}.ZIP").read_bytes()
            (folder / f"{code}.ZIP").write_bytes(whole[:cut])
        elif health is not None:
            (folder / f"{code}.REC43.csv").write_text(health)

    survey("1.AAIR11", "H22,H31,H31C\n0,1, 2\n1,,\n")
    survey("2.BBIR11", "h31b,H31,h22\n8,1,0\n7,2,0\n", packed=True, below="deep/er")
    survey("3.CCIR11", "H22\n1\n", packed=True, cut=60)
    survey("4.DDIR11")
    survey("5.EEIR11", "", spec="record_name,name,label,item_seq\n")
    out = str(tmp_path / "out")
    for _ in range(2):
        got = sorted(map(tuple, folders.availability_from_folders(spark, str(root), out).collect()))
        assert got == [("1.AAIR11", "file", 1, 1, "Fever?", None, None, None), ("2.BBIR11", "archive", 0, 1, "Fever?", None, None, None),
                       ("3.CCIR11", "unreadable", 0, 0, "Fever?", None, None, None), ("4.DDIR11", "missing", 0, 0, "Fever?", None, None, None),
                       ("5.EEIR11", "file", 0, 0, None, None, None, None)]
    report = spark.read.option("header", True).csv(f"{out}/unreadable_files").collect()
    assert [(r.file_code, os.path.basename(r.path)) for r in report] == [("3.CCIR11", "3.CCIR11.ZIP")] and report[0].read_error
