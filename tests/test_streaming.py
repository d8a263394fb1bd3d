"""Incremental jobs: after all input has arrived, across a stop and restart, they equal the batch jobs."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from surveyframe.plans import manifests, screening
from surveyframe.sources.tables import SurveyTables
from surveyframe.streaming import incremental as inc
from tests.oracle import rows_of


def _same(a, b):
    assert sorted(a.columns) == sorted(b.columns)
    cols = sorted(a.columns)
    assert sorted(rows_of(a.select(cols)), key=repr) == sorted(rows_of(b.select(cols)), key=repr)


def _split(df, order, parts, folder):
    """Write ``df`` as ``parts`` files in ``order`` (one file per part), returning the part paths."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.filter(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(paths, source):
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.replace(os.path.join(p, f), os.path.join(source, os.path.basename(p) + ".parquet"))


def test_file_resolution_survives_restart(spark, odd_dir):
    t = SurveyTables(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="stream-res-")
    parts = _split(t.file_listing, ["modified_at", "path_unix"], 4, os.path.join(work, "parts"))
    source = os.path.join(work, "listing")
    dirs = inc.StreamDirs(os.path.join(work, "job"))
    _move_in(parts[:2], source)
    inc.maintain_file_resolution(spark, t.record_spec, source, dirs, max_files=1)
    early = spark.read.parquet(source)
    _same(inc.file_resolution_table(spark, t.record_spec, dirs), manifests.resolve_files(t.record_spec, early))
    _move_in(parts[2:], source)
    inc.maintain_file_resolution(spark, t.record_spec, source, dirs, max_files=1)
    _same(inc.file_resolution_table(spark, t.record_spec, dirs), manifests.resolve_record_files(spark, odd_dir))


def test_state_does_not_grow_with_batches(spark, tmp_path):
    spec = spark.createDataFrame([("7.AAIR11", "REC43", "H22", "Fever", 1)], "file_code string, record_name string, name string, label string, item_seq int")
    file = "/data/surveys/scrape_2015/tables/7.AAIR11/7.AAIR11.REC43.csv"
    source, dirs = tmp_path / "listing", inc.StreamDirs(str(tmp_path / "job"))
    for day in range(4):  # the same file is listed every day
        spark.createDataFrame([(file, file.rsplit("/", 1)[1])], "path_unix string, path_filename string").coalesce(1).write.mode("append").parquet(str(source))
        inc.maintain_file_resolution(spark, spec, str(source), dirs)
    table = {r.record_name: (r.status, r.path_unix) for r in inc.file_resolution_table(spark, spec, dirs).collect()}
    assert table["REC43"] == ("found", file) and table["REC21"] == ("missing", None)
    assert [spark.read.parquet(f"{dirs.state}/{n}").count() for n in range(4)] == [1, 1, 1, 1]
    # A snapshot that a stopped job left unfinished is not read.
    (tmp_path / "job" / "state" / "9").mkdir()
    (tmp_path / "job" / "state" / "9" / "part-0.parquet").write_text("cut short")
    spark.createDataFrame([(file.replace("7.AAIR11.R", "7.copy.R"), "7.copy.REC43.csv")], "path_unix string, path_filename string").coalesce(1).write.mode("append").parquet(str(source))
    inc.maintain_file_resolution(spark, spec, str(source), dirs)
    assert inc.file_resolution_table(spark, spec, dirs).filter("status = 'ambiguous'").count() == 1


def test_availability_survives_restart(spark, odd_dir):
    t = SurveyTables(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="stream-av-")
    parts = _split(t.child_health, [F.xxhash64("caseid", "hidx", "h22"), "survey_num"], 5, os.path.join(work, "parts"))
    source = os.path.join(work, "child_health")
    dirs = inc.StreamDirs(os.path.join(work, "job"))
    _move_in(parts[:3], source)
    inc.maintain_availability(spark, t.record_spec, source, dirs, max_files=2)
    early = screening.data_availability(t.record_spec, spark.read.parquet(source))[0]
    _same(inc.availability_table(spark, dirs), early)
    _move_in(parts[3:], source)
    inc.maintain_availability(spark, t.record_spec, source, dirs, max_files=1)
    _same(inc.availability_table(spark, dirs), screening.fever_data_availability(spark, odd_dir))


def test_file_resolution_with_a_batch_of_no_record_files(spark, odd_dir):
    t = SurveyTables(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="stream-norec-")
    source = os.path.join(work, "listing")
    dirs = inc.StreamDirs(os.path.join(work, "job"))
    others = t.file_listing.filter(~F.lower("path_filename").endswith(".csv"))
    records = t.file_listing.filter(F.lower("path_filename").endswith(".csv"))
    _move_in(_split(others, ["path_unix"], 1, os.path.join(work, "a")), source)
    inc.maintain_file_resolution(spark, t.record_spec, source, dirs, max_files=1)
    assert inc.file_resolution_table(spark, t.record_spec, dirs).filter("status != 'missing'").count() == 0
    parts = _split(records, ["path_unix"], 1, os.path.join(work, "b"))
    for p in parts:
        os.rename(p, p + "-records")
    _move_in([p + "-records" for p in parts], source)
    inc.maintain_file_resolution(spark, t.record_spec, source, dirs, max_files=1)
    _same(inc.file_resolution_table(spark, t.record_spec, dirs), manifests.resolve_record_files(spark, odd_dir))


def test_birth_recode_takes_the_highest_complete_release(spark, odd_dir):
    t = SurveyTables(spark, odd_dir)
    root = os.path.join(tempfile.mkdtemp(prefix="stream-rel-"), "releases")
    dirs = inc.StreamDirs(os.path.join(os.path.dirname(root), "job"))
    a, b = [r.survey_num for r in t.births.groupBy("survey_num").count().orderBy("count").limit(2).collect()]

    def stage(release, nums, without=()):
        for name in inc.RECORD_TABLES:
            if name not in without:
                # Made-up edit: the birth year tells the releases apart.
                rows = getattr(t, name).filter(F.col("survey_num").isin(nums)).withColumn("release", F.lit(release))
                rows = rows.withColumn("b2", F.lit(str(release))) if name == "births" else rows
                rows.write.mode("append").partitionBy("release").parquet(os.path.join(root, name))

    def announce(release, nums):
        inc.announce_releases(spark.createDataFrame([(n, release) for n in nums], "survey_num long, release int"), root)

    def current():
        inc.maintain_birth_recode(spark, root, dirs)
        return {(r.survey_num, r.rec21_b2) for r in inc.birth_recode_table(spark, dirs).select("survey_num", "rec21_b2").distinct().collect()}

    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    try:
        for mode in ("static", "dynamic"):
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
            first = 5 if mode == "static" else 15
            stage(first, [a, b])
            announce(first, [a, b])
            assert current() == {(a, str(first)), (b, str(first))}
            stage(first - 1, [a])
            announce(first - 1, [a])
            assert current() == {(a, str(first)), (b, str(first))}, "an older release that arrives late changes nothing"
            stage(first + 1, [a], without=["women"])
            assert current() == {(a, str(first)), (b, str(first))}, "a release counts once it is complete"
            announce(first + 1, [a])
            assert current() == {(a, str(first + 1)), (b, str(first))}
            stage(first + 2, [b], without=["births"])
            announce(first + 2, [b])
            assert current() == {(a, str(first + 1))}, "a release without births leaves none"
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
