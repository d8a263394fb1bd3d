"""Fever screening straight from survey folders: dictionaries and child health records are found by looking.

Below one top folder every survey file code F has a dictionary
``F.FlatRecordSpec.csv`` and perhaps a child health record ``F.REC43.csv``,
loose beside it or inside an archive ``F.zip`` there.  Names match in any case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.text import directory_of
from surveyframe.operators.relational import any_flags
from surveyframe.plans.screening import LABEL_VARIABLES, ari_flag, fever_flag, variable_labels
from surveyframe.session import shared_dir
from surveyframe.sources.files import archive_index, list_files
from surveyframe.sources.records import read_listed
from surveyframe.sources.sinks import staged, write_csv, write_table

DICTIONARY, HEALTH_RECORD = ".flatrecordspec.csv", ".rec43.csv"
HEALTH_COLUMNS = ["h22", "h31", "h31b", "h31c"]


def health_record_places(dictionaries: DataFrame, listing: DataFrame, members: DataFrame) -> DataFrame:
    """``(file_code, health_record, path, read_error)``: where each survey file's child health record is.

    ``health_record`` is 'file', 'archive', 'unreadable' (the survey's archive
    is damaged) or 'missing'; a loose file comes before one in an archive.
    """
    code = F.lower("file_code")
    folder = dictionaries.select("file_code", F.lower(directory_of("path_unix")).alias("folder"))
    wanted = folder.select("file_code", F.explode(F.array(
        F.struct(F.lit(1).alias("rank"), F.concat("folder", code, F.lit(HEALTH_RECORD)).alias("want")),
        F.struct(F.lit(2).alias("rank"), F.concat("folder", code, F.lit(".zip/"), code, F.lit(HEALTH_RECORD)).alias("want")),
        F.struct(F.lit(3).alias("rank"), F.concat("folder", code, F.lit(".zip")).alias("want")))).alias("w")).select("file_code", "w.*")
    no_error = F.lit(None).cast("string").alias("read_error")
    there = (listing.filter(F.lower("path_filename").endswith(HEALTH_RECORD)).select("path_unix", no_error)
             .unionByName(members.filter("member_path is not null").select(F.col("member_path").alias("path_unix"), no_error))
             .unionByName(members.filter("read_error is not null").select(F.col("archive").alias("path_unix"), "read_error")))
    found = wanted.join(there.withColumn("want", F.lower("path_unix")), "want")
    best = found.groupBy("file_code").agg(F.min(F.struct("rank", "path_unix", "read_error")).alias("b"))
    rank = F.col("b.rank")
    kind = F.when(rank == 1, "file").when(rank == 2, "archive").when(rank == 3, "unreadable").otherwise("missing")
    return dictionaries.select("file_code").distinct().join(best, "file_code", "left").select(
        "file_code", kind.alias("health_record"), F.col("b.path_unix").alias("path"), "b.read_error")


def screen_folders(spark: SparkSession, root: str, index_dir: str) -> tuple[DataFrame, DataFrame]:
    """(availability, unreadable files) of all surveys below ``root``.

    Availability has one row per file code with a dictionary: where its child
    health record is, whether that holds fever and respiratory data (0 where
    it is missing or unreadable), and the questions' labels.  Files that cannot
    be read are returned with the reason and never stop the job.  Archives'
    contents are kept under ``index_dir``, so that later runs open only new and
    changed ones.
    """
    listing = staged(list_files(spark, root), "listing")
    members = archive_index(listing.filter(F.lower("path_extension") == "zip"), index_dir)
    code = F.expr(f"left(path_filename, length(path_filename) - {len(DICTIONARY)})")
    dictionaries = listing.filter(F.lower("path_filename").endswith(DICTIONARY)).select("path_unix", code.alias("file_code"))
    spec, bad_spec = read_listed(dictionaries, ["record_name", "name", "label", "item_seq"], "path_unix")
    labels = variable_labels(spec.withColumns({"item_seq": F.col("item_seq").try_cast("int"), "label": F.nullif("label", F.lit(""))}), "REC43", LABEL_VARIABLES)

    places = staged(health_record_places(dictionaries, listing, members), "health-records")
    rows, bad = read_listed(places.filter("health_record in ('file', 'archive')").select("file_code", "path"), HEALTH_COLUMNS)
    flags = any_flags(rows, ["file_code"], {"has_fever_data": fever_flag(), "has_ari_data": ari_flag()})
    damaged = bad.select("file_code").distinct().withColumn("damaged", F.lit(True))
    availability = places.join(damaged, "file_code", "left").join(flags, "file_code", "left").join(labels, "file_code", "left").select(
        "file_code", F.when(F.col("damaged"), "unreadable").otherwise(F.col("health_record")).alias("health_record"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("has_fever_data", "has_ari_data")], *LABEL_VARIABLES.values())
    unreadable = (places.filter("health_record = 'unreadable'").select("file_code", "path", "read_error").unionByName(bad.select("file_code", "path", "read_error"))
                  .unionByName(bad_spec.select("file_code", F.col("path_unix").alias("path"), "read_error")))
    return availability, unreadable


def availability_from_folders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Screen all surveys below ``root`` and write the availability table and the list of unreadable files under ``out_dir``.

    The default is a folder of its own in the session's shared folder.
    """
    out_dir = out_dir or f"{shared_dir(spark)}/availability_from_folders"
    availability, unreadable = screen_folders(spark, root, f"{out_dir}/archive_index")
    write_csv(unreadable, f"{out_dir}/unreadable_files", single=True)
    return write_table(availability, f"{out_dir}/availability")
