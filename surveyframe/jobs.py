"""Command-line runner: run a job over a folder of survey tables and write its outputs.

    python -m surveyframe.jobs <job> <tables folder> <output folder>

Jobs:

* ``birth-recode``: measures, per survey, whether each joined table would
  multiply birth rows and logs a warning for each table that would, then
  writes the flat birth table as one CSV folder per survey (key spaces kept).
* ``availability``: writes the availability table for review (CSV) and the
  file codes left out of it (audit).
* ``screening``: the whole fever screening chain; every stage under the output
  folder, review tables as CSV under ``review/``.
* ``national``: writes the national roll-up, the survey indicator table, the
  final national table as one CSV with a header, and the unmatched audit.
* ``fever-study``: from the raw tables to the final national table: job
  manifest, regional results, national rates, country indicators, audit.
* ``act-study``: from the raw tables to national antimalarial treatment rates:
  both job manifests, the table by child, the regional summary.
* ``exit-report``: for every downloaded survey, the stage of the fever study
  at which it drops out, or 'reported'.
* ``questions``: writes the treatment-question table for human review (CSV).
* ``watch-listing`` / ``watch-health``: bring the record-file resolution /
  the availability flags up to date with the file listing / child health
  files that have arrived under ``<tables folder>/file_listing.parquet`` /
  ``child_health.parquet`` (folders of Parquet files); state, checkpoint and
  the maintained table live under the output folder; ``--follow`` keeps
  watching for new files.
* ``file-recode``: the flat birth recode read from the per-survey CSV record
  files that the folder's ``file_listing`` table names (keys from each
  survey's dictionary), written as one CSV folder per survey, plus the file
  resolution (found, missing, ambiguous).

* ``dictionary-recode``: the variables of ``<tables folder>/variables.csv``
  (columns Name and RecordName) around each birth, joined by the keys of each
  survey's dictionary; one CSV folder per survey, and notes on what was skipped.
* ``folder-availability``: the availability table straight from survey folders
  (here the first folder is their top folder) and the files that cannot be read.
* ``clean``: clean copies of all record tables, and an account of every row.

Inputs are ``<tables folder>/<table>.parquet``; every output replaces what was
there before.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from surveyframe.plans import chain, cleaning, folders, indicators, manifests, recode, request, screening, studies
from surveyframe.plans.extract import extract_recode, write_recode_by_dictionary
from surveyframe.session import apply_recommended
from surveyframe.sources.sinks import write_csv, write_table
from surveyframe.sources.tables import SurveyTables
from surveyframe.streaming import incremental as inc

log = logging.getLogger("surveyframe.jobs")


def warn_fanout(spark: SparkSession, base_dir: str) -> list[tuple[int, str, int]]:
    """Log a warning for each (survey, joined table) whose keys would multiply birth rows; return them."""
    t = SurveyTables(spark, base_dir)
    report = recode.measure_fanout(t.births, t.child_health, t.women, t.households)
    multiplying = report.filter(F.col("joined_rows") > F.col("master_rows")).select(
        "survey_num", "record_name", (F.col("joined_rows") - F.col("master_rows")).alias("extra")).collect()
    for r in multiplying:
        log.warning("survey %s: joining %s adds %s birth rows (repeated keys)", r.survey_num, r.record_name, r.extra)
    return [(r.survey_num, r.record_name, r.extra) for r in multiplying]


def run_birth_recode(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    warn_fanout(spark, base_dir)
    recode.write_by_survey(recode.birth_recode_extract(spark, base_dir), f"{out_dir}/birth_recode")


def run_member_recode(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """The household members' extract, one folder per survey, and the records it skipped as blank."""
    recode.write_by_survey(request.requested_recode_extract(spark, base_dir), f"{out_dir}/member_recode")
    skipped = request.skipped_tables(request.member_request(spark, base_dir)[1], screening.eligible_surveys(spark, base_dir))
    write_csv(skipped, f"{out_dir}/member_recode_skipped", single=True)


def run_act_manifests(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    write_csv(manifests.act_job_manifest(spark, base_dir), f"{out_dir}/act_job_manifest", single=True)
    write_csv(manifests.act_by_child_manifest(spark, base_dir), f"{out_dir}/act_by_child_manifest", single=True)


def run_availability(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    t = SurveyTables(spark, base_dir)
    full = write_table(screening.availability_with_audit(t.record_spec, t.child_health), f"{out_dir}/availability_all")
    availability, left_out = screening.split_availability(full)
    availability = write_table(availability, f"{out_dir}/fever_data_availability")
    write_csv(availability, f"{out_dir}/review/fever_data_availability", single=True)
    write_csv(left_out, f"{out_dir}/availability_left_out", single=True)


def run_national(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    t = SurveyTables(spark, base_dir)
    studies.write_national(t.regional_results, indicators.survey_nearest_indicators(spark, base_dir), t.survey_catalog, out_dir)


def run_questions(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    write_csv(screening.treatment_question_flags(spark, base_dir), f"{out_dir}/treatment_question_flags",
              single=True)


def run_file_recode(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    t = SurveyTables(spark, base_dir)
    resolution = extract_recode(spark, t.record_spec, t.file_listing, f"{out_dir}/birth_recode")
    write_csv(resolution, f"{out_dir}/record_file_resolution", single=True)


def run_dictionary_recode(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    write_recode_by_dictionary(spark, base_dir, f"{base_dir}/variables.csv", out_dir)


def run_folder_availability(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    folders.availability_from_folders(spark, base_dir, out_dir)


def run_clean(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    t = SurveyTables(spark, base_dir)
    cleaning.clean_tables({r.name: getattr(t, r.name) for r in cleaning.record_tables()}, out_dir)


def run_watch_listing(spark: SparkSession, base_dir: str, out_dir: str, follow: bool = False) -> None:
    t = SurveyTables(spark, base_dir)
    q = inc.maintain_file_resolution(spark, t.record_spec, f"{base_dir}/file_listing.parquet", inc.StreamDirs(out_dir),
                                     once=not follow)
    if follow:
        q.awaitTermination()


def run_watch_health(spark: SparkSession, base_dir: str, out_dir: str, follow: bool = False) -> None:
    t = SurveyTables(spark, base_dir)
    q = inc.maintain_availability(spark, t.record_spec, f"{base_dir}/child_health.parquet", inc.StreamDirs(out_dir),
                                  once=not follow)
    if follow:
        q.awaitTermination()


def run_fever_study(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    studies.run_fever_study(spark, base_dir, out_dir)


def run_act_study(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    studies.run_act_study(spark, base_dir, out_dir)


def run_exit_report(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    write_csv(studies.survey_exit_report(spark, base_dir), f"{out_dir}/survey_exit_report", single=True)


def run_screening(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    chain.run_fever_screening(spark, base_dir, out_dir)


JOBS = {
    "birth-recode": run_birth_recode,
    "member-recode": run_member_recode,
    "act-manifests": run_act_manifests,
    "availability": run_availability,
    "screening": run_screening,
    "fever-study": run_fever_study,
    "act-study": run_act_study,
    "exit-report": run_exit_report,
    "national": run_national,
    "questions": run_questions,
    "file-recode": run_file_recode,
    "dictionary-recode": run_dictionary_recode,
    "folder-availability": run_folder_availability,
    "clean": run_clean,
    "watch-listing": run_watch_listing,
    "watch-health": run_watch_health,
}
WATCHERS = {"watch-listing", "watch-health"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m surveyframe.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--follow", action="store_true", help="keep watching for new files (watch jobs)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"surveyframe-{args.job}").getOrCreate()
    apply_recommended(spark)
    if args.job in WATCHERS:
        JOBS[args.job](spark, args.tables.rstrip("/"), args.output.rstrip("/"), follow=args.follow)
    else:
        JOBS[args.job](spark, args.tables, args.output.rstrip("/"))


if __name__ == "__main__":
    main()
