"""Incremental jobs on Structured Streaming: record-file resolution, availability flags, birth recode.

All three follow one pattern.  A file stream feeds ``foreachBatch``; each
micro-batch first folds what it brings into the state and writes that as the
snapshot of its own number, then recomputes the result only for the surveys
the batch touched and replaces just those surveys' partitions of the result
table (dynamic partition overwrite).  A snapshot has a few short rows per
survey, so a batch costs the same however many came before it, and a replayed
batch starts from the snapshot before its own and writes the same thing again.  The streaming checkpoint records which input
files each batch consumed, so a stopped job restarts at the first unfinished
batch: nothing is repeated into the result and nothing is lost.

Result tables are Parquet folders partitioned by ``survey_num``; reading one
back gives the current state.  State and checkpoints live under a folder the
caller names, which on a cluster must be shared storage (for example a
subfolder of ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surveyframe.functions.text import leading_number
from surveyframe.operators.relational import salted_lookup
from surveyframe.plans.manifests import candidate_ranges, record_file_candidates, status_from_ranges, wanted_records
from surveyframe.plans.recode import flatten_births
from surveyframe.plans.screening import (
    AVAILABILITY_COLUMNS,
    LABEL_VARIABLES,
    ari_flag,
    fever_flag,
    left_out_condition,
    variable_labels,
)
from surveyframe.session import shared_dir
from surveyframe.sources.sinks import latest_snapshot, write_snapshot
from surveyframe.sources.tables import SurveyTables


@dataclass(frozen=True)
class StreamDirs:
    """Folders of one incremental job: streaming checkpoint, per-batch state, and the maintained result."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def result(self) -> str:
        return f"{self.root}/result"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (any Hadoop-compatible store)."""
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def stream_reader(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder; a single file is watched through an exact-match glob."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, p = _fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent = path.rstrip("/").rsplit("/", 1)[0]
        reader = reader.option("basePath", parent)
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def upsert_surveys(df: DataFrame, path: str) -> None:
    """Replace the ``survey_num`` partitions present in ``df``; other surveys keep their rows.

    Rows are dealt out by survey first, so the number of files follows the size of the data.
    """
    df.hint("rebalance", "survey_num").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("survey_num").parquet(path)


def fold_state(new: DataFrame, path: str, batch_id: int, by: list[str], folds: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Fold a batch's rows into the state before it, one row per group, and write the result as the batch's own snapshot.

    ``batch_id`` of a row is the last batch that brought something for its group.
    """
    earlier = latest_snapshot(new.sparkSession, path, new.schema, batch_id)
    both = earlier.unionByName(new).groupBy(*by)
    return write_snapshot(both.agg(*[f(c).alias(c) for c, f in folds.items()], F.max("batch_id").alias("batch_id")).select(new.columns), path, batch_id)


def read_result(spark: SparkSession, path: str, schema: StructType, columns: list[str]) -> DataFrame:
    """The maintained table in the given column order (empty when nothing was written yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(path).select(*columns)


def run_stream(stream: DataFrame, handler, checkpoint: str, once: bool = True):
    """Start a ``foreachBatch`` stream; with ``once`` it processes what is there now and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- record-file resolution

RESOLUTION_COLUMNS = ["file_code", "survey_num", "record_name", "status", "location", "path_unix"]
RESOLUTION_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "file_code", "type": "string", "nullable": True, "metadata": {}},
    {"name": "record_name", "type": "string", "nullable": True, "metadata": {}},
    {"name": "status", "type": "string", "nullable": True, "metadata": {}},
    {"name": "location", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "path_unix", "type": "string", "nullable": True, "metadata": {}},
    {"name": "survey_num", "type": "long", "nullable": True, "metadata": {}},
]})


def maintain_file_resolution(spark: SparkSession, record_spec: DataFrame, listing_path: str, dirs: StreamDirs,
                             once: bool = True, max_files: int | None = None):
    """Keep the per-survey record-file resolution current as listing files arrive.

    The state has the first and last path of each survey, record and location.
    A batch re-resolves only the surveys for which it brings record files; the
    first one resolves every survey, so surveys without any file read
    'missing'.  Status may move from missing to found to ambiguous as files
    arrive; a file that is listed again changes nothing.
    """
    wanted = wanted_records(record_spec)
    schema = spark.read.parquet(listing_path).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = candidate_ranges(record_file_candidates(batch)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        state = fold_state(new, dirs.state, batch_id, ["__sn", "__rec", "location"], {"first_path": F.min, "last_path": F.max})
        if batch_id == 0:
            scope, relevant = wanted, state
        else:
            touched = state.filter(F.col("batch_id") == batch_id).select("__sn").distinct()
            scope = wanted.join(touched, F.col("survey_num").cast("string") == F.col("__sn"), "left_semi")
            relevant = state.join(touched, "__sn", "left_semi")
        upsert_surveys(status_from_ranges(scope, relevant), dirs.result)

    return run_stream(stream_reader(spark, listing_path, schema, max_files), handle, dirs.checkpoint, once)


def file_resolution_table(spark: SparkSession, record_spec: DataFrame, dirs: StreamDirs) -> DataFrame:
    """The maintained resolution; surveys no batch has touched yet read 'missing'."""
    current = read_result(spark, dirs.result, RESOLUTION_SCHEMA, RESOLUTION_COLUMNS)
    base = wanted_records(record_spec)
    missing = base.join(current.select("file_code", "record_name"), ["file_code", "record_name"], "left_anti") \
        .select("file_code", "survey_num", "record_name", F.lit("missing").alias("status"),
                F.lit(None).cast("int").alias("location"), F.lit(None).cast("string").alias("path_unix"))
    return current.unionByName(missing)


# ---------------------------------------------------------------- availability flags

AVAILABILITY_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": "file_code", "type": "string", "nullable": True, "metadata": {}},
    {"name": "has_fever_data", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "has_ari_data", "type": "integer", "nullable": True, "metadata": {}},
    *[{"name": c, "type": "string", "nullable": True, "metadata": {}} for c in LABEL_VARIABLES.values()],
    {"name": "survey_num", "type": "long", "nullable": True, "metadata": {}},
]})


def _dictionary_rows(record_spec: DataFrame) -> DataFrame:
    labels = variable_labels(record_spec, "REC43", LABEL_VARIABLES)
    codes = record_spec.select("file_code").distinct().withColumn("survey_num", leading_number("file_code"))
    return codes.join(labels, "file_code", "left")


def maintain_availability(spark: SparkSession, record_spec: DataFrame, child_health_path: str, dirs: StreamDirs,
                          once: bool = True, max_files: int | None = None):
    """Keep per-dictionary fever and respiratory availability current as child health batches arrive.

    The state has one row of flags per survey, which only rise, so no finished
    survey's records are read again.  The first batch
    writes every dictionary (flags 0 where no rows arrived yet).
    """
    schema = spark.read.parquet(child_health_path).schema
    dictionary = _dictionary_rows(record_spec)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("survey_num").agg(
            F.max(fever_flag().cast("int")).alias("has_fever_data"), F.max(ari_flag().cast("int")).alias("has_ari_data"),
            F.lit(batch_id).cast("long").alias("batch_id"))
        state = fold_state(new, dirs.state, batch_id, ["survey_num"], {"has_fever_data": F.max, "has_ari_data": F.max})
        flags = state.filter(F.col("batch_id") == batch_id).drop("batch_id")
        scope = dictionary if batch_id == 0 else dictionary.join(flags, "survey_num", "left_semi")
        rows = scope.join(flags, "survey_num", "left").select(
            "file_code", "survey_num",
            F.coalesce("has_fever_data", F.lit(0)).cast("int").alias("has_fever_data"),
            F.coalesce("has_ari_data", F.lit(0)).cast("int").alias("has_ari_data"),
            *LABEL_VARIABLES.values())
        # Flags only rise, so a row once written never becomes left out again; filtering is enough.
        upsert_surveys(rows.filter(~left_out_condition()), dirs.result)

    return run_stream(stream_reader(spark, child_health_path, schema, max_files), handle, dirs.checkpoint, once)


def availability_table(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    """The maintained availability table."""
    return read_result(spark, dirs.result, AVAILABILITY_SCHEMA, AVAILABILITY_COLUMNS)


# ---------------------------------------------------------------- birth recode

RECORD_TABLES = ["births", "child_health", "women", "households"]
# Column whose hash spreads each record table's rows when matching releases.
RELEASE_SPREAD = {"births": "caseid", "child_health": "caseid", "women": "caseid", "households": "hhid"}


def announce_releases(releases: DataFrame, release_root: str) -> None:
    """Declare releases complete: one row per ``survey_num`` and ``release`` in them, surveys without rows included.

    Call it once all record tables of the releases are written.
    """
    releases.coalesce(1).write.mode("append").parquet(f"{release_root}/complete")


def maintain_birth_recode(spark: SparkSession, release_root: str, dirs: StreamDirs, once: bool = True,
                          max_files: int | None = None):
    """Keep the flat birth table current as survey releases arrive.

    ``release_root`` holds one folder per record table (``births``,
    ``child_health``, ``women``, ``households``), each partitioned by
    ``release=<n>``; a release holds all rows of one or more surveys.  The
    stream is the list of complete releases (``announce_releases``), so a
    release that is still arriving is not read.  A survey's highest release
    counts, whatever order they arrive in.  Each batch flattens the surveys for
    which it brings a newer one and replaces their partitions of the result;
    other surveys are untouched.
    """
    complete = f"{release_root}/complete"

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("survey_num").agg(F.max("release").alias("release"), F.lit(batch_id).cast("long").alias("batch_id"))
        earlier = latest_snapshot(spark, dirs.state, latest.schema, batch_id).select("survey_num", F.col("release").alias("earlier"))
        state = fold_state(latest, dirs.state, batch_id, ["survey_num"], {"release": F.max})
        chosen = state.filter(F.col("batch_id") == batch_id).join(earlier, "survey_num", "left") \
            .filter("earlier IS NULL OR release > earlier")
        # Salted, so a survey holding a large share of the rows still spreads over many tasks.
        chosen_keys = chosen.select(F.col("survey_num").alias("__cs"), F.col("release").alias("__cr"))
        tables = {
            name: salted_lookup(spark.read.parquet(f"{release_root}/{name}"), chosen_keys,
                                ["survey_num", "release"], ["__cs", "__cr"], [RELEASE_SPREAD[name]],
                                how="left_semi").drop("release")
            for name in RECORD_TABLES
        }
        flat = flatten_births(tables["births"], tables["child_health"], tables["women"], tables["households"])
        # One row per survey that is no birth, so that a survey left without births replaces its partition too.
        marks = chosen.select("survey_num", F.lit(False).alias("is_birth"))
        upsert_surveys(flat.withColumn("is_birth", F.lit(True)).unionByName(marks, allowMissingColumns=True), dirs.result)

    return run_stream(stream_reader(spark, complete, spark.read.parquet(complete).schema, max_files), handle,
                      dirs.checkpoint, once)


# Layout version of the state and result folders; a new layout starts from fresh folders.
STATE_VERSION = 3


def job_dirs(spark: SparkSession, job: str, source: str) -> StreamDirs:
    """Folders of an incremental job under the session's shared folder, one set per input location and
    state layout version."""
    key = hashlib.sha1(f"{source.rstrip('/')}|v{STATE_VERSION}".encode()).hexdigest()[:16]
    return StreamDirs(f"{shared_dir(spark)}/{job}/{key}")


def incremental_file_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the record-file resolution up to date with the listing under ``base_dir`` and return it."""
    t = SurveyTables(spark, base_dir)
    dirs = job_dirs(spark, "incremental_file_resolution", base_dir)
    maintain_file_resolution(spark, t.record_spec, f"{base_dir.rstrip('/')}/file_listing.parquet", dirs)
    return file_resolution_table(spark, t.record_spec, dirs)


def incremental_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the availability flags up to date with the child health records under ``base_dir`` and return them."""
    t = SurveyTables(spark, base_dir)
    dirs = job_dirs(spark, "incremental_availability", base_dir)
    maintain_availability(spark, t.record_spec, f"{base_dir.rstrip('/')}/child_health.parquet", dirs)
    return availability_table(spark, dirs)


BIRTH_RECODE_SCHEMA = StructType.fromJson({"type": "struct", "fields": [
    {"name": c, "type": "string", "nullable": True, "metadata": {}}
    for c in ["rec21_caseid", "rec21_bidx", "rec21_b2", "rec21_b4", "rec21_b5", "rec21_b8", "rec43_h22", "rec43_h31",
              "rec01_v005", "rec01_v012", "rech0_hv024", "rech0_hv270"]
] + [{"name": "is_birth", "type": "boolean", "nullable": True, "metadata": {}},
     {"name": "survey_num", "type": "long", "nullable": True, "metadata": {}}]})


def birth_recode_table(spark: SparkSession, dirs: StreamDirs) -> DataFrame:
    """The maintained flat birth table."""
    cols = ["survey_num"] + [f.name for f in BIRTH_RECODE_SCHEMA.fields if f.name not in ("survey_num", "is_birth")]
    return read_result(spark, dirs.result, BIRTH_RECODE_SCHEMA, [*cols, "is_birth"]).filter("is_birth").select(cols)
