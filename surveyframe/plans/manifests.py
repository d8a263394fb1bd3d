"""Survey files on disk: record-file resolution, job manifests and GPS file matching.

A weighted calculation runs once per survey file; its inputs are a parameter
row (a manifest row) naming the record files, the dictionary, the GPS cluster
shapefile and settings.  The manifests here are those parameter rows, built
for all surveys at once from the file listing.

Scale notes: the listing is one row per file, and every match is an
equi-join on derived keys (directory, survey number, record type, country and
phase) rather than a pattern join, so nothing plans a nested-loop join.  GPS
candidates are first reduced to one row per (country, phase, version), which
bounds the candidates of any survey by the number of distinct version
characters however many GPS files exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.text import (
    after_first_dot,
    code_part,
    directory_of,
    fill_template,
    leading_number,
    map_values,
    regex_parts,
    version_distance,
)
from surveyframe.operators.matching import match_with_fallback
from surveyframe.plans.screening import (
    FEVER_DATA_AVAILABILITY_SQL,
    TABLE_LOCATIONS,
    TREATMENT_QUESTION_FLAGS_SQL,
    data_availability,
    question_flags,
    select_eligible,
)
from surveyframe.sources.tables import SurveyTables

GPS_ROOT = "/data/surveys/gps/"
# A fallback GPS file must have a version character closer than this.
VERSION_LIMIT = 8
# Age limit in years passed to the weighted calculations.
MAX_AGE = 5
NOT_AVAILABLE = "N/A"

# Record files passed to each calculation, as name suffixes after the file code.
FEVER_RECORDS = {"rec01_path": ".REC01.csv", "rec21_path": ".REC21.csv"}
ACT_RECORDS = {"rec01_path": ".REC01.csv", "rec21_path": ".REC21.csv", "recml_path": ".RECML.csv"}
ACT_BY_CHILD_RECORDS = {**ACT_RECORDS, "rec11_path": ".REC11.csv", "rech0_path": ".RECH0.csv",
                        "rech1_path": ".RECH1.csv", "rech2_path": ".RECH2.csv"}
SPEC_SUFFIX = ".FlatRecordSpec.csv"


def health_record_listing(file_listing: DataFrame) -> DataFrame:
    """Child health record files (name ending 'REC43.CSV' in any case and starting with digits and '.'),
    with the survey number and file code taken from the name."""
    name = F.col("path_filename")
    return file_listing.filter(
        F.upper(name).endswith("REC43.CSV") & name.rlike(r"^[0-9]+\.")
    ).select(
        "path_unix", "path_filename",
        leading_number(name).alias("survey_num"),
        F.regexp_extract(name, r"^([0-9]+\.[A-Za-z0-9]*)", 1).alias("file_code"),
        "file_size",
    )


def rec43_file_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child health record files on disk."""
    return health_record_listing(SurveyTables(spark, base_dir).file_listing)


REC43_FILE_LISTING_SQL = """
SELECT path_unix, path_filename,
       CAST(regexp_extract(path_filename, '^([0-9]+)', 1) AS BIGINT) AS survey_num,
       regexp_extract(path_filename, '^([0-9]+\\.[A-Za-z0-9]*)', 1) AS file_code, file_size
FROM file_listing
WHERE ends_with(upper(path_filename), 'REC43.CSV') AND regexp_matches(path_filename, '^[0-9]+\\.')
"""


def _paths(records: dict[str, str]) -> list[Column]:
    return [fill_template("{dir}{code}" + sfx, dir=directory_of("path_unix"), code="file_code").alias(name)
            for name, sfx in records.items()]


def _spec_path() -> Column:
    return fill_template("{dir}{code}" + SPEC_SUFFIX, dir=directory_of("path_unix"), code="file_code").alias("spec_path")


def first_shapefile_per_folder(file_listing: DataFrame) -> DataFrame:
    """The lowest ``.shp`` path (extension in any case) directly inside each folder."""
    return file_listing.filter(F.lower("path_extension") == "shp").groupBy(
        directory_of("path_unix").alias("__dir")).agg(F.min("path_unix").alias("shapefile_path"))


def fever_manifest_parts(file_listing: DataFrame, questions: DataFrame, availability: DataFrame) -> DataFrame:
    """Every child health file with its manifest columns and whether its survey was reviewed and is available."""
    files = health_record_listing(file_listing)
    q = questions.select(F.col("file_code").alias("__q")).distinct().withColumn("in_questions", F.lit(True))
    a = availability.select(F.col("file_code").alias("__a"), "has_fever_data").dropDuplicates(["__a"]) \
        .withColumn("in_availability", F.lit(True))
    shp = first_shapefile_per_folder(file_listing)
    out = (files.join(q, F.col("file_code") == F.col("__q"), "left")
           .join(a, F.col("file_code") == F.col("__a"), "left")
           .withColumn("__dir", directory_of("path_unix"))
           .join(shp, "__dir", "left"))
    return out.select(
        F.col("path_unix").alias("rec43_path"), "path_unix", "survey_num", "file_code",
        *_paths(FEVER_RECORDS), _spec_path(),
        F.coalesce("shapefile_path", F.lit(NOT_AVAILABLE)).alias("shapefile_path"),
        map_values("has_fever_data", {0: 1, 1: 0}).alias("use_ari"),
        F.lit(MAX_AGE).alias("max_age"),
        F.coalesce("in_questions", F.lit(False)).alias("in_questions"),
        F.coalesce("in_availability", F.lit(False)).alias("in_availability"),
    )


FEVER_MANIFEST_COLUMNS = ["rec43_path", "survey_num", "file_code", "rec01_path", "rec21_path", "spec_path",
                          "shapefile_path", "use_ari", "max_age"]


def fever_manifest(file_listing: DataFrame, questions: DataFrame, availability: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(manifest, unmatched audit): files of reviewed and available surveys, and the rest."""
    parts = fever_manifest_parts(file_listing, questions, availability)
    keep = F.col("in_questions") & F.col("in_availability")
    return (parts.filter(keep).select(*FEVER_MANIFEST_COLUMNS),
            parts.filter(~keep).select("path_unix", "file_code", "in_questions", "in_availability"))


def _fever_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = SurveyTables(spark, base_dir)
    availability = data_availability(t.record_spec, t.child_health)[0]
    eligible = select_eligible(t.survey_catalog, t.country_codes, availability)
    questions = question_flags(t.record_spec, eligible, t.earlier_flags)
    return t.file_listing, questions, availability


def fever_job_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parameter rows for the weighted fever calculation."""
    return fever_manifest(*_fever_inputs(spark, base_dir))[0]


def fever_manifest_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child health files left out of the fever manifest."""
    return fever_manifest(*_fever_inputs(spark, base_dir))[1]


def fever_manifest_sql(questions_sql: str, availability_sql: str) -> tuple[str, str]:
    """Expected-result SQL for the fever manifest and its audit, given SQL for the question and availability tables."""
    base = f"""
WITH files AS ({REC43_FILE_LISTING_SQL}),
q AS (SELECT DISTINCT file_code FROM ({questions_sql})),
a AS (SELECT file_code, max(has_fever_data) AS has_fever_data FROM ({availability_sql}) GROUP BY file_code),
shp AS (SELECT regexp_extract(path_unix, '^(.*/)', 1) AS dir, min(path_unix) AS p FROM file_listing
        WHERE lower(path_extension) = 'shp' GROUP BY 1),
parts AS (
  SELECT f.*, regexp_extract(f.path_unix, '^(.*/)', 1) AS dir,
         q.file_code IS NOT NULL AS in_questions, a.file_code IS NOT NULL AS in_availability, a.has_fever_data
  FROM files f LEFT JOIN q ON q.file_code = f.file_code LEFT JOIN a ON a.file_code = f.file_code)
"""
    manifest = base + """
SELECT p.path_unix AS rec43_path, p.survey_num, p.file_code,
       p.dir || p.file_code || '.REC01.csv' AS rec01_path, p.dir || p.file_code || '.REC21.csv' AS rec21_path,
       p.dir || p.file_code || '.FlatRecordSpec.csv' AS spec_path, coalesce(shp.p, 'N/A') AS shapefile_path,
       CAST(1 - p.has_fever_data AS INT) AS use_ari, 5 AS max_age
FROM parts p LEFT JOIN shp ON shp.dir = p.dir WHERE in_questions AND in_availability
"""
    unmatched = base + """
SELECT path_unix, file_code, in_questions, in_availability FROM parts WHERE NOT (in_questions AND in_availability)
"""
    return manifest, unmatched


FEVER_JOB_MANIFEST_SQL, FEVER_MANIFEST_UNMATCHED_SQL = fever_manifest_sql(
    TREATMENT_QUESTION_FLAGS_SQL, FEVER_DATA_AVAILABILITY_SQL)


def _survey_codes(record_spec: DataFrame) -> DataFrame:
    code = F.upper(F.substring(after_first_dot("file_code"), 1, 6))
    return record_spec.select("file_code").distinct().select(
        "file_code", code_part(code, 1, 2).alias("country"), code_part(code, 5, 5).alias("phase"),
        code_part(code, 6, 6).alias("version"))


def gps_files(file_listing: DataFrame) -> DataFrame:
    """GPS cluster shapefiles with the country, phase and version cut from their names."""
    code = F.upper(F.substring("path_rootname", 1, 6))
    return file_listing.filter(
        F.col("path_unix").startswith(GPS_ROOT) & (F.lower("path_extension") == "shp")
    ).select(
        "path_unix", "path_rootname", code_part(code, 1, 2).alias("g_country"),
        code_part(code, 5, 5).alias("g_phase"), code_part(code, 6, 6).alias("g_version"))


def gps_candidates(record_spec: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Every GPS shapefile of the same country and phase as each survey, with the version distance."""
    s = _survey_codes(record_spec)
    g = gps_files(file_listing)
    pairs = s.join(g, (F.col("country") == F.col("g_country")) & (F.col("phase") == F.col("g_phase")))
    dist = version_distance("version", "g_version")
    return pairs.select("file_code", "path_unix", F.col("path_rootname").alias("gps_rootname"),
                        dist.cast("int").alias("version_distance"), (dist < VERSION_LIMIT).alias("within_limit"))


def gps_version_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPS candidates per survey, for auditing the fallback match."""
    t = SurveyTables(spark, base_dir)
    return gps_candidates(t.record_spec, t.file_listing)


def match_gps(record_spec: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Each survey's GPS file: same version if present, else the nearest version below the limit, else 'N/A'.

    GPS files are reduced to the lowest root name per (country, phase,
    version) first; then each survey keeps the candidate with the least
    version distance, ties to the lowest root name.
    """
    s = _survey_codes(record_spec)
    g = gps_files(file_listing).groupBy("g_country", "g_phase", "g_version").agg(
        F.min("path_rootname").alias("gps_rootname"))
    m = match_with_fallback(s, g, "file_code", [("country", "g_country"), ("phase", "g_phase")],
                            version_distance("version", "g_version"), "gps_rootname", VERSION_LIMIT, NOT_AVAILABLE)
    return m.select("file_code", F.col("match_name").alias("gps_rootname"), "match_kind",
                    F.col("match_distance").alias("version_distance"))


def gps_file_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """GPS cluster file matched to each survey."""
    t = SurveyTables(spark, base_dir)
    return match_gps(t.record_spec, t.file_listing)


_GPS_BASE_SQL = """
WITH s AS (
  SELECT file_code, substr(c, 1, 2) AS country, substr(c, 5, 1) AS phase, substr(c, 6, 1) AS version FROM (
    SELECT DISTINCT file_code,
           upper(substr(CASE WHEN strpos(file_code, '.') > 0 THEN substr(file_code, strpos(file_code, '.') + 1)
                             ELSE '' END, 1, 6)) AS c FROM record_spec)),
g AS (
  SELECT path_unix, path_rootname, substr(c, 1, 2) AS country, substr(c, 5, 1) AS phase, substr(c, 6, 1) AS version
  FROM (SELECT path_unix, path_rootname, upper(substr(path_rootname, 1, 6)) AS c FROM file_listing
        WHERE starts_with(path_unix, '/data/surveys/gps/') AND lower(path_extension) = 'shp')),
c AS (
  SELECT s.file_code, g.path_unix, g.path_rootname,
         CAST(abs((CASE WHEN s.version = '' THEN -1 ELSE unicode(s.version) END)
                - (CASE WHEN g.version = '' THEN -1 ELSE unicode(g.version) END)) AS INT) AS d
  FROM s JOIN g ON s.country = g.country AND s.phase = g.phase)
"""
GPS_VERSION_CANDIDATES_SQL = _GPS_BASE_SQL + """
SELECT file_code, path_unix, path_rootname AS gps_rootname, d AS version_distance, d < 8 AS within_limit FROM c
"""
GPS_FILE_MATCH_SQL = _GPS_BASE_SQL + """
, best AS (SELECT file_code, arg_min(path_rootname, (d, path_rootname)) AS r, min(d) AS d FROM c WHERE d < 8
           GROUP BY file_code)
SELECT s.file_code, coalesce(best.r, 'N/A') AS gps_rootname,
       CASE WHEN best.r IS NULL THEN 'none' WHEN best.d = 0 THEN 'exact' ELSE 'near' END AS match_kind,
       best.d AS version_distance
FROM (SELECT DISTINCT file_code FROM s) s LEFT JOIN best USING (file_code)
"""


def act_manifest(file_listing: DataFrame, record_spec: DataFrame, records: dict[str, str] = ACT_RECORDS) -> DataFrame:
    """Parameter rows for the antimalarial calculation: record paths built from the child health file's folder,
    the dictionary path and the matched GPS file.  Paths are built, not checked."""
    files = health_record_listing(file_listing)
    gps = match_gps(record_spec, file_listing).select(F.col("file_code").alias("__fc"), "gps_rootname", "match_kind")
    out = files.join(gps, F.col("file_code") == F.col("__fc"), "left")
    return out.select(
        F.col("path_unix").alias("rec43_path"), "survey_num", "file_code", *_paths(records), _spec_path(),
        F.coalesce("gps_rootname", F.lit(NOT_AVAILABLE)).alias("shapefile_name"),
        F.coalesce("match_kind", F.lit("none")).alias("match_kind"),
        F.lit(0).alias("use_ari"), F.lit(MAX_AGE).alias("max_age"),
    )


def act_job_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Antimalarial calculation parameter rows."""
    t = SurveyTables(spark, base_dir)
    return act_manifest(t.file_listing, t.record_spec)


def act_by_child_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Antimalarial by-child calculation parameter rows (adds reproduction and household records)."""
    t = SurveyTables(spark, base_dir)
    return act_manifest(t.file_listing, t.record_spec, ACT_BY_CHILD_RECORDS)


def act_manifest_sql(records: dict[str, str]) -> str:
    paths = ", ".join(f"p.dir || p.file_code || '{sfx}' AS {name}" for name, sfx in records.items())
    return f"""
WITH files AS ({REC43_FILE_LISTING_SQL}),
gps AS ({GPS_FILE_MATCH_SQL})
SELECT p.path_unix AS rec43_path, p.survey_num, p.file_code, {paths},
       p.dir || p.file_code || '.FlatRecordSpec.csv' AS spec_path,
       coalesce(gps.gps_rootname, 'N/A') AS shapefile_name, coalesce(gps.match_kind, 'none') AS match_kind,
       0 AS use_ari, 5 AS max_age
FROM (SELECT *, regexp_extract(path_unix, '^(.*/)', 1) AS dir FROM files) p
LEFT JOIN gps ON gps.file_code = p.file_code
"""


ACT_JOB_MANIFEST_SQL = act_manifest_sql(ACT_RECORDS)
ACT_BY_CHILD_MANIFEST_SQL = act_manifest_sql(ACT_BY_CHILD_RECORDS)

# Record types resolved to input files.
RESOLVED_RECORDS = ["REC01", "REC21", "REC43", "RECH0", "RECH1"]


def record_file_candidates(file_listing: DataFrame, locations: list[str] = TABLE_LOCATIONS) -> DataFrame:
    """Listing rows that could be a record file: their location number, survey number text and record type."""
    loc = None
    for i, prefix in enumerate(locations, start=1):
        test = F.col("path_unix").startswith(prefix)
        loc = F.when(test, F.lit(i)) if loc is None else loc.when(test, F.lit(i))
    _, parts, named = regex_parts("path_filename", r"^([0-9]+)(?=\.).*\.([^.]+)\.csv$")
    return file_listing.filter(named).select(
        "path_unix", loc.alias("location"), parts[0].alias("__sn"), F.upper(parts[1]).alias("__rec")).filter("location is not null")


def candidate_ranges(candidates: DataFrame) -> DataFrame:
    """The first and last path per survey, record and location: one file if they are equal, else several.

    Unlike counts, they stay the same when a file is listed again, and can be
    folded with later ones.
    """
    return candidates.groupBy("__sn", "__rec", "location").agg(F.min("path_unix").alias("first_path"), F.max("path_unix").alias("last_path"))


def status_from_ranges(wanted: DataFrame, ranges: DataFrame) -> DataFrame:
    """Resolve wanted (file_code, survey_num, record_name) rows against candidate files (see ``candidate_ranges``).

    The first location with any match decides: one file is 'found', more are
    'ambiguous' (no fallback to the next location), none anywhere is
    'missing'.
    """
    first = ranges.groupBy("__sn", "__rec").agg(F.min(F.struct("location", "first_path", "last_path")).alias("__f"))
    w = wanted.withColumn("__wsn", F.col("survey_num").cast("string"))
    out = w.join(first, (F.col("__wsn") == F.col("__sn")) & (F.col("record_name") == F.col("__rec")), "left")
    single = F.col("__f.first_path") == F.col("__f.last_path")
    return out.select(
        "file_code", "survey_num", "record_name",
        F.when(F.col("__f").isNull(), "missing").when(single, "found").otherwise("ambiguous").alias("status"),
        F.col("__f.location").alias("location"),
        F.when(single, F.col("__f.first_path")).alias("path_unix"),
    )


def wanted_records(record_spec: DataFrame, records: list[str] = RESOLVED_RECORDS) -> DataFrame:
    """One row per dictionary file code and wanted record type."""
    return record_spec.select("file_code").distinct().select(
        "file_code", leading_number("file_code").alias("survey_num"),
        F.explode(F.array(*[F.lit(r) for r in records])).alias("record_name"))


def resolve_files(record_spec: DataFrame, file_listing: DataFrame, locations: list[str] = TABLE_LOCATIONS,
                  records: list[str] = RESOLVED_RECORDS) -> DataFrame:
    """Input file per survey and record type, or 'missing' / 'ambiguous'; ``locations`` in search order."""
    return status_from_ranges(wanted_records(record_spec, records), candidate_ranges(record_file_candidates(file_listing, locations)))


def resolve_record_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record file resolution for every survey dictionary."""
    t = SurveyTables(spark, base_dir)
    return resolve_files(t.record_spec, t.file_listing)


RESOLVE_RECORD_FILES_SQL = """
WITH w AS (
  SELECT file_code, CAST(nullif(regexp_extract(file_code, '^([0-9]+)', 1), '') AS BIGINT) AS survey_num, r AS record_name
  FROM (SELECT DISTINCT file_code FROM record_spec), (SELECT unnest(['REC01', 'REC21', 'REC43', 'RECH0', 'RECH1']) AS r)),
m AS (
  SELECT w.file_code, w.record_name,
         CASE WHEN starts_with(f.path_unix, '/data/surveys/scrape_2015/tables/') THEN 1
              WHEN starts_with(f.path_unix, '/data/surveys/update_2016/tables/') THEN 2 END AS loc, f.path_unix
  FROM w JOIN file_listing f
    ON starts_with(lower(f.path_filename), CAST(w.survey_num AS VARCHAR) || '.')
   AND ends_with(lower(f.path_filename), '.' || lower(w.record_name) || '.csv')
  WHERE starts_with(f.path_unix, '/data/surveys/scrape_2015/tables/')
     OR starts_with(f.path_unix, '/data/surveys/update_2016/tables/')),
firstloc AS (SELECT file_code, record_name, min(loc) AS loc FROM m GROUP BY ALL),
pick AS (
  SELECT m.file_code, m.record_name, m.loc, count(*) AS n, min(m.path_unix) AS p
  FROM m JOIN firstloc USING (file_code, record_name) WHERE m.loc = firstloc.loc GROUP BY ALL)
SELECT w.file_code, w.survey_num, w.record_name,
       CASE WHEN pick.n IS NULL THEN 'missing' WHEN pick.n = 1 THEN 'found' ELSE 'ambiguous' END AS status,
       pick.loc AS location, CASE WHEN pick.n = 1 THEN pick.p END AS path_unix
FROM w LEFT JOIN pick USING (file_code, record_name)
"""
