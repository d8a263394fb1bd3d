"""Survey screening: which surveys hold usable fever data, which are eligible, and which questions count as treatment.

The chain is: data dictionaries and child health records give per-survey
availability flags; downloads deduplicated and looked up in the country table,
filtered on availability and on the endemic list, give the eligible surveys;
their treatment-source questions get earlier reviewed answers or a guess from
the question label.  Every stage also has audits of what it dropped.

Scale notes: the record-level work is one grouped aggregation of the child
health table by survey (partial aggregation first, so the large survey costs
one partial row per task).  Everything after that runs on per-survey metadata.
Joins carry no broadcast hints: the planner and adaptive execution broadcast
a side only when its measured size is under the broadcast threshold (the
country table, a fixed lookup, always is).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.text import after_first_dot, leading_number, whole_number
from surveyframe.operators.matching import carry_forward, coverage_tiers, latest_values
from surveyframe.operators.relational import any_flags, classify, first_per_group
from surveyframe.sources.tables import SurveyTables

# Dictionary variables whose labels are shown to reviewers, and their output columns.
LABEL_VARIABLES = {"H22": "h22_label", "H31": "h31_label", "H31B": "h31b_label", "H31C": "h31c_label"}

# Columns that identify one downloaded dataset; exact repeats on these are copies.
CATALOG_KEY = ["info_page_url", "data_page_url", "country", "country_code_short", "survey_num", "year"]


def _in_1_to_7(c: str) -> Column:
    n = whole_number(c)
    return (n >= 1) & (n <= 7)


def fever_flag(h22: str = "h22") -> Column:
    """1 when the child had fever in the last two weeks (``h22`` is exactly '1')."""
    return F.coalesce(F.col(h22) == F.lit("1"), F.lit(False))


def ari_flag() -> Column:
    """1 when the child had a cough with short rapid breaths or a chest or nose problem (values 1-7)."""
    return F.coalesce(_in_1_to_7("h31") & (_in_1_to_7("h31b") | _in_1_to_7("h31c")), F.lit(False))


def symptom_flags(child_health: DataFrame) -> DataFrame:
    """Fever and acute respiratory infection flags per child health row."""
    return child_health.select(
        "survey_num", "caseid", "hidx",
        fever_flag().cast("int").alias("fever"), ari_flag().cast("int").alias("ari"),
    )


def child_symptom_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symptom flags for every child health row."""
    return symptom_flags(SurveyTables(spark, base_dir).child_health)


CHILD_SYMPTOM_FLAGS_SQL = """
WITH n AS (
  SELECT survey_num, caseid, hidx, h22,
         CASE WHEN regexp_matches(trim(h31), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(h31) AS BIGINT) END AS a,
         CASE WHEN regexp_matches(trim(h31b), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(h31b) AS BIGINT) END AS b,
         CASE WHEN regexp_matches(trim(h31c), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(h31c) AS BIGINT) END AS c
  FROM child_health)
SELECT survey_num, caseid, hidx,
       CASE WHEN h22 = '1' THEN 1 ELSE 0 END AS fever,
       CASE WHEN a BETWEEN 1 AND 7 AND (b BETWEEN 1 AND 7 OR c BETWEEN 1 AND 7) THEN 1 ELSE 0 END AS ari
FROM n
"""


def variable_labels(record_spec: DataFrame, record: str, variables: dict[str, str]) -> DataFrame:
    """One row per file code with a column per chosen variable holding its dictionary label (first listing).

    ``variables`` maps a dictionary name to its output column; a variable the
    dictionary does not list gives null.
    """
    return (
        record_spec.filter((F.col("record_name") == record) & F.col("name").isin(list(variables)))
        .groupBy("file_code", "name")
        .agg(F.min_by("label", "item_seq").alias("label"))
        .groupBy("file_code")
        .agg(*[F.max(F.when(F.col("name") == n, F.col("label"))).alias(c) for n, c in variables.items()])
    )


def availability_with_audit(record_spec: DataFrame, child_health: DataFrame) -> DataFrame:
    """Per dictionary file code: fever and respiratory flags, question labels, and whether the survey has
    child health rows.  Rows with no label and no flag are the ones left out of the availability table."""
    flags = any_flags(child_health, ["survey_num"], {"has_fever_data": fever_flag(), "has_ari_data": ari_flag()})
    flags = flags.withColumn("has_child_health", F.lit(True))
    labels = variable_labels(record_spec, "REC43", LABEL_VARIABLES)
    codes = record_spec.select("file_code").distinct().withColumn("survey_num", leading_number("file_code"))
    out = codes.join(flags, "survey_num", "left").join(labels, "file_code", "left")
    return out.select(
        "file_code",
        F.coalesce("has_fever_data", F.lit(0)).alias("has_fever_data"),
        F.coalesce("has_ari_data", F.lit(0)).alias("has_ari_data"),
        *LABEL_VARIABLES.values(),
        F.coalesce("has_child_health", F.lit(False)).alias("has_child_health"),
    )


def left_out_condition() -> Column:
    """True for an availability row with no question label and no fever or respiratory data."""
    no_label = F.lit(True)
    for name in LABEL_VARIABLES.values():
        no_label = no_label & F.col(name).isNull()
    return no_label & (F.col("has_fever_data") == 0) & (F.col("has_ari_data") == 0)


AVAILABILITY_COLUMNS = ["file_code", "has_fever_data", "has_ari_data", *LABEL_VARIABLES.values()]


def data_availability(record_spec: DataFrame, child_health: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(availability table, left-out audit) from the dictionaries and the child health records."""
    return split_availability(availability_with_audit(record_spec, child_health))


def split_availability(full: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The availability table and the audit of the dictionaries left out of it."""
    return (full.filter(~left_out_condition()).select(*AVAILABILITY_COLUMNS),
            full.filter(left_out_condition()).select("file_code", "has_child_health"))


def fever_data_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fever and respiratory data availability per survey dictionary."""
    t = SurveyTables(spark, base_dir)
    return data_availability(t.record_spec, t.child_health)[0]


def availability_left_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionaries dropped from the availability table."""
    t = SurveyTables(spark, base_dir)
    return data_availability(t.record_spec, t.child_health)[1]


_AVAILABILITY_BASE_SQL = """
WITH flags AS (
  SELECT survey_num, max(fever) AS f, max(ari) AS a FROM ({child}) GROUP BY survey_num),
lab AS (
  SELECT file_code, name, arg_min(label, item_seq) AS label FROM record_spec
  WHERE record_name = 'REC43' AND name IN ('H22', 'H31', 'H31B', 'H31C') GROUP BY file_code, name),
codes AS (
  SELECT DISTINCT file_code,
         CAST(nullif(regexp_extract(file_code, '^([0-9]+)', 1), '') AS BIGINT) AS survey_num FROM record_spec),
av AS (
  SELECT c.file_code, coalesce(f.f, 0) AS has_fever_data, coalesce(f.a, 0) AS has_ari_data,
         (SELECT label FROM lab WHERE lab.file_code = c.file_code AND name = 'H22') AS h22_label,
         (SELECT label FROM lab WHERE lab.file_code = c.file_code AND name = 'H31') AS h31_label,
         (SELECT label FROM lab WHERE lab.file_code = c.file_code AND name = 'H31B') AS h31b_label,
         (SELECT label FROM lab WHERE lab.file_code = c.file_code AND name = 'H31C') AS h31c_label,
         f.survey_num IS NOT NULL AS has_child_health
  FROM codes c LEFT JOIN flags f USING (survey_num))
""".replace("{child}", CHILD_SYMPTOM_FLAGS_SQL)
_LEFT_OUT = ("h22_label IS NULL AND h31_label IS NULL AND h31b_label IS NULL AND h31c_label IS NULL "
             "AND has_fever_data = 0 AND has_ari_data = 0")
FEVER_DATA_AVAILABILITY_SQL = _AVAILABILITY_BASE_SQL + f"""
SELECT file_code, has_fever_data, has_ari_data, h22_label, h31_label, h31b_label, h31c_label
FROM av WHERE NOT ({_LEFT_OUT})
"""
AVAILABILITY_LEFT_OUT_SQL = _AVAILABILITY_BASE_SQL + f"""
SELECT file_code, has_child_health FROM av WHERE {_LEFT_OUT}
"""

# Folders that may hold a survey's record tables, in the order they are searched.
TABLE_LOCATIONS = ["/data/surveys/scrape_2015/tables/", "/data/surveys/update_2016/tables/"]


def health_record_files(record_spec: DataFrame, file_listing: DataFrame,
                        locations: list[str] = TABLE_LOCATIONS) -> DataFrame:
    """Per dictionary file code, whether its child health record file exists in any storage location.

    The expected paths are built per file code and met with the listing by an
    equi-join on the lower-cased path (no pattern join).
    """
    codes = record_spec.select("file_code").distinct()
    expected = codes.withColumn(
        "__want", F.explode(F.array(*[
            F.lower(F.concat(F.lit(loc), F.col("file_code"), F.lit("/"), F.col("file_code"), F.lit(".REC43.csv")))
            for loc in locations
        ])))
    present = file_listing.select(F.lower("path_unix").alias("__want")).distinct().withColumn("__hit", F.lit(True))
    return expected.join(present, "__want", "left").groupBy("file_code").agg(
        F.coalesce(F.max("__hit"), F.lit(False)).alias("has_health_record_table"))


def health_record_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child health record file presence per survey dictionary."""
    t = SurveyTables(spark, base_dir)
    return health_record_files(t.record_spec, t.file_listing)


HEALTH_RECORD_PRESENCE_SQL = """
SELECT c.file_code,
       EXISTS (SELECT 1 FROM file_listing f WHERE lower(f.path_unix) IN (
           lower('/data/surveys/scrape_2015/tables/' || c.file_code || '/' || c.file_code || '.REC43.csv'),
           lower('/data/surveys/update_2016/tables/' || c.file_code || '/' || c.file_code || '.REC43.csv')))
         AS has_health_record_table
FROM (SELECT DISTINCT file_code FROM record_spec) c
"""


def dedup_catalog(catalog: DataFrame) -> DataFrame:
    """Downloaded datasets with exact copies on the identifying columns removed."""
    return catalog.select(*CATALOG_KEY).distinct()


def with_country(catalog_rows: DataFrame, country_codes: DataFrame, how: str = "inner") -> DataFrame:
    """Look up each download's country by its short survey country code (exact text).

    The country table is a fixed lookup of a few hundred rows, which the
    planner broadcasts on its measured size; ``survey_cc`` is unique, so rows
    never multiply.
    """
    cc = country_codes.filter(F.col("survey_cc").isNotNull()).select(
        F.col("survey_cc").alias("__cc"), "iso3", "iso2", "gaul", "shortname", "endemic")
    return catalog_rows.join(cc, F.col("country_code_short") == F.col("__cc"), how).drop("__cc")


def usable_rows(catalog: DataFrame, country_codes: DataFrame, availability: DataFrame) -> DataFrame:
    """Deduplicated downloads with a known country and fever or respiratory data, one row per matching file code."""
    usable = availability.filter((F.col("has_fever_data") == 1) | (F.col("has_ari_data") == 1)).select(
        "file_code", leading_number("file_code").alias("__sn"))
    rows = with_country(dedup_catalog(catalog), country_codes)
    return rows.join(usable, F.col("survey_num") == F.col("__sn")).drop("__sn")


ELIGIBLE_COLUMNS = ["file_code", "country", "year", "survey_num", "country_code_short"]


def select_eligible(catalog: DataFrame, country_codes: DataFrame, availability: DataFrame) -> DataFrame:
    """Eligible surveys: usable rows in a country on the endemic list (membership alone decides)."""
    return usable_rows(catalog, country_codes, availability).filter(F.col("endemic").isNotNull()).select(
        *ELIGIBLE_COLUMNS)


def _screening_inputs(t: SurveyTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    availability = data_availability(t.record_spec, t.child_health)[0]
    return t.survey_catalog, t.country_codes, availability


def eligible_surveys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surveys usable for the fever analysis."""
    return select_eligible(*_screening_inputs(SurveyTables(spark, base_dir)))


_DEDUP_SQL = """SELECT DISTINCT info_page_url, data_page_url, country, country_code_short, survey_num, year
FROM survey_catalog"""
USABLE_ROWS_SQL = f"""
WITH avail AS ({FEVER_DATA_AVAILABILITY_SQL}),
dd AS ({_DEDUP_SQL})
SELECT a.file_code, d.country, d.year, d.survey_num, d.country_code_short, c.iso3, c.shortname, c.endemic
FROM dd d
JOIN country_codes c ON c.survey_cc = d.country_code_short
JOIN avail a ON CAST(nullif(regexp_extract(a.file_code, '^([0-9]+)', 1), '') AS BIGINT) = d.survey_num
WHERE a.has_fever_data = 1 OR a.has_ari_data = 1
"""
ELIGIBLE_SURVEYS_SQL = f"""
SELECT file_code, country, year, survey_num, country_code_short FROM ({USABLE_ROWS_SQL}) WHERE endemic IS NOT NULL
"""


def start_year(year: str = "year") -> Column:
    """First four characters of the year text when they are digits, else null."""
    head = F.substring(F.col(year), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def latest_per_country(eligible: DataFrame) -> DataFrame:
    """The most recent eligible survey per country (as written) by start year.

    Ties go to the highest survey number, then the lowest file code, then the
    lowest country code, so the pick never depends on row order.
    """
    picked = first_per_group(eligible, ["country"], [
        start_year().desc_nulls_last(), F.col("survey_num").desc(), F.col("file_code").asc(),
        F.col("country_code_short").asc_nulls_last(),
    ])
    return picked.select("country", "file_code", "year", "survey_num", "country_code_short")


def latest_survey_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest eligible survey per country."""
    return latest_per_country(eligible_surveys(spark, base_dir))


LATEST_SURVEY_PER_COUNTRY_SQL = f"""
SELECT country, file_code, year, survey_num, country_code_short FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY
           CASE WHEN regexp_matches(substr(year, 1, 4), '^[0-9]{{4}}$') THEN CAST(substr(year, 1, 4) AS INT) END
             DESC NULLS LAST,
           survey_num DESC, file_code ASC, country_code_short ASC NULLS LAST) AS rn
  FROM ({ELIGIBLE_SURVEYS_SQL})) WHERE rn = 1
"""


def endemic_countries(country_codes: DataFrame) -> DataFrame:
    """Countries on the endemic list."""
    return country_codes.filter(F.col("endemic").isNotNull())


def coverage_by_country(catalog: DataFrame, country_codes: DataFrame, availability: DataFrame) -> DataFrame:
    """Per endemic country: 'Post2000' when a usable survey's year begins with '2', 'Pre2000' when it has only
    earlier ones, 'None' when it has none.  Also the number of distinct usable surveys."""
    facts = usable_rows(catalog, country_codes, availability).select("iso3", "year", "survey_num")
    countries = endemic_countries(country_codes).select("iso3", "shortname", F.col("endemic.name").alias("name"))
    tiered = coverage_tiers(countries, facts, "iso3", "iso3",
                            [("Post2000", F.col("year").startswith("2")), ("Pre2000", F.lit(True))],
                            "None", "survey_data")
    counts = facts.groupBy(F.col("iso3").alias("__iso3")).agg(F.count_distinct("survey_num").alias("usable_surveys"))
    joined = tiered.join(counts, F.col("iso3") == F.col("__iso3"), "left")
    return joined.select(
        "iso3", "name", "shortname", "survey_data",
        F.col("__iso3").isNotNull().alias("has_surveys"),
        F.coalesce("usable_surveys", F.lit(0)).cast("bigint").alias("usable_surveys"),
    )


def endemic_country_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey coverage label per endemic country."""
    return coverage_by_country(*_screening_inputs(SurveyTables(spark, base_dir))).select("iso3", "name", "survey_data")


def endemic_countries_without_surveys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Endemic countries with and without usable surveys."""
    return coverage_by_country(*_screening_inputs(SurveyTables(spark, base_dir))).select(
        "iso3", "shortname", "has_surveys", "usable_surveys")


_FACTS_SQL = f"SELECT iso3, year, survey_num FROM ({USABLE_ROWS_SQL})"
ENDEMIC_COUNTRY_COVERAGE_SQL = f"""
SELECT c.iso3, c.endemic.name AS name,
       CASE WHEN EXISTS (SELECT 1 FROM ({_FACTS_SQL}) f WHERE f.iso3 = c.iso3 AND starts_with(f.year, '2'))
              THEN 'Post2000'
            WHEN EXISTS (SELECT 1 FROM ({_FACTS_SQL}) f WHERE f.iso3 = c.iso3) THEN 'Pre2000'
            ELSE 'None' END AS survey_data
FROM country_codes c WHERE c.endemic IS NOT NULL
"""
ENDEMIC_COUNTRIES_WITHOUT_SURVEYS_SQL = f"""
SELECT c.iso3, c.shortname,
       EXISTS (SELECT 1 FROM ({_FACTS_SQL}) f WHERE f.iso3 = c.iso3) AS has_surveys,
       (SELECT count(DISTINCT survey_num) FROM ({_FACTS_SQL}) f WHERE f.iso3 = c.iso3) AS usable_surveys
FROM country_codes c WHERE c.endemic IS NOT NULL
"""


def unknown_country_codes(catalog: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Deduplicated downloads whose short country code is not in the country table."""
    cc = country_codes.filter(F.col("survey_cc").isNotNull()).select(F.col("survey_cc").alias("__cc"))
    return dedup_catalog(catalog).join(cc, F.col("country_code_short") == F.col("__cc"), "left_anti") \
        .select("survey_num", "country", "year", "country_code_short", "info_page_url", "data_page_url")


def unknown_country_code_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Downloads dropped for an unknown country code."""
    t = SurveyTables(spark, base_dir)
    return unknown_country_codes(t.survey_catalog, t.country_codes)


UNKNOWN_COUNTRY_CODE_AUDIT_SQL = f"""
SELECT survey_num, country, year, country_code_short, info_page_url, data_page_url FROM ({_DEDUP_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM country_codes c WHERE c.survey_cc = d.country_code_short)
"""


def country_name_mismatches(catalog: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Matched downloads whose country name differs from the country table's short name (kept in selection)."""
    return with_country(dedup_catalog(catalog), country_codes).filter(
        ~F.col("country").eqNullSafe(F.col("shortname"))
    ).select("survey_num", "year", "country", "country_code_short", "shortname", "iso3")


def country_name_mismatch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country name mismatches among matched downloads."""
    t = SurveyTables(spark, base_dir)
    return country_name_mismatches(t.survey_catalog, t.country_codes)


COUNTRY_NAME_MISMATCH_AUDIT_SQL = f"""
SELECT d.survey_num, d.year, d.country, d.country_code_short, c.shortname, c.iso3
FROM ({_DEDUP_SQL}) d JOIN country_codes c ON c.survey_cc = d.country_code_short
WHERE d.country IS DISTINCT FROM c.shortname
"""


def non_endemic_surveys(catalog: DataFrame, country_codes: DataFrame, availability: DataFrame) -> DataFrame:
    """Usable surveys dropped because their country is not on the endemic list."""
    return usable_rows(catalog, country_codes, availability).filter(F.col("endemic").isNull()).select(
        *ELIGIBLE_COLUMNS, "iso3")


def non_endemic_surveys_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable surveys outside endemic countries."""
    return non_endemic_surveys(*_screening_inputs(SurveyTables(spark, base_dir)))


NON_ENDEMIC_SURVEYS_AUDIT_SQL = f"""
SELECT file_code, country, year, survey_num, country_code_short, iso3 FROM ({USABLE_ROWS_SQL}) WHERE endemic IS NULL
"""


def catalog_repeats(catalog: DataFrame) -> DataFrame:
    """Identifying-column values held by more than one download row, with the number of copies."""
    return catalog.groupBy(*CATALOG_KEY).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1).select(
        "survey_num", "country", "year", "country_code_short", "info_page_url", "data_page_url", "copies")


def catalog_repeats_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus copies of downloaded survey rows."""
    return catalog_repeats(SurveyTables(spark, base_dir).survey_catalog)


CATALOG_REPEATS_AUDIT_SQL = """
SELECT survey_num, country, year, country_code_short, info_page_url, data_page_url, count(*) AS copies
FROM survey_catalog GROUP BY ALL HAVING count(*) > 1
"""


def country_lookup(catalog: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Each deduplicated download with its country identifiers; unknown codes keep null identifiers."""
    rows = with_country(dedup_catalog(catalog), country_codes, how="left")
    matched = F.col("iso3").isNotNull()
    return rows.select(
        "survey_num", "country", "year", "country_code_short", "info_page_url", "data_page_url",
        "iso3", "iso2", "gaul", "shortname",
        F.when(matched, F.col("endemic").isNotNull()).alias("endemic"),
    )


def survey_country_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country identifiers per deduplicated download."""
    t = SurveyTables(spark, base_dir)
    return country_lookup(t.survey_catalog, t.country_codes)


SURVEY_COUNTRY_LOOKUP_SQL = f"""
SELECT d.survey_num, d.country, d.year, d.country_code_short, d.info_page_url, d.data_page_url,
       c.iso3, c.iso2, c.gaul, c.shortname,
       CASE WHEN c.iso3 IS NOT NULL THEN c.endemic IS NOT NULL END AS endemic
FROM ({_DEDUP_SQL}) d LEFT JOIN country_codes c ON c.survey_cc = d.country_code_short
"""

# Keyword rules that guess whether a treatment-source question counts as treatment, first fit wins.
# Each rule: (substrings of the lower-cased label, count-as-treatment guess, any-treatment guess).
NO_TREATMENT_WORDS = ["no treatment"]
INFORMAL_SOURCE_WORDS = ["homeopathic", "shop", "market", "traditional", "friend", "church", "kiosk", "religious"]
FORMAL_SOURCE_WORDS = ["hospital", "government", "ngo", "welfare"]


def _contains_any(c: Column, words: list[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | c.contains(w)
    return out


def treatment_guess(label: str = "label") -> tuple[Column, Column]:
    """(count-as-treatment guess, any-treatment guess) for a question label.

    Substrings match inside words (so 'Congo' contains 'ngo'); the ``NA``
    suffix test is on the label as written, the others on its lower case.
    """
    raw = F.col(label)
    low = F.lower(raw)
    guesses = classify([
        (_contains_any(low, NO_TREATMENT_WORDS) | low.startswith("na -") | raw.endswith("NA"),
         {"count": "No", "any": "No"}),
        (_contains_any(low, INFORMAL_SOURCE_WORDS), {"count": "No", "any": "?"}),
        (_contains_any(low, FORMAL_SOURCE_WORDS), {"count": "Yes", "any": "Yes"}),
    ], {"count": "?", "any": "?"})
    return guesses["count"], guesses["any"]


def treatment_questions(record_spec: DataFrame) -> DataFrame:
    """Treatment-source questions: child health dictionary rows whose name begins with 'H32'."""
    return record_spec.filter((F.col("record_name") == "REC43") & F.col("name").startswith("H32"))


def guess_labels(record_spec: DataFrame) -> DataFrame:
    """Guesses for every distinct treatment-source label, with the number of dictionary rows carrying it."""
    counts = treatment_questions(record_spec).filter(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("dictionary_rows"))
    cg, ag = treatment_guess()
    return counts.select("label", cg.alias("count_as_treatment_guess"), ag.alias("any_treatment_guess"),
                         "dictionary_rows")


def treatment_label_guess(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment guesses per distinct question label."""
    return guess_labels(SurveyTables(spark, base_dir).record_spec)


def guess_sql(label: str) -> tuple[str, str]:
    """The treatment guesses for a label as SQL: (count-as-treatment, any-treatment)."""
    low = f"lower({label})"
    r1 = f"(contains({low}, 'no treatment') OR starts_with({low}, 'na -') OR ends_with({label}, 'NA'))"
    r2 = "(" + " OR ".join(f"contains({low}, '{w}')" for w in INFORMAL_SOURCE_WORDS) + ")"
    r3 = "(" + " OR ".join(f"contains({low}, '{w}')" for w in FORMAL_SOURCE_WORDS) + ")"
    cg = f"CASE WHEN coalesce({r1}, false) THEN 'No' WHEN coalesce({r2}, false) THEN 'No' WHEN coalesce({r3}, false) THEN 'Yes' ELSE '?' END"
    ag = f"CASE WHEN coalesce({r1}, false) THEN 'No' WHEN coalesce({r2}, false) THEN '?' WHEN coalesce({r3}, false) THEN 'Yes' ELSE '?' END"
    return cg, ag


_CG, _AG = guess_sql("label")
TREATMENT_LABEL_GUESS_SQL = f"""
SELECT label, {_CG} AS count_as_treatment_guess, {_AG} AS any_treatment_guess, count(*) AS dictionary_rows
FROM record_spec WHERE record_name = 'REC43' AND starts_with(name, 'H32') AND label IS NOT NULL
GROUP BY label
"""

QUESTION_COLUMNS = ["file_code", "record_name", "record_type_value", "name", "label", "start", "len",
                    "occurrences", "fmetype"]


def flag_questions(questions: DataFrame, earlier: DataFrame) -> DataFrame:
    """Carry earlier reviewed answers onto the questions; guess the rest from the label.

    Earlier answers are keyed by the file code without its numeric prefix and
    the question name; when several match, the lowest answer triple is used,
    so the pick never depends on row order and rows never multiply.
    """
    joined = carry_forward(questions, earlier, [(after_first_dot("file_code"), "file_code"), (F.col("name"), "name")],
                           ["output_count_as_treatment_sought", "any_treat", "note"])
    matched = F.col("__matched")
    cg, ag = treatment_guess()
    return joined.select(
        *QUESTION_COLUMNS,
        F.when(~matched, cg).alias("count_as_treatment_guess"),
        "note",
        F.when(~matched, ag).alias("any_treatment_guess"),
        "any_treat",
        "output_count_as_treatment_sought",
    )


def question_flags(record_spec: DataFrame, eligible: DataFrame, earlier: DataFrame) -> DataFrame:
    """The treatment-question table for eligible surveys (repeated dictionary rows stay)."""
    codes = eligible.select("file_code").distinct()
    questions = treatment_questions(record_spec).join(codes, "file_code", "left_semi")
    return flag_questions(questions, earlier)


def treatment_question_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treatment-question table with earlier answers or guesses."""
    t = SurveyTables(spark, base_dir)
    return question_flags(t.record_spec, eligible_surveys(spark, base_dir), t.earlier_flags)


TREATMENT_QUESTION_FLAGS_SQL = f"""
WITH q AS (
  SELECT * FROM record_spec r
  WHERE record_name = 'REC43' AND starts_with(name, 'H32')
    AND file_code IN (SELECT file_code FROM ({ELIGIBLE_SURVEYS_SQL}))),
a AS (
  SELECT file_code AS fc, name AS nm,
         min((output_count_as_treatment_sought, any_treat, note)) AS t
  FROM earlier_flags GROUP BY file_code, name)
SELECT q.file_code, q.record_name, q.record_type_value, q.name, q.label, q.start, q.len, q.occurrences, q.fmetype,
       CASE WHEN a.fc IS NULL THEN {_CG.replace('label', 'q.label')} END AS count_as_treatment_guess,
       a.t[3] AS note,
       CASE WHEN a.fc IS NULL THEN {_AG.replace('label', 'q.label')} END AS any_treatment_guess,
       a.t[2] AS any_treat, a.t[1] AS output_count_as_treatment_sought
FROM q LEFT JOIN a
  ON a.fc = CASE WHEN strpos(q.file_code, '.') > 0 THEN substr(q.file_code, strpos(q.file_code, '.') + 1) ELSE '' END
 AND a.nm = q.name
"""


def current_details(catalog: DataFrame) -> DataFrame:
    """One row per survey with the latest known value of each catalogue detail.

    Rows are in the order of their retrieval, those without a date first, then
    of their path; every detail is followed on its own.
    """
    return latest_values(catalog, ["survey_num"], ["retrieved_at", "output_path"]).select(catalog.columns)


def survey_details_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest known details of every survey over repeated downloads."""
    return current_details(SurveyTables(spark, base_dir).survey_catalog)


def _last_known_sql(column: str) -> str:
    return f"""(SELECT c.{column} FROM survey_catalog c WHERE c.survey_num = s.survey_num AND c.{column} IS NOT NULL
        ORDER BY c.retrieved_at DESC NULLS LAST, c.output_path DESC LIMIT 1) AS {column}"""


SURVEY_DETAILS_CURRENT_SQL = "SELECT survey_num, " + ", ".join(map(_last_known_sql, (
    "country", "year", "info_page_url", "data_page_url", "download_url", "country_code_short", "file_name", "output_path", "survey_type", "api_id",
    "retrieved_at"))) + " FROM (SELECT DISTINCT survey_num FROM survey_catalog) s"
