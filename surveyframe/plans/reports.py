"""Reports on fever and treatment by child: the standard table by background, clusters, places of care, sampling errors, trends.

All start from one row per young child of a survey file, with the rules of
``weighted`` for children, weights, fever and treatment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.operators.relational import join_large, ratio, salted_lookup
from surveyframe.plans.chain import study_dir
from surveyframe.plans.manifests import FEVER_JOB_MANIFEST_SQL, NOT_AVAILABLE, fever_job_manifest
from surveyframe.plans.screening import TREATMENT_QUESTION_FLAGS_SQL, treatment_question_flags
from surveyframe.plans.studies import FEVER_STUDY_SQL, fever_study_chain
from surveyframe.plans.weighted import CHILD, JUDGED_CHILDREN_SQL, WEIGHT_SCALE, judged, living_children, manifest_runs, question_bit, treatment_sources
from surveyframe.sources.sinks import staged, write_csv, write_table
from surveyframe.sources.tables import SurveyTables

BACKGROUND = {"region": "region_v024", "residence": "hv025", "wealth": "hv270", "sex": "b4", "age": "b8"}
# Each rate divides the weight of one group of children by that of another.
RATES = {"fever_occurrence": ("fever_occurrence", "total_young"), "fever_full_treat": ("fever_full_treat", "fever_occurrence"),
         "fever_any_treat": ("fever_any_treat", "fever_occurrence")}


def judged_children(t: SurveyTables, manifest: DataFrame) -> DataFrame:
    """Young children of each survey file, with their answers and what these count as there."""
    children = living_children(t.births, t.child_health, t.women, t.households)
    runs = manifest_runs(manifest, treatment_sources(t.record_spec, t.earlier_flags)).withColumnRenamed("survey_num", "__run")
    return judged(salted_lookup(children, runs, "survey_num", "__run", CHILD, "inner")).filter("young")


def young_children(t: SurveyTables, manifest: DataFrame) -> DataFrame:
    """One row per survey file and young child; ``weight_units`` are whole, so that sums are exact."""
    flag = lambda c: F.when(F.col("case"), F.col(c).cast("int"))
    return judged_children(t, manifest).select(F.col("file_code").alias("filecode"), "caseid", "bidx", "weight_units", "v001", "region_v024", "hv025", "hv270", "b4", "b8",
                       F.col("case").cast("int").alias("fever"), flag("full").alias("full_treat"), flag("any").alias("any_treat"))


def _manifest_children(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    manifest = fever_job_manifest(spark, base_dir)
    return young_children(SurveyTables(spark, base_dir), manifest), manifest


def fever_treatment_by_child(spark: SparkSession, base_dir: str) -> DataFrame:
    """Young children with fever, treatment sought, weight and background, written as one folder per survey file."""
    children, _ = _manifest_children(spark, base_dir)
    rows = children.withColumn("weight_units", F.col("weight_units") / WEIGHT_SCALE).withColumnRenamed("weight_units", "weight")
    return write_table(rows, study_dir(spark, "fever_treatment_by_child", base_dir), by="filecode")


FEVER_TREATMENT_BY_CHILD_SQL = f"""{JUDGED_CHILDREN_SQL}
SELECT filecode, caseid, bidx, w AS weight, v001, region_v024, hv025, hv270, b4, b8, CAST(ill AS INT) AS fever,
       CASE WHEN ill THEN CAST(f AS INT) END AS full_treat, CASE WHEN ill THEN CAST(a AS INT) END AS any_treat
FROM c WHERE young
"""


def summed_counts(suffix: str = "") -> list[Column]:
    """The number of children and their summed weights: all, with fever, and with treatment sought."""
    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("weight_units"))), F.lit(0)) / WEIGHT_SCALE

    return [F.count(F.lit(1)).alias("children"), total(F.lit(True)).alias(f"total_young{suffix}"), total(F.col("fever") == 1).alias(f"fever_occurrence{suffix}"),
            total(F.col("full_treat") == 1).alias(f"fever_full_treat{suffix}"), total(F.col("any_treat") == 1).alias(f"fever_any_treat{suffix}")]


def background_table(children: DataFrame) -> DataFrame:
    """Counts and rates per survey file for every category of each characteristic, and in total.

    Children are summed by all characteristics together first, so only those
    sums are repeated for each characteristic.
    """
    answers = ["fever", "full_treat", "any_treat"]
    sums = children.groupBy("filecode", *BACKGROUND.values(), *answers).agg(F.count(F.lit(1)).alias("n"), F.sum("weight_units").alias("weight_units"))
    category = lambda c: F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit("missing"))
    kinds = [F.struct(F.lit(k).alias("characteristic"), category(F.col(c)).alias("category")) for k, c in BACKGROUND.items()]
    kinds.append(F.struct(F.lit("total").alias("characteristic"), F.lit("all").alias("category")))
    each = sums.select("filecode", "n", "weight_units", *answers, F.explode(F.array(*kinds)).alias("k")).select("*", "k.*")
    out = each.groupBy("filecode", "characteristic", "category").agg(F.sum("n").alias("children"), *summed_counts()[1:])
    return out.select("*", *[ratio(F.col(a), F.col(b)).alias(f"{name}_prop") for name, (a, b) in RATES.items()])


def fever_by_background(spark: SparkSession, base_dir: str) -> DataFrame:
    """The standard report table of every survey file."""
    return write_table(background_table(_manifest_children(spark, base_dir)[0]), study_dir(spark, "fever_by_background", base_dir))


_SUMS_SQL = """count(*) AS children, coalesce(sum(weight), 0) AS total_young{0}, coalesce(sum(weight) FILTER (WHERE fever = 1), 0) AS fever_occurrence{0},
       coalesce(sum(weight) FILTER (WHERE full_treat = 1), 0) AS fever_full_treat{0}, coalesce(sum(weight) FILTER (WHERE any_treat = 1), 0) AS fever_any_treat{0}"""
FEVER_BY_BACKGROUND_SQL = f"""
WITH kids AS ({FEVER_TREATMENT_BY_CHILD_SQL}),
k AS ({" UNION ALL ".join(f"SELECT *, '{k}' AS characteristic, coalesce(nullif(trim({c}), ''), 'missing') AS category FROM kids" for k, c in BACKGROUND.items())}
      UNION ALL SELECT *, 'total', 'all' FROM kids),
s AS (SELECT filecode, characteristic, category, {_SUMS_SQL.format("")} FROM k GROUP BY ALL)
SELECT *, fever_occurrence / nullif(total_young, 0) AS fever_occurrence_prop, fever_full_treat / nullif(fever_occurrence, 0) AS fever_full_treat_prop,
       fever_any_treat / nullif(fever_occurrence, 0) AS fever_any_treat_prop FROM s
"""


def fever_by_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per survey cluster with the survey's point file, written as one folder per survey file."""
    children, manifest = _manifest_children(spark, base_dir)
    clusters = children.groupBy("filecode", "v001").agg(*summed_counts("_cluster_count"))
    shapes = manifest.groupBy(F.col("file_code").alias("filecode")).agg(F.min(F.nullif("shapefile_path", F.lit(NOT_AVAILABLE))).alias("shapefile_path"))
    out = clusters.join(shapes, "filecode", "left").withColumn("shapefile_path", F.coalesce("shapefile_path", F.lit(NOT_AVAILABLE)))
    return write_table(out, study_dir(spark, "fever_by_cluster", base_dir), by="filecode")


FEVER_BY_CLUSTER_SQL = f"""
SELECT k.*, coalesce(m.p, 'N/A') AS shapefile_path
FROM (SELECT filecode, v001, {_SUMS_SQL.format("_cluster_count")} FROM ({FEVER_TREATMENT_BY_CHILD_SQL}) GROUP BY ALL) k
LEFT JOIN (SELECT file_code, min(nullif(shapefile_path, 'N/A')) AS p FROM ({FEVER_JOB_MANIFEST_SQL}) GROUP BY ALL) m ON m.file_code = k.filecode
"""


def care_places(children: DataFrame, questions: DataFrame) -> DataFrame:
    """Where the children with fever of each survey file were taken, per treatment question.

    ``children`` come from ``judged_children``, ``questions`` from
    ``screening.flag_questions``.  ``at_stake`` is the weight that full
    treatment gains if the question alone is newly counted.  Children are
    summed by their combination of answers before they meet the questions.
    These sums are needed several times, so they are written once.
    """
    ill = staged(children.filter("case").groupBy(F.col("file_code").alias("filecode"), "sources", "full").agg(F.sum("weight_units").alias("w")), "care-answers")
    total = ill.groupBy("filecode").agg(F.sum("w").alias("all_w"))
    status = lambda s: (F.col("output_count_as_treatment_sought") == s) | (F.col("count_as_treatment_guess") == s)
    found = F.coalesce(*[F.max(F.when(status(s), s)) for s in ("Yes", "?", "No")])
    first = F.struct(F.col("start").isNull(), "start", F.col("label").isNull(), "label")
    asked = questions.groupBy(F.col("file_code").alias("filecode"), "name").agg(F.min_by("label", first).alias("label"), found.alias("counts_as_treatment"))
    asked = asked.withColumn("bit", F.when(F.col("name").rlike("^(?i)h32[a-z]$"), question_bit())).join(total, "filecode")
    taken = asked.select("filecode", "name", "bit").join(ill, "filecode").filter(F.col("sources").bitwiseAND(F.col("bit")) != 0)
    sums = taken.groupBy("filecode", "name").agg(F.sum("w").alias("w"), F.sum(F.when(~F.col("full"), F.col("w"))).alias("open_w"))
    weight = lambda c: F.coalesce(c, F.lit(0)) / WEIGHT_SCALE
    open_w = F.when(F.coalesce(F.col("counts_as_treatment") != "Yes", F.lit(True)), F.col("open_w"))
    return asked.join(sums, ["filecode", "name"], "left").select(
        "filecode", "name", "label", "counts_as_treatment", weight(F.col("w")).alias("fever_children"),
        ratio(F.coalesce("w", F.lit(0)), F.col("all_w")).alias("fever_share"), weight(open_w).alias("at_stake"))


def care_place_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of care per treatment question, written as a table and as one CSV file for reviewers."""
    t, out = SurveyTables(spark, base_dir), study_dir(spark, "care_place_report", base_dir)
    report = write_table(care_places(judged_children(t, fever_job_manifest(spark, base_dir)), treatment_question_flags(spark, base_dir)), f"{out}/places")
    write_csv(report.orderBy("filecode", F.desc("at_stake"), "name"), f"{out}/review", single=True)
    return report


CARE_PLACE_REPORT_SQL = f"""{JUDGED_CHILDREN_SQL},
answers AS (UNPIVOT (SELECT survey_num, caseid, hidx, COLUMNS('^h32') FROM child_health) ON COLUMNS('^h32') INTO NAME source VALUE answer),
went AS (SELECT DISTINCT r.file_code, v.caseid, v.hidx, upper(v.source) AS source FROM answers v JOIN runs r USING (survey_num) WHERE v.answer = '1' AND v.hidx <> ''),
sick AS (SELECT filecode, caseid, bidx, coalesce(w, 0) AS w, f FROM c WHERE ill),
q AS (
  SELECT file_code AS filecode, name, first(label ORDER BY start NULLS LAST, label NULLS LAST) AS label,
         list(output_count_as_treatment_sought) || list(count_as_treatment_guess) AS s
  FROM ({TREATMENT_QUESTION_FLAGS_SQL}) GROUP BY ALL),
n AS (
  SELECT filecode, name, any_value(CASE WHEN list_contains(s, 'Yes') THEN 'Yes' WHEN list_contains(s, '?') THEN '?' WHEN list_contains(s, 'No') THEN 'No' END) AS counts,
         sum(CASE WHEN went.source IS NOT NULL THEN w ELSE 0 END) AS taken, sum(w) AS total,
         sum(CASE WHEN went.source IS NOT NULL AND NOT f THEN w ELSE 0 END) AS missed
  FROM q JOIN sick USING (filecode)
  LEFT JOIN went ON went.file_code = filecode AND went.caseid = sick.caseid AND went.hidx = sick.bidx AND went.source = upper(q.name)
  GROUP BY ALL)
SELECT filecode, name, label, counts AS counts_as_treatment, taken AS fever_children, taken / nullif(total, 0) AS fever_share,
       CASE WHEN counts = 'Yes' THEN 0 ELSE missed END AS at_stake
FROM n JOIN q USING (filecode, name)
"""


def rate_errors(children: DataFrame) -> DataFrame:
    """Each survey file's rates with their jackknife standard errors: how a rate varies when one cluster at a time is left out.

    The clusters are needed twice, for the totals and to leave each out, so they are written once.
    """
    clusters = staged(children.groupBy("filecode", "v001").agg(*summed_counts()), "rate-clusters")
    rates = F.array(*[F.struct(F.lit(n).alias("rate_name"), F.col(a).alias("a"), F.col(b).alias("b")) for n, (a, b) in RATES.items()])
    each = clusters.select("filecode", F.explode(rates).alias("r")).select("filecode", "r.*")
    total = each.groupBy("filecode", "rate_name").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"), F.count(F.when(F.col("b") > 0, 1)).alias("clusters"))
    k, rate = F.col("clusters"), ratio(F.col("all_a"), F.col("all_b"))
    without = ratio(F.col("all_a") - F.col("a"), F.col("all_b") - F.col("b"))
    apart = join_large(each.filter("b > 0"), total.filter("clusters > 1"), ["filecode", "rate_name"]).withColumn("d", k * rate - (k - 1) * without - rate)
    errors = apart.groupBy("filecode", "rate_name").agg(F.sqrt(F.sum(F.col("d") * F.col("d")) / (F.first("clusters") * (F.first("clusters") - 1))).alias("e"))
    out, e = total.join(errors, ["filecode", "rate_name"], "left"), F.col("e")
    return out.select("filecode", "rate_name", F.round(rate, 9).alias("rate"), "clusters", F.round(e, 9).alias("standard_error"),
                      F.round(rate - 2 * e, 9).alias("lower"), F.round(rate + 2 * e, 9).alias("upper"))


def fever_rate_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """National fever and treatment rates of every survey file with their sampling errors."""
    return rate_errors(_manifest_children(spark, base_dir)[0])


FEVER_RATE_ERRORS_SQL = f"""
WITH c AS (SELECT filecode, v001, {_SUMS_SQL.format("")} FROM ({FEVER_TREATMENT_BY_CHILD_SQL}) GROUP BY ALL),
e AS ({" UNION ALL ".join(f"SELECT filecode, v001, '{n}' AS rate_name, {a} AS a, {b} AS b FROM c" for n, (a, b) in RATES.items())}),
t AS (SELECT filecode, rate_name, sum(a) AS ta, sum(b) AS tb, ta / nullif(tb, 0) AS r, count(*) FILTER (WHERE b > 0) AS k FROM e GROUP BY ALL),
s AS (SELECT filecode, rate_name, sqrt(sum((k * r - (k - 1) * (ta - a) / (tb - b) - r) ** 2) / any_value(k * (k - 1))) AS se
      FROM e JOIN t USING (filecode, rate_name) WHERE b > 0 AND k > 1 GROUP BY ALL)
SELECT filecode, rate_name, round(r, 9) AS rate, k AS clusters, round(se, 9) AS standard_error, round(r - 2 * se, 9) AS lower, round(r + 2 * se, 9) AS upper
FROM t LEFT JOIN s USING (filecode, rate_name)
"""


def trend(national: DataFrame, errors: DataFrame) -> DataFrame:
    """How each rate of a survey differs from the same country's last earlier survey, and whether by more than sampling error."""
    own = national.select("filecode", "country_iso3_code", "yr_to", "survey_num").join(errors.select("filecode", "rate_name", "rate", "standard_error"), "filecode")
    past = Window.partitionBy("country_iso3_code", "rate_name").orderBy("yr_to", "survey_num", "filecode").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("rate").isNotNull(), F.struct("filecode", "yr_to", "rate", "standard_error"))
    rows = own.withColumn("known", known).withColumn("p", F.when(F.col("rate").isNotNull(), F.last("known", True).over(past)))
    years, change = F.col("yr_to") - F.col("p.yr_to"), F.col("rate") - F.col("p.rate")
    noise = F.sqrt(F.col("standard_error") * F.col("standard_error") + F.col("p.standard_error") * F.col("p.standard_error"))
    return rows.select("filecode", "rate_name", "country_iso3_code", "yr_to", "rate", "standard_error", F.col("p.filecode").alias("previous_filecode"),
                       years.alias("years_between"), change.alias("change"), ratio(change, years).alias("change_per_year"), (F.abs(change) > 2 * noise).alias("significant"))


def country_fever_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of the fever and treatment rates from survey to survey of each country."""
    found = trend(fever_study_chain(spark, base_dir), fever_rate_errors(spark, base_dir))
    return write_table(found, study_dir(spark, "country_fever_trend", base_dir))


COUNTRY_FEVER_TREND_SQL = f"""
WITH r AS (
  SELECT s.filecode, e.rate_name, s.country_iso3_code, s.yr_to, s.survey_num, e.rate, e.standard_error
  FROM ({FEVER_STUDY_SQL}) s JOIN ({FEVER_RATE_ERRORS_SQL}) e USING (filecode)),
p AS (
  SELECT r.*, o.filecode AS pf, o.yr_to AS py, o.rate AS pr, o.standard_error AS pe,
         row_number() OVER (PARTITION BY r.filecode, r.rate_name ORDER BY o.yr_to DESC, o.survey_num DESC, o.filecode DESC) AS n
  FROM r LEFT JOIN r o ON o.country_iso3_code = r.country_iso3_code AND o.rate_name = r.rate_name AND o.rate IS NOT NULL AND r.rate IS NOT NULL
                      AND (o.yr_to, o.survey_num, o.filecode) < (r.yr_to, r.survey_num, r.filecode))
SELECT filecode, rate_name, country_iso3_code, yr_to, rate, standard_error, pf AS previous_filecode, yr_to - py AS years_between, rate - pr AS change,
       (rate - pr) / nullif(yr_to - py, 0) AS change_per_year, abs(rate - pr) > 2 * sqrt(standard_error ** 2 + pe ** 2) AS significant
FROM p WHERE n = 1
"""
