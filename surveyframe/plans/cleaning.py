"""Clean copies of the record tables: no repeated rows, no rows without their parents, and an account of every row.

Record tables are cleaned from the household down, and a row stays only if its
parent stays, so a missing household removes everything below it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.functions.text import parent_key
from surveyframe.operators.relational import join_large
from surveyframe.plans.chain import study_dir
from surveyframe.sources.sinks import write_routed, write_table
from surveyframe.sources.tables import SurveyTables

SURVEY = "survey_num"


@dataclass(frozen=True)
class RecordTable:
    """A record table's keys within a survey, and how a row names its parent: the table and the values of that table's keys."""

    name: str
    keys: tuple[str, ...]
    parent: str | None = None
    parent_keys: tuple[Column | str, ...] = ()


def record_tables() -> list[RecordTable]:
    """The record tables, parents first."""
    return [
        RecordTable("households", ("hhid",)),
        RecordTable("household_members", ("hhid", "hvidx"), "households", ("hhid",)),
        RecordTable("women", ("caseid",), "households", (parent_key("caseid"),)),
        RecordTable("births", ("caseid", "bidx"), "women", ("caseid",)),
        RecordTable("child_health", ("caseid", "hidx"), "births", ("caseid", "hidx")),
        RecordTable("child_medicines", ("caseid", "hidx"), "child_health", ("caseid", "hidx")),
    ]


def one_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row of each key, the least by its other columns; copies are folded before the shuffle."""
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("__rest")).select(*keys, "__rest.*").select(rows.columns)


def surplus_copies(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """What ``rows`` has beyond ``kept``: each distinct row once, with the number of its surplus ``copies``."""
    counted = rows.withColumn("__n", F.lit(1)).unionByName(kept.withColumn("__n", F.lit(-1)))
    return counted.groupBy(*rows.columns).agg(F.sum("__n").alias("copies")).filter("copies > 0")


def clean_tables(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every record table without repeated and orphaned rows; return the account of all rows.

    ``<out_dir>/<table>/outcome=kept`` is the clean table, its files in name
    order sorted by survey and key; ``outcome=no_parent`` beside it holds rows
    whose parent is not kept, and ``<table>_repeated`` the surplus copies.
    The account has one row per table and survey: ``row_count``, ``kept``,
    ``repeated`` and ``no_parent``.
    """
    clean: dict[str, DataFrame] = {}
    account = None
    for table in record_tables():
        rows, keys = tables[table.name], [SURVEY, *table.keys]
        first = one_per_key(rows, keys)
        outcome = F.lit("kept")
        if table.parent:
            above = next(t for t in record_tables() if t.name == table.parent)
            there = clean[table.parent].select(F.col(SURVEY).alias("__s"), *[F.col(k).alias(f"__p{i}") for i, k in enumerate(above.keys)], F.lit(True).alias("__there"))
            match = F.col(SURVEY) == F.col("__s")
            for i, value in enumerate(table.parent_keys):
                match = match & ((F.col(value) if isinstance(value, str) else value) == F.col(f"__p{i}"))
            first = join_large(first, there, match, "left")
            outcome = F.when(F.col("__there"), "kept").otherwise("no_parent")
        routed, _ = write_routed(first.select(*rows.columns, outcome.alias("outcome")), "outcome", ["kept", "no_parent"], f"{out_dir}/{table.name}", keys)
        clean[table.name] = routed["kept"]
        both = routed["kept"].unionByName(routed["no_parent"])
        repeated = write_table(surplus_copies(rows, both), f"{out_dir}/{table.name}_repeated")
        parts = (rows.select(SURVEY, F.lit("row_count").alias("part"), F.lit(1).alias("n"))
                 .unionByName(repeated.select(SURVEY, F.lit("repeated").alias("part"), F.col("copies").alias("n"))))
        for name, part in routed.items():
            parts = parts.unionByName(part.select(SURVEY, F.lit(name).alias("part"), F.lit(1).alias("n")))
        total = parts.groupBy(F.lit(table.name).alias("table_name"), SURVEY).agg(
            *[F.sum(F.when(F.col("part") == p, F.col("n")).otherwise(0)).alias(p) for p in ("row_count", "kept", "repeated", "no_parent")])
        account = total if account is None else account.unionByName(total)
    return write_table(account, f"{out_dir}/account")


def clean_record_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean copies of all record tables in the session's shared folder, and the account of their rows."""
    t = SurveyTables(spark, base_dir)
    return clean_tables({r.name: getattr(t, r.name) for r in record_tables()}, study_dir(spark, "clean_record_tables", base_dir))


def _clean_sql(name: str, keys: str, parent: str | None = None, match: str = "") -> str:
    there = f"EXISTS (SELECT 1 FROM c_{parent} p WHERE p.survey_num = d.survey_num AND p.stays AND {match})" if parent else "true"
    return f"c_{name} AS MATERIALIZED (SELECT d.*, {there} AS stays FROM (SELECT survey_num, {keys}, count(*) AS n FROM {name} GROUP BY ALL) d)"


CLEAN_RECORD_TABLES_SQL = "WITH " + ", ".join([
    _clean_sql("households", "hhid"),
    _clean_sql("household_members", "hhid, hvidx", "households", "p.hhid = d.hhid"),
    _clean_sql("women", "caseid", "households", "p.hhid = left(d.caseid, length(d.caseid) - 3)"),
    _clean_sql("births", "caseid, bidx", "women", "p.caseid = d.caseid"),
    _clean_sql("child_health", "caseid, hidx", "births", "p.caseid = d.caseid AND p.bidx = d.hidx"),
    _clean_sql("child_medicines", "caseid, hidx", "child_health", "p.caseid = d.caseid AND p.hidx = d.hidx"),
]) + " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, survey_num, CAST(sum(n) AS BIGINT) AS row_count, count(*) FILTER (WHERE stays) AS kept,
       CAST(sum(n - 1) AS BIGINT) AS repeated, count(*) FILTER (WHERE NOT stays) AS no_parent
FROM c_{t} GROUP BY survey_num""" for t in ("households", "household_members", "women", "births", "child_health", "child_medicines"))
