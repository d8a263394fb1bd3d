"""Writing results.

CSV output keeps leading and trailing spaces (record keys are space padded),
writes a header and replaces any earlier output at the same path.  Per-survey
output is a ``partitionBy`` on the survey column, so each survey lands in its
own folder and the write stays parallel.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surveyframe.session import shared_dir


def write_csv(df: DataFrame, path: str, by: str | list[str] | None = None, null: str = "", single: bool = False) -> None:
    """Write ``df`` as UTF-8 CSV with a header, overwriting ``path``.

    ``by`` writes one folder per value of the given column(s); rows are dealt
    out by them first, so the number of files follows the size of the data, and
    folders of values that are gone do not stay.  ``single``
    writes one file; use it only for small final tables.
    """
    if single:
        df = df.repartition(1)
    elif by:
        df = df.hint("rebalance", *([by] if isinstance(by, str) else by))
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", null)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if by:
        writer = writer.partitionBy(*([by] if isinstance(by, str) else by))
    writer.csv(path)


def write_table(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing all of ``path``, and return it as read back.

    ``by`` writes one folder per value of a column; the number of files follows
    the size of the data.
    """
    writer = (df.hint("rebalance", by) if by else df).write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(by) if by else writer).parquet(path)
    # The schema is given, so that folder names such as '12.10' stay text.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_routed(df: DataFrame, by: str, routes: Sequence[str], path: str, order: Sequence[str]) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Write every row to the folder of its route in one pass: ``({route: rows}, {route: number of rows})``.

    ``by`` names the column with the route, which the written rows leave out.
    Each route's files, read in the order of their names, are sorted by
    ``order``.  A row with a route that is not listed fails the job.
    """
    seen = Observation()
    counts = [F.count(F.when(F.col(by) == r, True)).alias(f"route_{i}") for i, r in enumerate(routes)]
    rows = df.repartitionByRange(*order).sortWithinPartitions(by, *order).observe(seen, F.count(F.lit(1)).alias("rows"), *counts)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(by).parquet(path)
    numbers = [seen.get[f"route_{i}"] for i in range(len(routes))]
    if sum(numbers) != seen.get["rows"]:
        raise ValueError(f"{seen.get['rows'] - sum(numbers)} rows have none of the routes {', '.join(routes)}")
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return {r: written.filter(F.col(by) == r).drop(by) for r in routes}, dict(zip(routes, numbers))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` as read back from a new folder in the session's shared folder.

    What follows starts from committed files: nothing is computed twice, and a
    lost executor costs no more than the step that was running.
    """
    return write_table(df, f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}")


def _snapshots(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the finished snapshots under a folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in store.listStatus(path)] if store.exists(path) else []
    return sorted(int(n) for n in names if n.isdecimal() and store.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/_SUCCESS")))


def latest_snapshot(spark: SparkSession, folder: str, schema: str | StructType, before: int | None = None) -> DataFrame:
    """The last finished snapshot (of a number below ``before``) of a table kept under ``folder``; empty if there is none."""
    done = [n for n in _snapshots(spark, folder) if before is None or n < before]
    return spark.read.schema(schema).parquet(f"{folder}/{done[-1]}") if done else spark.createDataFrame([], schema)


def write_snapshot(df: DataFrame, folder: str, number: int | None = None) -> DataFrame:
    """Write a snapshot, the next one by default, and return it as read back.

    Earlier ones stay, so ``df`` may be built from them, and one that is not
    finished when the job stops is never read.
    """
    if number is None:
        number = max(_snapshots(df.sparkSession, folder), default=-1) + 1
    return write_table(df, f"{folder}/{number}")
