"""Reading wide country indicator files: CSV with a short preamble, then a header and one row per country.

Each file holds one indicator; its base name is the indicator's short name.
The header line (after ``skip`` preamble lines) names the country and
indicator columns and one column per year.  The result has the layout of the
indicator series table: ``indicator_file``, ``country_name``,
``country_code``, ``indicator_name``, ``indicator_code`` and ``y<year>``
doubles.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.sources.records import header_of, read_records

ID_COLUMNS = {"country name": "country_name", "country code": "country_code", "indicator name": "indicator_name",
              "indicator code": "indicator_code"}


def header_names(files: DataFrame, path_col: str = "path_unix", skip: int = 0) -> list[str]:
    """The distinct column names of all the files."""
    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"name": sorted({n for p in batch[path_col] for n in header_of(p, skip)})}, dtype="object")

    return [r.name for r in files.select(path_col).mapInPandas(names, "name string").distinct().collect()]


def read_indicators(spark: SparkSession, files: DataFrame, skip: int = 3, path_col: str = "path_unix") -> DataFrame:
    """Read the indicator files listed in ``files`` (one path per row) into the wide series layout.

    Every year that any file has a column for gives a column; it is null for files without it.
    """
    years = sorted(int(n) for n in header_names(files, path_col, skip) if n.isdecimal())
    rows = read_records(spark, files, [*ID_COLUMNS, *map(str, years)], path_col, keep=(), source_col="__file", skip=skip)
    return rows.filter(F.col("country code").isNotNull() & (F.col("indicator code") != "")).select(
        F.regexp_extract("__file", r"([^/]*?)(\.[^./]*)?$", 1).alias("indicator_file"),
        *[F.nullif(F.col(c), F.lit("")).alias(name) for c, name in ID_COLUMNS.items()],
        *[F.col(str(y)).try_cast("double").alias(f"y{y}") for y in years])
