"""Loading the survey tables.

Tables are Parquet, one dataset per table name under a base folder.  Record
tables keep all values as text; only ``survey_num`` is numeric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class SurveyTables:
    """Lazy access to the tables under one base folder, by attribute name.

    ``SurveyTables(spark, "/data/extract").births`` reads ``births.parquet``
    once and reuses the DataFrame for the rest of the job.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
