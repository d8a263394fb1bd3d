"""Reading the survey tables and file listings, and writing results."""

from surveyframe.sources.tables import SurveyTables, read_table
from surveyframe.sources.indicators import read_indicators
from surveyframe.sources.sinks import write_csv, write_table

__all__ = ["SurveyTables", "read_table", "read_indicators",
            "write_csv", "write_table"]
