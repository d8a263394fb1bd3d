"""Column expressions shared by the jobs (all native Spark expressions)."""

from surveyframe.functions.text import (
    after_first_dot,
    code_part,
    directory_of,
    fill_template,
    leading_digits,
    leading_number,
    map_values,
    nonempty,
    parent_key,
    regex_parts,
    whole_number,
    year_range,
    version_code,
    version_distance,
)

__all__ = [
    "after_first_dot",
    "code_part",
    "directory_of",
    "fill_template",
    "leading_digits",
    "leading_number",
    "map_values",
    "nonempty",
    "parent_key",
    "regex_parts",
    "whole_number",
    "year_range",
    "version_code",
    "version_distance",
]
