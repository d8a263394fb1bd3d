"""Spark jobs for hierarchical household-survey data.

The package turns parsed survey record tables (households, members, women,
births, child health) plus their data dictionaries, file listings and country
lookups into analysis tables: flat recodes, survey screening, job manifests,
national roll-ups and nearest-year country indicators.  Every job is a
DataFrame-in, DataFrame-out function that runs across all surveys at once.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
