"""Reusable DataFrame operators: record joins, lookups, matching and relational helpers."""
