"""The survey jobs: each takes the tables as DataFrames (or a base folder) and returns a DataFrame."""
