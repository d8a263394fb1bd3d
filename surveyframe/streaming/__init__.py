"""Incremental versions of the record-file, availability and birth-recode jobs (Structured Streaming)."""
