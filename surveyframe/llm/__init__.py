"""Operators for preparing text and vector corpora: tokens, deduplication, filtering, privacy and packing.

Each module holds one operator with its own DataFrame interface and a thin
``(spark, base_dir)`` query that applies it to a whole table.
"""
