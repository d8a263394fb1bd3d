"""Prepare a text corpus for training: filter by quality and language, drop near-duplicates, hide personal data, pack.

Each stage takes the rows its predecessor kept.  All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyframe.llm.language import UNKNOWN, fit_languages, identify_languages
from surveyframe.llm.packing import pack_documents
from surveyframe.llm.pseudonyms import pseudonymise, session_key
from surveyframe.llm.quality import fit_quality, score_quality
from surveyframe.llm.simhash import near_duplicates
from surveyframe.llm.store import written
from surveyframe.llm.words import read_tokenizer
from surveyframe.sources.tables import read_table

LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose quality score is at least ``LEAST_QUALITY``, learned from the table of labels."""
    scored = score_quality(docs, fit_quality(docs, read_table(spark, base_dir, "labels")))
    return scored.filter(f"quality_score >= {LEAST_QUALITY}").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in which a language is recognised."""
    return identify_languages(docs, fit_languages(docs)).filter(f"lang_pred != '{UNKNOWN}'").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document of the smallest doc_id of each near-duplicate group."""
    others = near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with pseudonyms under the session's key."""
    return pseudonymise(docs, session_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of every piece of every document, with its place in the training sequences."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each stage's rows before the next one reads them."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
