"""Language identification with string kernels.

Two texts are similar by the share of byte n-grams of one to three bytes that
occur in both (the blended-spectrum presence kernel).  Kernel ridge regression,
one against the rest for each language, works on a few landmark texts in
place of all training texts (the Nyström approximation).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from surveyframe.llm.store import utf8
from surveyframe.llm.words import row_slices
from surveyframe.sources.tables import read_table

# Single bytes and pairs have places of their own, runs of three share 2^16 by a hash.
_PAIRS, _TRIPLES, PLACES = 256, 256 + (1 << 16), 256 + (2 << 16)
PER_LANGUAGE = 600  # training documents of each language, at most
LANDMARKS = 60  # of them, for each language
BLOCK = 32  # texts that are scored at once
UNKNOWN = "und"
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 4) = 2"


def presence(text: bytes | None, mark: np.ndarray) -> np.ndarray:
    """Places of the n-grams that occur in a text, ascending; ``mark`` is a cleared scratch array of ``PLACES`` flags."""
    one = np.frombuffer((text or b"").lower(), np.uint8).astype(np.uint32)
    two = one[:-1] << 8 | one[1:]
    three = (two[:-1] << 8 | one[2:]) * np.uint32(2654435761) >> 16
    mark[one] = mark[two + _PAIRS] = mark[three + _TRIPLES] = True
    found = np.flatnonzero(mark)
    mark[found] = False
    return found


@dataclass
class StringKernelClassifier:
    """A classifier whose landmark similarities and ridge weights are multiplied out to one weight per n-gram and language."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, grams: list[np.ndarray], languages: list[str], ridge: float = 1e-3) -> StringKernelClassifier:
        names = sorted(set(languages))
        landmarks, taken = [], dict.fromkeys(names, 0)
        for i, name in enumerate(languages):
            if taken[name] < LANDMARKS and len(grams[i]):
                landmarks.append(i)
                taken[name] += 1
        if not landmarks:
            return cls([], np.zeros((PLACES, 0), np.float32))
        basis = np.zeros((PLACES, len(landmarks)), np.float32)
        for k, i in enumerate(landmarks):
            basis[grams[i], k] = len(grams[i]) ** -0.5
        kernel = np.stack([basis[g].sum(axis=0, dtype=np.float64) * max(len(g), 1) ** -0.5 for g in grams])
        targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
        among = kernel[landmarks]
        solved = np.linalg.solve(kernel.T @ kernel + ridge * len(grams) * among + 1e-6 * np.eye(len(landmarks)), kernel.T @ targets)
        return cls(names, basis @ solved.astype(np.float32))

    def margins(self, found: list[np.ndarray]) -> np.ndarray:
        """How far a few texts, given by the places of their n-grams, lean to each language: one matrix product over the places they have."""
        places = np.concatenate(found)
        used = np.zeros(PLACES, bool)
        used[places] = True
        column = np.cumsum(used) - 1
        present = np.zeros((len(found), column[-1] + 1), np.float32)
        sizes = np.array([len(g) for g in found])
        present[np.repeat(np.arange(len(found)), sizes), column[places]] = 1
        return present @ self.weights[used] / np.sqrt(sizes)[:, None]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and how sure that is, 0 to 1; ``und`` and 0 without a letter."""
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not self.languages or not letters.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        mark = np.zeros(PLACES, bool)
        found = [presence(t, mark) for t, letter in zip(utf8(texts), letters) if letter]
        margins = np.concatenate([self.margins(found[i:i + BLOCK]) for i in range(0, len(found), BLOCK)])
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        names[letters] = np.array(self.languages, object)[margins.argmax(axis=1)]
        scores[letters] = np.clip((1 + margins.max(axis=1)) / 2, 0, 1)
        return names.tolist(), scores


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> StringKernelClassifier:
    """Learn from at most ``per_language`` documents of each language in ``docs`` (doc_id, text, lang) that are not held out.

    Null languages and texts teach nothing.  With nothing to learn from, every text is ``und``.
    """
    known = docs.filter("lang is not null and doc_id is not null").filter(f"not ({HELD_OUT})").select("doc_id", "lang")
    # A share of each language by a hash, half as many again as needed, so that no task ranks a whole language.
    share = known.groupBy("lang").agg((F.lit(1.5 * per_language + 50) / F.count("*")).alias("share"))
    place = F.xxhash64("doc_id")
    order = Window.partitionBy("lang").orderBy(place, "doc_id")
    chosen = (known.join(F.broadcast(share), "lang").filter(place / F.lit(2.0**64) + 0.5 <= F.col("share")).select("doc_id", "lang").distinct()
              .withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= per_language).select("doc_id", "lang"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark = np.zeros(PLACES, bool)
        for batch in batches:
            grams = pa.array([presence(t, mark).astype(np.int32) for t in utf8(batch.column(0))], pa.list_(pa.int32()))
            yield pa.record_batch([batch.column(1), grams], names=["lang", "grams"])

    known = docs.filter("text is not null").select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
    got = known.orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "lang").mapInArrow(extract, "lang string, grams array<int>").toArrow()
    return StringKernelClassifier.fit([g.values.to_numpy() for g in got["grams"]], got["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: StringKernelClassifier) -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``lang_score``, in place of any of these names.

    Only the text enters.  Texts that are null or have no letter are ``und``
    with score 0; repeated rows get the same answer; no rows give no rows.
    """
    docs = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in row_slices(batch.column(text)):
                names, scores = shared.value.predict(texts)
                rows = batch.slice(done, len(texts))
                yield rows.append_column("lang_pred", pa.array(names, pa.string())).append_column("lang_score", pa.array(scores))
                done += len(texts)

    return docs.mapInArrow(predict, StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of all documents, learned from those that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return found.selectExpr("doc_id", f"{HELD_OUT} as held_out", "lang_pred", "lang_score as score")
