"""Document quality by a factorisation machine over hashed words, structure statistics and metadata.

The machine weighs each feature and, through a short vector per feature, each
pair of features.  The pair sum equals half the difference between the square
of the summed vectors and the sum of their squares, so a score costs no more
than the document has features.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from surveyframe.llm.words import row_slices, split_words
from surveyframe.sources.tables import read_table

WORD_BUCKETS = 1 << 15
BINS = 8
STATISTICS = ("upper", "digit", "symbol", "accented", "line", "space", "distinct", "repeated", "length", "word length", "declared length")
FEATURES = WORD_BUCKETS + BINS * len(STATISTICS)
SAMPLE = 12_000  # labelled documents the machine learns from, at most
SLICE = 2 << 20  # bytes of texts that a task works on at a time
HELD_OUT = "pmod(crc32(cast(doc_id as string)), 5) = 0"

# Bytes by class: upper-case, digit, symbol, part of a non-ASCII character, line end, other white space.
_CLASS = np.zeros(256, np.uint8)
for _k, _chars in enumerate((range(65, 91), range(48, 58), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)],
                             range(128, 256), [10], [9, 11, 12, 13, 32]), 1):
    _CLASS[list(_chars)] = _k


def features(texts: pa.Array, declared: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, feature, value)`` of each document's features, in the order of rows.

    Words count by the root of their share of the text; each structure
    statistic falls into one of a few bins, and so do the length and the
    length that the metadata states.  Null and empty texts have their bins only.
    """
    n = len(texts)
    counts, codes, words = split_words(texts)
    bucket = np.array([zlib.crc32(w.encode()) % WORD_BUCKETS for w in words.to_pylist()], np.int64)
    row = np.repeat(np.arange(n), counts)
    key, times = np.unique(row * WORD_BUCKETS + bucket[codes] if len(codes) else np.zeros(0, np.int64), return_counts=True)
    word_row, word = key // WORD_BUCKETS, key % WORD_BUCKETS
    size = np.maximum(counts, 1)

    length = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    raw = np.frombuffer(b"".join(pc.fill_null(texts, "").cast(pa.binary()).to_pylist()), np.uint8)
    classes = _CLASS[raw]
    ends = np.cumsum(length)
    shares = np.zeros((n, 6))
    full = np.flatnonzero(length)
    if len(full):
        for k in range(6):
            shares[full, k] = np.add.reduceat(classes == k + 1, (ends - length)[full], dtype=np.int64) / length[full]
    stated = np.maximum(pc.fill_null(declared.cast(pa.float64()), 0).to_numpy(zero_copy_only=False), 0)
    distinct = np.bincount(word_row, minlength=n) / size
    again = np.append(False, (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])) if len(codes) else np.zeros(0, bool)
    repeated = np.bincount(row[again], minlength=n) / size
    edges = np.array([0.001, 0.01, 0.03, 0.08, 0.15, 0.3, 0.6])
    bins = np.column_stack([np.searchsorted(edges, shares[:, k]) for k in range(6)] + [
        np.minimum(distinct * BINS, BINS - 1), np.searchsorted(edges, repeated), np.minimum(np.log2(length + 1) / 2, BINS - 1),
        np.minimum(length / size, 2 * BINS - 1) // 2, np.minimum(np.log2(stated + 1) / 2, BINS - 1)]).astype(np.int64)
    own = WORD_BUCKETS + BINS * np.arange(len(STATISTICS)) + bins
    rows = np.concatenate((word_row, np.repeat(np.arange(n), len(STATISTICS))))
    order = np.argsort(rows, kind="stable")
    values = np.concatenate((np.sqrt(times / size[word_row]), np.full(own.size, len(STATISTICS) ** -0.5)))
    return rows[order], np.concatenate((word, own.ravel()))[order], values[order].astype(np.float32)


@dataclass
class FactorisationMachine:
    """Weights of single features and factors whose products weigh pairs."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, starts: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Log-odds of rows given as consecutive runs of features, none of them empty."""
        v = self.factors[feature] * value[:, None]
        total, squares = np.add.reduceat(v, starts), np.add.reduceat(v * v, starts)
        return self.bias + np.add.reduceat(self.weights[feature] * value, starts) + 0.5 * (total**2 - squares).sum(axis=1)

    @classmethod
    def fit(cls, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 6, epochs: int = 12,
            rate: float = 0.1, decay: float = 1e-5, batch: int = 64) -> FactorisationMachine:
        """Logistic loss by adaptive gradient steps over small batches, in a fixed random order."""
        rng = np.random.default_rng(0)
        prior = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        model = cls(float(np.log(prior / (1 - prior))), np.zeros(FEATURES, np.float32), rng.normal(0, 0.05, (FEATURES, rank)).astype(np.float32))
        seen_w, seen_v = np.full(FEATURES, 1e-2, np.float32), np.full((FEATURES, rank), 1e-2, np.float32)
        for _ in range(epochs if len(labels) else 0):
            order = rng.permutation(len(rows))
            for k in range(0, len(order), batch):
                own = order[k:k + batch]
                feature = np.concatenate([rows[i][0] for i in own])
                value = np.concatenate([rows[i][1] for i in own])
                sizes = np.array([len(rows[i][0]) for i in own])
                starts = np.cumsum(sizes) - sizes
                error = 1 / (1 + np.exp(-model.margins(starts, feature, value))) - labels[own]
                step = (np.repeat(error, sizes) * value).astype(np.float32)
                v = model.factors[feature]
                total = np.repeat(np.add.reduceat(v * value[:, None], starts), sizes, axis=0)
                touched, place = np.unique(feature, return_inverse=True)
                grad_w = np.bincount(place, weights=step) / len(own) + decay * model.weights[touched]
                pull = step[:, None] * (total - v * value[:, None])
                grad_v = np.column_stack([np.bincount(place, weights=pull[:, f]) for f in range(rank)]) / len(own) + decay * model.factors[touched]
                seen_w[touched] += grad_w**2
                seen_v[touched] += grad_v**2
                model.weights[touched] -= rate * grad_w / np.sqrt(seen_w[touched])
                model.factors[touched] -= rate * grad_v / np.sqrt(seen_v[touched])
                model.bias -= 0.1 * rate * float(error.mean())
        return model

    def score(self, texts: pa.Array, declared: pa.Array) -> np.ndarray:
        """Probability, 0 to 1, that each document is of good quality."""
        if not len(texts):
            return np.zeros(0)
        row, feature, value = features(texts, declared)
        starts = np.flatnonzero(np.append(True, np.diff(row)))
        return 1 / (1 + np.exp(-np.clip(self.margins(starts, feature, value), -50, 50).astype(np.float64)))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Learn from at most ``sample`` labelled documents that are not held out.

    ``docs`` has doc_id, text and n_chars; ``labels`` has doc_id and quality
    (0, 1; null counts as no label).  The sample is drawn by a hash of the id.
    Without labels every document scores one half.
    """
    chosen = (labels.filter("quality is not null and doc_id is not null").filter(f"not ({HELD_OUT})")
              .groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in row_slices(batch.column(0), SLICE):
                row, feature, value = features(texts, batch.column(1).slice(done, len(texts)))
                ends = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
                yield pa.record_batch([batch.column(2).slice(done, len(texts)), pa.ListArray.from_arrays(ends, pa.array(feature.astype(np.int32))),
                                       pa.ListArray.from_arrays(ends, pa.array(value))], names=["quality", "feature", "value"])
                done += len(texts)

    known = docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id").select("text", "n_chars", F.col("quality").cast("int"))
    got = known.mapInArrow(extract, "quality int, feature array<int>, value array<float>").toArrow()
    rows = [(f.values.to_numpy(), v.values.to_numpy()) for f, v in zip(got["feature"], got["value"])]
    return FactorisationMachine.fit(rows, got["quality"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` (with text and n_chars) with a column ``quality_score``, 0 to 1, in place of any of that name.

    Only text and n_chars enter the score.  Null and empty texts are scored
    by their structure; repeated rows score alike; no rows give no rows.
    """
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text, declared = docs.columns.index("text"), docs.columns.index("n_chars")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in row_slices(batch.column(text), SLICE):
                rows = batch.slice(done, len(texts))
                yield rows.append_column("quality_score", pa.array(shared.value.score(texts, rows.column(declared))))
                done += len(texts)

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("quality_score", DoubleType())]))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of all documents, learned from the labelled ones that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_quality(docs, read_table(spark, base_dir, "labels"))
    return (score_quality(docs.select("doc_id", "text", "n_chars"), model)
            .selectExpr("doc_id", f"{HELD_OUT} as held_out", "quality_score as score", "cast(quality_score >= 0.3 as int) as predicted"))
