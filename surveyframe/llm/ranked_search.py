"""Ranked lexical search by pipelined term partitioning.

The terms of the items are dealt out to a few owners.  A bundle of items
travels from owner to owner, one join stage each, with a sparse accumulator of
document scores; every owner adds what its terms contribute, and the best
documents are chosen after the last one.  Documents are taken in slices, so a
bundle meets each term's documents a slice at a time, however frequent it is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveyframe.llm.store import written
from surveyframe.llm.terms import item_blocks, split_terms, term_list
from surveyframe.llm.words import row_slices
from surveyframe.sources.tables import read_table

OWNERS = 4
BUNDLE = 64  # items that travel together
ITEM_TERMS = 200_000  # terms of items that one pass holds in every task
_SCORES = "bundle int, slice long, items binary, places binary, scores binary"


class Terms:
    """The terms of a block of items in the order of their owners, and what each item asks for."""

    def __init__(self, items: list[tuple[str, list[str]]]):
        wanted = [Counter(terms) for _, terms in items]
        spread = Counter(t for w in wanted for t in w)
        # Terms of few items are mostly rare ones: they come first and leave few documents in the running.
        self.terms = sorted(spread, key=lambda t: (spread[t], t))
        code = {t: i for i, t in enumerate(self.terms)}
        self.wanted = [{code[t]: n for t, n in w.items()} for w in wanted]
        self.edges = [len(self.terms) * i // OWNERS for i in range(OWNERS + 1)]


def slice_postings(docs: DataFrame, terms: list[str], edges: list[int]) -> DataFrame:
    """One row per slice of documents: their ids and term counts, and for each owner where its terms occur and how often."""
    names = [f"owner_{i}" for i in range(len(edges) - 1)]
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = pa.array(sent.value, pa.string()), TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for texts in row_slices(batch.column(1), 16 << 20):
                counts, codes, words = split_terms(texts)
                codes = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)[codes]
                places = np.repeat(np.arange(len(texts)), counts)[codes >= 0]
                found, often = np.unique(codes[codes >= 0] * len(texts) + places, return_counts=True)
                cuts = np.searchsorted(found, np.array(edges) * len(texts))
                postings = [np.stack((found[a:b] // len(texts), found[a:b] % len(texts), often[a:b])).astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])]
                ids = batch.column(0).slice(done, len(texts))
                yield pa.record_batch([pa.array([number]), pa.array([np.count_nonzero(counts)]), pa.array([counts.sum()]), pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                                       pa.array([counts.astype("<i8").tobytes()]), *(pa.array([p]) for p in postings)],
                                      names=["slice", "n_docs", "n_terms", "ids", "lengths", *names])
                number, done = number + 1, done + len(texts)

    kind = ", ".join(f"{n} binary" for n in names)
    return written(docs.select("doc_id", "text").mapInArrow(index, f"slice long, n_docs long, n_terms long, ids array<long>, lengths binary, {kind}"), "postings")


def document_frequencies(postings: DataFrame, edges: list[int]) -> np.ndarray:
    """In how many documents each term occurs."""
    owners = [c for c in postings.columns if c.startswith("owner_")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(edges[-1], np.int64)
        for batch in batches:
            for column in batch.columns:
                for packed in column.to_pylist():
                    total += np.bincount(np.frombuffer(packed, "<i4").reshape(3, -1)[0], minlength=len(total))
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["term", "n"])

    counts = postings.select(owners).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(edges[-1], np.int64)
    out[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return out


def add_owner(known, first: int, last: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What one owner does: add its terms' contributions to the scores that a bundle brings, and drop documents that cannot win.

    ``known`` holds the terms' weights, each item's terms, and the average
    length as (documents, terms).  A document cannot win if ``k`` documents of
    its slice have more already than it can still reach.
    """

    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        weights, wanted, (n_docs, n_terms) = known.value
        if not bundles.num_rows or not postings.num_rows:
            return bundles
        bundle = bundles["bundle"][0].as_py()
        asked = wanted[bundle * BUNDLE:(bundle + 1) * BUNDLE]
        length = np.frombuffer(postings["lengths"][0].as_py(), "<i8")
        scale = 25 + 75 * length * n_docs // max(n_terms, 1)
        scores = np.zeros((len(asked), len(length)), np.int64)
        old = [np.frombuffer(bundles[c][0].as_py(), t) for c, t in (("items", "<i4"), ("places", "<i4"), ("scores", "<i8"))]
        scores[old[0], old[1]] = old[2]
        codes, places, often = np.frombuffer(postings["owned"][0].as_py(), "<i4").reshape(3, -1).astype(np.int64)
        parts = weights[codes] * (1_000_000_000 * often // (1000 * often + 8 * scale[places]))
        begin, rest = np.searchsorted(codes, np.arange(first, last + 1)).tolist(), np.zeros(len(asked), np.int64)
        for i, terms in enumerate(asked):
            for term, times in terms.items():
                if first <= term < last:
                    a, b = begin[term - first], begin[term - first + 1]
                    scores[i][places[a:b]] += times * parts[a:b]
                elif term >= last:
                    rest[i] += times * weights[term] * 1_000_000  # no document gets more for a term
        if len(length) > k:
            least = np.partition(scores, len(length) - k, axis=1)[:, len(length) - k]
            scores[scores + rest[:, None] < least[:, None]] = 0
        items, places = np.nonzero(scores)
        return pa.table({"bundle": bundles["bundle"], "slice": bundles["slice"], "items": [items.astype("<i4").tobytes()],
                         "places": [places.astype("<i4").tobytes()], "scores": [scores[items, places].astype("<i8").tobytes()]})

    return add


def best_of_slice(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` best documents of each item in each slice."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, items, places, scores, ids in zip(*(batch.column(n) for n in ("bundle", "items", "places", "scores", "ids"))):
                items, places, scores = (np.frombuffer(x.as_py(), t) for x, t in ((items, "<i4"), (places, "<i4"), (scores, "<i8")))
                order = pc.fill_null(ids.values, np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)[places]
                best = np.lexsort((order, -scores, items))
                rank = np.arange(len(best)) - np.searchsorted(items[best], items[best])
                best = best[rank < k]
                yield pa.record_batch([pa.array(items[best] + bundle.as_py() * BUNDLE), ids.values.take(pa.array(places[best])), pa.array(scores[best])],
                                      names=["item", "doc_id", "score"])

    return choose


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents for each item, equal scores by ascending doc_id.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A term weighs
    more the fewer documents hold it, and counts less the longer a document is
    and the more often it has occurred there.  Scores are whole numbers, so
    they do not depend on how the work is dealt out.

    Only documents with a term of the item are returned.  Null and empty texts
    have no terms; rows that share a doc_id count as documents of their own,
    and so do rows that share an item_id as items.  Other columns are ignored.
    More items than one task can hold are taken in several passes.
    """
    spark = docs.sparkSession
    item_type = items.schema["item_id"].dataType
    named = items.select(F.to_json(F.struct("item_id")).alias("item"), term_list(F.col("text")).alias("terms"))
    found = [_rank_block(docs, block, k) for block in item_blocks(named, ITEM_TERMS) if any(t for _, t in block)]
    out = spark.createDataFrame([], "item string, rank int, doc_id long, score long")
    for part in found:
        out = out.unionByName(part)
    return out.withColumn("item_id", F.from_json("item", f"item_id {item_type.simpleString()}")["item_id"]).select("item_id", "rank", "doc_id", "score")


def _rank_block(docs: DataFrame, items: list[tuple[str, list[str]]], k: int) -> DataFrame:
    spark, block = docs.sparkSession, Terms(items)
    postings = slice_postings(docs, block.terms, block.edges)
    n_docs, n_terms = (x or 0 for x in postings.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in document_frequencies(postings, block.edges).tolist()], np.int64)
    known = spark.sparkContext.broadcast((weights, block.wanted, (n_docs, n_terms)))
    bundles = F.explode(F.sequence(F.lit(0), F.lit((len(items) - 1) // BUNDLE))).alias("bundle")
    none = F.lit(b"")
    scores = postings.select(bundles, "slice", none.alias("items"), none.alias("places"), none.alias("scores"))
    for owner, (first, last) in enumerate(zip(block.edges, block.edges[1:])):
        owned = postings.select(bundles, "slice", "lengths", F.col(f"owner_{owner}").alias("owned"))
        scores = scores.groupBy("bundle", "slice").cogroup(owned.groupBy("bundle", "slice")).applyInArrow(add_owner(known, first, last, k), _SCORES)
    best = scores.join(postings.select("slice", "ids"), "slice").mapInArrow(best_of_slice(k), "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(items)], "number int, name string")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(names, F.col("item") == F.col("number")).select(F.col("name").alias("item"), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
