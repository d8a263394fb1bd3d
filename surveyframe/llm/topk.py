"""Exact top-k search by inner product with Fagin's threshold algorithm.

Each block of vectors keeps one sorted list per dimension.  A query reads its
lists from their best ends in parallel, scores what it meets, and stops when
no unread vector can reach the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveyframe.llm.store import written
from surveyframe.sources.tables import read_table

BLOCK = 8192  # vectors that share sorted lists
QUERIES = 1024  # queries in a group
TURN = 8  # about as many groups are answered each time that a block's lists are sorted

_SCORES = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


class SortedLists:
    """A block of whole-number vectors with its per-dimension lists, best values first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(-vectors, axis=0, kind="stable")
        self.order = np.ascontiguousarray(order.T, np.int32)
        self.sorted = np.ascontiguousarray(np.take_along_axis(vectors, order, axis=0).T)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but those of the query's own id; ties go to the smaller id."""
        n, up, down = len(self.ids), np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = np.zeros(n, bool)
        ids, scores, depth = np.zeros(0, np.int64), np.zeros(0), 0
        while depth < n:
            end = min(n, 4 * depth or 16)
            met = np.zeros(n, bool)
            met[self.order[up, depth:end]] = True
            met[self.order[down, n - end:n - depth]] = True
            if end == n:
                met[:] = True  # a query of zeros has no list to read
            fresh = np.flatnonzero(met & ~seen)
            seen |= met
            score = self.vectors[fresh] @ query
            good = self.ids[fresh] != own
            if len(scores) == k:
                good &= score >= scores[-1]
            ids, scores = np.concatenate((ids, self.ids[fresh[good]])), np.concatenate((scores, score[good]))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores, depth = ids[best], scores[best], end
            bound = query[up] @ self.sorted[up, end - 1] + query[down] @ self.sorted[down, n - end]
            if len(scores) == k and bound < scores[-1] or seen.all():
                break
        return ids, scores


def whole_numbers(vectors: DataFrame, scale: float) -> DataFrame:
    """``(vec_id, v)``: components times ``scale``, rounded down; vectors with a missing or non-finite component are left out.

    Rows that share a vec_id count once, with the smallest vector.
    """
    finite = "embedding is not null and vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    return (vectors.filter(finite).groupBy("vec_id").agg(F.min("embedding").alias("v"))
            .withColumn("v", F.transform("v", lambda x: F.floor(x.cast("double") * scale).cast("double"))))


def blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Deal ``(vec_id, v)`` out to blocks of about ``size`` vectors: one row a block, and how many there are."""
    many = max(1, -(-rows.count() // size))
    dealt = rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(many)).cast("int").alias(name))
    return dealt.agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.collect_list("v").alias(f"{name}_vectors")), many


def matrix(lists: pa.ListScalar, width: int) -> np.ndarray:
    """A block's vectors as rows, with zeros after the end of shorter ones."""
    sizes = np.diff(lists.values.offsets.to_numpy()) if len(lists.values) else np.zeros(0, int)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = lists.values.flatten().to_numpy()
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each of ``queries`` the ``k`` vectors of the greatest inner product.

    Both tables have vec_id and embedding.  Every query meets every vector but
    those of its own id, block by block; all are returned if there are fewer
    than ``k``.  Shorter vectors count as zero beyond their end.  Empty tables
    give no rows; other columns are ignored.
    """
    found, many = blocks(written(whole_numbers(vectors, scale), "vectors"), BLOCK, "block")
    asked, groups = blocks(written(whole_numbers(queries, scale), "queries"), QUERIES, "ask")
    turns = -(-groups // TURN)

    def search(block: pa.Table, asks: pa.Table) -> pa.Table:
        out = [pa.table({"query_id": [], "vec_id": [], "score": []}, _SCORES)]
        if len(block) and len(asks):
            ids, vectors, wanted = block["block_ids"][0].values.to_numpy(), block["block_vectors"][0], list(asks["ask_vectors"])
            width = max((len(v) for x in (vectors, *wanted) for v in x), default=0)
            a, q = matrix(vectors, width), [matrix(w, width) for w in wanted]
            if width * max(np.abs(a).max(initial=0), 1) * max(1, *(np.abs(x).max(initial=0) for x in q)) < 1 << 24:
                a, q = a.astype(np.float32), [x.astype(np.float32) for x in q]  # sums stay exact
            lists = SortedLists(ids, a)
            for own, group in zip(asks["ask_ids"], q):
                own = own.values.to_numpy()
                got = [lists.search(i, x, k) for i, x in zip(own, group)]
                out.append(pa.table({"query_id": np.repeat(own, [len(i) for i, _ in got]), "vec_id": np.concatenate([i for i, _ in got]),
                                     "score": np.concatenate([s for _, s in got]).astype(np.float64)}, _SCORES))
        return pa.concat_tables(out)

    # A block is sent and sorted once for each turn, in which it answers several groups of queries.
    sent = found.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    asking = asked.withColumn("turn", F.col("ask") % turns).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(many - 1))))
    pairs = sent.groupBy("block", "turn").cogroup(asking.groupBy("block", "turn")).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every embedding whose id is divisible by 20."""
    vectors = read_table(spark, base_dir, "embeddings")
    return top_k(vectors, vectors.filter("vec_id % 20 = 0"))
