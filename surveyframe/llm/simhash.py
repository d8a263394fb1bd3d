"""Near-duplicate documents by SimHash fingerprints, joined with themselves as binary tries.

Fingerprints are read as paths of a binary trie.  Two subtrees are walked
together, adding up the bits in which they differ, and a pair of nodes is
given up as soon as it differs in more bits than allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.components import Forest, connected_components
from surveyframe.llm.store import utf8, written
from surveyframe.llm.words import row_slices
from surveyframe.sources.tables import read_table

SEED = 42
SUBTREE = 1 << 14  # fingerprints that a task compares at once with as many others


def fingerprints(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    """64-bit SimHash of each text: a bit is 1 if it is set in over half of the hashes of its word shingles.

    Words are separated by ASCII white space and compared without the case of
    A to Z; a text of fewer words than a shingle is one shingle; a text
    without words, or null, has fingerprint 0.
    """
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.lower().split() if text else []
        if words:
            runs = zip(*(words[k:] for k in range(shingle_words))) if len(words) > shingle_words else (words,)
            before = len(hashes)
            hashes.extend(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)))
            counts[i] = len(hashes) - before
    out = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ends = np.cumsum(counts)
        ones = np.stack([bits[b - n:b].sum(axis=0, dtype=np.int64) for b, n in zip(ends[filled], counts[filled])])
        major = 2 * ones > counts[filled, None]
        out[filled] = np.packbits(major, axis=1, bitorder="little").view("<u8").ravel()
    return out


def trie_pairs(a: np.ndarray, b: np.ndarray | None, budget: int, width: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs from two sorted fingerprint arrays that differ in at most ``budget`` bits.

    ``b=None`` joins ``a`` with itself and gives each pair once.  A node is a
    run of fingerprints with a common prefix.  At most some ``width`` node
    pairs are open on a level at a time; small pairs of nodes are compared
    bit by bit at once.
    """
    own, b = b is None, a if b is None else b
    if not len(a) or not len(b):
        return

    def ones(x: np.ndarray) -> np.ndarray:
        bits = (x[None, :] >> np.arange(63, -1, -1, dtype=np.uint64)[:, None]) & np.uint64(1)
        return np.concatenate((np.zeros((64, 1), np.int32), np.cumsum(bits, axis=1, dtype=np.int32)), axis=1)

    ones_a = ones(a)
    ones_b = ones_a if own else ones(b)
    todo = [(0, np.array([[0], [len(a)], [0], [len(b)], [0]], np.int32))]
    while todo:
        depth, nodes = todo.pop()
        a0, a1, b0, b1, _ = nodes
        small = (a1 - a0).astype(np.int64) * (b1 - b0) <= 8
        if depth == 64:
            small[:] = True
        if small.any():
            x0, x1, y0, y1, _ = nodes[:, small]
            size = (x1 - x0).astype(np.int64) * (y1 - y0)
            node = np.repeat(np.arange(len(size)), size)
            k = np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size)
            i, j = x0[node] + k // (y1 - y0)[node], y0[node] + k % (y1 - y0)[node]
            near = np.bitwise_count(a[i] ^ b[j]) <= budget
            if own:
                near &= i < j
            if near.any():
                yield i[near], j[near]
            nodes = nodes[:, ~small]
        if nodes.shape[1] > width:
            todo += [(depth, nodes[:, k:k + width]) for k in range(0, nodes.shape[1], width)]
            continue
        if not nodes.shape[1]:
            continue
        a0, a1, b0, b1, differ = nodes
        am = a1 - (ones_a[depth][a1] - ones_a[depth][a0])
        bm = b1 - (ones_b[depth][b1] - ones_b[depth][b0])
        below = np.concatenate([np.stack(x) for x in (
            (a0, am, b0, bm, differ), (am, a1, bm, b1, differ), (a0, am, bm, b1, differ + 1), (am, a1, b0, bm, differ + 1))], axis=1)
        keep = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
        if own:
            keep &= below[0] <= below[2]
        todo.append((depth + 1, below[:, keep]))


def near_links(prints: DataFrame, budget: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``prints`` (fingerprint, id) within ``budget`` bits of each other.

    ``prints`` has distinct fingerprints.  The trie is cut below as many top
    bits as leave about ``SUBTREE`` fingerprints to a subtree; fuller subtrees
    are dealt out in several parts.  Each subtree meets those whose top bits
    differ in at most ``budget`` places.  A task passes on a spanning forest
    of its links, never all pairs.
    """
    many = prints.count()
    top = max(0, min(24, (many // SUBTREE).bit_length()))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of sorted fingerprints with the same top bits."""
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            prints, ids = (np.concatenate(x) for x in zip(*held))
            prefix = (prints >> np.uint64(64 - top)).astype(np.int64) if top else np.zeros(len(prints), np.int64)
            new = np.flatnonzero(np.diff(prefix)) + 1
            bounds = [0, *new.tolist(), len(prints)]
            held.clear()
            for a, b in zip(bounds, bounds[1:]):
                if b == len(prints) and not last and b - a < SUBTREE:
                    held.append((prints[a:], ids[a:]))
                    continue
                for k in range(a, b, SUBTREE):
                    end = min(b, k + SUBTREE)
                    yield pa.record_batch([pa.array([int(prefix[a])]), pa.array([int(ids[k])]), pa.array([prints[k:end].tobytes()], pa.binary()),
                                           pa.array([ids[k:end].tobytes()], pa.binary())], names=["prefix", "part", "prints", "ids"])

        for batch in batches:
            held.append((batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) ^ np.uint64(1 << 63), batch.column(1).to_numpy(zero_copy_only=False)))
            if sum(len(x) for x, _ in held) >= 4 * SUBTREE:
                yield from cut(False)
        if held:
            yield from cut(True)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, ids_a, b, ids_b = (c[row].as_py() for c in batch.columns)
                a, ids_a = np.frombuffer(a, np.uint64), np.frombuffer(ids_a, np.int64)
                if b is not None:
                    b, ids_b = np.frombuffer(b, np.uint64), np.frombuffer(ids_b, np.int64)
                ids = ids_a if b is None else np.concatenate((ids_a, ids_b))
                forest = Forest(len(ids))
                for i, j in trie_pairs(a, b, budget):
                    forest.link(i, j if b is None else j + len(a))
                i, j = forest.links()
                yield pa.record_batch([pa.array(ids[i]), pa.array(ids[j])], names=["a", "b"])

    # Signed order with the top bit flipped is the unsigned order of the fingerprints.
    signed = prints.select(F.col("fingerprint").bitwiseXOR(F.lit(-(1 << 63)).cast("long")).alias("f"), "id")
    trees = written(signed.repartitionByRange("f").sortWithinPartitions("f").mapInArrow(
        subtrees, "prefix long, part long, prints binary, ids binary"), "subtrees")
    masks = [sum(1 << k for k in bits) for n in range(budget + 1) for bits in combinations(range(top), n)]
    left = trees.select("part", "prints", "ids", F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m: F.col("prefix").bitwiseXOR(m))).alias("partner"), "prefix").filter("partner >= prefix")
    right = trees.select(F.col("prefix").alias("partner"), F.col("part").alias("part_b"), F.col("prints").alias("prints_b"), F.col("ids").alias("ids_b"))
    same = (F.col("prefix") == F.col("partner")) & (F.col("part") == F.col("part_b"))
    pairs = (left.join(right, "partner").filter((F.col("prefix") < F.col("partner")) | (F.col("part") <= F.col("part_b")))
             .select("prints", "ids", F.when(~same, F.col("prints_b")).alias("prints_b"), F.when(~same, F.col("ids_b")).alias("ids_b")))
    return pairs.repartition(F.xxhash64("ids", "ids_b")).mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, budget: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``budget`` bits are linked;
    the component is the smallest doc_id reachable by links.  Null and empty
    texts have fingerprint 0 and link like any other.  Rows that share a
    doc_id each give a row, and their links are the document's; other columns are ignored;
    no rows give no rows.  Documents with the same fingerprint are one node of
    the search, so copies cost no pairs.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in row_slices(batch.column(1), 2 << 20):
                prints = fingerprints(utf8(texts), shingle_words)
                yield pa.record_batch([batch.column(0).slice(done, len(texts)), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])
                done += len(texts)

    prints = written(docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long"), "fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "nodes")
    links = near_links(nodes.filter("id is not null"), budget)
    # Ids are compared by fingerprint only; a doc_id on several rows ties their fingerprints together.
    ties = prints.join(nodes, "fingerprint").filter("doc_id > id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    repeated = prints.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).filter("x != y").select("doc_id")
    ties = ties.join(repeated, ties["a"] == repeated["doc_id"], "left_semi")
    groups = connected_components(links.unionByName(ties))
    return (prints.join(nodes, "fingerprint").join(groups, "id", "left")
            .select("doc_id", "fingerprint", F.coalesce("component", "id").alias("component_id")))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents: shingles of 3 words, at most 3 differing bits."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
