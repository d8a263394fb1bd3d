"""Pack tokenized documents into fixed-length training sequences by best fit over a length histogram.

The plan works on how many pieces there are of each length, never on the
pieces themselves, so its size depends on the sequence length alone.  Pieces
then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveyframe.llm.store import written
from surveyframe.llm.words import binaries, read_tokenizer, row_slices, text_ids
from surveyframe.sources.tables import read_table

PLAN = "length int, first_rank long, last_rank long, first_sequence long, each int, room int"


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text), close each with ``end_id`` and cut those over ``capacity`` tokens.

    One row a piece: its document, its number there (from 0), the document's
    tokens before it, its length and ids (little-endian unsigned 32-bit), and
    ``part, nth``: the task that made it and its number among that task's
    pieces of the same length.  Only the last piece of a document may be
    shorter than ``capacity``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = text_ids(tokenizer_json), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            docs = batch.column(0)
            for texts in row_slices(batch.column(1)):
                ids, lengths = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths += 1
                pieces = -(-lengths // capacity)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                size = np.minimum(np.repeat(lengths, pieces) - piece * capacity, capacity)
                order = np.argsort(size, kind="stable")
                counts = np.bincount(size, minlength=capacity + 1)
                nth = np.empty_like(order)
                nth[order] = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pa.record_batch([
                    docs.slice(0, len(texts)).take(pa.array(np.repeat(np.arange(len(texts)), pieces))),
                    pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(size), binaries(ids, size),
                    pa.array(np.full(len(size), part, np.int32)), pa.array(nth + seen[size])],
                    names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])
                seen += counts
                docs = docs.slice(len(texts))

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary, part int, nth long")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Each plan row sends the pieces of one length with ranks from
    ``first_rank`` up to but not including ``last_rank`` to consecutive
    sequences from ``first_sequence`` on, ``each`` to a sequence, into the
    last ``room`` tokens of it.  Sequences that have the same room form runs,
    so the plan has at most some thousand rows for any number of pieces.
    """
    plan, sequences = [], 0
    runs: dict[int, list[tuple[int, int]]] = {capacity: []}  # by room left: first sequence and how many
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = min((r for r, v in runs.items() if v and r >= length), default=None)
            if room is None:
                room = capacity
                fresh = -(-left // (capacity // length))
                runs.setdefault(room, []).append((sequences, fresh))
                sequences += fresh
            first, many = runs[room].pop()
            each = min(room // length, left)
            used = min(many, left // each)
            plan.append((length, rank, rank + used * each, first, each, room))
            runs.setdefault(room - each * length, []).append((first, used))
            if many > used:
                runs[room].append((first + used, many - used))
            rank += used * each
            left -= used * each
    return plan


def pack(pieces: DataFrame, capacity: int, checksums: bool = False) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``cut_documents``.

    Sequences hold at most ``capacity`` tokens, without gaps from offset 0
    on.  The rank of a piece within its length is its task's number for it
    plus the counts of earlier tasks, so no task sees all pieces of a length.
    With ``checksums``, ``ids_crc32`` of the packed piece takes the place of its ids.
    """
    spark = pieces.sparkSession
    pieces = written(pieces, "pieces")
    by_task = pieces.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit(counts, capacity), PLAN)
    kept = F.crc32("ids").alias("ids_crc32") if checksums else "ids"
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("nth") + F.col("before"))
    at = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & F.col("rank").between(F.col("first_rank"), F.col("last_rank") - 1))
            .select("doc_id", "piece", "start", ranked["length"], kept,
                    (F.col("first_sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
                    (capacity - F.col("room") + at % F.col("each") * ranked["length"]).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 1, capacity: int = 4096, checksums: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into as few sequences of at most ``capacity`` tokens as best fit finds.

    One row a piece: ``doc_id, piece, start, length, ids, sequence_id,
    offset``, or ``ids_crc32`` in place of the ids with ``checksums``.  A null or empty text is its end id alone; rows that share a
    doc_id are packed one by one; other columns are ignored; no rows give no
    rows.
    """
    return pack(cut_documents(docs, tokenizer_json, end_id, capacity), capacity, checksums)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens: the place, length and checksum of each piece."""
    return pack_documents(read_table(spark, base_dir, "documents"), read_tokenizer(), checksums=True)
