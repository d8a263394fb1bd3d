"""Token ids in wavelet-matrix shards: one compressed file answers access, count and occurrence queries.

A wavelet matrix stores a sequence of ids as one bit-plane per id bit.  Each
plane is stably partitioned by the bits of the plane above, so counting bits
(rank) walks an id's occurrences down the planes and finding bits (select)
walks them back up.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveyframe.llm.store import written
from surveyframe.llm.words import binaries, read_tokenizer, row_slices, text_ids
from surveyframe.sources.tables import read_table

_MAGIC = b"WMX1"
_BLOCK = 4096  # bits between two entries of the rank directory


class WaveletMatrix:
    """A read-only id sequence over compressed bit-planes; planes are unpacked when first used."""

    def __init__(self, blob: bytes):
        magic, self.length, self.levels = struct.unpack_from("<4sQB", blob)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        self.zeros = struct.unpack_from(f"<{self.levels}Q", blob, 13)
        sizes = struct.unpack_from(f"<{self.levels}Q", blob, 13 + 8 * self.levels)
        ends = np.cumsum((13 + 16 * self.levels, *sizes))
        self._frames = [blob[a:b] for a, b in zip(ends, ends[1:])]
        self._planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def build(ids: np.ndarray) -> bytes:
        """The file content for a sequence of unsigned ids."""
        levels = int(ids.max()).bit_length() if len(ids) else 0
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        zeros, frames, pack = [], [], zstandard.ZstdCompressor(level=1)
        for level in reversed(range(levels)):
            bits = (ids >> level) & 1 != 0
            frames.append(pack.compress(np.packbits(bits, bitorder="little").tobytes()))
            low = ids[~bits]
            zeros.append(len(low))
            ids = np.concatenate((low, ids[bits]))
        head = struct.pack("<4sQB", _MAGIC, len(ids), levels)
        return b"".join((head, struct.pack(f"<{levels}Q", *zeros), struct.pack(f"<{levels}Q", *map(len, frames)), *frames))

    def _plane(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Packed bits of plane ``k`` and the ones before each block."""
        if k not in self._planes:
            packed = np.frombuffer(zstandard.decompress(self._frames[k]), np.uint8)
            ones = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), _BLOCK // 8), dtype=np.int64)
            self._planes[k] = packed, np.concatenate(([0], np.cumsum(ones)))
        return self._planes[k]

    def _ones(self, k: int, i: int) -> int:
        """Ones among the first ``i`` bits of plane ``k``."""
        packed, before = self._plane(k)
        block = i // _BLOCK
        bits = np.unpackbits(packed[block * _BLOCK // 8:(i + 7) // 8], bitorder="little")[:i - block * _BLOCK]
        return int(before[block]) + int(bits.sum())

    def _find(self, k: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) bit of the given value in plane ``k``."""
        packed, before = self._plane(k)
        counts = before if bit else np.arange(len(before)) * _BLOCK - before
        block = int(np.searchsorted(counts[1:-1], nth, side="right"))
        bits = np.unpackbits(packed[block * _BLOCK // 8:(block + 1) * _BLOCK // 8], bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[nth - int(counts[block])])

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.length:
            raise IndexError(i)
        value = 0
        for k in range(self.levels):
            ones = self._ones(k, i)
            bit = self._ones(k, i + 1) - ones
            value = value << 1 | bit
            i = self.zeros[k] + ones if bit else i - ones
        return value

    def _span(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id from the given range stand below the last plane."""
        if value >> self.levels:
            return 0, 0
        for k in range(self.levels):
            a, b = self._ones(k, start), self._ones(k, end)
            if value >> self.levels - 1 - k & 1:
                start, end = self.zeros[k] + a, self.zeros[k] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs from ``start`` up to but not including ``end``."""
        a, b = self._span(value, start, self.length if end is None else end)
        return b - a

    def occurrence(self, value: int, nth: int) -> int | None:
        """Position of the id's ``nth`` occurrence (from 0), or None if there are fewer."""
        a, b = self._span(value, 0, self.length)
        if not 0 <= nth < b - a:
            return None
        i = a + nth
        for k in reversed(range(self.levels)):
            bit = value >> self.levels - 1 - k & 1
            i = self._find(k, bit, i - self.zeros[k] if bit else i)
        return i

    def ids(self) -> np.ndarray:
        """The whole sequence as little-endian unsigned 32-bit integers."""
        out = np.zeros(self.length, np.uint16 if self.levels <= 16 else np.uint32)
        for k in reversed(range(self.levels)):
            bits = np.unpackbits(self._plane(k)[0], count=self.length, bitorder="little").view(bool)
            upper = np.empty_like(out)
            upper[~bits] = out[:self.zeros[k]]
            upper[bits] = out[self.zeros[k]:] | 1 << self.levels - 1 - k
            out = upper
        return out.astype("<u4")


SHARDS = "part int, shard int, n_tokens long, doc_ids binary, lengths binary, matrix binary"


def write_shards(docs: DataFrame, tokenizer_json: str, end_id: int, shard_tokens: int = 4_000_000) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into wavelet-matrix shards.

    Each shard is one Parquet file with one row: its documents' ids and
    lengths and the matrix of their tokens, each document closed by
    ``end_id``.  ``(part, shard)`` sorts the shards by document.  A shard ends
    once it holds ``shard_tokens`` or more.  Null and empty
    texts hold the end id alone; rows that share a doc_id each keep their
    place, side by side; other columns are ignored; no rows give no shard.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = text_ids(tokenizer_json), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            docs, ids, lengths = map(np.concatenate, zip(*held))
            row = [part, shard, len(ids), docs.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(), WaveletMatrix.build(ids)]
            return pa.record_batch([pa.array([v], t) for v, t in zip(
                row, (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                names=["part", "shard", "n_tokens", "doc_ids", "lengths", "matrix"])

        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in row_slices(batch.column(1)):
                ids, lengths = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                held.append((docs[:len(texts)], ids, lengths + 1))
                docs = docs[len(texts):]
                if sum(len(x[1]) for x in held) >= shard_tokens:
                    yield close()
                    held, shard = [], shard + 1
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(build, SHARDS), "token-shards", maxRecordsPerFile=1, compression="none")


def read_shards(shards: DataFrame) -> DataFrame:
    """``(part, shard, doc_id, at, n_tokens, ids)`` of every document.

    ``at`` counts the ids before it in its shard; ids are little-endian
    unsigned 32-bit integers.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, shard, _, docs, lengths, matrix = (c[row].as_py() for c in batch.columns)
                docs, lengths = np.frombuffer(docs, "<i8"), np.frombuffer(lengths, "<i8")
                ids = WaveletMatrix(matrix).ids()
                ends = np.cumsum(lengths)
                yield pa.record_batch([pa.array(np.full(len(docs), part, np.int32)), pa.array(np.full(len(docs), shard, np.int32)),
                                       pa.array(docs), pa.array(ends - lengths), pa.array(lengths), binaries(ids, lengths)],
                                      names=["part", "shard", "doc_id", "at", "n_tokens", "ids"])

    return shards.mapInArrow(unpack, "part int, shard int, doc_id long, at long, n_tokens long, ids binary")


def with_starts(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Rows of ``read_shards`` with ``start``, the ids of all documents before each, in place of their shard and place there.

    Only shard totals, one row a shard, are summed in order.
    """
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    return docs.join(starts, ["part", "shard"]).withColumn("start", F.col("before") + F.col("at")).drop("part", "shard", "at", "before")


def token_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' tokens as wavelet-matrix shards and read them back: place, length and checksum of each."""
    shards = write_shards(read_table(spark, base_dir, "documents"), read_tokenizer(), end_id=2)
    docs = read_shards(shards).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return with_starts(docs, shards).select("doc_id", "start", "n_tokens", "ids_crc32")
