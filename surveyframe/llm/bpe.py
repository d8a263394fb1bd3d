"""BPE encoding and decoding by way of a table of distinct words.

Texts repeat their words, so each distinct word is encoded once.  The most
frequent words, a bounded number of short ones, go to every task; all other
words meet their ids in a join and return to their place in the text.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from surveyframe.llm.store import written
from surveyframe.llm.words import binaries, read_tokenizer, row_slices, row_sums, split_words, spread, text_ids
from surveyframe.sources.tables import read_table

FREQUENT_WORDS = 1 << 19
FREQUENT_LENGTH = 32  # characters; with the number of words, this bounds what every task holds
SLICE = 4 << 20  # bytes of texts or ids that a task works on at a time


def id_type(tokenizer_json: str) -> str:
    """The smallest type that holds all ids of the vocabulary; half the size matters where words are shuffled."""
    return "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"


def word_table(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(word, n, ids)``: every distinct word of the texts, how often it occurs, and its ids (of the type ``id_type`` gives)."""
    kind = id_type(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in row_slices(batch.column(0), SLICE):
                _, codes, words = split_words(texts)
                yield pa.record_batch([words, pa.array(np.bincount(codes, minlength=len(words)))], names=["word", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_ids(tokenizer_json)
        for batch in batches:
            ids = [np.frombuffer(encoder.encode_word(w), "<u4").astype(kind).tobytes() for w in batch.column(0).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(ids, pa.binary())], names=["word", "n", "ids"])

    words = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return written(words.mapInArrow(encode, "word string, n long, ids binary"), "words")


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, ids)`` of ``docs`` (doc_id, text): the tokenizer's ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids.  Rows that share a doc_id are encoded
    one by one; other columns are ignored; no rows give no rows.
    """
    words, kind = word_table(docs, tokenizer_json), np.dtype(id_type(tokenizer_json))
    frequent = (words.filter((F.col("n") > 1) & (F.length("word") <= FREQUENT_LENGTH)).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
                .select("word", "ids").toArrow().combine_chunks())
    known = docs.sparkSession.sparkContext.broadcast([pa.concat_arrays(c.chunks) if c.chunks else pa.array([], c.type) for c in frequent.columns])

    def look_up(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """How many words each row has, the words' places among the frequent ones (one past the last: none), and the words' codes and strings."""
        counts, codes, words = split_words(texts)
        place = pc.fill_null(pc.index_in(words, value_set=known.value[0]), len(known.value[0])).to_numpy(zero_copy_only=False)
        return counts, place[codes], codes, words

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each word that is not frequent, with its document and its position there."""
        for batch in batches:
            done = 0
            for texts in row_slices(batch.column(2), SLICE):
                counts, places, codes, words = look_up(texts)
                gaps = np.flatnonzero(places == len(known.value[0]))
                ends = np.cumsum(counts)
                row = np.searchsorted(ends, gaps, side="right")
                rows = pa.array(row + done)
                yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows), pa.array((gaps - (ends - counts)[row]).astype(np.int32)), words.take(pa.array(codes[gaps]))],
                                      names=["key", "mark", "position", "word"])
                done += len(texts)

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's places of frequent words, packed; small numbers stand for the most frequent."""
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            done = 0
            for texts in row_slices(batch.column(2), SLICE):
                counts, places, _, _ = look_up(texts)
                ends = np.cumsum(counts)
                # Bytes of the same weight stand together: the upper ones are mostly zero.
                packed = [pack.compress(places[b - n:b].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()) for b, n in zip(ends, counts)]
                yield pa.record_batch([c.slice(done, len(texts)) for c in batch.columns[:2]] + [pa.array(packed, pa.binary())], names=["key", "mark", "places"])
                done += len(texts)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put frequent and joined words' ids in their places."""
        frequent = known.value[1]
        sizes = np.append(pc.binary_length(frequent).to_numpy(zero_copy_only=False) // kind.itemsize, 0).astype(np.int64)
        pool, unpack = np.frombuffer(b"".join(frequent.to_pylist()), kind), zstandard.ZstdDecompressor()
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                rows = batch.slice(start, 100)
                places = []
                for packed in rows.column(1).to_pylist():
                    planes = np.frombuffer(unpack.decompress(packed), np.uint8).reshape(3, -1).astype(np.int64)
                    places.append(planes[0] | planes[1] << 8 | planes[2] << 16)
                counts = np.array([len(p) for p in places])
                places = np.concatenate(places)
                gaps = rows.column(2)
                found = gaps.flatten()
                position = found.field(0).to_numpy(zero_copy_only=False) + (np.cumsum(counts) - counts)[pc.list_parent_indices(gaps).to_numpy(zero_copy_only=False)]
                # Repeated rows of a document bring the same words again; any of them will do.
                position, first = np.unique(position, return_index=True)
                joined = found.field(1).take(pa.array(first))
                length, begin = sizes[places], (np.cumsum(sizes) - sizes)[places]
                length[position] = pc.binary_length(joined).to_numpy(zero_copy_only=False) // kind.itemsize
                begin[position] = len(pool) + np.cumsum(length[position]) - length[position]
                ids = np.concatenate((pool, np.frombuffer(b"".join(joined.to_pylist()), kind)))[spread(begin, length)].astype("<u4")
                yield pa.record_batch([rows.column(0), binaries(ids, row_sums(length, counts))], names=["doc_id", "ids"])

    # A null doc_id has a key like any other; the mark tells rows with the same doc_id apart.
    marked = docs.select(F.struct("doc_id").alias("key"), F.xxhash64("text").alias("mark"), "text")
    gaps = (marked.mapInArrow(others, "key struct<doc_id:long>, mark long, position int, word string")
            .join(words.select("word", "ids"), "word").groupBy("key", "mark").agg(F.collect_list(F.struct("position", "ids")).alias("gaps")))
    framed = marked.mapInArrow(frame, "key struct<doc_id:long>, mark long, places binary")
    return (framed.join(gaps, ["key", "mark"], "left").select("key.doc_id", "places", F.coalesce("gaps", F.array()).alias("gaps"))
            .mapInArrow(fill, "doc_id long, ids binary"))


def joined_strings(ids: pa.Array, strings: pa.Array) -> pa.Array:
    """For each binary value of 32-bit ids, the strings the ids stand for, with a space between them."""
    lengths = pc.binary_length(ids).to_numpy(zero_copy_only=False).astype(np.int64) // 4
    values = strings.take(pa.array(np.frombuffer(b"".join(ids.to_pylist()), "<u4")))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths)))), values), " ")


def id_pieces(tokenizer_json: str) -> pa.Array:
    """The vocabulary's pieces in the order of their ids."""
    if json.loads(tokenizer_json)["decoder"]:
        raise ValueError("only vocabularies whose pieces are joined by spaces are decoded")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())])


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, ids, text)`` of ``encoded`` (doc_id, ids): each id joined with its piece, special tokens included.

    The vocabulary bounds the table of pieces that every task holds.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(id_pieces(tokenizer_json))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in row_slices(batch.column(1), SLICE):
                done = ids.offset - batch.column(1).offset
                text = joined_strings(ids, pieces.value).cast(pa.string())
                yield pa.record_batch([batch.column(0).slice(done, len(ids)), ids, text], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def encoding_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents and decode them again: the number of tokens and digests of ids and decoded text."""
    tokenizer = read_tokenizer()
    pieces = id_pieces(tokenizer)
    shared = spark.sparkContext.broadcast((pieces, pa.array(range(len(pieces))).cast(pa.string())))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in row_slices(batch.column(1), SLICE):
                text, numbers = ([hashlib.sha256(x.as_buffer()).hexdigest() for x in joined_strings(ids, strings)] for strings in shared.value)
                yield pa.record_batch([batch.column(0).slice(ids.offset - batch.column(1).offset, len(ids)), pc.divide(pc.binary_length(ids), 4).cast(pa.int64()),
                                       pa.array(numbers, pa.string()), pa.array(text, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = encode_documents(read_table(spark, base_dir, "documents"), tokenizer)
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
