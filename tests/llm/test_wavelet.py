"""Wavelet shards give back the tokens they were built from and answer queries like a plain list."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from surveyframe.llm.wavelet import WaveletMatrix, read_shards, with_starts, write_shards
from surveyframe.llm.words import read_tokenizer


@pytest.mark.parametrize("size,top", [(0, 1), (1, 1), (5, 1), (9000, 7), (20_000, 49_408), (5000, 200_000)])
def test_queries_equal_a_plain_list(size, top):
    rng = np.random.default_rng(size)
    ids = (rng.random(size) ** 3 * top).astype(np.uint32)
    matrix = WaveletMatrix(WaveletMatrix.build(ids))
    assert matrix.ids().tolist() == ids.tolist()
    for i in rng.integers(0, size, 20) if size else []:
        value = int(ids[i])
        where = np.flatnonzero(ids == value)
        assert matrix.access(int(i)) == value
        assert matrix.count(value) == len(where)
        assert matrix.count(value, size // 3, size // 2) == ((where >= size // 3) & (where < size // 2)).sum()
        nth = int(rng.integers(len(where)))
        assert matrix.occurrence(value, nth) == where[nth]
        assert matrix.occurrence(value, len(where)) is None
    assert matrix.count(10**7) == 0
    with pytest.raises(IndexError):
        matrix.access(size)


def test_shards_round_trip(spark):
    rows = [(i, t, "x") for i, t in [(7, "the end"), (-3, None), (4, ""), (4, "twice the id"), (9, "word " * 5000), (1, "a b c")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    tokenizer = read_tokenizer()
    shards = write_shards(docs, tokenizer, end_id=2, shard_tokens=10)
    assert shards.count() > 0
    got = sorted(with_starts(read_shards(shards), shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [-3, 1, 4, 4, 7, 9]
    encode = Tokenizer.from_str(tokenizer).encode
    want = {(i, np.array([*encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t, _ in rows}
    assert {(r.doc_id, bytes(r.ids)) for r in got} == want
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
    assert all(zlib.crc32(r.ids) and len(r.ids) == 4 * r.n_tokens for r in got)
    assert read_shards(write_shards(docs.limit(0), tokenizer, end_id=2)).count() == 0
