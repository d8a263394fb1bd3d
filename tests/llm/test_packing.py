"""Packed sequences hold every piece once, without gaps, in about as few sequences as the tokens need."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from surveyframe.llm.packing import best_fit, pack_documents
from surveyframe.llm.words import read_tokenizer


def first_principles(lengths, capacity):
    """Best-fit decreasing, one piece at a time."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fit = [i for i, r in enumerate(rooms) if r >= n]
        if fit:
            rooms[min(fit, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(capacity - n)
    return len(rooms)


def test_plan_equals_best_fit_piece_by_piece():
    rng = np.random.default_rng(1)
    for trial in range(60):
        capacity = int(rng.integers(1, 60))
        lengths = rng.integers(1, capacity + 1, int(rng.integers(0, 200)))
        values, counts = np.unique(lengths, return_counts=True)
        taken = defaultdict(list)
        for length, a, b, first, each, room in best_fit(dict(zip(values.tolist(), counts.tolist())), capacity):
            for rank in range(a, b):
                start = capacity - room + (rank - a) % each * length
                taken[first + (rank - a) // each].append((start, start + length))
        assert sum(map(len, taken.values())) == len(lengths)
        for spans in taken.values():
            spans.sort()
            assert spans[0][0] == 0 and spans[-1][1] <= capacity
            assert all(x[1] == y[0] for x, y in zip(spans, spans[1:]))
        assert len(taken) == first_principles(lengths.tolist(), capacity)


def test_documents_come_back_whole(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", "one", "one", *(" ".join(["word"] * int(n)) for n in rng.integers(1, 300, 200))]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(3, "same id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(5)
    tokenizer = read_tokenizer()
    got = pack_documents(docs, tokenizer, capacity=100).collect()
    encode = Tokenizer.from_str(tokenizer).encode
    want = {i: [*encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    total = sum(len(encode(t or "", add_special_tokens=False).ids) + 1 for _, t, _ in rows)
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length and r.start == 100 * r.piece and 0 < r.length <= 100
        whole[r.doc_id].append((r.piece, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.offset + r.length))
    for i, pieces in whole.items():
        if i != 3:  # two rows have this id
            assert sum((ids for _, ids in sorted(pieces)), []) == want[i]
    assert len(whole) == len(texts) and len(whole[3]) == 2
    for spans in sequences.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 100 and all(x[1] == y[0] for x, y in zip(spans, spans[1:]))
    assert sum(r.length for r in got) == total
    assert len(sequences) <= 1.02 * total / 100 + 1
    short = pack_documents(docs, tokenizer, capacity=100, checksums=True).collect()
    assert sorted((r.doc_id, r.piece, r.ids_crc32) for r in short) == sorted((r.doc_id, r.piece, zlib.crc32(r.ids)) for r in got)
    assert pack_documents(docs.limit(0), tokenizer).count() == 0


def test_checksums_are_of_packed_pieces(spark):
    docs = spark.createDataFrame([(1, "one"), (2, "two words")], "doc_id long, text string")
    plan = pack_documents(docs, read_tokenizer(), checksums=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("crc32") < plan.index("Join")  # written from the result down to its sources
