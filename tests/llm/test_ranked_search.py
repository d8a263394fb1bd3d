"""The pipelined search equals scoring every document for every item."""

import math
import random
from collections import Counter

from surveyframe.llm import ranked_search
from tests.llm.test_decontamination import words_of


def plain_ranking(docs, items, k):
    bags = [(i, Counter(words_of(t))) for i, t in docs]
    lengths = [sum(b.values()) for _, b in bags]
    n_docs, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scored = []
        for (i, bag), n in zip(bags, lengths):
            scale = 100 - 75 + (75 * n * n_docs) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * scale))
                        for t in words_of(text) if bag[t])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = ["the", "of", "É", "x1"] + [f"w{i}" for i in range(60)]

    def text(most):
        return " ".join(vocabulary[int(rng.random() ** 3 * len(vocabulary))] for _ in range(rng.randrange(most)))

    docs = [(i, text(60)) for i in range(400)] + [(400, None), (401, ""), (402, "!"), (7, "the of w3"), (None, "the w5 w5"), (403, "w9 " * 5000)]
    docs += [(500 + i, "the same of all w7 w8") for i in range(40)]
    items = [(i, text(15)) for i in range(20)] + [(20, None), (21, ""), (22, "unknown"), (None, "w5 the"), (3, "w7 W7 w8"), (23, "w59")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    table = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    want = plain_ranking(docs, items, 4)
    for most, bundle in ((200_000, 64), (60, 3)):
        monkeypatch.setattr(ranked_search, "ITEM_TERMS", most)
        monkeypatch.setattr(ranked_search, "BUNDLE", bundle)
        assert sorted(map(tuple, ranked_search.rank_documents(frame, table, 4).collect()), key=str) == want
    assert ranked_search.rank_documents(frame.limit(0), table).count() == 0
    assert ranked_search.rank_documents(frame, table.limit(0)).count() == 0
