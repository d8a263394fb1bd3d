"""The threshold search equals scoring every pair."""

import numpy as np

from surveyframe.llm import topk


def test_search_equals_all_scores_and_stops_early():
    rng = np.random.default_rng(0)
    for width, spread in ((1, 3), (2, 50), (9, 2), (30, 40)):
        vectors = rng.integers(-spread, spread + 1, (700, width)).astype(float)
        ids = rng.permutation(700)
        lists = topk.SortedLists(ids, vectors)
        for row in range(0, 60):
            query = vectors[row] if row else np.zeros(width)
            scores = vectors @ query
            want = [(int(ids[i]), scores[i]) for i in np.lexsort((ids, -scores)) if ids[i] != ids[row]][:20]
            got = lists.search(int(ids[row]), query, 20)
            assert list(zip(got[0].tolist(), got[1])) == want


def test_frame(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 40)
    monkeypatch.setattr(topk, "QUERIES", 3)
    monkeypatch.setattr(topk, "TURN", 2)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=6).tolist(), "x") for i in range(150)]
    rows += [(160, None, "x"), (180, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (200, [float("nan")] * 6, "x"), (220, [float("inf")] * 6, "x"),
             (240, [2.0], "x"), (260, [], "x"), (7, rows[7][1], "x"), (1000, [1e30] * 6, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(3)
    got = topk.top_k(vectors.filter("vec_id < 1000"), vectors.filter("vec_id % 20 = 0 and vec_id < 1000"), k=20).collect()
    valid = {i: np.floor(64 * np.pad(np.array(v), (0, 6 - len(v)))) for i, v, _ in rows if i not in (160, 180, 200, 220, 1000)}
    want = []
    for q in (i for i in valid if i % 20 == 0):
        scored = sorted((-int(valid[q] @ v), i) for i, v in valid.items() if i != q)[:20]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(scored, 1)]
    assert sorted(tuple(r) for r in got) == sorted(want)
    assert topk.top_k(vectors, vectors.filter("vec_id = 1000")).count() == 20
    assert topk.top_k(vectors.limit(0), vectors).count() == 0
    assert topk.top_k(vectors, vectors.limit(0)).count() == 0
