"""Fingerprints, trie joins and groups equal plain versions that compare every pair."""

import re

import numpy as np
import pytest
import xxhash

from surveyframe.llm import simhash
from surveyframe.llm.components import connected_components


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


@pytest.mark.parametrize("budget", [0, 1, 3])
def test_trie_pairs_equal_all_pairs(budget):
    rng = np.random.default_rng(budget)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    flips = [base] + [base ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64)) for _ in range(4)]
    a = np.unique(np.concatenate(flips + [flips[1] ^ (np.uint64(1) << rng.integers(0, 64, 60, dtype=np.uint64))]))
    b = np.unique(rng.choice(a, 90) ^ np.uint64(8))
    for other in (None, b):
        got = sorted((int(x), int(y)) for i, j in simhash.trie_pairs(a, other, budget, width=50) for x, y in zip(i, j))
        right = a if other is None else other
        want = [(i, j) for i in range(len(a)) for j in range(len(right)) if (other is not None or i < j) and int(a[i] ^ right[j]).bit_count() <= budget]
        assert got == sorted(want)


def test_components(spark):
    rng = np.random.default_rng(5)
    pairs = rng.integers(0, 400, (330, 2)).tolist() + [[k, k + 1] for k in range(1000, 1060)]
    links = spark.createDataFrame([*map(tuple, pairs), (3, None), (7, 7)], "a long, b long")
    want = plain_groups({x for p in pairs for x in p}, pairs)
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {k: v for k, v in want.items() if k in got}
    assert set(got) == {x for p in pairs if p[0] != p[1] for x in p}
    assert connected_components(links.limit(0)).count() == 0


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vocabulary = ["Alpha", "beta", "GAMMA", "délta", "eps", "É"]
    texts = [None, "", " \t", "a", "one two"]
    for _ in range(60):
        words = rng.choice(vocabulary, int(rng.integers(3, 150))).tolist()
        texts += [" ".join(words), "\n".join(words), " ".join(words[:-1] + ["end"])]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int").repartition(4)
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    linked = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 3]
    want = plain_groups(prints, linked)
    for subtree in (1 << 14, 8):
        monkeypatch.setattr(simhash, "SUBTREE", subtree)
        got = simhash.near_duplicates(docs).collect()
        assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
        assert {r.doc_id: r.component_id for r in got} == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_share_a_group(spark):
    rows = [(5, "x y z"), (5, "quite another text"), (9, "quite another text"), (2, "x y z"), (2, "x y z")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.component_id) for r in got.collect()} == {(5, 2), (9, 2), (2, 2)}
