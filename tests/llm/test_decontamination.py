"""Overlaps found by the suffix automaton equal those of a search for every window; texts and items are made up."""

import random
import re

import pyarrow as pa

from surveyframe.llm import decontamination
from surveyframe.llm.terms import split_terms


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_overlap(text, items, window):
    words, hit, met = words_of(text), set(), set()
    for item, other in items:
        theirs = words_of(other)
        size = min(window, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                met.add("" if item is None else str(item))
    return len(words), len(hit), sorted(met)


def test_terms():
    texts = [None, "", " It's Ünï-CODE 42 ", "a\x00b_c`d{e", "日本 語É", "...", "x"]
    counts, codes, terms = split_terms(pa.array(["skipped", *texts])[1:])
    assert counts.tolist() == [len(words_of(t)) for t in texts]
    assert [terms[i].as_py() for i in codes] == [w for t in texts for w in words_of(t)]
    assert split_terms(pa.array([], pa.string()))[0].tolist() == []


def test_overlaps_equal_plain_search(spark, monkeypatch):
    rng = random.Random(1)

    def text(most, letters="abcd"):
        return rng.choice([" ", ", ", "-"]).join(rng.choice(letters) for _ in range(rng.randrange(most)))

    items = [(i, text(25)) for i in range(30)] + [(30, None), (31, ""), (32, "Éa b"), (None, "b b b b b b c"), (3, text(20))]
    docs = [(i, text(60), "x") for i in range(80)] + [(80, None, "x"), (81, "", "x"), (82, "zz É éa Éa B", "x"), (5, items[4][1] or "a", "x"), (None, "a b", "x"),
                                                     (83, "zz " * 3000 + items[0][1] + " zz" * 3000, "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, items string").repartition(3)
    table = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(((r.doc_id is None, r.doc_id, *plain_overlap(r.text, items, 6)) for r in docs.collect()), key=str)
    for most, piece in ((200_000, 20_000), (60, 7)):
        monkeypatch.setattr(decontamination, "ITEM_WORDS", most)
        monkeypatch.setattr(decontamination, "PIECE", piece)
        got = decontamination.find_overlaps(docs, table, window=6).collect()
        assert sorted(((r.doc_id is None, r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in got), key=str) == want
        assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in got)
    assert {r.n_hit for r in decontamination.find_overlaps(docs, table.limit(0)).collect()} == {0}
    assert decontamination.find_overlaps(docs.limit(0), table).count() == 0


def test_removal(spark):
    docs = spark.createDataFrame([(1, "Before, one TWO three four - after it ends."), (2, "one two three four"), (3, "clean text"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([("q", "One two; three four?")], "item_id string, text string")
    found = decontamination.find_overlaps(docs, items, window=3)
    assert sorted(decontamination.remove_overlaps(found, longest=4).collect()) == [(1, "Before,  - after it ends."), (3, "clean text"), (4, None)]
    assert sorted(decontamination.remove_overlaps(found, longest=5, most=1).collect())[:2] == [(1, docs.first().text), (2, "one two three four")]
