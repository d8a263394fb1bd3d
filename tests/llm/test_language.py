"""The folded classifier equals kernel sums over landmarks, and held-out documents get their language."""

import numpy as np
import pyarrow as pa

from surveyframe.llm import language
from surveyframe.sources.tables import read_table


def test_presence_is_the_set_of_ngrams():
    mark = np.zeros(language.PLACES, bool)
    one = language.presence(b"Abcabc", mark)
    assert len(one) == 3 + 3 + 3 and not mark.any()
    assert (language.presence(b"abca", mark)[:3] == [97, 98, 99]).all()
    assert len(language.presence(None, mark)) == len(language.presence(b"", mark)) == 0
    assert len(language.presence(b"a", mark)) == 1


def test_scores_equal_kernel_sums_over_landmarks():
    """Ridge regression on plain set intersections gives the same scores as the folded weights."""
    texts = ["the cat sat on the mat", "a dog and the cat", "le chat est la", "un chien et le chat", "el gato esta", "y el perro"] * 2 + ["the dog sat"]
    names = ["en", "en", "fr", "fr", "es", "es"] * 2 + ["en"]
    mark = np.zeros(language.PLACES, bool)
    grams = [language.presence(t.encode(), mark) for t in texts]
    sets = [set(g.tolist()) for g in grams]
    similar = lambda a, b: len(a & b) / (len(a) * len(b)) ** 0.5
    kernel = np.array([[similar(a, b) for b in sets] for a in sets])
    targets = np.where(np.array(names)[:, None] == np.array(["en", "es", "fr"]), 1.0, -1.0)
    alpha = np.linalg.solve(kernel.T @ kernel + 1e-3 * len(sets) * kernel + 1e-6 * np.eye(len(sets)), kernel.T @ targets)
    asked = ["the mouse", "la souris et le chat", "el raton", "x"] * 20
    plain = np.array([[similar(set(language.presence(t.encode(), mark).tolist()), b) for b in sets] for t in asked]) @ alpha
    model = language.StringKernelClassifier.fit(grams, names)
    got, scores = model.predict(pa.array(asked))
    assert got == [["en", "es", "fr"][i] for i in plain.argmax(axis=1)]
    assert np.allclose(scores, np.clip((1 + plain.max(axis=1)) / 2, 0, 1), atol=1e-3)


def test_no_task_ranks_a_whole_language(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('text ', id) as text", "if(id % 100 = 0, 'rare', 'common') as lang")
    model = language.fit_languages(docs, per_language=300)
    assert model.languages == ["common", "rare"]


def test_held_out_documents(spark, small_dir):
    found = language.document_languages(spark, small_dir)
    known = found.filter("held_out").join(read_table(spark, small_dir, "documents").select("doc_id", "lang"), "doc_id")
    right = [r.lang == r.lang_pred for r in known.filter("lang is not null and lang_pred != 'und'").collect()]
    assert np.mean(right) > 0.95 and len(right) > 100


def test_odd_rows(spark):
    rows = [(i, t, lang, "x") for i, (t, lang) in enumerate([("the cat sat", "en"), ("the dog ran", "en"), ("le chat est", "fr"), ("le chien va", "fr")] * 5)]
    odd = [(50, None, "en", "x"), (51, "", None, "x"), (52, "123 !?", "fr", "x"), (53, "é", None, "x"), (53, "the cat " * 50_000, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_pred string")
    model = language.fit_languages(docs)
    got = language.identify_languages(docs, model)
    by_text = {r.text: r.lang_pred for r in got.collect()}
    assert [by_text[t] for t in (None, "", "123 !?")] == ["und"] * 3
    assert by_text["the cat " * 50_000] == "en" and by_text["le chat est"] == "fr"
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "lang_score"]
    nothing = language.fit_languages(docs.limit(0))
    assert language.identify_languages(docs, nothing).filter("lang_pred != 'und'").count() == 0
    assert nothing.predict(pa.array([], pa.string()))[0] == []
