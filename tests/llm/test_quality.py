"""The factorisation machine's sums equal pair-by-pair ones, and held-out documents are told apart."""

import numpy as np
import pyarrow as pa

from surveyframe.llm import quality
from surveyframe.sources.tables import read_table


def test_margin_equals_sum_over_pairs():
    rng = np.random.default_rng(0)
    model = quality.FactorisationMachine(0.3, rng.normal(size=quality.FEATURES), rng.normal(size=(quality.FEATURES, 4)))
    texts = pa.array(["One two, two THREE!", "", None, "x" * 100_000])
    row, feature, value = quality.features(texts, pa.array([3, None, 0, -5]))
    got = model.margins(np.flatnonzero(np.append(True, np.diff(row))), feature, value)
    for i in range(4):
        f, x = feature[row == i], value[row == i]
        pairs = sum(model.factors[f[a]] @ model.factors[f[b]] * x[a] * x[b] for a in range(len(f)) for b in range(a))
        assert np.isclose(got[i], 0.3 + model.weights[f] @ x + pairs, rtol=1e-4)


def test_held_out_documents(spark, small_dir):
    found = quality.document_quality(spark, small_dir)
    known = found.filter("held_out").join(read_table(spark, small_dir, "labels"), "doc_id").filter("quality is not null")
    pairs = np.array([(r.score, r.quality) for r in known.select("score", "quality").collect()])
    good, bad = pairs[pairs[:, 1] == 1, 0], pairs[pairs[:, 1] == 0, 0]
    assert (good[:, None] > bad).mean() > 0.9
    assert found.count() == read_table(spark, small_dir, "documents").count()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 5), (2, "", 0, 5), (3, "a b", 3, 5), (3, "a b", 3, 5)], "doc_id long, text string, n_chars int, quality_score int")
    labels = spark.createDataFrame([(3, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    got = quality.score_quality(docs, model)
    assert got.columns == ["doc_id", "text", "n_chars", "quality_score"]
    assert all(0 <= r.quality_score <= 1 for r in got.collect()) and got.count() == 4
    assert quality.score_quality(docs.limit(0), model).count() == 0
