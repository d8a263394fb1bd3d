"""Links and groups of vectors equal those of comparing every pair."""

import numpy as np

from surveyframe.llm import vector_dedup
from tests.llm.test_simhash import plain_groups


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CHUNK", 50)
    monkeypatch.setattr(vector_dedup, "RUN", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    rows = [(i, rng.normal(size=16).tolist(), int(rng.integers(3))) for i in range(400)]
    for c, size in enumerate([130, 40, *[2] * 20]):
        rows += [(1000 + 200 * c + k, (centres[c] + rng.normal(size=16) * 0.05).tolist(), c % 3) for k in range(size)]
    step = [np.cos(0.15 * k) * centres[30] / np.linalg.norm(centres[30]) + np.sin(0.15 * k) * np.eye(16)[0] for k in range(9)]  # a chain
    rows += [(9000 - k, v.tolist(), 1) for k, v in enumerate(step)]
    rows += [(9100, rows[5][1], rows[5][2]), (9101, rows[5][1], rows[5][2]), (9102, [2 * x for x in rows[5][1]], rows[5][2]), (9103, rows[5][1], None)]
    rows += [(9200, None, 1), (9201, [0.0] * 16, 1), (9202, [None] + [1.0] * 15, 1), (9203, [float("nan")] * 16, 1), (9204, [float("inf")] * 16, 1), (9205, [1e-200] * 16, 1), (9206, [], 1)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, id int").repartition(4)
    usable = [(i, np.array(v) / np.max(np.abs(v)), lab) for i, v, lab in rows if lab is not None and i not in range(9200, 9205) and v]
    near = [(i, j) for i, v, a in usable for j, w, b in usable if a == b and i != j and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98]
    group = plain_groups([r[0] for r in rows], near)
    want = sorted((i, sum(a == i for a, _ in near), group[i], group[i] == i) for i, _, _ in rows)
    assert sorted(tuple(r) for r in vector_dedup.near_vectors(vectors).collect()) == want
    assert vector_dedup.near_vectors(vectors.limit(0)).count() == 0


def test_full_lists_hide_no_link(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "RUN", 8)
    monkeypatch.setattr(vector_dedup, "AUDIT", 1)
    degrees = [k / 10 for k in range(11, -1, -1)] + [12.5 + k / 10 for k in range(12)]  # only 1.1 and 12.5 link the two groups
    degrees = degrees[:12] + degrees[:11:-1]
    rows = [(i, [float(np.cos(np.radians(d))), float(np.sin(np.radians(d)))], 1) for i, d in enumerate(degrees)]
    got = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.component_id for r in got} == {0}
    assert sorted((r.vec_id, r.n_links) for r in got) == [(i, 12 if i in (0, 23) else 11) for i in range(24)]


def test_audit_goes_on_until_it_sees_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "AUDIT", 5)
    rows = [(i, np.eye(40)[i].tolist(), 1) for i in range(40)] + [(40, (np.eye(40)[7] + 0.01).tolist(), 1)]
    nodes = vector_dedup.unit_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    none = spark.createDataFrame([], "id long, component long")
    missed = vector_dedup.missed_links(nodes, none, 0.98, 0)
    assert {frozenset((r.id, r.other)) for r in missed.collect()} == {frozenset((7, 40))}
    assert vector_dedup.missed_links(nodes, spark.createDataFrame([(7, 7), (40, 7)], none.schema), 0.98, 0) is None


def test_large_components_that_touch(spark):
    degrees = [k / 10 for k in range(12)] + [12.5 + k / 10 for k in range(12)]  # only 1.1 and 12.5 are near enough
    rows = [(i, [float(np.cos(np.radians(d))), float(np.sin(np.radians(d)))], 1) for i, d in enumerate(degrees)]
    nodes = vector_dedup.unit_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    groups = spark.createDataFrame([(i, i // 12 * 12) for i in range(24)], "id long, component long")
    assert [(r.id, r.other) for r in vector_dedup.links_between(nodes, groups, 0.98).collect()] == [(11, 12)]
