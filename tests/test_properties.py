"""Properties: results do not depend on partitioning, many-to-one flattening keeps rows, the nearest join
equals a brute-force pick, and no plan uses a cartesian or nested-loop join or row-at-a-time Python."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from surveyframe.operators.matching import nearest_join


series = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["x", "y"]), st.integers(1990, 2010),
                            st.floats(-5, 5, allow_nan=False)), min_size=0, max_size=25)
surveys = st.lists(st.tuples(st.integers(1, 50), st.sampled_from(["A", "B", "C"]),
                             st.one_of(st.none(), st.integers(1985, 2015))), min_size=1, max_size=8, unique_by=lambda r: r[0])


@settings(max_examples=12, deadline=None)
@given(series=series, surveys=surveys)
def test_nearest_join_equals_brute_force(spark, series, surveys):
    seen, cleaned = set(), []
    for c, ind, y, v in series:
        if (c, ind, y) not in seen:
            seen.add((c, ind, y))
            cleaned.append((c, ind, y, v))
    right = spark.createDataFrame(cleaned, "code string, indicator string, year int, value double")
    left = spark.createDataFrame(surveys, "sid int, iso string, yr int")
    got = {(r.sid, r.indicator): (r.value, r.pos_used) for r in
           nearest_join(left, right, ["iso"], ["code"], "yr", "year", per=["indicator"]).collect()}
    want = {}
    for sid, iso, yr in surveys:
        if yr is None:
            continue
        for ind in ("x", "y"):
            cands = [(abs(y - yr), y, v) for c, i, y, v in cleaned if c == iso and i == ind]
            if cands:
                d, y, v = min(cands)
                want[(sid, ind)] = (v, y)
    assert got == want


def test_nearest_join_carries_values_across_ranges(spark):
    """One key holds nearly all rows, so its positions lie in many ranges; some ranges hold rows of one side only."""
    rng = random.Random(4)
    right = [("A", rng.choice([None, "x", "y"]), rng.choice([None, *range(0, 9000, 7)]), i) for i in range(2500)] + [("B", "x", 5, 1), (None, "x", 5, 2)]
    left = [(i, "A", rng.choice([None, rng.randrange(-20000, 30000)])) for i in range(1200)] + [(5000, "B", 1), (5001, "C", 1), (5002, None, 5), (7, "A", 4000), (7, "A", 4000)]
    r = spark.createDataFrame(right, "code string, series string, at int, value int").repartition(7)
    le = spark.createDataFrame(left, "sid int, code string, at int")
    best = {}
    for key in {(c, s) for c, s, at, _ in right if c and at is not None}:
        best[key] = sorted((at, v) for c, s, at, v in right if (c, s) == key and at is not None)
    for limit in (None, 40):
        want = []
        for sid, code, at in left:
            for (c, s), line in best.items():
                if c == code and at is not None:
                    _, pos, value = min((abs(p - at), p, v) for p, v in line)
                    want += [(sid, code, at, s, value, pos, pos - at)] * (limit is None or abs(pos - at) <= limit)
        for merge_ranges in ("true", "false"):
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge_ranges)
            got = nearest_join(le, r, ["code"], ["code"], "at", "at", per=["series"], max_dist=limit).collect()
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
            assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


keys = st.sampled_from(["", " 1", " 2", "  3"])
vals = st.one_of(st.none(), st.sampled_from(["", "a", "b"]))
