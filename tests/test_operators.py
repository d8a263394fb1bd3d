"""Operators on small frames built here, including odd rows (nulls, repeated keys, blanks)."""

from pyspark.sql import functions as F

from surveyframe.functions.text import fill_template, map_values, parent_key, regex_parts, whole_number
from surveyframe.operators.matching import explode_list, join_collect, lookup_first, match_sets, merge_accumulate
from surveyframe.operators.relational import first_per_group, route, sort_by, split_by
from tests.oracle import rows_of


def test_lookup_first_never_multiplies(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "k int, v string")
    right = spark.createDataFrame([(1, "x", 2), (1, "y", 1), (2, "z", 5), (None, "n", 0)], "k int, w string, o int")
    got = lookup_first(left, right, ["k"], order=[F.col("o")]).orderBy("k").collect()
    assert [(r.k, r.v, r.w) for r in got] == [(1, "a", "y"), (2, "b", "z")]
    kept = lookup_first(left, right, ["k"], order=[F.col("o")], how="left")
    assert kept.count() == 4


def test_match_sets_partition_both_sides(spark):
    left = spark.createDataFrame([(1,), (2,), (2,), (4,)], "k int")
    right = spark.createDataFrame([(2, "a"), (2, "b"), (3, "c")], "k int, t string")
    m = match_sets(left, right, ["k"], order=[F.col("t")])
    assert m.matched.count() + m.unmatched.count() == left.count()
    assert m.used.count() + m.unused.count() == right.count()
    assert [r.t for r in m.surplus.collect()] == ["b"]
    assert sorted(r.k for r in m.unmatched.collect()) == [1, 4]


def test_merge_accumulate_folds_sparse_rows(spark):
    left = spark.createDataFrame([(1, "L", None), (2, "L2", "keep")], "k int, a string, b string")
    r1 = spark.createDataFrame([(1, "A")], "k int, a string")
    r2 = spark.createDataFrame([(1, "B"), (2, None)], "k int, b string")
    got = {r.k: (r.a, r.b) for r in merge_accumulate(left, [r1, r2], ["k"]).collect()}
    assert got == {1: ("A", "B"), 2: ("L2", "keep")}
    left_wins = {r.k: (r.a, r.b) for r in merge_accumulate(left, [r1, r2], ["k"], conflict="left").collect()}
    assert left_wins == {1: ("L", "B"), 2: ("L2", "keep")}


def test_the_latest_value_wins_not_the_greatest(spark):
    left = spark.createDataFrame([(1, None), (2, "own")], "k int, a string")
    r1 = spark.createDataFrame([(1, "z", 2015), (1, "", 2017), (1, None, 2018), (1, "y", None), (2, None, 2000)], "k int, a string, at int")
    r2 = spark.createDataFrame([(1, "b", 2017)], "k int, a string, at int")
    got = {r.k: r.a for r in merge_accumulate(left, [r1, r2], ["k"], order=["at"]).collect()}
    assert got == {1: "b", 2: "own"}
    assert {r.k: r.a for r in merge_accumulate(left, [r2, r1], ["k"], order=["at"]).collect()} == {1: "", 2: "own"}


def test_join_collect_and_explode_round_trip(spark):
    left = spark.createDataFrame([(1, "p"), (2, "q")], "k int, name string")
    right = spark.createDataFrame([(1, 2000, 1.5), (1, 1999, 2.5)], "k int, year int, value double")
    collected = join_collect(left, right, ["k"], "obs")
    got = {r.k: [(o.year, o.value) for o in r.obs] for r in collected.collect()}
    assert got == {1: [(1999, 2.5), (2000, 1.5)], 2: []}
    rows = explode_list(collected, "obs", index="i").orderBy("k", "i").collect()
    assert [(r.k, r.year, r.i) for r in rows] == [(1, 1999, 0), (1, 2000, 1)]


def test_split_route_and_first_per_group(spark):
    df = spark.createDataFrame([(1, "a"), (5, None), (None, "c"), (9, "d")], "n int, s string")
    passed, failed = split_by(df, F.col("n") > 3)
    assert passed.count() + failed.count() == df.count()
    routed = [r.r for r in df.select(route([("big", F.col("n") > 6), ("mid", F.col("n") > 3)], "other").alias("r"))
              .orderBy("r").collect()]
    assert routed == ["big", "mid", "other", "other"]
    firsts = first_per_group(df.withColumn("g", F.lit(1)), ["g"], [F.col("n").desc_nulls_last()]).collect()
    assert firsts[0].n == 9
    assert [r.n for r in sort_by(df, [("n", "numeric", False)]).collect()] == [9, 5, 1, None]


def test_scalar_functions(spark):
    df = spark.createDataFrame([("123.xxIR61", " 7 ", "       1  12  2"), ("abc", "x", "12")],
                               "code string, num string, caseid string")
    text, parts, ok = regex_parts("code", r"^(\d+)\.(\w+)")
    rows = df.select(text.alias("t"), parts.alias("p"), ok.alias("ok"), whole_number("num").alias("n"),
                     parent_key("caseid").alias("hh"),
                     fill_template("{d}/{c}.REC01.csv", d=F.lit("/x"), c="code").alias("path"),
                     map_values(F.col("num"), {" 7 ": 1}, 0).alias("m")).collect()
    assert (rows[0].t, rows[0].p, rows[0].ok, rows[0].n, rows[0].hh) == ("123.xxIR61", ["123", "xxIR61"], True, 7,
                                                                         "       1  12")
    assert rows[0].path == "/x/123.xxIR61.REC01.csv" and rows[0].m == 1
    assert (rows[1].t, rows[1].p, rows[1].ok, rows[1].n, rows[1].hh, rows[1].m) == (None, [], False, None, "", 0)


def test_match_sets_surplus_keeps_copies(spark):
    left = spark.createDataFrame([(2,)], "k int")
    right = spark.createDataFrame([(2, "a"), (2, "a"), (2, "b"), (3, "c")], "k int, t string")
    surplus = sorted((r.k, r.t) for r in match_sets(left, right, ["k"], order=[F.col("t")]).surplus.collect())
    assert surplus == [(2, "a"), (2, "b")]


def test_salted_lookup_equals_plain_join(spark):
    from surveyframe.operators.relational import salted_lookup

    # One hot group (7) holding most rows, a group missing from the lookup (9), and a null key.
    big = spark.createDataFrame([(7, i) for i in range(40)] + [(8, 1), (9, 2), (None, 3)], "g int, r int")
    small = spark.createDataFrame([(7, "x"), (8, "y")], "k int, v string")
    got = sorted(rows_of(salted_lookup(big, small, "g", "k", ["r"], salts=4)), key=repr)
    want = sorted(rows_of(big.join(small, big["g"] == small["k"], "left")), key=repr)
    assert got == want
