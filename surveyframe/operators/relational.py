"""Relational building blocks: two-way splits, first row per group, flags, sums, reshaping.

All are thin compositions of DataFrame operations so Catalyst can prune, push
down and fuse them.  Grouped reductions use hash aggregation (partial
aggregation before the shuffle), and ``first_per_group`` uses a ``row_number``
filter that Spark turns into a per-partition group limit before the shuffle,
so a hot key never sends all of its rows to one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def split_by(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passed, failed); a null test counts as failed, so every row lands on one side."""
    c = F.coalesce(cond, F.lit(False))
    return df.filter(c), df.filter(~c)


def first_per_group(df: DataFrame, by: Sequence[str | Column], order: Sequence[Column], n: int = 1) -> DataFrame:
    """The first ``n`` rows of each group under an explicit order (ties must be broken by the caller)."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def any_flags(df: DataFrame, by: Sequence[str], flags: Mapping[str, Column]) -> DataFrame:
    """Per group, 1 when any row meets each predicate, else 0 (null tests count as not met)."""
    return df.groupBy(*by).agg(
        *[F.max(F.when(p, F.lit(1)).otherwise(F.lit(0))).alias(name) for name, p in flags.items()]
    )


def sum_by(df: DataFrame, by: Sequence[str], columns: Iterable[str], suffix: str = "_sum") -> DataFrame:
    """Grouped sums of several columns, named ``<col><suffix>``; nulls are skipped."""
    return df.groupBy(*by).agg(*[F.sum(c).alias(f"{c}{suffix}") for c in columns])


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; null when either is null or the denominator is zero."""
    return F.when(den != 0, F.try_divide(num.cast("double"), den.cast("double")))


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str) -> DataFrame:
    """Wide to long: one row per id row and listed column whose value is not null."""
    long = df.unpivot(list(ids), list(columns), name, value)
    return long.filter(F.col(value).isNotNull())


def pivot_fixed(df: DataFrame, by: Sequence[str], name_col: str, names: Sequence[str],
                values: Mapping[str, str]) -> DataFrame:
    """Long to wide for a known list of names: column ``<name><suffix>`` per name and value column.

    ``values`` maps a value column to an output suffix (``{"value": ""}`` gives
    one column named after each name).  The name list is given, so no extra job
    runs to discover it, and the output schema is stable.
    """
    aggs = []
    for n in names:
        for vcol, suffix in values.items():
            aggs.append(F.max(F.when(F.col(name_col) == F.lit(n), F.col(vcol))).alias(f"{n}{suffix}"))
    return df.groupBy(*by).agg(*aggs)


def count_where(pred: Column) -> Column:
    """Aggregate counting the rows where ``pred`` is true."""
    return F.count(F.when(pred, F.lit(1)))


def route(cases: Sequence[tuple[str, Column]], default: str) -> Column:
    """Name of the first case whose test is true, else ``default`` (a null test counts as false)."""
    out = None
    for name, test in cases:
        t = F.coalesce(test, F.lit(False))
        out = F.when(t, F.lit(name)) if out is None else out.when(t, F.lit(name))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def sort_by(df: DataFrame, keys: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """Multi-key sort; each key is (column, 'alpha' or 'numeric', ascending).  Numeric keys compare as numbers
    (text that is not a number sorts last)."""
    order = []
    for col, kind, asc in keys:
        c = F.col(col).try_cast("double") if kind == "numeric" else F.col(col)
        order.append(c.asc_nulls_last() if asc else c.desc_nulls_last())
    return df.orderBy(*order)


def classify(rules: Sequence[tuple[Column, Mapping[str, str]]], default: Mapping[str, str]) -> dict[str, Column]:
    """Ordered rules, first fit wins: each rule is (predicate, outputs); returns one column per output name.

    A null predicate counts as not fitting, so every row takes exactly one
    rule or the default.
    """
    out = {}
    for name in default:
        col = None
        for pred, values in rules:
            p = F.coalesce(pred, F.lit(False))
            col = F.when(p, F.lit(values[name])) if col is None else col.when(p, F.lit(values[name]))
        out[name] = F.lit(default[name]) if col is None else col.otherwise(F.lit(default[name]))
    return out


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Shuffle a large table by some columns, so that groups and joins by keys that include them need no other shuffle.

    Rows are not combined before the shuffle, which for nearly unique keys
    saves nothing and holds most of a file in memory.  The parts are as many as
    the session's shuffle partitions; adaptive execution does not merge them,
    so what one task holds stays small.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def same(a: Column, b: Column) -> Column:
    """Equality that the planner does not take for a key of the join, so tables dealt out by the other keys meet as they are.

    Use it for keys that have few values within the others.
    """
    return (a <= b) & (a >= b)


def join_large(left: DataFrame, right: DataFrame, on: Column | Sequence[str], how: str = "inner") -> DataFrame:
    """Join two tables that are both large: both are shuffled, and neither is gathered in the driver to be broadcast.

    The planner guesses a table's size from its compressed files and the share
    of its columns that is read, so it may take many millions of rows for few.
    """
    return left.join(right.hint("merge"), on if isinstance(on, Column) else list(on), how)


def salted_lookup(big: DataFrame, small: DataFrame, big_key: str | Sequence[str], small_key: str | Sequence[str],
                  spread: Sequence[str], how: str = "left", salts: int = 32) -> DataFrame:
    """Join a large table to a table with one row per group key, splitting hot groups.

    The small side is repeated for ``salts`` salt values and the large side
    gets a salt from a hash of its ``spread`` columns, so the rows of one
    group spread over up to ``salts`` tasks where both are shuffled.  The small
    side is marked for broadcast, so that the planner never takes the large
    one for it.  The result equals the plain join on
    ``big_key == small_key`` (keys may be lists; semi and anti joins too).
    """
    salted_small = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted_big = big.withColumn("__salt", F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
    cond = salted_big["__salt"] == salted_small["__salt"]
    for bk, sk in zip([big_key] if isinstance(big_key, str) else big_key,
                      [small_key] if isinstance(small_key, str) else small_key):
        cond = cond & (salted_big[bk] == salted_small[sk])
    joined = salted_big.join(salted_small.hint("broadcast"), cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined.drop("__salt")
    return joined.drop(salted_big["__salt"]).drop(salted_small["__salt"])
