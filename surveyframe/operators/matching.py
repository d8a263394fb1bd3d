"""Matching joins: first-match lookups, matched/unmatched splits, merges of sparse rows, collected matches.

Every operator is an equi-join plus grouped reductions, with an explicit order
wherever "first" matters, so results never depend on arrival order.  Right
sides are reduced to one row per key before joining where the semantics allow
(lookups, merges), so a repeated key never multiplies left rows and a hot key
costs one partially aggregated row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.operators.relational import first_per_group
from surveyframe.sources.sinks import staged


def _pairs(left_on: Sequence[str], right_on: Sequence[str] | None) -> list[tuple[str, str]]:
    return list(zip(left_on, right_on or left_on))


def lookup_first(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str] | None = None,
                 order: Sequence[Column] = (), how: str = "inner", conflict: str = "left",
                 prefix: str = "") -> DataFrame:
    """Enrich each left row from the first matching right row under ``order``; rows never multiply.

    Name clashes: with ``conflict='left'`` the left value is kept and the right
    column dropped; with ``'right'`` the right value replaces it; ``prefix``
    renames all right columns instead.  ``how`` is 'inner' (unmatched left
    rows dropped) or 'left'.
    """
    pairs = _pairs(left_on, right_on)
    rkeys = [r for _, r in pairs]
    first = first_per_group(right, rkeys, list(order) or [F.col(k) for k in rkeys])
    payload = [c for c in first.columns if c not in rkeys]
    renamed = first.select(*[F.col(r).alias(f"__rk{i}") for i, r in enumerate(rkeys)],
                           *[F.col(c).alias(f"__rv_{c}") for c in payload])
    cond = None
    for i, (lk, _) in enumerate(pairs):
        c = F.col(lk) == F.col(f"__rk{i}")
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    out = []
    for c in left.columns:
        if c in payload and conflict == "right" and not prefix:
            out.append(F.col(f"__rv_{c}").alias(c))
        else:
            out.append(F.col(c))
    for c in payload:
        if prefix:
            out.append(F.col(f"__rv_{c}").alias(f"{prefix}{c}"))
        elif c not in left.columns:
            out.append(F.col(f"__rv_{c}").alias(c))
    return joined.select(*out)


@dataclass(frozen=True)
class MatchSets:
    """The parts of a keyed match: left rows with and without a match, right rows used and unused, and
    right rows beyond the first per key (surplus duplicates)."""

    matched: DataFrame
    unmatched: DataFrame
    used: DataFrame
    unused: DataFrame
    surplus: DataFrame


def match_sets(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str] | None = None,
               order: Sequence[Column] = ()) -> MatchSets:
    """Split both inputs by whether their key appears on the other side (semi and anti joins both ways)."""
    pairs = _pairs(left_on, right_on)
    rkeys = [r for _, r in pairs]
    rk = right.select(*[F.col(r).alias(f"__k{i}") for i, r in enumerate(rkeys)]).distinct()
    lk = left.select(*[F.col(lcol).alias(f"__k{i}") for i, (lcol, _) in enumerate(pairs)]).distinct()

    def cond(df_keys: list[str]) -> Column:
        c = None
        for i, k in enumerate(df_keys):
            e = F.col(k) == F.col(f"__k{i}")
            c = e if c is None else c & e
        return c

    lcols = [lcol for lcol, _ in pairs]
    # Surplus = every right row minus the first per key (a multiset difference).  The first rows come from a
    # group limit applied before the shuffle, and the difference aggregates whole rows partially, so a hot
    # key never lands in one task.
    first = first_per_group(right, rkeys, list(order) or [F.col(k) for k in rkeys])
    return MatchSets(
        matched=left.join(rk, cond(lcols), "left_semi"),
        unmatched=left.join(rk, cond(lcols), "left_anti"),
        used=right.join(lk, cond(rkeys), "left_semi"),
        unused=right.join(lk, cond(rkeys), "left_anti"),
        surplus=right.exceptAll(first),
    )


def latest_values(df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per group with, for each column on its own, the last non-null value in the order of ``order``.

    Nulls come first in the order, and of rows with the same place the greatest
    value counts.  Each task folds its own rows before the shuffle.
    """
    columns = [c for c in df.columns if c not in by] if columns is None else columns
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)], F.col(c).alias("value"))))["value"].alias(c) for c in columns]
    return df.groupBy(*by).agg(*last)


def merge_accumulate(left: DataFrame, rights: Sequence[DataFrame], on: Sequence[str],
                     conflict: str = "right", order: Sequence[str] = ()) -> DataFrame:
    """Fold every matching sparse right row onto its left row.

    Each column takes its last non-null value, first by ``order`` (columns of
    the right rows), then by the place of the right table in ``rights``.  On a
    name clash the right value wins with ``conflict='right'`` when it is not
    null, else the left value is kept.
    """
    union = rights[0].withColumn("__from", F.lit(0))
    for i, r in enumerate(rights[1:], 1):
        union = union.unionByName(r.withColumn("__from", F.lit(i)), allowMissingColumns=True)
    cols = [c for c in union.columns if c not in on and c != "__from"]
    folded = latest_values(union, on, [*order, "__from"], cols).withColumnsRenamed({c: f"__m_{c}" for c in cols})
    joined = left.join(folded, list(on), "left")
    out = []
    for c in left.columns:
        if c in cols:
            new, old = F.col(f"__m_{c}"), F.col(c)
            out.append((F.coalesce(new, old) if conflict == "right" else F.coalesce(old, new)).alias(c))
        else:
            out.append(F.col(c))
    out += [F.col(f"__m_{c}").alias(c) for c in cols if c not in left.columns]
    return joined.select(*out)


def join_collect(left: DataFrame, right: DataFrame, on: Sequence[str], name: str,
                 fields: Sequence[str] | None = None, part: str | None = None) -> DataFrame:
    """Attach all matching right rows to each left row as a sorted array of structs (empty when none).

    The array of one key is built in one task.  Where a key may have many
    matches, name a right column that numbers the parts of its list as
    ``part``: every part is then an array and a row of its own, built by
    itself, with the number in that column (null when there is no match).
    """
    fields = list(fields or [c for c in right.columns if c not in on and c != part])
    by = [*on, *([part] if part else [])]
    lists = right.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
    joined = left.join(lists, list(on), "left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.array().cast(lists.schema[name].dataType)))


def explode_list(df: DataFrame, col: str, index: str | None = None, conflict: str = "element") -> DataFrame:
    """One row per element of an array-of-structs column, with the element's fields as columns.

    ``index`` names a column for the 0-based position.  On a name clash the
    element's field wins with ``conflict='element'``, else the parent's value.
    """
    exploded = df.select("*", F.posexplode(col).alias("__pos", "__el")).drop(col)
    fields = exploded.schema["__el"].dataType.fieldNames()
    out = []
    for c in exploded.columns:
        if c in ("__pos", "__el"):
            continue
        if c in fields and conflict == "element":
            continue
        out.append(F.col(c))
    out += [F.col(f"__el.{f}").alias(f) for f in fields if conflict == "element" or f not in exploded.columns]
    if index:
        out.append(F.col("__pos").alias(index))
    return exploded.select(*out)


def nearest_join(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str],
                 left_pos: str, right_pos: str, per: Sequence[str] = (), values: Sequence[str] = ("value",),
                 max_dist: float | None = None) -> DataFrame:
    """Two-sided as-of join: per left row (and per value of the right's ``per`` columns) the right row whose
    position is nearest; ties go to the lower position.  Adds ``<value>`` columns, ``pos_used`` and
    ``offset`` (right position minus left position).  Rows with a null key or position match nothing, and left
    rows without a match give no row.

    No left row meets a right one: the positions of both sides are sorted into
    one line and the last right row is carried along it, forwards and
    backwards.  The line is dealt out by ranges, so a key that holds most rows
    spreads over many tasks, and what a range needs from its neighbours is
    carried across their borders.
    """
    keys = [f"__k{i}" for i in range(len(left_on))]
    series, value = [*keys, *per], F.struct(F.col("__at").alias("pos"), *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    real = " and ".join(f"{k} is not null" for k in [*keys, "__at"])
    seen = (right.select(*[F.col(c).alias(k) for c, k in zip(right_on, keys)], *per, F.col(right_pos).alias("__at"), *dict.fromkeys(values))
            .filter(real).groupBy(*series, "__at").agg(F.min(value).alias("__seen")))
    asked = left.select(*[F.col(c).alias(k) for c, k in zip(left_on, keys)], F.col(left_pos).alias("__at")).filter(real).distinct()
    asked = asked.join(seen.select(*series).distinct(), keys).withColumn("__seen", F.lit(None).cast(seen.schema["__seen"].dataType)).withColumn("__ask", F.lit(True))
    line = seen.withColumn("__ask", F.lit(False)).unionByName(asked).repartitionByRange(*series, "__at").withColumn("__range", F.spark_partition_id())
    line = staged(line, "positions")  # the ranges must not change from here on

    def carried(order: Sequence[Column], ranges: Column, name: str) -> tuple[Column, DataFrame]:
        """The last right row on the way within a range, and the one that each range takes over from those before it."""
        within = Window.partitionBy(*series, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        before = Window.partitionBy(*series).orderBy(ranges).rowsBetween(Window.unboundedPreceding, -1)
        edge = F.max_by if name == "__low" else F.min_by
        edges = line.groupBy(*series, "__range").agg(edge("__seen", F.when(~F.col("__ask"), F.col("__at"))).alias("__edge"))
        return F.last("__seen", True).over(within), edges.select(*series, "__range", F.last("__edge", True).over(before).alias(f"{name}_edge"))

    low, low_edges = carried([F.col("__at"), F.col("__ask")], F.col("__range"), "__low")
    high, high_edges = carried([F.desc("__at"), F.col("__ask")], F.desc("__range"), "__high")
    same = lambda a, b: reduce(lambda x, y: x & y, (a[c].eqNullSafe(b[c]) for c in [*series, "__range"]))
    found = line.withColumns({"__low": low, "__high": high}).filter("__ask")
    edges = low_edges.join(high_edges.alias("h"), same(low_edges, high_edges)).select(*[low_edges[c] for c in low_edges.columns], "__high_edge")
    found = found.join(edges, same(found, edges)).select(
        *[found[c] for c in [*series, "__at"]], F.coalesce("__low", "__low_edge").alias("__low"), F.coalesce("__high", "__high_edge").alias("__high"))
    down, up = F.col("__at") - F.col("__low.pos"), F.col("__high.pos") - F.col("__at")
    best = found.select(*series, "__at", F.when(up.isNull() | (down <= up), F.col("__low")).otherwise(F.col("__high")).alias("__best"))
    if max_dist is not None:
        best = best.filter(F.abs(F.col("__best.pos") - F.col("__at")) <= max_dist)
    cond = reduce(lambda x, y: x & y, (left[c] == best[k] for c, k in zip([*left_on, left_pos], [*keys, "__at"])))
    return left.join(best, cond).select(
        *[left[c] for c in left.columns], *[best[c] for c in per], *[F.col(f"__best.v{i}").alias(v) for i, v in enumerate(values)],
        F.col("__best.pos").alias("pos_used"), (F.col("__best.pos") - left[left_pos]).alias("offset"))


def match_with_fallback(left: DataFrame, right: DataFrame, key: str, loose_on: Sequence[tuple[str, str]],
                        distance: Column, name: str, limit: int, none: str = "N/A") -> DataFrame:
    """Match each left row to one right row: the candidate on the loose keys with the least ``distance``
    (ties to the lowest ``name``), accepted when the distance is below ``limit``; a distance of 0 is an
    exact match.  Adds ``match_name`` (``none`` when nothing qualifies), ``match_kind`` ('exact', 'near' or
    'none') and ``match_distance``.  One output row per distinct left ``key``.

    Reduce ``right`` to one row per exact key before calling, so a left row's
    candidates are bounded by the number of distinct exact keys.
    """
    cond = None
    for lcol, rcol in loose_on:
        e = F.col(lcol) == F.col(rcol)
        cond = e if cond is None else cond & e
    cands = left.join(right, cond).select(key, distance.cast("int").alias("__d"), F.col(name).alias("__n")) \
        .filter(F.col("__d") < limit)
    best = cands.groupBy(key).agg(F.min(F.struct("__d", "__n")).alias("__b"))
    out = left.select(key).distinct().join(best, key, "left")
    found = F.col("__b").isNotNull()
    return out.select(
        key, F.coalesce(F.col("__b.__n"), F.lit(none)).alias("match_name"),
        F.when(~found, "none").when(F.col("__b.__d") == 0, "exact").otherwise("near").alias("match_kind"),
        F.col("__b.__d").alias("match_distance"))


def carry_forward(current: DataFrame, previous: DataFrame, on: Sequence[tuple[Column, str]], fields: Sequence[str],
                  order: Sequence[str] | None = None) -> DataFrame:
    """Copy earlier answers onto regenerated rows: each current row gets ``fields`` from its matching previous
    row (the lowest by ``order`` when several match) and a ``__matched`` marker; rows never multiply."""
    order = list(order or fields)
    keys = [r for _, r in on]
    answers = previous.groupBy(*[F.col(k).alias(f"__p{i}") for i, k in enumerate(keys)]).agg(
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in fields if c not in order])).alias("__a"))
    cond = None
    for i, (expr, _) in enumerate(on):
        e = expr == F.col(f"__p{i}")
        cond = e if cond is None else cond & e
    joined = current.join(answers, cond, "left")
    return joined.select(*current.columns, *[F.col(f"__a.{c}").alias(c) for c in fields],
                         F.col("__a").isNotNull().alias("__matched"))


def coverage_tiers(entities: DataFrame, facts: DataFrame, entity_key: str, fact_key: str,
                   tiers: Sequence[tuple[str, Column]], default: str, name: str) -> DataFrame:
    """Label each entity with the first tier in which it has any fact, else ``default``.

    ``tiers`` are (label, predicate over a fact row) in priority order; a fact
    that meets no predicate counts for no tier.
    """
    rank = None
    for i, (_, pred) in enumerate(tiers):
        rank = F.when(pred, F.lit(i)) if rank is None else rank.when(pred, F.lit(i))
    best = facts.groupBy(F.col(fact_key).alias("__ek")).agg(F.min(rank).alias("__t"))
    label = F.lit(default)
    for i, (lab, _) in reversed(list(enumerate(tiers))):
        label = F.when(F.col("__t") == i, F.lit(lab)).otherwise(label)
    joined = entities.join(best, F.col(entity_key) == F.col("__ek"), "left")
    return joined.select(*entities.columns, label.alias(name))
