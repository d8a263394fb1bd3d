"""Scalar helpers for survey codes, keys, years and flags.

Everything here returns a ``Column`` built from built-in Spark functions, so it
stays inside whole-stage code generation and never calls back into Python.
Record values are text as parsed from fixed-width files; keys keep their
padding spaces, so nothing here trims a key unless the caller asks for a number.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonempty(c: ColumnOrName) -> Column:
    """The value as a join key: null when it is null or the empty string.

    Spark equi-joins never match nulls, so wrapping both sides of a key in
    ``nonempty`` makes blank keys unmatched without a non-equi condition.
    """
    return F.nullif(_col(c), F.lit(""))


def parent_key(c: ColumnOrName, drop: int = 3) -> Column:
    """The parent record's key embedded in a child key: the value without its last ``drop`` characters.

    A woman's ``caseid`` is her household's ``hhid`` followed by her line
    number in three characters, so ``parent_key(caseid)`` is the ``hhid``.
    Values not longer than ``drop`` give the empty string.
    """
    c = _col(c)
    return F.when(F.length(c) > drop, F.substring(c, F.lit(1), F.length(c) - drop)).otherwise(
        F.when(c.isNotNull(), F.lit(""))
    )


def whole_number(c: ColumnOrName) -> Column:
    """The value as a whole number after trimming spaces; null when blank or not an integer."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def leading_digits(c: ColumnOrName) -> Column:
    """The leading run of digits as text ('' when the value does not start with a digit)."""
    return F.regexp_extract(_col(c), r"^([0-9]+)", 1)


def leading_number(c: ColumnOrName) -> Column:
    """The leading run of digits as a ``bigint``; null when there is none."""
    return F.nullif(leading_digits(c), F.lit("")).try_cast("bigint")


def after_first_dot(c: ColumnOrName) -> Column:
    """The text after the first '.', or '' when there is no dot."""
    c = _col(c)
    pos = F.instr(c, ".")
    return F.when(pos > 0, F.substr(c, pos + 1)).otherwise(F.when(c.isNotNull(), F.lit("")))


def directory_of(c: ColumnOrName) -> Column:
    """The directory part of a '/'-separated path, up to and including the last '/'."""
    return F.regexp_extract(_col(c), r"^(.*/)", 1)


def code_part(c: ColumnOrName, first: int, last: int) -> Column:
    """Characters ``first``..``last`` (1-based, inclusive); '' for positions past the end."""
    return F.substring(_col(c), first, last - first + 1)


def version_code(c: ColumnOrName) -> Column:
    """Code point of the first character; -1 for an empty value (a missing version)."""
    c = _col(c)
    return F.when(F.length(c) == 0, F.lit(-1)).otherwise(F.ascii(c))


def version_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Absolute difference between the code points of two version characters."""
    return F.abs(version_code(a) - version_code(b))


def year_range(c: ColumnOrName) -> tuple[Column, Column]:
    """Parse survey fieldwork year text into ``(first_year, last_year)`` integer columns.

    ``2003`` gives (2003, 2003); ``2008-09`` gives (2008, 2009), the end year
    taking the start's century and moving to the next century when it would
    precede the start (``1999-02`` gives (1999, 2002)); ``2008-2009`` is used as
    written.  Any other text, such as ``n/a``, gives nulls.
    """
    t = F.trim(_col(c))
    single = t.rlike(r"^[0-9]{4}$")
    short = t.rlike(r"^[0-9]{4}-[0-9]{2}$")
    full = t.rlike(r"^[0-9]{4}-[0-9]{4}$")
    start = F.substring(t, 1, 4).try_cast("int")
    short_end = F.floor(start / 100).cast("int") * 100 + F.substring(t, 6, 2).try_cast("int")
    short_end = F.when(short_end < start, short_end + 100).otherwise(short_end)
    first = F.when(single | short | full, start)
    last = (
        F.when(single, start)
        .when(short, short_end)
        .when(full, F.substring(t, 6, 4).try_cast("int"))
    )
    return first, last


def map_values(c: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Recode a column through a literal lookup; unmapped values take ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    mapped = F.try_element_at(F.create_map(*pairs), _col(c))
    return mapped if default is None else F.coalesce(mapped, F.lit(default))


def regex_parts(c: ColumnOrName, pattern: str) -> tuple[Column, Column, Column]:
    """Case-insensitive first match of ``pattern``: (matched text, array of capture groups, matched flag).

    The array holds group 1 at index 0; it is empty when there is no match.
    """
    c = _col(c)
    p = f"(?i){pattern}"
    groups = _group_count(pattern)
    matched = F.coalesce(c.rlike(p), F.lit(False))
    parts = F.array(*[F.regexp_extract(c, p, i) for i in range(1, groups + 1)]) if groups else F.array()
    return (F.when(matched, F.regexp_extract(c, p, 0)),
            F.when(matched, parts).otherwise(F.array().cast("array<string>")), matched)


def _group_count(pattern: str) -> int:
    return re.compile(pattern).groups


def fill_template(template: str, **cols: ColumnOrName) -> Column:
    """Build text from a template with ``{name}`` placeholders filled from columns (or literals)."""
    pieces = []
    pos = 0
    for m in re.finditer(r"\{([A-Za-z_][A-Za-z0-9_]*)\}", template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        v = cols[m.group(1)]
        pieces.append(_col(v) if isinstance(v, (Column, str)) else F.lit(v))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces)
