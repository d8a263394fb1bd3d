"""Find secrets in source code, configuration and prose.

Three patterns find credentials by their looks.  Assignment-aware lexing adds
what they miss: it reads name-literal pairs, follows constants from name to
name, and reports literals that end up under a sensitive name.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from surveyframe.llm.words import row_slices
from surveyframe.sources.tables import read_table

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{16,}")

# How strongly a name says that its value is a secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9, "privatekey": 1.0,
             "accesskey": 1.0, "apikey": 1.0, "token": 0.8, "authkey": 0.9, "signingkey": 0.9, "encryptionkey": 0.9}
_MAY_BE_SENSITIVE = "(?i)pass|pwd|secret|credential|token|key"
_PLACEHOLDER = re.compile(r"(?i)example|changeme|change_me|placeholder|your[_-]|dummy|redacted|x{6}|\*{3}|<.*>|\$\{.*\}|%\(")
_QUOTED = {'"': r'"(?:[^"\\\n]|\\.)*"', "'": r"'(?:[^'\\\n]|\\.)*'"}
_REST = r"""          |(?P<word>[A-Za-z0-9_$+/~@\#%&*.-]+(?:=+(?=[\s,;"')\]}]|$))?)
                     |(?P<is>=>|:=|(?<![=!<>:])=(?!=)|:(?![:/]))
                     |(?P<break>[\n;,{}])
                     |(?P<other>\S)"""
# Keyed by the quotes that have no end on a line: to try them again would take time and find nothing.
_LEXEMES = {open_: re.compile(f"(?P<text>{'|'.join(p for q, p in _QUOTED.items() if q not in open_) or '(?!)'}){_REST}", re.X) for open_ in ("", '"', "'", "\"'", "'\"")}
_NAME = re.compile(r"[A-Za-z_$][\w$.-]*", re.A)
_CONTROL = {"if", "elif", "else", "while", "for", "case", "default", "with", "except", "switch"}  # a colon after these starts a statement
_TYPES = {"str", "string", "bytes", "text", "char", "any", "object", "none", "null", "undefined"}


def patterned(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of what the three patterns find, each leftmost and without overlaps."""
    found = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]


def sensitivity(name: str) -> float:
    """0 to 1: how sensitive a target's name is; case, dots, dashes and underscores do not matter."""
    plain = re.sub("[^a-z0-9]", "", name.lower())
    return max((score for stem, score in SENSITIVE.items() if stem in plain), default=0.0)


def strength(literal: str) -> float:
    """0 to 1: how much a literal looks like a secret: its length and mix of characters; placeholders and prose have 0."""
    if len(literal) < 8 or re.search(r"\s", literal) or _PLACEHOLDER.search(literal):
        return 0.0
    classes = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    if not re.search("[0-9]", literal) or classes < 2:
        return 0.0
    return min(1.0, len(set(literal)) / 12) * (0.7 + 0.1 * classes)


def lexemes(text: str) -> Iterator[re.Match]:
    """Quoted texts, words, assignment signs, ends of statements, and single other characters."""
    unclosed = ""
    m = _LEXEMES[unclosed].search(text)
    while m:
        yield m
        if m[0] == "\n":
            unclosed = ""
        elif m.lastgroup == "other" and m[0] in _QUOTED and m[0] not in unclosed:
            unclosed += m[0]
        m = _LEXEMES[unclosed].search(text, m.end())


def assignments(text: str) -> Iterator[tuple[str, list[tuple[str, int, int]], list[str]]]:
    """``(name, literals, names)`` of each assignment: the literals on its right side with their places, and the names there.

    In ``name: type = literal`` the literal belongs to the name.  As ``type``
    may also be a name, after a label or in prose, it gets the literal too
    unless it is a common type.  ``table["name"] = literal`` assigns to the name.
    """
    before = None  # the lexeme that may turn out to be a name
    targets, literals, names = [], [], []
    colon = control = False  # whether the targets stand before a colon, and after a statement's keyword
    last = subscript = None  # the lexeme before, and a quoted name after an opening bracket
    for m in lexemes(text):
        kind, previous, last = m.lastgroup, last, m[0]
        if subscript and m[0] == "]":
            before, subscript = subscript, None
            continue
        subscript = None
        if kind == "is" and before is not None:
            # a: b: c, where b was no value
            names = [n for n in names if n != before]
            literals = [x for x in literals if x[0] != before]
            if literals or names:
                yield from ((t, literals, names) for t in targets)
            declared = targets if colon and not control and m[0] == "=" else []
            targets = declared + [before] * (not declared or before.lower() not in _TYPES)
            literals, names, before, colon = [], [], None, m[0] == ":"
            continue
        if kind == "break":
            if literals or names:
                yield from ((t, literals, names) for t in targets)
            targets, literals, names, before, colon, control = [], [], [], None, False, False
            continue
        before = None
        if kind == "text":
            literals.append((m[0][1:-1], m.start() + 1, m.end() - 1))
            before = m[0][1:-1] if _NAME.fullmatch(m[0][1:-1]) else None
            subscript = before if previous == "[" else None
        elif kind == "word":
            control = control or m[0] in _CONTROL
            literals.append((m[0], m.start(), m.end()))
            if _NAME.fullmatch(m[0]):
                names.append(m[0])
                before = m[0]
    if literals or names:
        yield from ((t, literals, names) for t in targets)


def named_literals(text: str, threshold: float = 0.5) -> list[tuple[int, str, int]]:
    """Literals whose strength times the sensitivity of a name they reach is at least ``threshold``.

    A literal reaches the name it is assigned to and, through constants, the
    names that are assigned from that name, in any order and number of steps.
    """
    value: dict[str, list[tuple[str, int, int]]] = {}
    taken_from: dict[str, list[str]] = {}
    for name, literals, names in assignments(text):
        value.setdefault(name, []).extend(literals)
        taken_from.setdefault(name, []).extend(names)
    found, seen = set(), set()
    # The most sensitive names come first, so whatever was seen has its greatest weight already.
    for weight, name in sorted(((sensitivity(n), n) for n in value), reverse=True):
        todo = [name] if weight and name not in seen else []
        seen.update(todo)
        while todo:
            at = todo.pop()
            found.update((a, "literal", b) for literal, a, b in value[at] if literal not in value and weight * strength(literal) >= threshold)
            fresh = {n for n in taken_from[at] if n in value} - seen
            seen |= fresh
            todo += fresh
    return sorted(found)


def secret_spans(text: str | None) -> list[tuple[int, str, int]]:
    """All secrets of a text as ``(start, kind, end)`` in code points, by start, then kind.

    What the patterns find always stays; a literal is added where it overlaps
    none of that.  A null or empty text has none.
    """
    if not text:
        return []
    found = sorted(patterned(text))
    starts, reach = [a for a, _, _ in found], list(accumulate((b for _, _, b in found), max))
    taken = 0
    for start, kind, end in named_literals(text):
        before = bisect_left(starts, end)
        if start >= taken and not (before and reach[before - 1] > start):
            found.append((start, kind, end))
            taken = end
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


SPANS = "array<struct<start:int,kind:string,end:int>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` of ``docs`` (doc_id, text).

    One row per row of ``docs``, repeated ones too; other columns are ignored;
    no rows give no rows.  Texts that hold neither a sensitive word nor a
    pattern's characters are passed by without lexing, which changes nothing.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in row_slices(batch.column(1), 16 << 20):
                hits = pc.or_(pc.match_substring_regex(texts, _MAY_BE_SENSITIVE), pc.or_(
                    pc.match_substring(texts, "AKIA"), pc.match_substring_regex(texts, "[0-9a-f]{16}")))
                found = [[dict(zip(("start", "kind", "end"), s)) for s in secret_spans(t.as_py())] if hit else []
                         for t, hit in zip(texts, pc.fill_null(hits, False).to_pylist())]
                yield pa.record_batch([batch.column(0).slice(done, len(texts)), pa.array(found, span)], names=["doc_id", "spans"])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents: how many each pattern finds, a digest of those spans, and all spans as text."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans in batch.column(1).to_pylist():
                kinds = [s["kind"] for s in spans]
                text = [f"{s['kind']}:{s['start']}:{s['end']}" for s in spans]
                base = ",".join(t for t, k in zip(text, kinds) if k != "literal")
                rows.append([*map(kinds.count, KINDS[:3]), hashlib.sha256(base.encode()).hexdigest(), ",".join(text), kinds.count("literal")])
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch([batch.column(0), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(types))],
                                  names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_literal"])

    return find_secrets(read_table(spark, base_dir, "documents")).mapInArrow(
        report, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_literal long")
