"""Find and remove passages of test items in training documents.

The items' words form a generalised suffix automaton, a graph that accepts
every sequence of words that some item contains.  Each document's words are
streamed through it, which gives the length of the longest item passage that
ends at each word; passages of at least a window's length are overlaps.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.store import written
from surveyframe.llm.terms import item_blocks, split_terms, term_list
from surveyframe.llm.words import row_slices
from surveyframe.sources.tables import read_table

WINDOW = 10
ITEM_WORDS = 200_000  # words of items that one pass holds in every task
PIECE = 20_000  # longer items are cut into pieces that share a window less one word

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_FOUND = "text string, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int,longest:int>>"


class SuffixAutomaton:
    """The sequences of numbers that occur within any of the added ones; state 0 is the empty sequence.

    ``steps[s]`` leads on from state s, ``length[s]`` is its longest sequence,
    and ``link[s]`` the state of the longest suffix that other places share.
    """

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]

    def _state(self, steps: dict[int, int], length: int, link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.steps) - 1

    def _exact(self, before: int, word: int) -> int:
        """The state after ``before`` and ``word``, split off if it also stands for longer sequences."""
        state = self.steps[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        split = self._state(dict(self.steps[state]), self.length[before] + 1, self.link[state])
        self.link[state] = split
        while before >= 0 and self.steps[before].get(word) == state:
            self.steps[before][word] = split
            before = self.link[before]
        return split

    def add(self, words: Iterable[int]) -> None:
        last = 0
        for word in words:
            if word in self.steps[last]:
                last = self._exact(last, word)
                continue
            new, before = self._state({}, self.length[last] + 1, 0), last
            while before >= 0 and word not in self.steps[before]:
                self.steps[before][word] = new
                before = self.link[before]
            if before >= 0:
                self.link[new] = self._exact(before, word)
            last = new

    def follow(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word, the state and the length of the longest known sequence that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.steps[state]:
                state, length = self.steps[state][word], length + 1
            yield state, length


class Passages:
    """The automaton of a block of items, with the items of every window."""

    def __init__(self, items: list[tuple[str, list[str]]], window: int):
        self.vocabulary = {w: i for i, w in enumerate({w for _, words in items for w in words})}
        coded = [(item, [self.vocabulary[w] for w in words]) for item, words in items if words]
        self.automaton, self.shortest = SuffixAutomaton(), min([window, *(len(c) for _, c in coded)])
        for _, codes in coded:
            self.automaton.add(codes)
        length, link = self.automaton.length, self.automaton.link
        own: dict[int, dict[int, set[str]]] = {}
        for item, codes in coded:
            size = min(window, len(codes))
            for place, (state, _) in enumerate(self.automaton.follow(codes), 1):
                if place >= size:
                    while length[link[state]] >= size:
                        state = link[state]
                    own.setdefault(state, {}).setdefault(size, set()).add(item)
        #: For each state the windows that end there, as (length, items), shortest first.
        self.windows: list[list[tuple[int, set[str]]]] = [[] for _ in length]
        for state in sorted(range(1, len(length)), key=length.__getitem__):
            self.windows[state] = self.windows[link[state]] + sorted(own.get(state, {}).items(), key=lambda w: w[0])
        # Pairs of neighbouring words that items have, by a hash: few other places of a text need to be followed.
        pairs = np.array([p for _, c in coded for p in zip(c, c[1:])], np.int64).reshape(-1, 2)
        self.pairs = np.zeros(1 << max(16, int(len(pairs) * 16).bit_length()), bool)
        self.pairs[self._hash(pairs[:, 0], pairs[:, 1])] = True

    def _hash(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first * 1_000_003 + second) & (len(self.pairs) - 1)

    def find(self, codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, set[str]]]:
        """For each word at which windows end: its position, the longest window, the longest match, and the windows' items.

        ``codes`` are words of texts one after the other (-1: in no item), ``ends`` where the texts end.
        """
        joined = (codes[:-1] >= 0) & (codes[1:] >= 0) & self.pairs[self._hash(codes[:-1].clip(0), codes[1:].clip(0))]
        inner = ends[(ends > 0) & (ends < len(codes))]
        joined[inner - 1] = False
        starts = np.flatnonzero(np.append(True, ~joined)) if len(codes) else np.zeros(0, int)
        sizes = np.diff(np.append(starts, len(codes)))
        kept = (sizes >= self.shortest) & (codes[starts] >= 0)
        for start, size in zip(starts[kept].tolist(), sizes[kept].tolist()):
            for place, (state, length) in enumerate(self.automaton.follow(codes[start:start + size].tolist()), start):
                met = [w for w in self.windows[state] if w[0] <= length] if length >= self.shortest else None
                if met:
                    yield place, met[-1][0], length, set().union(*(items for _, items in met))


def merged(spans: Iterable[tuple[int, int, int]]) -> list[list[int]]:
    """Join (start, end, longest) spans that overlap or touch."""
    out: list[list[int]] = []
    for start, end, longest in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1:] = max(end, out[-1][1]), max(longest, out[-1][2])
        else:
            out.append([start, end, longest])
    return out


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares with the items: its words, those within passages of items, the items, and the passages.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A passage is
    any run of ``window`` words of an item, or a whole shorter item.  Result:
    doc_id, text, ``n_words``, ``n_hit``, ``items`` (distinct ids as sorted
    text) and ``spans``: word positions of joined passages, end exclusive, and
    the longest stretch ending in each that some item has too.

    Null and empty texts have no words; items without words match nothing;
    items without an id share the id ''.  Rows that share a doc_id are
    compared one by one, and other columns are ignored.  More items than one
    task can hold are taken in several passes over the documents.
    """
    words = term_list(F.col("text"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - window, F.lit(0)), F.lit(PIECE))
    pieces = (items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("w"))
              .select("item", "w", F.explode(starts).alias("at")).select("item", F.expr(f"slice(w, at + 1, {PIECE + window - 1})").alias("terms")))
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                        F.array().cast("array<string>").alias("items"), F.array().cast("array<struct<start:int,end:int,longest:int>>").alias("spans"))
    kind = f"{docs.select('doc_id').schema.simpleString()[7:-1]}, {_FOUND}"
    for number, block in enumerate(item_blocks(pieces, ITEM_WORDS)):
        found = (written(found, "overlaps") if number else found).mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(block), window), kind)
    return found


def _search(block, window: int):
    """Add a block's overlaps to those found before."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(block.value, window)
        vocabulary = pa.array(passages.vocabulary, pa.string())
        for batch in batches:
            done = 0
            for texts in row_slices(batch.column(1)):
                rows = batch.slice(done, len(texts))
                counts, codes, terms = split_terms(texts)
                codes = pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)[codes]
                ends = np.cumsum(counts)
                spans, items = ([set(map(tuple, (s.values() for s in x))) for x in rows.column(5).to_pylist()], [set(x) for x in rows.column(4).to_pylist()])
                for place, size, longest, names in passages.find(codes, ends):
                    row = int(np.searchsorted(ends, place, side="right"))
                    at = place + 1 - int(ends[row] - counts[row])
                    spans[row].add((at - size, at, longest))
                    items[row] |= names
                joined = [merged(s) for s in spans]
                yield pa.record_batch([
                    *rows.columns[:2], pa.array(counts), pa.array([sum(b - a for a, b, _ in s) for s in joined], pa.int64()), pa.array(map(sorted, items), pa.list_(pa.string())),
                    pa.array([[dict(zip(("start", "end", "longest"), s)) for s in x] for x in joined], batch.schema.field(5).type)], names=batch.schema.names)
                done += len(texts)

    return search


def remove_overlaps(overlaps: DataFrame, longest: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``(doc_id, text)`` without passages that share at least ``longest`` words in a row with an item.

    Documents of whose words more than the share ``most`` lies in passages are
    left out.  What stands before and after a removed passage stays as it is.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for row, spans in enumerate(batch.column(2).to_pylist()):
                if spans:
                    words = [m.span() for m in _WORD.finditer(texts[row])]
                    edges = [0, *(x for s in spans for x in (words[s["start"]][0], words[s["end"] - 1][1])), len(texts[row])]
                    texts[row] = "".join(texts[row][a:b] for a, b in zip(edges[::2], edges[1::2]))
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kept = overlaps.filter(F.col("n_hit") <= F.col("n_words") * most)
    cuts = kept.select("doc_id", "text", F.filter("spans", lambda s: s["longest"] >= longest).alias("spans"))
    return cuts.mapInArrow(cut, kept.select("doc_id", "text").schema)


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stems from benchmark items, and from which."""
    found = find_overlaps(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
