"""Split texts into words that a BPE tokenizer encodes independently of each other.

The tokenizer drops white space and never merges across it, so the ids of a
text are the ids of its white-space separated units, one after the other.
Texts of ASCII and Latin-1 letters split further into the tokenizer's own
pre-tokens, which repeat far more often than units do.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"

_LETTERS = "À-ÖØ-öø-ÿ"
_PLAIN = re.compile(f"[!-~{_LETTERS}]+")
# Texts with other characters, or with what may be a special token, are split at white space only.
_OTHER = f"[^\\x00-\\x7f{_LETTERS}]|<\\|"
# The tokenizer's pre-tokens in lower-cased plain text: these, and the runs of letters between them.
_BETWEEN = "'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^\\t-\\r a-zß-öø-ÿ0-9]+"
_PRE_TOKENS = re.compile(f"{_BETWEEN}|[a-zß-öø-ÿ]+")
# Byte-level models write each byte as a character: itself if printable in Latin-1, else one from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON; the default is the word-level vocabulary in the folder ``TOKENIZER_DIR``.

    The text is read where the job is planned and travels with the tasks, so
    executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE), encoding="utf-8") as f:
        return f.read()


def row_slices(column: pa.Array, limit: int = 8 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of a text column, each of about ``limit`` bytes and at least one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield column.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()


def split_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of a text column: how many each row has, their codes, and the words the codes stand for.

    The ids of the words, one after the other, are the ids of the text.
    Words may be empty; null rows have none.
    """
    spaced = pc.replace_substring_regex(pc.utf8_lower(column), _BETWEEN, " \\0 ")
    lists = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(column, _OTHER), column, spaced))
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    return counts, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values, of the given lengths (which may be 0)."""
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of consecutive runs: ``lengths[i]`` positions from ``starts[i]`` on."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Remembered(dict):
    """A memory of ``compute(word)`` for the last ``bound`` to ``2 * bound`` short words asked for."""

    def __init__(self, compute: Callable[[str], bytes], bound: int):
        super().__init__()
        self.compute, self.bound = compute, bound
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        out = self.older.get(word)
        if out is None:
            out = self.compute(word)
        if len(word) <= 64:
            if len(self) >= self.bound:
                self.older = dict(self)
                self.clear()
            self[word] = out
        return out


class TextIds:
    """Encodes texts by way of remembered words; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str, bound: int = 300_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.words = Remembered(self.encode_word, bound)

    def encode_word(self, word: str) -> bytes:
        """Ids of one word; plain pre-tokens go straight to the tokenizer's model."""
        if len(word) > 64 or "<|" in word or not _PLAIN.fullmatch(word):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        ids = []
        for part in _PRE_TOKENS.findall(word.lower()):
            if not part.isascii():
                part = part.encode().decode("latin-1").translate(_BYTE_CHARS)
            ids += [t.id for t in self.model.tokenize(part)]
        return array("I", ids).tobytes()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts, one text after the other, and how many each has (a null text has none)."""
        counts, codes, words = split_words(column)
        known = list(map(self.words.__getitem__, words.to_pylist()))
        lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
        pool = np.frombuffer(b"".join(known), "<u4")
        each = lengths[codes]
        return pool[spread((np.cumsum(lengths) - lengths)[codes], each)], row_sums(each, counts)


_ENCODERS: dict[int, TextIds] = {}


def text_ids(tokenizer_json: str) -> TextIds:
    """This process's encoder for a tokenizer, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextIds(tokenizer_json)
    return _ENCODERS[key]


def binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column with the bytes of consecutive runs of values."""
    ends = np.concatenate(([0], np.cumsum(counts))) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [
        None, pa.py_buffer(ends.astype("<i8").tobytes()), pa.py_buffer(values.tobytes())]).cast(pa.binary())
