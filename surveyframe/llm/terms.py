"""Split texts into plain terms: runs of digits, ASCII letters (lower-cased) and all characters beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe.llm.store import written
from surveyframe.llm.words import row_sums

# Bytes outside terms become spaces, capitals small letters; characters beyond ASCII consist of bytes from 128 on.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Terms of a text column: how many each row has, their codes, and the terms the codes stand for; null rows have none."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = bytes(memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]]).translate(_FOLD)
    folded = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer((offsets - offsets[0]).tobytes()), pa.py_buffer(data)])
    lists = pc.ascii_split_whitespace(folded)
    coded = lists.flatten().cast(pa.string()).dictionary_encode()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    real = codes != pc.index(coded.dictionary, "").as_py()  # spaces at the ends of a text leave empty strings
    return row_sums(real, counts), codes[real], coded.dictionary


def term_list(text: Column) -> Column:
    """The same terms as an array column, for small tables."""
    lower = F.translate(F.coalesce(text, F.lit("")), _CAPITALS, _CAPITALS.lower())
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda t: t != "")


def item_blocks(items: DataFrame, most_terms: int) -> Iterator[list[tuple[str, list[str]]]]:
    """Deal ``(item, terms)`` out to blocks of about ``most_terms`` terms, so that each fits in every task."""
    kept = written(items, "items")
    total = kept.agg(F.sum(F.size("terms"))).first()[0] or 0
    many = max(1, -(-total // most_terms))
    for block in range(many):
        rows = kept.filter(F.pmod(F.xxhash64("item", "terms"), F.lit(many)) == block).toArrow()
        yield list(zip(rows["item"].to_pylist(), rows["terms"].to_pylist()))
