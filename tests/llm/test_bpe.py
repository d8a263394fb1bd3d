"""Encoding by distinct words equals the tokenizer's, and decoding equals its decoding."""

import numpy as np
from tokenizers import Tokenizer

from surveyframe.llm import bpe
from surveyframe.llm.words import read_tokenizer


def test_encode_and_decode(spark, monkeypatch):
    texts = [None, "", "  ", "It's the Ünïcode café, 12 times!", "日本語 “quoted” <|endoftext|> x", "word " * 3000, "a b c d e f g a b", "rare1 a rare2 b rare1",
             "z" * 5000, "the the The THE"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(7, texts[7], "clash"), (7, "other text a zebra", "clash"), (None, "no id zebra", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(3)
    tokenizer = read_tokenizer()
    whole = Tokenizer.from_str(tokenizer)
    want = []
    for i, t, _ in rows:
        ids = whole.encode(t or "", add_special_tokens=False).ids
        want.append((i is None, i, ids, whole.decode(ids, skip_special_tokens=False)))
    for frequent in (0, 3, 1000):
        monkeypatch.setattr(bpe, "FREQUENT_WORDS", frequent)
        got = bpe.decode_documents(bpe.encode_documents(docs, tokenizer), tokenizer).collect()
        assert sorted((r.doc_id is None, r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in got) == sorted(want)
    assert bpe.encode_documents(docs.limit(0), tokenizer).count() == 0
