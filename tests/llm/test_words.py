"""Word-wise encoding equals the tokenizer's encoding of the whole text."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from surveyframe.llm.words import read_tokenizer, text_ids

JSON = read_tokenizer()
WHOLE = Tokenizer.from_str(JSON)
ODD = ["", " ", "it's DON'T '''s 12.5% --'ll", "a\x1cb \x1f", "İstanbul ΣΑΣ Σ", "x<|endoftext|>y <|startoftext|>", "é ́a", "a b　c\x85d\xa0e",
       "½ ² ٣ ª µ º ß ÿ × ÷", "日本語 テスト 한국어", "한", "\U0001f600‍!", "_a_b__C", "ﬁn \u0000 z", "ǅ ŉ ſ K"]


def same(text):
    ids, counts = text_ids(JSON).encode(pa.array([text, None, text[:1]]))
    whole, first = (WHOLE.encode(t, add_special_tokens=False).ids for t in (text, text[:1]))
    assert ids.tolist() == whole + first, repr(text)
    assert counts.tolist() == [len(whole), 0, len(first)]


def test_odd_texts():
    for text in ODD:
        same(text)
        same(text * 3)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text(alphabet="aZé'stm dl1²_-<|>́\t\x1cß")))
def test_any_text(text):
    same(text)
