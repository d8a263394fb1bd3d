"""The corpus pipeline keeps clean documents, drops the rest, and packs what it kept."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from surveyframe.llm.words import read_tokenizer
from surveyframe.sources.tables import read_table


def test_stages(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny_dir)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept[0] >= kept[1] > kept[2] == kept[3]
    packed = corpus_pipeline.run(spark, tiny_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept[3]
    ids = defaultdict(list)
    for r in packed.orderBy("doc_id", "piece").collect():
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    encode = Tokenizer.from_str(read_tokenizer()).encode
    assert ids == {r.doc_id: [*encode(r.text, add_special_tokens=False).ids, 1] for r in docs.collect()}


def test_odd_documents(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.filter("length < 1 or length > 4096").count() == 0 and packed.count() > 100
