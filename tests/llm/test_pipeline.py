"""The corpus pipeline over made-up documents."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crmscope.llm.byte_bpe import decode_tokens, load_ranks
from crmscope.llm.jobs import rank_file
from crmscope.llm.storage import stored

PASSAGE = " ".join(f"w{i}" for i in range(40))


def test_texts_keep_their_layout_but_for_repeated_passages(spark, documents):
    rows = [(1, "First line.\n\n  Second\tline. \n"), (2, f"Before\n\n{PASSAGE}\n\nafter  it\n"), (3, f" {PASSAGE} end\n"),
            (4, PASSAGE), (5, None), (6, ""), (7, f"é {PASSAGE}\n")]
    left = corpus_pipeline.without_repeated_passages(spark, documents(rows), "").collect()
    assert {r.doc_id: r.text for r in left} == {1: rows[0][1], 2: "Before\n\nafter  it\n", 3: " end\n", 7: "é \n"}


def test_clean_texts_arrive_byte_for_byte(spark, documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    base = "The {0} of the {0} house was\n\nold, and it had  a {0} garden with many {0} trees.\n"
    rows = [(i, base.format(f"word{i}x"), "en", f"s{i % 3}") for i in range(30)] + [(50, None), (51, ""), (52, base.format("word1x"), "en", "s1")]
    docs = documents(rows).withColumn("n_chars", F.length("text").cast("bigint"))
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "stage")
    texts = {bytes(r.decoded).decode() for r in decode_tokens(docs, load_ranks(spark, rank_file())).collect()}
    assert texts and texts <= {t for _, t, *_ in rows if t}
