"""Token files against the tokenizers library."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spawnlens.llm import token_files


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_files_hold_what_the_tokenizer_gives(spark, data_dir, scratch, odd_texts, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    tokenizer = Tokenizer.from_file(path)
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    texts = list(enumerate(odd_texts + real[:60]))
    docs = spark.createDataFrame([(3 * i, t, "clash", 0) for i, t in texts], "doc_id long, text string, ids string, part int").repartition(5)
    token_files.write_tokens(docs, path, f"{scratch}/tokens", 2)
    stored = token_files.read_tokens(spark, f"{scratch}/tokens")
    ids = {r.doc_id: r for r in stored.collect()}
    sums = {r.doc_id: r for r in token_files.checksums(stored).collect()}
    start = 0
    for i, text in texts:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (ids[3 * i].ids, ids[3 * i].start, sums[3 * i].n_tokens) == (expected, start, len(expected)), text
        assert sums[3 * i].ids_crc32 == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)
    assert len(ids) == len(texts)


def test_odd_ids_and_empty_tables(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(5, "b"), (5, "a b"), (None, "c"), (1, None), (5, "b")], "doc_id int, text string")
    token_files.write_tokens(docs, path, f"{scratch}/tokens", 2)
    found = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 5, 5, 5] and [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    token_files.write_tokens(docs.where("false"), path, f"{scratch}/none", 2)
    assert spark.read.schema("doc_id int").orc(f"{scratch}/none").count() == 0


def test_a_search_reaches_the_files(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string"), path, f"{scratch}/tokens", 2)
    one = token_files.read_tokens(spark, f"{scratch}/tokens").where("doc_id = 17")
    assert one.count() == 1
    assert "EqualTo(doc_id,17)" in one._jdf.queryExecution().toString()
