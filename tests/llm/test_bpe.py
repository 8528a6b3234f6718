"""Encoding by distinct words against the tokenizer applied to whole texts."""

import os

import pytest
from tokenizers import Tokenizer

from incident_grid.llm import bpe

ODD_TEXTS = [
    None, "", " \n\t", "One word", "It's the cat's 2nd hat -- isn't it?!", "<|endoftext|> after<|startoftext|>before",
    "<|ENDOFTEXT|>", "Café café ́alone", "İstanbul İstanbul ΟΔΟΣ",
    "no break space​zero\x1cunit\x85next", "日本語の text \U0001f600\U0001f600", "the " * 3000,
    "word" * 3000, "\x00 nul"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)


@pytest.mark.parametrize("chunk_bytes", [50, 16 << 20])
def test_round_trip_equals_the_library(spark, small_dir, tokenizer_file, monkeypatch, chunk_bytes):
    monkeypatch.setattr(bpe, "CHUNK_BYTES", chunk_bytes)
    texts = ODD_TEXTS + [row.text for row in spark.read.parquet(f"{small_dir}/documents.parquet").limit(60).collect()]
    docs = spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)] + [(0, None, "own")],
                                 "doc_id int, text string, ids string").repartition(3)
    out = bpe.decode(bpe.encode(docs, tokenizer_file), tokenizer_file)
    assert out.columns == ["doc_id", "ids", "decoded"]
    rows = out.collect()
    assert len(rows) == len(texts) + 1
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, texts[row.doc_id]
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_tables_and_unknown_ids(spark, tokenizer_file):
    assert bpe.encode(spark.createDataFrame([], "doc_id int, text string"), tokenizer_file).count() == 0
    rows = spark.createDataFrame([(1, [514, -1, 10**6, 49407]), (2, None), (3, [])], "doc_id int, ids array<int>")
    assert {row.doc_id: row.decoded for row in bpe.decode(rows, tokenizer_file).collect()} == {
        1: "an <|endoftext|>", 2: "", 3: ""}
