"""Stored token ids equal those of the tokenizer run on whole texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from dqremind.llm import token_files
from dqremind.llm.tokenizers import tokenizer_file


def _rows():
    rng = random.Random(5)
    parts = ["It's", "the end.", " ", "  ", "\n", "\t", "Élan,", "don't!", "...", "a.b", "ΣΑΣ.", "é", " ", "<|endoftext|>", "<|EndOfText|>", "İstanbul", "THE", "12,5", "中文。", "x" * 300, "?!", "_", "\x1c", "́"]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(150)] + ["".join(rng.choices(parts, k=30)) for _ in range(150)]
    rows = [(5 * i % 301, text) for i, text in enumerate(texts)]
    return rows + [(None, None), (None, "no id"), (400, ""), (401, " \n "), (402, None), (403, "word, " * 50_000), rows[3], (rows[3][0], "other text")]


@pytest.mark.parametrize("shard_bytes", [200, token_files.SHARD_BYTES])
def test_round_trip_of_whole_texts(spark, scratch, monkeypatch, shard_bytes):
    monkeypatch.setattr(token_files, "SHARD_BYTES", shard_bytes)
    rows = _rows()
    # ``part``, ``start`` and ``frame`` clash with names used inside.
    docs = spark.createDataFrame([(d, t, 1, "x", "y") for d, t in rows], "doc_id long, text string, part int, start string, frame string").repartition(7)
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer_file(token_files.TOKENIZER))
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    expected = [(d, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for d, t in rows]
    assert sorted(((d, ids) for d, _, ids in got), key=repr) == sorted(expected, key=repr)
    at = 0
    for doc_id, start, ids in sorted(got, key=lambda row: row[1]):
        assert start == at
        at += len(ids)
    order = [-1 if d is None else d for d, _, _ in sorted(got, key=lambda row: row[1])]
    assert order == sorted(order)


def test_short_documents_are_read_alone(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 200)
    docs = spark.createDataFrame([(i, f"document number {i}") for i in range(500)], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer_file(token_files.TOKENIZER))
    everything = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    some = token_files.read_token_files(spark, f"{scratch}/ids", [7, 333, 9999]).collect()
    assert sorted(some, key=lambda r: r.doc_id) == [everything[7], everything[333]]


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/ids", tokenizer_file(token_files.TOKENIZER))
    assert token_files.read_token_files(spark, f"{scratch}/ids").count() == 0
