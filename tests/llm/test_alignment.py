"""Alignments equal those worked out byte by byte from each whole text."""

import functools
import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dqremind.llm import alignment
from dqremind.llm.tokenizers import byte_level_bytes, piece_bytes, tokenizer_file


def _tokens(ids, names):
    """(id, first byte, byte after) of each token."""
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(names[i])))
        at += len(names[i])
    return out


@functools.cache
def _tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/{alignment.FIRST_TOKENIZER}")
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.SECOND_TOKENIZER}")
    names = byte_level_bytes(tokenizer_file(alignment.FIRST_TOKENIZER)), piece_bytes(model)
    return tokenizer, model, names


def _both(text):
    tokenizer, model, names = _tokenizers()
    ids = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    if not text or any(b"".join(n[i] for i in side) != (" " + text).encode() for side, n in zip(ids, names)):
        return [], []
    return [_tokens(side, n) for side, n in zip(ids, names)]


def _expected(rows):
    found = [(doc_id, *_both(text or "")) for doc_id, text in rows]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for _, a, b in found]
    counts = Counter(pair for some in links for pair in some)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    out = []
    for (doc_id, a, b), some in zip(found, links):
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if first < e <= last) for side in (a, b)) for first, last in zip([0, *ends], ends)
        ]
        best = sum(counts[p] == highest[p[1]] for p in some)
        out.append((doc_id, len(a), len(b), len(groups), ";".join(groups), len(some), best, sum(counts[p] for p in some)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("frequent", [20, alignment.FREQUENT_PAIRS])
def test_matches_every_two_tokens(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    rng = random.Random(6)
    parts = ["unbelievable", "Größe", "the", "  ", "\n", "\t", "naïve,", "don't", "...", "ΣΑΣ", "中文。", "😀", "<s>", "<0x0A>", "<|endoftext|>", "x" * 40, "12,5", " ", " ."]
    texts = [rng.choice(["", " "]).join(rng.choices(parts, k=rng.randrange(25))) for _ in range(120)]
    rows = list(enumerate(texts)) + [(None, None), (None, "no id"), (1, "same id"), (500, ""), (501, " "), (502, "a ▁ b"), (503, "word " * 300), (4, texts[4])]
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, n_a int, row string").repartition(6)
    files = [tokenizer_file(name) for name in (alignment.FIRST_TOKENIZER, alignment.SECOND_TOKENIZER)]
    aligned = alignment.aligned_tokens(docs, *files).withColumn("row", F.monotonically_increasing_id())
    aligned = alignment.stored(aligned, "aligned")
    scores = alignment.document_scores(aligned, alignment.pair_counts(aligned), "row")
    got = aligned.join(scores, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])
    got = got.select("doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()
    assert sorted(map(tuple, got), key=repr) == _expected(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = [tokenizer_file(name) for name in (alignment.FIRST_TOKENIZER, alignment.SECOND_TOKENIZER)]
    assert alignment.aligned_tokens(docs, *files).count() == 0
