"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cover the bytes of a text. In a batch of documents, an as-of join by document
finds for each token's first byte the other tokenizer's token that covers it. Both directions
together give every pair of tokens that overlap. Where tokens of both end at the same byte, a
group ends: the smallest stretches that both tokenizers cut out alike.

How often two ids overlap in the whole corpus tells which ids stand for each other, for
example to carry embeddings over from one vocabulary to another.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqremind.llm.storage import stored
from dqremind.llm.tokenizers import PieceEncoder, Ragged, between_blanks, byte_level_bytes, piece_bytes, piece_model, tokenizer_file, word_model_encoder
from dqremind.llm.words import slices

FIRST_TOKENIZER = "byte_bpe_50k.json"
SECOND_TOKENIZER = "piece_bpe_32k.model"
# So many of the most frequent id pairs are sent to all tasks; the others are joined by shuffling.
FREQUENT_PAIRS = 1 << 18
ID_BITS = 24

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


class Aligner:
    """Encodes texts with a byte-level tokenizer (a) and a sentencepiece model (b) and aligns their tokens."""

    def __init__(self, a: bytes, b: bytes) -> None:
        model = piece_model(b)
        self._bytes = byte_level_bytes(a), piece_bytes(model)
        self._sizes = [np.array([len(token) for token in side], np.int64) for side in self._bytes]
        # Ids as text, with what follows them: a comma within a group, else a bar or semicolon.
        self._names = [f"{i}{mark}" for side, end in zip(self._bytes, "|;") for mark in (",", end) for i in range(len(side))]
        encode_b = lambda pieces: Ragged.of(model.encode(pieces, num_threads=1))
        self._encoder = PieceEncoder(between_blanks, word_model_encoder(a, "A-Za-zÀ-ÖØ-öø-ÿ", before=" ", plain=True), encode_b)
        self._whole = np.empty(0, bool)

    def _whole_pieces(self, first: int, fresh: list[str]) -> np.ndarray:
        """Whether the tokens of each new piece, numbered from ``first``, spell it with both tokenizers."""
        whole = np.ones(len(fresh), bool)
        for table, tokens in zip(self._encoder.tables, self._bytes):
            ids, bounds = table.values[table.bounds[first] :].tolist(), (table.bounds[first:] - table.bounds[first]).tolist()
            spelled = (b"".join(map(tokens.__getitem__, ids[i:j])) for i, j in zip(bounds, bounds[1:]))
            whole &= np.fromiter((s == b" " + piece.encode("utf-8") for s, piece in zip(spelled, fresh)), bool, len(fresh))
        return whole

    def encode(self, texts: pa.Array) -> list[Ragged]:
        """Both tokenizers' ids of each text after a blank; none for empty texts and those that a tokenizer changes."""
        pieces, fresh = self._encoder.pieces_of(texts)
        first = len(self._encoder.tables[0].bounds) - 1 - len(fresh)
        self._whole = np.concatenate([self._whole[:first], self._whole_pieces(first, fresh)])
        changed = np.concatenate([[0], np.cumsum(~self._whole[pieces.values])])[pieces.bounds]
        empty = np.array([not size for size in pa.compute.binary_length(texts).to_pylist()], bool)
        use = (np.diff(changed) == 0) & ~empty
        sizes = np.where(use, np.diff(pieces.bounds), 0)
        kept = pieces.values[np.repeat(use, np.diff(pieces.bounds))]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        taken = [table.take(kept) for table in self._encoder.tables]
        return [Ragged(ids.values, ids.bounds[bounds]) for ids in taken]

    def align(self, texts: pa.Array) -> dict[str, list]:
        """For each text, the columns of ``ALIGNED`` but for its id."""
        sides = self.encode(texts)
        ends = [np.cumsum(sizes[side.values]) for side, sizes in zip(sides, self._sizes)]
        docs = [np.repeat(np.arange(len(texts)), np.diff(side.bounds)) for side in sides]
        tokens = [
            pd.DataFrame({"start": end - sizes[side.values], "doc": doc, name: np.arange(len(end))})
            for name, side, sizes, end, doc in zip("ab", sides, self._sizes, ends, docs)
        ]
        a, b = tokens
        under_a = pd.merge_asof(a, b, on="start", by="doc")
        under_b = pd.merge_asof(b, a.assign(a_start=a["start"]), on="start", by="doc")
        under_b = under_b[under_b["a_start"] < under_b["start"]]  # equal starts are in the first table
        links = [np.concatenate([under_a[name].to_numpy(), under_b[name].to_numpy()]) for name in "ab"]
        return self._groups(sides, ends) | self._pairs(sides, docs, links, len(texts))

    def _groups(self, sides: list[Ragged], ends: list[np.ndarray]) -> dict[str, list]:
        closing = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]
        group = [np.cumsum(c) - c for c in closing]
        # A group's tokens of a stand before those of b.
        place_a = np.arange(len(group[0])) + np.searchsorted(group[1], group[0], side="left")
        place_b = np.arange(len(group[1])) + np.searchsorted(group[0], group[1], side="right")
        names = np.empty(len(place_a) + len(place_b), np.int64)
        names[place_a] = sides[0].values + closing[0] * len(self._bytes[0])
        names[place_b] = sides[1].values + closing[1] * len(self._bytes[1]) + 2 * len(self._bytes[0])
        written = list(map(self._names.__getitem__, names.tolist()))
        bounds = (sides[0].bounds + sides[1].bounds).tolist()
        counts = np.concatenate([[0], np.cumsum(closing[0])])[sides[0].bounds]
        return {
            "n_a": np.diff(sides[0].bounds), "n_b": np.diff(sides[1].bounds), "n_groups": np.diff(counts),
            "groups": ["".join(written[i:j])[:-1] for i, j in zip(bounds, bounds[1:])],
        }

    @staticmethod
    def _pairs(sides: list[Ragged], docs: list[np.ndarray], links: list[np.ndarray], n_texts: int) -> dict[str, list]:
        ids = (sides[0].values[links[0]].astype(np.int64) << ID_BITS) | sides[1].values[links[1]]
        order = np.lexsort((ids, docs[0][links[0]]))
        ids, doc = ids[order], docs[0][links[0]][order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        offsets = pa.array(np.searchsorted(doc[first], np.arange(n_texts + 1)), pa.int32())
        times = np.diff(np.append(first, len(ids))).astype(np.int32)
        return {"pairs": pa.ListArray.from_arrays(offsets, pa.array(ids[first])), "times": pa.ListArray.from_arrays(offsets, pa.array(times))}


@functools.lru_cache(maxsize=1)
def _aligner(a: bytes, b: bytes) -> Aligner:
    return Aligner(a, b)


def aligned_tokens(documents: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """Each document's tokens by both tokenizers, aligned.

    ``a`` is the file of a byte-level tokenizer, ``b`` that of a sentencepiece model that adds a
    blank in front; ``a`` gets the same blank. The result has ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, the number of ``groups`` and these as text (``a1,a2|b1;a3|b2,b3``), and
    each overlapping id pair once (``pairs``, see :func:`split_pair`) with how often it does
    (``times``). A text that is null, empty or changed by a tokenizer has no tokens.
    """

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _aligner(a, b).align(batch.column("text").cast(pa.large_string()).fill_null(""))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), **found})

    return documents.select("doc_id", "text").mapInArrow(align, ALIGNED)


def split_pair(pair: str) -> list:
    """The ids ``a`` and ``b`` of a column of pairs."""
    return [F.shiftright(pair, ID_BITS).alias("a"), F.col(pair).bitwiseAND((1 << ID_BITS) - 1).alias("b")]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each id pair overlaps in the corpus: ``pair``, ``count``, and whether it is its b id's most frequent (``best``)."""
    links = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    counts = stored(links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("count")), "pair-counts")
    counts = counts.select("pair", "count", split_pair("pair")[1])
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def document_scores(aligned: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Per document with links: ``n_links``, ``n_best`` (links of best pairs) and ``count_sum`` (their pairs' counts, added up).

    Most links are of few pairs. These are looked up without a shuffle, so that no frequent
    pair gathers in one task; only links of rare pairs travel.
    """
    counts = stored(counts, "pair-scores")
    frequent = F.broadcast(stored(counts.orderBy(F.desc("count"), "pair").limit(FREQUENT_PAIRS), "frequent-pairs"))
    links = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(key, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    rare = links.join(frequent, "pair", "left_anti").join(counts, "pair")
    scored = links.join(frequent, "pair").unionByName(rare)
    return scored.groupBy(key).agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )


def document_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """Aligns all documents and tells how typical each one's links are of the corpus; ``groups_sha256`` identifies its groups."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    aligned = aligned_tokens(documents, tokenizer_file(FIRST_TOKENIZER), tokenizer_file(SECOND_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())
    aligned = stored(aligned, "aligned")
    scores = document_scores(aligned, pair_counts(aligned), "row")
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    return aligned.join(scores, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *numbers, "groups_sha256")
