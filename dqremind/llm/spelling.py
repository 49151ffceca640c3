"""Grouping words with their spelling variants.

Two words are near if one inserted, deleted or replaced character makes one of them the
other. A word that is much rarer than a near one counts as its variant.

Near words are found by pivotal pairs of letters. Letter pairs are ordered from rare to
common over the vocabulary. A word's prefix is its three rarest pairs, counted by place, with
all others that are as rare. Of these, the two that don't overlap and are rarest together are
its pivots. One changed character spoils at most one pivot; so of two near words, the one
whose prefix ends with the rarer pair has a pivot in the other's prefix. The place of that
pair can differ by the difference in length only, which keeps the join small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqremind.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
# A variant's likely form is at least so many times as frequent.
TIMES_AS_FREQUENT = 5
PREFIX = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SIGNED = "word string, n long, last long, prefix array<struct<pair:string,place:int>>, pivots array<struct<pair:string,place:int>>"


def words_in_texts(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id`` and ``word``, a row for each occurrence of a run of at least ``min_length`` Latin letters.

    A to Z are lower-cased, accented capitals stay. A null text has no words.
    """
    found = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(found).alias("word")).withColumn("word", F.translate("word", _UPPER, _LOWER))


def letter_pairs(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def signature(word: str, rarity: dict[str, int]) -> tuple[int, list[tuple[str, int]], list[tuple[str, int]]]:
    """The rank of the prefix's last pair, the prefix and the pivots; ``rarity`` ranks pairs from the rarest."""
    pairs = [(rarity[pair], place, pair) for place, pair in enumerate(letter_pairs(word))]
    last = sorted(pairs)[PREFIX - 1][0]
    prefix = [p for p in pairs if p[0] <= last]
    # From left to right: the rarest pair that ends before the current one, and the best two so far.
    best = first = None
    waiting: list[tuple[int, int, str]] = []
    for pair in prefix:
        while waiting and waiting[0][1] + 2 <= pair[1]:
            earlier = waiting.pop(0)
            first = earlier if first is None else min(first, earlier)
        if first is not None and (best is None or first[0] + pair[0] < best[0][0] + best[1][0]):
            best = first, pair
        waiting.append(pair)
    return last, [(pair, place) for _, place, pair in prefix], [(pair, place) for _, place, pair in best]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for each two near words of a table of different words, in both directions.

    ``words`` has ``word`` (4 characters or more) and ``n``.
    """
    counts = words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, 2))).alias("pair"))
    # At most one row for each two letters of the alphabet.
    pairs = counts.groupBy("pair").count().orderBy("count", "pair").collect()
    rarity = {row.pair: rank for rank, row in enumerate(pairs)}

    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signed = [signature(word, rarity) for word in batch["word"]]
            as_rows = lambda places: [{"pair": pair, "place": place} for pair, place in places]
            yield batch.assign(last=[s[0] for s in signed], prefix=[as_rows(s[1]) for s in signed], pivots=[as_rows(s[2]) for s in signed])

    signed = stored(words.select("word", "n").mapInPandas(sign, _SIGNED), "signed-words")
    length = F.length("word")
    # A character more lies before or behind the pivot: it moves by one place or stays. The same goes for one less.
    moves = F.array(*[F.struct(F.lit(longer).alias("longer"), F.lit(moved).alias("moved")) for longer, moved in ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))])
    pivots = signed.select("word", "n", "last", length.alias("length"), F.explode("pivots").alias("pivot")).select("*", F.explode(moves).alias("move"))
    pivots = pivots.select(
        "word", "n", "last", F.col("pivot.pair").alias("pair"),
        (F.col("pivot.place") + F.col("move.moved")).alias("place"), (F.col("length") + F.col("move.longer")).alias("length"),
    )
    prefixes = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"), F.length("word").alias("length"), F.explode("prefix").alias("at"))
    prefixes = prefixes.select("near", "near_n", "near_last", "length", F.col("at.pair").alias("pair"), F.col("at.place").alias("place"))
    p, q = pivots.alias("p"), prefixes.alias("q")
    same_place = (F.col("p.pair") == F.col("q.pair")) & (F.col("p.place") == F.col("q.place")) & (F.col("p.length") == F.col("q.length"))
    ends_first = (F.col("last") < F.col("near_last")) | ((F.col("last") == F.col("near_last")) & (F.col("word") < F.col("near")))
    found = p.join(q, same_place & ends_first & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")
    found = found.distinct()  # both pivots may lead to the same word
    return found.union(found.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` ends; ``forms`` has ``word`` and ``form``, without circles.

    Each round follows twice as many steps as the one before.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Each frequent word with its near words and its likely form.

    ``occurrences`` has a row with ``word`` for each time a word occurs. Words of ``min_length``
    characters (4 at least) and ``min_count`` occurrences take part. The result has ``word``,
    ``form`` (the most frequent near word, if it is at least five times as frequent, else null; of
    equals, the first in code-point order), ``root`` (where following forms ends; the word itself
    without a form), ``n``, ``n_near`` and ``form_n``, the form's frequency.
    """
    counts = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(counts.where(F.col("n") >= min_count), "words")
    # The smallest struct has the highest frequency and then the first word.
    top = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = stored(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), top.alias("top")), "near-words")
    likely = -F.col("top.minus_n") >= TIMES_AS_FREQUENT * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, F.col("top.near")).alias("form"), F.when(likely, -F.col("top.minus_n")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
