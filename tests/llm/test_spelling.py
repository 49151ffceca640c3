"""Near words, forms and roots equal those found by comparing every two words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from dqremind.llm import spelling


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :])


def _expected(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = top if top and counts[top] >= 5 * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows)


def _changed(word, rng):
    i = rng.randrange(len(word))
    return word[:i] + rng.choice(["", "a", "b", "é", word[i] + "c"]) + word[i + rng.randrange(2) :]


def test_matches_comparison_of_every_two_words(spark):
    rng = random.Random(8)
    words = {"".join(rng.choices("abcé", k=rng.randrange(6, 12))) for _ in range(60)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "abababab", "bababab"}
    for _ in range(3):
        words |= {_changed(word, rng) for word in sorted(words)}
    occurrences = [w for w in sorted(words) for _ in range(rng.choice([1, 4, 5, 6, 25, 30, 150]))]
    rng.shuffle(occurrences)
    table = spark.createDataFrame([(w, 1, "x") for w in occurrences + [None]], "word string, n int, near string").repartition(5)
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= 6 and n >= 5}
    expected = _expected(counts)
    assert len({r[2] for r in expected}) < len(expected) and any(r[1] and r[1] != r[2] for r in expected)
    assert sorted(map(tuple, spelling.spelling_variants(table).collect())) == expected
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_pivots_are_apart_and_rarest_together():
    rng = random.Random(2)
    for _ in range(500):
        word = "".join(rng.choices("abcd", k=rng.randrange(4, 12)))
        ranks = {a + b: rank for rank, (a, b) in enumerate(rng.sample([(a, b) for a in "abcd" for b in "abcd"], 16))}
        last, prefix, (first, second) = spelling.signature(word, ranks)
        assert len(prefix) >= 3 and all(ranks[pair] <= last for pair, _ in prefix)
        costs = [ranks[p] + ranks[q] for p, i in prefix for q, j in prefix if j - i >= 2]
        assert second[1] - first[1] >= 2 and ranks[first[0]] + ranks[second[0]] == min(costs)


def test_words_are_runs_of_latin_letters(spark):
    rows = [(1, "Señoritas, NÚMEROS x_abcdefg9 short ÀÁÂÃÄÅ don'twords"), (2, None), (3, ""), (None, "x" * 100_000 + " ABCDEF")]
    docs = spark.createDataFrame([(d, t, "w") for d, t in rows], "doc_id long, text string, word string")
    got = {(r.doc_id, r.word) for r in spelling.words_in_texts(docs).collect()}
    assert got == {(1, "señoritas"), (1, "nÚmeros"), (1, "abcdefg"), (1, "ÀÁÂÃÄÅ"), (1, "twords"), (None, "x" * 100_000), (None, "abcdef")}


def test_order_of_words_is_that_of_code_points(spark):
    words = ["zzzzzz"] * 5 + ["zzzzzé"] * 30 + ["zzzzza"] * 30
    table = spark.createDataFrame([(w,) for w in words], "word string")
    rows = {r.word: r for r in spelling.spelling_variants(table.select(F.col("word"))).collect()}
    assert rows["zzzzzz"].form == "zzzzza" and rows["zzzzzz"].n_near == 2
