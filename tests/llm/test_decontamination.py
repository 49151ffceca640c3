"""Benchmark passages are found exactly as a word-by-word search finds them."""

import re

from dqremind.llm.decontamination import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(documents, benchmark):
    windows = []
    for item, text in benchmark:
        words = _words(text)
        n = min(13, len(words))
        windows += [(str(item), words[i : i + n]) for i in range(len(words) - n + 1) if n]
    out = []
    for doc_id, text in documents:
        words, hit, items = _words(text), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    items.add(item)
        out.append((doc_id, len(words), len(hit), tuple(sorted(items))))
    return sorted(out, key=repr)


def _found(df):
    return sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in df.collect()), key=repr)


def _letters(n, shift=0):
    return " ".join(f"w{(i * i + shift) % 97}x{i}" for i in range(n))


def test_matches_word_by_word_search(spark):
    # Invented passages: whole, cut, repeated, in other case, with other punctuation, and too short.
    long_item, other = _letters(30), _letters(16, 5)
    benchmark = [(1, long_item), (2, other), (10, "Seven short words only in this item"), (3, "to be"), (4, ""), (5, None), (6, other), (7, "Été à Paris!")]
    documents = [
        (1, "before " + long_item + " after"),
        (2, "before " + " ".join(long_item.split()[:12]) + " after"),
        (3, " ".join(long_item.split()[5:18]).upper().replace(" ", ", ")),
        (4, other + "." + other),
        (5, "x seven SHORT words, only in this item y to be or not to be"),
        (6, None),
        (7, ""),
        (8, "été à paris été à paris"),
        (9, " ".join(long_item.split()[-12:])),
        (10, " ".join(long_item.split()[:3])),
        (None, other),
        (None, other),
        (11, "filler " * 5000 + long_item),
        (12, "to"),
        (13, "be to"),
    ]
    docs = spark.createDataFrame([(d, t, "x") for d, t in documents], "doc_id long, text string, stretch string").repartition(2)
    bench = spark.createDataFrame(benchmark, "item_id long, text string")
    assert _found(contamination(docs, bench)) == _expected(documents, benchmark)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert _found(contamination(docs, bench)) == [(1, 3, 0, ())]
    assert _found(contamination(docs.limit(0), bench)) == []


def test_long_passage_of_benchmark_words(spark):
    words = [f"w{i}" for i in range(60_000)]
    docs = spark.createDataFrame([(1, "x " + " ".join(words) + " y"), (2, "clean text")], "doc_id long, text string")
    items = spark.createDataFrame([("long", " ".join(words)), ("part", " ".join(words[500:513]))], "item_id string, text string")
    rows = {r.doc_id: r for r in contamination(docs, items).collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1]["items"]) == (60_002, 60_000, ["long", "part"])
    assert rows[2].n_hit == 0
