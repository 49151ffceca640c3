"""Near-duplicate groups and link counts equal those of a comparison of all pairs."""

import random
import re

import pytest

from dqremind.llm import near_duplicates as nd


def _set(text):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    n = min(5, len(words))
    return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if n else None


def _expected(rows):
    sets = {s for _, t in rows if (s := _set(t))}
    near = {s: {o for o in sets if o != s and len(s & o) >= 0.8 * len(s | o)} for s in sets}
    out = []
    for doc_id, text in rows:
        s = _set(text)
        if s is None:
            out.append((doc_id, doc_id, 1, 0))
            continue
        group, new = {s}, [s]
        while new:
            new = [o for g in new for o in near[g] if o not in group and not group.add(o)]
        ids = [d for d, t in rows if _set(t) in group and d is not None]
        out.append((doc_id, min(ids, default=None), sum(_set(t) == s for _, t in rows), len(near[s])))
    return sorted(out, key=repr)


def _rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = [(None, "no id here at all friend"), (None, "no id here at all friend"), (1, None), (2, ""), (3, "?!"), (4, "two words"), (5, "Two, words"), (6, "two")]
    for group in range(12):
        words = rng.choices(vocabulary, k=rng.choice([30, 200, 900]))
        for _ in range(rng.choice([1, 3, 30])):
            changed = list(words)
            for _ in range(rng.choice([0, 1, 2, len(words) // 25])):
                changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((1000 - len(rows), " ".join(changed)))
    return rows + [rows[40], rows[41], (rows[42][0], rows[60][1])]


@pytest.mark.parametrize("chunk", [1000, 4])
def test_groups_match_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(nd, "CHUNK_SETS", chunk)
    rows = _rows()
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, set_id int").repartition(4)
    got = sorted(((r.doc_id, r.class_id, r.n_copies, r.n_links) for r in nd.near_duplicates(docs).collect()), key=repr)
    assert got == _expected(rows)


def test_one_of_each_group_stays(spark):
    rows = _rows()
    docs = spark.createDataFrame([(d, t, "x", 0) for d, t in rows], "doc_id long, text string, kept_id string, row int")
    kept = nd.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.toPandas().doc_id.dropna()) == sorted({c for d, c, _, _ in _expected(rows) if d is not None})
    assert nd.near_duplicates(docs.limit(0)).count() == 0
