"""Repeated strings are removed exactly as by looking up every 50-byte string."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from dqremind.llm import repeats


def _expected(rows):
    first = {}
    order = lambda d: float("inf") if d is None else d
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(first.get(data[i : i + 50], float("inf")), order(doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < order(doc_id):
                gone[i : i + 50] = b"\1" * 50
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def test_matches_lookup_of_every_string(spark):
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choices("abcdefghij é", k=n))
    passages = [noise(n) for n in (49, 50, 51, 60, 85, 120, 700)] + ["x" * 300, "ab" * 90]
    rows = [(None, passages[6]), (3, None), (4, ""), (5, "short")]
    for i in range(60):
        parts = [p for _ in range(rng.randrange(4)) for p in (noise(rng.randrange(90)), rng.choice(passages))]
        rows.append((100 - i, "".join(parts)))
    rows += [rows[9], (rows[9][0], rows[10][1]), (500, rows[11][1])]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, found string").repartition(5)
    got = sorted((tuple(r[:4]) + (bytes(r.kept),) for r in repeats.remove_repeats(docs).collect()), key=repr)
    assert got == _expected(rows)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_levels_shrink_geometrically():
    levels, rng = repeats.SuffixLevels(), np.random.default_rng(1)
    for doc in range(50):
        levels.add(rng.integers(0, 1 << 40, 1000, dtype=np.uint64), np.full(1000, doc))
        sizes = [len(p) for p, _ in levels.levels]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))


def test_long_texts_are_cut_with_overlap(monkeypatch):
    monkeypatch.setattr(repeats, "PIECE_BYTES", 100)
    text = "".join(chr(33 + i % 90) for i in range(1234))
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 49, text]})
    starts = [p + i for _, data, rows, places, bounds in repeats.pieces([batch]) for p, a, b in zip(places, bounds, bounds[1:]) for i in range(b - a - 49)]
    assert starts == list(range(1234 - 49))


def test_fingerprints_with_equal_first_bits_are_told_apart():
    rng = np.random.default_rng(2)
    heads = rng.integers(0, 1 << 63, 40, dtype=np.uint64) & ~np.uint64(0xFFFF)
    for prints in (rng.choice(heads, 3000) | rng.integers(0, 9, 3000, dtype=np.uint64), heads[:1], heads[:0]):
        docs = rng.integers(0, 50, len(prints))
        order, first = repeats._same(prints, docs)
        assert np.array_equal(order, np.lexsort((docs, prints)))
        found = prints[order]
        assert np.array_equal(first, np.searchsorted(found, found))


def test_stretches_of_a_task_share_packets_and_each_is_sent_by_one_scan(monkeypatch):
    monkeypatch.setattr(repeats, "PIECE_BYTES", 2000)
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefgh ", k=900)) for _ in range(40)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(40), "text_key": pa.array(range(40), pa.int32()), "text": texts})
    table = SimpleNamespace(value=b"\xff" * (1 << (repeats.TABLE_BITS - 3)))
    strings = []
    for scan in range(repeats.SCANS):
        rows = [row for sent in repeats._send_stretches(table, 3, np.array([20]), scan)(iter([batch])) for row in sent.to_pylist()]
        assert len(rows) == len({(row["share"], row["batch"]) for row in rows}) == 6
        docs, starts, sizes = (repeats._unpack(rows, name, kind, "n") for name, kind in (("docs", np.int64), ("starts", np.int32), ("sizes", np.int32)))
        data = repeats._unpack(rows, "data", np.uint8, "n_bytes").tobytes().decode()
        assert data == "".join(texts[d][s : s + n] for d, s, n in zip(docs, starts, sizes))
        strings += [(d, s + i) for d, s, n in zip(docs.tolist(), starts.tolist(), sizes.tolist()) for i in range(n - 49)]
    assert sorted(strings) == [(d, i) for d in range(40) for i in range(851)]
