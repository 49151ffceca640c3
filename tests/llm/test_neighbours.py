"""Nearest neighbours found by partitions, held against a search through all vectors."""

import numpy as np

from dqremind.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, vector string"


def _exact(ids, vectors, queries):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = (units * units[ids.index(q)]).sum(axis=1)
        out[q] = sorted((-round(s, 12), v) for s, v in zip(scores.tolist(), ids) if v != q)[:5]
    return out


def test_recall_scores_and_ties(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(25, 16))
    vectors = (centres[rng.integers(25, size=3000)] + 0.6 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[1000:2000] = vectors[5]
    ids = list(range(3000))
    rows = [(i, v.tolist(), "x") for i, v in zip(ids, vectors)] + [(7, vectors[7].tolist(), "x")]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(3000 + 50 * i, v, "x") for i, v in enumerate(odd)] + [(None, vectors[3].tolist(), "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], -round(r.score, 12), r.vec_id))
    want = _exact(ids, vectors.astype(np.float64), range(0, 3000, 50))
    assert set(found) == set(want)
    assert all([r for r, _, _ in sorted(rows)] == [1, 2, 3, 4, 5] for rows in found.values())
    hits = sum(len({v for _, v in want[q]} & {v for _, _, v in found[q]}) for q in want)
    assert hits >= 0.95 * 5 * len(want)
    # Among a thousand equal vectors, the smallest ids come first.
    assert [v for _, _, v in sorted(found[1500])] == [5, 1000, 1001, 1002, 1003]


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [1.0, 1.0], "x"), (2, [0.0, 2.0], "x")], SCHEMA)
    rows = [(r.query_id, r["rank"], r.vec_id) for r in nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()]
    assert rows == [(0, 1, 1), (0, 2, 2)]
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_vectors_of_one_direction_are_ties(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    rows += [(300 + i, [x * (1 + i / 7) for x in rows[50][1]]) for i in range(60)]
    table = spark.createDataFrame([(i, v, "x") for i, v in reversed(rows)], "vec_id long, embedding array<double>, vector string")
    found = nearest_neighbours(table, table.where("vec_id = 50")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [300, 301, 302, 303, 304]
