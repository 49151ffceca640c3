"""Approximate nearest neighbours by learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into balanced parts, and a
small classifier learns to tell from a vector which part it belongs to. Every vector is
then filed under its most probable part, and a query is compared exactly with the vectors
of its several most probable parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqremind.llm.storage import stored

SAMPLE = 6000
PARTS = 32
GRAPH_NEIGHBOURS = 10
SLACK = 1.1
# Scores that agree in so many decimals are equal.
DECIMALS = 12
ROUNDING = 2e-12
TARGET_RECALL = 0.98
BLOCK = 20_000
QUERY_EVERY = 50
NEAREST = 5


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; dividing by the largest component first keeps extreme values finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _neighbour_graph(units: np.ndarray, count: int) -> np.ndarray:
    out = np.empty((len(units), count), dtype=np.int64)
    for a in range(0, len(units), 1000):
        near = units[a : a + 1000] @ units.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -2
        out[a : a + 1000] = np.argpartition(-near, count - 1, axis=1)[:, :count]
    return out


def balanced_parts(graph: np.ndarray, units: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cuts a neighbour graph into parts of nearly equal size with few edges between them.

    Parts grow from centres spread over the vectors; then each node moves to the part that
    most of its neighbours, in either direction, are in, as long as that part has room.
    """
    n = len(graph)
    room = int(np.ceil(n / parts * SLACK))
    centres = [int(rng.integers(n))]
    closest = units @ units[centres[0]]
    while len(centres) < parts:
        chance = np.maximum(1 - closest, 0) ** 2 + 1e-12
        centres.append(int(rng.choice(n, p=chance / chance.sum())))
        closest = np.maximum(closest, units @ units[centres[-1]])
    pull = units @ units[centres].T
    part, sizes = np.full(n, -1), np.zeros(parts, dtype=np.int64)
    for node in np.argsort(-pull.max(axis=1), kind="stable"):
        for choice in np.argsort(-pull[node], kind="stable"):
            if sizes[choice] < room:
                part[node], sizes[choice] = choice, sizes[choice] + 1
                break
    source = np.repeat(np.arange(n), graph.shape[1])
    ends, others = np.concatenate([source, graph.ravel()]), np.concatenate([graph.ravel(), source])
    for _ in range(12):
        votes = np.zeros((n, parts))
        np.add.at(votes, (ends, part[others]), 1)
        gain = votes.max(axis=1) - votes[np.arange(n), part]
        for node in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            to = int(votes[node].argmax())
            if sizes[to] < room:
                sizes[part[node]] -= 1
                part[node], sizes[to] = to, sizes[to] + 1
    return part


def _train_router(units: np.ndarray, part: np.ndarray, parts: int, rng: np.random.Generator) -> list[np.ndarray]:
    """A network with one hidden layer that predicts the part of a vector."""
    width = 64
    sizes = [(units.shape[1], width), (width, parts)]
    weights = [w for a, b in sizes for w in (rng.normal(0, np.sqrt(2 / a), (a, b)), np.zeros(b))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    inputs, step = units * np.sqrt(units.shape[1]), 0
    for _ in range(30):
        for rows in np.array_split(rng.permutation(len(units)), max(1, len(units) // 128)):
            hidden = np.maximum(inputs[rows] @ weights[0] + weights[1], 0)
            scores = hidden @ weights[2] + weights[3]
            wrong = np.exp(scores - scores.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(rows)), part[rows]] -= 1
            wrong /= len(rows)
            back = (wrong @ weights[2].T) * (hidden > 0)
            step += 1
            for k, slope in enumerate([inputs[rows].T @ back, back.sum(0), hidden.T @ wrong, wrong.sum(0)]):
                slope = slope + 1e-4 * weights[k]
                first, second = moments[k]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                weights[k] -= 0.003 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def _ranked_parts(units: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    hidden = np.maximum(units * np.sqrt(units.shape[1]) @ weights[0] + weights[1], 0)
    return np.argsort(-(hidden @ weights[2] + weights[3]), axis=1, kind="stable")


def fit_partitions(sample: np.ndarray, parts: int = PARTS, recall: float = TARGET_RECALL) -> tuple[list[np.ndarray], int]:
    """The router's weights, and how many parts a query must see to find this share of its neighbours in the sample."""
    rng = np.random.default_rng(10)
    units = _unit(sample)
    parts = max(1, min(parts, len(units) // 20))
    graph = _neighbour_graph(units, min(GRAPH_NEIGHBOURS, len(units) - 1)) if len(units) > 1 else np.zeros((len(units), 0), np.int64)
    part = balanced_parts(graph, units, parts, rng) if parts > 1 else np.zeros(len(units), dtype=np.int64)
    weights = _train_router(units, part, parts, rng)
    ranked = _ranked_parts(units, weights)
    # The place of each neighbour's part in the query's ranking.
    near = graph[:, :NEAREST]
    place = (ranked[:, None, :] == ranked[near, 0][:, :, None]).argmax(axis=2) if near.size else np.zeros(1)
    return weights, int(np.quantile(place, recall, method="higher")) + 2


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _search(count: int):
    """The nearest ``count`` rows of a block of vectors for each query of a block."""

    def search(queries: pa.Table, points: pa.Table) -> pa.Table:
        out = {"query": [], "vec_id": [], "score": []}
        if queries.num_rows and points.num_rows:
            asked, held = _unit(_matrix(queries.column("asked"))), _unit(_matrix(points.column("vector")))
            ids, names = points.column("ids").to_pylist(), queries.column("query").to_pylist()
            last = min(len(held), count) - 1
            for a in range(0, len(asked), 256):
                near = asked[a : a + 256] @ held.T
                # Whatever is within rounding of the last place may take part in a tie.
                least = -np.partition(-near, last, axis=1)[:, last] - ROUNDING
                for i in range(len(near)):
                    rows = np.flatnonzero(near[i] >= least[i])
                    # Summed row by row, equal vectors get equal scores wherever they stand.
                    scores = (held[rows] * asked[a + i]).sum(axis=1)
                    found = sorted((-round(s, DECIMALS), v, s) for s, r in zip(scores.tolist(), rows.tolist()) for v in ids[r])[:count]
                    out["query"] += [names[a + i]] * len(found)
                    out["vec_id"] += [v for _, v, _ in found]
                    out["score"] += [s for _, _, s in found]
        return pa.table(out, pa.schema([("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    return search


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, count: int = NEAREST) -> DataFrame:
    """The ``count`` nearest vectors by cosine for each query, its own row left out.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``queries`` has the ``vec_id`` of some of its
    rows. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; ties go to the smaller
    vec_id, and scores that differ by rounding only are ties.
    Rows without an id and vectors that are null, empty, zero, not finite or of another length
    than most take no part; repeated rows count once. Equal vectors are compared once for all:
    of their ids, only the smallest can be among the nearest.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = embeddings.select("vec_id", vector.alias("vector")).where(F.col("vec_id").isNotNull() & usable).distinct()
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = stored(rows.where(F.size("vector") == (common["size"] if common else 0)), "usable-vectors")

    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("place") <= count + 1)
    points = ranked.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    points = stored(points.withColumn("point", F.col("ids")[0]), "different-vectors")
    sample = points.orderBy(F.xxhash64("point"), "point").limit(SAMPLE).select("vector").toArrow()
    if not sample.num_rows:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    weights, probes = fit_partitions(_matrix(sample.column("vector")))

    def route(batches):
        for batch in batches:
            if batch.num_rows:
                best = _ranked_parts(_unit(_matrix(batch.column("vector"))), weights)[:, :probes]
                yield batch.append_column("parts", pa.array(best.astype(np.int32).tolist(), pa.list_(pa.int32())))

    filed = stored(points.mapInArrow(route, "vector array<double>, ids array<long>, point long, parts array<int>"), "filed-vectors")
    # Queries with equal vectors are asked once, under the vector's smallest id.
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id").join(points.select("vector", "point"), "vector").select("vec_id", "point")
    asked = stored(asked, "queries")
    routed = filed.join(asked.select("point").distinct(), "point").select(F.col("point").alias("query"), F.col("vector").alias("asked"), F.explode("parts").alias("part"))
    held = filed.select(F.col("parts")[0].alias("part"), "point", "ids", "vector")
    # Both sides are cut into blocks, and each block of queries meets each block of vectors of its part.
    blocks = held.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_held"))
    blocks = blocks.join(routed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_asked")), "part")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    block = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    routed = routed.join(blocks, "part").select("part", block("query", "n_asked").alias("q"), every("n_held").alias("h"), "query", "asked")
    held = held.join(blocks, "part").select("part", every("n_asked").alias("q"), block("point", "n_held").alias("h"), "ids", "vector")
    found = routed.groupBy("part", "q", "h").cogroup(held.groupBy("part", "q", "h")).applyInArrow(_search(count + 1), "query long, vec_id long, score double")

    order = [F.round("score", DECIMALS).desc(), F.asc("vec_id")]
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("place") <= count + 1)
    answers = asked.select(F.col("vec_id").alias("query_id"), "point").join(best, F.col("point") == F.col("query")).where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return answers.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)


def nearest_vectors(spark, tables: str) -> DataFrame:
    """Nearest neighbours of every fiftieth vector of the ``embeddings`` table among all its vectors."""
    embeddings = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % QUERY_EVERY == 0))
