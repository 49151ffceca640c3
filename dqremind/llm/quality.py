"""Judging documents by their text and by the sites they come from.

A classifier learned from labelled documents gives each text its evidence of being toxic
or of low quality. Sites (say host, then host and path) have rates of their own, estimated
from the evidence of all their documents and drawn towards the level above the more, the
fewer documents they have; how strongly is itself learned from how much sites differ. A
document's probability combines its own evidence with the rate of its site.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqremind.llm.rows import join_rows
from dqremind.llm.storage import stored
from dqremind.llm.words import Words, slices, text_bytes, words_of

SAMPLE = 12000
# A missed flaw costs more than a lost document, so less than even odds are enough.
REJECT_AT = 1 / 3
SLOTS = 1 << 18
MOST_FEATURES = 1500
LEAST_EVIDENCE = 12.0
BEGINNINGS = (4, 5, 6, 7)
LEAST_CHARS = 200
FLAWS = ("toxic", "poor")

_UPPER, _LETTER, _SYMBOL, _DIGIT, _SPACE = range(1, 6)
_CLASS = np.full(256, _SYMBOL, dtype=np.uint8)
_CLASS[65:91], _CLASS[97:123], _CLASS[128:], _CLASS[48:58] = _UPPER, _LETTER, _LETTER, _DIGIT
_CLASS[[9, 10, 13, 32]] = _SPACE


def _per_text(held: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(held)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of each feature: words and their beginnings, pairs of symbols, and shares of kinds of characters and of repeated words."""
    words: Words = words_of(column)
    raw, bounds = text_bytes(column)

    def levels(part: np.ndarray, whole: np.ndarray, texts: np.ndarray, kind: int) -> None:
        level = np.minimum(20 * part[texts] // whole[texts], 19).astype(np.uint64)
        owner.append(texts)
        slot.append((np.uint64(1000 * kind) + level) * np.uint64(40503) % np.uint64(SLOTS))

    owner, slot = [words.text_of_word()], [(words.hashes >> np.uint64(20)) & np.uint64(SLOTS - 1)]
    size = words.ends - words.starts
    for n in BEGINNINGS:
        long = np.flatnonzero(size > n)
        owner.append(owner[0][long])
        slot.append((words.ranges(words.starts[long], words.starts[long] + n) * np.uint64(2 * n + 1)) >> np.uint64(46))
    kinds = _CLASS[raw]
    if len(raw):
        # Two symbols in a row, such as "!!".
        pair = np.flatnonzero((kinds[1:] == _SYMBOL) & (kinds[:-1] == _SYMBOL))
        owner.append(np.searchsorted(bounds, pair, side="right") - 1)
        slot.append((raw[pair].astype(np.uint64) * np.uint64(256) + raw[pair + 1]) * np.uint64(2654435761) % np.uint64(SLOTS))
    # Shares in steps of a twentieth, of texts long enough to have any.
    chars, counts = np.diff(bounds), np.diff(words.bounds)
    for kind in range(_UPPER, _SPACE + 1):
        levels(_per_text(kinds == kind, bounds), chars, np.flatnonzero(chars >= LEAST_CHARS), kind)
    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    levels(_per_text(again, words.bounds), counts, np.flatnonzero(counts >= LEAST_CHARS // 10), 0)
    return np.concatenate(owner), np.concatenate(slot).astype(np.int64)


def _packed_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        owner, slot = _features(batch.column("text"))
        both = np.unique(owner * SLOTS + slot)
        edges = np.searchsorted(both, np.arange(batch.num_rows + 1) * SLOTS)
        packed = [(both[a:b] % SLOTS).astype(np.int32).tobytes() for a, b in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("poor"), pa.array(packed, pa.binary())], names=["toxic", "poor", "features"])


def _learn(features: list[np.ndarray], flawed: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of all slots, and the intercept, of a logistic regression on the slots that tell most."""
    weights, n, bad = np.zeros(SLOTS), len(flawed), int(flawed.sum())
    if not bad or bad == n:
        return weights, float(np.log((bad + 0.5) / (n - bad + 0.5)))
    owner, slot = np.repeat(np.arange(n), [len(f) for f in features]), np.concatenate(features)
    seen = np.bincount(slot, minlength=SLOTS).astype(float)
    with_flaw = np.bincount(slot, weights=flawed[owner].astype(float), minlength=SLOTS)
    # The likelihood ratio of "depends on this feature" against "doesn't".
    evidence = np.zeros(SLOTS)
    for part, whole in ((with_flaw, bad), (seen - with_flaw, n - bad)):
        for count, expected in ((part, seen * whole / n), (whole - part, (n - seen) * whole / n)):
            evidence += 2 * np.where(count > 0, count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9)), 0)
    chosen = np.argsort(-evidence, kind="stable")[:MOST_FEATURES]
    chosen = chosen[evidence[chosen] >= LEAST_EVIDENCE]
    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(len(chosen))
    matrix = np.zeros((n, len(chosen) + 1), dtype=np.float32)
    matrix[:, -1] = 1
    known = place[slot] >= 0
    matrix[owner[known], place[slot[known]]] = 1
    found, first, second = np.zeros(len(chosen) + 1, dtype=np.float32), 0.0, 0.0
    for step in range(1, 401):
        wrong = 1 / (1 + np.exp(-np.clip(matrix @ found, -30, 30))) - flawed
        wrong = wrong.astype(np.float32)
        slope = matrix.T @ wrong / n + 2e-4 * found * (np.arange(len(found)) < len(chosen))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
        found = (found - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    weights[chosen] = found[:-1]
    return weights, float(found[-1])


def _score(model: dict[str, tuple[np.ndarray, float]]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.any([w != 0 for w, _ in model.values()], axis=0)
        for batch in slices(batches):
            owner, slot = _features(batch.column("text"))
            known = used[slot]
            both = np.unique(owner[known] * SLOTS + slot[known])
            out = [batch.column(c) for c in batch.schema.names if c != "text"]
            for weights, start in model.values():
                out.append(pa.array(start + np.bincount(both // SLOTS, weights=weights[both % SLOTS], minlength=batch.num_rows)))
            yield pa.RecordBatch.from_arrays(out, names=[c for c in batch.schema.names if c != "text"] + list(model))

    return score


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def judge(documents: DataFrame, labels: DataFrame, site_levels: list[str]) -> DataFrame:
    """How likely each document is toxic or of poor quality.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1); up to SAMPLE labelled documents
    teach the classifier. ``site_levels`` names the columns of ``documents`` that make a site, widest
    first, such as host and path. Returns one row per input row: ``doc_id``, ``text_key`` (a hash of
    the text), ``p_toxic``, ``p_poor`` and ``keep`` (both under REJECT_AT). A null or empty text has no
    evidence of its own. A null in a site column is a site like any other. Without labels, nothing
    is rejected. Other columns are ignored.
    """
    known = labels.where("quality IS NOT NULL AND toxic IS NOT NULL").groupBy(F.col("doc_id").alias("known_id"))
    known = known.agg((F.max("toxic") > 0).alias("toxic"), (F.min("quality") < 1).alias("poor"))
    ids = documents.select("doc_id").join(known, F.col("doc_id") == F.col("known_id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    taught = documents.select(F.col("doc_id").alias("its_id"), "text").join(ids.dropDuplicates(["doc_id"]), F.col("its_id") == F.col("doc_id"))
    sample = taught.select("toxic", "poor", "text").mapInArrow(_packed_features, "toxic boolean, poor boolean, features binary").toArrow()
    features = [np.frombuffer(f, np.int32) for f in sample.column("features").to_pylist()]
    model = {flaw: _learn(features, sample.column(flaw).to_numpy()) if features else (np.zeros(SLOTS), -5.0) for flaw in FLAWS}

    levels = [f"level{i}" for i in range(len(site_levels))]
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in zip(site_levels, levels)), "text")
    kept = ", ".join(["doc_id long", "text_key long", *(f"{a} string" for a in levels), *(f"{f} double" for f in FLAWS)])
    scored = stored(texts.mapInArrow(_score(model), kept), "document-evidence")
    chance = {f: 1 / (1 + F.exp(-F.col(f))) for f in FLAWS}
    means = scored.agg(*(F.avg(chance[f]).alias(f) for f in FLAWS)).first()
    overall = {f: min(max(means[f] or 0.01, 1e-4), 1 - 1e-4) for f in FLAWS}
    start, above = [F.lit(overall[f]).alias(f"up_{f}") for f in FLAWS], None
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        sites = scored.groupBy(*keys).agg(F.count("*").alias("n"), *(F.sum(chance[f]).alias(f"sum_{f}") for f in FLAWS))
        sites = stored(sites.join(above, keys[:-1]) if above is not None else sites.select("*", *start), "site-sums")
        strength = {f: _prior_strength(sites, f) for f in FLAWS}
        rates = [((F.col(f"sum_{f}") + strength[f] * F.col(f"up_{f}")) / (F.col("n") + strength[f])).alias(f"up_{f}") for f in FLAWS]
        above = sites.select(*keys, *rates)
    scored = scored.join(above, levels) if above is not None else scored.select("*", *start)
    bounded = lambda f: F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), F.col(f"up_{f}")))
    combined = {f: 1 / (1 + F.exp(-(F.col(f) + _odds(bounded(f)) - _odds(F.lit(overall[f]))))) for f in FLAWS}
    judged = scored.select("doc_id", "text_key", *(combined[f].alias(f"p_{f}") for f in FLAWS))
    return judged.withColumn("keep", (F.col("p_toxic") < REJECT_AT) & (F.col("p_poor") < REJECT_AT))


def _prior_strength(sites: DataFrame, flaw: str) -> float:
    """How many documents the level above counts for, from how far sites stray from it beyond chance."""
    mean, up, n = F.col(f"sum_{flaw}") / F.col("n"), F.col(f"up_{flaw}"), F.col("n")
    found = sites.agg(F.sum(n * (mean - up) ** 2).alias("strayed"), F.sum(up * (1 - up)).alias("by_chance"), F.sum(n).alias("n"), F.sum(n * up * (1 - up)).alias("most")).first()
    if not found["n"]:
        return 1.0
    between = max(found["strayed"] - found["by_chance"], 1e-9)
    return float(min(max(found["most"] / between, 1.0), 1e6))


def without_rejected(documents: DataFrame, labels: DataFrame, site_levels: list[str]) -> DataFrame:
    """The documents that are neither toxic nor poor, with all columns."""
    rejected = judge(documents, labels, site_levels).where(~F.col("keep")).select("doc_id", "text_key").distinct()
    return join_rows(documents, rejected, "left_anti").select("row.*")


def document_quality(spark, tables: str) -> DataFrame:
    """Quality of the ``documents`` table; a site is a source, and within it a language."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return judge(documents, spark.read.parquet(f"{tables}/labels.parquet"), ["source", "lang"]).drop("text_key")
