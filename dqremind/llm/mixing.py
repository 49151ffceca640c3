"""Mixing documents so that the token totals of domains match target weights.

A classifier learned from labelled rows says how likely a document belongs to each domain.
Each document then gets a rate, the number of times it should be used, such that the
expected tokens of the domains have the wanted shares. No rate is under one, so a mix never
loses a document; scarce domains are repeated instead. The rates start at one and follow
the projected gradient of a least-squares problem: each step sums up the domains' totals
over all documents and moves every rate by the document's share in what is missing.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqremind.llm.rows import join_rows
from dqremind.llm.storage import stored

SAMPLE = 4000
MARKERS = 8
STEPS = 25
TOLERANCE = 1e-3
# Shares of tokens in a corpus of mostly English text with room for its neighbours.
LANGUAGE_TARGETS = {"de": 0.2, "en": 0.4, "es": 0.2, "fr": 0.2}


def _has(marker: str) -> Column:
    return F.col("lowered").contains(f" {marker} ")


def _lowered(text: Column) -> Column:
    return F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" "))


def _learn(labelled: DataFrame) -> tuple[list[str], list[str], np.ndarray, np.ndarray]:
    """Domains, marker words, and a naive Bayes classifier on which markers a text has.

    ``labelled`` has ``domain`` and ``text`` and a bounded number of rows.
    """
    docs = labelled.select("domain", _lowered(F.col("text")).alias("lowered"))
    totals = {r["domain"]: r["count"] for r in docs.groupBy("domain").count().collect()}
    domains = sorted(totals)
    words = docs.select("domain", F.explode(F.array_distinct(F.split("lowered", r"\s+"))).alias("word")).where(F.col("word").rlike(r"^\p{L}{2,20}$"))
    seen = words.groupBy("word").pivot("domain", domains).agg(F.count("word")).fillna(0) if domains else None
    markers: list[str] = []
    for domain in domains:
        # The words whose share of this domain's documents most exceeds their share of the others'.
        rest = max(1, sum(totals.values()) - totals[domain])
        others = reduce(lambda a, b: a + b, (F.col(f"`{d}`") for d in domains if d != domain), F.lit(0))
        lead = F.col(f"`{domain}`") / totals[domain] - others / rest
        markers += [r["word"] for r in seen.orderBy(F.desc(lead), "word").limit(MARKERS).collect()]
    markers = sorted(set(markers))
    if not markers:
        return domains, [], np.zeros((0, len(domains))), np.zeros(len(domains))
    held = {r["domain"]: r for r in docs.groupBy("domain").agg(*(F.sum(_has(m).cast("int")).alias(f"m{i}") for i, m in enumerate(markers))).collect()}
    share = np.array([[(held[d][f"m{i}"] + 0.5) / (totals[d] + 1) for d in domains] for i in range(len(markers))])
    prior = np.log([totals[d] / sum(totals.values()) for d in domains]) + np.log(1 - share).sum(axis=0)
    return domains, markers, np.log(share) - np.log(1 - share), prior


def domain_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """How often to use each document so that the domains' expected tokens match the targets.

    ``labelled`` (``domain``, ``text``) teaches the classifier; it should be a bounded sample.
    Returns one row per input row: ``doc_id``, ``text_key`` (a hash of the text), ``n_tokens``,
    ``domains`` (probability of each), ``rate`` and ``copies``, the rate as a whole number that
    is right on average. Both are at least one: the total is as large as the targets need for
    that. Domains that are learned but not targeted keep their present share, and the others
    divide the rest by their targets, which must be positive. A target without documents can't
    be met and is left out. Other columns are ignored.
    """
    if any(share <= 0 for share in targets.values()):
        raise ValueError("Targets must be positive; filter the documents to leave out a domain.")
    domains, markers, weights, prior = _learn(labelled)
    kinds = range(len(domains))
    lowered = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens"), _lowered(F.col("text")).alias("lowered")
    )
    flags = lowered.select("doc_id", "text_key", "n_tokens", *(_has(m).cast("double").alias(f"m{i}") for i, m in enumerate(markers)))
    # Held against the likeliest domain, the exponents stay in range.
    score = lambda k: reduce(lambda a, b: a + b, (F.col(f"m{i}") * float(weights[i, k]) for i in range(len(markers))), F.lit(float(prior[k])))
    scored = flags.select("doc_id", "text_key", "n_tokens", *(score(k).alias(f"s{k}") for k in kinds))
    best = F.greatest(*(F.col(f"s{k}") for k in kinds)) if len(domains) > 1 else F.col("s0") if domains else F.lit(0.0)
    likely = scored.select("doc_id", "text_key", "n_tokens", *(F.exp(F.col(f"s{k}") - best).alias(f"e{k}") for k in kinds))
    total = reduce(lambda a, b: a + b, (F.col(f"e{k}") for k in kinds), F.lit(0.0))
    docs = stored(likely.select("doc_id", "text_key", "n_tokens", *((F.col(f"e{k}") / total).alias(f"p{k}") for k in kinds)), "domain-posteriors")
    rate = _fit(docs, domains, targets)
    named = F.map_from_arrays(F.array(*map(F.lit, domains)).cast("array<string>"), F.array(*(F.col(f"p{k}") for k in kinds)).cast("array<double>"))
    whole = F.floor("rate")
    chance = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(1 << 20)) / float(1 << 20)
    rated = docs.select("doc_id", "text_key", "n_tokens", named.alias("domains"), rate.alias("rate"))
    return rated.withColumn("copies", (whole + (chance < F.col("rate") - whole).cast("int")).cast("int"))


def with_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """All documents, with all columns and their ``rate`` and ``copies``.

    Columns of these names that the documents already have are replaced.
    """
    rated = domain_rates(documents, labelled, targets).groupBy("doc_id", "text_key").agg(F.first("rate").alias("rate"), F.first("copies").alias("copies"))
    others = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("rate", "copies")]
    return join_rows(documents, rated, "inner").select(*others, "rate", "copies")


def _fit(docs: DataFrame, domains: list[str], targets: dict[str, float]) -> Column:
    """The rate of a document as an expression of its domain probabilities."""
    if not domains:
        return F.lit(1.0)
    kinds = range(len(domains))
    part = lambda k: F.col(f"p{k}") * F.col("n_tokens")
    likeliest = F.array_position(F.array(*(F.col(f"p{k}") for k in kinds)), F.array_max(F.array(*(F.col(f"p{k}") for k in kinds))))
    sums = docs.withColumn("top", likeliest).agg(
        F.sum("n_tokens").alias("n"),
        *(F.sum(part(k) * F.col(f"p{j}")).alias(f"m{k}_{j}") for k in kinds for j in kinds),
        *(F.sum(F.when(F.col("top") == k + 1, part(j)).otherwise(0.0)).alias(f"g{k}_{j}") for k in kinds for j in kinds),
    ).first()
    if not sums["n"]:
        return F.lit(1.0)
    table = lambda name: np.array([[sums[f"{name}{k}_{j}"] for j in kinds] for k in kinds]) / sums["n"]
    spread = table("m")
    now = spread.sum(axis=1)
    wanted, reachable = _wanted(now, np.array([targets.get(d, 0.0) for d in domains]), table("g"))
    if not wanted.any():
        return F.lit(1.0)
    # Distances are measured relative to the domains' spread; a step of one then can't overshoot.
    scale = np.linalg.pinv(spread, rcond=1e-6, hermitian=True)
    rate = F.lit(1.0)
    for _ in range(STEPS):
        if reachable:  # A domain that already has more can't shrink, so the total grows with it.
            wanted = wanted * max(1.0, *(now[wanted > 0] / wanted[wanted > 0]))
        missing = wanted - now
        if np.abs(missing).max() < TOLERANCE:
            break
        move = reduce(lambda a, b: a + b, (F.col(f"p{k}") * float(x) for k, x in enumerate(scale @ missing)))
        rate = F.greatest(F.lit(1.0), rate + move)
        found = docs.select("*", rate.alias("rate")).agg(*(F.sum(part(k) * F.col("rate")).alias(f"t{k}") for k in kinds)).first()
        now = np.array([found[f"t{k}"] for k in kinds]) / sums["n"]
    return rate


def _wanted(now: np.ndarray, targets: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, bool]:
    """The totals that the domains should get, relative to all present tokens, and whether rates of one or more reach them.

    All totals are zero if there is no target to meet. ``groups`` has a row for the documents
    likeliest of each domain, with their tokens by domain.
    """
    there = now > 1e-9
    aimed = there & (targets > 0)
    if not aimed.any():
        return np.zeros(len(now)), False
    shares = np.where(aimed, targets / targets[aimed].sum() * now[aimed].sum(), np.where(there, now, 0.0))
    # One rate for each group would meet the shares; scaled so that the least of these is one, they set the total.
    filled = groups.sum(axis=1) > 0
    rates = np.linalg.lstsq(groups[filled].T, shares, rcond=1e-9)[0]
    if rates.min() > 0 and np.allclose(groups[filled].T @ rates, shares, atol=TOLERANCE / 10):
        return shares / rates.min(), True
    # Domains that overlap this much come as near to their shares as rates of one or more allow.
    return shares * max(now[there] / shares[there]), False


def labelled_languages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of texts with their language, from documents that reviewers labelled as good."""
    good = labels.where("quality = 1 AND toxic = 0").select(F.col("doc_id").alias("good_id")).distinct()
    rows = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", F.col("lang").alias("domain"), "text")
    sample = rows.select("doc_id").join(good, F.col("doc_id") == F.col("good_id")).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    return stored(rows.join(sample.distinct(), "doc_id", "left_semi").select("domain", "text"), "labelled-texts")


def mixing_rates(spark, tables: str) -> DataFrame:
    """Rates that bring the languages of the ``documents`` table to their target shares."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return domain_rates(documents, labelled_languages(documents, labels), LANGUAGE_TARGETS).drop("text_key")
