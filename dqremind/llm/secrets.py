"""Finding credentials in documents with a trigram index.

Each rule is a regular expression. From it, a Boolean query over trigrams is derived
that every matching text satisfies. The index holds, for each trigram that some query
asks for, the documents with that trigram; intersecting these postings gives the few
rules worth verifying in a document. A rule that implies no trigram, such as a run of
hex digits, is run over every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqremind.llm.spans import SPANS, as_spans, count_kind, digest, matches
from dqremind.llm.storage import stored

MOST_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """A regular expression, and the least length of one of its groups for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


BASE_RULES = [
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
]
# Public formats of keys that services issue.
FORMAT_RULES = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]{36}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]+"),
]

Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """What trigrams a matching text must have, in lower case: all clauses, of each one alternative in full."""
    clauses: Query = []

    def strings(op, arg) -> list[str] | None:
        """Every string that this part can match, if they are few."""
        name = str(op)
        if name == "LITERAL":
            return [chr(arg).lower()]
        if name in ("AT", "ASSERT", "ASSERT_NOT"):
            return [""]
        if name == "IN":
            return sorted({chr(c).lower() for _, c in arg}) if all(str(kind) == "LITERAL" for kind, _ in arg) else None
        if name == "SUBPATTERN":
            return joined(arg[3])
        if name == "BRANCH":
            each = [joined(part) for part in arg[1]]
            return None if None in each else [s for part in each for s in part]
        if name.endswith("REPEAT") and arg[1] == 1:
            once = joined(arg[2])
            return once and (once if arg[0] else ["", *once])
        return None

    def joined(parts) -> list[str] | None:
        out = [""]
        for op, arg in parts:
            more = strings(op, arg)
            if more is None or len(out) * len(more) > MOST_STRINGS:
                return None
            out = [a + b for a in out for b in more]
        return out

    def close(run: list[str]) -> None:
        if all(len(s) >= 3 for s in run):
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
            clauses.append(sorted((s for s in sets if not any(other < s for other in sets)), key=sorted))

    def walk(parts) -> None:
        run = [""]
        for op, arg in parts:
            more = strings(op, arg)
            if more is not None and len(run) * len(more) <= MOST_STRINGS:
                run = [a + b for a in run for b in more]
                continue
            close(run)
            run = [""]
            if str(op) == "SUBPATTERN":
                walk(arg[3])
            elif str(op).endswith("REPEAT") and arg[0]:
                walk(arg[2])
        close(run)

    walk(re._parser.parse(pattern))
    return clauses


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: a row for each document and each of these trigrams that its lower-cased text has."""
    lowered = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.col("lowered").contains(t), F.lit(t)) for t in trigrams)))
    return lowered.select("doc_id", "text_key", F.explode(held).alias("trigram"))


def _holds(query: Query) -> Column:
    has = lambda trigram: F.array_contains("present", trigram)
    return reduce(and_, (reduce(or_, (reduce(and_, map(has, sorted(s))) for s in clause)) for clause in query))


def _long_enough(rule: SecretRule):
    return lambda m: F.length(F.regexp_extract(m["match"], rule.pattern, rule.group)) >= rule.least_length


def find_secrets(documents: DataFrame, rules: list[SecretRule] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """The secrets in each document: ``doc_id`` and ``spans`` (kind, start, end), one row per input row.

    Matches that overlap are all kept if their rules differ. A null or empty text has none;
    repeated rows and rows without an id are each answered. Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for clause in query for s in clause for t in s})
    indexed = [kind for kind, query in queries.items() if query]
    keyed = documents.withColumn("text_key", F.xxhash64("text"))
    if indexed:
        index = stored(postings(documents, trigrams), "trigram-postings")
        worth = (
            index.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
            .agg(F.collect_set("trigram").alias("present"))
            .select("found_id", "found_key", F.array_compact(F.array(*(F.when(_holds(queries[k]), F.lit(k)) for k in indexed))).alias("candidates"))
            .where(F.size("candidates") > 0)
        )
        keyed = keyed.join(worth, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    spans = []
    for rule in rules:
        found = matches(F.col("text"), rule.pattern)
        if rule.least_length > 1:
            found = F.filter(found, _long_enough(rule))
        if queries[rule.kind]:
            found = F.when(F.array_contains("candidates", rule.kind), found)
        spans.append(as_spans(found, rule.kind))
    return keyed.select("doc_id", F.concat(*spans).cast(SPANS).alias("spans"))


def secret_spans(spark, tables: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts of the base kinds, a digest of their places, and all spans."""
    base = [rule.kind for rule in BASE_RULES]
    every = base + [rule.kind for rule in FORMAT_RULES]
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    kept = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id",
        *(count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in base),
        F.sha2(digest(kept, base, start_first=True), 256).alias("base_sha256"),
        digest(F.col("spans"), every, start_first=True).alias("spans"),
    )
