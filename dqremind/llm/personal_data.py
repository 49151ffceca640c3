"""Finding personal data in documents, by form and by context.

Addresses and numbers of a known form (e-mail, IP, payment card, phone) are found by
regular expressions. They are also the seeds for finding identifiers of unknown form:
the words before a seed make a lexical pattern, patterns and number-like strings form a
graph, and scores pass between the two sides a few times. A pattern that nearly always
stands before personal data then marks the other numbers that it precedes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqremind.llm.rows import join_rows
from dqremind.llm.spans import SPANS, as_spans, count_kind, digest, matches, with_tags
from dqremind.llm.storage import stored

# Each starts where a run of its characters starts, or where the match before it ended.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CONTEXT = "context"
# A string of seven digits or more, with up to two separators between them.
IDENTIFIER = r"(?<![\p{L}0-9])[0-9](?:[\x20().,/-]{0,2}[0-9]){6,}+(?![\p{L}])"
ROUNDS = 3
LEAST_SEEDS = 5
LEAST_SCORE = 0.9


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether 13 to 19 digits pass the Luhn test."""
    backwards = F.reverse(digits)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(backwards, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


_CHECKS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m["match"].rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}$"),
    "card": lambda m: _passes_luhn(_digits(m["match"])),
    "phone": lambda m: F.length(_digits(m["match"])).between(9, 15),
}
# A text without these characters has no match of the kind.
_NEEDS = {"email": "@", "phone": "+"}


def _formed(text: Column) -> Column:
    """Spans of all data of a known form."""
    each = []
    for kind, pattern in FORMS.items():
        found = F.filter(matches(text, pattern), _CHECKS[kind])
        each.append(as_spans(F.when(text.contains(_NEEDS[kind]), found) if kind in _NEEDS else found, kind))
    return F.concat(*each).cast(SPANS)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in each document: ``doc_id``, ``text_key`` (a hash of the text) and ``spans``.

    One row per input row, repeated rows and rows without an id included. A null or empty
    text has no spans. Spans of different kinds may overlap; those of kind ``context`` overlap
    no others. Other columns are ignored.
    """
    narrow = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        _formed(F.col("text")).alias("formed"),
        matches(F.col("text"), IDENTIFIER).alias("numbers"),
    )
    narrow = stored(narrow, "personal-data-by-form")
    words = F.regexp_extract_all(F.lower("number.before"), F.lit(r"\p{L}+"), F.lit(0))
    # A number is a seed if a span of known form overlaps it: the last end among those that start before its own end says so.
    nothing = F.lit(None).cast("int")
    spans = narrow.select("row", F.explode("formed").alias("span")).select("row", F.col("span.start").alias("at"), F.lit(1).alias("turn"), F.col("span.end").alias("until"))
    numbers = narrow.select("row", F.explode("numbers").alias("number")).select("row", F.col("number.end").alias("at"), F.lit(0).alias("turn"), nothing.alias("until"), "number")
    so_far = F.max("until").over(Window.partitionBy("row").orderBy("at", "turn"))
    mentions = numbers.unionByName(spans, allowMissingColumns=True).withColumn("so_far", so_far).where("turn = 0").select(
        "row",
        "number.start",
        "number.end",
        F.sha2(_digits(F.col("number.match")), 256).alias("instance"),
        F.coalesce(F.col("so_far") > F.col("number.start"), F.lit(False)).alias("seed"),
        words.alias("words"),
    )
    # The last word before the number, and the last two.
    last = lambda n: F.when(F.size("words") >= n, F.array_join(F.slice("words", -n, n), " "))
    mentions = mentions.withColumn("pattern", F.explode(F.array_compact(F.array(last(1), last(2))))).drop("words")
    mentions = stored(mentions, "number-mentions")
    trusted = _trusted_patterns(mentions)
    found = (
        mentions.where(~F.col("seed"))
        .join(trusted, "pattern", "left_semi")
        .groupBy("row")
        .agg(F.collect_set(F.struct(F.lit(CONTEXT).alias("kind"), "start", "end")).alias("more"))
    )
    more = F.coalesce(F.col("more").cast(SPANS), F.array().cast(SPANS))
    return narrow.join(found, "row", "left").select("doc_id", "text_key", F.concat("formed", more).alias("spans"))


def _trusted_patterns(mentions: DataFrame) -> DataFrame:
    """Patterns that stand before personal data nearly always, scored over the graph of patterns and numbers."""
    edges = stored(mentions.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "pattern-graph")
    scored = edges.withColumn("belief", F.col("seed").cast("double"))
    for step in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("belief") / (F.count("*") + 1)).alias("score"), F.sum(F.col("seed").cast("long")).alias("seeds")
        )
        if step + 1 < ROUNDS:
            instances = edges.where(~F.col("seed")).join(patterns, "pattern").groupBy("instance").agg(F.avg("score").alias("learned"))
            scored = edges.join(instances, "instance", "left").select(
                "pattern", "instance", "seed", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("learned", F.lit(0.0))).alias("belief")
            )
    return patterns.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("score") >= LEAST_SCORE)).select("pattern")


def redact(documents: DataFrame) -> DataFrame:
    """The documents with a tag such as ``[EMAIL]`` in place of each piece of personal data.

    All columns and rows stay; texts without personal data are untouched.
    """
    found = find_personal_data(documents).where(F.size("spans") > 0).groupBy("doc_id", "text_key").agg(F.first("spans").alias("spans"))
    joined = join_rows(documents, found, "left").select("row", "spans", "row.text")
    tagged = F.when(F.col("spans").isNotNull(), with_tags(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return joined.select(*(tagged.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))


def personal_data_spans(spark, tables: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts by form, a digest of their places, and all spans."""
    forms = list(FORMS)
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    formed = F.filter("spans", lambda s: s["kind"] != CONTEXT)
    return found.select(
        "doc_id",
        *(count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in forms),
        F.sha2(digest(formed, forms, start_first=False), 256).alias("base_sha256"),
        digest(F.col("spans"), [*forms, CONTEXT], start_first=False).alias("spans"),
    )
