"""Where a regular expression matches in a text, with built-in functions only.

Positions are code points, counted from 0; an end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start:int,end:int,match:string,before:string>>"
SPANS = "array<struct<kind:string,start:int,end:int>>"
CONTEXT_CHARS = 60
BLOCK = 200


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches in order, each with the characters before it.

    The pattern must not match the empty string. A null text gives null.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))

    def add(seen: Column, pair: Column) -> Column:
        first = seen["at"] + F.length(pair["gap"])
        last = first + F.length(pair["match"])
        before = F.substring(pair["gap"], -CONTEXT_CHARS, CONTEXT_CHARS)
        one = F.struct(first.alias("start"), last.alias("end"), pair["match"].alias("match"), before.alias("before"))
        return F.struct(last.alias("at"), F.concat(seen["found"], F.array(one)).alias("found"))

    def add_block(seen: Column, block: Column) -> Column:
        start = F.struct(F.element_at(seen, -1)["at"].alias("at"), F.array().cast(MATCHES).alias("found"))
        return F.concat(seen, F.array(F.aggregate(block, start, add)))

    none = F.array(F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("found")))
    return F.aggregate(in_blocks(pairs), none, add_block, lambda seen: F.flatten(F.transform(seen, lambda block: block["found"])))


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items.

    Adding to an array copies it, so a fold over many items builds short arrays first.
    """
    def cut(items: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size(items), F.lit(0)), F.lit(BLOCK)), lambda i: i < F.size(items))
        return F.when(items.isNotNull(), F.transform(starts, lambda i: F.slice(items, i + 1, BLOCK)))

    # As a lambda's argument, the array is worked out once and not again for each block.
    return F.transform(F.array(items), cut)[0]


def with_tags(text: Column, spans: Column) -> Column:
    """The text with a tag such as ``[EMAIL]`` in place of each span; of spans that overlap, the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def tag_block(seen: Column, block: Column) -> Column:
        at = F.element_at(seen, -1)["at"]
        # The part of the text that the block covers is cut out once, as a lambda's argument.
        part = F.struct(at.alias("at"), F.substring(text, at + 1, F.greatest(F.array_max(F.transform(block, lambda s: s["end"])) - at, F.lit(0))).alias("text"))

        def tag_part(part: Column) -> Column:
            def add(done: Column, span: Column) -> Column:
                kept = F.substring(part["text"], done["at"] - part["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
                pieces = F.concat(done["pieces"], F.array(kept, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
                return F.struct(F.greatest(span["end"], done["at"]).alias("at"), F.when(span["start"] >= done["at"], pieces).otherwise(done["pieces"]).alias("pieces"))

            return F.aggregate(block, F.struct(part["at"].alias("at"), F.array().cast("array<string>").alias("pieces")), add)

        return F.concat(seen, F.transform(F.array(part), tag_part))

    def end(seen: Column) -> Column:
        tagged = F.array_join(F.flatten(F.transform(seen, lambda done: done["pieces"])), "")
        return F.concat(tagged, F.substring(text, F.element_at(seen, -1)["at"] + 1, F.length(text)))

    none = F.array(F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces")))
    return F.aggregate(in_blocks(ordered), none, tag_block, end)


def as_spans(found: Column, kind: str) -> Column:
    """Matches as spans of one kind; null reads as none."""
    spans = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.coalesce(spans.cast(SPANS), F.array().cast(SPANS))


def digest(spans: Column, kinds: list[str], start_first: bool) -> Column:
    """``kind:start:end`` of each span, comma-joined, ordered by start and place of the kind in ``kinds`` or the other way round."""
    def row(span: Column) -> Column:
        place = F.array_position(F.array(*map(F.lit, kinds)), span["kind"])
        order = [span["start"].alias("start"), place.alias("place")]
        return F.struct(*(order if start_first else order[::-1]), span["end"].alias("end"), span["kind"].alias("kind"))

    ordered = F.array_sort(F.transform(spans, row))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
