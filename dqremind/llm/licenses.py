"""Finding licence notices in documents by their likeness to templates.

A notice can stand anywhere: within a line, between other sentences or over several lines of
a comment. Texts and templates are taken as lower-case words, and stretches of words are
compared with a template by the Dice coefficient of their sets of word pairs. A coefficient
of at least s is possible only with s / (2 - s) of the template's pairs, so a text without
any of a few long pairs of a template is passed over, and only stretches between two shared
pairs with enough others between them are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DICE = 0.8

# Common short notices, the permission texts of short licences and the openings of long ones, as their stewards publish them.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
    ],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-ND-4.0": [
        "Licensed under CC BY-ND 4.0.",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-ND-4.0": [
        "Licensed under CC BY-NC-ND 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
}


def templates(spark) -> DataFrame:
    """The built-in notices as a table of ``license`` and ``notice``."""
    return spark.createDataFrame([(k, text) for k, texts in NOTICES.items() for text in texts], "license string, notice string")


def _words(text: Column) -> Column:
    return F.split(F.lower(F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))), " ")


def _pairs(words: Column) -> Column:
    """All neighbouring word pairs in order; none in a text of one word."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat(a, F.lit(" "), b))


def find_licenses(documents: DataFrame, notices: DataFrame, least_dice: float = LEAST_DICE) -> DataFrame:
    """Licences that a document gives notice of: ``doc_id``, ``license``, ``dice`` and ``passage``.

    One row for each document and licence, with the passage most like one of its notices. Where
    passages of several licences overlap, only the most alike counts. A passage has at most
    (2 - least_dice) / least_dice times the words of its notice. A null or empty text gives none,
    and neither does a notice of under two words; rows with the same doc_id are answered together.
    Other columns are ignored. ``notices`` (``license``, ``notice``) is a table of templates, small by its nature.
    """
    ratio = least_dice / (2 - least_dice)
    known = notices.select("license", _pairs(_words(F.col("notice"))).alias("order")).where(F.size("order") > 0)
    known = known.select("license", F.array_distinct("order").alias("known"), F.ceil(F.size("order") / F.lit(ratio)).cast("int").alias("longest"))
    known = known.withColumn("least", F.ceil(F.size("known") * F.lit(ratio) - 1e-9).cast("int"))
    # A passage lacks too few of the pairs to lack all of these.
    by_length = F.array_sort("known", lambda a, b: F.length(b) - F.length(a))
    known = known.withColumn("telling", F.slice(by_length, F.lit(1), F.size("known") - F.col("least") + 1))
    every = known.agg(F.collect_list(F.struct(*known.columns)).alias("notices")).select(
        "notices", F.array_distinct(F.flatten("notices.telling")).alias("telling"), F.array_max("notices.longest").alias("widest")
    )

    texts = documents.where("text IS NOT NULL").select("doc_id", "text", _pairs(_words(F.col("text"))).alias("pairs")).crossJoin(F.broadcast(every))
    told = texts.withColumn("told", F.array_intersect("pairs", "telling")).where(F.size("told") > 0)
    # Each word with what follows it, so that a passage reads as in the text.
    pieces = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    likely = F.filter("notices", lambda n: F.arrays_overlap(n["telling"], F.col("told")))
    told = told.select(F.monotonically_increasing_id().alias("row"), "doc_id", "pairs", pieces.alias("pieces"), likely.alias("likely"), "widest")
    met = told.select("row", "doc_id", "widest", "pairs", "pieces", F.explode("likely").alias("n")).select("row", "doc_id", "widest", "pairs", "pieces", "n.*")
    place = ["row", "doc_id", "widest", "license"]
    passages = met.select(*place, "known", "least", "longest", F.explode(_windows()).alias("window"))
    passages = passages.select(*place, "window", _alike_passages(least_dice).alias("alike"))
    passages = passages.select(*place, "window", F.explode(_without_nested("alike")).alias("at"))
    words = F.slice("window.pieces", F.col("at.start"), F.col("at.end") - F.col("at.start") + 2)
    passages = passages.select(
        *place, "at.dice", *[(F.col("window.offset") + F.col(f"at.{c}")).alias(c) for c in ("start", "end")],
        F.rtrim(F.array_join(words, "")).alias("passage"),
    )
    shortness = F.col("start") - F.col("end")
    best = _most_alike(passages).groupBy("doc_id", "license").agg(F.max(F.struct("dice", shortness.alias("shortness"), "passage")).alias("best"))
    return best.select("doc_id", "license", "best.dice", "best.passage")


def _windows() -> Column:
    """Stretches of twice a notice's longest passage, each beginning where the first half of the one before ends.

    A passage that starts in the first half of a stretch ends within it. Only stretches with enough of the notice's pairs are cut out.
    """
    length = 2 * F.col("longest")
    offsets = F.filter(
        F.sequence(F.lit(0), F.size("pairs"), F.col("longest")),
        lambda offset: F.size(F.array_intersect(F.slice("pairs", offset + 1, length), "known")) >= F.col("least"),
    )
    return F.transform(
        offsets,
        lambda offset: F.struct(
            offset.alias("offset"), F.slice("pairs", offset + 1, length).alias("pairs"), F.slice("pieces", offset + 1, length + 1).alias("pieces")
        ),
    )


def _alike_passages(least_dice: float) -> Column:
    """For each start in the first half of ``window``, the passage most like the notice, if it is alike enough.

    Counts grow with the passage's end: a pair is new to it if it last occurred before the start.
    """
    pairs = F.col("window.pairs")

    def item(pair: Column, i: Column) -> Column:
        back = F.array_position(F.reverse(F.slice(pairs, F.lit(1), i)), pair).cast("int")
        before = F.when(back > 0, i + 1 - back).otherwise(0)  # where the same pair was last; 0 if nowhere
        return F.struct((i + 1).alias("at"), before.alias("before"), F.array_contains("known", pair).cast("int").alias("known"))

    def from_start(items: Column, start: Column) -> Column:
        def add(seen: Column, item: Column) -> Column:
            is_new = item["before"] < start
            held = F.when(is_new, seen["held"] + 1).otherwise(seen["held"])
            shared = F.when(is_new, seen["shared"] + item["known"]).otherwise(seen["shared"])
            here = F.struct((2 * shared / (held + F.size("known"))).alias("dice"), (-item["at"]).alias("back"))
            best = F.greatest(seen["best"], F.when(item["known"] == 1, here))
            return F.struct(held.alias("held"), shared.alias("shared"), best.alias("best"))

        none = F.struct(F.lit(0).alias("held"), F.lit(0).alias("shared"), F.struct(F.lit(0.0).alias("dice"), F.lit(0).alias("back")).alias("best"))
        found = lambda seen: F.struct(seen["best"]["dice"].alias("dice"), start.alias("start"), (-seen["best"]["back"]).alias("end"))
        return F.aggregate(F.slice(items, start, F.col("longest")), none, add, found)

    def all_starts(items: Column) -> Column:
        starts = F.filter(F.slice(items, F.lit(1), F.col("longest")), lambda item: item["known"] == 1)
        return F.filter(F.transform(starts, lambda item: from_start(items, item["at"])), lambda at: at["dice"] >= least_dice)

    # As a lambda's argument, the items are worked out once and not again for each start.
    return F.transform(F.array(F.transform(pairs, item)), all_starts)[0]


def _without_nested(passages: str) -> Column:
    """The passages but for those that lie within a more alike one, or around it."""
    def beats(a: Column, b: Column) -> Column:
        nested = ((a["start"] <= b["start"]) & (a["end"] >= b["end"])) | ((a["start"] >= b["start"]) & (a["end"] <= b["end"]))
        shorter = (a["dice"] == b["dice"]) & (a["end"] - a["start"] < b["end"] - b["start"])
        return nested & ((a["dice"] > b["dice"]) | shorter)

    return F.filter(passages, lambda b: ~F.exists(passages, lambda a: beats(a, b)))


def _most_alike(passages: DataFrame) -> DataFrame:
    """The passages that overlap no more alike one of another licence.

    A text is cut into blocks as long as the longest possible passage (``widest``). A passage is
    judged in the block where it starts; all that can overlap it there are sent to that block too.
    """
    first, last = (F.floor(F.col(c) / F.col("widest")).cast("int") for c in ("start", "end"))
    sent = passages.withColumn("home", first).withColumn("block", F.explode(F.sequence(first - 1, last)))
    mine = F.col("block") == F.col("home")
    text = F.when(mine, F.col("passage")).alias("passage")
    one = F.struct((-F.col("dice")).alias("unlike"), "license", "dice", "start", "end", mine.alias("mine"), text)
    blocks = sent.groupBy("row", "doc_id", "block").agg(F.array_sort(F.collect_list(one)).alias("all"))

    def beaten(a: Column) -> Column:
        def beats(b: Column) -> Column:
            return (b["dice"] > a["dice"]) & (b["license"] != a["license"]) & (b["start"] <= a["end"]) & (b["end"] >= a["start"])

        return (F.get("all", F.lit(0))["dice"] > a["dice"]) & F.exists("all", beats)

    return blocks.select("doc_id", F.explode(F.filter("all", lambda a: a["mine"] & ~beaten(a))).alias("one")).select("doc_id", "one.*")


def licensed_passages(spark, tables: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return find_licenses(spark.read.parquet(f"{tables}/documents.parquet"), templates(spark))
