"""Licence notices in texts: MinHash bands over overlapping windows retrieve templates, exact shingle containment confirms them.

Notices too short for a shingle are looked up as exact word sequences.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

# Wordings of common licence notices, by SPDX identifier, or by the family's name where the wording leaves the version open.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "GPL": ["under the terms of the GNU General Public License"],
    "LGPL": ["under the terms of the GNU Lesser General Public License", "Licensed under the GNU Lesser General Public License"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "has waived all copyright and related or neighboring rights to"],
    # Both BSD texts begin alike; only what follows their second condition tells them apart.
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "BSD-2-Clause": ["materials provided with the distribution. This software is provided by", "Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": [
        "may be used to endorse or promote products derived from this software without specific prior written permission",
        "Licensed under the BSD 3-Clause License",
    ],
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "All rights reserved": ["All rights reserved"],
}


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def anchor_words(templates: list[list[str]], containment: float) -> list[str]:
    """A few words of which any text must hold one to share enough shingles with a template.

    A template of m shingles matches with at least ``containment * m`` of them, so the
    words need to appear in more than the remaining ones. Each step takes the word that
    serves the most templates, then the longest.
    """
    shingles = [[" ".join(t[i : i + SHINGLE_WORDS]) for i in range(len(t) - SHINGLE_WORDS + 1)] for t in templates]
    words = {w for t in templates for w in t}
    chosen: list[str] = []

    def is_open(template: list[str]) -> bool:
        hit = sum(any(w in s for w in chosen) for s in template)
        return hit <= len(template) - math.ceil(containment * len(template))

    while left := [t for t in shingles if is_open(t)]:
        useful = [w for w in words if w not in chosen and any(w in s and not any(c in s for c in chosen) for t in left for s in t)]
        long_enough = [w for w in useful if len(w) >= 6] or useful
        chosen.append(max(long_enough, key=lambda w: (sum(any(w in s for s in t) for t in left), len(w), w)))
    return chosen


def _shingles(words: Column) -> Column:
    """Hashes of each run of five words; none for fewer words.

    The words are bound to a lambda variable, so they are split once and not for each run.
    """

    def hashed(w: Column) -> Column:
        starts = F.when(F.size(w) >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size(w) - SHINGLE_WORDS + 1))
        return F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(w, i, SHINGLE_WORDS), " ")))

    return F.coalesce(F.element_at(F.transform(F.array(words), hashed), 1), F.expr("array()").cast("array<bigint>"))


def _words_of(column: str) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit("[a-z0-9]+"), F.lit(0))


def _samples(shingles: Column, bands: int) -> Column:
    """One MinHash sample per band; a band is a single sample, which makes a collision likeliest."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda b: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, b))))


def scan_licenses(
    docs: DataFrame,
    notices: dict[str, list[str]] | None = None,
    containment: float = 0.75,
    miss: float = 1e-5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence notices found in whole texts, one row per document and licence.

    Returns ``id_col``, ``license``, ``containment`` (the largest share of a template's
    five-word shingles found in one window) and ``first_word`` (where the first such
    window begins, counted in words from 0). Case and punctuation do not matter.

    For a template of m shingles, windows of 2m - 1 shingles begin every m, so each
    possible place of the notice lies whole in a window. The number of bands follows
    from the least similarity such a window can have, so that a notice is missed with
    probability ``miss`` at most. Only texts that hold a word without which no
    template can match are cut into windows.

    A notice of fewer than five words counts only as that exact word sequence, with a
    containment of 1.

    Null and empty texts give no row; rows that repeat an id are judged together.
    """
    notices = NOTICES if notices is None else notices
    texts = [(name, text, _words(text)) for name, texts in notices.items() for text in texts]
    if not texts or not all(words for _, _, words in texts):
        raise ValueError("a notice needs at least one word")
    given = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    short = [(name, words) for name, _, words in texts if len(words) < SHINGLE_WORDS]
    long = [t for t in texts if len(t[2]) >= SHINGLE_WORDS]
    parts = []
    if short:
        parts.append(_exact_sequences(given, short))
    if long:
        parts.append(_similar_windows(given, long, containment, miss))
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("doc", "license")
        .agg(F.max("containment").alias("containment"), F.min("start").alias("first_word"))
        .withColumnRenamed("doc", id_col)
    )


def _exact_sequences(docs: DataFrame, notices: list[tuple[str, list[str]]]) -> DataFrame:
    """Where each word sequence first stands in a text."""
    possible = "|".join("[^a-zA-Z0-9]+".join(words) for _, words in notices)
    wanted = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(f" {' '.join(words)} ").alias("notice")) for name, words in notices])
    return (
        docs.where(F.lower("text").rlike(possible))
        .select("doc", F.concat(F.lit(" "), F.array_join(_words_of("text"), " "), F.lit(" ")).alias("said"), F.explode(wanted).alias("w"))
        .where(F.contains("said", "w.notice"))
        .select("doc", "w.license", (F.size(F.split(F.expr("substring_index(said, w.notice, 1)"), " ")) - 1).alias("start"), F.lit(1.0).alias("containment"))
    )


def _similar_windows(docs: DataFrame, texts: list[tuple[str, str, list[str]]], containment: float, miss: float) -> DataFrame:
    """Windows that hold enough of a template's shingles."""
    sizes = {m: None for m in sorted({len(words) - SHINGLE_WORDS + 1 for _, _, words in texts})}
    for m in sizes:
        common = math.ceil(containment * m)
        sizes[m] = math.ceil(math.log(miss) / math.log(1 - common / (3 * m - 1 - common))) if m > 1 else 1
    most = max(sizes.values())

    templates = docs.sparkSession.createDataFrame(
        [(name, text, len(words) - SHINGLE_WORDS + 1) for name, text, words in texts], "license string, notice string, size int"
    )
    templates = templates.withColumn("wanted", F.array_distinct(_shingles(_words_of("notice")))).withColumn("samples", _samples(F.col("wanted"), most))
    keys = templates.select("license", "notice", "size", "wanted", F.posexplode("samples").alias("band", "sample"))

    anchors = "|".join(anchor_words([words for _, _, words in texts], containment))
    possible = F.col("text").rlike(f"(?i){anchors}")
    shingled = docs.where(possible).select("doc", _shingles(_words_of("text")).alias("shingles")).where(F.size("shingles") > 0)
    layouts = F.array(*[F.struct(F.lit(m).alias("size"), F.lit(b).alias("bands")) for m, b in sizes.items()])
    # All shingles are hashed once per band; a window's sample is the least hash in its stretch.
    hashed = shingled.select("doc", "shingles", F.explode(F.sequence(F.lit(1), F.lit(most))).alias("band")).withColumn(
        "hashes", F.transform("shingles", lambda h: F.xxhash64(h, F.col("band")))
    )
    least = F.expr("transform(sequence(0, size(hashes) - 1, layout.size), s -> array_min(slice(hashes, s + 1, 2 * layout.size - 1)))")
    sampled = (
        hashed.select("*", F.explode(layouts).alias("layout"))
        .where("band <= layout.bands")
        .select("doc", "shingles", F.col("layout.size").alias("size"), (F.col("band") - 1).alias("band"), least.alias("samples"))
    )
    # The templates are a short list given by the caller, so they reach every task whole.
    retrieved = (
        sampled.join(F.broadcast(keys), ["size", "band"])
        .where(F.array_contains("samples", F.col("sample")))
        .select("doc", "license", "shingles", "wanted", "size", F.posexplode(F.expr("transform(samples, x -> x = sample)")).alias("number", "hit"))
        .where("hit")
        .select("doc", "license", "wanted", (F.col("number") * F.col("size")).alias("start"), F.expr("slice(shingles, number * size + 1, 2 * size - 1)").alias("window"))
    )
    found = F.size(F.array_intersect("window", "wanted")) / F.size("wanted")
    return retrieved.select("doc", "license", "start", found.alias("containment")).where(F.col("containment") >= containment)
