"""License scan: which license notices stand in each text.

Texts and notices are compared by runs of five words (lower case, letters and digits).
Each text is covered by overlapping windows, sized to the notices: for notices of at
most 2**c runs, windows of 2**(c+1) that start at every 2**c-th word, so that one
window holds the whole notice and shares a quarter of its runs with it or more. MinHash
with ``BANDS`` bands of one row then retrieves the notice with a probability of at
least 1 - 0.75**BANDS. The share of the notice's runs that the window really holds decides.

A band can only match through a run that a notice has, so windows without one aren't hashed. Texts
without any of the notices' telling words can't hold enough runs of one and aren't split at all.

Notices of different licenses or versions can share most of their words. Where the places of two
matches overlap, only the better one counts.

Only DataFrame functions are used. Null and empty texts hold no notice.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 32

# Notices by which texts and source files commonly name their license.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]


def notices(spark: SparkSession) -> DataFrame:
    """(license, notice) of the notices above."""
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, text in NOTICES))
    return spark.range(1).select(F.inline(rows))


def _words(text: str) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _runs(words: str) -> Column:
    """Hashes of the runs of five words, in order."""
    return F.transform(_starts(words), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))


def _starts(words: str) -> Column:
    n = F.size(words) - SHINGLE_WORDS + 1
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def _once(value: Column) -> Column:
    """The value as a generated row, so that filters after it don't compute it anew for each use."""
    return F.explode(F.array(value))


def _signature(runs: Column) -> Column:
    """Band number and least run after each of ``BANDS`` reorderings of the hash space."""
    rng = random.Random(20240229)
    least = lambda mask: F.array_min(F.transform(runs, lambda x: x.bitwiseXOR(F.lit(mask))))
    return F.array(*(F.struct(F.lit(k).alias("band"), least(rng.getrandbits(64) - (1 << 63)).alias("least")) for k in range(BANDS)))


def _telling_words(words: list[str], runs: list[int], containment: float) -> set[str]:
    """Words of a notice of which any text that holds enough of it has at least one.

    Such a text lacks fewer runs than the chosen words stand in. Long words come first, as they are rare.
    """
    chosen, covered = set(), set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if len(covered) > (1 - containment) * len(set(runs)) + 1e-9:
            break
        chosen.add(word)
        covered |= {r for k, r in enumerate(runs) if word in words[k:k + SHINGLE_WORDS]}
    return chosen


def scan(docs: DataFrame, templates: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, license, containment, first_word) for each license found in a document.

    ``templates`` (license, notice) is a list for people to keep; notices of fewer than
    five words are passed over. ``containment`` is the best of the license's notices, and
    ``first_word`` where its window begins.
    """
    known = (templates.withColumn("words", _words("notice")).withColumn("in_order", _runs("words"))
             .where(F.size("in_order") > 0).withColumn("runs", F.array_distinct("in_order"))
             .withColumn("level", F.ceil(F.log2(F.size("runs"))).cast("int")))
    kept = known.select("words", "in_order", "level").collect()
    hashes, levels = sorted({h for r in kept for h in r.in_order}), sorted({r.level for r in kept})
    telling = sorted({w for r in kept for w in _telling_words(r.words, r.in_order, containment)}) or [r"\b\B"]
    found = lambda i: F.xxhash64(F.slice("words", i, SHINGLE_WORDS)).isin(hashes)
    around = F.array_distinct(F.flatten(F.transform(F.col("hits"), lambda i: F.flatten(F.array(
        F.array().cast("array<struct<level:int,start:int>>"),
        *(F.array(*(F.struct(F.lit(c).alias("level"), ((F.floor((i - 1) / 2 ** c).cast("int") - back) * 2 ** c).alias("start"))
                    for back in (0, 1))) for c in levels))))))
    windows = (docs.where(F.lower("text").rlike("|".join(telling))).select("doc_id", _once(_words("text")).alias("words"))
               .select("doc_id", "words", _once(F.filter(_starts("words"), found)).alias("hits")).where(F.size("hits") > 0)
               .select("doc_id", "hits", _once(_runs("words")).alias("all"))
               .select("doc_id", "all", F.explode(around).alias("window"))
               .where("window.start >= 0")
               .select("doc_id", "window.level", "window.start",
                       F.slice("all", F.col("window.start") + 1, F.pow(F.lit(2), F.col("window.level") + 1).cast("int")).alias("own")))
    bands = known.select("license", "runs", "level", F.explode(_signature(F.col("runs"))).alias("band"))
    share = F.size(F.array_intersect("own", "runs")) / F.size("runs")
    best = F.max_by(F.struct("license", "containment", "start", (F.col("start") + F.size("own")).alias("end")), F.struct("containment", -F.col("start")))
    found = (windows.select("*", F.explode(_signature(F.col("own"))).alias("band"))
             .join(F.broadcast(bands), ["level", "band"])
             .withColumn("containment", share).where(F.col("containment") >= containment)
             .groupBy("doc_id", "license").agg(best.alias("match"))
             .groupBy("doc_id").agg(F.collect_list("match").alias("matches")))  # one for each license at most
    beaten = lambda m: F.exists("matches", lambda o: (o["containment"] > m["containment"]) & (o["start"] < m["end"]) & (m["start"] < o["end"]))
    return (found.select("doc_id", F.inline(F.filter("matches", lambda m: ~beaten(m))))
            .select("doc_id", "license", "containment", F.col("start").alias("first_word")))
