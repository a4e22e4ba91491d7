"""Licence notices in documents, found by MinHash and verified by containment.

Texts are cut into windows of nine words that start every five words, so that
each shingle of five words lies in one window. Templates are cut at every offset,
with partial windows at their ends, and so contain whatever a text window can hold
of them. Every window has one minimum for each of ``BANDS`` hash functions; a text
window retrieves the templates with which it shares one. Whole interior windows
always collide. The hardest case, a notice of a single shingle in a window of
five, is found with a probability of 1 - (4/5)^BANDS = 99.5 %. Shingles of the
retrieved templates are then looked up in the words around the window.

Everything is a DataFrame expression; the templates are a table of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.tables import let, row_key, stored

SHINGLE = 5
MIN_CONTAINED = 0.8
BANDS = 24
# Up to this many bands of templates (20 bytes each) go to every executor; more are joined by shuffling the windows.
BROADCAST_BANDS = 1_000_000

# Notices by SPDX identifier, as authors put them into their texts.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    # The opening is common to all BSD licences; what follows the second condition tells them apart.
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "materials provided with the distribution. This software is provided by the copyright holders and contributors"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0-only", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
]
for _id, _name, _version in [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]:
    NOTICES += [
        (f"{_id}-only", f"This work is licensed under the GNU {_name} Public License, version {_version}."),
        (f"{_id}-or-later", f"This work is licensed under the GNU {_name} Public License, version {_version} or later."),
        (f"{_id}-or-later", f"under the terms of the GNU {_name} Public License as published by the Free Software Foundation, either version {_version} of the License, or any later version"),
    ]
for _id, _name in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version, _scope in (("3.0", "Unported"), ("4.0", "International")):
        _long = _name.replace("NoDerivatives", "NoDerivs") if _version == "3.0" else _name
        NOTICES += [
            (f"CC-{_id}-{_version}", f"Licensed under a Creative Commons {_long} {_version} {_scope} License."),
            (f"CC-{_id}-{_version}", f"Licensed under CC {_id} {_version}."),
        ]
# Identifier lines of source files; those of MIT and ISC are shorter than a shingle.
NOTICES += [(_id, f"SPDX-License-Identifier: {_id}") for _id in dict.fromkeys(name for name, _ in NOTICES) if "-" in _id]


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates: license, notice."""
    return spark.createDataFrame(NOTICES, "license string, notice string")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), "")


def _hashes(words: Column) -> Column:
    """Hashes of all shingles."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda i: _shingle(words, i))


def _shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + j) for j in range(SHINGLE)])


def _banded(windows: DataFrame) -> DataFrame:
    """One row for each window and band; the window column holds up to five shingle hashes."""
    rows = windows.withColumn("band_no", F.explode(F.array(*[F.lit(k) for k in range(BANDS)])))
    hashes = [F.col(f"window.s{j}") for j in range(SHINGLE)]
    return rows.withColumn("band", F.least(*[F.when(h.isNotNull(), F.xxhash64("band_no", h)) for h in hashes])).drop("window", "band_no")


def scan_licenses(docs: DataFrame, templates: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences whose notice stands in a document, wholly or to at least 80 % of its shingles.

    ``templates`` has the columns license and notice; notices of fewer than five
    words are too unspecific and never found. Where several match the same words, only
    the best match counts: the highest containment, then the longest notice. Returns (doc_id, license,
    containment, at_word), one row for each document and licence: the best
    containment and the word (from 0) around which it was found. Repeated rows of
    ``docs`` are one document; null and empty texts give none.
    """
    known = stored(templates.select("license", _words(F.col("notice")).alias("words")).where(F.size("words") >= SHINGLE)
                   .distinct().withColumn("template", F.xxhash64("license", "words")), "templates")
    parts = known.select("template", _hashes(F.col("words")).alias("hashes"))
    offsets = F.sequence(F.lit(1 - SHINGLE), F.size("hashes") - 1)
    parts = parts.select("template", "hashes", F.explode(offsets).alias("at"))
    inside = [F.when(F.col("at") + j >= 0, F.get("hashes", F.col("at") + j)).alias(f"s{j}") for j in range(SHINGLE)]
    template_bands = stored(_banded(parts.select("template", F.struct(*inside).alias("window"))).distinct(), "template-bands")
    if template_bands.count() <= BROADCAST_BANDS:
        template_bands = F.broadcast(template_bands)

    def windows(words: Column) -> Column:
        starts = F.when(F.size(words) >= SHINGLE, F.sequence(F.lit(0), F.size(words) - SHINGLE, F.lit(SHINGLE)))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), *[
            F.when(at + j + SHINGLE <= F.size(words), _shingle(words, at + j)).alias(f"s{j}") for j in range(SHINGLE)]))

    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), row_key(doc_id, text).alias("row"))
    cut = keyed.select("row", F.explode(let(_words(F.col("text")), windows)).alias("window")).select("row", "window.at", "window")
    places = _banded(cut).join(template_bands, "band").select("row", "template", "at").distinct()
    retrieved = stored(places.groupBy("row", "template").agg(F.collect_list("at").alias("places")), "retrieved")

    # The few documents with a candidate come first, so that only their texts move on.
    suspects = keyed.join(stored(retrieved.select("row").distinct(), "suspects"), "row", "left_semi")
    pairs = suspects.join(retrieved, "row").join(known.withColumnRenamed("words", "notice"), "template")

    def texts(words: Column, start: Column, count: Column) -> Column:
        return F.transform(F.sequence(start, start + count - 1), lambda i: F.concat_ws(" ", F.slice(words, i + 1, SHINGLE)))

    def contained(words: Column) -> Column:
        length = F.size("notice")

        def at_place(at: Column, notice: Column) -> Column:
            start = F.greatest(at - length, F.lit(0))
            around = texts(words, start, F.least(2 * length + SHINGLE, F.size(words) - start))
            return let(around, lambda around: let(F.size(F.array_intersect(notice, around)), lambda shared: F.struct(
                F.struct((shared / F.size(notice)).alias("containment"), shared.alias("shared")).alias("rank"), at.alias("at"),
                F.array_compact(F.transform(around, lambda s, i: F.when(F.array_contains(notice, s), start + i))).alias("hits"))))

        notice = F.array_distinct(texts(F.col("notice"), F.lit(0), length - SHINGLE + 1))
        return let(notice, lambda notice: F.filter(F.transform("places", lambda at: at_place(at, notice)),
                                                   lambda place: place["rank"]["containment"] >= MIN_CONTAINED))

    found = pairs.select("row", "doc_id", "license", "template", F.explode(let(_words(F.col("text")), contained)).alias("place"))
    hits = found.select("row", "doc_id", "license", "template", "place.rank", "place.at", F.explode("place.hits").alias("hit"))
    hits = hits.withColumn("is_best", F.col("rank") == F.max("rank").over(Window.partitionBy("row", "hit")))
    best = hits.groupBy("row", "doc_id", "license", "template", "rank", "at").agg(F.min("is_best").alias("is_best")).where("is_best")
    # Several notices of one licence count once.
    best = best.groupBy("row", "doc_id", "license").agg(F.max(F.struct("rank.containment", (-F.col("at")).alias("before"))).alias("best"))
    return best.select("doc_id", "license", "best.containment", (-F.col("best.before")).alias("at_word"))
