"""Licence texts and notices inside documents.

A template is the set of its five-word shingles.  Whole licence texts are
retrieved by MinHash: a document is read as overlapping windows of ``WINDOW``
shingles, and each window's least shingle under each of ``BANDS`` orders is
looked up among those of the templates' windows.  Two windows agree in one band
with the probability of their Jaccard similarity.  Where every fourth part of a
text is changed, that is about one half, so a window misses its template with a
probability of about 2**-BANDS, and a text of ``LEAST_SHINGLES`` has four windows
or more.  Retrieved templates are then held against the document's exact shingles.

Notices shorter than that have too few windows for such a promise.  Each of their
shingles is looked up, so none is missed; a notice of under five words has no
shingle and is searched as its whole word sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from propwise.llm.columns import let
from propwise.llm.license_texts import TEXTS

LEAST_CONTAINMENT = 0.75
WINDOW, STEP = 16, 8  # shingles
BANDS = 8
LEAST_SHINGLES = 40

# Wording of common public licence notices: short forms, file headers and the
# passages that open or mark the full texts.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-short": "under the MIT License",
    "MIT-terms": "under the terms of the MIT License",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-short": "under the Apache License",
    "Apache-2.0-short": "Apache License 2.0",
    "Apache-2.0-text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-short": "under the GNU General Public License",
    "GPL-2.0-short": "GNU General Public License v2.0",
    "GPL-3.0-short": "GNU General Public License v3.0",
    "GPL-notice": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "GPL-2.0-text": "The licenses for most software are designed to take away your freedom to share and change it. By contrast, the GNU General Public License is intended to guarantee your freedom to share and change free software",
    "GPL-3.0-text": "The GNU General Public License is a free, copyleft license for software and other kinds of works.",
    "LGPL-short": "under the GNU Lesser General Public License",
    "LGPL-notice": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "LGPL-3.0-text": "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    "AGPL-short": "under the GNU Affero General Public License",
    "AGPL-notice": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "AGPL-3.0-text": "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software.",
    "GFDL": "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSD-short": "under the BSD License",
    "BSD-2-Clause-short": "BSD 2-Clause License",
    "BSD-3-Clause-short": "BSD 3-Clause License",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "ISC-older": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
    "ISC-short": "under the ISC License",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
    "BSL-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "BSL-1.0-short": "Distributed under the Boost Software License, Version 1.0.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-short": "under the Mozilla Public License",
    "EPL": "made available under the terms of the Eclipse Public License",
    "EPL-short": "under the Eclipse Public License",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Unlicense-short": "under the Unlicense",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to",
    "CC0-1.0-short": "CC0 1.0",
    "CC0-1.0-text": "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) upon the creator and subsequent owner(s)",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
} | {
    f"CC-{kind}-{version}-short": f"CC {kind} {version}" for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")
} | {
    f"CC-{kind}-name": f"Creative Commons {name}" for kind, name in {
        "BY-3.0": "Attribution 3.0", "BY-4.0": "Attribution 4.0", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial 4.0",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
} | {"All-rights-reserved": "All rights reserved."}


def plain_words(text: Column) -> Column:
    """A text's words, with case and marks left out."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+", -1), "")


def shingle_hashes(words: Column) -> Column:
    """Hashes of all five-word runs; fewer words have none."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - 4), lambda i: F.xxhash64(F.slice(words, i, 5)))
    return F.when(F.size(words) >= 5, runs).otherwise(F.expr("cast(array() as array<bigint>)"))


def window_minima(hashes: Column, step: int) -> Column:
    """The MinHash values of all windows, ``step`` shingles apart, for every band.

    Hashes are spread evenly, so each exclusive-or with a constant orders them anew.
    """
    def band(k: int) -> Column:
        order = F.transform(hashes, lambda h: h.bitwiseXOR(F.lit((k << 64) // BANDS - (1 << 63))))
        return let(order, lambda o: F.transform(F.sequence(F.lit(1), F.size(o), F.lit(step)), lambda i: F.array_min(F.slice(o, i, WINDOW))))

    return F.when(F.size(hashes) > 0, F.concat(*map(band, range(BANDS)))).otherwise(F.expr("cast(array() as array<bigint>)"))


def _numbers(values: list[int]) -> Column:
    return F.expr(f"array({', '.join(f'{v}L' for v in values)})")


def _match(name: Column, containment: Column, held: Column) -> Column:
    return F.struct(name.alias("license"), containment.cast("double").alias("containment"), held.alias("held"))


NO_MATCH = "cast(array() as array<struct<license:string,containment:double,held:array<bigint>>>)"


def _by_windows(hashes: Column, texts: list[Row], least: float) -> Column:
    """Whole texts that a window of the document retrieves, if the document holds enough of them."""
    bands = sorted({v for r in texts for v in r.minima})
    templates = F.array(*[F.struct(F.lit(r.license).alias("license"), _numbers(r.minima).alias("minima"), _numbers(r.hashes).alias("hashes")) for r in texts])
    verify = lambda t: let(F.array_intersect(hashes, t["hashes"]), lambda held: _match(t["license"], F.size(held) / F.size(t["hashes"]), held))
    retrieved = lambda hits: F.transform(F.filter(templates, lambda t: F.arrays_overlap(t["minima"], hits)), verify)
    hits = F.filter(window_minima(hashes, STEP), lambda v: v.isin(bands))
    return let(hits, lambda h: F.when(F.size(h) > 0, F.filter(retrieved(h), lambda m: m["containment"] >= least)).otherwise(F.expr(NO_MATCH)))


def _by_shingles(hashes: Column, notices: list[Row], least: float) -> Column:
    """Notices of which the document holds enough, from a lookup of every shingle."""
    every = sorted({h for r in notices for h in r.hashes})
    share = lambda hits, r: let(F.array_intersect(hits, _numbers(r.hashes)), lambda held: _match(F.lit(r.license), F.size(held) / len(r.hashes), held))
    shares = lambda hits: F.filter(F.array(*[share(hits, r) for r in notices]), lambda m: m["containment"] >= least)
    return let(F.array_distinct(F.filter(hashes, lambda h: h.isin(every))), lambda hits: F.when(F.size(hits) > 0, shares(hits)).otherwise(F.expr(NO_MATCH)))


def _by_sequence(words: Column, notices: list[Row]) -> Column:
    """Notices of under five words that the document holds as they are."""
    held = lambda text, r: F.when(F.contains(text, F.lit(f" {' '.join(r.words)} ")), _match(F.lit(r.license), F.lit(1), F.expr("cast(array() as array<bigint>)")))
    return let(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), lambda text: F.array_compact(F.array(*[held(text, r) for r in notices])))


def _without_parts(found: Column) -> Column:
    part = lambda m, o: (F.size(o["held"]) > F.size(m["held"])) & (F.size(F.array_except(m["held"], o["held"])) == 0)
    return let(found, lambda all_: F.filter(all_, lambda m: ~F.exists(all_, lambda o: part(m, o))))


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES | TEXTS, least: float = LEAST_CONTAINMENT) -> DataFrame:
    """``doc_id``, ``license`` and ``containment`` of every licence text or notice a document holds.

    ``containment`` is the share of the notice's shingles that occur in the
    document, at least ``least``; it is 1 for a notice of under five words.  A
    notice whose shingles found in the document all belong to another one with
    more of them there is a part or a variant of that one and left out.  Null
    and empty texts hold none, very long ones are read whole, repeated rows are
    reported once each, an empty table gives an empty one, and other columns,
    whatever their names, are left out.
    """
    known = docs.sparkSession.createDataFrame(list(notices.items()), "license string, notice string").select("license", plain_words(F.col("notice")).alias("words"))
    known = known.select("license", "words", shingle_hashes(F.col("words")).alias("runs")).where("size(words) > 0")
    known = known.select("license", "words", F.array_distinct("runs").alias("hashes"), F.array_distinct(window_minima(F.col("runs"), 1)).alias("minima")).collect()
    texts = [r for r in known if len(r.hashes) >= LEAST_SHINGLES]
    short = [r for r in known if 0 < len(r.hashes) < LEAST_SHINGLES]
    brief = [r for r in known if not r.hashes]

    def found(words: Column) -> Column:
        search = lambda hashes: _without_parts(F.concat(
            F.expr(NO_MATCH), *[_by_shingles(hashes, short, least)] * bool(short), *[_by_windows(hashes, texts, least)] * bool(texts)))
        return F.concat(let(shingle_hashes(words), search), *[_by_sequence(words, brief)] * bool(brief))

    matches = docs.select("doc_id", F.explode(let(plain_words(F.coalesce("text", F.lit(""))), found)).alias("found"))
    return matches.select("doc_id", "found.license", "found.containment")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return find_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
