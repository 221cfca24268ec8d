"""License notices in documents: MinHash retrieval, then exact containment.

Texts and license templates become hashes of five consecutive words
("shingles").  Windows of a text get a few minimum hashes each (bands of one row),
and so do all windows of the templates.  Two windows that share a fraction s of their
shingles agree on a band with probability s, so on at least one of b bands with
probability 1 - (1 - s) ** b.  Windows of a text overlap by half, and are short enough for one to
lie wholly inside each notice, where s is 1 and the notice is found for certain.  Further bands find
notices that were edited: where nine shingles in a row are left of one with eleven or more, some window shares
seven of nine shingles or all, which four bands miss once in 400 cases.  For shorter notices two in a row are enough.  Templates retrieved that way are verified: enough of their
shingles must occur in the text.  A notice of fewer words is one shingle of its own
length.  Notices of different licenses that share most of their shingles compete: one goes
if the text holds less than half of what tells it apart, and more of what the other has.

Everything is built-in array functions on the row itself: no shuffle, no join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are "
    "met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_GNU = [
    ("GPL", "General Public License", "2.0", "2"), ("GPL", "General Public License", "3.0", "3"),
    ("LGPL", "Library General Public License", "2.0", "2"), ("LGPL", "Lesser General Public License", "2.1", "2.1"),
    ("LGPL", "Lesser General Public License", "3.0", "3"), ("AGPL", "Affero General Public License", "3.0", "3"),
]
# when each of these was published, as the heading of its full text says
_GNU_DATES = ["June 1991", "29 June 2007", "June 1991", "February 1999", "29 June 2007", "19 November 2007"]
_TITLES = [
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"), ("MPL-2.0", "Mozilla Public License 2.0"),
]
_CC = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

# Notices to look for, by SPDX identifier; a license may have several.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
     "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     'files (the "Software"), to deal in the Software without restriction'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("BSD-2-Clause", f"{_BSD} {_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
     f"products derived from this software without specific prior written permission. {_BSD_END}"),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", f'{_ISC}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES'),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
     "damages arising from the use of this software"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    *((f"{name}-{version}-only", text.format(license=license, version=number))
      for name, license, version, number in _GNU for text in (
          "This work is licensed under the GNU {license}, version {version}",
          "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {license} version {version} as published by the Free Software Foundation")
      if (name, version, text[:9]) != ("GPL", "3.0", "This work")),
    *((f"{name}-{version}-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
       f"{license} as published by the Free Software Foundation, either version {number} of the License, or (at your option) any later version")
      for name, license, version, number in _GNU if (name, version) != ("GPL", "3.0")),
    *((f"{name}-{version}-only OR {name}-{version}-or-later", f"GNU {license} Version {number}, {date}")
      for (name, license, version, number), date in zip(_GNU, _GNU_DATES)),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    *((name, f"licensed under the {title}") for name, title in _TITLES),
    *((f"CC-{short}-{version}", text) for short, long in _CC for version, port in (("3.0", "Unported"), ("4.0", "International")) for text in (
        f"This work is licensed under a Creative Commons {long} {version} {port} License", f"Licensed under CC {short} {version}")
      if (short, version, text[:4]) not in (("BY", "4.0", "This"), ("BY-NC", "4.0", "Lice"))),
]

TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES}) if " " not in name and "Ref" not in name]

_WORDS = 5
# Window length, distance between windows of a text, and bands.  A notice takes the longest
# windows of which one must lie inside it: those with length + distance - 1 shingles at most.
_WINDOWS = [(1, 1, 1), (2, 1, 2), (8, 4, 4)]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and in whatever loop it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    """Hashes of all words (letters and digits in lower case)."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _runs(words: Column, length: int) -> Column:
    """Hashes of all runs of so many words."""
    run = lambda at: F.xxhash64(*(F.get(words, at + step) for step in range(length)))
    return F.when(F.size(words) >= length, F.transform(F.sequence(F.lit(0), F.size(words) - length), run)).otherwise(
        F.array().cast("array<bigint>")
    )


def _shingles(text: Column, short: dict[int, list[int]]) -> Column:
    """Hashes of all runs of five words, then of the shorter runs in ``short``, by length."""
    listed = lambda words, length: F.filter(_runs(words, length), lambda x: x.isin(short[length]))
    return _once(_words(text), lambda words: F.concat(_runs(words, _WORDS), *(listed(words, length) for length in short)))


def _bands(shingles: Column, length: int, stride: int, bands: int) -> Column:
    """The minimum hashes of all windows of one length; a band orders hashes by its own mask."""
    masks = [(length * 64 + band) * 0x9E3779B97F4A7C15 % (1 << 63) for band in range(bands)]
    starts = F.sequence(F.lit(1), F.greatest(F.size(shingles) - (length - 1), F.lit(1)), F.lit(stride))
    least = lambda window, mask: F.array_min(F.transform(window, lambda x: x.bitwiseXOR(F.lit(mask))))
    if length == 1:
        return F.transform(shingles, lambda x: x.bitwiseXOR(F.lit(masks[0])))
    return F.flatten(F.transform(starts, lambda at: F.array(*(least(F.slice(shingles, at, length), mask) for mask in masks))))


def _template_windows(spark: SparkSession, templates: list[tuple[str, str]]) -> tuple[list[list[int]], dict[int, set[int]], list, dict[int, list[int]]]:
    """Each template's shingles, the templates behind each band value, the window lengths in use, and short templates by length."""
    rows = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(templates)], "number int, text string")
    rows = rows.select("number", _words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(_WORDS))
    whole = F.coalesce(*(F.when(length == n, _runs(F.col("words"), n)) for n in range(1, _WORDS + 1)), F.array().cast("array<bigint>"))
    rows = rows.select("number", length.alias("length"), whole.alias("shingles"))
    found = rows.collect()
    sizes = {r["number"]: r["shingles"] for r in found}
    if not all(sizes.values()):
        raise ValueError("templates must have words")
    short = {n: [r["shingles"][0] for r in found if r["length"] == n] for n in sorted({r["length"] for r in found} - {_WORDS})}
    fits = {number: max(w for w in _WINDOWS if w[0] + w[1] - 1 <= len(found)) for number, found in sizes.items()}
    used = sorted(set(fits.values()))
    values: dict[int, set[int]] = {}
    for window in used:
        bands = rows.select("number", _bands(F.col("shingles"), window[0], 1, window[2]).alias("bands")).collect()
        for number, found in bands:
            for value in found if fits[number] == window else []:
                values.setdefault(value, set()).add(number)
    return [sorted(set(sizes[i])) for i in range(len(templates))], values, used, short


def _rivals(templates: list[tuple[str, str]], shingles: list[list[int]]) -> dict[int, list[int]]:
    """For templates i, j of different licenses that share most of the shorter one: what i has and j has not, by i * n + j."""
    sets = [set(found) for found in shingles]
    return {
        i * len(sets) + j: sorted(a - b) for i, a in enumerate(sets) for j, b in enumerate(sets)
        if templates[i][0] != templates[j][0] and 2 * len(a & b) > min(len(a), len(b))
    }


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None, containment: float = 0.8, text: str = "text") -> DataFrame:
    """One row per document and notice found: ``doc_id``, ``license``, ``notice`` and ``containment``.

    ``templates`` are (license, notice) pairs, some hundreds at most; they become part of the plan, and ``notice`` is a pair's position from 0.
    ``containment`` is the share of the notice's five-word runs that the text holds,
    at least as high as the argument.  Null texts hold none.
    """
    templates = TEMPLATES if templates is None else templates
    shingles, values, used, short = _template_windows(docs.sparkSession, templates)
    longs = lambda numbers: F.array(*(F.lit(n).cast("bigint") for n in numbers))
    behind = F.create_map(*(x for value, numbers in values.items() for x in (F.lit(value).cast("bigint"), F.array(*map(F.lit, sorted(numbers))))))
    notices = F.array(*(F.struct(F.lit(name).alias("license"), longs(found).alias("notice")) for (name, _), found in zip(templates, shingles)))
    known = lambda value: value.isin(list(values))
    rivals = _rivals(templates, shingles)
    apart = F.create_map(*(x for pair, own in rivals.items() for x in (F.lit(pair), longs(own).cast("array<bigint>")))) if rivals else None

    def best(found: Column, shingles: Column) -> Column:
        held = lambda x, y: _once(apart[x["number"] * len(templates) + y["number"]], lambda own: F.size(F.array_intersect(own, shingles)) / F.greatest(F.size(own), F.lit(1)))
        beaten = lambda x, y: F.coalesce((held(x, y) < 0.5) & (held(x, y) < held(y, x)), F.lit(False))
        return F.filter(found, lambda x: ~F.exists(found, lambda y: beaten(x, y)))

    def verified(shingles: Column) -> Column:
        hits = F.array_distinct(F.concat(*(F.filter(_bands(shingles, *window), known) for window in used)))
        numbers = F.array_distinct(F.flatten(F.transform(hits, lambda value: behind[value])))
        share = lambda notice: F.size(F.array_intersect(notice, shingles)) / F.size(notice)
        found = F.transform(numbers, lambda number: _once(F.get(notices, number), lambda x: F.struct(x["license"], number.alias("number"), share(x["notice"]).alias("share"))))
        found = F.filter(found, lambda x: x["share"] >= containment)
        return _once(found, lambda found: best(found, shingles)) if rivals else found

    # an outer explode, so that Spark does not compute the array a second time to filter on it
    found = docs.select("doc_id", _once(_shingles(F.col(f"`{text}`"), short), verified).alias("found"))
    found = found.select("doc_id", F.explode_outer("found").alias("found")).where("found IS NOT NULL")
    return found.select("doc_id", "found.*").toDF("doc_id", "license", "notice", "containment")
