"""Licence notices in documents: passages compared with licence templates by the Dice coefficient of word bigrams.

All of it is DataFrame functions. A passage begins wherever a text has the first two words of a template, so a notice is
found among other words of its line and across line breaks. Its number of bigrams bounds its coefficient with a template
of another size, so only templates of a similar size are compared.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SIMILARITY = 0.8

#: Licence identifiers and the notices or grants by which texts refer to them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("BSD-2-Clause", "Released under the 2-Clause BSD License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("all-rights-reserved", "All rights reserved."),
]
#: GNU licences: identifier, name and version.
GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
       ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
TEMPLATES += [(license, notice.format(name=name, version=version)) for license, name, version in GNU for notice in (
    "This work is licensed under the GNU {name} Public License, version {version}.",
    "Licensed under the GNU {name} Public License, version {version}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version.")]
#: Creative Commons licences: short and long name, and versions with the word that follows them.
COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
           ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
COMMONS_VERSIONS = [("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]
TEMPLATES += [(f"CC-{short}-{version}", notice) for short, name in COMMONS for version, reach in COMMONS_VERSIONS for notice in (
    f"Licensed under CC {short} {version}.",
    f"This work is licensed under a Creative Commons {name} {version} {reach} License.")]

#: Words that tell licences apart. A passage and its template have the same ones, however alike the rest is.
TELLING = ("mit apache gnu library lesser affero mozilla bsd cc creative sa nc nd sharealike noncommercial noderivatives "
           "1 2 3 4 5").split()
#: Templates of at least this many words are also found when their first words are changed.
LONG_TEMPLATE, CHANGED_WORDS = 12, 3


def _words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def _pairs(words: list[str]) -> list[str]:
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _telling(pairs: Column) -> Column:
    """The telling words of consecutive bigrams."""
    return F.array_intersect(F.split(F.array_join(pairs, " "), " "), F.array(*map(F.lit, TELLING)))


def license_notices(documents: DataFrame, templates: list[tuple[str, str]] | None = None,
                    least: float = LEAST_SIMILARITY) -> DataFrame:
    """Licences that documents (doc_id, text) refer to: doc_id, license, similarity, passages.

    Words are runs of letters and digits in lower case; a repeated bigram is common to both only once. A passage has as
    many words as the template that it is compared with, or fewer where its paragraph ends. It counts for the licence of
    its most similar template from ``least`` on, the first by name on a tie, if both have the same telling words.
    ``similarity`` is the best of all passages, and ``passages`` the number of paragraphs that hold one. Documents
    without a match, and null or empty texts, have no row. Rows that repeat a doc_id count together. Other columns are
    ignored.
    """
    known = [(name, _words(text)) for name, text in (TEMPLATES if templates is None else templates)]
    known += [(name, words[CHANGED_WORDS:]) for name, words in known if len(words) >= LONG_TEMPLATE]
    known = [(name, words) for name, words in known if len(words) > 1]
    if not known:
        return documents.select(F.col("doc_id").cast("long"), F.lit("").alias("license"), F.lit(0.0).alias("similarity"),
                                F.lit(0).cast("long").alias("passages")).where(F.lit(False))
    options = F.array(*(F.struct(
        F.lit(name).alias("license"), F.lit(len(words) - 1).alias("size"), F.array(*map(F.lit, _pairs(words))).alias("pairs"),
        F.array(*map(F.lit, sorted(set(words) & set(TELLING)))).cast("array<string>").alias("telling"))
        for name, words in known))
    openings = "|".join(sorted({" ".join(words[:2]) for _, words in known}))
    opening = rf"(?<![^ ])(?:{openings})(?![^ ])"
    longest = max(len(words) for _, words in known)
    # each step that is costly to repeat ends in an explode, which Spark evaluates once
    plain = F.regexp_replace(F.lower(F.col("text").cast("string")), r"[^\p{L}\p{N}\n]+", " ")
    texts = documents.select(F.col("doc_id").cast("long"), F.explode(F.array(plain)).alias("text"))
    paragraphs = texts.select("doc_id", F.posexplode(F.split("text", r"\n *\n")).alias("paragraph", "part"))
    paragraphs = paragraphs.select("doc_id", "paragraph", F.explode(F.array(F.regexp_replace("part", r" *\n *", " "))).alias("part"))
    passages = paragraphs.where(F.col("part").rlike(opening)).select("doc_id", "paragraph", F.explode(F.regexp_extract_all(
        "part", F.lit(rf"(?=({opening}(?: [^ ]++){{0,{longest - 2}}}+))"), F.lit(1))).alias("passage"))
    words = F.split("passage", " ")
    joined = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1),
                        lambda a, b: F.concat(a, F.lit(" "), b))
    pairs = passages.select("doc_id", "paragraph", F.explode(F.array(joined)).alias("pairs"))
    near = F.filter(options, lambda t: t["size"] <= F.size("pairs") * ((2 - least) / least))

    def compared(template: Column) -> Column:
        own = F.slice("pairs", F.lit(1), template["size"])
        alike = 2 * F.size(F.array_intersect(own, template["pairs"])) / (F.size(own) + template["size"])
        told = F.array_sort(_telling(own)) == template["telling"]
        return F.when((alike >= least) & told, F.struct((-alike).alias("unlike"), template["license"].alias("license")))
    best = pairs.select("doc_id", "paragraph", F.explode(F.array(F.array_min(F.transform(near, compared)))).alias("best"))
    return (best.where("best is not null").groupBy("doc_id", "paragraph", F.col("best.license").alias("license"))
            .agg(F.min("best.unlike").alias("unlike")).groupBy("doc_id", "license")
            .agg((-F.min("unlike")).alias("similarity"), F.count(F.lit(1)).alias("passages")))
