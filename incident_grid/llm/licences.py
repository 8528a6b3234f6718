"""Licence of every file, from its own notices or the nearest licence file above it.

The sentences and lines of a file are compared with known licence notices as sparse
vectors of term counts weighted by rarity, by their cosine. Files without a notice
take the licence that a licence file states in their own folder or in the nearest
folder above. Everything is joins and aggregates over terms and folder paths.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted"
#: Licence identifiers and notices that state them: short notices, source headers, and titles and sentences of the texts.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
]
NOTICES += [(licence, f"SPDX-License-Identifier: {licence}{ending}") for licence in sorted({name for name, _ in NOTICES})
            for ending in (("", "-only", "-or-later") if "GPL" in licence else ("",))]
#: Notices that other licences' texts hold too; they count in files without any of the notices above.
SHARED_NOTICES = [
    ("BSD-2-Clause", BSD_OPENING),
    ("BSD-2-Clause", BSD_OPENING + " provided that the following conditions are met:"),
    ("GPL-1.0-or-later", "GNU General Public License"),
    ("GPL-1.0-or-later", "it under the terms of the GNU General Public License as published by"),
]
SIMILAR_FROM = 0.7
#: Found in many texts; a passage that has only these in common with the notices states nothing.
COMMON_WORDS = set("0 1 2 3 4 a an and any are as at be by can do for if in is it may not of on or so that the this to with "
                   "you".split())
BETWEEN_TERMS = r"[^a-z0-9]+"
BETWEEN_PASSAGES = r"\n|(?<=[.!?;]) "
#: Sentences may run over several lines; a line without letters and digits ends them.
BETWEEN_SENTENCES = r"\n[^a-z0-9\n]*\n|(?<=[.!?])\s"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"


def terms(text: str) -> list[str]:
    return [term for term in re.split(BETWEEN_TERMS, text.lower()) if term]


def notice_vectors(notices: list[str]) -> tuple[dict[str, float], list[dict[str, float]]]:
    """The rarity of each term, and each notice's terms with their share in its unit vector."""
    counted = [terms(text) for text in notices]
    rarity = {term: 1 + math.log((1 + len(counted)) / (1 + sum(term in words for words in counted)))
              for words in counted for term in words}
    vectors = []
    for words in counted:
        length = math.sqrt(sum((words.count(term) * rarity[term]) ** 2 for term in set(words)))
        vectors.append({term: words.count(term) * rarity[term] / length for term in sorted(set(words))})
    return rarity, vectors


def needed_terms(vectors: list[dict[str, float]], similar_from: float) -> list[str]:
    """Terms of which a passage has at least one if its cosine with any notice reaches ``similar_from``.

    The longest terms of each notice but common words, until the others are too light to reach it or only one is left.
    """
    needed = set()
    for vector in vectors:
        rest = 1.0
        for done, term in enumerate(sorted(vector.keys() - COMMON_WORDS, key=lambda term: (-len(term), -vector[term], term))):
            if rest < similar_from ** 2 or done == len(vector) - 1:
                break
            needed.add(term)
            rest -= vector[term] ** 2
    return sorted(needed)


def stated_licences(files: DataFrame, notices: list[tuple[str, str]], shared: list[tuple[str, str]],
                    similar_from: float) -> DataFrame:
    """(path, text_hash, licence, cosine) of each file's closest notice, where it is close enough."""
    licences = [licence for licence, _ in notices + shared]
    rarity, vectors = notice_vectors([text for _, text in notices + shared])
    rows = [{"term": term, "rarity": rarity[term], "shares": [
        {"notice": number, "own": number < len(notices), "licence": licences[number], "share": vector[term]}
        for number, vector in enumerate(vectors) if term in vector]} for term in sorted(rarity)]
    schema = ("array<struct<term: string, rarity: double, "
              "shares: array<struct<notice: int, own: boolean, licence: string, share: double>>>>")
    known = files.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))
    needed = f"(?<![a-z0-9])({'|'.join(needed_terms(vectors, similar_from))})(?![a-z0-9])"
    lines, sentences = (F.filter(F.split("text", between), lambda passage: passage.rlike(needed))
                        for between in (BETWEEN_PASSAGES, BETWEEN_SENTENCES))
    file = ["path", "text_hash"]
    counts = (files.filter("path is not null").select("path", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("text"))
              .filter(F.col("text").rlike(needed)).select(*file, F.posexplode(F.array_union(lines, sentences)).alias("passage", "words"))
              .select(*file, "passage", F.explode(F.split("words", BETWEEN_TERMS)).alias("term"))
              .filter("term != ''").groupBy(*file, "passage", "term").count())
    weight = F.col("count") * F.coalesce("rarity", F.lit(1 + math.log(1 + len(vectors))))
    # As long as the notices' vocabulary.
    weighted = counts.join(F.broadcast(known), "term", "left").withColumn("weight", weight)
    passages = weighted.groupBy(*file, "passage").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"),
        F.flatten(F.collect_list(F.transform("shares", lambda s: F.struct(
            s["notice"].alias("notice"), s["own"].alias("own"), s["licence"].alias("licence"),
            (s["share"] * F.col("weight")).alias("product"))))).alias("products"))
    return (passages.select(*file, "passage", "length", F.inline("products"))
            .groupBy(*file, "passage", "notice", "own", "licence", "length")
            .agg(F.sum("product").alias("product"), F.count("*").alias("common"))
            # One word alone, such as the German "mit", states nothing.
            .filter("common > 1").withColumn("cosine", F.round(F.col("product") / F.col("length"), 9))
            .filter(F.col("cosine") >= similar_from)
            .groupBy(*file).agg(F.max(F.struct("own", "cosine", "licence")).alias("best"))
            .select(*file, "best.licence", "best.cosine"))


def folder_of(path: Column) -> Column:
    """The folder's path, empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def inherited_licences(folders: DataFrame, stated: DataFrame) -> DataFrame:
    """(folder, licence, path of the licence file) from the nearest licence file at or above each folder."""
    sources = (stated.filter(F.col("path").rlike(LICENCE_FILE))
               .groupBy(folder_of(F.col("path")).alias("above"))
               .agg(F.max(F.struct("cosine", "licence", "path")).alias("file")))
    names = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(names, 1, n), "/").alias("above")))
    return (folders.select("folder", F.inline(above)).join(sources, "above")
            .groupBy("folder").agg(F.max_by("file", "depth").alias("file"))
            .select("folder", F.col("file.licence").alias("licence"), F.col("file.path").alias("licence_file")))


def file_licences(files: DataFrame, notices: list[tuple[str, str]] | None = None,
                  similar_from: float = SIMILAR_FROM) -> DataFrame:
    """The licence of each row of ``files`` (path, text, and any other columns).

    Returns the columns but text, with licence, cosine, basis (``stated``,
    ``inherited`` or ``none``) and licence_file, which replace columns of those
    names. A null or empty text states nothing; a row without path gets no licence.
    Different texts under one path are judged apart. Of equally close notices the
    licence last in the alphabet counts.
    """
    added = ("text", "licence", "cosine", "basis", "licence_file")
    kept = [name for name in files.columns if name not in added]
    own, shared = (notices, []) if notices else (NOTICES, SHARED_NOTICES)
    stated = stated_licences(files, own, shared, similar_from)
    rows = files.select(*kept, folder_of(F.col("path")).alias("__folder"), F.xxhash64("text").alias("__text"))
    folders = rows.select(F.col("__folder").alias("folder")).filter("folder is not null").distinct()
    inherited = inherited_licences(folders, stated).select(
        F.col("folder").alias("__folder"), F.col("licence").alias("__inherited"), "licence_file")
    return (rows.join(stated.withColumnRenamed("text_hash", "__text"), ["path", "__text"], "left").join(inherited, "__folder", "left")
            .select(*kept, F.coalesce("licence", "__inherited").alias("licence"), "cosine",
                    F.when(F.col("licence").isNotNull(), "stated").when(F.col("__inherited").isNotNull(), "inherited")
                    .otherwise("none").alias("basis"),
                    F.when(F.col("licence").isNull(), F.col("licence_file")).alias("licence_file")))
