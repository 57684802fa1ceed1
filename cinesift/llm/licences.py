"""Which licence each file is under: from its own text, or from the nearest licence file above it.

Passages of a file are compared with known licence notices by the cosine of
their TF-IDF vectors; how common a word is comes from all files.  SPDX tags and
"all rights reserved" are found as they stand.  A file without any of these inherits from the licence files of its directory, or else of
the nearest directory above that has any.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.llm.staging import stage

#: Notices by which a text names its licence, under the licence's SPDX identifier: short forms, the headers that
#: licences ask for, and titles and main sentences of their texts.
NOTICES = [
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
#: Licences whose whole text is also part of a longer licence: they count only where no other licence is found.
CONTAINED = ["BSD-2-Clause"]
#: A tag that states the licence as an SPDX expression.
TAG = r"(?i)\bSPDX-License-Identifier:[ \t]*(\(*ID\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*ID\)*)*)".replace("ID", r"[a-z0-9](?:[a-z0-9.+:-]*[a-z0-9+])?")
#: A notice that grants nothing.  Texts that do grant a licence often have it too.
RESERVED = "(?i)\\ball[^a-z0-9]+rights[^a-z0-9]+reserved\\b"
RESERVED_ID = "LicenseRef-All-Rights-Reserved"
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying|notice)([-._].*)?$"
NOT_WORD = "[^a-z0-9]+"
#: A notice may be wrapped over this many lines.
LINES = 4
#: Sentences end at a full stop, at a colon before a list or at a line without words.
SENTENCE_END = r"(?<=[.!?])\s+|:[^A-Za-z0-9]++(?![a-z])|\n[^A-Za-z0-9\n]*\n"
#: A full stop within a notice, as in "v. 2.0", parts it into this many sentences.
SENTENCES = 2


def _words(text: F.Column) -> F.Column:
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def _notice_weights(files: DataFrame, notices: list[tuple[str, str]]) -> tuple[list[tuple], float]:
    """``notice, licence, word, weight`` with unit length for each notice, and the weight of a word that is in none.

    The words of the notices bound what reaches the driver: one count for each.
    """
    counts = [[w for w in re.split(NOT_WORD, text.lower()) if w] for _, text in notices]
    known = sorted({w for words in counts for w in words})
    seen = files.select(F.explode(F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, known)))).alias("word"))
    holds = {row["word"]: row["count"] for row in seen.groupBy("word").count().collect()}
    total = files.count()
    rarity = {w: math.log((1 + total) / (1 + holds.get(w, 0))) + 1 for w in known}
    rows = []
    for number, ((licence, _), words) in enumerate(zip(notices, counts)):
        weights = {w: words.count(w) * rarity[w] for w in set(words)}
        size = math.sqrt(sum(v * v for v in weights.values()))
        rows += [(number, licence, w, v / size, rarity[w]) for w, v in weights.items()]
    return rows, math.log(1 + total) + 1


def _markers(rows: list[tuple], least: float) -> list[str]:
    """Words of which every passage has one if its cosine with any notice is at least ``least``.

    A notice's other words together weigh less than ``least``, so they cannot
    reach that cosine alone.
    """
    found = set()
    for number in {row[0] for row in rows}:
        left = 1.0
        for _, _, word, weight, _ in sorted((r for r in rows if r[0] == number), key=lambda r: (-r[3], r[2])):
            if left < least * least - 1e-9:
                break
            found.add(word)
            left -= weight * weight
    return sorted(found)


def _passages(files: DataFrame, end: str, most: int) -> DataFrame:
    """``path, passage`` for every run of up to ``most`` parts of a text, where parts end at the pattern ``end``."""
    parts = files.select("path", F.split("text", end).alias("parts"))

    def runs(start: F.Column) -> F.Column:
        return F.transform(F.sequence(F.lit(1), F.lit(most)), lambda n: F.array_join(F.slice("parts", start, n), " "))

    found = F.flatten(F.transform(F.sequence(F.lit(1), F.size("parts")), runs))
    return parts.select("path", F.explode(F.array_distinct(found)).alias("passage"))


def _matches(files: DataFrame, least: float, notices: list[tuple[str, str]]) -> DataFrame:
    """``path, licence, score`` for the notices that a passage of a file matches with cosine ``least`` or more."""
    spark = files.sparkSession
    rows, unseen = _notice_weights(files, notices)
    weights = F.broadcast(spark.createDataFrame(rows, "notice int, licence string, word string, weight double, rarity double"))
    rarity = F.broadcast(weights.groupBy("word").agg(F.max("rarity").alias("rarity")))
    markers = F.array(*map(F.lit, _markers(rows, least)))
    name = F.element_at(F.split("path", "/"), -1)
    marked = files.where(F.arrays_overlap(_words(F.col("text")), markers))
    parts = (
        _passages(marked, "\n", LINES)
        .unionByName(_passages(marked, SENTENCE_END, SENTENCES))
        .unionByName(marked.where(name.rlike(LICENCE_FILE)).select("path", F.col("text").alias("passage")))
        .where(F.arrays_overlap(_words(F.col("passage")), markers))
        .distinct()
        .select("path", F.xxhash64("passage").alias("passage"), F.explode(_words(F.col("passage"))).alias("word"))
    )
    words = parts.groupBy("path", "passage", "word").agg(F.count(F.lit(1)).alias("times")).join(rarity, "word", "left")
    value = F.col("times") * F.coalesce("rarity", F.lit(unseen))
    sizes = words.groupBy("path", "passage").agg(F.sqrt(F.sum(value * value)).alias("size"))
    products = (
        words.where("rarity is not null")
        .select("path", "passage", "word", value.alias("value"))
        .join(weights, "word")
        .groupBy("path", "passage", "notice", "licence")
        .agg(F.sum(F.col("value") * F.col("weight")).alias("product"))
    )
    scores = products.join(sizes, ["path", "passage"]).withColumn("score", F.least(F.col("product") / F.col("size"), F.lit(1.0)))
    return scores.where(F.col("score") >= least).select("path", "licence", "score")


def own_licences(files: DataFrame, least: float = 0.75, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``path, licence, score`` of the files that hold a notice.

    An SPDX tag decides; its score is 1.  Otherwise the notice with the best
    cosine of ``least`` or more does.  Passages are runs of up to four lines
    and of up to two sentences; a licence file is also compared as a whole.
    Ties go to the smaller identifier.  "All rights reserved" counts, with
    score 1, in a text that names no licence.
    """
    tag, whole = F.regexp_extract("text", TAG, 1), F.lit(1.0).alias("score")
    tagged = files.select("path", tag.alias("licence"), whole, F.lit(0).alias("rank")).where("licence <> ''")
    reserved = files.where(F.col("text").rlike(RESERVED)).select("path", F.lit(RESERVED_ID).alias("licence"), whole, F.lit(3).alias("rank"))
    matched = _matches(files, least, notices).withColumn("rank", F.when(F.col("licence").isin(CONTAINED), 2).otherwise(1))
    return (
        matched.unionByName(tagged)
        .unionByName(reserved)
        .groupBy("path")
        .agg(F.min(F.struct("rank", (-F.col("score")).alias("worst"), "licence")).alias("best"))
        .select("path", F.col("best.licence").alias("licence"), (-F.col("best.worst")).alias("score"))
    )


def _above(path: F.Column) -> F.Column:
    """All directories that hold a path, the nearest last; the top one is the empty path."""
    steps = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.array_join(F.slice(steps, 1, n), "/"))


def scan(files: DataFrame, least: float = 0.75, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The licence of every row of ``files`` (``doc_id, path, text``).

    Returns ``doc_id, path, licence, score`` (as in ``own_licences``), and
    ``declared_in``: the path of the file that has the notice, the file itself
    or a licence file.  All three are null for a file without any licence.
    Null texts count as empty, null paths as an unnamed file at the top.  Equal
    paths share what one of them declares.  An empty table gives an empty result.
    """
    files = files.select("doc_id", F.coalesce("path", F.lit("")).alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    own = stage(own_licences(files, least, notices), "own-licences")
    holder = F.element_at(_above(F.col("path")), -1)
    name = F.element_at(F.split("path", "/"), -1)
    best = Window.partitionBy("directory").orderBy(F.desc("score"), "path")
    declared = (
        own.where(name.rlike(LICENCE_FILE))
        .select(holder.alias("directory"), "path", "licence", "score")
        .withColumn("place", F.row_number().over(best))
        .where("place = 1")
        .select("directory", F.struct("licence", "score", F.col("path").alias("declared_in")).alias("declared"))
    )
    places = files.select(holder.alias("place")).distinct()
    above = places.select("place", F.posexplode(F.array_append(_above(F.col("place")), F.col("place"))).alias("depth", "directory"))
    inherited = stage(
        above.join(declared, "directory").groupBy("place").agg(F.max_by("declared", "depth").alias("declared")), "inherited-licences"
    )
    mine = own.select("path", F.struct("licence", "score", F.col("path").alias("declared_in")).alias("mine"))
    return (
        files.select("doc_id", "path", holder.alias("place"))
        .join(mine, "path", "left")
        .join(inherited, "place", "left")
        .select("doc_id", "path", F.coalesce("mine", "declared").alias("found"))
        .select("doc_id", "path", "found.licence", "found.score", "found.declared_in")
    )
