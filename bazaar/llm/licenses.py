"""Licence notices in documents, by word-pair overlap with licence templates.

A document is compared as a whole, by paragraph and by line, since notices stand
in files of their own as well as inside other text. Notices that are only part of a line,
or run over several, are found in windows of a template's length, laid where a rare
word pair of the template occurs. Passages and templates are
lower-cased and stripped of punctuation; their likeness is the Dice coefficient
of their distinct word pairs. A template can only reach the threshold on
passages of similar length, and only where some of its longer words occur; texts
without any such word are passed over before they are taken apart.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.components import stored

_GNU = 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.'
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
_BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."

#: Notices, file headers, short licences and the headings of long ones: name and text.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal Public Domain Dedication."),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_END),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
]


def telling_pairs(text: str, threshold: float) -> list[tuple[str, str]]:
    """Word pairs of a template of which any passage that reaches the threshold has at least one.

    Such a passage shares a known part of the template's word pairs, so it has
    one of any larger set than the remaining part; pairs with long words are rare.
    """
    words = re.findall(r"[^\W_]+", text.lower())
    pairs = sorted(set(zip(words, words[1:])), key=lambda pair: (-max(map(len, pair)), pair))
    spared = len(pairs) - math.ceil(len(pairs) * threshold / (2 - threshold) - 1e-9)
    return pairs[: spared + 1]


def _tells(text: Column, pairs: set[tuple[str, str]]) -> Column:
    """Whether the text may hold one of the pairs: a long word is looked up alone, short ones as a pair."""
    long = sorted({max(pair, key=len) for pair in pairs if max(map(len, pair)) > 5})
    short = "|".join(r"[^\p{L}\p{N}]+".join(pair) for pair in sorted(pairs) if max(map(len, pair)) <= 5)

    def found(lowered: Column) -> Column:
        words = reduce(Column.__or__, (F.contains(lowered, F.lit(word)) for word in long), F.lit(False))
        return words | F.rlike(lowered, F.lit(short)) if short else words

    # An array of one text: it is put in lower case once for all words.
    return F.exists(F.array(F.lower(text)), found)


def _words(text: Column) -> Column:
    """Words of the text in lower case; all but letters and digits separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _all_pairs(words: Column) -> Column:
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(F.slice(words, 1, F.size(following)), following, lambda a, b: F.concat_ws(" ", a, b))


def _pairs(words: Column) -> Column:
    return F.array_distinct(_all_pairs(words))


def _windows(docs: DataFrame, templates: list[tuple[str, str]], threshold: float) -> DataFrame:
    """Word pairs of every window that has a telling pair where a template has it: ``id, passage, start, pairs``.

    All windows around one place of the document are one passage.
    """
    laid = set()
    for _, text in templates:
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = list(zip(words, words[1:]))
        laid |= {(" ".join(pair), pairs.index(pair), len(pairs)) for pair in telling_pairs(text, threshold)}
    if not laid:
        return docs.select("id", F.lit(0).cast("long").alias("passage"), F.lit(0).alias("start"), F.array(F.lit("")).alias("pairs")).limit(0)
    reach = max(length for _, _, length in laid)
    known = F.broadcast(docs.sparkSession.createDataFrame(sorted(laid), "pair string, before int, length int"))
    telling = F.array(*(F.lit(pair) for pair in sorted({pair for pair, _, _ in laid})))
    places = docs.select("id", F.explode(F.array(_all_pairs(_words(F.col("text"))))).alias("all"))
    numbered = F.filter(F.transform("all", lambda pair, at: F.struct(pair.alias("pair"), at.alias("at"))), lambda place: F.array_contains(telling, place["pair"]))

    # Only what a window can reach goes on with each place.
    def surroundings(place: Column) -> Column:
        first = F.greatest(place["at"] - reach, F.lit(0))
        return F.struct(place["pair"].alias("pair"), place["at"].alias("at"), first.alias("first"), F.slice("all", first + 1, F.lit(2 * reach)).alias("near"))

    places = places.select("id", F.explode(F.transform(numbered, surroundings)).alias("place")).select("id", "place.*").join(known, "pair")
    start = F.greatest(F.col("at") - F.col("before"), F.lit(0))
    return places.select("id", F.col("at").cast("long").alias("passage"), (start * (reach + 1) + F.col("length")).alias("start"), F.array_distinct(F.slice("near", start - F.col("first") + 1, F.col("length"))).alias("pairs")).distinct()


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences of every document that carries a notice: ``id_column, license, score, passages``.

    ``templates`` lists licence names and texts; several texts may stand for one
    licence. ``score`` is the best Dice coefficient of the licence in the
    document, ``passages`` the number of distinct passages whose best template
    belongs to it; a licence found only inside longer passages counts one. Texts that are null or have fewer than two words match nothing;
    rows that share an id count as one document. A passage that is equally
    close to several licences counts for the first of them by name.
    """
    known = docs.sparkSession.createDataFrame(templates, "license string, text string")
    known = known.select("license", _pairs(_words(F.col("text"))).alias("pairs")).where(F.size("pairs") > 0)
    known = stored(known.select("license", "pairs", F.size("pairs").alias("template_size"), F.xxhash64("pairs").alias("template")))
    bounds = known.agg(F.min("template_size"), F.max("template_size")).first()
    low, high = (bounds[0] or 1) * threshold / (2 - threshold), (bounds[1] or 0) * (2 - threshold) / threshold
    telling = {pair for _, text in templates for pair in telling_pairs(text, threshold)}
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(_tells(F.col("text"), telling))
    parts = F.array_distinct(F.concat(F.array("text"), F.split("text", r"\n\s*\n"), F.split("text", r"\n")))
    passages = docs.select("id", F.explode(parts).alias("passage")).where(_tells(F.col("passage"), telling))
    passages = passages.select("id", F.xxhash64("passage").alias("passage"), F.lit(-1).alias("start"), F.explode(F.array(_pairs(_words(F.col("passage"))))).alias("pairs"))
    passages = passages.unionAll(_windows(docs, templates, threshold))
    passages = passages.select("id", "passage", "start", "pairs", F.size("pairs").alias("size")).where(F.col("size").between(low, high))
    shared = (
        passages.select("id", "passage", "start", "size", F.explode("pairs").alias("pair"))
        .join(known.select("license", "template", "template_size", F.explode("pairs").alias("pair")), "pair")
        .where(F.least("size", "template_size") * 2 >= threshold * (F.col("size") + F.col("template_size")))
        .groupBy("id", "passage", "start", "size", "license", "template", "template_size")
        .agg(F.countDistinct("pair").alias("shared"))
    )
    scored = shared.withColumn("score", 2 * F.col("shared") / (F.col("size") + F.col("template_size"))).where(F.col("score") >= threshold)
    best = scored.groupBy("id", "passage", (F.col("start") < 0).alias("whole")).agg(F.min(F.struct((-F.col("score")).alias("less"), "license")).alias("best"))
    return best.groupBy(F.col("id").alias(id_column), F.col("best.license").alias("license")).agg(F.max(-F.col("best.less")).alias("score"), F.greatest(F.count_if("whole"), F.lit(1)).alias("passages"))
