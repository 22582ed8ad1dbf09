"""Finds licence notices in documents, line by line.

A logistic regression over sparse word n-grams, trained here on sample notices
and on look-alikes that are none, names the licence family of a line.  The line
must then share enough word pairs with a template of that family; else it is read
together with the lines its notice is wrapped over, and if that does not settle
it either, its licence is unknown.
"""

from __future__ import annotations

import re
from functools import cache, reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"

#: Typical notices, titles, SPDX tags and short forms of each licence family.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the Apache License",
        "Released under the terms of the Apache License 2.0",
        "Apache License",
        "Apache Software License",
        "SPDX-License-Identifier: Apache-2.0",
        "SPDX-License-Identifier: Apache",
        "License: Apache-2.0",
        "Licensed under Apache 2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "This project is licensed under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
        "MIT licensed",
        "Licensed under MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "You can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GPL license",
        "GNU General Public License",
        "SPDX-License-Identifier: GPL",
        "GNU Lesser General Public License",
        "GNU Affero General Public License",
        "General Public License version 2",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "License: GPL",
        "License: GPLv3",
        "License: GPLv2",
        "License: LGPL",
        "License: AGPL",
        "GNU GPL",
        "Licensed under GPL",
        "Licensed under GPLv3",
        "Licensed under GPLv2",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD license",
        "Licensed under the BSD license",
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD",
        "License: BSD",
        "Licensed under BSD",
    ],
    "creative_commons": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution license",
        "Released under CC BY-SA 4.0 license",
        "Creative Commons Attribution 4.0 International",
        "Creative Commons License",
        "SPDX-License-Identifier: CC-BY-4.0",
        "SPDX-License-Identifier: CC",
        "SPDX-License-Identifier: CC0-1.0",
        "License: CC BY",
        "License: CC0",
        "CC BY 4.0",
        "CC BY-SA",
        "CC0 1.0 Universal",
    ],
    "proprietary": ["All rights reserved", "Copyright. All rights reserved", "Copyright by the author, all rights reserved worldwide", "Proprietary license", "License: Proprietary"],
}

#: Names of licences, and sentences that place a text under one of them.
NAMES = {
    "apache": ["Apache License", "Apache License, Version 2.0", "Apache 2.0 license", "Apache Software License 2.0"],
    "mit": ["MIT License", "MIT license (Expat)", "MIT/X11 license"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL license", "GPLv3 license", "GNU General Public License version 2 or later"],
    "bsd": ["BSD License", "BSD 3-Clause License", "two-clause BSD license", "New BSD License"],
    "creative_commons": ["Creative Commons License", "CC BY 4.0 license", "Creative Commons Attribution-ShareAlike 3.0 License", "CC0 1.0 dedication"],
    UNKNOWN: ["Mozilla Public License", "ISC license", "Eclipse Public License 2.0", "Boost Software License", "license of the city council"],
}
GRANTS = [
    "Distributed under the terms of the {}",
    "This software is released under the {}",
    "The source code is available under the {}; see the file LICENSE",
    "Copyright 2019 the authors, {}",
    "All files are subject to the {}",
    "The {} applies to this document",
]

#: Sentences that license no text, whoever they speak of.
ORDINARY = [
    "The {} license plate was stolen",
    "She got a {} license plate for her car",
    "A {} member needs a fishing license",
    "He left {} and lost his driving license",
    "The {} office asked for permission to build",
    "The {} team reserved all rooms",
    "A {} pilot must renew the license every year",
    "The {} restaurant has no license to sell wine",
    "The {} museum holds the copyright of the picture",
    "Without a license the {} shop had to close",
]
SUBJECTS = ["Apache", "MIT", "GNU", "BSD", "GPL", "Creative Commons", "city"]

#: Sentences with the words of a notice that license nothing, and notices of licences outside these families.
LOOKALIKES = [
    "A driving license is required for this job",
    "The restaurant lost its license last year",
    "He holds a pilot license and a copyright lawyer helped him",
    "Permission was denied by the court",
    "All seats are reserved for guests",
    "Copyright law is a field of study",
    "They asked for a new version of the report under the old terms",
    "The table is reserved for the public",
    "Redistribution of wealth is a political question",
    "The Apache helicopter landed",
    "The gnu is an animal of the plains",
    "A license identifier is printed on the card",
    "A marriage license, a fishing license and a license plate",
    "Mozilla Public License 2.0",
    "Eclipse Public License",
    "SPDX-License-Identifier: MPL-2.0",
    "License: ISC",
    "This project is licensed under the ISC license",
    "Distributed under the Boost Software License",
]

#: Every n-gram of the model holds a word that begins with one of these, so a paragraph without them is unknown.
STEMS = ("licens", "licenc", "copyright", "reserved", "redistribut", "permission", "apache", "gnu", "gpl", "bsd", "creative commons", "cc by", "cc0")
_WORD = r"[a-z0-9]+"


def _words(text: str) -> list[str]:
    return re.findall(_WORD, text.lower().replace("licenc", "licens"))


def _ngrams(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:])), *map(" ".join, zip(words, words[1:], words[2:]))}


def _samples() -> list[tuple[list[str], str]]:
    """(n-grams with a licence word, family) of every text to learn from."""
    texts = [(t, family) for family, own in TEMPLATES.items() for t in own]
    texts += [(grant.format(name), family) for family, names in NAMES.items() for name in names for grant in GRANTS]
    texts += [(t, UNKNOWN) for t in LOOKALIKES]
    texts += [(t.format(who), UNKNOWN) for t in ORDINARY for who in SUBJECTS]
    return [(sorted(g for g in _ngrams(_words(t)) if any(s in g for s in STEMS)), family) for t, family in texts]


def _fit(held: np.ndarray, truth: np.ndarray, steps: int, rate: float, shrink: float) -> np.ndarray:
    """Softmax weights, n-grams by families with the bias first; all but the bias shrink towards zero.

    Rare n-grams take longer steps, as few samples speak for them.
    """
    weights = np.zeros((held.shape[1], truth.shape[1]))
    rates = rate / np.sqrt(np.maximum(held.mean(axis=0), 1 / len(held)))[:, None]
    for _ in range(steps):
        weights -= rates * (held.T @ (_chances(held @ weights) - truth)) / len(held)
        weights[1:] = np.sign(weights[1:]) * np.maximum(np.abs(weights[1:]) - rates[1:] * shrink, 0)
    return weights


def _chances(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


@cache
def train(steps: int = 600, rate: float = 0.6, shrink: float = 0.0001, folds: int = 5) -> tuple[dict[str, dict[str, float]], float]:
    """Weights by family and n-gram, and the least probability that names a family.

    The least probability is the one with the fewest errors on samples that the
    model scoring them has not seen: each fold is scored by a model of the others.
    """
    samples, families = _samples(), [*TEMPLATES, UNKNOWN]
    grams = ["", *sorted({g for own, _ in samples for g in own})]
    place = {g: k for k, g in enumerate(grams)}
    held = np.zeros((len(samples), len(grams)))
    held[:, 0] = 1
    for row, (own, _) in zip(held, samples):
        row[[place[g] for g in own]] = 1
    truth = np.array([[family == y for y in families] for _, family in samples], float)
    fold = np.arange(len(samples)) % folds
    unseen = np.zeros_like(truth)
    for k in range(folds):
        unseen[fold == k] = _chances(held[fold == k] @ _fit(held[fold != k], truth[fold != k], steps, rate, shrink))
    best, right = unseen[:, :-1].max(axis=1), unseen[:, :-1].argmax(axis=1) == truth.argmax(axis=1)
    # A sure answer is an error unless its family is right; an unsure one is an error for every notice.
    levels = np.linspace(0.3, 0.95, 66)
    errors = [np.sum((best >= x) & ~right) + np.sum((best < x) & (truth[:, -1] == 0)) for x in levels]
    fewest = levels[np.array(errors) == min(errors)]
    weights = _fit(held, truth, steps, rate, shrink).round(4)
    table = {y: {g: float(v) for g, v in zip(grams, weights[:, k]) if not g or abs(v) > 0.05} for k, y in enumerate(families)}
    return table, float(fewest[len(fewest) // 2])


def _any_stem(text: Column) -> Column:
    """Whether `text` holds a stem; as an array element, `text` is worked out once and not for each stem."""
    return F.exists(F.array(text), lambda x: reduce(or_, [x.contains(s) for s in STEMS]))


def _seams() -> list[str]:
    """Word sequences of templates that show, where a line break cuts them, that a notice goes on."""
    grams = {g for texts in TEMPLATES.values() for t in texts for g in _ngrams(_words(t))}
    return sorted(g for g in grams if g.count(" ") == 2 or (" " in g and any(s in g for s in STEMS)))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, line, wrapped): lines with licence words, and all lines of a wrapped notice as one text."""
    plain = F.regexp_replace(F.regexp_replace("text", r"[^a-z0-9\r\n]+", " "), "licenc", "licens")
    numbered = F.transform(F.split(plain, r"[\r\n]+"), lambda line, k: F.struct(k.alias("paragraph"), F.trim(line).alias("line")))
    parts = docs.select("doc_id", F.filter(numbered, lambda x: x["line"] != "").alias("parts"))

    def ending(x: Column, k: Column) -> Column:
        line = lambda step: F.get("parts", k + step)["line"]
        before = F.substring_index(F.concat_ws(" ", line(-1), x["line"]), " ", -2)
        after = F.substring_index(F.concat_ws(" ", line(1), line(2)), " ", 2)
        last, first = F.substring_index(before, " ", -1), F.substring_index(after, " ", 1)
        cut = reduce(or_, [F.concat_ws(" ", a, b).isin(_seams()) for a, b in ((before, first), (last, after), (last, first))])
        return F.concat_ws("\t", x["paragraph"], x["line"], F.when(cut, "\r").otherwise("\n"))

    runs = parts.select("doc_id", F.explode(F.split(F.array_join(F.transform("parts", ending), ""), "\t\n")).alias("run"))
    runs = runs.select("doc_id", F.split("run", "\t\r").alias("run"))
    runs = runs.select("doc_id", F.transform("run", lambda x: F.substring_index(x, "\t", -1)).alias("texts"), F.transform("run", lambda x: F.substring_index(x, "\t", 1).cast("int")).alias("numbers"))
    runs = runs.withColumn("wrapped", F.array_join("texts", " ")).where(_any_stem(F.col("wrapped")))
    lines = runs.select("doc_id", "texts", "numbers", "wrapped", F.posexplode("texts").alias("k", "line"))
    following = F.coalesce(F.get("texts", F.col("k") + 1), F.lit(""))
    speaks = _any_stem(F.col("line")) | (_any_stem(F.concat_ws(" ", "line", following)) & ~_any_stem(following))
    return lines.where(speaks).select("doc_id", F.get("numbers", F.col("k")).alias("paragraph"), "line", F.when(F.size("texts") > 1, F.col("wrapped")).alias("wrapped"))


def scan_licences(docs: DataFrame, overlap: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, paragraph, family, probability, overlap): every paragraph that speaks of a licence.

    Paragraphs are lines, counted from 0.  A line is settled if the model is sure
    of its family and it has at least `overlap` of the pairs of neighbouring words
    of a template of the family.  One that is not, but begins or ends within a phrase of a
    template, is judged with the lines before and after that the phrase runs
    over.  `family` is `unknown` if neither settles it.  Paragraphs without any
    licence word, and null and empty texts, give no row.
    """
    weights, least = train()
    text = F.lower(F.col(text_col).cast("string"))
    spaced = reduce(lambda x, mark: F.replace(x, F.lit(mark), F.lit(" ")), "-\n\r", F.col("text"))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).where(_any_stem(spaced))
    vocabulary = sorted({g for w in weights.values() for g in w if g})

    def runs(column: str, n: int) -> Column:
        words = F.col(f"{column}_words")
        return F.transform(words, lambda _, k: F.array_join(F.slice(words, k + 1, n), " "))

    def grams(column: str) -> Column:
        return F.array_distinct(F.filter(F.concat(f"{column}_words", f"{column}_pairs", runs(column, 3)), lambda gram: gram.isin(vocabulary)))

    def score(table: dict[str, float], known: str) -> Column:
        values = F.create_map(*[F.lit(x) for g, v in table.items() if g for x in (g, v)])
        return F.exp(F.aggregate(known, F.lit(table[""]), lambda total, g: total + F.coalesce(values[g], F.lit(0.0))))

    def shared(template: str, pairs: str) -> Column:
        words = _words(template)
        own = sorted(set(map(" ".join, zip(words, words[1:]))))
        return F.size(F.array_intersect(pairs, F.array(*map(F.lit, own)))) / F.lit(float(len(own)))

    judged = _lines(texts)
    for c in ("line", "wrapped"):
        judged = judged.withColumn(f"{c}_words", F.split(c, " ")).withColumn(f"{c}_pairs", runs(c, 2)).withColumn(f"{c}_grams", grams(c))
        judged = judged.withColumns({f"{c}_{y}": score(w, f"{c}_grams") for y, w in weights.items()})
        total = reduce(lambda a, b: a + b, [F.col(f"{c}_{y}") for y in weights])
        best = F.greatest(*[F.struct((F.col(f"{c}_{y}") / total).alias("probability"), F.lit(y).alias("family")) for y in TEMPLATES])
        judged = judged.withColumn(f"{c}_best", best)
        most = reduce(lambda rest, y: F.when(F.col(f"{c}_best.family") == y, F.greatest(F.lit(0.0), *[shared(t, f"{c}_pairs") for t in TEMPLATES[y]])).otherwise(rest), TEMPLATES, F.lit(0.0))
        judged = judged.withColumn(f"{c}_overlap", most)
    sure = {c: F.col(c).isNotNull() & (F.col(f"{c}_best.probability") >= least) & (F.col(f"{c}_overlap") >= overlap) for c in ("line", "wrapped")}
    pick = lambda x: F.when(~sure["line"] & sure["wrapped"], F.col(f"wrapped_{x}")).otherwise(F.col(f"line_{x}"))
    found = judged.select("doc_id", "paragraph", pick("best").alias("best"), pick("overlap").alias("overlap"), (sure["line"] | sure["wrapped"]).alias("sure"))
    return found.select("doc_id", "paragraph", F.when(F.col("sure"), F.col("best.family")).otherwise(UNKNOWN).alias("family"), "best.probability", "overlap")
