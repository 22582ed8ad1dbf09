"""Language, quality and licence models on small texts made up for the test."""

import random

from crease.llm import language, licences, quality
from crease.llm.ngrams import labelled_sample

SAMPLES = {
    "en": "the house was in the old town and they went with their friends through that street",
    "de": "das haus war in der alten stadt und sie gingen mit ihren freunden durch die strasse",
    "fr": "la maison était dans la vieille ville et ils allaient avec leurs amis dans cette rue",
    "es": "la casa estaba en la ciudad vieja y ellos iban con sus amigos por aquella calle",
}


def sentences(lang, n, seed):
    rng, words = random.Random(f"{lang}{seed}"), SAMPLES[lang].split()
    return [" ".join(rng.choices(words, k=12)) for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    learn = spark.createDataFrame([(k, t, lang) for lang in SAMPLES for k, t in enumerate(sentences(lang, 40, 1))] + [(900, None, "en"), (901, "x", None)], "doc_id long, text string, lang string")
    asked = [(lang, t) for lang in SAMPLES for t in sentences(lang, 25, 2)]
    docs = spark.createDataFrame([(k, t, "score") for k, (_, t) in enumerate(asked)] + [(1000, None, ""), (1001, "", ""), (1002, "12 .. 3", "")], "doc_id long, text string, lang_pred string")
    got = {r["doc_id"]: r for r in language.predict_languages(docs, learn).collect()}
    assert sum(got[k]["lang_pred"] == lang for k, (lang, _) in enumerate(asked)) >= 0.95 * len(asked)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert [got[k]["lang_pred"] for k in (1000, 1001, 1002)] == ["und"] * 3
    assert sorted(r["doc_id"] for r in language.known_language_only(docs, learn).collect()) == list(range(100))
    assert {r["lang_pred"] for r in language.predict_languages(docs, learn.where("false")).collect()} == {"und"}


def test_every_label_is_sampled(spark):
    rows = spark.range(6000).selectExpr("id AS doc_id", "if(id < 3000, 'common', concat('rare', id % 1500)) AS lang")
    got = {r["lang"]: r["count"] for r in labelled_sample(rows, "lang", 5).groupBy("lang").count().collect()}
    assert got == {"common": 5, **{f"rare{k}": 2 for k in range(1500)}}


def test_quality_of_unseen_texts(spark):
    good = [t for lang in SAMPLES for t in sentences(lang, 30, 3)]
    junk = [" | ".join(t.split()) + " %%%" for t in good]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(good + junk)] + [(500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < len(good))) for k in range(2 * len(good)) if k % 3] + [(500, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, labels).collect()}
    assert len(got) == 2 * len(good) + 1 and all(0 <= s <= 1 for s in got.values())
    unseen = [k for k in range(2 * len(good)) if k % 3 == 0]
    assert sum((got[k] > 0.5) == (k < len(good)) for k in unseen) >= 0.95 * len(unseen)
    assert {r["score"] for r in quality.score_quality(docs, labels.where("false")).collect()} == {0.5}


def test_licences(spark):
    rows = [
        (1, "Some prose.\nLicensed under the Apache License, Version 2.0.\n\nMore prose"),
        (2, "Released under the MIT License.\nAll rights reserved."),
        (3, "He lost his driving license at sea."),
        (4, "Nothing to see"),
        (5, None),
        (6, ""),
        (7, "Licensed under CC BY-SA 3.0"),
    ]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in got) == [(1, 1, "apache"), (2, 0, "mit"), (2, 1, "proprietary"), (3, 0, "unknown"), (7, 0, "creative_commons")]


def test_short_and_wrapped_licence_notices(spark):
    short = {
        "apache": ["SPDX-License-Identifier: Apache-2.0", "Apache License", "License: Apache-2.0"],
        "mit": ["License: MIT", "The MIT License (MIT)", "Licence: MIT", "// SPDX-License-Identifier: MIT"],
        "gpl": ["GNU General Public License v2", "SPDX-License-Identifier: GPL-2.0-only", "License: GPLv3"],
        "bsd": ["BSD 3-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
        "creative_commons": ["SPDX-License-Identifier: CC-BY-SA-4.0", "CC0 1.0 Universal"],
        "unknown": ["Mozilla Public License 2.0", "License: ISC", "A fishing license"],
    }
    wrapped = {
        "This work is licensed under the GNU\nGeneral Public License, version 3.": {0: "gpl", 1: "gpl"},
        "# This work is\n# licensed under\n#\n# the GNU General\n# Public License": {1: "gpl", 3: "gpl", 4: "gpl"},
        "Redistribution and use in source and\r\nbinary forms, with or without\r\nmodification, are permitted": {0: "bsd"},
        "It is under a Creative\nCommons Attribution 4.0 International one": {0: "creative_commons"},
        "He lost his driving license.\nReleased under the MIT\nLicense.\nAll rights reserved.": {0: "unknown", 2: "mit", 3: "proprietary"},
    }
    cases = [(t, {0: family}) for family, texts in short.items() for t in texts] + list(wrapped.items())
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {k: {} for k in range(len(cases))}
    for r in licences.scan_licences(docs).collect():
        got[r["doc_id"]][r["paragraph"]] = r["family"]
    assert [(t, got[k]) for k, (t, _) in enumerate(cases)] == cases


def test_licence_precision_and_recall_on_unseen_lines(spark):
    # Made-up lines, none of which the model learns from.
    notices = {
        "apache": ["You may use this module under the Apache License 2.0.", "apache license v2, see NOTICE", "The library is published under Apache License terms"],
        "mit": ["This package is free software (MIT License)", "Code: MIT license, text: see below", "Our tools are offered under the MIT license"],
        "gpl": ["This program is covered by the GNU General Public License", "It may be copied under the GNU General Public License v3+", "Free software under the GNU GPL"],
        "bsd": ["The driver carries a 3-clause BSD license", "Provided under the BSD license by its authors", "Use of this source code is governed by a BSD-style license"],
        "creative_commons": ["Photo by the author, CC BY 4.0", "Text shared under a Creative Commons License", "Images: CC BY-SA 3.0"],
        "proprietary": ["(c) 2018 Example Press. All rights reserved.", "No part may be copied; all rights reserved"],
    }
    ordinary = [
        "Apache tribe members need a fishing license",
        "The university awarded him a BSD license plate",
        "An MIT professor lost his driving license",
        "The gnu needs no hunting license",
        "The Apache helicopter crew had permission to land",
        "Her licence to practise law was renewed",
        "All seats were reserved and the rights sold",
        "The commons were open to creative people with a license",
        "Copyright law protects authors",
        "They ran a bar without a liquor license",
        "Released under the Mozilla Public License",
        "The band asked MIT for permission to play",
    ]
    cases = [(t, family) for family, texts in notices.items() for t in texts] + [(t, "unknown") for t in ordinary]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: r["family"] for r in licences.scan_licences(docs).collect()}
    answers = [(t, family, got.get(k, "unknown")) for k, (t, family) in enumerate(cases)]
    named = [a for a in answers if a[2] != "unknown"]
    right = [a for a in named if a[1] == a[2]]
    wrong = [a for a in answers if a[1] != a[2]]
    assert answers[-12][2] == answers[-11][2] == "unknown", wrong
    assert len(right) >= 0.95 * len(named) and len(right) >= 0.9 * (len(cases) - len(ordinary)), wrong
