"""Licence scan: runs of words compared with licence texts and notices by their word pairs.

The templates are full licence texts, the usual headers of source files and
one-sentence notices. A pair of neighbouring words that occurs in a template
tells where the template would begin. The run of the template's length from
there matches when the Dice coefficient of their sets of word pairs reaches
the threshold. Line breaks, punctuation and comment signs play no part, so
wrapped texts match like others.
"""

from __future__ import annotations

import json
import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Licence names and the wording of their usual notices.
NOTICES = [
    ("MIT", "released under the mit license"),
    ("MIT", "licensed under the mit license"),
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("ISC", "licensed under the isc license"),
    ("Apache-2.0", "licensed under the apache license version 2 0"),
    ("Apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                   "with the license"),
    ("GPL-2.0", "this work is licensed under the gnu general public license version 2"),
    ("GPL-3.0", "this work is licensed under the gnu general public license version 3"),
    ("LGPL-2.1", "this work is licensed under the gnu lesser general public license version 2 1"),
    ("LGPL-3.0", "this work is licensed under the gnu lesser general public license version 3"),
    ("AGPL-3.0", "this work is licensed under the gnu affero general public license version 3"),
    ("BSD-2-Clause", "released under the bsd 2 clause license"),
    ("BSD-3-Clause", "released under the bsd 3 clause license"),
    ("MPL-2.0", "this work is subject to the terms of the mozilla public license version 2 0"),
    ("EPL-2.0", "this work is made available under the terms of the eclipse public license 2 0"),
    ("CC0-1.0", "this work is dedicated to the public domain under cc0 1 0"),
    ("CC-BY-4.0", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("CC-BY-4.0", "licensed under cc by 4 0"),
    ("CC-BY-SA-4.0", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("CC-BY-SA-4.0", "licensed under cc by sa 4 0"),
    ("CC-BY-NC-4.0", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("CC-BY-NC-4.0", "licensed under cc by nc 4 0"),
]
GNU_HEADER = (
    "this {0} is free software you can redistribute it and or modify it under the terms of the gnu {1} as published by the "
    "free software foundation either version {2} of the license or at your option any later version this {0} is distributed "
    "in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or "
    "fitness for a particular purpose see the gnu {1} for more details")
HEADERS = [
    ("Apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                   "with the license you may obtain a copy of the license at http www apache org licenses license 2 0 unless "
                   "required by applicable law or agreed to in writing software distributed under the license is distributed "
                   "on an as is basis without warranties or conditions of any kind either express or implied see the license "
                   "for the specific language governing permissions and limitations under the license"),
    ("GPL-2.0", GNU_HEADER.format("program", "general public license", "2")),
    ("GPL-3.0", GNU_HEADER.format("program", "general public license", "3")),
    ("LGPL-2.1", GNU_HEADER.format("library", "lesser general public license", "2 1")),
    ("LGPL-3.0", GNU_HEADER.format("library", "lesser general public license", "3")),
    ("AGPL-3.0", GNU_HEADER.format("program", "affero general public license", "3")),
    ("MPL-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was "
                "not distributed with this file you can obtain one at http mozilla org mpl 2 0"),
    ("EPL-2.0", "this program and the accompanying materials are made available under the terms of the eclipse public "
                "license 2 0 which is available at https www eclipse org legal epl 2 0"),
]
TEXTS = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0",
         "CC0-1.0"]
# The Affero licence is the general one under another name and with this section.
REMOTE_USE = (
    "13 remote network interaction use with the gnu general public license notwithstanding any other provision of this license "
    "if you modify the program your modified version must prominently offer all users interacting with it remotely through a "
    "computer network if your version supports such interaction an opportunity to receive the corresponding source of your "
    "version by providing access to the corresponding source from a network server at no charge through some standard or "
    "customary means of facilitating copying of software this corresponding source shall include the corresponding source for "
    "any work covered by version 3 of the gnu general public license that is incorporated pursuant to the following paragraph "
    "notwithstanding any other provision of this license you have permission to link or combine any covered work with a work "
    "licensed under version 3 of the gnu general public license into a single combined work and to convey the resulting work "
    "the terms of this license will continue to apply to the part which is the covered work but the work with which it is "
    "combined will remain governed by version 3 of the gnu general public license ")
DICE = 0.75
# A template's beginning is told by pairs among this many of its first words, unless both words are as common as these.
OPENING = 60
COMMON = set("a an and any are as at be by for from in is it may not of on or that the this to under will with you".split())


def templates() -> list[tuple[str, list[str]]]:
    """Licence names and words of all templates."""
    folder = files("shelfwise.llm") / "licence_texts"
    texts = [(name, " ".join(re.findall("[a-z0-9]+", (folder / f"{name}.txt").read_text("utf-8").lower()))) for name in TEXTS]
    before, after = re.split("13 use with the gnu affero .*?(?=14 revised versions)", dict(texts)["GPL-3.0"])
    renamed = [part.replace("gnu general public", "gnu affero general public") for part in (before, after)]
    return [(name, text.split()) for name, text in [*NOTICES, *HEADERS, *texts, ("AGPL-3.0", REMOTE_USE.join(renamed))]]


def _pairs(words: list[str]) -> list[str]:
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def _literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _apart(matches: Column) -> Column:
    """Of matches that overlap, the better one; ``matches`` are in order."""
    def add(kept: Column, m: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        better = F.struct(m["score"], m["shared"]) > F.struct(last["score"], last["shared"])
        return (F.when(last.isNull() | (m["start"] > last["end"]), F.concat(kept, F.array(m)))
                .when(better, F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(m))).otherwise(kept))
    return F.aggregate(matches, F.slice(matches, 1, 0), add)


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``licences`` of every row: name and score of each run of words that matches, in order.

    A run takes the template it is most like. Null and empty texts have no licences.
    """
    known, opening = [], {}
    for number, (name, words) in enumerate(templates()):
        pairs = _pairs(words)
        known.append({"licence": name, "length": len(pairs), "pairs": sorted(set(pairs))})
        for at, pair in enumerate(pairs[:OPENING]):
            if not COMMON.issuperset(pair.split()):
                opening.setdefault(pair, []).append({"template": number + 1, "offset": at})
    all_known = _literal(known, "array<struct<licence:string,length:int,pairs:array<string>>>")
    begins = _literal(opening, "map<string,array<struct<template:int,offset:int>>>")

    def template(run: Column) -> Column:
        return F.element_at(all_known, run["template"])

    words = F.regexp_extract_all(F.coalesce(F.lower("text"), F.lit("")), F.lit("[a-z0-9]+"), F.lit(0))
    pairs = F.zip_with("_words", F.slice("_words", F.lit(2), F.greatest(F.size("_words"), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    hits = F.filter(F.transform("_pairs", lambda p, at: F.when(p.isin(list(opening)), F.struct(at.alias("at"), p.alias("pair")))),
                    lambda h: h.isNotNull())
    runs = F.array_distinct(F.flatten(F.transform("_hits", lambda h: F.transform(
        F.element_at(begins, h["pair"]), lambda b: F.struct(
            b["template"].alias("template"), F.greatest(h["at"] - b["offset"], F.lit(0)).alias("start"))))))
    # What a run holds before its first and after its last pair of the template belongs to the text around it.
    runs = F.transform(runs, lambda r: F.struct(r["template"].alias("template"), r["start"].alias("start"), F.slice(
        "_pairs", r["start"] + 1, template(r)["length"]).alias("own")))
    runs = F.transform(runs, lambda r: F.struct(*[r[c].alias(c) for c in ("template", "start", "own")], F.array_intersect(
        r["own"], template(r)["pairs"]).alias("shared")))
    runs = F.filter(runs, lambda r: (2 - DICE) * F.size(r["shared"]) >= DICE * F.size(template(r)["pairs"]))
    runs = F.transform(runs, lambda r: F.struct(
        *[r[c].alias(c) for c in ("template", "start", "own", "shared")],
        F.array_position(r["own"], F.element_at(r["shared"], 1)).cast("int").alias("first"),
        F.array_position(r["own"], F.element_at(r["shared"], -1)).cast("int").alias("last")))
    matches = F.transform(runs, lambda r: F.struct(
        (r["start"] + r["first"]).alias("start"), (r["start"] + r["last"]).alias("end"), F.size(r["shared"]).alias("shared"),
        (2 * F.size(r["shared"]) / (F.size(F.array_distinct(F.slice(r["own"], r["first"], r["last"] - r["first"] + 1)))
                                    + F.size(template(r)["pairs"]))).alias("score"),
        template(r)["licence"].alias("licence")))
    found = docs.select("doc_id", words.alias("_words")).select("doc_id", pairs.alias("_pairs")).select(
        "doc_id", "_pairs", hits.alias("_hits")).select(
            "doc_id", F.sort_array(F.filter(matches, lambda m: m["score"] >= DICE)).alias("_matches"))
    return found.select("doc_id", F.transform(_apart(F.col("_matches")), lambda m: F.struct(
        m["score"].alias("score"), m["licence"].alias("licence"))).alias("licences"))


def licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document, how many notices or licence texts it holds, and the best score."""
    found = scan_licences(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.array_join(F.array_sort(F.array_distinct("licences.licence")), ",").alias("licences"),
                        F.size("licences").cast("long").alias("n_notices"),
                        F.coalesce(F.array_max("licences.score"), F.lit(0.0)).alias("score"))
