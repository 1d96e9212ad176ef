"""Finds licence texts with a positional index of their rare words.

Each template is a run of words that a licence notice contains, with key phrases
that every match holds.  The rarest words of these phrases, by how few documents
of the corpus hold them, are indexed with their places in the template.  Each
file is looked up by its own rarest ones: of a template's indexed words, the two
that stand in the file at the fewest places.  Where both point at the same start,
the key phrases must stand exactly and enough of the other words agree.

All work is done inside a row with array functions, so nothing is shuffled but
the counts of a few dozen words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txpulse.llm.text import folded_words


@dataclass(frozen=True)
class Template:
    """``text`` and the ``phrase`` in it that must stand exactly, as must those in
    ``also``, all in lower case with single spaces; of all words, the share
    ``least`` must agree."""

    label: str
    text: str
    phrase: str
    least: float = 0.75
    also: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def phrases(self) -> dict[str, int]:
        """The key phrases with their places in the template, in words."""
        return {p: f" {self.text} ".split(f" {p} ")[0].count(" ") if self.text != p else 0
                for p in (self.phrase, *self.also)}

    @property
    def phrase_place(self) -> int:
        return self.phrases[self.phrase]


#: Names by which a text refers to a licence.
NAMES = [Template(label, name, name) for label, name in (
    ("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))]

#: Opening or defining sentences of common licence notices.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("apache", "you may not use this file except in compliance with the license", "except in compliance with"),
    Template("gpl", "this program is free software you can redistribute it and or modify it", "redistribute it and or modify"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "source and binary forms"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "distribute this software for any purpose"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
    Template("cc", "this work is licensed under a creative commons attribution", "creative commons attribution"),
]


def _gnu(label: str, subject: str, name: str, version: str) -> Template:
    return Template(label, f"this {subject} is free software you can redistribute it and or modify it under the terms of "
                    f"the gnu {name} public license as published by the free software foundation either version {version} "
                    "of the license or at your option any later version",
                    f"gnu {name} public license", also=(f"version {version} of the license",))


#: Passages that tell the versions and variants of these licences apart.
VERSIONS = [
    _gnu("gpl-2.0", "program", "general", "2"), _gnu("gpl-3.0", "program", "general", "3"),
    _gnu("lgpl-2.1", "library", "lesser general", "2 1"), _gnu("lgpl-3.0", "library", "lesser general", "3"),
    _gnu("agpl-3.0", "program", "affero general", "3"),
    Template("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in "
             "compliance with the license you may obtain a copy of the license at",
             "apache license version 2 0", also=("except in compliance with",)),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the "
             "mpl was not distributed with this file you can obtain one at", "mozilla public license v 2 0"),
    # The two-clause form goes from its second condition straight to the disclaimer.
    Template("bsd-2-clause", "in the documentation and or other materials provided with the distribution this software is "
             "provided by the copyright holders and contributors as is", "with the distribution this software is provided by"),
    Template("bsd-3-clause", "nor the names of its contributors may be used to endorse or promote products derived from this "
             "software without specific prior written permission", "endorse or promote products derived from this software"),
]


def document_frequencies(words: DataFrame, templates: list[Template]) -> dict[str, int]:
    """In how many rows each word of the templates' key phrases occurs; words: column ``words``."""
    vocabulary = sorted({w for t in templates for p in t.phrases for w in p.split()})
    held = F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))
    counts = words.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts}


def rare_words(template: Template, frequencies: dict[str, int], keep: int = 4) -> list[tuple[str, int]]:
    """The ``keep`` words of highest inverse document frequency in the template's
    key phrases, with their places in the template.  Any other word may differ in
    a text that matches, so none is needed to find the place."""
    places = {}
    for phrase, start in template.phrases.items():
        for i, word in enumerate(phrase.split()):
            places.setdefault(word, start + i)
    idf = {w: -math.log1p(frequencies[w]) for w in places}
    return [(w, places[w]) for w in sorted(idf, key=lambda w: (-idf[w], w))[:keep]]


def _index_entry(template: Template, rare: list[tuple[str, int]], is_name: bool) -> Column:
    """A template with the postings of its rare words as a literal."""
    postings = [F.struct(F.lit(w).alias("word"), F.lit(p).alias("at")) for w, p in rare]
    phrases = [F.struct(F.lit(p).alias("text"), F.lit(at).alias("at"), F.lit(len(p.split())).alias("size"))
               for p, at in template.phrases.items()]
    return F.struct(F.lit(template.label).alias("label"), F.lit(is_name).alias("is_name"),
                    F.array(*map(F.lit, template.words)).alias("words"), F.lit(float(template.least)).alias("least"),
                    F.array(*postings).alias("postings"), F.array(*phrases).alias("phrases"))


def _matches(template: Column) -> Column:
    """``(label, is_name, start, share)`` for every place where the template
    stands; reads the columns ``__words`` and ``__rare_places``."""
    size = F.size(template["words"])

    def starts(posting: Column) -> Column:
        found = F.filter("__rare_places", lambda x: x["word"] == posting["word"])
        places = F.transform(found, lambda x: x["place"] - posting["at"])
        return F.struct(F.size(places).alias("n"), places.alias("starts"))

    rarest = F.slice(F.array_sort(F.transform(template["postings"], starts)), 1, 2)
    agreed = F.aggregate(rarest, rarest[0]["starts"], lambda both, x: F.array_intersect(both, x["starts"]))

    def stands(s: Column) -> Column:
        exact = F.forall(template["phrases"], lambda p: F.array_join(
            F.slice("__words", s + 1 + p["at"], p["size"]), " ") == p["text"])
        return (s >= 0) & (s + size <= F.size("__words")) & exact

    def match(s: Column) -> Column:
        same = F.zip_with(F.slice("__words", s + 1, size), template["words"], lambda a, b: (a == b).cast("int"))
        share = F.aggregate(same, F.lit(0), lambda n, x: n + x) / size
        return F.struct(template["label"].alias("label"), template["is_name"].alias("is_name"), s.alias("start"),
                        share.alias("share"))

    # The start is checked first: slices must not begin before a text.
    inside = F.filter(agreed, lambda s: s >= 0)
    return F.filter(F.transform(F.filter(inside, stands), match), lambda m: m["share"] >= template["least"])


def scan_licenses(documents: DataFrame, text: str = "text", names: list[Template] | None = None,
                  notices: list[Template] | None = None) -> DataFrame:
    """Add what each text says about its licence.

    ``n_words``; ``name_places``, an array of ``(label, start)`` in words from 0
    for every licence name; ``notice_labels`` of the notices found; ``score``,
    the best share of agreeing words, 1 for a name and 0 without any match.
    Null and empty texts have no words and match nothing.  Columns of the input
    that have one of these four names, in any case, are replaced.
    """
    names, notices = NAMES if names is None else names, NOTICES + VERSIONS if notices is None else notices
    templates = names + notices
    rows = documents.withColumn("__words", folded_words(F.col(text)))
    frequencies = document_frequencies(rows.select(F.col("__words").alias("words")), templates)
    rare = [rare_words(t, frequencies) for t in templates]
    looked_up = sorted({w for pairs in rare for w, _ in pairs})
    marked = F.transform("__words", lambda w, i: F.when(w.isin(looked_up), F.struct(w.alias("word"), i.alias("place"))))
    rows = rows.withColumn("__rare_places", F.filter(marked, lambda x: x.isNotNull()))
    held = F.array_distinct(F.transform("__rare_places", lambda x: x["word"]))
    index = F.array(*[_index_entry(t, r, i < len(names)) for i, (t, r) in enumerate(zip(templates, rare))])
    # Templates of which the file lacks an indexed word can't stand in it.
    possible = F.filter(index, lambda t: F.forall(t["postings"], lambda p: F.array_contains("__held", p["word"])))
    found = rows.withColumn("__held", held).withColumn("__found", F.flatten(F.transform(possible, _matches)))
    out = found.withColumns({
        "n_words": F.size("__words").cast("long"),
        "name_places": F.transform(F.filter("__found", lambda m: m["is_name"]),
                                   lambda m: F.struct(m["label"].alias("label"), m["start"].alias("start"))),
        "notice_labels": F.array_distinct(F.transform(F.filter("__found", lambda m: ~m["is_name"]), lambda m: m["label"])),
        "score": F.coalesce(F.array_max(F.transform("__found", lambda m: m["share"])), F.lit(0.0)),
    })
    return out.drop("__words", "__rare_places", "__held", "__found")
