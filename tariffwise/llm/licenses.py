"""Licences named or quoted in texts, found through a positional index of rare words.

Licence templates are indexed by word and position. Word frequencies over all documents tell which
licence words are rare. Each document looks up its rarest licence words; the postings agree on
a template and on the place where it would start; the template is reported if enough of its rare
words stand where it has them and its mandatory phrase is there too. Naming phrases, such as
``mit license``, are templates of their own that must be there word for word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwise.llm.storage import bound_batches
from tariffwise.llm.words import word_frequencies, words_of

RARE_WORDS = 12
LEAST_SHARE = 0.6


@dataclass(frozen=True)
class LicenseTemplate:
    """label is reported where the words of text are found together with the mandatory phrase."""

    label: str
    text: str
    phrase: str


#: Phrases that name a licence, and the licence's label.
NAMING_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening or characteristic sentences of common licences.
TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "free of charge",
    ),
    LicenseTemplate(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
        "as is basis",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "free software",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "source and binary forms",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "with or without fee",
    ),
    LicenseTemplate("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla public license"),
    LicenseTemplate("cc-by", "Licensed under CC BY 4.0", "cc by 4 0"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved", "all rights reserved"),
)


class LicenseIndex:
    """Positional postings of the templates' rare words and of the naming phrases."""

    def __init__(self, templates: Sequence[LicenseTemplate], phrases: dict[str, str], frequency: dict[bytes, int]) -> None:
        rarity = lambda word: (frequency.get(word, 0), word)
        self.templates, self.labels = templates, list(phrases.values())
        self.phrases = [words_of(p) for p in phrases]
        self.mandatory = [words_of(t.phrase) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.rare_places: list[int] = []
        for number, template in enumerate(templates):
            words = words_of(template.text)
            rare = set(sorted(set(words), key=rarity)[:RARE_WORDS])
            places = [(i, w) for i, w in enumerate(words) if w in rare]
            self.rare_places.append(len(places))
            for i, word in places:
                self.postings[word].append((number, i))
        # A phrase is looked up at its rarest word.
        self.anchors = [min(range(len(p)), key=lambda i: rarity(p[i])) for p in (*self.phrases, *self.mandatory)]
        self.vocabulary = frozenset(self.postings) | {p[a] for p, a in zip((*self.phrases, *self.mandatory), self.anchors)}

    def _places(self, phrase: list[bytes], anchor: int, words: list[bytes], at: dict[bytes, list[int]]) -> list[int]:
        starts = (i - anchor for i in at.get(phrase[anchor], ()))
        return [s for s in starts if s >= 0 and words[s : s + len(phrase)] == phrase]

    def scan(self, text: str | None) -> dict:
        words = words_of(text)
        at: dict[bytes, list[int]] = defaultdict(list)
        if not self.vocabulary.isdisjoint(words):
            for i, word in enumerate(words):
                if word in self.vocabulary:
                    at[word].append(i)
        named = [self._places(p, a, words, at) for p, a in zip(self.phrases, self.anchors)]
        aligned: Counter[tuple[int, int]] = Counter()
        for word, places in at.items():
            for number, position in self.postings.get(word, ()):
                aligned.update((number, place - position) for place in places)
        best: dict[str, float] = {}
        for (number, start), hits in aligned.items():
            share, label = hits / self.rare_places[number], self.templates[number].label
            if share >= LEAST_SHARE and share > best.get(label, 0):
                phrase, anchor = self.mandatory[number], self.anchors[len(self.phrases) + number]
                end = start + len(words_of(self.templates[number].text))
                if any(start <= p <= end for p in self._places(phrase, anchor, words, at)):
                    best[label] = share
        starts = sorted(s for places in named for s in places)
        naming = sorted({label for label, places in zip(self.labels, named) if places})
        return {
            "n_words": len(words),
            "n_named": len(starts),
            "first_word": starts[0] if starts else None,
            "last_word": starts[-1] if starts else None,
            "named": naming,
            "labels": sorted({*naming, *best}),
            "score": 1.0 if starts else max(best.values(), default=0.0),
        }


RESULT = "n_words long, n_named long, first_word long, last_word long, named array<string>, labels array<string>, score double"


def license_column(text: Column, index: LicenseIndex) -> Column:
    @F.pandas_udf(RESULT)
    def of(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([index.scan(t) for t in texts], columns=[c.split()[0] for c in RESULT.split(", ")])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return of(text)


def licensed_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: dict[str, str] = NAMING_PHRASES,
) -> DataFrame:
    """One row per document: id, number of words, places of naming phrases, labels and score.

    score is 1 where a phrase names a licence, else the largest share of a reported template's rare
    words that stand in place. A null or empty text has no words, null places, no labels and score
    0. Repeated rows stay repeated, other columns are ignored, an empty table gives an empty result.
    """
    bound_batches(documents.sparkSession)
    every = {w for t in templates for w in words_of(t.text + " " + t.phrase)} | {w for p in phrases for w in words_of(p)}
    frequency, _ = word_frequencies(documents, text_column, sorted(every))
    found = license_column(F.col("text"), LicenseIndex(templates, phrases, frequency))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.select(F.col("id").alias(id_column), found.alias("found")).select(id_column, "found.*")
