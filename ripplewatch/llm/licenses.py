"""Find licence notices in documents and name the licence.

The words of all notice templates form one generalised suffix automaton, which
knows every run of words that stands in any template. A file is streamed
through it; at each word the automaton gives the longest run that ends there
and stands in a template (the matching statistics). Long runs are chained, in
template order, into covered spans, and a licence is named when its notice is
covered well enough. Gaps, such as a year or a holder's name, cost only the
words they replace.

A licence's own name is too short for that: it counts wherever all its words
stand in a row, whatever sentence is around it. Of names that overlap the
longest counts, and a name inside a notice corrects the notice, as the headers
of related licences differ in little else.

Only words of the template vocabulary can match, so array operations first
pick the stretches of such words, and the automaton reads nothing else.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ripplewatch.llm.blocks import contains
from ripplewatch.llm.texts import LETTERS_DIGITS, Texts, Words, slices, texts_of

# Short phrases that name a licence wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Names of licences by label, as sentences, badges and package metadata write them.
NAMES = {
    "apache": ("apache license", "apache licence", "apache software license"),
    "apache-2.0": (
        "apache 2.0", "apache license 2.0", "apache license version 2.0", "apache license v2.0", "apache license v 2.0",
        "apache license 2", "apache license version 2", "apache license v2", "apache software license 2.0",
        "apache software license version 2.0",
    ),
    "mit": ("mit license", "mit licence", "license mit", "identifier mit"),
    "bsd": (
        "bsd license", "bsd licence", "bsd style license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd",
        "two clause bsd", "three clause bsd", "license bsd",
    ),
    "isc": ("isc license", "isc licence", "license isc", "identifier isc"),
    "gpl": ("gnu general public license", "gnu gpl", "gplv2", "gplv3", "gpl v2", "gpl v3", "gpl 2.0", "gpl 3.0"),
    "lgpl": (
        "lesser general public license", "library general public license", "gnu lgpl", "lgplv2", "lgplv3", "lgpl v2", "lgpl v3",
        "lgpl 2.0", "lgpl 2.1", "lgpl 3.0",
    ),
    "agpl": ("affero general public license", "gnu agpl", "agplv3", "agpl v3", "agpl 3.0"),
    "mpl": ("mozilla public license",),
    "mpl-2.0": (
        "mpl 2.0", "mozilla public license 2.0", "mozilla public license version 2.0", "mozilla public license v2.0",
        "mozilla public license v 2.0",
    ),
    "cc0": ("cc0", "creative commons zero"),
    "unlicense": ("unlicense",),
    "cc-by": ("creative commons attribution",),
    "cc-by-sa": ("cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"),
    "cc-by-nd": ("cc by nd", "creative commons attribution noderivatives", "creative commons attribution noderivs"),
    "cc-by-nc": ("cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"),
    "cc-by-nc-sa": ("cc by nc sa", "creative commons attribution noncommercial sharealike"),
    "cc-by-nc-nd": ("cc by nc nd", "creative commons attribution noncommercial noderivatives"),
}

# Notices as projects print them in file headers and page footers, and the
# clauses that tell short licence texts apart.
TEMPLATES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)
MIN_RUN = 3  # words in a row that count as a match
MIN_COVER = 0.7  # share of a notice's words that must be covered
MAX_GAP = 12  # words between two runs of one notice

WORD = LETTERS_DIGITS


def _codes(part: Texts) -> tuple[Words, np.ndarray]:
    lowered = part.lowered()
    words = lowered.words(WORD)
    return words, lowered.spans()(words.starts, words.ends)


def _codes_of(phrase: str) -> np.ndarray:
    return _codes(texts_of(pa.array([phrase])))[1]


class Notices:
    """A generalised suffix automaton over the words of notice templates."""

    def __init__(self, templates=TEMPLATES):
        words = [_codes_of(text) for _, text in templates]
        self.labels = [label for label, _ in templates]
        self.sizes = [len(x) for x in words]
        self.vocabulary = np.unique(np.concatenate(words))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # template -> where a run of this state ends in it
        for template, codes in enumerate(words):
            last = 0
            for place, word in enumerate(np.searchsorted(self.vocabulary, codes).tolist()):
                last = self._extend(last, word)
                self.ends[last].setdefault(template, place + 1)
        # A run stands wherever a longer run that ends with it stands.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            for template, place in self.ends[state].items():
                self.ends[self.link[state]].setdefault(template, place)

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly ``state``'s run and ``word``, parted from longer runs if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def runs(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Maximal runs of ``words`` that stand in a template: end, length, state."""
        state = length = 0
        for at, word in enumerate(words):
            before, had = state, length
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if had >= MIN_RUN and length < had:
                yield at, had, before
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length >= MIN_RUN:
            yield len(words), length, state

    def covered(self, stretches: list[tuple[int, list[int]]]) -> list[dict]:
        """Spans of one document that cover a notice well enough."""
        chains: dict[int, list[list[int]]] = {}
        for start, words in stretches:
            for end, length, state in self.runs(words):
                for template, place in self.ends[state].items():
                    known = chains.setdefault(template, [])
                    low, high = start + end - length, start + end
                    # Continue the last chain if this run comes later in the notice too.
                    if known and place > known[-1][3] and 0 <= low - known[-1][1] + length and low - known[-1][1] <= MAX_GAP:
                        chain = known[-1]
                        chain[2] += min(length, place - chain[3], high - chain[1])
                        chain[1], chain[3] = high, place
                    else:
                        known.append([low, high, length, place])
        return [
            {"label": self.labels[t], "first": low, "length": high - low, "cover": cover / self.sizes[t]}
            for t, known in chains.items()
            for low, high, cover, _ in known
            if cover >= MIN_COVER * self.sizes[t]
        ]


class Names:
    """Licence names, found wherever their words stand in a row."""

    def __init__(self, names: dict[str, tuple[str, ...]]):
        self.names = [(_codes_of(name), label) for label, own in names.items() for name in own]
        self.first = np.unique(np.array([codes[0] for codes, _ in self.names], np.uint64))

    def find(self, words: Words, codes: np.ndarray) -> dict[int, list[dict]]:
        """Spans of names by document; of names that overlap, the longest."""
        begins = np.flatnonzero(contains(self.first, codes))
        owner = np.searchsorted(words.first, begins, side="right") - 1
        room = words.first[owner + 1] - begins
        found: dict[int, list[dict]] = {}
        taken = np.zeros(len(codes), bool)
        for name, label in sorted(self.names, key=lambda x: -len(x[0])):
            fits = room >= len(name)
            at, by = begins[fits], owner[fits]
            for k, word in enumerate(name):
                same = codes[at + k] == word
                at, by = at[same], by[same]
            free = ~(taken[at] | taken[at + len(name) - 1])  # a longer name would cover an end
            at, by = at[free], by[free]
            for k in range(len(name)):
                taken[at + k] = True
            for place, doc in zip((at - words.first[by]).tolist(), by.tolist()):
                found.setdefault(doc, []).append({"label": label, "first": place, "length": len(name), "cover": 1.0})
        return found


def _settled(notices: list[dict], names: list[dict]) -> list[dict]:
    """Notices that no name inside them contradicts, and names that no notice already tells."""
    names = sorted(names, key=lambda x: x["first"])
    starts, ends = [x["first"] for x in names], [x["first"] + x["length"] for x in names]
    kept, told = [], set()
    for notice in notices:
        inside = range(bisect_right(ends, notice["first"]), bisect_left(starts, notice["first"] + notice["length"]))
        if all(notice["label"].startswith(names[i]["label"]) for i in inside):
            kept.append(notice)
            told.update(inside)
    return kept + [name for i, name in enumerate(names) if i not in told]


def _stretches(words: Words, known: np.ndarray, places: np.ndarray) -> dict[int, list[tuple[int, list[int]]]]:
    """Runs of at least ``MIN_RUN`` vocabulary words, by document."""
    owner = words.owner()
    edge = np.ones(len(known), bool)
    edge[1:] = (known[1:] != known[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(edge)
    lengths = np.diff(np.append(starts, len(known)))
    found: dict[int, list[tuple[int, list[int]]]] = {}
    for start, length in zip(*(x[known[starts] & (lengths >= MIN_RUN)].tolist() for x in (starts, lengths))):
        doc = int(owner[start])
        found.setdefault(doc, []).append((start - int(words.first[doc]), places[start : start + length].tolist()))
    return found


_SPAN = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("first", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("cover", T.DoubleType()),
    ]
)
_OWN = (
    ("n_words", T.LongType()), ("n_base", T.LongType()), ("first_word", T.LongType()), ("last_word", T.LongType()),
    ("base_labels", T.StringType()), ("labels", T.StringType()), ("score", T.DoubleType()), ("notices", T.ArrayType(_SPAN)),
)


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates=TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    names: dict[str, tuple[str, ...]] = NAMES,
) -> DataFrame:
    """All documents with the licences they name.

    Adds ``n_words``, ``n_base`` (places of ``phrases``), ``first_word`` and
    ``last_word`` (first and last such place, null without one),
    ``base_labels``, ``labels`` (these and the notices' labels, sorted and
    joined by commas; empty without any), ``score`` (1 with a phrase, else the
    best cover of a notice, else 0) and ``notices`` (spans by word of covered
    notices and of licence names).
    Input columns of those names are replaced. A null text counts as empty.
    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. One pass over the documents; nothing is shuffled.
    """
    docs = docs.drop(*(n for n, _ in _OWN))
    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, kind) for n, kind in _OWN)])
    notices, known_names = Notices(templates), Names(names)
    base = [(_codes_of(phrase), label) for phrase, label in phrases.items()]
    kinds = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("length", pa.int64()), ("cover", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {n: [] for n, _ in _OWN}
            for _, _, part in slices(texts_of(batch.column(text))):
                words, codes = _codes(part)
                places = np.minimum(np.searchsorted(notices.vocabulary, codes), len(notices.vocabulary) - 1)
                stretches = _stretches(words, notices.vocabulary[places] == codes, places)
                owner, hits, called = words.owner(), {}, known_names.find(words, codes)
                for phrase, label in base:
                    fits = words.fits(len(phrase))
                    for k, word in enumerate(phrase):
                        fits &= codes[k : k + len(fits)] == word
                    for at in np.flatnonzero(fits).tolist():
                        hits.setdefault(int(owner[at]), []).append((at - int(words.first[owner[at]]), label))
                for doc, n in enumerate(words.counts().tolist()):
                    own = hits.get(doc, [])
                    spans = _settled(notices.covered(stretches[doc]) if doc in stretches else [], called.get(doc, []))
                    named = {label for _, label in own}
                    rows["n_words"].append(n)
                    rows["n_base"].append(len(own))
                    rows["first_word"].append(min(own)[0] if own else None)
                    rows["last_word"].append(max(own)[0] if own else None)
                    rows["base_labels"].append(",".join(sorted(named)))
                    rows["labels"].append(",".join(sorted(named | {x["label"] for x in spans})))
                    rows["score"].append(1.0 if own else min(1.0, max((x["cover"] for x in spans), default=0.0)))
                    rows["notices"].append(spans)
            columns = dict(zip(batch.schema.names, batch.columns))
            types = {"base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "notices": kinds}
            columns |= {n: pa.array(values, types.get(n, pa.int64())) for n, values in rows.items()}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(scan, schema)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: licence phrases, and the licences its notices name."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).drop("text")
