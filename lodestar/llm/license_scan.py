"""Licence texts in files, by a suffix automaton of licence wordings.

The automaton holds every run of words of all templates. A file is streamed
through it word by word, which gives the longest run of template words that
ends at each word. Long runs that follow each other in file and template are
chained; a template counts as found when its chain covers enough of it.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.llm.common import PLAIN_BYTES

#: Phrases that count wherever their words stand together, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wordings by which the licences are recognised, with their labels.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license-2.0 unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "licensed under the mit license"),
    ("mit", "released under the mit license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2.0 if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("cc-by-nc", "licensed under cc by-nc 4.0"),
    ("cc-by-sa", "licensed under cc by-sa 4.0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4.0 international license"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]


def words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and bytes outside ASCII, with A-Z lower-cased."""
    return (text or b"").translate(PLAIN_BYTES).split()


class LicenceAutomaton:
    """Suffix automaton over the words of several templates."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        self.labels = [label for label, _ in templates] + list(phrases.values())
        self.texts = [words(t.encode()) for t in [*(t for _, t in templates), *phrases]]
        self.phrases = range(len(templates), len(self.texts))
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # (template, end) of what a state spells
        for t, text in enumerate(self.texts):
            last = 0
            for i, w in enumerate(text):
                last = self._extend(last, w)
                self.ends[last].add((t, i + 1))
        for s in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.ends[self.link[s]] |= self.ends[s]
        # phrases that end where a state's words end, through its suffixes
        self.whole: list[list[int]] = [[] for _ in self.next]
        for p in self.phrases:
            state = 0
            for w in self.texts[p]:
                state = self.next[state][w]
            for s in range(1, len(self.next)):
                up = s
                while up > 0 and up != state:
                    up = self.link[up]
                if up == state:
                    self.whole[s].append(p)

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state for ``before`` and ``word``, with no longer strings in it."""
        to = self.next[before][word]
        if self.length[to] == self.length[before] + 1:
            return to
        copy = self._state(self.length[before] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = copy
        while before >= 0 and self.next[before].get(word) == to:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def runs(self, text: list[bytes], least: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Stream a file: phrases as (start, phrase), and runs of at least
        ``least`` words that can't be made longer, as (start, end, state)."""
        known, steps, link, length, whole = self.next[0], self.next, self.link, self.length, self.whole
        found, long, state, size = [], [], 0, 0
        for i, w in enumerate(text):
            if w not in known:
                if size >= least:
                    long.append((i - size, i, state))
                state = size = 0
                continue
            if w not in steps[state]:
                if size >= least:
                    long.append((i - size, i, state))
                while w not in steps[state]:
                    state = link[state]
                size = length[state]
            state, size = steps[state][w], size + 1
            for p in whole[state]:
                if size >= len(self.texts[p]):
                    found.append((i + 1 - len(self.texts[p]), p))
        if size >= least:
            long.append((len(text) - size, len(text), state))
        return found, long

    def covered(self, long: list[tuple[int, int, int]], gap: int, least: float) -> tuple[float, dict[int, list[tuple[float, int, int]]]]:
        """The greatest share of a template's words in a chain of runs, and for
        every template its chains of share ``least`` that don't overlap, with
        their start and end in the file. Runs of a chain follow each other in
        both, at most ``gap`` words apart."""
        chains: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        top, full = 0.0, defaultdict(list)
        for start, end, state in long:
            for t, at in self.ends[state]:
                words_, first = end - start, start
                for n, to, file_at, file_first in reversed(chains[t]):
                    if start - file_at > gap:
                        break
                    new = min(end - max(start, file_at), at - to)
                    if new > 0 and to - gap <= at - (end - start) + gap and n + new > words_:
                        words_, first = n + new, file_first
                chains[t].append((words_, at, end, first))
                top = max(top, share := words_ / len(self.texts[t]))
                if share >= least:
                    kept = full[t]
                    if not kept or first >= kept[-1][2]:
                        kept.append((share, first, end))
                    elif share > kept[-1][0] and (len(kept) == 1 or first >= kept[-2][2]):
                        kept[-1] = share, first, end
        return top, full


@cache
def automaton() -> LicenceAutomaton:
    return LicenceAutomaton(TEMPLATES, PHRASES)


def scan_text(text: bytes | None, least: int = 3, gap: int = 12, share: float = 0.8) -> dict:
    """Phrases and licences of one file; see ``scan``."""
    licences, file = automaton(), words(text)
    found, long = licences.runs(file, least)
    top, full = licences.covered(long, gap, share)
    base = {licences.labels[p] for _, p in found}
    spans = sorted((a, b, licences.labels[t]) for t, chains in full.items() if t not in licences.phrases for _, a, b in chains)
    starts = [a for a, _ in found]
    return {
        "n_words": len(file), "n_base": len(found), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
        "base_labels": sorted(base), "labels": sorted(base | {label for *_, label in spans}),
        "score": 1.0 if base else min(1.0, top),
        "spans": [{"start": a, "end": b, "label": label} for a, b, label in spans],
    }


def scan(text: str = "text") -> Column:
    """Licences in a column of texts, as a struct: n_words; n_base, first_word
    and last_word of the phrases (places in words from 0, NULL if none);
    base_labels of the phrases; labels of phrases and templates; score, the
    covered share of the best template or phrase; spans of found templates.
    NULL and empty texts have no words."""
    kind = pa.struct([
        ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]))),
    ])

    @F.arrow_udf(
        "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:array<string>,"
        "labels:array<string>,score:double,spans:array<struct<start:bigint,end:bigint,label:string>>>"
    )
    def licences(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(t.as_py()) for t in texts], kind)

    return licences.asNondeterministic()(F.col(text).cast("binary"))
