"""Licence texts, notices and phrases in documents.

Templates are whole licence texts and the short notices that name a licence.
The words of all templates form one suffix automaton (Blumer et al.,
1985).  A text streamed through it gives every run that also occurs in a
template, and where.  Runs that go on in the same template are chained.  Words
that a chain skips count against it as those that it lacks do, and of
overlapping chains the best one is reported: licences often differ by a word.
Only stretches whose every few words stand in a template are streamed."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import ALPHANUMERIC, WordHasher, mix

#: Phrases that name a licence by themselves.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Notices by which works are put under a licence, one or several by SPDX-like label.
TEMPLATES = {
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                  "that the following conditions are met",
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "licensed under the GNU General Public License, version 3",
    "gpl-2.0": "licensed under the GNU General Public License, version 2",
    "gpl-1.0": "licensed under the GNU General Public License, version 1",
    "agpl-3.0": "licensed under the GNU Affero General Public License, version 3",
    "lgpl-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "lgpl-2.1": "licensed under the GNU Lesser General Public License, version 2.1",
    "lgpl-2.0": "licensed under the GNU Library General Public License, version 2",
    "cc-by-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-4.0": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nd-4.0": "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-nc-4.0": ("Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-nc-sa-4.0": "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nc-nd-4.0": "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "mit": "released under the MIT License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-notice": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                  "hereby granted",
}

Templates = Mapping[str, str | tuple[str, ...]]


@cache
def common_texts() -> dict[str, str]:
    """The texts of widely used licences, by SPDX-like label."""
    return {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}


def read_texts(spark: SparkSession, folder: str) -> dict[str, str]:
    """The licence texts in the files LABEL.txt of a folder that Spark can read."""
    rows = spark.read.text(f"{folder.rstrip('/')}/*.txt", wholetext=True).select("_metadata.file_name", "value").collect()
    return {unquote(r["file_name"]).removesuffix(".txt"): r["value"] for r in rows}


class SuffixAutomaton:
    """All runs of words of several sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Where a state's runs end: (sequence, index of the last word).
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(sequences):
            last = 0
            for place, word in enumerate(words):
                last = self._add(last, word)
                self.ends[last].add((number, place))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, moves: dict[int, int], length: int, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, above: int, word: int) -> int:
        """The state for ``above`` + ``word``, made distinct if it also stands
        for longer runs."""
        old = self.next[above][word]
        if self.length[old] == self.length[above] + 1:
            return old
        new = self._state(dict(self.next[old]), self.length[above] + 1, self.link[old])
        self.link[old] = new
        while above >= 0 and self.next[above].get(word) == old:
            self.next[above][word] = new
            above = self.link[above]
        return new

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, above = self._state({}, self.length[last] + 1, 0), last
        while above >= 0 and word not in self.next[above]:
            self.next[above][word] = new
            above = self.link[above]
        if above >= 0:
            self.link[new] = self._split(above, word)
        return new

    def longest(self, words: list[int], least: int) -> Iterator[tuple[int, int, int]]:
        """Runs of ``least`` words or more that can't be longer on the right,
        as (end index, length, state)."""
        state = size = 0
        for place, word in enumerate(words):
            if size >= least and word not in self.next[state]:
                yield place, size, state
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
        if size >= least:
            yield len(words), size, state

    def runs(self, words: list[int], least: int) -> Iterator[tuple[int, int, int, int]]:
        """All runs of ``least`` words or more that can't be longer on either
        side, as (first word, end, sequence, first word there)."""
        state = size = 0
        open_: dict[tuple[int, int], int] = {}
        for place, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            now = {}
            if size >= least:
                top = state
                while self.length[self.link[top]] >= least:
                    top = self.link[top]
                for number, last in self.ends[top]:
                    now[number, last] = open_.pop((number, last - 1), place - least + 1)
            for (number, last), first in open_.items():
                yield first, place, number, last + 1 - (place - first)
            open_ = now
        for (number, last), first in open_.items():
            yield first, len(words), number, last + 1 - (len(words) - first)


def _grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = mix(out + words[i:i + n])
    return out


class LicenceScanner:
    """``least_run``: words of a run that counts; ``gap``: words that a chain
    may skip between two runs; ``share``: of a template and the skipped words
    that a chain must cover.  In a notice of fewer than ``short`` words an added
    word names another licence, so none is skipped."""

    def __init__(self, templates: Templates, phrases: Mapping[str, str], texts: Mapping[str, str] | None = None,
                 least_run: int = 4, gap: int = 20, share: float = 0.8, short: int = 20):
        self.hasher = WordHasher(ALPHANUMERIC)
        hashed = lambda texts: [h.copy() for h in self.hasher.texts(pa.array(list(texts), pa.string()))]
        self.phrases = list(zip(hashed(phrases), phrases.values()))
        pairs = [(label, t) for label, own in templates.items() for t in ([own] if isinstance(own, str) else own)]
        pairs += (texts or {}).items()
        self.labels, words = [label for label, _ in pairs], hashed(t for _, t in pairs)
        self.known = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
        self.grams = np.unique(np.concatenate([*[_grams(w, least_run) for w in words], np.zeros(0, np.uint64)]))
        self.sizes = [len(w) for w in words]
        self.automaton = SuffixAutomaton([np.searchsorted(self.known, w).tolist() for w in words])
        self.least, self.share = least_run, share
        self.gaps = [gap if n >= short else 0 for n in self.sizes]

    def places(self, words: np.ndarray) -> Iterator[tuple[int, str]]:
        """Where each phrase begins, and its label."""
        for phrase, label in self.phrases:
            n = len(words) - len(phrase) + 1
            if n > 0 and len(phrase):
                at = np.flatnonzero(words[:n] == phrase[0])
                for i in range(1, len(phrase)):
                    at = at[words[at + i] == phrase[i]]
                yield from ((int(a), label) for a in at)

    def _chains(self, number: int, runs: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
        """For each run of a template, the best chain that ends with it, as
        (first word, end, covered words, skipped words)."""
        gap, done = self.gaps[number], []
        for low, high, first in sorted(runs, key=lambda r: (r[1], r[0])):
            best = (low, high, high - low, 0)
            for (start, stop, covered, skipped), last in reversed(done):
                if stop < low - gap:
                    break
                begin = low + max(0, stop - low, last - first)
                if begin < high and begin - stop <= gap:
                    chain = (start, high, covered + high - begin, skipped + begin - stop)
                    best = max(best, chain, key=lambda c: 2 * c[2] - c[3])
            done.append((best, first + high - low))
            yield best

    def spans(self, words: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Template spans as (label, first word, end, covered share)."""
        grams = _grams(words, self.least)
        if not len(self.grams) or not len(grams):
            return []
        inside = self.grams[np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)] == grams
        edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        runs = defaultdict(list)
        for low, high in zip(edge[::2].tolist(), (edge[1::2] + self.least - 1).tolist()):
            for start, stop, number, first in self.automaton.runs(np.searchsorted(self.known, words[low:high]).tolist(), self.least):
                runs[number].append((low + start, low + stop, first))
        found = []
        for number, own in runs.items():
            size = self.sizes[number]
            found += [(2 * covered - skipped - size, start, stop, self.labels[number], covered / (size + skipped))
                      for start, stop, covered, skipped in self._chains(number, own)
                      if covered >= self.share * (size + skipped)]
        return self._best(found)

    @staticmethod
    def _best(found: list[tuple[int, int, int, str, float]]) -> list[tuple[str, int, int, float]]:
        """The chains that meet no better one.  Labels that fit the same words
        equally well are all kept."""
        starts, kept = [], []
        for worth, start, stop, label, share in sorted(found, key=lambda c: (-c[0], c[1], c[2], c[3])):
            at = bisect_left(starts, (stop,)) - 1
            if at < 0 or starts[at][1] <= start:
                insort(starts, (start, stop, worth))
            elif starts[at] != (start, stop, worth):
                continue
            kept.append((label, start, stop, share))
        return sorted(set(kept), key=lambda s: (s[1], s[0]))


@cache
def _scanner(templates: tuple, phrases: tuple, texts: tuple) -> LicenceScanner:
    """One for all batches and tasks of a process."""
    return LicenceScanner(dict(templates), dict(phrases), dict(texts))


def scan_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Templates = TEMPLATES, phrases: Mapping[str, str] = PHRASES,
                  texts: Mapping[str, str] | None = None) -> DataFrame:
    """Scan whole texts for ``phrases``, notices (``templates``) and whole
    licence ``texts`` by label, such as those of ``read_texts``; without them,
    for ``common_texts``.  Words are runs of letters, digits and non-ASCII
    characters, with A-Z as a-z.

    Returns a row per input row: the id, ``n_words``; for phrases ``n_base``
    (places), ``first_word``, ``last_word`` (their least and largest start; null
    without one) and ``base_labels``; ``labels`` (of phrases and templates,
    distinct, sorted, comma-joined), ``score`` (the largest covered share of a
    template and the words skipped in it; a phrase is covered whole) and ``spans``.  A null or empty text
    has no words, no labels and score 0."""
    kind = documents.schema[id_col].dataType.simpleString()
    span = pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
    columns = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
               "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(), "spans": pa.list_(span)}
    wanted = [tuple(t.items()) for t in (templates, phrases, common_texts() if texts is None else texts)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(*wanted)
        for batch in batches:
            rows = []
            for words in scanner.hasher.texts(batch.column(1)):
                base, spans = list(scanner.places(words)), scanner.spans(words)
                named = {label for _, label in base}
                rows.append((len(words), len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                             ",".join(sorted(named)), ",".join(sorted(named | {s[0] for s in spans})),
                             1.0 if base else min(1.0, max((s[3] for s in spans), default=0.0)),
                             [dict(zip(("label", "first", "end", "covered"), s)) for s in spans]))
            yield pa.record_batch([batch.column(0), *[pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 8, columns.values())]],
                                  names=["_id", *columns])

    return documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).mapInArrow(
        run, f"_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
             "score double, spans array<struct<label:string,first:bigint,end:bigint,covered:double>>").withColumnRenamed("_id", id_col)
