"""Periodic runs: stretches of words in which one phrase repeats four times or
more, as in looped or badly joined text.

A suffix automaton holds every stretch of the words read.  For each word in
turn, the link-cut *access* of its prefix recolours the path of suffix links
up to the root: a segment of one colour holds the suffixes that were last seen
at one earlier place.  Where the distance to that place is no more than the
length of the longest of them, the phrase is a square; a run ends where the
next word breaks its period.  The final tree is known, so the coloured paths
are kept as stacks of segments on its heavy chains, without splay trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import WordHasher, grouped, mix

#: A run holds its period so many times, and has so many words, at least.
TIMES, LEAST = 4, 6


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Links and lengths of the automaton's states (0: the empty suffix), and
    the state of each prefix."""
    steps: list[dict[int, int]] = [{}]
    link, length, ends, last = [-1], [0], [], 0
    for i, word in enumerate(words):
        now = len(link)
        steps.append({})
        link.append(0)
        length.append(i + 1)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = now
            at = link[at]
        if at >= 0:
            seen = steps[at][word]
            if length[seen] != length[at] + 1:
                twin = len(link)
                steps.append(steps[seen].copy())
                link.append(link[seen])
                length.append(length[at] + 1)
                link[seen] = twin
                while at >= 0 and steps[at].get(word) == seen:
                    steps[at][word] = twin
                    at = link[at]
                seen = twin
            link[now] = seen
        ends.append(now)
        last = now
    return link, length, ends


def heavy_heads(link: list[int], length: list[int]) -> list[int]:
    """For each state, the top of its chain: every state continues the chain
    of its parent if no sibling has a larger subtree."""
    order = np.argsort(np.array(length), kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(order):
        above = link[state]
        if above >= 0:
            size[above] += size[state]
            if heavy[above] < 0 or size[state] > size[heavy[above]]:
                heavy[above] = state
    heads = list(range(len(link)))
    for state in order:
        above = link[state]
        if above >= 0 and heavy[above] == state:
            heads[state] = heads[above]
    return heads


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, which no run
    crosses the ends of."""
    codes = np.unique(words, return_inverse=True)[1].tolist()
    link, length, ends = suffix_links(codes)
    heads, n, found = heavy_heads(link, length), len(codes), []
    paths: dict[int, list[tuple[int, int]]] = {}
    for i, state in enumerate(ends):
        below = -1
        while state > 0:
            head, reach, covered, top = heads[state], length[state], 0, -1
            path = paths.setdefault(head, [])
            while path and covered < reach:
                deepest, seen = path[-1]
                if deepest <= reach:
                    path.pop()
                covered = min(deepest, reach)
                top = max(top, seen)
                gap = i - seen
                # A colour that goes on below this chain had its longest suffix there.
                if (covered + gap >= max(LEAST, TIMES * gap) and seen != below
                        and (i + 1 == n or codes[i + 1] != codes[i + 1 - gap])):
                    found.append((seen - covered + 1, covered + gap, gap))
            path.append((reach, i))
            below = max(below, top)
            state = link[head]
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_stretches(texts: list[np.ndarray]) -> list[tuple[int, int, int]]:
    """``(text, first, end)``: stretches that together hold every run whole.

    All but the first words of a run of period q end a triple of words that
    was seen no more than q words before.  So only stretches of such places
    that are long enough for their distance can hold a run."""
    starts = np.cumsum([0, *map(len, texts)])
    words = np.concatenate(texts)
    if len(words) < LEAST:
        return []
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    triples = mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:]) + owner[2:].astype(np.uint64)
    order = np.argsort(triples, kind="stable")
    again = np.flatnonzero((triples[order[1:]] == triples[order[:-1]]) & (owner[order[1:]] == owner[order[:-1] + 2]))
    where = order[again + 1] + 2
    gaps = where - order[again] - 2
    place = np.argsort(where)
    where, gaps = where[place], gaps[place]
    found, reach = [], 1
    while len(where) and 3 * reach // 2 < len(where):
        near = where[gaps <= reach]
        if len(near):
            edges = np.flatnonzero(np.diff(near) != 1)
            first, last = near[np.r_[0, edges + 1]], near[np.r_[edges, len(near) - 1]]
            enough = last - first + 1 >= max(3, 3 * (reach // 2 + 1) - 2)
            found += [(max(int(starts[owner[a]]), a - reach - 2), b + 1)
                      for a, b in zip(first[enough].tolist(), last[enough].tolist())]
        reach *= 2
    merged: list[list[int]] = []
    for low, high in sorted(found):
        if merged and low < merged[-1][1] and owner[low] == owner[merged[-1][0]]:
            merged[-1][1] = max(high, merged[-1][1])
        else:
            merged.append([low, high])
    return [(int(owner[a]), int(a - starts[owner[a]]), int(b - starts[owner[a]])) for a, b in merged]


def text_runs(column: pa.Array, hasher: WordHasher) -> Iterator[list[tuple[int, int, int]]]:
    """The runs of each text of an Arrow column."""
    for group in grouped(hasher.texts(column)):
        runs: list[list] = [[] for _ in group]
        for text, first, end in repeated_stretches(group):
            runs[text] += [(start + first, length, period) for start, length, period in runs_of(group[text][first:end])]
        yield from runs


def without_repeats(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The words, joined by single blanks, without those that a run holds
    after its first period."""
    words = text.encode().split()  # at ASCII white space only
    if runs:
        edge = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            edge[start + period] += 1
            edge[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    return b" ".join(words).decode()


def find_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row the id, ``n_words``, ``runs`` (start, length and period in
    words, by start and period) and ``collapsed``, the text with every run cut
    to its first period.

    A run is a stretch of at least six words that holds its smallest period
    four times or more and can't be made longer.  Words stand between ASCII
    white space; case counts.  Null and blank texts have no runs and an empty
    ``collapsed``.  Rows that repeat an id are searched one by one; other
    columns don't matter.  Memory follows the longest stretch that repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold=False)
        for batch in batches:
            sizes = [len(words) for words in hasher.texts(batch.column(1))]
            runs = list(text_runs(batch.column(1), hasher))
            shorter = [without_repeats(text or "", found) for text, found in zip(batch.column(1).to_pylist(), runs)]
            flat = np.array([r for found in runs for r in found], dtype=np.int64).reshape(-1, 3)
            offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
                [pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"]))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), lists, pa.array(shorter, pa.string())],
                                  names=["_id", "n_words", "runs", "collapsed"])

    kind = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .mapInArrow(run, f"_id {kind}, n_words bigint, "
                             "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
            .withColumnRenamed("_id", id_col))
