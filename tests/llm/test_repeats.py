import random

import numpy as np

from sparklab.llm.repeats import find_runs, repeated_stretches, runs_of, without_repeats


def every_run(words):
    """All runs by trying each period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            part = words[i:i + length]
            if length >= max(6, 4 * period) and all(part[p:] != part[:-p] for p in range(1, period)):
                found.append((i, length, period))
            i = max(i + 1, j)
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping(draw):
    """Made-up words with phrases that repeat."""
    words = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(draw.randint(0, 50))]
    for _ in range(draw.randint(0, 3)):
        if words:
            phrase = words[draw.randrange(len(words)):][:draw.randint(1, 6)]
            at = draw.randrange(len(words))
            words[at:at] = phrase * draw.randint(2, 7)
    return words


def test_runs_match_a_search_of_every_period():
    draw = random.Random(5)
    for _ in range(400):
        texts = [looping(draw) for _ in range(5)]
        coded = [np.array(t, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for t in texts]
        got = [[] for _ in texts]
        for text, first, end in repeated_stretches(coded):
            got[text] += [(start + first, n, p) for start, n, p in runs_of(coded[text][first:end])]
        assert got == [every_run(t) for t in texts]


def test_runs_of_documents(spark):
    long = "x " * 50_000
    rows = [(1, "so it goes on and on and on and on and on ever after"), (1, "A a a a a a\ta"), (2, None), (3, " \n "), (None, long),
            (4, "é\u00a0é " * 7), (5, "no repeats here")]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in rows], "doc_id bigint, text string, runs string")
    got = {(r.doc_id, r.n_words): ([tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()}
    assert got == {
        (1, 14): ([(3, 9, 2)], "so it goes on and ever after"), (1, 7): ([(1, 6, 1)], "A a"), (2, 0): ([], ""),
        (3, 0): ([], ""), (None, 50_000): ([(0, 50_000, 1)], "x"), (4, 7): ([(0, 7, 1)], "é\u00a0é"), (5, 3): ([], "no repeats here")}
    assert find_runs(docs.where("false")).count() == 0


def test_without_repeats_keeps_the_first_period():
    assert without_repeats("a b c b c b c b c d", [(1, 8, 2)]) == "a b c d"
