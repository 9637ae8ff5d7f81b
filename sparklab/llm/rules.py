"""Quality rules for texts, learned as a decision list.

Sequential covering: a rule is a conjunction of thresholds on text statistics
that finds bad texts.  It grows by the test with the largest information gain
on one half of the labelled rows, is cut back to where it does best on the
other half, and the rows that it covers leave before the next rule is sought.
The list is an ordered Spark conditional expression that people can read.
All counting is done by Spark; the driver sees one count per feature and bin."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

#: Statistics per word or character that rules can test.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "same_lines_share": "n_dup_lines / greatest(n_lines, 1)",
    "n_words": "cast(n_words as double)",
}


def text_statistics(documents: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts over whole texts, in built-in functions; a null text has none.

    ``n_words`` and ``word_chars``: words between ASCII white space and their
    characters.  ``n_symbols``: ``#*$%&|<>``.  ``n_marks``: exclamation and
    question marks.  ``n_capitals``: letters that lower-casing changes.
    ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier
    one.  ``n_repeat_words``: words in runs of five that occur twice or more."""
    stages = [
        {"_words": r"regexp_extract_all(_text, r'[^ \t-\r]+', 0)",
         "_lines": r"filter(split(_text, '\n'), x -> x rlike r'[^ \t-\r]')"},
        {"_h": "transform(_words, x -> xxhash64(x))", "n_words": "cast(size(_words) as bigint)",
         "_l": "transform(_lines, x -> xxhash64(x))"},
        {"_h2": "zip_with(_h, slice(_h, 2, size(_h)), (a, b) -> xxhash64(a, b))",
         "n_lines": "cast(size(_l) as bigint)", "n_dup_lines": "cast(size(_l) - size(array_distinct(_l)) as bigint)"},
        {"_h4": "zip_with(_h2, slice(_h2, 3, size(_h2)), (a, b) -> xxhash64(a, b))"},
        {"_runs": "slice(zip_with(_h4, slice(_h, 5, size(_h)), (a, b) -> xxhash64(a, b)), 1, greatest(size(_h) - 4, 0))"},
        # Only texts in which a run recurs are sorted to find where.
        {"_sorted": "if(size(array_distinct(_runs)) < size(_runs), sort_array(transform(_runs, (x, i) -> struct(x as h, i))), "
                    "slice(transform(_runs, (x, i) -> struct(x as h, i)), 1, 0))"},
        {"_same": "zip_with(_sorted, slice(_sorted, 2, size(_sorted)), (a, b) -> a.h <=> b.h)"},
        {"_at": "sort_array(transform(filter(arrays_zip(_sorted, _same, slice(concat(array(false), _same), 1, size(_same))), "
                "x -> x._same or x.`2`), x -> x._sorted.i))"},
        {"n_repeat_words": "aggregate(zip_with(_at, slice(_at, 2, size(_at)), (a, b) -> least(5, coalesce(b - a, 5))), 0L, "
                           "(n, x) -> n + x)"},
    ]
    rows = documents.select(*keep, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    for stage in stages:
        rows = rows.select("*", *[F.expr(e).alias(name) for name, e in stage.items()])
    count = {"word_chars": r"[ \t-\r]++", "n_symbols": r"[^#*$%&|<>]++", "n_marks": r"[^!?]++"}
    sizes = {name: F.char_length(F.regexp_replace("_text", p, "")).cast("bigint") for name, p in count.items()}
    capitals = F.char_length(F.regexp_replace("_text", r"[^\p{Lu}]++", "")).cast("bigint")
    return rows.select(*keep, "n_words", sizes["word_chars"].alias("word_chars"), sizes["n_symbols"].alias("n_symbols"),
                       "n_dup_lines", "n_repeat_words", "n_lines", sizes["n_marks"].alias("n_marks"),
                       capitals.alias("n_capitals"))


@dataclass
class Rule:
    """Texts that meet all ``tests`` (feature, above, threshold) are bad."""
    tests: list[tuple[str, bool, float]] = field(default_factory=list)

    def condition(self) -> Column:
        found = F.lit(True)
        for name, above, cut in self.tests:
            value = F.expr(FEATURES[name])
            found = found & (value > cut if above else value <= cut)
        return found

    def __str__(self) -> str:
        return " and ".join(f"{name} {'>' if above else '<='} {cut:.4g}" for name, above, cut in self.tests)


class DecisionList:
    """Ordered rules; a text that none of them finds is kept."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules

    def kept(self) -> Column:
        verdict = F
        for rule in self.rules:
            verdict = verdict.when(rule.condition(), F.lit(False))
        return verdict.otherwise(F.lit(True)) if self.rules else F.lit(True)


def learn_rules(labelled: DataFrame, bad_col: str = "bad", id_col: str = "doc_id", most_rules: int = 8,
                most_tests: int = 3, least_precision: float = 0.9, bins: int = 24) -> DecisionList:
    """Learn from statistics with a boolean ``bad_col``; rows where it is null
    don't count.  Without bad rows, or without good ones, no rule is found."""
    spark, path = labelled.sparkSession, work_dir(labelled.sparkSession, "labelled-statistics")
    rows = labelled.where(F.col(bad_col).isNotNull()).select(
        F.col(bad_col).cast("int").alias("bad"), (F.pmod(F.xxhash64(id_col), F.lit(3)) > 0).alias("grow"),
        *[F.expr(e).cast("double").alias(name) for name, e in FEATURES.items()])
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    cuts = rows.approxQuantile(list(FEATURES), [(i + 1) / (bins + 1) for i in range(bins)], 0.002)
    low = rows.where("bad = 1").approxQuantile(list(FEATURES), [(i + 1) / (bins + 1) for i in range(bins)], 0.002)
    edges = {name: sorted({*a, *b}) for name, a, b in zip(FEATURES, cuts, low)}
    if not any(edges.values()):
        return DecisionList([])
    binned = rows.select("bad", "grow", *[F.expr("0" + "".join(f" + int({name} > {e!r}D)" for e in edge)).alias(name)
                                          for name, edge in edges.items()])
    places = F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("bin")) for name in edges])

    def counts(rest: DataFrame) -> dict:
        """Per feature and bin: good and bad rows to grow on, then to prune on."""
        found = (rest.select("bad", "grow", F.inline(places)).groupBy("name", "bin", "grow", "bad")
                 .agg(F.count(F.lit(1)).alias("n")).collect())
        table = {name: [[0, 0, 0, 0] for _ in range(len(edge) + 1)] for name, edge in edges.items()}
        for r in found:
            table[r["name"]][r["bin"]][(0 if r["grow"] else 2) + r["bad"]] += r["n"]
        return table

    def best_test(table: dict) -> tuple | None:
        """The test with the largest gain, and what it covers."""
        total = [sum(row[i] for row in next(iter(table.values()))) for i in range(4)]
        if not total[1]:
            return None
        before, best = math.log2(total[1] / (total[0] + total[1])), None
        for name, lines in table.items():
            below = [0, 0, 0, 0]
            for i, line in enumerate(lines[:-1]):
                below = [a + b for a, b in zip(below, line)]
                for above in (False, True):
                    got = [a - b for a, b in zip(total, below)] if above else below
                    if got[1] >= 3:
                        gain = got[1] * (math.log2(got[1] / (got[0] + got[1])) - before)
                        if gain > 1e-9 and (best is None or gain > best[0]):
                            best = gain, name, above, i, got
        return best

    rest, rules = binned, []
    while len(rules) < most_rules:
        covered, tests, steps = rest, [], []
        while len(tests) < most_tests:
            found = best_test(counts(covered))
            if found is None:
                break
            _, name, above, i, got = found
            tests.append((name, above, i))
            steps.append(got)
            covered = covered.where(F.col(name) > i if above else F.col(name) <= i)
            if not got[0]:
                break
        # Cut back to the tests that do best on the rows held out from growing.
        worth = [((g[3] - g[2]) / (g[3] + g[2]) if g[3] + g[2] else -1.0, -k) for k, g in enumerate(steps)]
        if not worth or max(worth)[0] < 2 * least_precision - 1:
            break
        tests = tests[:1 - max(worth)[1]]
        rules.append(Rule([(name, above, edges[name][i]) for name, above, i in tests]))
        hit = F.lit(True)
        for name, above, i in tests:
            hit = hit & (F.col(name) > i if above else F.col(name) <= i)
        rest = rest.where(~hit)
    return DecisionList(rules)
