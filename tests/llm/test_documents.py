"""Small tables with odd rows: nulls, empty texts, repeated rows and clashing
column names.  All texts are made up for the tests."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sparklab.llm.language import UNKNOWN, identify, train
from sparklab.llm.licences import TEMPLATES, LicenceScanner, SuffixAutomaton, common_texts, read_texts, scan_licences
from sparklab.llm.mixing import Mix, capped_targets
from sparklab.llm.packing import pack_texts
from sparklab.llm.personal import SpanModel, learn_spans, propose, redact, span_list
from sparklab.llm.rules import learn_rules, text_statistics
from sparklab.llm.similarity import LEVELS, near_duplicates, trees_for

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, _text string, _id string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(seed, n):
    rng = np.random.default_rng(seed)
    return [f"w{i}" for i in rng.integers(0, 5000, n)]


@pytest.fixture(scope="module")
def texts():
    base, other = words(1, 300), words(2, 60)
    near = [*base[:150], "changed", *base[151:]]
    return {
        1: " ".join(base), 2: " ".join(near).upper(), 3: " ".join(base), 4: " ".join(other), 5: "two words", 6: "Two  Words",
        7: None, 8: "", 9: " \n\t ", 10: "line one here\nline one here\n" + " ".join(other[:30]), 11: " ".join(words(3, 20_000)),
        12: "Ärger über <|endoftext|> ## 5 & 6", 13: None,
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None if i == 4 else f"s{i % 3}", "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(documents, texts, empty):
    sets = {}
    for i, text in texts.items():
        w = WORDS.findall((text or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[b] = min(group[a], group[b])
    found = {r["doc_id"]: r for r in near_duplicates(documents).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (group[i] == i) for i, r in found.items())
    assert near_duplicates(empty).count() == 0


def test_a_large_group_of_near_copies_is_one(spark):
    base = words(5, 200)
    rows = [(i, " ".join([*base[:i], f"own{i}", *base[i + 1:]])) for i in range(60)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_trees_follow_the_wanted_similarity():
    assert trees_for(85) == 12 and trees_for(80) == 18 and trees_for(100) == 12
    assert all((1 - (p / 100) ** LEVELS) ** trees_for(p) <= 0.001 for p in range(30, 100))


def test_mix_meets_targets(documents, texts, empty):
    mix = Mix(documents, weights=(3, 1, 2), amount=1.5, epochs=2, block_words=64)
    rows = mix.taken.collect()
    assert len(rows) == len(texts)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert all(r["size"] == len(WORDS.findall(texts[r["doc_id"]] or "")) and r["taken"] <= 2 * r["size"] for r in rows)
    assert Mix(empty).taken.count() == 0
    assert capped_targets([10, 100, 100], [3, 1, 2], 150, 2) == pytest.approx([20, 130 / 3, 260 / 3])


def test_packing_holds_every_token_once(documents, texts, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = pack_texts(documents, TOKENIZER, max_tokens=256).collect()
    for i, text in texts.items():
        want = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"])
        assert zlib.crc32(b"".join(r["ids"] for r in own)) == zlib.crc32(want)
        assert all(r["doc_tokens"] == len(want) // 4 for r in own)
    by_sequence = {}
    for r in pieces:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in by_sequence.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 256
    assert pack_texts(empty, TOKENIZER).count() == 0


def test_packing_obeys_all_three_limits(spark):
    rows = [(i, "word " * (3 + i % 7), 0.5) for i in range(200)]
    pieces = pack_texts(spark.createDataFrame(rows, "doc_id bigint, text string, answer double"), TOKENIZER,
                        loss_col="answer", max_tokens=64, max_segments=4, max_loss_tokens=20).collect()
    count = {}
    for r in pieces:
        count[r["sequence_id"]] = count.get(r["sequence_id"], 0) + 1
    assert max(count.values()) <= 4 and sum(r["length"] for r in pieces) == sum(4 + i % 7 + 1 for i in range(200))


def test_statistics_match_plain_counts(documents, texts, empty):
    for r in text_statistics(documents).collect():
        text = texts[r["doc_id"]] or ""
        w, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        again = {k for i, x in enumerate(runs) if len(runs) < 1000 and runs.count(x) > 1 for k in range(i, i + 5)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
    assert text_statistics(empty).count() == 0


def test_rules_find_the_planted_fault(spark):
    rows = [(i, " ".join(words(i, 40)) + (" ### $$$ %%%" * 5 if i % 4 == 0 else "")) for i in range(200)]
    stats = text_statistics(spark.createDataFrame(rows, "doc_id bigint, text string"))
    rules = learn_rules(stats.selectExpr("*", "doc_id % 4 = 0 as bad"))
    assert rules.rules and all(r["kept"] == (r["doc_id"] % 4 != 0) for r in stats.select("doc_id", rules.kept().alias("kept")).collect())
    assert not learn_rules(stats.selectExpr("*", "cast(null as boolean) as bad")).rules


def test_personal_data_is_found_and_redacted(spark):
    # Made-up addresses and numbers; the second card number fails its check digit.
    rows = [(1, "é mail a.b@c.example.com_d@e.fr, ip 10.0.0.1.2 300.1.1.1"), (2, "call +1 (555) 555-0100 or +12"),
            (3, "card 4111 1111 1111 1111 not 4111111111111112"), (4, None), (5, ""), (6, "1" * 30_000)]
    found = propose(spark.createDataFrame(rows, "doc_id bigint, text string")).withColumn("_found", SpanModel().spans())
    got = {r["doc_id"]: r for r in found.select("doc_id", span_list("_found").alias("at"), redact("text", "_found").alias("text")).collect()}
    plain = rows[0][1]
    want = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", plain)]
    assert got[1]["at"].split(",") == [*want, f"ip:{plain.index('10.0')}:{plain.index('10.0') + 8}"]
    assert got[2]["text"] == "call [PHONE] or +12" and got[3]["text"] == "card [CARD] not 4111111111111112"
    assert got[4]["at"] == got[5]["at"] == got[6]["at"] == "" and got[4]["text"] is None


def test_national_phone_numbers_are_redacted(spark):
    # Made-up numbers; those in the last texts have no country code.
    rng = np.random.default_rng(4)
    digits = lambda n: "".join(map(str, rng.integers(2, 10, n)))
    rows = [(i, "w " * (i % 50) + f"+34 {digits(3)} {digits(2)} {digits(2)} {digits(2)} x") for i in range(200)]
    rows += [(i, "w " * (i % 50) + f"order {digits(12)} from 10.{digits(2)}.{digits(2)}.1{digits(1)}1 on 2024-01-02 10:30") for i in range(200, 400)]
    rows += [(400, "phone: 415-555-2671 or (415) 555-2671."), (401, "Call us at 4155552671"), (402, "Paris 01 23 45 67 89, London 020 7946 0958"),
             (403, "w 622 34 56 78 x"), (404, "call +1 (555) 555-0100")]
    proposed = propose(spark.createDataFrame(rows, "doc_id bigint, text string")).localCheckpoint()
    found = proposed.withColumn("_found", learn_spans(proposed).spans())
    got = {r["doc_id"]: r["text"] for r in found.select("doc_id", redact("text", "_found").alias("text")).collect()}
    assert [got[i] for i in range(400, 405)] == ["phone: [NUMBER] or [NUMBER].", "Call us at [NUMBER]", "Paris [NUMBER], London [NUMBER]",
                                                 "w [NUMBER] x", "call [PHONE]"]
    assert all("[NUMBER]" not in got[i] for i in range(400))


def test_spans_are_learned_from_all_texts(spark, monkeypatch, tmp_path):
    # Made-up numbers; 30,000 texts with a few forms of them.
    from sparklab.llm import personal
    monkeypatch.setattr(personal, "work_dir", lambda *_: str(tmp_path / "spans"))
    texts = spark.range(30_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'phone: 415-555-2671', 'order 234567892345') as text")
    learn_spans(propose(texts))
    learned = spark.read.parquet(str(tmp_path / "spans"))
    assert learned.selectExpr("sum(weight)").first()[0] == 30_000 and learned.count() <= 4


def test_licences_are_found(documents, spark, empty):
    rows = [(1, "Released under the MIT License. MIT licenses"), (2, None), (3, ""), (4, "the GNU\nGeneral  Public-License, version 3"),
            (5, "x permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                "documentation files the software to deal in the software without restriction")]
    found = {r["doc_id"]: r for r in scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["base_labels"], found[1]["n_words"]) == (1, 3, "mit", 7)
    assert (found[2]["n_words"], found[2]["first_word"], found[2]["labels"], found[2]["score"]) == (0, None, "", 0.0)
    assert (found[4]["base_labels"], found[4]["first_word"]) == ("gpl", 1)
    assert found[5]["labels"] == "mit-notice" and found[5]["spans"][0]["first"] == 1
    assert scan_licences(empty).count() == 0


def test_a_word_tells_two_licences_apart():
    scanner = LicenceScanner(TEMPLATES, {})
    found = lambda text: {s[0] for s in scanner.spans(next(scanner.hasher.texts(pa.array([text]))))}
    for kind, label in [("", "by"), ("-ShareAlike", "by-sa"), ("-NonCommercial", "by-nc"), ("-NoDerivatives", "by-nd"),
                        ("-NonCommercial-ShareAlike", "by-nc-sa"), ("-NonCommercial-NoDerivatives", "by-nc-nd")]:
        assert found(f"It is licensed under a Creative Commons Attribution{kind} 4.0 International License.") == {f"cc-{label}-4.0"}
    for kind, label in [("", "gpl-3.0"), ("Affero ", "agpl-3.0"), ("Lesser ", "lgpl-3.0")]:
        assert found(f"licensed under the GNU {kind}General Public License, version 3") == {label}
    assert found("licensed under the GNU Invented General Public License, version 3") == set()
    assert found("licensed under the GNU General Public License, version 1 or the GNU Lesser General Public License") == {"gpl-1.0"}


def test_whole_licence_texts_are_told_apart(spark, tmp_path):
    texts = common_texts()
    rows = [(label, f"Some Project\nCopyright (c) A. Person\n\n{text.replace('copyright holder', 'project')}\nand more") for label, text in texts.items()]
    found = {r["label"]: r for r in scan_licences(spark.createDataFrame(rows, "label string, text string"), "label").collect()}
    assert {"unlicense", "zlib", "bsl-1.0", "epl-2.0", "cc0-1.0", "bsd-2-clause", "bsd-3-clause", "agpl-3.0", "gpl-3.0"} <= set(texts)
    for label in texts:
        (span,) = found[label]["spans"]
        assert span["label"] == label and span["end"] == found[label]["n_words"] - 2
    (tmp_path / "own licence.txt").write_text("You may read this made-up text on any day but Sunday")
    own = read_texts(spark, str(tmp_path))
    row, = scan_licences(spark.createDataFrame([(1, " ".join(own.values()))], "doc_id bigint, text string"), texts=own).collect()
    assert row["labels"] == "own licence" and row["score"] == 1


def test_automaton_finds_the_runs_of_each_sequence():
    rng = np.random.default_rng(5)
    sequences, text = [rng.integers(0, 3, n).tolist() for n in (30, 40)], rng.integers(0, 4, 60).tolist()
    want = set()
    for number, s in enumerate(sequences):
        for i in range(len(text)):
            for j in range(len(s)):
                if text[i] == s[j] and (not i or not j or text[i - 1] != s[j - 1]):
                    n = next((k for k in range(60) if text[i + k:i + k + 1] != s[j + k:j + k + 1] or i + k == len(text)))
                    want |= {(i, i + n, number, j)} if n >= 3 else set()
    found = list(SuffixAutomaton(sequences).runs(text, 3))
    assert want and len(found) == len(want) and set(found) == want


def test_automaton_knows_every_run():
    sequences = [[1, 2, 3, 1, 2, 4], [2, 3, 1, 5, 5, 5]]
    automaton = SuffixAutomaton(sequences)
    for size in range(1, 7):
        for s in sequences:
            for i in range(len(s) - size + 1):
                run = s[i:i + size]
                (end, length, state), = automaton.longest(run, size)
                places = {(n, k + size - 1) for n, t in enumerate(sequences) for k in range(len(t)) if t[k:k + size] == run}
                assert (end, length, automaton.ends[state]) == (size, size, places)


def test_languages_by_held_out_texts(spark, documents, empty):
    one, two = ["the", "thing", "with", "other"], ["schön", "über", "nicht", "ich"]
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(two if i % 2 else one, 20)), "de" if i % 2 else "en") for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = train(table.where("doc_id < 80"))
    right = [r["lang"] == r["lang_pred"] for r in identify(table.where("doc_id >= 80"), model).collect()]
    assert sum(right) >= 38
    odd = {r["doc_id"]: r for r in identify(documents, model).collect()}
    assert all(odd[i]["lang_pred"] == UNKNOWN and odd[i]["score"] == 0 for i in (7, 8, 9))
    assert train(empty) is None and identify(empty, None).count() == 0
