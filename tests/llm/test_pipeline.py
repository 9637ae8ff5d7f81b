"""The stages on a table with odd rows and with columns that are named as the
stages name theirs.  All texts and data in them are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline as cp
from sparklab.llm.packing import Encoder

WORDS = {"en": "the of and to in that is was for with as his they at be this from have".split(),
         "de": "der die und das ist nicht ein ich mit sich auf für des dem von zu eine als".split()}
OTHERS = ("size", "_kept", "epoch", "score", "_spans", "lang_pred", "slot")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in OTHERS)


def row(key, text, lang=None, source="web"):
    return (key, text, lang, source, None if text is None else len(text), *(f"{name} of {key}" for name in OTHERS))


@pytest.fixture(scope="module")
def docs(spark):
    draw, rows = random.Random(3), []
    for key in range(240):
        lang = "en" if key % 3 else "de"
        rows.append(row(key, " ".join(draw.choices(WORDS[lang], k=draw.randint(20, 60))), lang, f"s{key % 4}"))
    first = rows[7][1]
    rows += [row(300, first), row(300, first), row(None, first), row(None, None), row(301, None), row(302, ""), row(303, " 12 \n"),
             row(304, rows[8][1] + " write to ann@example.com"), row(305, "call +1 212 555 0100 or ann@example.com today", source=None)]
    return spark.createDataFrame(rows, SCHEMA)


def keeps_others(rows):
    return all(r[name] == f"{name} of {r.doc_id}" for r in rows for name in OTHERS)


def test_identify_languages(spark, docs):
    out = cp.identify_languages(spark, docs, "")
    rows = out.collect()
    assert out.columns == docs.columns
    given = Counter((r.doc_id, r.text) for r in docs.collect() if r.text and any(c.isalpha() for c in r.text))
    assert Counter((r.doc_id, r.text) for r in rows) == given
    assert sum(r.lang == ("en" if r.doc_id % 3 else "de") for r in rows if r.doc_id is not None and r.doc_id < 240) >= 235
    assert keeps_others(rows)


def test_drop_near_duplicates(spark, docs):
    out = cp.drop_near_duplicates(spark, docs, "")
    kept = Counter(r.doc_id for r in out.collect())
    assert out.columns == docs.columns and keeps_others(out.collect())
    assert kept[300] == 0 and kept[304] == 0  # copies of 7 and, nearly, of 8
    assert kept[None] == 2 and all(kept[i] == 1 for i in (*range(240), 301, 302, 303, 305))


def test_redact_personal_data(spark, docs):
    out = cp.redact_personal_data(spark, docs, "")
    assert out.columns == docs.columns and out.count() == docs.count()
    text = {r.doc_id: r for r in out.collect()}
    assert text[305].text == "call [PHONE] or [EMAIL] today" and text[305].n_chars == 29
    assert text[304].text.endswith("write to [EMAIL]") and text[301].text is None
    assert text[5] == docs.where("doc_id = 5").first()


def test_mix_sources(spark, docs):
    out = cp.mix_sources(spark, docs, "")
    given, read = Counter(docs.collect()), Counter(out.collect())
    assert out.columns == docs.columns
    assert all(n <= 2 * given[r] for r, n in read.items())
    words = [sum(n * len((r.text or "").split()) for r, n in rows.items()) for rows in (given, read)]
    assert 1.4 * words[0] < words[1] < 1.6 * words[0]


def test_each_stretch_of_the_mix_is_near_the_weights(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "repeat('word ', 500) as text", "concat('s', id % 3) as source")
    rows = cp.mix_sources(spark, docs, "").select("source").collect()
    for start in range(0, len(rows) // 3, 200):  # 200 documents are about 100 blocks; later a source can run out
        part = Counter(r.source for r in rows[start:start + 200])
        assert [abs(part[s] / 200 - want) < 0.04 for s, want in (("s0", 12 / 27), ("s1", 5 / 27), ("s2", 10 / 27))] == [True] * 3, part


def test_stages_follow_one_another_and_take_empty_tables(spark, docs):
    for given in (docs, docs.where("false")):
        for _, stage in cp.STAGES:
            given = stage(spark, given, "")
        assert {"doc_id", "ids", "sequence_id"} <= set(given.columns)
        given.count()


def test_long_runs_of_blanks_are_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 2_000_000 + "b"
    assert np.frombuffer(Encoder(path).ids(text), "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
