import numpy as np
import pytest

from sparklab.plans import sms as plans

from .oracle import assert_same

CASES = [
    (plans.sms_naive_bayes_labels, plans.SMS_NAIVE_BAYES_LABELS_SQL),
    (plans.sms_tokenize, plans.SMS_TOKENIZE_SQL),
    (plans.sms_tf_idf, plans.SMS_TF_IDF_SQL),
    (plans.sms_naive_bayes, plans.SMS_NAIVE_BAYES_SQL),
    (plans.sms_row_index, plans.SMS_ROW_INDEX_SQL),
    (plans.sms_balanced_sample, plans.SMS_BALANCED_SAMPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_hashed_counts(spark, small_dir):
    toks = {r.msg_id: r.tokens for r in plans.sms_tokenize(spark, small_dir).collect()}
    for r in plans.sms_hashed_tf(spark, small_dir).collect():
        assert sum(r.counts) == r.n_tokens == len(toks[r.msg_id])
        assert list(r.indices) == sorted(set(r.indices))
        assert all(0 <= i < 1000 for i in r.indices)


def test_label_index(spark, small_dir):
    rows = plans.sms_label_index(spark, small_dir).collect()
    assert all(r.label == r.restored for r in rows)
    assert {r.label: r.label_index for r in rows}["ham"] == 0.0


def test_word_vectors_and_synonyms(spark, small_dir):
    from collections import Counter
    import duckdb
    msgs = [r[0] for r in duckdb.sql(f"SELECT message FROM '{small_dir}/sms_messages.parquet'").fetchall()]
    counts = Counter(w for m in msgs for w in m.split(" ") if w)
    vecs = {r.word: np.array(r.vector) for r in plans.sms_word_vectors(spark, small_dir).collect()}
    assert set(vecs) == {w for w, c in counts.items() if c >= 5}
    syn = sorted(plans.sms_word_synonyms(spark, small_dir).collect(), key=lambda r: r.rank)
    top = max(counts.items(), key=lambda kv: (kv[1], [-ord(ch) for ch in kv[0]]))[0]
    q = vecs[top]
    for r in syn:
        v = vecs[r.word]
        assert r.cosine == pytest.approx(float(q @ v / np.linalg.norm(q) / np.linalg.norm(v)), abs=1e-5)
    assert [r.cosine for r in syn] == sorted([r.cosine for r in syn], reverse=True)


def test_document_vectors_are_means(spark, small_dir):
    import duckdb
    msgs = dict(duckdb.sql(f"SELECT msg_id, message FROM '{small_dir}/sms_messages.parquet'").fetchall())
    from sparklab.plans.sms import _word_model
    _, model = _word_model(spark, small_dir, 1)
    vecs = {r.word: np.array(r.vector.toArray()) for r in model.getVectors().collect()}
    for r in plans.sms_document_vectors(spark, small_dir).collect():
        words = [w for w in msgs[r.msg_id].split(" ") if w]
        expect = np.mean([vecs[w] for w in words], axis=0) if words else np.zeros(100)
        assert np.allclose(r.vector, expect, atol=1e-6)


def test_lda_topics(spark, small_dir):
    rows = plans.sms_lda_topics(spark, small_dir).collect()
    by_topic = {}
    for r in rows:
        by_topic.setdefault(r.topic, []).append(r)
    assert set(by_topic) == {0, 1, 2}
    for rs in by_topic.values():
        w = [r.weight for r in sorted(rs, key=lambda r: r.rank)]
        assert w == sorted(w, reverse=True)


def test_topics_equal_those_of_the_graph_form(spark):
    """Two kinds of made-up texts, and one without words."""
    from pyspark.ml.clustering import LDA
    from pyspark.ml.linalg import SparseVector

    from sparklab.operators.models import topics_by_em
    draw = np.random.default_rng(3)
    rows = [(i, SparseVector(12, {t: int(c) for t, c in enumerate(draw.poisson(60 if i % 2 else 1, 6)) if c}
                             | {t + 6: int(c) for t, c in enumerate(draw.poisson(1 if i % 2 else 60, 6)) if c})) for i in range(40)]
    texts = spark.createDataFrame([*rows, (40, SparseVector(12, {}))], ["id", "counts"])
    shares, mixtures = topics_by_em(texts, "id", "counts", 12, 2, 1, iterations=60)
    want = LDA(k=2, optimizer="em", seed=1, maxIter=60, featuresCol="counts").fit(texts).topicsMatrix().toArray()
    want = want / want.sum(axis=0)
    assert np.allclose(sorted(shares.T.tolist()), sorted(want.T.tolist()), atol=0.01)
    got = {r.id: r.mixture for r in mixtures.collect()}
    assert got[40] == [0, 0] and all(sum(got[i]) == pytest.approx(1) for i in range(40))
    assert len({int(np.argmax(got[i])) for i in range(0, 40, 2)}) == 1 != len({int(np.argmax(got[i])) for i in range(2)})


def test_text_classifiers(spark, small_dir):
    rows = plans.sms_text_logistic(spark, small_dir).collect()
    acc = sum(1 for r in rows if r.y == r.prediction) / len(rows)
    assert acc >= sum(1 for r in rows if r.y == 0) / len(rows)
    cv = plans.sms_cross_validation(spark, small_dir).collect()
    assert len(cv) == 6 and sum(r.chosen for r in cv) == 1
    assert max(cv, key=lambda r: r.mean_auc).chosen
    mlp = plans.sms_spam_mlp(spark, small_dir).collect()
    share = sum(1 for r in mlp if r.label == r.predicted_label) / len(mlp)
    assert all(r.accuracy == pytest.approx(share) for r in mlp)
