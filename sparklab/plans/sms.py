"""Text jobs over labelled short messages (``sms_messages``): tokens,
hashed term counts, TF-IDF, naive Bayes parameters, word vectors, topics
and spam classifiers.

Two tokenisations are used, as the jobs define them: ``lower_words``
(lower-cased, split at runs of whitespace) for bag-of-words features and
``space_words`` (split at single spaces, case kept) for word vectors."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (CountVectorizer, HashingTF, IndexToString, RegexTokenizer, StringIndexer,
                                Word2Vec)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import lower_words, space_words
from ..operators.features import fold_of, seeded_split, stratified_sample
from ..operators.models import probability_of, save_and_reload, topics_by_em
from ..operators.ranking import ordered_index, top_k
from ..session import work_dir
from ..sources.tables import read_table

SEED = 42


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sms_messages")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _messages(spark, data_dir).where(F.col("label").isNotNull()).withColumn(
        "y", F.when(F.col("label") == "spam", 1).otherwise(0))


def _tokenizer() -> RegexTokenizer:
    """Lower-case and split at runs of whitespace; empty tokens dropped."""
    return RegexTokenizer(inputCol="message", outputCol="tokens", pattern="\\s+", gaps=True,
                          toLowercase=True, minTokenLength=1)


def _word2vec_partitions(df: DataFrame) -> int:
    """Word2Vec trains one model copy per partition and averages them; use
    the input's parallelism (bounded) instead of a single task."""
    return max(1, min(df.rdd.getNumPartitions(), 64))


def sms_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's lower-cased whitespace tokens."""
    tokens = lower_words(F.col("message"))
    return _messages(spark, data_dir).select("msg_id", tokens.alias("tokens"),
                                             F.size(tokens).alias("n_tokens"))


def sms_hashed_tf(spark: SparkSession, data_dir: str, buckets: int = 1000) -> DataFrame:
    """Term counts in ``buckets`` hash buckets, computed inside each row
    (no shuffle): bucket = pmod(murmur3(token), buckets).  The sorted bucket
    list is folded into (bucket, count) runs with lambdas that touch only
    their own arguments."""
    tokens = lower_words(F.col("message"))
    ordered = F.array_sort(F.transform(tokens, lambda w: F.pmod(F.hash(w), F.lit(buckets))))
    empty = F.array().cast("array<struct<b:int,c:double>>")

    def add(acc, b):
        last = F.element_at(acc, -1)
        bumped = F.concat(F.slice(acc, 1, F.size(acc) - 1),
                          F.array(F.struct(b.alias("b"), (last["c"] + 1).alias("c"))))
        fresh = F.concat(acc, F.array(F.struct(b.alias("b"), F.lit(1.0).alias("c"))))
        return F.when((F.size(acc) > 0) & (last["b"] == b), bumped).otherwise(fresh)
    runs = _messages(spark, data_dir).select("msg_id", F.aggregate(ordered, empty, add).alias("_r"),
                                             F.size(tokens).alias("n_tokens"))
    return runs.select("msg_id", F.col("_r.b").alias("indices"), F.col("_r.c").alias("counts"), "n_tokens")


def sms_tf_idf(spark: SparkSession, data_dir: str, min_doc_freq: int = 2) -> DataFrame:
    """TF-IDF ``tf * ln((N + 1) / (df + 1))`` of every term in every
    message, 0 for terms in fewer than ``min_doc_freq`` messages."""
    msgs = _messages(spark, data_dir)
    n = msgs.select(F.count(F.lit(1))).scalar()
    tf = (msgs.select("msg_id", F.explode(lower_words(F.col("message"))).alias("term"))
          .groupBy("msg_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((n + 1) / (F.col("df") + 1))
    return tf.join(df, "term").select(
        "msg_id", "term", "tf", "df",
        F.when(F.col("df") < min_doc_freq, 0.0).otherwise(F.col("tf") * idf).alias("weight"))


def sms_naive_bayes(spark: SparkSession, data_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes log priors and log word probabilities in
    closed form: counts per (label, word) from one aggregation, the class
    list (a handful of labels) expanded against the vocabulary."""
    msgs = _labelled(spark, data_dir)
    words = msgs.select("label", F.explode(lower_words(F.col("message"))).alias("word"))
    counts = words.groupBy("label", "word").agg(F.count(F.lit(1)).alias("_c"))
    vocab = counts.select("word").distinct()
    v = vocab.select(F.count(F.lit(1))).scalar()
    n = msgs.select(F.count(F.lit(1))).scalar()
    classes = msgs.groupBy("label").agg(F.count(F.lit(1)).alias("_nc"))
    totals = counts.groupBy("label").agg(F.sum("_c").alias("_tot"))
    labels = [r[0] for r in classes.select("label").collect()]
    n_classes = len(labels)
    grid = vocab.select("word", F.explode(F.array(*[F.lit(lab) for lab in labels])).alias("label"))
    full = (grid.join(counts, ["label", "word"], "left").join(classes, "label").join(totals, "label", "left"))
    return full.select(
        "label", "word",
        (F.log(F.col("_nc") + smoothing) - F.log(n + n_classes * smoothing)).alias("log_prior"),
        (F.log(F.coalesce("_c", F.lit(0)) + smoothing)
         - F.log(F.coalesce("_tot", F.lit(0)) + v * smoothing)).alias("log_prob"))


def sms_naive_bayes_labels(spark: SparkSession, data_dir: str, test_share: float = 0.4) -> DataFrame:
    """Naive Bayes learned on the other labelled messages gives the spam
    probability and label of a test part, chosen by a hash of the id, and of
    unlabelled messages; the test part's accuracy is on every row.

    A message's log odds are those of the classes plus one weight per token,
    so scoring is one join and one sum."""
    msgs = _messages(spark, data_dir).select("msg_id", "label", lower_words(F.col("message")).alias("_tokens"))
    drawn = F.conv(F.substring(F.md5(F.col("msg_id").cast("string")), 1, 8), 16, 10).cast("bigint") < test_share * 2 ** 32
    known = F.coalesce(F.col("label").isin("ham", "spam"), F.lit(False))
    train, rest = msgs.where(known & ~drawn), msgs.where(~known | drawn)
    spam = F.count_if(F.col("label") == "spam")
    words = train.select("label", F.explode("_tokens").alias("word")).groupBy("word").agg(
        spam.alias("s"), F.count_if(F.col("label") == "ham").alias("h"))
    n, total = train.agg(spam.alias("s"), F.count_if(F.col("label") == "ham").alias("h")), words.agg(
        F.sum("s").alias("s"), F.sum("h").alias("h"), F.count(F.lit(1)).alias("v"))
    size = total.select(F.log(F.coalesce("s", F.lit(0)) + F.col("v")) - F.log(F.coalesce("h", F.lit(0)) + F.col("v"))).scalar()
    weights = words.select("word", (F.log(F.col("s") + 1) - F.log(F.col("h") + 1) - size).alias("weight"))
    sums = (rest.select("msg_id", F.explode("_tokens").alias("word")).join(weights, "word")
            .groupBy("msg_id").agg(F.sum("weight").alias("_odds")))
    prior = n.select(F.log(F.col("s") + 1) - F.log(F.col("h") + 1)).scalar()
    odds = F.coalesce("_odds", F.lit(0.0)) + prior
    scored = rest.select("msg_id", "label").join(sums, "msg_id", "left").select(
        "msg_id", "label", (1 / (1 + F.exp(-odds))).alias("spam_probability"))
    scored = scored.withColumn("predicted_label", F.when(F.col("spam_probability") > 0.5, "spam").otherwise("ham"))
    path = work_dir(spark, "sms_bayes_labels")
    scored.write.parquet(path)
    scored = spark.read.schema(scored.schema).parquet(path)
    right = scored.where(F.col("label").isin("ham", "spam")).select(
        F.avg((F.col("label") == F.col("predicted_label")).cast("double"))).scalar()
    return scored.withColumn("accuracy", right)


def sms_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels indexed by falling frequency (ties alphabetical) and mapped back."""
    msgs = _messages(spark, data_dir).where(F.col("label").isNotNull())
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(msgs)
    back = IndexToString(inputCol="label_index", outputCol="restored", labels=indexer.labels)
    return back.transform(indexer.transform(msgs)).select("msg_id", "label", "label_index", "restored")


def sms_balanced_sample(spark: SparkSession, data_dir: str, fractions: dict[str, float] | None = None,
                        seed: int = 0) -> DataFrame:
    """About as much ham as spam to train on: a fraction of each label, by
    default an eighth of the ham and all spam."""
    messages = _messages(spark, data_dir).select("msg_id", "label", "message")
    return stratified_sample(messages, "msg_id", "label", fractions or {"ham": 0.125, "spam": 1.0}, seed)


def sms_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 0-based row numbers in msg_id order, without a single
    partition."""
    return ordered_index(_messages(spark, data_dir).select("msg_id"), [F.col("msg_id").asc()], "row_index")


def _word_model(spark, data_dir, min_count):
    msgs = _messages(spark, data_dir).select("msg_id", space_words(F.col("message")).alias("words"))
    w2v = Word2Vec(vectorSize=100, minCount=min_count, seed=SEED, inputCol="words", outputCol="vector",
                   numPartitions=_word2vec_partitions(msgs))
    return msgs, w2v.fit(msgs)


def sms_word_vectors(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """100-dimensional word vectors of words seen at least ``min_count``
    times (the vocabulary and vectors are model-sized)."""
    _, model = _word_model(spark, data_dir, min_count)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def sms_word_synonyms(spark: SparkSession, data_dir: str, word: str | None = None, k: int = 40,
                      min_count: int = 5) -> DataFrame:
    """The ``k`` words nearest to ``word`` (default: the most frequent word)
    by cosine of learned vectors."""
    msgs, model = _word_model(spark, data_dir, min_count)
    if word is None:
        counts = msgs.select(F.explode("words").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("c"))
        word = top_k(counts, [F.col("c").desc(), F.col("w").asc()], 1).collect()[0]["w"]
    syn = model.findSynonyms(word, k)
    ranked = syn.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("similarity").desc(), F.col("word").asc())))
    return ranked.select("word", F.col("similarity").alias("cosine"), F.col("rank").cast("int"))


def sms_document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message as the mean of its words' vectors (minimum count 1)."""
    msgs, model = _word_model(spark, data_dir, 1)
    return model.transform(msgs).select("msg_id", vector_to_array("vector").alias("vector"))


def sms_lda_topics(spark: SparkSession, data_dir: str, k: int = 3, terms: int = 10) -> DataFrame:
    """EM LDA with ``k`` topics over term counts; each topic's top terms.
    The per-message topic mixtures are written to the shared folder."""
    msgs = _messages(spark, data_dir).select("msg_id", lower_words(F.col("message")).alias("tokens"))
    n_terms = msgs.select(F.explode("tokens")).distinct().count()
    cv = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=max(1, n_terms)).fit(msgs)
    shares, mixtures = topics_by_em(cv.transform(msgs), "msg_id", "counts", len(cv.vocabulary), k, SEED)
    mixtures.write.parquet(work_dir(spark, "sms_topic_mixtures"))
    best = np.argsort(-shares, axis=0, kind="stable")[:terms]
    return spark.createDataFrame([(topic, rank + 1, cv.vocabulary[term], float(shares[term, topic]))
                                  for topic in range(k) for rank, term in enumerate(best[:, topic])],
                                 "topic int, rank int, term string, weight double")


def sms_spam_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam job: label index, 100-d mean word vectors learned on the 80%
    training split, a 100-6-5-2 network, labels restored on the 20%."""
    msgs = _labelled(spark, data_dir).withColumn("words", space_words(F.col("message")))
    train, test = seeded_split(msgs, "msg_id", SEED, 0.8)
    labels = StringIndexer(inputCol="label", outputCol="label_index").fit(train)
    pipeline = Pipeline(stages=[
        labels,
        Word2Vec(vectorSize=100, minCount=1, seed=SEED, inputCol="words", outputCol="features",
                 numPartitions=_word2vec_partitions(train)),
        MultilayerPerceptronClassifier(layers=[100, 6, 5, 2], blockSize=512, seed=SEED,
                                       labelCol="label_index"),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels.labels)])
    scored = pipeline.fit(train).transform(test).select("msg_id", "label", "predicted_label")
    acc = scored.select(F.avg((F.col("label") == F.col("predicted_label")).cast("double"))).scalar()
    return scored.withColumn("accuracy", acc)


def _text_pipeline(buckets: int = 1000, reg: float = 0.01):
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=buckets)
    lr = LogisticRegression(labelCol="y", maxIter=10, regParam=reg)
    return Pipeline(stages=[_tokenizer(), tf, lr]), tf, lr


def sms_text_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens -> 1,000 hashed counts -> logistic regression; the fitted and
    unfitted pipelines are saved, and the reloaded model scores the 20%."""
    train, test = seeded_split(_labelled(spark, data_dir), "msg_id", SEED, 0.8)
    pipeline, _, _ = _text_pipeline()
    model = pipeline.fit(train)
    save_and_reload(pipeline, Pipeline, spark, "sms_text_pipeline")
    loaded, _ = save_and_reload(model, PipelineModel, spark, "sms_text_model")
    p = probability_of("probability", 1)
    return loaded.transform(test).select("msg_id", "y", p.alias("probability"),
                                         F.when(p > 0.5, 1).otherwise(0).alias("prediction"))


def sms_cross_validation(spark: SparkSession, data_dir: str, folds: int = 2) -> DataFrame:
    """Grid over bucket count and regularisation by mean AUC over seeded
    folds (a fold column from a key hash, so folds ignore partitioning); the
    best pipeline is refitted on all rows and saved."""
    msgs = _labelled(spark, data_dir).withColumn("fold", fold_of(SEED, F.col("msg_id"), folds))
    pipeline, tf, lr = _text_pipeline()
    buckets, regs = [10, 100, 1000], [0.1, 0.01]
    grid = ParamGridBuilder().addGrid(tf.numFeatures, buckets).addGrid(lr.regParam, regs).build()
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, numFolds=folds, foldCol="fold",
                        evaluator=BinaryClassificationEvaluator(labelCol="y", metricName="areaUnderROC"))
    fitted = cv.fit(msgs)
    fitted.bestModel.write().save(work_dir(spark, "sms_cv_best_model"))
    rows = [(int(m[tf.numFeatures]), float(m[lr.regParam]), float(v)) for m, v in zip(grid, fitted.avgMetrics)]
    best = max(range(len(rows)), key=lambda i: rows[i][2])
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "buckets int, reg double, mean_auc double, chosen boolean")


_TOKENS_SQL = """
WITH t AS (
  SELECT msg_id, list_filter(regexp_split_to_array(lower(message), '\\s+'), lambda x: x <> '') AS tokens
  FROM sms_messages)"""

SMS_TOKENIZE_SQL = _TOKENS_SQL + """
SELECT msg_id, tokens, len(tokens)::INTEGER AS n_tokens FROM t"""

SMS_TF_IDF_SQL = _TOKENS_SQL + """,
tf AS (SELECT msg_id, term, count(*) AS tf FROM (SELECT msg_id, unnest(tokens) AS term FROM t) GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1)
SELECT msg_id, term, tf, df,
       CASE WHEN df < 2 THEN 0.0 ELSE tf * ln(((SELECT count(*) FROM sms_messages) + 1) / (df + 1)) END AS weight
FROM tf JOIN df USING (term)"""

SMS_NAIVE_BAYES_SQL = """
WITH m AS (SELECT label, list_filter(regexp_split_to_array(lower(message), '\\s+'), lambda x: x <> '') AS tokens
           FROM sms_messages WHERE label IS NOT NULL),
w AS (SELECT label, unnest(tokens) AS word FROM m),
c AS (SELECT label, word, count(*) AS c FROM w GROUP BY 1, 2),
v AS (SELECT DISTINCT word FROM c),
cls AS (SELECT label, count(*) AS nc FROM m GROUP BY 1),
tot AS (SELECT label, sum(c) AS tot FROM c GROUP BY 1)
SELECT cls.label, v.word,
       ln(cls.nc + 1) - ln((SELECT count(*) FROM m) + (SELECT count(*) FROM cls)) AS log_prior,
       ln(coalesce(c.c, 0) + 1) - ln(coalesce(tot.tot, 0) + (SELECT count(*) FROM v)) AS log_prob
FROM cls CROSS JOIN v LEFT JOIN c ON c.label = cls.label AND c.word = v.word LEFT JOIN tot ON tot.label = cls.label"""

SMS_BALANCED_SAMPLE_SQL = """
SELECT msg_id, label, message FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('0:' || msg_id), msg_id) AS place,
         count(*) OVER (PARTITION BY label) AS n
  FROM sms_messages WHERE label IN ('ham', 'spam'))
WHERE place <= CASE label WHEN 'ham' THEN ceil(n / 8) ELSE n END"""

SMS_ROW_INDEX_SQL = """
SELECT msg_id, (row_number() OVER (ORDER BY msg_id) - 1)::BIGINT AS row_index FROM sms_messages"""

SMS_NAIVE_BAYES_LABELS_SQL = r"""
WITH m AS (
  SELECT msg_id, label, list_filter(string_split_regex(lower(message), '\s+'), lambda t: t <> '') AS toks,
         coalesce(label IN ('ham', 'spam'), false) AS known,
         ('0x' || substr(md5(msg_id::VARCHAR), 1, 8))::BIGINT < 0.4 * 4294967296 AS drawn FROM sms_messages),
tr AS (SELECT * FROM m WHERE known AND NOT drawn), te AS (SELECT * FROM m WHERE NOT known OR drawn),
w AS (SELECT word, count(*) FILTER (WHERE label = 'spam') AS s, count(*) FILTER (WHERE label = 'ham') AS h
      FROM (SELECT label, unnest(toks) AS word FROM tr) GROUP BY 1),
t AS (SELECT sum(s) AS ts, sum(h) AS th, count(*) AS v FROM w),
n AS (SELECT count(*) FILTER (WHERE label = 'spam') AS ns, count(*) FILTER (WHERE label = 'ham') AS nh FROM tr),
o AS (SELECT msg_id, sum(ln(s + 1) - ln(ts + v) - ln(h + 1) + ln(th + v)) AS odds
      FROM (SELECT msg_id, unnest(toks) AS word FROM te) JOIN w USING (word), t GROUP BY 1),
p AS (SELECT te.msg_id, te.label, 1 / (1 + exp(-(coalesce(odds, 0) + ln(ns + 1) - ln(nh + 1)))) AS spam_probability
      FROM te LEFT JOIN o USING (msg_id), n)
SELECT msg_id, label, spam_probability, CASE WHEN spam_probability > 0.5 THEN 'spam' ELSE 'ham' END AS predicted_label,
       (SELECT avg(((spam_probability > 0.5) = (label = 'spam'))::INT) FROM p WHERE label IN ('ham', 'spam')) AS accuracy
FROM p"""
