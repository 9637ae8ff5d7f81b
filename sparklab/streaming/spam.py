"""Label a stream of lines as ham or spam with a saved naive Bayes model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import lower_words
from ..plans.sms import sms_naive_bayes
from ..session import table_path, work_dir
from .words import stream_source


def save_spam_model(parameters: DataFrame, path: str) -> None:
    """Log priors and word probabilities of ham and spam as one weight per
    word, what it adds to the log odds of spam; the null word is the prior."""
    def odds(col: str) -> F.Column:
        return (F.max(F.when(F.col("label") == "spam", F.col(col))) - F.max(F.when(F.col("label") == "ham", F.col(col))))

    words = parameters.groupBy("word").agg(odds("log_prob").alias("weight"))
    prior = parameters.agg(odds("log_prior").alias("weight")).select(F.lit(None).cast("string").alias("word"), "weight")
    words.unionByName(prior).write.parquet(path)


def label_lines(lines: DataFrame, model_path: str, sink: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Write every streamed line's spam probability and label.  Words that the
    model doesn't know add nothing.  A replayed batch replaces its rows, so a
    restart from the same checkpoint neither loses nor repeats a line.
    ``trigger`` takes the arguments of Spark's own, by default every 10 seconds."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        model = batch.sparkSession.read.parquet(model_path)
        prior = model.where("word is null").select("weight").scalar()
        rows = batch.select("line_id", "text", F.monotonically_increasing_id().alias("_row"))
        words = rows.select("line_id", "_row", F.explode_outer(lower_words(F.col("text"))).alias("word"))
        odds = (words.join(model, "word", "left").groupBy("_row", "line_id")
                .agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("_odds")))
        scored = odds.select("line_id", (1 / (1 + F.exp(-(F.col("_odds") + prior)))).alias("spam_probability"))
        (scored.withColumn("predicted_label", F.when(F.col("spam_probability") > 0.5, "spam").otherwise("ham"))
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))

    return (lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def stream_spam_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from all labelled messages, save the model and label the streamed
    lines with it."""
    base, path = work_dir(spark, "stream_spam_filter"), table_path(data_dir, "stream_lines")
    save_spam_model(sms_naive_bayes(spark, data_dir), f"{base}/model")
    lines = stream_source(spark, path, spark.read.parquet(path).schema)
    label_lines(lines, f"{base}/model", f"{base}/out", f"{base}/checkpoint", {"availableNow": True}).awaitTermination()
    return spark.read.parquet(f"{base}/out").select("line_id", "spam_probability", "predicted_label")
