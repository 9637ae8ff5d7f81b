from corpus_pipeline import mix_sources


def test_mixing_reads_most_of_a_large_source(spark):
    rows = [(i, "word " * 50, f"s{max(0, i - 180) // 20:02}") for i in range(570)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    read = mix_sources(spark, docs, "").where("text != ''").select("doc_id").distinct().count()
    assert read >= 0.8 * len(rows)
