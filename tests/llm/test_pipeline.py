"""The pipeline's filters on rows that repeat an id or have none."""

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def test_one_row_of_each_group_stays(spark):
    texts = {1: "the first of two texts that are here", 2: "another text that stands for itself alone", None: "a text whose rows have no id at all"}
    rows = [*texts.items()] * 2 + [(5, texts[1]), (None, texts[2])]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(texts.items(), key=str)


def test_every_toxic_row_goes(spark, scratch):
    # Insults made up for the test.
    toxic, clean = "you are a worthless idiot and nobody likes you", "the garden was quiet in the early morning"
    rows = [(i, f"{toxic if i % 2 else clean} {i}") for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    more = [(i, f"{text} 7") for i in (None, 900) for text in (toxic, clean)]
    docs = spark.createDataFrame(rows + more, SCHEMA)
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch).collect()
    assert len(kept) == 102 and all(clean in r.text for r in kept)
