"""Toxicity scores by gradient-boosted trees over dense text features.

Features are densities and rates, so a text's length alone decides nothing: insults from a
word list and from words that labelled examples single out, insults near a second-person
pronoun, capitals, punctuation, and insults spelled to escape a filter. Isotonic regression on
examples that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm.insult_features import FEATURES, INSULTS, text_features
from riskmart.session import checkpoint
from riskmart.sources.tables import read_table

MAX_EXAMPLES = 10_000
LEAST_EXAMPLES_OF_WORD = 5


def telling_words(examples: DataFrame) -> frozenset[str]:
    """Words that are at least ten times as common in toxic examples as in others.

    Takes ``text`` and ``toxic``. A word must occur in ``LEAST_EXAMPLES_OF_WORD`` toxic ones.
    """
    totals = examples.agg(F.sum("toxic"), F.count("*")).first()
    toxic, rest = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not toxic or not rest:
        return frozenset()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    counts = examples.select("toxic", F.explode(words).alias("word")).groupBy("word")
    counts = counts.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).where(F.col("a") >= LEAST_EXAMPLES_OF_WORD)
    telling = counts.where(F.col("a") / toxic >= 10 * (F.col("b") + 0.5) / rest)
    return frozenset(r[0] for r in telling.select("word").collect())


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, row: str | None = None) -> DataFrame:
    """Score every text between 0 and 1, learning from ``labels`` (``doc_id``, ``toxic``).

    About ``max_examples`` labels are used, picked by a hash of the id; a quarter of them is
    kept from the trees for calibration. Returns ``doc_id`` and ``score`` for each row of
    ``docs``. Null and blank texts are scored as texts without any words. Null labels are left
    out. If the examples do not show both classes, every score is their share of toxic ones,
    or 0 without examples. If ``row`` names a column of whole numbers, it is returned as well.
    """
    returned = ["doc_id", *([F.col("row_number").alias(row)] if row else [])]
    wanted = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    wanted = wanted.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_examples / max(1, wanted.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    examples = checkpoint(wanted.where(place < int(share * 1_000_000)).withColumn("calibrates", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0))
    small = F.broadcast(examples)  # at most about max_examples short rows
    learnt = telling_words(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(small.where("NOT calibrates"), "doc_id"))
    table = checkpoint(text_features(docs, learnt - frozenset(INSULTS), row))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
    taught = checkpoint(vectors.join(small, "doc_id").coalesce(4))
    seen = {(r[0], r[1]): r[2] for r in taught.groupBy("calibrates", "toxic").count().collect()}
    if not seen.get((False, 0)) or not seen.get((False, 1)):
        toxic = sum(n for (_, t), n in seen.items() if t)
        return table.select(*returned, F.lit(toxic / max(1, sum(seen.values()))).alias("score"))
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(taught.where("NOT calibrates"))
    raw = F.element_at(vector_to_array("probability"), 2)
    scored = trees.transform(vectors).select(*returned, raw.alias("raw"))
    if not seen.get((True, 0)) or not seen.get((True, 1)):
        return scored.withColumnRenamed("raw", "score")
    held = trees.transform(taught.where("calibrates")).select(F.col("toxic").cast("double").alias("label"), raw.alias("raw"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held)
    # A trace of the trees' own output keeps texts apart that calibration puts on one level.
    return curve.transform(scored).select("doc_id", *([row] if row else []), (0.999 * F.col("prediction") + 0.001 * F.col("raw")).alias("score"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning from four fifths of the labels."""
    labels = read_table(spark, data_dir, "labels")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), labels.where(~fold))
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
