"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on what the stage before it kept. ``run``
writes every stage's result as Parquet and reads it again, so that a lost executor never sets
the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm.mixing import mixed_documents
from riskmart.llm.near_duplicates import near_duplicates
from riskmart.llm.packing import pack_sequences, token_counts
from riskmart.llm.secrets import redact_secrets
from riskmart.llm.tokens import tokenizer_path
from riskmart.llm.toxicity import toxicity_scores
from riskmart.session import checkpoint, fresh_dir
from riskmart.sources.tables import read_table

REJECTED_FROM = 0.5


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row``, written out so that every reader sees the same numbers."""
    path = fresh_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below ``REJECTED_FROM``, learning from all labels."""
    rows = _numbered(spark, docs)
    scores = toxicity_scores(rows, read_table(spark, data_dir, "labels"), row="_row")
    toxic = scores.where(F.col("score") >= REJECTED_FROM).select("_row")
    return rows.join(toxic, "_row", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, if any has one."""
    rows = _numbered(spark, docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    groups = checkpoint(groups.join(rows.select("_row", "doc_id"), "_row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    dropped = groups.select("_row").join(kept, "_row", "left_anti")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions that the sources' weights ask for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document in a training sequence."""
    return pack_sequences(token_counts(docs, tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
