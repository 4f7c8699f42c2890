"""How late changes reach the change feed.

Arrivals are read as a stream into a Parquet table. The stream's checkpoint and the table's
own commit log put each arrival there once, however often the job is restarted. What counts
as a batch is the delivery, not the cut that the stream happens to make.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def store_arrivals(spark: SparkSession, arrivals_path: str, schema: T.StructType, out_dir: str) -> DataFrame:
    """Add all arrivals not yet stored under ``out_dir``; returns everything stored there."""
    query = (
        spark.readStream.schema(schema).parquet(arrivals_path)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{out_dir}/arrivals")
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{out_dir}/arrivals")


def arrival_lag(arrivals: DataFrame) -> DataFrame:
    """Per ``delivered_at``: all its changes, the late and the superseded ones.

    A change is late when an earlier batch held a newer ``changed_at``, and superseded when
    its own or an earlier batch holds a higher ``seq`` of its language. Both limits come from
    one row per batch, or per batch and language, so a busy language is no hot spot.
    """
    earlier = Window.orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, -1)
    newest = arrivals.groupBy("delivered_at").agg(F.max("changed_at").alias("newest"))
    newest = newest.select("delivered_at", F.max("newest").over(earlier).alias("newest_before"))
    so_far = Window.partitionBy("Language_ID").orderBy("delivered_at")
    highest = arrivals.groupBy("Language_ID", "delivered_at").agg(F.max("seq").alias("highest"))
    highest = highest.withColumn("highest", F.max("highest").over(so_far))
    return (
        arrivals.join(highest, ["Language_ID", "delivered_at"]).join(newest, "delivered_at")
        .groupBy("delivered_at")
        .agg(
            F.count("*").alias("Changes"),
            F.count_if(F.col("changed_at") < F.col("newest_before")).alias("Late_Changes"),
            F.count_if(F.col("seq") < F.col("highest")).alias("Superseded_Changes"),
        )
    )
