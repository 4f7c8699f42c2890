"""Streaming queries: the change-fed wide table and family mart, the feed's lag, and file pickup.

Each function runs the stream over everything available (an ``availableNow`` trigger)
and returns the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.session import fresh_dir
from riskmart.sources.tables import read_table, stream_path
from riskmart.streaming.arrivals import arrival_lag, store_arrivals
from riskmart.streaming.change_feed import ChangeFeed, run_change_stream
from riskmart.streaming.file_ingest import FileIngest, run_file_stream


def _feed(spark: SparkSession, data_dir: str, out_dir: str) -> ChangeFeed:
    return ChangeFeed(
        read_table(spark, data_dir, "wh_languages"),
        read_table(spark, data_dir, "wh_families"),
        read_table(spark, data_dir, "wh_genera"),
        f"{out_dir}/feed",
    )


def _run_feed(spark: SparkSession, data_dir: str, out_dir: str | None) -> ChangeFeed:
    out = out_dir or fresh_dir(spark, "change-feed")
    feed = _feed(spark, data_dir, out)
    schema = read_table(spark, data_dir, "language_changes").schema
    run_change_stream(feed, stream_path(data_dir, "language_changes"), schema, f"{out}/checkpoint")
    return feed


def change_feed_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide table after the whole change log has been applied as a stream."""
    return _run_feed(spark, data_dir, out_dir).wide()


def streaming_family_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The family mart kept current by the change stream, after the whole log."""
    return _run_feed(spark, data_dir, out_dir).family_mart()


def streaming_file_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every delivered file's records, each file processed once by the file stream."""
    out = out_dir or fresh_dir(spark, "file-ingest")
    ingest = FileIngest(spark, f"{out}/tables")
    schema = read_table(spark, data_dir, "source_files").schema
    run_file_stream(ingest, stream_path(data_dir, "source_files"), schema, f"{out}/checkpoint")
    return ingest.records()


def change_feed_lag(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per delivered batch of the change feed: its changes, those that arrived late and
    those that a newer change of the same language had already replaced."""
    out = out_dir or fresh_dir(spark, "change-feed-lag")
    schema = read_table(spark, data_dir, "change_arrivals").schema
    return arrival_lag(store_arrivals(spark, stream_path(data_dir, "change_arrivals"), schema, out))
