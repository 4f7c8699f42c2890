"""Jobs on stored history: dated snapshots of the family mart, and superseded table versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators import changes as chg
from riskmart.operators import marts
from riskmart.operators.history import daily_family_mart
from riskmart.plans.warehouse import warehouse_tables
from riskmart.session import fresh_dir
from riskmart.sources.tables import read_table
from riskmart.sources.versioned import VersionedSet, VersionedTable

_KEPT_FROM = "kept_from date"


def _publish(stored: VersionedSet, snapshots: DataFrame, kept_from: date | None) -> DataFrame:
    if kept_from:
        snapshots = snapshots.where(F.col("Snapshot_Date") >= F.lit(kept_from))
    limit = stored.spark.createDataFrame([(kept_from,)], _KEPT_FROM)
    stored.publish({"snapshots": snapshots, "kept_from": limit})
    return stored.read("snapshots")


def _kept_from(stored: VersionedSet) -> date | None:
    return stored.read("kept_from").first()[0] if stored.current_version() else None


def store_daily_snapshots(daily: DataFrame, history_dir: str) -> DataFrame:
    """Add the days of ``daily`` to the stored history and replace those already there.

    The history is published as one whole version, so a reader never meets half a day, nor days
    from before and after a correction together. Days that ``daily`` does not hold stay as they are, and
    retired ones do not come back.
    """
    stored = VersionedSet(daily.sparkSession, history_dir)
    if stored.current_version():
        old = stored.read("snapshots")
        daily = daily.unionByName(old.join(daily.select("Snapshot_Date").distinct(), "Snapshot_Date", "left_anti"))
    return _publish(stored, daily, _kept_from(stored))


def retire_snapshots(spark: SparkSession, history_dir: str, before: date) -> DataFrame:
    """Take the days before a date out of the history for good."""
    stored = VersionedSet(spark, history_dir)
    return _publish(stored, stored.read("snapshots"), max(before, _kept_from(stored) or before))


def daily_snapshot_job(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """The family endangerment mart as of the end of every day with a change, kept as a history.

    A change counts from the day it was made, so one that arrives late corrects days already stored.
    """
    tables = warehouse_tables(spark, data_dir)
    daily = daily_family_mart(tables["languages"], read_table(spark, data_dir, "language_changes"), tables["families"])
    return store_daily_snapshots(daily, history_dir or fresh_dir(spark, "family-history"))


def retire_old_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the wide table and the family snapshot before and after a change batch, then retire
    what the second refresh superseded.

    Returns ``table_name``, ``version``, ``state`` (``current``, ``retired`` or ``superseded``) and
    ``row_count`` (null once retired). A superseded version was written by an earlier run; it is only
    listed, so that whoever owns the storage can decide about it.
    """
    out = out_dir or fresh_dir(spark, "refreshed")
    source = warehouse_tables(spark, data_dir)
    latest = chg.latest_per_key(read_table(spark, data_dir, "language_changes"))
    wide, snapshot = VersionedTable(spark, f"{out}/wide"), VersionedTable(spark, f"{out}/family_snapshot")
    for languages in (source["languages"], chg.apply_upserts(source["languages"], latest)):
        wide.publish(marts.denormalize(languages, source["families"], source["genera"]))
        snapshot.publish(marts.family_mart(wide.read()))
    rows = []
    for name, table in (("wide", wide), ("family_snapshot", snapshot)):
        rows += [(name, version, "retired", None) for version in table.retire()]
        for version in table.versions():
            state = "current" if version == table.current_version() else "superseded"
            rows.append((name, version, state, spark.read.parquet(table.version_path(version)).count()))
    return spark.createDataFrame(rows, "table_name string, version int, state string, row_count long")
