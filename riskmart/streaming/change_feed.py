"""Keeping the wide language table and the family mart current from a change stream.

The language change log is read with Structured Streaming; each micro-batch goes through
``foreachBatch``:

1. Reduce the batch to the highest-seq change per language.
2. Keep only changes newer than the stored seq for their key (the stored state holds the
   latest seq and op per key, delete markers included), so replays and late arrivals
   are harmless.
3. New wide table = previous wide table without the changed keys, plus the changed
   keys' new rows (deletes add none), with names looked up in the dimensions.
4. New family-mart counts = previous counts minus the replaced rows plus the new rows,
   summed per family; the rate is derived from the counts.

Wide table, state, counts and the family mart are committed together as one version (``VersionedSet``),
so a batch that is cut short and replayed after a restart starts from consistent parts
and produces the same result. The stream's checkpoint makes sure every input file is
part of exactly one committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmart.functions import at_risk, rate_percentage
from riskmart.operators import changes as chg
from riskmart.operators import marts
from riskmart.sources.versioned import VersionedSet

STATE_SCHEMA = T.StructType(
    [T.StructField("Language_ID", T.StringType()), T.StructField("seq", T.LongType()), T.StructField("op", T.StringType())]
)


def _counts(wide: DataFrame, sign: int) -> DataFrame:
    return wide.groupBy("Family_Name").agg(
        (F.count(F.lit(1)) * sign).cast("long").alias("Total_Languages"),
        (F.sum(F.when(at_risk(F.col("Status")), 1).otherwise(0)) * sign).cast("long").alias("Endangered_Languages"),
    )


def mart_from_counts(counts: DataFrame) -> DataFrame:
    """Family mart rows from stored per-family counts (families with no rows left drop)."""
    return counts.where(F.col("Total_Languages") > 0).select(
        "Family_Name",
        "Total_Languages",
        "Endangered_Languages",
        rate_percentage(F.col("Endangered_Languages"), F.col("Total_Languages")).alias("Endangerment_Rate_Percentage"),
    )


class ChangeFeed:
    """The published state of a change-fed wide table.

    ``base``, ``families`` and ``genera`` are the warehouse tables the feed starts from;
    ``path`` is the folder its versions are published under.
    """

    def __init__(self, base: DataFrame, families: DataFrame, genera: DataFrame, path: str):
        self.spark = base.sparkSession
        self.base = base
        self.families = families
        self.genera = genera
        self.versions = VersionedSet(self.spark, path)

    def _previous(self):
        if self.versions.current_version() is None:
            wide = marts.denormalize(self.base, self.families, self.genera)
            return wide, self.spark.createDataFrame([], STATE_SCHEMA), _counts(wide, 1)
        return (
            self.versions.read("wide"),
            self.versions.read("state"),
            self.versions.read("counts"),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Apply one batch of changes and commit the new version."""
        wide, state, counts = self._previous()
        latest = chg.latest_per_key(batch)
        newer = latest.join(
            state.select("Language_ID", F.col("seq").alias("__prev_seq")), "Language_ID", "left"
        ).where(F.col("__prev_seq").isNull() | (F.col("seq") > F.col("__prev_seq")))
        keys = newer.select("Language_ID")
        replaced = wide.join(keys, "Language_ID", "left_semi")
        added = marts.denormalize(newer.where(F.col("op") != "D"), self.families, self.genera)
        new_wide = wide.join(keys, "Language_ID", "left_anti").unionByName(added)
        new_state = state.join(keys, "Language_ID", "left_anti").unionByName(newer.select("Language_ID", "seq", "op"))
        new_counts = (
            counts.unionByName(_counts(replaced, -1))
            .unionByName(_counts(added, 1))
            .groupBy("Family_Name")
            .agg(F.sum("Total_Languages").cast("long").alias("Total_Languages"), F.sum("Endangered_Languages").cast("long").alias("Endangered_Languages"))
            .where(F.col("Total_Languages") != 0)
        )
        self.versions.publish(
            {"wide": new_wide, "state": new_state, "counts": new_counts, "family_mart": mart_from_counts(new_counts)},
            tag=str(batch_id),
        )

    def wide(self) -> DataFrame:
        if self.versions.current_version() is None:
            return marts.denormalize(self.base, self.families, self.genera)
        return self.versions.read("wide")

    def family_mart(self) -> DataFrame:
        """The published family mart of the newest version."""
        if self.versions.current_version() is None:
            return mart_from_counts(_counts(self.wide(), 1))
        return self.versions.read("family_mart")


def run_change_stream(
    feed: ChangeFeed,
    changes_path: str,
    schema: T.StructType,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
):
    """Read the change files at ``changes_path`` as a stream and apply every available
    batch to ``feed`` (an ``availableNow`` run: it processes what is there and stops;
    a scheduler or a continuous trigger can run it repeatedly)."""
    reader = feed.spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(changes_path)
    query = (
        stream.writeStream.foreachBatch(feed.apply_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
