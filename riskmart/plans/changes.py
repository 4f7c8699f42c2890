"""Queries and jobs that apply change logs to the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions import at_risk, clean_status_sql, rate_percentage, risk_flag
from riskmart.operators import changes as chg
from riskmart.operators import marts
from riskmart.plans.warehouse import refresh_snapshot, refresh_wide_table, warehouse_tables
from riskmart.session import checkpoint, fresh_dir
from riskmart.sources.tables import read_table
from riskmart.sources.versioned import VersionedTable

CHANGE_COLUMNS = [
    "seq",
    "op",
    "changed_at",
    "Language_ID",
    "Language_Name",
    "ISO_Code",
    "Family_ID",
    "Genus_ID",
    "Status",
    "Macroarea",
    "Latitude",
    "Longitude",
    "Countrycodes",
]


def change_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language change log reduced to the highest-seq change per language."""
    return chg.latest_per_key(read_table(spark, data_dir, "language_changes")).select(*CHANGE_COLUMNS)


def upsert_batch(base: DataFrame, changes: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of changes into ``base`` and publish the result as a whole new
    version of the table at ``table_dir``."""
    result = chg.apply_upserts(base, chg.latest_per_key(changes))
    table = VersionedTable(base.sparkSession, table_dir)
    table.publish(result)
    return table.read()


def language_upsert_batch(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """wh_languages with the change log merged in as upserts and deletes."""
    return upsert_batch(
        read_table(spark, data_dir, "wh_languages"),
        read_table(spark, data_dir, "language_changes"),
        table_dir or fresh_dir(spark, "languages"),
    )


def change_guard_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the language change log as far as the declared constraints allow.

    Publishes the languages with the applied changes, the refused changes with all their
    columns, and the wide table under ``out_dir``. Returns the refused changes with the reason.
    """
    out = out_dir or fresh_dir(spark, "guarded")
    tables = warehouse_tables(spark, data_dir)
    judged = checkpoint(chg.refusals(read_table(spark, data_dir, "language_changes"), **tables))
    refused = refresh_snapshot(judged.where("Reason IS NOT NULL"), f"{out}/refused")
    languages = upsert_batch(tables["languages"], judged.where("Reason IS NULL"), f"{out}/languages")
    refresh_wide_table(marts.denormalize(languages, tables["families"], tables["genera"]), f"{out}/wide")
    return refused.select("seq", "op", "Language_ID", "Reason")


def _deleted_families(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "dim_changes")
    return chg.dimension_changes(changes, "family", ("delete",)).select(F.col("old_id").alias("__del")).distinct()


def delete_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete families and, with them, their genera (cascading foreign key).

    Writes the surviving families, the surviving genera and the removed genus ids (the
    input of the set-null step) under ``out_dir``; returns the surviving genera.
    """
    out = out_dir or fresh_dir(spark, "delete-cascade")
    deleted = _deleted_families(spark, data_dir)
    families = read_table(spark, data_dir, "wh_families")
    genera = read_table(spark, data_dir, "wh_genera")
    families.join(deleted, F.col("Family_ID") == F.col("__del"), "left_anti").write.mode("errorifexists").parquet(f"{out}/families")
    genera.join(deleted, F.col("Family_ID") == F.col("__del"), "left_semi").select("Genus_ID").write.mode("errorifexists").parquet(
        f"{out}/removed_genus_ids"
    )
    genera.join(deleted, F.col("Family_ID") == F.col("__del"), "left_anti").write.mode("errorifexists").parquet(f"{out}/genera")
    return spark.read.parquet(f"{out}/genera")


def delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear the family and genus ids of languages whose family or genus was deleted."""
    changes = read_table(spark, data_dir, "dim_changes")
    deleted_fams = _deleted_families(spark, data_dir)
    genera = read_table(spark, data_dir, "wh_genera")
    removed = (
        chg.dimension_changes(changes, "genus", ("delete",))
        .select(F.col("old_id").alias("__gdel"))
        .unionByName(genera.join(deleted_fams, F.col("Family_ID") == F.col("__del"), "left_semi").select(F.col("Genus_ID").alias("__gdel")))
        .distinct()
    )
    langs = read_table(spark, data_dir, "wh_languages").select("Language_ID", "Family_ID", "Genus_ID")
    joined = langs.join(deleted_fams, F.col("Family_ID") == F.col("__del"), "left").join(
        removed, F.col("Genus_ID") == F.col("__gdel"), "left"
    )
    return joined.select(
        "Language_ID",
        F.when(F.col("__del").isNull(), F.col("Family_ID")).cast("int").alias("Family_ID"),
        F.when(F.col("__gdel").isNull(), F.col("Genus_ID")).cast("int").alias("Genus_ID"),
    )


def update_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Carry family and genus rekeys to every table that refers to the ids.

    Rekeys apply in change order to the ids current at that point. The rekeyed families
    and genera (genera with their family ids rewritten) are written under ``out_dir``;
    the languages with their new ids are returned.
    """
    out = out_dir or fresh_dir(spark, "update-cascade")
    changes = read_table(spark, data_dir, "dim_changes")
    fam_map = chg.rekey_map(chg.dimension_changes(changes, "family", ("rekey",)))
    gen_map = chg.rekey_map(chg.dimension_changes(changes, "genus", ("rekey",)))
    families = chg.remap(read_table(spark, data_dir, "wh_families"), "Family_ID", fam_map)
    genera = chg.remap(chg.remap(read_table(spark, data_dir, "wh_genera"), "Genus_ID", gen_map), "Family_ID", fam_map)
    families.write.mode("errorifexists").parquet(f"{out}/families")
    genera.write.mode("errorifexists").parquet(f"{out}/genera")
    langs = read_table(spark, data_dir, "wh_languages").select("Language_ID", "Family_ID", "Genus_ID")
    return chg.remap(chg.remap(langs, "Family_ID", fam_map), "Genus_ID", gen_map).select(
        "Language_ID", F.col("Family_ID").cast("int"), F.col("Genus_ID").cast("int")
    )


def dimension_change_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply dimension deletes and rekeys in order with their cascades, rewrite the
    dimensions and the language table, and refresh the wide table after the change."""
    out = out_dir or fresh_dir(spark, "dimension-changes")
    families, genera, languages = chg.apply_dimension_changes(
        read_table(spark, data_dir, "dim_changes"),
        read_table(spark, data_dir, "wh_families"),
        read_table(spark, data_dir, "wh_genera"),
        read_table(spark, data_dir, "wh_languages"),
    )
    tables = {}
    for name, df in (("families", families), ("genera", genera), ("languages", languages)):
        table = VersionedTable(spark, f"{out}/{name}")
        table.publish(df)
        tables[name] = table.read()
    wide = VersionedTable(spark, f"{out}/wide")
    wide.publish(marts.denormalize(tables["languages"], tables["families"], tables["genera"]))
    return tables["languages"].select("Language_ID", F.col("Family_ID").cast("int"), F.col("Genus_ID").cast("int"))


def family_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family, the endangerment rate before and after the language change log is
    applied, and the change in percentage points.

    Both states are counted in one aggregation over the tagged union of the two wide
    tables, so a family present on one side only still gets its row (with nulls on the
    other side), and a null family name is one group.
    """
    base = read_table(spark, data_dir, "wh_languages")
    families = read_table(spark, data_dir, "wh_families")
    genera = read_table(spark, data_dir, "wh_genera")
    after = chg.apply_upserts(base, chg.latest_per_key(read_table(spark, data_dir, "language_changes")))
    tagged = (
        marts.denormalize(base, families, genera).select("Family_Name", "Status", F.lit(True).alias("__before"))
        .unionByName(marts.denormalize(after, families, genera).select("Family_Name", "Status", F.lit(False).alias("__before")))
    )
    risk = at_risk(F.col("Status"))
    counts = tagged.groupBy("Family_Name").agg(
        F.count(F.when(F.col("__before"), 1)).alias("Total_Before"),
        F.count(F.when(F.col("__before") & risk, 1)).alias("Endangered_Before"),
        F.count(F.when(~F.col("__before"), 1)).alias("Total_After"),
        F.count(F.when(~F.col("__before") & risk, 1)).alias("Endangered_After"),
    )
    before_rate = rate_percentage(F.col("Endangered_Before"), F.col("Total_Before"))
    after_rate = rate_percentage(F.col("Endangered_After"), F.col("Total_After"))
    return counts.select(
        "Family_Name",
        "Total_Before",
        "Endangered_Before",
        before_rate.alias("Rate_Before"),
        "Total_After",
        "Endangered_After",
        after_rate.alias("Rate_After"),
        (after_rate - before_rate).cast("decimal(6,2)").alias("Rate_Change"),
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change that gave a language another endangerment status than it had before,
    and whether the language entered (1) or left (-1) the at-risk group with it."""
    changes = read_table(spark, data_dir, "language_changes").dropDuplicates(["Language_ID", "seq"])
    state = F.struct("op", clean_status_sql("Status").alias("status"))
    before = chg.previous_state(
        changes.select("Language_ID", "seq", "changed_at", state.alias("state")),
        # A key with several rows has no single status to start from.
        read_table(spark, data_dir, "wh_languages")
        .groupBy("Language_ID")
        .agg(F.count("*").alias("n"), F.first(clean_status_sql("Status")).alias("status"))
        .where("n = 1")
        .select("Language_ID", F.struct(F.lit("I").alias("op"), "status").alias("first_state")),
    )
    return before.where(
        (F.col("state.op") != "D") & (F.col("before.op") != "D") & ~F.col("before.status").eqNullSafe(F.col("state.status"))
    ).select(
        "Language_ID",
        "seq",
        "changed_at",
        F.col("before.status").alias("Old_Status"),
        F.col("state.status").alias("New_Status"),
        (risk_flag("state.status") - risk_flag("before.status")).alias("Risk_Shift"),
    )
