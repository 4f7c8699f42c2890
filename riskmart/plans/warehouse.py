"""Queries and jobs over the warehouse tables: checks and load, the wide table, marts,
ranked reports, the family snapshot and map markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmart.functions import risk_flag
from riskmart.operators import constraints as cs
from riskmart.operators import marts
from riskmart.operators.quality import union_all
from riskmart.session import fresh_dir
from riskmart.sources.tables import FAMILIES_SCHEMA, GENERA_SCHEMA, LANGUAGES_SCHEMA, WIDE_COLUMNS, read_table
from riskmart.sources.versioned import VersionedSet, VersionedTable

# Names under which the marts are registered as views.
FAMILY_MART_VIEW = "family_endangerment_mart"
GENUS_MART_VIEW = "genus_endangerment_mart"
MACROAREA_MART_VIEW = "macroarea_endangerment_mart"

GENUS_MIN_TOTAL = 5
HIGH_RISK_ABOVE = 50


WAREHOUSE_SCHEMAS = {
    "families": FAMILIES_SCHEMA,
    "genera": GENERA_SCHEMA,
    "languages": LANGUAGES_SCHEMA,
}


def init_warehouse(spark: SparkSession, warehouse_dir: str, reset: bool = False) -> dict[str, bool]:
    """Create the typed warehouse tables and the wide table as empty first versions where
    they are absent. With ``reset`` every table gets a new empty version; the older
    versions stay on disk. Returns, per table, whether it exists afterwards."""
    fields = {f.name: f for f in LANGUAGES_SCHEMA.fields}
    fields["Family_Name"] = T.StructField("Family_Name", T.StringType())
    fields["Genus_Name"] = T.StructField("Genus_Name", T.StringType())
    wide_schema = T.StructType([fields[c] for c in WIDE_COLUMNS])
    schemas = dict(WAREHOUSE_SCHEMAS, wide=wide_schema)
    state = {}
    for name, schema in schemas.items():
        table = VersionedTable(spark, f"{warehouse_dir}/{name}")
        if reset or not table.exists():
            table.publish(spark.createDataFrame([], schema))
        state[name] = table.exists()
    return state


def warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "families": read_table(spark, data_dir, "wh_families"),
        "genera": read_table(spark, data_dir, "wh_genera"),
        "languages": read_table(spark, data_dir, "wh_languages"),
    }


def wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table as a lazy view over the three warehouse tables."""
    t = warehouse_tables(spark, data_dir)
    return marts.denormalize(t["languages"], t["families"], t["genera"])


def refresh_wide_table(wide: DataFrame, table_dir: str) -> DataFrame:
    """Publish ``wide`` as the wide table's next whole version (created on first run) and
    return the published contents."""
    table = VersionedTable(wide.sparkSession, table_dir)
    table.publish(wide)
    return table.read()


def wide_table_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Rebuild the denormalised language table and replace its previous contents."""
    return refresh_wide_table(wide_rows(spark, data_dir), table_dir or fresh_dir(spark, "wide"))


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wide-table row flagged 1 when its status is one of the at-risk labels."""
    wide = wide_rows(spark, data_dir)
    return wide.select("Language_ID", "Status", risk_flag(F.col("Status")).cast("int").alias("At_Risk"))


def family_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, at-risk rows and rounded rate per family; registered as a view."""
    mart = marts.family_mart(wide_rows(spark, data_dir))
    mart.createOrReplaceTempView(FAMILY_MART_VIEW)
    return mart


def genus_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, at-risk rows and rounded rate per (family, genus); registered as a view."""
    mart = marts.genus_mart(wide_rows(spark, data_dir))
    mart.createOrReplaceTempView(GENUS_MART_VIEW)
    return mart


def macroarea_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, at-risk rows and rounded rate per macroarea; registered as a view."""
    mart = marts.macroarea_mart(wide_rows(spark, data_dir))
    mart.createOrReplaceTempView(MACROAREA_MART_VIEW)
    return mart


def family_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every family ranked by rate, highest first."""
    return marts.ranking(marts.family_mart(wide_rows(spark, data_dir)), ["Family_Name"])


def genus_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genera with at least five languages ranked by rate, highest first."""
    keys = ["Family_Name", "Genus_Name"]
    return marts.ranking(marts.genus_mart(wide_rows(spark, data_dir)), keys, min_total=GENUS_MIN_TOTAL)


def high_risk_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families whose rounded rate is above 50, highest first."""
    return marts.ranking(marts.family_mart(wide_rows(spark, data_dir)), ["Family_Name"], above_rate=HIGH_RISK_ABOVE)


def macroarea_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every macroarea ranked by rate; null and '' are separate rows."""
    return marts.ranking(marts.macroarea_mart(wide_rows(spark, data_dir)), ["Macroarea"])


def top_genera(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The chart data: the first ``k`` rows of the genus ranking."""
    keys = ["Family_Name", "Genus_Name"]
    return marts.top_k_from_mart(marts.genus_mart(wide_rows(spark, data_dir)), keys, k=k, min_total=GENUS_MIN_TOTAL)


def map_markers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One marker per located language, written as the marker table for the map."""
    out = out_dir or fresh_dir(spark, "markers")
    return refresh_snapshot(marts.map_markers(wide_rows(spark, data_dir)), out)


#: Keeps spaces around values, and doubles quotes.
EXPORT_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def analysis_reports(wide: DataFrame, export_dir: str | None = None) -> DataFrame:
    """The four ranked reports in one frame (Report, Position, Group_1, Group_2, measures),
    with the three marts registered as views and each report exported as headed CSV."""
    spark = wide.sparkSession
    fam = marts.family_mart(wide)
    gen = marts.genus_mart(wide)
    mac = marts.macroarea_mart(wide)
    fam.createOrReplaceTempView(FAMILY_MART_VIEW)
    gen.createOrReplaceTempView(GENUS_MART_VIEW)
    mac.createOrReplaceTempView(MACROAREA_MART_VIEW)
    family_ranked = marts.ranking(spark.table(FAMILY_MART_VIEW), ["Family_Name"])
    reports = {
        "family": (family_ranked, "Family_Name", None),
        "genus": (
            marts.ranking(spark.table(GENUS_MART_VIEW), ["Family_Name", "Genus_Name"], min_total=GENUS_MIN_TOTAL),
            "Family_Name",
            "Genus_Name",
        ),
        # Rate is the first sort key, so the high-risk rows are a prefix of the family
        # ranking and keep their positions.
        "high_risk": (family_ranked.where(F.col("Endangerment_Rate_Percentage") > HIGH_RISK_ABOVE), "Family_Name", None),
        "macroarea": (marts.ranking(spark.table(MACROAREA_MART_VIEW), ["Macroarea"]), "Macroarea", None),
    }
    frames = []
    for name, (df, g1, g2) in reports.items():
        if export_dir:
            df.write.mode("errorifexists").options(**EXPORT_OPTIONS).csv(f"{export_dir}/{name}")
        frames.append(
            df.select(
                F.lit(name).alias("Report"),
                "Position",
                F.col(g1).alias("Group_1"),
                (F.col(g2) if g2 else F.lit(None).cast("string")).alias("Group_2"),
                *marts.MEASURES,
            )
        )
    return union_all(frames)


def analysis_reports_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the wide table, register the marts and produce the four ranked reports."""
    out = out_dir or fresh_dir(spark, "reports")
    wide = refresh_wide_table(wide_rows(spark, data_dir), f"{out}/wide")
    version = VersionedTable(spark, f"{out}/wide").current_version()
    return analysis_reports(wide, export_dir=f"{out}/exports/v={version:08d}")


def refresh_snapshot(mart: DataFrame, table_dir: str) -> DataFrame:
    """Store the mart's current rows as the snapshot's next version (created on first
    run). Readers of the snapshot see a whole version; a rerun is harmless."""
    table = VersionedTable(mart.sparkSession, table_dir)
    table.publish(mart)
    return table.read()


def family_snapshot_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Refresh the stored family-mart snapshot; the caller sets the cadence."""
    return refresh_snapshot(marts.family_mart(wide_rows(spark, data_dir)), table_dir or fresh_dir(spark, "family-snapshot"))


def macroarea_snapshot_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Refresh the stored macroarea-mart snapshot, which map dashboards read."""
    return refresh_snapshot(marts.macroarea_mart(wide_rows(spark, data_dir)), table_dir or fresh_dir(spark, "macroarea-snapshot"))


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markers and red markers per web-map tile, for zoom levels 2 to 10."""
    return marts.tile_counts(marts.map_markers(wide_rows(spark, data_dir)))


def rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every family, genus and macroarea rate with its 95% interval, whatever the group's size."""
    return marts.with_interval(marts.all_rates(wide_rows(spark, data_dir)))


def country_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates per country, with the at-risk languages that are found nowhere else."""
    return marts.country_rates(wide_rows(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings of the declared key, required-column, uniqueness and length rules."""
    return cs.constraint_violations(warehouse_tables(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genus and language rows whose family or genus id matches no parent row."""
    return cs.foreign_key_violations(warehouse_tables(spark, data_dir))


COUNTRYCODES_LOAD_WIDTH = 100


def as_loaded(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables as the bulk load stores them: typed to the declared schemas and with
    Countrycodes cut to its first 100 characters."""
    langs = tables["languages"].withColumn("Countrycodes", F.substring("Countrycodes", 1, COUNTRYCODES_LOAD_WIDTH))
    return {
        "families": tables["families"].select([F.col(f.name).cast(f.dataType) for f in FAMILIES_SCHEMA.fields]),
        "genera": tables["genera"].select([F.col(f.name).cast(f.dataType) for f in GENERA_SCHEMA.fields]),
        "languages": langs.select([F.col(f.name).cast(f.dataType) for f in LANGUAGES_SCHEMA.fields]),
    }


def load_warehouse(tables: dict[str, DataFrame], warehouse_dir: str, report_dir: str) -> DataFrame:
    """Check the tables and publish them, as one version, only when nothing is violated.

    The findings are stored as the next version in ``report_dir`` and returned; when there are any, the
    previously published tables stay as they were.
    """
    spark = tables["families"].sparkSession
    loaded = as_loaded(tables)
    findings = refresh_snapshot(cs.load_violations(loaded), report_dir)
    if findings.isEmpty():
        VersionedSet(spark, warehouse_dir).publish({name: loaded[name] for name in ("families", "genera", "languages")})
    return findings


def warehouse_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check warehouse rows against keys, lengths and foreign keys; load only when clean."""
    out = out_dir or fresh_dir(spark, "load")
    return load_warehouse(warehouse_tables(spark, data_dir), f"{out}/warehouse", f"{out}/violations")


def genus_family_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages whose genus is filed under a different family than the language itself.

    The declared keys allow it (a language references its family and its genus
    separately), and the genus mart then pairs a family with another family's genus; this
    audit lists such rows. Languages without a family or genus id, or whose genus id
    matches no genus, are not reported.
    """
    t = warehouse_tables(spark, data_dir)
    genera = t["genera"].select(F.col("Genus_ID").alias("__gid"), F.col("Family_ID").alias("Genus_Family_ID"))
    langs = t["languages"].where(F.col("Family_ID").isNotNull() & F.col("Genus_ID").isNotNull())
    joined = langs.join(genera, F.col("Genus_ID") == F.col("__gid"), "inner")
    return joined.where(F.col("Genus_Family_ID").isNotNull() & (F.col("Genus_Family_ID") != F.col("Family_ID"))).select(
        "Language_ID", "Family_ID", "Genus_ID", "Genus_Family_ID"
    )
