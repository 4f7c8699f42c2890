"""End-to-end jobs: delivered files to typed source tables, and the full build from
delivered files to reports, snapshot and map markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators import marts
from riskmart.plans import cleaning, delivered, warehouse
from riskmart.session import checkpoint, fresh_dir
from riskmart.sources import delivered as dv
from riskmart.sources.tables import LANGUAGES_SCHEMA, read_table
from riskmart.sources.versioned import VersionedSet, VersionedTable

# Typed source table written for each source export.
SOURCE_TABLES = {"languoid": "languoids", "language": "language_records", "geo": "geo_points"}


def export_line_no() -> F.Column:
    """Export position of a delivered record: file id in the high bits, record number in
    the low bits, so later files and later records order after earlier ones."""
    return (F.shiftleft(F.col("file_id"), 32) + F.col("record_no")).alias("line_no")


def ingest_files(files: DataFrame, out_dir: str, summary: bool = True) -> DataFrame | None:
    """Split, type and quarantine the three source exports; write ``<table>.parquet``
    folders the cleaning job reads, plus ``quarantine``. Returns per-source counts, or
    None when ``summary`` is off (which saves two counting jobs per source)."""
    spark = files.sparkSession
    counts = []
    for source, table in SOURCE_TABLES.items():
        # Split once for both outputs; a checkpoint (unlike a cache) keeps the adaptive
        # partition sizing and survives the loss of an executor.
        parsed = checkpoint(dv.parse_with_header(dv.files_of(files, source), dv.SOURCE_COLUMNS[source]))
        typed = dv.typed_source(parsed, source)
        typed.select(export_line_no(), *dv.SOURCE_COLUMNS[source]).write.mode("errorifexists").parquet(f"{out_dir}/{table}.parquet")
        dv.quarantine(parsed, source).write.mode("errorifexists").parquet(f"{out_dir}/quarantine/{source}")
        if summary:
            counts.append(
                (
                    source,
                    table,
                    spark.read.parquet(f"{out_dir}/{table}.parquet").count(),
                    spark.read.parquet(f"{out_dir}/quarantine/{source}").count(),
                )
            )
    if not summary:
        return None
    return spark.createDataFrame(counts, "source string, table_name string, Rows long, Quarantined long")


def csv_ingest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered CSV files to the three typed source tables, bad lines quarantined."""
    out = out_dir or fresh_dir(spark, "ingest")
    return ingest_files(read_table(spark, data_dir, "source_files"), out)


def full_build(files: DataFrame, out_dir: str) -> DataFrame:
    """The whole project in order: ingest, clean, CSV hand-off and checked load, wide
    table, marts and reports, snapshot, markers. Returns the four ranked reports."""
    spark = files.sparkSession
    sources_dir = f"{out_dir}/sources"
    ingest_files(files, sources_dir, summary=False)
    catalog = cleaning.write_catalog(spark, sources_dir, f"{out_dir}/catalog")

    # CSV hand-off into the warehouse, as the bulk load stores the values.
    handoff = f"{out_dir}/handoff"
    delivered.export_csv(spark.read.parquet(catalog["languages"]), f"{handoff}/languages", [f.name for f in LANGUAGES_SCHEMA.fields])
    tables = {
        "families": spark.read.parquet(catalog["families"]),
        "genera": spark.read.parquet(catalog["genera"]),
        "languages": delivered.bulk_load_csv(spark, f"{handoff}/languages", LANGUAGES_SCHEMA),
    }
    findings = warehouse.load_warehouse(tables, f"{out_dir}/warehouse", f"{out_dir}/load_violations")
    if not findings.isEmpty():
        raise ValueError(f"warehouse load refused; findings are in {out_dir}/load_violations")
    loaded = {name: VersionedSet(spark, f"{out_dir}/warehouse").read(name) for name in ("families", "genera", "languages")}

    wide = warehouse.refresh_wide_table(
        marts.denormalize(loaded["languages"], loaded["families"], loaded["genera"]), f"{out_dir}/wide"
    )
    reports = warehouse.analysis_reports(wide, export_dir=f"{out_dir}/reports")
    reports.write.mode("errorifexists").parquet(f"{out_dir}/reports_table")
    warehouse.refresh_snapshot(marts.family_mart(wide), f"{out_dir}/family_snapshot")
    VersionedTable(spark, f"{out_dir}/markers").publish(marts.map_markers(wide))
    return spark.read.parquet(f"{out_dir}/reports_table")


def full_build_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole project from the delivered CSV files of ``data_dir``."""
    return full_build(read_table(spark, data_dir, "source_files"), out_dir or fresh_dir(spark, "build"))
