"""Queries and jobs over delivered CSV files and CSV hand-offs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmart.functions import marker_color, popup_html
from riskmart.operators import constraints as cs
from riskmart.operators.quality import union_all
from riskmart.session import checkpoint, fresh_dir
from riskmart.sources import delivered as dv
from riskmart.sources.tables import LANGUAGES_SCHEMA, read_table

SOURCE_EXPORTS = ("languoid", "language", "geo")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def csv_parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file split into records and fields under its quote dialect."""
    return dv.parse_records(_files(spark, data_dir))


def requote_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Rewrite each file as standard CSV, one output file per input file, and return
    (file_id, Requoted) as read back from the written files.

    Records are requoted with Spark expressions and written as text with CRLF line ends,
    partitioned by file; each file's records go to one task so each folder gets one file.
    """
    spark = files.sparkSession
    lines = dv.requoted_lines(dv.parse_records(files))
    (
        lines.repartition("file_id")
        .sortWithinPartitions("file_id", "record_no")
        .select("file_id", "line")
        .write.mode("errorifexists")
        .partitionBy("file_id")
        .option("lineSep", "\r\n")
        .text(out_dir)
    )
    written = (
        spark.read.text(out_dir, wholetext=True)
        .select(F.col("file_id").cast("long").alias("file_id"), F.col("value").alias("Requoted"))
    )
    return (
        files.select("file_id")
        .join(written, "file_id", "left")
        .select("file_id", F.coalesce("Requoted", F.lit("")).alias("Requoted"))
    )


def csv_requote(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each delivered file rewritten into standard double-quote CSV, file for file."""
    return requote_files(_files(spark, data_dir), out_dir or fresh_dir(spark, "requoted"))


def _parsed_source(files: DataFrame, source: str) -> DataFrame:
    return dv.parse_with_header(dv.files_of(files, source), dv.SOURCE_COLUMNS[source])


def bad_lines(files: DataFrame, quarantine_dir: str | None = None) -> DataFrame:
    """Records of the three source exports with more fields than their header. With a
    folder given, the records are also written there with their fields for review."""
    frames = [dv.quarantine(_parsed_source(files, s), s) for s in SOURCE_EXPORTS]
    quarantined = union_all(frames)
    if quarantine_dir is None:
        return quarantined.drop("fields")
    quarantined.write.mode("errorifexists").parquet(quarantine_dir)
    return files.sparkSession.read.parquet(quarantine_dir).drop("fields")


def csv_bad_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine the over-long records of the source exports, listed per file."""
    return bad_lines(_files(spark, data_dir), quarantine_dir or fresh_dir(spark, "quarantine"))


def quarantine_review(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined records with all their fields, their file's header and path, for repair by hand.

    Written as one list per source (a folder each) and read back.
    """
    out, files = out_dir or fresh_dir(spark, "quarantine-review"), _files(spark, data_dir)
    parsed = checkpoint(dv.parse_with_header(files.where(F.col("source").isin(*SOURCE_EXPORTS)), []))
    bad = dv.split_by_width(parsed)[1].select("file_id", "record_no", "fields")
    headers = parsed.where("record_no = 0").select("file_id", F.col("fields").alias("Header"))
    review = bad.join(headers, "file_id").join(files.select("file_id", "source", "path"), "file_id")
    review.write.mode("errorifexists").partitionBy("source").parquet(out)
    schema = "path string, file_id long, record_no long, Header array<string>, fields array<string>, source string"
    return spark.read.schema(schema).parquet(out).select("source", "path", "file_id", "record_no", "Header", "fields")


def csv_bad_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source export: files, records after the header, and quarantined records.

    Each source's files are split on their own, so the source travels with its records
    and no join back to the file table (which a very large file would skew) is needed.
    """
    files = _files(spark, data_dir).where(F.col("source").isin(*SOURCE_EXPORTS))
    per_file = files.groupBy("source").agg(F.count(F.lit(1)).alias("Files"))
    per_record = union_all(
        [
            dv.parse_with_header(dv.files_of(files, s), [])
            .where(F.col("record_no") > 0)
            .agg(
                F.count(F.lit(1)).alias("Records"),
                F.count(F.when(F.size("fields") > F.col("header_count"), F.lit(1))).alias("Bad_Records"),
            )
            .withColumn("source", F.lit(s))
            for s in SOURCE_EXPORTS
        ]
    )
    return per_file.join(per_record, "source", "left").select(
        "source",
        F.col("Files").cast("long"),
        F.coalesce("Records", F.lit(0)).cast("long").alias("Records"),
        F.coalesce("Bad_Records", F.lit(0)).cast("long").alias("Bad_Records"),
    )


def read_source_files(files: DataFrame, source: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed rows of one source export, bound by header name.

    Records with more fields than their header are left out; with ``quarantine_dir``
    they are written there with their fields. The split records are checkpointed first
    so the files are split once for both outputs.
    """
    parsed = _parsed_source(files, source)
    if quarantine_dir is not None:
        parsed = checkpoint(parsed)
        dv.quarantine(parsed, source).write.mode("errorifexists").parquet(quarantine_dir)
    return dv.typed_source(parsed, source)


def csv_read_languoid_files(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Languoid export files as the typed languoid source table; bad records quarantined."""
    return read_source_files(_files(spark, data_dir), "languoid", quarantine_dir or fresh_dir(spark, "quarantine-languoid"))


def csv_read_language_files(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Language-list files as the typed language source table; bad records quarantined."""
    return read_source_files(_files(spark, data_dir), "language", quarantine_dir or fresh_dir(spark, "quarantine-language"))


def csv_read_geo_files(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Geography files as the typed geo source table; bad records quarantined."""
    return read_source_files(_files(spark, data_dir), "geo", quarantine_dir or fresh_dir(spark, "quarantine-geo"))


def map_extract_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless map extracts named by position, coordinates typed."""
    return dv.map_extract_rows(_files(spark, data_dir))


def genus_report_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported genus reports read back with typed counts and rate."""
    return dv.genus_report_rows(_files(spark, data_dir))


def report_top_genera(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The first ``k`` genus rows of each exported report file, in file order.

    A per-file ranking window with a row limit; Spark applies the limit before the
    shuffle, so a very large file sends at most ``k`` rows per partition.
    """
    rows = dv.genus_report_rows(_files(spark, data_dir))
    w = Window.partitionBy("file_id").orderBy("record_no")
    return rows.withColumn("__rm_rn", F.row_number().over(w)).where(F.col("__rm_rn") <= k).drop("__rm_rn")


def extract_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map markers from the exported map extracts: located records only."""
    rows = dv.map_extract_rows(_files(spark, data_dir))
    located = rows.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    return located.select(
        "file_id",
        "record_no",
        "Latitude",
        "Longitude",
        popup_html(F.col("Language_Name"), F.col("Family_Name"), F.col("Genus_Name"), F.col("Status"), F.col("Macroarea")).alias(
            "Popup"
        ),
        marker_color(F.col("Status")).alias("Color"),
    )


# CSV hand-off options: doubled quotes, no whitespace trimming in either direction.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}

COUNTRYCODES_LOAD_WIDTH = 100


def export_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``columns`` in that order as headed CSV (one header per part file)."""
    df.select(*columns).write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def bulk_load_csv(spark: SparkSession, path: str, schema: T.StructType, set_exprs: dict | None = None) -> DataFrame:
    """Load headed CSV by position into ``schema``: the header is skipped and a missing
    string comes back as ''. ``set_exprs`` maps a column to an expression computed from
    the loaded row (by default Countrycodes keeps its first 100 characters)."""
    if set_exprs is None:
        set_exprs = {"Countrycodes": F.substring(F.col("Countrycodes"), 1, COUNTRYCODES_LOAD_WIDTH)}
    df = spark.read.schema(schema).options(**_CSV_OPTIONS).option("enforceSchema", "true").csv(path)
    strings = [F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields]
    loaded = df.select(*strings)
    return loaded.withColumns(set_exprs).select(*[f.name for f in schema.fields]) if set_exprs else loaded


def csv_export_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the language table as headed CSV and load it back with its schema."""
    out = out_dir or fresh_dir(spark, "languages-csv")
    columns = [f.name for f in LANGUAGES_SCHEMA.fields]
    export_csv(read_table(spark, data_dir, "wh_languages"), out, columns)
    return bulk_load_csv(spark, out, LANGUAGES_SCHEMA)


def widen_column(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, column: str = "Countrycodes", width: int = 255, findings_dir: str | None = None
) -> DataFrame:
    """Widen a text column of the language table and rewrite the table under the new
    schema; the width is kept as column metadata.

    Every row is rewritten with its whole value. Values longer than the new width are
    listed in ``findings_dir`` as constraint findings, so that they can be repaired.
    """
    spec = cs.widen(cs.LANGUAGES, column, width)
    langs = read_table(spark, data_dir, "wh_languages")
    found = cs.row_violations(langs.select(spec.primary_key, column), cs.TableSpec(spec.name, spec.primary_key, max_length={column: width}))
    found.where(F.col("rule") == "too_long").write.mode("errorifexists").parquet(findings_dir or fresh_dir(spark, "languages-too-long"))
    out = out_dir or fresh_dir(spark, "languages-widened")
    widened = langs.withColumn(column, F.col(column).alias(column, metadata={"max_length": width}))
    widened.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
