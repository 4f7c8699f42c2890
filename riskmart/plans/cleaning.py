"""Queries over the three raw catalogue sources: cleaning, audits, merges, dimensions.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds the delivered
tables as ``<name>.parquet`` and returns a DataFrame. Jobs that write tables take an
optional ``out_dir``; without one they use a fresh folder under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart import functions as fx
from riskmart.functions.geo import distance_km, on_globe
from riskmart.operators import conform as cf
from riskmart.operators import marts
from riskmart.operators.numbering import number_rows
from riskmart.operators.tree import resolve_roots, totals_below
from riskmart.operators.quality import (
    KEY,
    SOURCE_KEYS,
    approx_distinct,
    duplicate_keys as dup_keys,
    keep_first,
    kept_source,
    orphans,
    reported_key,
    union_all,
    with_key,
)
from riskmart.operators.repairs import suggest_codes
from riskmart.session import fresh_dir
from riskmart.sources.tables import read_table

TEXT_COLUMNS = ["glottocode", "Name", "iso_code", "family", "genus", "macroarea", "countrycodes"]


def _sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in SOURCE_KEYS}


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw language list with missing-value tokens and NaN turned into nulls."""
    df = read_table(spark, data_dir, "language_records")
    return df.select(
        "line_no",
        *[fx.null_if_missing(F.col(c)).alias(c) for c in TEXT_COLUMNS[:6]],
        fx.nan_to_null(F.col("latitude")).alias("latitude"),
        fx.nan_to_null(F.col("longitude")).alias("longitude"),
        fx.null_if_missing(F.col("countrycodes")).alias("countrycodes"),
    )


def clean_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every languoid line's status as a lower-case label ('unknown' when missing)."""
    df = read_table(spark, data_dir, "languoids")
    return df.select("line_no", "id", fx.clean_status(F.col("status")).alias("Status_Cleaned"))


def clean_status_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse language statuses cleaned the way the wide-table refresh cleans them."""
    df = read_table(spark, data_dir, "wh_languages")
    return df.select("Language_ID", fx.clean_status_sql(F.col("Status")).alias("Status_Cleaned"))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family and genus names trimmed and lower-cased so that spelling variants meet."""
    df = read_table(spark, data_dir, "language_records")
    return df.select(
        "line_no",
        fx.normalize_label(F.col("family")).alias("Family_Norm"),
        fx.normalize_label(F.col("genus")).alias("Genus_Norm"),
    )


def trim_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name column of each raw source with surrounding white space removed."""
    frames = [
        df.select(F.lit(source).alias("source"), "line_no", fx.strip_ws(F.col(SOURCE_KEYS[source][1])).alias("Name_Trimmed"))
        for source, df in _sources(spark, data_dir).items()
    ]
    return union_all(frames)


def status_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw status spelling: how many lines hold it, what it cleans to and
    whether that counts as at risk. Partial aggregation keeps the common spellings cheap."""
    df = read_table(spark, data_dir, "languoids")
    counts = df.groupBy(F.col("status").alias("Raw_Status")).agg(F.count(F.lit(1)).alias("Rows"))
    cleaned = fx.clean_status(F.col("Raw_Status"))
    return counts.select("Raw_Status", "Rows", cleaned.alias("Cleaned"), fx.at_risk(cleaned).alias("At_Risk"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes held by more than one line in each raw source, with their line counts."""
    frames = []
    for source, df in _sources(spark, data_dir).items():
        code = SOURCE_KEYS[source][0]
        dups = dup_keys(with_key(df, code), [KEY])
        frames.append(dups.select(F.lit(source).alias("source"), reported_key().alias("key_value"), "Occurrences"))
    return union_all(frames)


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and code, the line kept: the one with the smallest line number."""
    frames = []
    for source, df in _sources(spark, data_dir).items():
        kept = kept_source(df.select("line_no", SOURCE_KEYS[source][0]), SOURCE_KEYS[source][0])
        frames.append(kept.select(F.lit(source).alias("source"), "line_no", reported_key().alias("key_value")))
    return union_all(frames)


def _kept_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        source: kept_source(df.select("line_no", SOURCE_KEYS[source][0], SOURCE_KEYS[source][1]), SOURCE_KEYS[source][0])
        for source, df in _sources(spark, data_dir).items()
    }


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept language-list and geography codes that no kept languoid has (audit only)."""
    kept = _kept_sources(spark, data_dir)
    frames = []
    for source in ("language_records", "geo_points"):
        lost = orphans(kept[source], kept["languoids"])
        frames.append(
            lost.select(
                F.lit(source).alias("source"),
                reported_key().alias("key_value"),
                fx.strip_ws(F.col(SOURCE_KEYS[source][1])).alias("Name"),
            )
        )
    return union_all(frames)


def orphan_key_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each code that the catalogue lacks, the line it most likely means."""
    lines = read_table(spark, data_dir, "languoids").select("line_no", "id", "name", "level")
    kept = kept_source(lines, "id").where((F.col(KEY) != "") & (F.col("level") != "family"))
    # With the key as the id, finding names and finding their lines need the same columns and share one shuffle.
    kept = kept.withColumn("id", F.col(KEY))
    return suggest_codes(orphan_keys(spark, data_dir).where("key_value IS NOT NULL"), kept)


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key quality per raw source in one row: rows, missing codes, repeated codes, rows
    kept after dedupe and orphans.

    Per source, one aggregation over the per-code counts gives everything except the
    orphans, which come from an anti join of the distinct codes.
    """
    sources = _sources(spark, data_dir)
    per_code = {
        source: with_key(df.select(SOURCE_KEYS[source][0]), SOURCE_KEYS[source][0])
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        for source, df in sources.items()
    }
    parent = per_code["languoids"].select(KEY)
    frames = []
    for source, codes in per_code.items():
        stats = codes.agg(
            F.sum("n").cast("long").alias("Rows"),
            F.coalesce(F.sum(F.when(F.col(KEY) == "", F.col("n"))), F.lit(0)).cast("long").alias("Missing_Codes"),
            F.count(F.when(F.col("n") > 1, F.lit(1))).cast("long").alias("Repeated_Codes"),
            F.count(F.lit(1)).cast("long").alias("Kept_Rows"),
        ).withColumn("__rm_src", F.lit(source))
        if source == "languoids":
            lost = stats.sparkSession.createDataFrame([(source, None)], "__rm_src string, Orphans long")
        else:
            lost = (
                codes.join(parent, KEY, "left_anti")
                .agg(F.count(F.lit(1)).cast("long").alias("Orphans"))
                .withColumn("__rm_src", F.lit(source))
            )
        frames.append(
            stats.join(lost, "__rm_src", "left").select(
                F.col("__rm_src").alias("source"), "Rows", "Missing_Codes", "Repeated_Codes", "Kept_Rows", "Orphans"
            )
        )
    return union_all(frames)


def approx_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fast HyperLogLog estimate of the distinct non-missing codes per raw source."""
    frames = [
        df.agg(approx_distinct(SOURCE_KEYS[source][0]).cast("double").alias("Distinct_Codes_Estimate")).select(
            F.lit(source).alias("source"), "Distinct_Codes_Estimate"
        )
        for source, df in _sources(spark, data_dir).items()
    ]
    return union_all(frames)


def status_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept language record with its languoid's cleaned status (null when none)."""
    records = kept_source(read_table(spark, data_dir, "language_records").select("line_no", "glottocode"), "glottocode")
    lookup = cf.status_lookup(read_table(spark, data_dir, "languoids"))
    return records.join(lookup, KEY, "left").select("line_no", "glottocode", "Status_Cleaned")


def geo_suffix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept language record with its own and the geography export's coordinates and
    macroarea side by side."""
    cols = ["line_no", "glottocode", "latitude", "longitude", "macroarea"]
    records = kept_source(read_table(spark, data_dir, "language_records").select(*cols), "glottocode")
    lookup = cf.geo_lookup(read_table(spark, data_dir, "geo_points"))
    return records.join(lookup, KEY, "left").select(
        "line_no",
        "glottocode",
        fx.nan_to_null(F.col("latitude")).alias("Latitude_WALS"),
        fx.nan_to_null(F.col("longitude")).alias("Longitude_WALS"),
        fx.null_if_missing(F.col("macroarea")).alias("Macroarea_WALS"),
        "Latitude_Geo",
        "Longitude_Geo",
        "Macroarea_Geo",
    )


def geo_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages whose own geography and the geography export disagree.

    ``Mixed_Point`` marks those whose merged point takes one coordinate from each source.
    """
    rows = geo_suffix_join(spark, data_dir)
    own, geo = [[F.col(f"{c}_{s}") for c in ("Latitude", "Longitude")] for s in ("WALS", "Geo")]
    missing = F.when(geo[0].isNull(), own[0]).otherwise(own[1])
    mixed = (geo[0].isNull() != geo[1].isNull()) & missing.isNotNull()
    macroarea = F.coalesce(F.col("Macroarea_WALS") != F.col("Macroarea_Geo"), F.lit(False))
    moved = F.coalesce(own[0] != geo[0], F.lit(False)) | F.coalesce(own[1] != geo[1], F.lit(False))
    return rows.where(mixed | macroarea | moved).select(
        "line_no",
        "glottocode",
        F.when(on_globe(*own) & on_globe(*geo), F.round(distance_km(*own, *geo), 3)).alias("Distance_km"),
        macroarea.alias("Macroarea_Differs"),
        mixed.alias("Mixed_Point"),
    )


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _sources(spark, data_dir)
    return cf.merged_records(src["language_records"], src["languoids"], src["geo_points"])


MERGED_COLUMNS = [
    "Language_ID",
    "Language_Name",
    "ISO_Code",
    "Family_Name",
    "Genus_Name",
    "Status",
    "Macroarea",
    "Latitude",
    "Longitude",
    "Countrycodes",
]
LANGUAGE_TABLE_COLUMNS = [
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


def merged_language_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three kept sources merged into one ten-column view with names, not ids."""
    return _merged(spark, data_dir).select(*MERGED_COLUMNS)


def build_family_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Families numbered from 1 in first-seen order; written as the families table."""
    rows = _merged(spark, data_dir)
    out = out_dir or fresh_dir(spark, "families")
    cf.family_dimension(rows).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def build_genus_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(genus, family) pairs numbered from 1 in first-seen order, with family ids;
    written as the genera table."""
    rows = _merged(spark, data_dir)
    families = cf.family_dimension(rows)
    out = out_dir or fresh_dir(spark, "genera")
    cf.genus_dimension(rows, families).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def write_catalog(spark: SparkSession, data_dir: str, out_dir: str, audits: bool = True) -> dict[str, str]:
    """The cleaning run: the key audits (repeated codes per source, codes missing from
    the catalogue) when ``audits`` is set, and the three conformed tables, all written
    under ``out_dir``. Returns the folder of each written table.
    """
    src = _sources(spark, data_dir)
    paths = {name: f"{out_dir}/{name}" for name in ("duplicate_keys", "orphan_keys", "families", "genera", "languages")}
    if audits:
        duplicate_keys(spark, data_dir).write.mode("errorifexists").parquet(paths["duplicate_keys"])
        orphan_keys(spark, data_dir).write.mode("errorifexists").parquet(paths["orphan_keys"])
    # The merged rows feed both dimensions and the language table: write them once.
    cf.merged_records(src["language_records"], src["languoids"], src["geo_points"]).write.mode("errorifexists").parquet(
        f"{out_dir}/merged_rows"
    )
    rows = spark.read.parquet(f"{out_dir}/merged_rows")
    families = cf.family_dimension(rows)
    families.write.mode("errorifexists").parquet(paths["families"])
    families = spark.read.parquet(paths["families"])
    genera = cf.genus_dimension(rows, families)
    genera.write.mode("errorifexists").parquet(paths["genera"])
    genera = spark.read.parquet(paths["genera"])
    languages = cf.languages_with_ids(rows, families, genera)
    languages.select(*LANGUAGE_TABLE_COLUMNS).write.mode("errorifexists").parquet(paths["languages"])
    return paths


def catalog_cleaning_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw sources to the conformed language table with numbered dimensions."""
    out = out_dir or fresh_dir(spark, "catalog")
    paths = write_catalog(spark, data_dir, out)
    return spark.read.parquet(paths["languages"])


def _kept_names(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "language_records").select("line_no", "glottocode", "family", "genus")
    kept = kept_source(df, "glottocode")
    return kept.select(
        "line_no",
        "glottocode",
        fx.normalize_label(F.col("family"), cf.UNKNOWN).alias("Family_Name"),
        fx.normalize_label(F.col("genus"), cf.UNKNOWN).alias("Genus_Name"),
    )


def _high_water(df: DataFrame, col: str) -> int:
    """The largest id of a dimension (0 when empty): one scalar read by the driver."""
    return int(df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0])


def _with_new_ids(existing: DataFrame, new_firsts: DataFrame, id_col: str, order: list) -> DataFrame:
    """``existing`` plus the ``new_firsts`` rows, numbered in ``order`` from one past the
    largest existing id."""
    added = number_rows(new_firsts, order, id_col, start=_high_water(existing, id_col) + 1)
    return existing.unionByName(added.select(*existing.columns))


def _publish_dimension(spark: SparkSession, result: DataFrame, id_col: str, out_dir: str | None, name: str) -> DataFrame:
    """Write an appended dimension and its new high-water mark beside it."""
    out = out_dir or fresh_dir(spark, name)
    result.write.mode("errorifexists").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    high = _high_water(table, id_col)
    spark.createDataFrame([(high,)], f"{id_col}_high_water int").write.mode("errorifexists").json(f"{out}/high_water")
    return table


def _families_with_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """wh_families plus the delivery's family names it lacks, numbered by first line."""
    existing = read_table(spark, data_dir, "wh_families")
    firsts = _kept_names(spark, data_dir).groupBy("Family_Name").agg(F.min("line_no").alias("__rm_first"))
    new = firsts.join(existing.select("Family_Name"), "Family_Name", "left_anti")
    return _with_new_ids(existing, new, "Family_ID", [F.col("__rm_first").asc()])


def append_family_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New family names of a delivery appended to the family dimension, continuing its id
    sequence; the new high-water mark is stored beside the table."""
    return _publish_dimension(spark, _families_with_delivery(spark, data_dir), "Family_ID", out_dir, "families")


def _family_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family name -> smallest id after appending the delivery's new names."""
    families = _families_with_delivery(spark, data_dir)
    return families.where(F.col("Family_Name").isNotNull()).groupBy("Family_Name").agg(F.min("Family_ID").alias("Family_ID"))


def append_genus_ids(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New (genus, family) pairs of a delivery appended to the genus dimension."""
    existing = read_table(spark, data_dir, "wh_genera")
    names = _kept_names(spark, data_dir).join(_family_ids(spark, data_dir), "Family_Name", "left")
    firsts = names.groupBy("Genus_Name", "Family_ID").agg(F.min("line_no").alias("__rm_first"))
    new = firsts.join(existing.select("Genus_Name", "Family_ID"), ["Genus_Name", "Family_ID"], "left_anti")
    order = [F.col("__rm_first").asc(), F.col("Genus_Name").asc(), F.col("Family_ID").asc()]
    return _publish_dimension(spark, _with_new_ids(existing, new, "Genus_ID", order), "Genus_ID", out_dir, "genera")


def attach_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept language record with the family and genus ids of the existing
    dimensions by name (0 when a name is not there)."""
    rows = _kept_names(spark, data_dir)
    with_ids = cf.attach_ids(rows, read_table(spark, data_dir, "wh_families"), read_table(spark, data_dir, "wh_genera"))
    return with_ids.select("line_no", "glottocode", F.col("Family_ID").cast("int"), F.col("Genus_ID").cast("int"))


def raw_to_family_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw sources to the ranked family report: clean, write the tables, rebuild the wide
    table, then rate and rank every family."""
    out = out_dir or fresh_dir(spark, "raw-report")
    paths = write_catalog(spark, data_dir, out, audits=False)
    wide = marts.denormalize(
        spark.read.parquet(paths["languages"]), spark.read.parquet(paths["families"]), spark.read.parquet(paths["genera"])
    )
    wide.write.mode("errorifexists").parquet(f"{out}/wide")
    mart = marts.family_mart(spark.read.parquet(f"{out}/wide"))
    return marts.ranking(mart, ["Family_Name"])


def languoid_root_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue line resolved to the top of its classification tree, with the
    number of parent steps taken and whether the chain ends at a missing parent."""
    rows = read_table(spark, data_dir, "languoids").select("line_no", "pk", "father_pk")
    return resolve_roots(rows)


def clade_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every group of the classification tree, at any level: the languages below it, how
    many of them are at risk, and their share."""
    lines = keep_first(read_table(spark, data_dir, "languoids").select("line_no", "pk", "name", "level", "status", "father_pk"), ["pk"])
    is_language = F.coalesce(F.col("level") == "language", F.lit(False))
    nodes = lines.select(
        F.col("pk").alias("node"),
        fx.null_if_missing("father_pk").alias("up"),
        is_language.cast("long").alias("Total_Languages"),
        (is_language & fx.at_risk(fx.clean_status("status"))).cast("long").alias("Endangered_Languages"),
    )
    below = totals_below(nodes, ["Total_Languages", "Endangered_Languages"])
    return lines.where("level = 'family'").join(below, F.col("pk") == F.col("node")).select(
        "pk",
        "name",
        "Total_Languages",
        "Endangered_Languages",
        fx.rate_percentage("Endangered_Languages", "Total_Languages").alias("Endangerment_Rate_Percentage"),
    )
