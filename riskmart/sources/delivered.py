"""Delivered CSV files as Spark DataFrames.

A delivery is a table of files (``file_id``, ``source``, ``body``, ...). Files are split
into records in parallel, one file per ``mapInPandas`` call, because the quote dialect
lets a record span lines. Everything after the split - binding by header, null tokens,
typing, quarantine, requoting - is done with built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.functions import null_if_missing, parse_decimal_number, strip_ws
from riskmart.operators.numbering import number_rows
from riskmart.sources.chunked import parse_chunked
from riskmart.sources.dialect import header_positions, split_records

RECORDS_SCHEMA = "file_id long, record_no long, fields array<string>"
BOUND_SCHEMA = RECORDS_SCHEMA + ", header_count int, positions array<int>"

# Flush parsed records to Arrow in slices of this many rows, so one large file does not
# build one huge batch.
_SLICE = 20000

# Columns of the three source exports as their typed tables hold them.
LANGUOID_COLUMNS = ["id", "name", "level", "status", "family_pk", "father_pk", "hid", "jsondata", "newick", "pk"]
LANGUAGE_COLUMNS = ["glottocode", "Name", "iso_code", "family", "genus", "macroarea", "latitude", "longitude", "countrycodes"]
GEO_COLUMNS = ["glottocode", "name", "isocodes", "level", "macroarea", "latitude", "longitude"]
SOURCE_COLUMNS = {"languoid": LANGUOID_COLUMNS, "language": LANGUAGE_COLUMNS, "geo": GEO_COLUMNS}
NUMERIC_COLUMNS = {"languoid": (), "language": ("latitude", "longitude"), "geo": ("latitude", "longitude")}

MAP_EXTRACT_COLUMNS = [
    "Language_ID",
    "Language_Name",
    "Family_Name",
    "Genus_Name",
    "Status",
    "Macroarea",
    "Latitude",
    "Longitude",
]
GENUS_REPORT_COLUMNS = [
    "Family_Name",
    "Genus_Name",
    "Total_Languages",
    "Endangered_Languages",
    "Endangerment_Rate_Percentage",
]


# The delivered dialect: separator, quote and escape characters.
DIALECT = (",", "'", "\\")


def _split_batches(dialect: tuple[str, str, str] = DIALECT):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ids, nos, recs = [], [], []
            for file_id, body in zip(pdf["file_id"], pdf["body"]):
                for no, rec in enumerate(split_records(body or "", *dialect)):
                    ids.append(file_id)
                    nos.append(no)
                    recs.append(rec)
                    if len(ids) >= _SLICE:
                        yield pd.DataFrame({"file_id": ids, "record_no": nos, "fields": recs})
                        ids, nos, recs = [], [], []
            if ids:
                yield pd.DataFrame({"file_id": ids, "record_no": nos, "fields": recs})

    return run


def _bound_batches(columns: list[str], dialect: tuple[str, str, str] = DIALECT):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {"file_id": [], "record_no": [], "fields": [], "header_count": [], "positions": []}
            for file_id, body in zip(pdf["file_id"], pdf["body"]):
                records = split_records(body or "", *dialect)
                if not records:
                    continue
                header = records[0]
                positions = header_positions(header, columns)
                for no, rec in enumerate(records):
                    out["file_id"].append(file_id)
                    out["record_no"].append(no)
                    out["fields"].append(rec)
                    out["header_count"].append(len(header))
                    out["positions"].append(positions)
                    if len(out["file_id"]) >= _SLICE:
                        yield pd.DataFrame(out)
                        out = {k: [] for k in out}
            if out["file_id"]:
                yield pd.DataFrame(out)

    return run


def _spread(files: DataFrame) -> DataFrame:
    """Spread the file rows by id before splitting; adaptive execution sizes the
    partitions from the bytes of the bodies."""
    return files.select("file_id", "body").repartition("file_id")


# Files longer than this many characters are split in parallel chunks of this size.
LARGE_FILE_CHARS = 16 * 1024 * 1024


def _by_size(files: DataFrame, chunk_size: int) -> tuple[DataFrame, DataFrame | None]:
    """(small files, large files or None when there are none)."""
    longer = F.length("body") > chunk_size
    large = files.where(longer)
    if large.select("file_id").isEmpty():
        return files, None
    return files.where(~longer), large


def parse_records(files: DataFrame, dialect: tuple[str, str, str] = DIALECT, chunk_size: int = LARGE_FILE_CHARS) -> DataFrame:
    """Every record of every file: file_id, record_no (0 for the first record), fields.

    ``dialect`` is (separator, quote, escape). Files up to ``chunk_size`` characters are
    split whole, one file per call; larger ones in parallel chunks (see ``chunked.py``).
    """
    small, large = _by_size(files, chunk_size)
    direct = _spread(small).mapInPandas(_split_batches(dialect), RECORDS_SCHEMA)
    if large is None:
        return direct
    return direct.unionByName(parse_chunked(large, chunk_size, dialect))


def parse_with_header(
    files: DataFrame, columns: list[str], dialect: tuple[str, str, str] = DIALECT, chunk_size: int = LARGE_FILE_CHARS
) -> DataFrame:
    """Records with their file's header size and the header position of each wanted
    column (-1 when the header lacks it); record 0 is the header itself."""
    small, large = _by_size(files, chunk_size)
    direct = _spread(small).mapInPandas(_bound_batches(columns, dialect), BOUND_SCHEMA)
    if large is None:
        return direct
    records = parse_chunked(large, chunk_size, dialect)
    headers = records.where(F.col("record_no") == 0).select("file_id", F.col("fields").alias("__header"))
    wanted = F.array(*[F.lit(c) for c in columns]) if columns else F.array().cast("array<string>")
    positions = F.transform(wanted, lambda c: (F.array_position(F.col("__header"), c) - 1).cast("int"))
    bound = records.join(headers, "file_id", "inner").select(
        "file_id",
        "record_no",
        "fields",
        F.size("__header").cast("int").alias("header_count"),
        positions.cast("array<int>").alias("positions"),
    )
    return direct.unionByName(bound)


def trim_column_names(df: DataFrame) -> DataFrame:
    """The same frame with surrounding white space removed from every column name, for
    report files whose header names are padded."""
    return df.toDF(*[c.strip() for c in df.columns])


def field_at(fields: Column, position: Column) -> Column:
    """The field at a 0-based position, or null when absent or past the record's end."""
    return F.when((position >= 0) & (position < F.size(fields)), F.element_at(fields, position + 1))


def bound_columns(parsed: DataFrame, columns: list[str]) -> list[Column]:
    return [field_at(F.col("fields"), F.col("positions")[i]).alias(c) for i, c in enumerate(columns)]


def split_by_width(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad) records after the header: bad ones have more fields than the header."""
    body = parsed.where(F.col("record_no") > 0)
    too_long = F.size("fields") > F.col("header_count")
    return body.where(~too_long), body.where(too_long)


def typed_source(parsed: DataFrame, source: str) -> DataFrame:
    """Good records of a source bound by header name, with null tokens applied and
    coordinates typed as DOUBLE (any text that is not a decimal number gives null)."""
    columns = SOURCE_COLUMNS[source]
    numeric = NUMERIC_COLUMNS[source]
    good, _ = split_by_width(parsed)
    bound = good.select("file_id", "record_no", *bound_columns(good, columns))
    out = []
    for c in columns:
        v = null_if_missing(F.col(c))
        out.append((parse_decimal_number(v) if c in numeric else v).alias(c))
    return bound.select("file_id", "record_no", *out)


def quarantine(parsed: DataFrame, source: str) -> DataFrame:
    """Records with more fields than their header, kept with their fields for review."""
    _, bad = split_by_width(parsed)
    return bad.select(
        "file_id",
        F.lit(source).alias("source"),
        "record_no",
        F.size("fields").cast("int").alias("Field_Count"),
        F.col("header_count").cast("int").alias("Header_Count"),
        "fields",
    )


def files_from_paths(spark, paths: str | list[str], source: str, path_glob: str | None = None, recursive: bool = False) -> DataFrame:
    """Delivered CSV files read from storage as the file table the operators take:
    file_id, path, source, body, modified_at.

    Each file becomes one row (Spark's ``binaryFile`` reader), its bytes decoded as
    UTF-8. ``file_id`` numbers the files of one call from 0 by modification time, then
    path, so that earlier files come first wherever lines are ordered.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    raw = reader.load(paths)
    listed = number_rows(raw.select("path", "modificationTime"), [F.col("modificationTime"), F.col("path")], "file_id", start=0)
    return raw.join(listed.select("path", "file_id"), "path").select(
        F.col("file_id").cast("long").alias("file_id"),
        "path",
        F.lit(source).alias("source"),
        F.decode("content", "UTF-8").alias("body"),
        F.col("modificationTime").alias("modified_at"),
    )


def files_of(files: DataFrame, source: str) -> DataFrame:
    return files.where(F.col("source") == source)


def positional(records: DataFrame, columns: list[str], skip_header: bool) -> DataFrame:
    """Records named by position: at most ``len(columns)`` fields (longer ones skipped),
    shorter ones padded with nulls."""
    rows = records.where(F.col("record_no") > 0) if skip_header else records
    rows = rows.where(F.size("fields") <= len(columns))
    return rows.select(
        "file_id",
        "record_no",
        *[field_at(F.col("fields"), F.lit(i)).alias(c) for i, c in enumerate(columns)],
    )


def map_extract_rows(files: DataFrame) -> DataFrame:
    """Headerless map extracts: eight positional columns, text with null tokens applied,
    coordinates parsed after trimming (non-numbers give null)."""
    rows = positional(parse_records(files_of(files, "map_extract")), MAP_EXTRACT_COLUMNS, skip_header=False)
    return rows.select(
        "file_id",
        "record_no",
        *[null_if_missing(F.col(c)).alias(c) for c in MAP_EXTRACT_COLUMNS[:6]],
        parse_decimal_number(F.col("Latitude"), trim=True).alias("Latitude"),
        parse_decimal_number(F.col("Longitude"), trim=True).alias("Longitude"),
    )


_INTEGER = r"^[+-]?[0-9]+$"
_RATE = r"^[+-]?[0-9]{1,3}(\.[0-9]{0,2})?$"


def genus_report_rows(files: DataFrame) -> DataFrame:
    """Exported genus reports read back: header skipped, five positional columns, counts
    as BIGINT and the rate as DECIMAL(5,2) when their trimmed text has that form."""
    rows = positional(parse_records(files_of(files, "genus_report")), GENUS_REPORT_COLUMNS, skip_header=True)

    def typed(c: str, pattern: str, dtype: str) -> Column:
        t = strip_ws(F.col(c))
        return F.when(t.rlike(pattern), t.try_cast(dtype)).alias(c)

    return rows.select(
        "file_id",
        "record_no",
        F.when(F.col("Family_Name") != "", F.col("Family_Name")).alias("Family_Name"),
        F.when(F.col("Genus_Name") != "", F.col("Genus_Name")).alias("Genus_Name"),
        typed("Total_Languages", _INTEGER, "bigint"),
        typed("Endangered_Languages", _INTEGER, "bigint"),
        typed("Endangerment_Rate_Percentage", _RATE, "decimal(5,2)"),
    )


def requoted_lines(records: DataFrame) -> DataFrame:
    """Each record written back as standard CSV text (without its line end): fields
    joined by ',', a field quoted when it holds ',', '\"', CR or LF with inner quotes
    doubled, and a record of one empty field written as \"\"."""

    def quote(f: Column) -> Column:
        return F.when(
            f.rlike('[,"\r\n]'),
            F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"')),
        ).otherwise(f)

    line = F.array_join(F.transform(F.col("fields"), quote), ",")
    lone_empty = (F.size("fields") == 1) & (F.element_at("fields", 1) == "")
    return records.select("file_id", "record_no", F.when(lone_empty, F.lit('""')).otherwise(line).alias("line"))
