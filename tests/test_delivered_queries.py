"""Delivered-file queries against plain-Python versions built on the same tokenizer."""

import re

import pytest

from riskmart.plans import delivered
from riskmart.sources.delivered import SOURCE_COLUMNS
from riskmart.sources.dialect import header_positions, split_records

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MISSING = ("", "NULL", "NaN")


def _files(spark, data_dir):
    return [(r.file_id, r.source, r.body) for r in spark.read.parquet(f"{data_dir}/source_files.parquet").collect()]


def _records(body):
    return split_records(body or "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bad_lines_and_summary(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    files = _files(spark, d)
    want_bad = set()
    want_summary = {}
    for fid, source, body in files:
        if source not in ("languoid", "language", "geo"):
            continue
        recs = _records(body)
        files_n, recs_n, bad_n = want_summary.get(source, (0, 0, 0))
        bad = [(fid, source, no, len(r), len(recs[0])) for no, r in enumerate(recs) if no > 0 and len(r) > len(recs[0])]
        want_bad |= set(bad)
        want_summary[source] = (files_n + 1, recs_n + max(len(recs) - 1, 0), bad_n + len(bad))
    got_bad = {tuple(r) for r in delivered.csv_bad_lines(spark, d).collect()}
    assert got_bad == want_bad
    got_summary = {r.source: (r.Files, r.Records, r.Bad_Records) for r in delivered.csv_bad_line_summary(spark, d).collect()}
    assert got_summary == want_summary


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("source", ["languoid", "language", "geo"])
def test_typed_readers(spark, data_root, folder, source):
    d = f"{data_root}/{folder}"
    columns = SOURCE_COLUMNS[source]
    want = set()
    for fid, src, body in _files(spark, d):
        if src != source:
            continue
        recs = _records(body)
        if not recs:
            continue
        pos = header_positions(recs[0], columns)
        for no, rec in enumerate(recs[1:], start=1):
            if len(rec) > len(recs[0]):
                continue
            row = []
            for c, p in zip(columns, pos):
                v = rec[p] if 0 <= p < len(rec) else None
                v = None if v in MISSING else v
                if c in ("latitude", "longitude"):
                    v = float(v) if v is not None and NUMBER.fullmatch(v) else None
                row.append(v)
            want.add((fid, no, *row))
    reader = {"languoid": delivered.csv_read_languoid_files, "language": delivered.csv_read_language_files, "geo": delivered.csv_read_geo_files}[source]
    got = {tuple(r) for r in reader(spark, d).collect()}
    assert got == want


def test_report_top_genera_is_file_order_prefix(spark, data_root):
    d = f"{data_root}/sf0.1"
    rows = delivered.genus_report_read(spark, d).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_id, []).append(r)
    want = {tuple(r) for fid, rs in by_file.items() for r in sorted(rs, key=lambda x: x.record_no)[:10]}
    got = {tuple(r) for r in delivered.report_top_genera(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_records_and_requote_match_plain_python(spark, data_root, folder, scratch):
    d = f"{data_root}/{folder}"
    files = _files(spark, d)
    want = {(fid, no, tuple(rec)) for fid, _, body in files for no, rec in enumerate(_records(body))}
    got = {(r.file_id, r.record_no, tuple(r.fields)) for r in delivered.csv_parse_records(spark, d).collect()}
    assert got == want

    def quote(field):
        return '"' + field.replace('"', '""') + '"' if any(c in field for c in ',"\r\n') else field

    want_text = {
        fid: "".join(('""' if rec == [""] else ",".join(quote(f) for f in rec)) + "\r\n" for rec in _records(body))
        for fid, _, body in files
    }
    got_text = {r.file_id: r.Requoted for r in delivered.csv_requote(spark, d, out_dir=scratch + "/rq").collect()}
    assert got_text == want_text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_genus_report_read_matches_plain_python(spark, data_root, folder):
    from decimal import Decimal

    d = f"{data_root}/{folder}"
    integer = re.compile(r"^[+-]?[0-9]+$")
    rate = re.compile(r"^[+-]?[0-9]{1,3}(\.[0-9]{0,2})?$")
    want = set()
    for fid, source, body in _files(spark, d):
        if source != "genus_report":
            continue
        for no, rec in enumerate(_records(body)):
            if no == 0 or len(rec) > 5:
                continue
            rec = rec + [None] * (5 - len(rec))
            names = [None if v in (None, "") else v for v in rec[:2]]
            counts = [int(v.strip()) if v is not None and integer.match(v.strip()) else None for v in rec[2:4]]
            r = rec[4].strip() if rec[4] is not None else None
            want.add((fid, no, *names, *counts, Decimal(r).quantize(Decimal("0.01")) if r is not None and rate.match(r) else None))
    got = {tuple(r) for r in delivered.genus_report_read(spark, d).collect()}
    assert got == want


def test_ingest_job_writes_the_reader_tables(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from riskmart.plans import build

    d = f"{data_root}/sf0.01"
    summary = {r.source: (r.Rows, r.Quarantined) for r in build.csv_ingest_job(spark, d, out_dir=scratch + "/in").collect()}
    for source, table, reader in (
        ("languoid", "languoids", delivered.csv_read_languoid_files),
        ("language", "language_records", delivered.csv_read_language_files),
        ("geo", "geo_points", delivered.csv_read_geo_files),
    ):
        written = spark.read.parquet(f"{scratch}/in/{table}.parquet")
        expected = reader(spark, d).select(
            (F.shiftleft(F.col("file_id"), 32) + F.col("record_no")).alias("line_no"), *SOURCE_COLUMNS[source]
        )
        assert sorted(map(tuple, written.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
        assert summary[source][1] == delivered.csv_bad_lines(spark, d).where(F.col("source") == source).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_review_keeps_whole_records(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = []
    for r in spark.read.parquet(f"{d}/source_files.parquet").collect():
        if r.source in SOURCE_COLUMNS:
            records = _records(r.body)
            want += [(r.source, r.path, r.file_id, no, records[0], rec) for no, rec in enumerate(records) if no and len(rec) > len(records[0])]
    assert sorted(map(tuple, delivered.quarantine_review(spark, d).collect())) == sorted(want)
