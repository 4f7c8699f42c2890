import pandas as pd
from pyspark.sql import functions as F

from riskmart.plans import delivered
from riskmart.sources import delivered as dv
from riskmart.sources.dialect import header_positions, split_records


def test_split_quotes_escapes_and_newlines():
    text = "﻿a,b\r\n'x,y','it\\'s',bird's\n'two\nlines',\\,z\n\n'ab''c'd,e"
    assert split_records(text) == [
        ["a", "b"],
        ["x,y", "it's", "bird's"],
        ["two\nlines", ",z"],
        [""],
        ["ab'cd", "e"],
    ]


def test_split_line_ends():
    assert split_records("") == []
    assert split_records("\n") == [[""]]
    assert split_records("a\rb\n") == [["a\rb"]]
    assert split_records("a,\r\n") == [["a", ""]]
    assert split_records("'open") == [["open"]]
    assert split_records("x\\") == [["x\\"]]


def test_header_positions():
    assert header_positions(["b", "a", "b"], ["a", "b", "c"]) == [1, 0, -1]


def _files(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows, columns=["file_id", "source", "body"]))


def test_typed_reader_pads_short_and_quarantines_long(spark):
    # Made-up language-list files: one short record, one long record, columns reordered.
    body = "Name,glottocode,latitude\r\n2,x\r\n3,x,1.5,z\r\n'Na, me',abcd1234,' -3e1'\r\nq,r,NaN\r\n"
    files = _files(spark, [(7, "language", body)])
    parsed = dv.parse_with_header(files, dv.SOURCE_COLUMNS["language"])
    typed = dv.typed_source(parsed, "language").orderBy("record_no").collect()
    assert [(r.record_no, r.Name, r.glottocode, r.latitude, r.family) for r in typed] == [
        (1, "2", "x", None, None),
        (3, "Na, me", "abcd1234", None, None),
        (4, "q", "r", None, None),
    ]
    bad = dv.quarantine(parsed, "language").collect()
    assert [(r.record_no, r.Field_Count, r.Header_Count) for r in bad] == [(2, 4, 3)]


def test_requote_round_trip(spark, scratch):
    bodies = [
        (1, "language", "a,b\n'x,\"y\"',z\n"),
        (2, "geo", "'line\r\nbreak',''\n\n"),
        (3, "geo", ""),
    ]
    got = {r.file_id: r.Requoted for r in delivered.requote_files(_files(spark, bodies), scratch + "/out").collect()}
    assert got[1] == 'a,b\r\n"x,""y""",z\r\n'
    assert got[2] == '"line\r\nbreak",\r\n""\r\n'
    assert got[3] == ""


def test_map_extract_positional(spark):
    body = "id1,Name,fam,gen,endangered,Africa,'1.5', x\nid2,N2,f,g,safe,Asia,\\N,2\nid3,a,b,c,d,e,1,2,extra\n"
    rows = dv.map_extract_rows(_files(spark, [(9, "map_extract", body)])).orderBy("record_no").collect()
    assert [(r.Language_ID, r.Latitude, r.Longitude) for r in rows] == [("id1", 1.5, None), ("id2", None, 2.0)]


def test_genus_report_types(spark):
    body = " Family_Name ,Genus_Name\nf,g,12,'5',41.67\nf2,g2,x,1,100.00\nf3,,3,3,1.234\n"
    rows = dv.genus_report_rows(_files(spark, [(4, "genus_report", body)])).orderBy("record_no").collect()
    assert [(r.Family_Name, r.Genus_Name, r.Total_Languages, r.Endangered_Languages, str(r.Endangerment_Rate_Percentage)) for r in rows] == [
        ("f", "g", 12, 5, "41.67"),
        ("f2", "g2", None, 1, "100.00"),
        ("f3", None, 3, 3, "None"),
    ]


def test_parse_counts_every_file(spark, data_root):
    files = spark.read.parquet(f"{data_root}/sf0.01/source_files.parquet")
    records = dv.parse_records(files)
    per_file = dict(records.groupBy("file_id").count().collect())
    local = {r.file_id: len(split_records(r.body)) for r in files.collect()}
    assert per_file == {k: v for k, v in local.items() if v}
    assert records.where(F.col("fields").isNull()).count() == 0


def test_files_read_from_storage_parse_like_the_table(spark, data_root, scratch):
    from pathlib import Path

    table = spark.read.parquet(f"{data_root}/sf0.01/source_files.parquet").where("source = 'language'").collect()
    folder = Path(scratch) / "language"
    folder.mkdir()
    for r in table:
        (folder / f"part-{r.file_id}.csv").write_bytes(r.body.encode("utf-8"))
    files = dv.files_from_paths(spark, str(folder), "language", path_glob="*.csv")
    assert files.count() == len(table)
    got = sorted(tuple(r.fields) for r in dv.parse_records(files).collect())
    want = sorted(tuple(rec) for r in table for rec in split_records(r.body))
    assert got == want
