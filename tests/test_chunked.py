"""Large files split in parallel chunks give exactly the records of a whole-file split."""

import pandas as pd
import pytest

from riskmart.sources import delivered as dv
from riskmart.sources.chunked import parse_chunked
from riskmart.sources.dialect import FIELD, QUOTED, START, cut_points, scan, split_records

DIALECT = (",", "'", "\\")

# Made-up bodies that put quoted line breaks, escaped line breaks, doubled quotes and
# CRLF ends right at chunk edges.
TRICKY = [
    "h1,h2\n'a\nb\nc\nd',x\n'''q''\n',\\\ny\nlast,'open\n\n",
    "﻿a,b\r\n'x\r\ny',z\r\n\\\n\\\n,\n\n\n'e''\n'\n",
    "no newline at all, 'quoted, still'",
    "'unterminated\nfield\nat\nend",
    "x\\\n",
]


def _files(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows, columns=["file_id", "source", "body"]))


def _expected(rows):
    return sorted(
        (fid, no, tuple(rec)) for fid, _, body in rows for no, rec in enumerate(split_records(body or ""))
    )


def _got(df):
    return sorted((r.file_id, r.record_no, tuple(r.fields)) for r in df.collect())


def test_scan_states_chain_like_a_whole_scan():
    for body in TRICKY:
        text = body.lstrip("﻿")
        cuts = cut_points(text, 3) + [len(text)]
        state = START
        pieces = []
        for a, b in zip(cuts, cuts[1:]):
            part, state = scan(text[a:b], state)
            pieces += part
        glued = []
        for fields, starts, _ in pieces:
            if starts or not glued:
                glued.append(list(fields))
            else:
                glued[-1][-1] += fields[0]
                glued[-1].extend(fields[1:])
        assert glued == split_records(body)
    assert {START, QUOTED, FIELD} == {0, 1, 2}


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_chunked_matches_whole_on_tricky_bodies(spark, size):
    rows = [(i, "language", b) for i, b in enumerate(TRICKY)]
    got = _got(parse_chunked(_files(spark, rows), size, DIALECT))
    assert got == _expected(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chunked_matches_whole_on_delivered_files(spark, data_root, folder):
    files = spark.read.parquet(f"{data_root}/{folder}/source_files.parquet")
    rows = [(r.file_id, r.source, r.body) for r in files.collect()]
    assert _got(dv.parse_records(files, chunk_size=700)) == _expected(rows)


def test_header_binding_through_chunks(spark, data_root):
    files = spark.read.parquet(f"{data_root}/sf0.01/source_files.parquet").where("source = 'language'")
    cols = dv.SOURCE_COLUMNS["language"]
    whole = dv.typed_source(dv.parse_with_header(files, cols), "language")
    chunked = dv.typed_source(dv.parse_with_header(files, cols, chunk_size=500), "language")
    assert sorted(map(tuple, whole.collect()), key=str) == sorted(map(tuple, chunked.collect()), key=str)
