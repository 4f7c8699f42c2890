"""Archives written and read back, and archives as other tools write them."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskmart.llm import warc

PAGES = "page_id long, url string, html string, warc_type string, size long, head string"


def _pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "t", 4, "h") for i, u, h in rows], PAGES)


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_equal_payloads_are_stored_once(spark, scratch):
    long = "<p>é</p>" * 200_000
    rows = [(5, "u5", "same"), (3, "u3", "same"), (9, None, "same"), (None, "n", "same"), (1, "a", None), (2, "b", ""), (4, "c", long), (6, "d\r\nx: y", "one"), (7, "e", "twin"), (7, "e", "twin"), (7, "d", "twin"), (8, "f", "two"), (8, "f", "two"), (None, None, "lone")]
    found = warc.archived_pages(_pages(spark, rows).repartition(3), scratch + "/a").collect()
    first = {None: 1, "": 1, "same": 3, "twin": 7, "two": 8}
    expected, seen = Counter(), set()
    for i, _, html in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        again = (html or "") in seen
        seen.add(html or "")
        expected[i, len((html or "").encode()), _digest(html), "revisit" if again else "response", first[html] if again else None] += 1
    assert Counter(tuple(r) for r in found) == expected


def test_small_payloads_can_be_left_alone(spark):
    found = warc.page_records(_pages(spark, [(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")]), revisit_from=3)
    assert {r.page_id: r.warc_type for r in found.collect()} == {"1": "response", "2": "response", "3": "response", "4": "revisit"}


def test_empty_table(spark, scratch):
    assert warc.archived_pages(_pages(spark, [(1, "", "")]).limit(0), scratch + "/a").count() == 0


def _record(kind: str, uri: str, body: bytes, digest: str = "") -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-target-uri: {uri}\r\n{digest}Content-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


@pytest.mark.parametrize("pack, name", [(gzip.compress, "x.warc.gz"), (bytes, "x.warc")])
def test_reads_archives_of_other_tools(spark, tmp_path, pack, name):
    bodies = [b"", b"short", bytes(range(256)) * 2000, b"last\r\n\r\n"]
    (tmp_path / name).write_bytes(b"".join(pack(_record(("metadata", "resource")[k % 2], f"http://h/{k}", b)) for k, b in enumerate(bodies)))
    (tmp_path / "_writing-y.warc").write_bytes(b"unfinished")
    warc.register(spark)
    records = spark.read.format("warc").load(str(tmp_path))
    assert {r.warc_target_uri: bytes(r.payload) for r in records.collect()} == {f"http://h/{k}": b for k, b in enumerate(bodies)}
    some = spark.read.format("warc").option("is.warc_type", "response\nresource").option("starts.warc_target_uri", "http://h/3").load(str(tmp_path))
    assert [r.content_length for r in some.collect()] == [8]
    # One DataFrame can be used with and without filters.
    assert records.where(F.col("warc_type") == "resource").count() == 2 and len(records.collect()) == 4


def test_unwanted_payloads_are_not_unpacked(spark, tmp_path):
    """A payload that does not match its digest only fails a reader that asks for it."""
    wrong = "WARC-Payload-Digest: sha1:AAAA\r\n"
    (tmp_path / "x.warc.gz").write_bytes(gzip.compress(_record("resource", "a", b"x", wrong)) + gzip.compress(_record("metadata", "b", b"y")))
    warc.register(spark)
    records = spark.read.format("warc").load(str(tmp_path))
    assert [bytes(r.payload) for r in spark.read.format("warc").option("is.warc_type", "metadata").load(str(tmp_path)).collect()] == [b"y"]
    assert spark.read.format("warc").schema("warc_type string").load(str(tmp_path)).count() == 2
    with pytest.raises(Exception, match="does not match its digest"):
        records.collect()


def test_members_tell_their_length(tmp_path):
    data = warc.packed_record({"WARC-Type": "resource"}, b"a" * 100_000)
    assert gzip.decompress(data).endswith(b"a\r\n\r\n")
    assert int.from_bytes(data[16:20], "little") == len(data)
