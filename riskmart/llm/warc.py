"""WARC archives as a Spark data source, for reading and writing.

``spark.read.format("warc").load(folder)`` gives a row per record. A column is a header by its
name in lower case with ``_`` for ``-``: ``warc_type``, ``warc_target_uri``, ``content_length``.
``http_content_length`` and the like are headers of the HTTP message in the record, ``payload``
its body. Pass ``.schema(...)`` to ask for other headers, or to leave the payload out.

Options push header tests down to the readers: ``is.warc_type`` keeps records with that type (or
one of several, a line each), ``starts.warc_target_uri`` those whose address starts so. Filters of
Spark's own are not pushed down, because Spark 4.1 remembers them when the same DataFrame is used
again without them, and rows would be missing.

Records are gzip members of their own. A reader unpacks a record's headers first and tests them.
It unpacks the rest only if the record is wanted and the payload asked for. Members written here tell their length in gzip's ``sl`` extra field, so
unwanted ones are jumped over. Others have to be unpacked to find their end. Files without
compression are read too.

Every file is a partition; the writer starts a new file after ``file_bytes``. Files carry a
hidden name until the whole write commits, and readers ignore hidden files.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmart.llm.token_files import _file_system as file_system
from riskmart.session import fresh_dir
from riskmart.sources.tables import read_table

SCHEMA = "warc_record_id string, warc_type string, warc_date string, warc_target_uri string, warc_payload_digest string, warc_refers_to string, content_type string, content_length long, payload binary"
FILE_BYTES = 1 << 30
_PIECE = 1 << 16
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 1000
_HIDDEN = "_writing-"


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(head: bytes) -> dict[str, str]:
    """Header lines by column name. The first line, folded lines and lines without a colon tell nothing."""
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:] if b":" in line and line[:1] not in b" \t")
    return {name.strip().decode("utf-8", "replace").lower().replace("-", "_"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


class _Member:
    """The unpacked bytes of one record, taken from the file only as far as asked for."""

    def __init__(self, file: io.BufferedReader):
        self._file, self._start, self._end = file, file.tell(), None
        first = file.read(20)
        file.seek(self._start)
        self._zip = zlib.decompressobj(31) if first[:2] == b"\x1f\x8b" else None
        if self._zip and len(first) == 20 and first[3] & 4 and first[12:16] == b"sl\x08\x00":
            self._end = self._start + struct.unpack("<I", first[16:20])[0]
        self.data = bytearray()

    def _more(self) -> bool:
        if self._zip and self._zip.eof:
            return False
        packed = (self._zip.unconsumed_tail if self._zip else b"") or self._file.read(_PIECE)
        piece = self._zip.decompress(packed, _PIECE) if self._zip else packed
        self.data += piece
        if self._zip and not (packed or piece or self._zip.eof):
            raise EOFError("the archive ends within a record")
        return bool(packed or piece)

    def until(self, mark: bytes, start: int = 0) -> int:
        """Where ``mark`` ends, or -1 if the record does not hold it."""
        seen = start
        while (found := self.data.find(mark, seen)) < 0:
            seen = max(start, len(self.data) - len(mark) + 1)
            if not self._more():
                return -1
        return found + len(mark)

    def take(self, start: int, size: int) -> bytes:
        while len(self.data) < start + size:
            if not self._more():
                raise EOFError("a record is shorter than its Content-Length")
        return bytes(self.data[start : start + size])

    def finish(self, end: int) -> None:
        """Move the file to the next record; this one's block ends at ``end``."""
        if self._zip is None:
            self._file.seek(self._start + end + 4)
        elif self._end is not None:
            self._file.seek(self._end)
        else:
            while not self._zip.eof:
                self.data.clear()
                self._more()
            self._file.seek(self._file.tell() - len(self._zip.unused_data))


def read_records(file: io.BufferedReader, columns: Sequence[str], wanted: Callable[[dict[str, str]], bool]) -> Iterator[dict]:
    """Records whose headers are ``wanted``, with the given columns.

    Raises ValueError where a whole payload does not match its digest.
    """
    inside = "payload" in columns or any(c.startswith("http_") for c in columns)
    while file.peek(1):
        member = _Member(file)
        body = member.until(b"\r\n\r\n")
        if body < 0 or not member.data.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        row = _headers(bytes(member.data[:body]))
        size = int(row["content_length"])
        if wanted(row):
            if inside:
                start, end = body, body + size
                if row.get("content_type", "").startswith("application/http"):
                    found = member.until(b"\r\n\r\n", body)
                    start = found if 0 <= found <= end else end
                    row |= {f"http_{k}": v for k, v in _headers(bytes(member.data[body:start])).items()}
                if "payload" in columns and row.get("warc_type") != "revisit":
                    row["payload"] = member.take(start, end - start)
                    told = row.get("warc_payload_digest", "")
                    if told.startswith("sha1:") and "warc_truncated" not in row and told != payload_digest(row["payload"]):
                        raise ValueError(f"{row.get('warc_record_id')} does not match its digest")
            yield row
        member.finish(body + size)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.path, self.schema = options["path"], schema
        tests = [(*name.lower().partition("."), value.splitlines()) for name, value in options.items()]
        self.equal = {column: values for kind, _, column, values in tests if kind == "is"}
        self.starts = {column: tuple(values) for kind, _, column, values in tests if kind == "starts"}

    def _wanted(self, headers: dict[str, str]) -> bool:
        return all(headers.get(c) in values for c, values in self.equal.items()) and all(headers.get(c, "").startswith(v) for c, v in self.starts.items())

    def partitions(self) -> list[ArchiveFile]:
        system, name = file_system(self.path)
        info = system.get_file_info(name)
        files = [info] if info.is_file else system.get_file_info(fs.FileSelector(name, recursive=True))
        return [ArchiveFile(f.path) for f in files if f.is_file and f.base_name[0] not in "_." and f.base_name.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # An empty folder.
            return
        schema, held, size = to_arrow_schema(self.schema), [], 0

        def batch():
            columns = []
            for field in schema:
                values = pa.array([r.get(field.name) for r in held], pa.binary() if field.name == "payload" else pa.string())
                columns.append(values.cast(field.type))
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        with io.BufferedReader(file_system(self.path)[0].open_input_file(partition.path), _PIECE) as file:
            for row in read_records(file, schema.names, self._wanted):
                held.append(row)
                size += len(row.get("payload", b""))
                if size >= _BATCH_BYTES or len(held) >= _BATCH_ROWS:
                    yield batch()
                    held, size = [], 0
        if held:
            yield batch()


def packed_record(headers: dict[str, str], block: bytes) -> bytes:
    """A record as a gzip member that tells its own length."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    data = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = deflate.compress(data) + deflate.flush()
    length = 24 + len(packed) + 8
    extra = b"sl\x08\x00" + struct.pack("<II", length, len(data)) if max(length, len(data)) < 1 << 32 else b"xx\x08\x00" + bytes(8)
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff\x0c\x00" + extra + packed + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of header columns, ``http_`` header columns and ``payload``; null headers are left out."""

    def __init__(self, path: str, file_bytes: int):
        self.path, self.file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = file_system(self.path)
        system.create_dir(folder)
        files, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(f"{folder}/{_HIDDEN}{files[-1]}", compression=None)
                out.write(self._record(row))
                if out.tell() >= self.file_bytes:
                    out.close()
                    out = None
        if out:
            out.close()
        return Written(files)

    @staticmethod
    def _record(row: dict) -> bytes:
        payload = row.pop("payload", None)
        given = {name.replace("_", "-").title().replace("Warc-", "WARC-").replace("-Id", "-ID").replace("-Uri", "-URI"): " ".join(str(v).splitlines()) for name, v in row.items() if v is not None}
        http = {name[5:]: given.pop(name) for name in list(given) if name.startswith("Http-")}
        block = payload or b""
        if http:
            block = ("HTTP/1.1 200 OK\r\n" + "".join(f"{k}: {v}\r\n" for k, v in http.items()) + "\r\n").encode() + block
            given["Content-Type"] = "application/http; msgtype=response"
        if payload is not None:
            given.setdefault("WARC-Payload-Digest", payload_digest(payload))
        return packed_record(given, block)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = file_system(self.path)
        for message in messages:
            for name in message.files if message else []:
                system.move(f"{folder}/{_HIDDEN}{name}", f"{folder}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        system, folder = file_system(self.path)
        for message in messages:
            for name in message.files if message else []:
                system.delete_file(f"{folder}/{_HIDDEN}{name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"], int(self.options.get("file_bytes", FILE_BYTES)))


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session."""
    spark.dataSource.register(WarcSource)


def _digest(sha1: Column) -> Column:
    """A hexadecimal SHA-1 in base 32, as archives state it: five digits make four."""
    parts = [F.lpad(F.conv(F.substring(sha1, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))


def _urn(sha1: Column) -> Column:
    parts = [F.substring(sha1, start, size) for start, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def page_records(pages: DataFrame, revisit_from: int = 0) -> DataFrame:
    """Pages as archive records in which equal payloads are stored once.

    Takes ``page_id``, ``url`` and ``html`` (null: empty). Of pages with equal html of at least
    ``revisit_from`` bytes, the one with the smallest ``page_id`` (null last, then by url) becomes a
    response and all others revisits of it. Smaller pages are all responses. Of rows equal in every
    column, any one may be the response.
    """
    page = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", F.col("url").isNull().alias("nowhere"), "url")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("size", F.octet_length("payload")).withColumn("sha1", F.sha1("payload"))
    same = rows.where(F.col("size") >= revisit_from).groupBy("sha1", page.alias("page")).agg(F.count("*").alias("copies"))
    heads = same.groupBy("sha1").agg(F.min(F.struct("page", "copies")).alias("head"), F.sum("copies").alias("n")).where("n > 1").drop("n")
    placed = rows.join(heads, "sha1", "left").withColumn("is_head", page == F.col("head.page"))
    copied = F.coalesce(F.col("is_head") & (F.col("head.copies") > 1), F.lit(False))
    # Copies of the response itself are counted, then written as one response and revisits.
    twins = placed.where(copied).groupBy("sha1", "page_id", "url", "size", "head").agg(F.first("payload").alias("payload"), F.count("*").alias("copies"))
    twins = twins.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).withColumn("is_head", F.col("copy") == 1).drop("copies", "copy")
    every = placed.where(~copied).unionByName(twins)
    revisit = F.col("head").isNotNull() & ~F.col("is_head")
    return every.select(
        F.when(revisit, "revisit").otherwise("response").alias("warc_type"),
        F.when(F.col("is_head"), _urn(F.col("sha1"))).otherwise(_urn(F.sha1(F.uuid().cast("binary")))).alias("warc_record_id"),
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("warc_date"),
        F.col("url").alias("warc_target_uri"),
        F.col("page_id").cast("string").alias("page_id"),
        F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")).alias("warc_profile"),
        F.when(revisit, _urn(F.col("sha1"))).alias("warc_refers_to"),
        F.when(revisit, F.col("head.page.page_id").cast("string")).alias("refers_to_page_id"),
        _digest(F.col("sha1")).alias("warc_payload_digest"),
        F.lit("text/html; charset=utf-8").alias("http_content_type"),
        F.col("size").cast("string").alias("http_content_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to archives in ``folder`` and report what the archives hold.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) of the whole
    html, ``record_type`` and, for revisits, ``refers_to``: the page that holds the payload.
    Reading fails if a stored payload does not match its digest. See ``page_records`` for odd rows.
    """
    spark = pages.sparkSession
    register(spark)
    page_records(pages).write.format("warc").mode("append").save(folder)
    columns = "page_id string, warc_type string, warc_payload_digest string, refers_to_page_id string, http_content_length long, payload binary"
    records = spark.read.format("warc").schema(columns).load(folder)
    id_type = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(id_type).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "http_content_length").alias("payload_bytes"),
        F.substring_index("warc_payload_digest", ":", -1).alias("payload_digest"),
        F.col("warc_type").alias("record_type"),
        F.col("refers_to_page_id").cast(id_type).alias("refers_to"),
    )


def page_archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, equal ones once, and list the records read back."""
    return archived_pages(read_table(spark, data_dir, "pages"), fresh_dir(spark, "archive"))
