"""Token ids in compressed files from which single documents can be read.

A file is a sequence of independent Zstandard frames, one per document (a document of more
than ``FRAME_IDS`` ids takes several), in ascending doc_id order. Two skippable frames end
it. The first lists the documents: how many there are, then all ids, then all token counts,
as little-endian 64-bit integers. The last is the seek table of the public seekable
Zstandard format: compressed size, decompressed size and checksum (low half of XXH64) of
every frame before it. Any Zstandard tool can decompress the whole file; a reader that wants
one document reads the two tables and that document's frames only.

Token ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.llm.tokens import TEXTS_AT_ONCE, tokenizer_path, word_encoder
from riskmart.session import checkpoint, fresh_dir
from riskmart.sources.tables import read_table

FRAME_IDS = 1 << 20
NO_ID = -(1 << 63)
_SKIPPABLE, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or a URI as Hadoop writes it (``file:/x``)."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes documents one after another; ``close`` adds the two tables."""

    def __init__(self, out, level: int = 3):
        self._out, self._zstd = out, zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self._docs: list[int] = []
        self._counts: list[int] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        for start in range(0, max(1, len(ids)), 4 * FRAME_IDS):
            part = ids[start : start + 4 * FRAME_IDS]
            packed = self._zstd.compress(part)
            self._out.write(packed)
            self._frames.append((len(packed), len(part), xxhash.xxh64_intdigest(part) & 0xFFFFFFFF))
        self._docs.append(doc_id)
        self._counts.append(len(ids) // 4)

    def close(self) -> None:
        index = struct.pack("<q", len(self._docs)) + np.array([*self._docs, *self._counts], "<i8").tobytes()
        self._out.write(struct.pack("<II", _SKIPPABLE, len(index)) + index)
        self._frames.append((len(index) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = np.array(self._frames, "<u4").tobytes() + struct.pack("<IBI", len(self._frames), 0x80, _SEEKABLE)
        self._out.write(struct.pack("<II", _SEEK_TABLE, len(table)) + table)
        self._out.close()


class TokenFile:
    """Reads a token file's tables, then any documents of it."""

    def __init__(self, path: str):
        system, name = _file_system(path)
        self._file = system.open_input_file(name)
        size = self._file.size()
        n, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} does not end with a seek table")
        table = np.frombuffer(self._file.read_at(12 * n, size - 9 - 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self._frames, self._at = table, np.concatenate([[0], np.cumsum(table[:, 0])])
        index = self._file.read_at(int(table[-1, 0]) - 8, int(self._at[-2]) + 8)
        both = np.frombuffer(index, "<i8")[1:]
        self.doc_ids, self.counts = both[: len(both) // 2], both[len(both) // 2 :]
        self._first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-self.counts // FRAME_IDS)))])

    def ids(self, position: int) -> bytes:
        """The ids of the document at a position of ``doc_ids``, checked against the checksums."""
        out = []
        for k in range(self._first[position], self._first[position + 1]):
            packed = self._file.read_at(int(self._frames[k, 0]), int(self._at[k]))
            part = zstandard.ZstdDecompressor().decompress(packed)
            if len(part) != self._frames[k, 1] or xxhash.xxh64_intdigest(part) & 0xFFFFFFFF != self._frames[k, 2]:
                raise ValueError(f"frame {k} does not match its checksum")
            out.append(part)
        return b"".join(out)

    def close(self) -> None:
        self._file.close()


def _writer(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, file, documents, tokens = word_encoder(tokenizer), struct.pack("<I", end_id), None, 0, 0
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens.zst"
        for batch in batches:
            if file is None and len(batch):
                system, name = _file_system(path)
                system.create_dir(name.rsplit("/", 1)[0], recursive=True)
                file = TokenFileWriter(system.open_output_stream(name, compression=None))
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                doc_ids, texts = (c.to_pylist() for c in batch.slice(at, TEXTS_AT_ONCE).columns)
                for doc_id, ids in zip(doc_ids, encoder.encode(texts), strict=True):
                    file.add(NO_ID if doc_id is None else doc_id, ids + end)
                    documents += 1
                    tokens += len(ids) // 4 + 1
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [documents], "n_tokens": [tokens]})

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all texts and write them to new files in ``folder``, ordered by ``doc_id``.

    Returns the list of files: ``part`` (their order), ``path``, ``n_docs``, ``n_tokens``.
    Only listed files count: a task that runs twice leaves a file that no list names.
    ``folder`` must be shared by all executors. Every document ends with ``end_id``, so
    null and empty texts have that id alone. A null ``doc_id`` is stored as ``NO_ID`` and
    comes first. Rows that repeat a ``doc_id`` are all written, ordered by text.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return checkpoint(ordered.mapInArrow(_writer(folder, tokenizer, end_id), "part long, path string, n_docs long, n_tokens long"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file = TokenFile(row["path"])
            starts = row["start"] + np.concatenate([[0], np.cumsum(file.counts)[:-1]])
            sums = [zlib.crc32(file.ids(i)) for i in range(len(file.doc_ids))]
            file.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array(file.doc_ids, mask=file.doc_ids == NO_ID), pa.array(starts, pa.int64()), pa.array(file.counts), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def token_file_digests(files: DataFrame) -> DataFrame:
    """Read every listed file back: per document its place, token count and crc32 of its ids."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    spread = placed.select("path", "start").repartition(max(1, files.rdd.getNumPartitions()))
    return spread.mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files under the work folder and digest what is read back."""
    folder = fresh_dir(spark, "token-files")
    return token_file_digests(write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path(), end_id=2))
