"""Splitting large delivered files in parallel.

A quoted field may span lines, so where a record starts inside a file depends on
everything before it. Large files are therefore split speculatively:

1. Each file is cut into chunks just after line feeds. A chunk can only begin at a
   record start, inside a quoted field, or inside an unquoted field (after an escaped
   line break).
2. For every chunk, in parallel, the state at its end is worked out for each of those
   three starting states.
3. Per file, the real starting state of each chunk follows by chaining these small
   per-chunk answers from the first chunk, which starts at a record start. This is a
   fold over one small row per chunk, done with Spark's ``aggregate``.
   The same fold adds up the per-chunk counts of record starts, which gives each chunk
   the number of its first record.
4. Every chunk is split once more, in parallel, from its real starting state into
   numbered record pieces, and a record that runs over chunk ends is glued together from
   its pieces with array expressions.

Only the chunk cutting touches a whole file at once (it finds line feeds and slices);
the tokenizing, which is the costly part, runs on chunks spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.session import checkpoint
from riskmart.sources.dialect import FIELD, QUOTED, START, cut_points, scan

CHUNKS_SCHEMA = "file_id long, chunk_no int, text string"
EXITS_SCHEMA = (
    "file_id long, chunk_no int, exit_start int, exit_quoted int, exit_field int, "
    "starts_start long, starts_quoted long, starts_field long"
)
PIECES_SCHEMA = "file_id long, chunk_no int, piece_no int, record_no long, starts boolean, ends boolean, fields array<string>"

_SLICE = 20000


def _cut(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file_id, body in zip(pdf["file_id"], pdf["body"]):
                body = body or ""
                if body.startswith("\ufeff"):
                    body = body[1:]
                cuts = cut_points(body, size) + [len(body)]
                # One output batch per file keeps at most one file's chunks in memory.
                yield pd.DataFrame(
                    {
                        "file_id": [file_id] * (len(cuts) - 1),
                        "chunk_no": list(range(len(cuts) - 1)),
                        "text": [body[a:b] for a, b in zip(cuts, cuts[1:])],
                    }
                )

    return run


def _exits(dialect):
    """Per chunk and per possible starting state: the state at the chunk's end and the
    number of records that start inside the chunk."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for file_id, no, text in zip(pdf["file_id"], pdf["chunk_no"], pdf["text"]):
                outcomes = [scan(text, s, *dialect) for s in (START, QUOTED, FIELD)]
                exits = [exit_state for _, exit_state in outcomes]
                starts = [sum(1 for _, begins, _ in pieces if begins) for pieces, _ in outcomes]
                rows.append((file_id, no, *exits, *starts))
            yield pd.DataFrame(
                rows,
                columns=["file_id", "chunk_no", "exit_start", "exit_quoted", "exit_field", "starts_start", "starts_quoted", "starts_field"],
            )

    return run


def _pieces(dialect):
    """Split each chunk from its resolved starting state; pieces that start a record get
    the next record number from the chunk's offset, a leading piece the previous one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = {"file_id": [], "chunk_no": [], "piece_no": [], "record_no": [], "starts": [], "ends": [], "fields": []}
            for file_id, no, text, entry, offset in zip(pdf["file_id"], pdf["chunk_no"], pdf["text"], pdf["entry"], pdf["offset"]):
                pieces, _ = scan(text, int(entry), *dialect)
                record = int(offset) - 1
                for k, (fields, starts, ends) in enumerate(pieces):
                    if starts:
                        record += 1
                    out["file_id"].append(file_id)
                    out["chunk_no"].append(no)
                    out["piece_no"].append(k)
                    out["record_no"].append(record)
                    out["starts"].append(starts)
                    out["ends"].append(ends)
                    out["fields"].append(fields)
                    if len(out["file_id"]) >= _SLICE:
                        yield pd.DataFrame(out)
                        out = {key: [] for key in out}
            if out["file_id"]:
                yield pd.DataFrame(out)

    return run


def _spread(df: DataFrame, *cols: str) -> DataFrame:
    return df.repartition(*cols)


def _glue(acc: Column, piece: Column) -> Column:
    """Append a record piece: its first field continues the open last field."""
    fields = piece["fields"]
    joined = F.concat(
        F.slice(acc, 1, F.size(acc) - 1),
        F.array(F.concat(F.element_at(acc, -1), F.element_at(fields, 1))),
        F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))),
    )
    return F.when(F.size(acc) == 0, fields).otherwise(joined)


def parse_chunked(files: DataFrame, chunk_size: int, dialect) -> DataFrame:
    """Records of ``files`` (file_id, body) as (file_id, record_no, fields), splitting
    each file in chunks of about ``chunk_size`` characters."""
    chunks = _spread(files.select("file_id", "body"), "file_id").mapInPandas(_cut(chunk_size), CHUNKS_SCHEMA)
    # The chunks feed both passes; materialise them once in the shared checkpoint folder.
    chunks = checkpoint(_spread(chunks, "file_id", "chunk_no"))
    exits = chunks.mapInPandas(_exits(dialect), EXITS_SCHEMA)

    # Chain the per-chunk answers from the first chunk, which starts a record: each step
    # picks the exit state and the record-start count of the state the chunk starts in.
    steps = F.sort_array(
        F.collect_list(
            F.struct(
                "chunk_no",
                F.array("exit_start", "exit_quoted", "exit_field").alias("exits"),
                F.array("starts_start", "starts_quoted", "starts_field").alias("starts"),
            )
        )
    )
    first = F.array(F.struct(F.lit(START).alias("entry"), F.lit(0).cast("long").alias("offset")))

    def step(acc, s):
        last = F.element_at(acc, -1)
        pick = last["entry"] + 1
        nxt = F.struct(
            F.element_at(s["exits"], pick).alias("entry"),
            (last["offset"] + F.element_at(s["starts"], pick)).alias("offset"),
        )
        return F.concat(acc, F.array(nxt))

    entries = exits.groupBy("file_id").agg(F.aggregate(steps, first, step).alias("entries"))
    entry_rows = entries.select("file_id", F.posexplode("entries").alias("chunk_no", "e")).select(
        "file_id", "chunk_no", F.col("e.entry").alias("entry"), F.col("e.offset").alias("offset")
    )
    placed = chunks.join(entry_rows, ["file_id", "chunk_no"], "inner")
    numbered = placed.mapInPandas(_pieces(dialect), PIECES_SCHEMA)

    # One group per record: a record inside one chunk is a single piece, a record that
    # runs over chunk ends is glued from its pieces in chunk order.
    return numbered.groupBy("file_id", "record_no").agg(
        F.aggregate(
            F.sort_array(F.collect_list(F.struct("chunk_no", "piece_no", "fields"))),
            F.array().cast("array<string>"),
            _glue,
        ).alias("fields")
    )
