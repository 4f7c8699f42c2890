"""Packing of documents into training sequences of several permitted lengths.

Variable-capacity best fit, longest pieces first. A piece goes into the open sequence with
the least room that still holds it. If none does, a new sequence is opened at the permitted
length that costs least per token it is likely to hold, judged by the pieces still to come.
In the end every sequence shrinks to the shortest permitted length that holds its contents.

Shards of about ``SHARD_PIECES`` pieces are packed independently, so no task grows with the
input. The waste at a shard's end is at most a few sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm.tokens import TEXTS_AT_ONCE, tokenizer_path, word_encoder
from riskmart.session import checkpoint
from riskmart.sources.tables import read_table

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
SHARD_PIECES = 50_000
#: The sequence length at which attention costs as much as the rest of a training step.
ATTENTION_PARITY = 16_384


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention."""
    return length + length * length / ATTENTION_PARITY


def best_fit(lengths: np.ndarray, permitted: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces given longest first: the sequence and offset of each, and sequence lengths."""
    permitted = sorted(permitted)
    ascending = -lengths
    after = np.concatenate([np.cumsum(lengths[::-1])[::-1], [0]])
    bins, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    room: list[tuple[int, int]] = []  # free tokens and number of each open sequence
    for i, n in enumerate(lengths.tolist()):
        at = bisect_left(room, (n, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:

            def per_token(size: int, i: int = i, n: int = n) -> float:
                gap = size - n
                fitting = after[max(i + 1, int(np.searchsorted(ascending, -gap)))]
                return sequence_cost(size) / (n + min(gap, fitting))

            free, number = min((s for s in permitted if s >= n), key=per_token), len(used)
            used.append(0)
        bins[i], offsets[i] = number, used[number]
        used[number] += n
        if free > n:
            insort(room, (free - n, number))
    return bins, offsets, np.array(permitted)[np.searchsorted(permitted, used)] if used else np.zeros(0, np.int64)


def _pack(permitted: Sequence[int]):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_tokens", "descending"), ("doc_id", "ascending"), ("row", "ascending"), ("piece_start", "ascending")])
        bins, offsets, sizes = best_fit(table["n_tokens"].to_numpy(), permitted)
        out = table.select(["doc_id", "piece_start", "n_tokens", "shard"])
        return out.append_column("sequence", pa.array(bins)).append_column("offset", pa.array(offsets)).append_column("sequence_length", pa.array(sizes[bins].astype(np.int64)))

    return run


def pack_sequences(lengths: DataFrame, permitted: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """Place documents, given as ``doc_id`` and ``n_tokens``, into sequences.

    A document longer than the longest permitted sequence is cut into full sequences and a
    rest. Returns one row per piece: ``doc_id``, ``piece_start`` (first token within the
    document), ``n_tokens``, ``shard`` and ``sequence`` (which together name the sequence),
    ``offset`` (first token within the sequence) and ``sequence_length``.

    Documents without tokens (null, zero or negative counts) take no room and have no row.
    Rows that repeat a ``doc_id``, or have none, are packed like any other.
    """
    longest = max(permitted)
    rows = checkpoint(
        lengths.where("n_tokens > 0")
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("n_tokens").cast("long").alias("total"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    pieces = rows.withColumn("piece_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(longest).cast("long"))))
    pieces = pieces.withColumn("n_tokens", F.least(F.lit(longest), F.col("total") - F.col("piece_start")))
    count = rows.agg(F.sum(F.ceil(F.col("total") / longest))).first()[0] or 0
    shards = -(-count // SHARD_PIECES) or 1
    placed = pieces.withColumn("shard", F.pmod(F.xxhash64("row", "piece_start"), F.lit(shards))).drop("total")
    return placed.groupBy("shard").applyInArrow(
        _pack(permitted), "doc_id long, piece_start long, n_tokens long, shard long, sequence long, offset long, sequence_length long"
    )


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every text, with one end token each; null texts have that alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                counts = [len(ids) // 4 + 1 for ids in encoder.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, n_tokens long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 8192 tokens."""
    return pack_sequences(token_counts(read_table(spark, data_dir, "documents"), tokenizer_path()))
