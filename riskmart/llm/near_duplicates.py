"""Near-duplicate documents by b-bit MinHash.

Every text becomes the set of its word shingles. ``HASHES`` minima are taken over that
set. Groups of ``ROWS`` whole minima form band keys, which bring candidates together.
Of each minimum only the low ``BITS`` bits are kept, one bit plane after another, so that
the share of equal minima of two documents is a few XORs and a bit count. Corrected for
chance collisions, it estimates their similarity, and pairs far below the threshold go no
further. The rest are confirmed on the full shingle sets.

Texts with the same shingle set are one node, so thousands of copies cost one row. A
bucket first compares its members with its smallest id only. Members that are then still
apart are compared among themselves, a bounded block at a time. The most similar partners
of each are confirmed first, which joins most of them; a last round confirms every
candidate between groups that are still apart. So a group of copies is not expanded into
all its pairs, and a link between groups is lost only by the chance that all bands miss it
(about 1 in 50 million at a similarity of 0.85, 1 in 300,000 at 0.8) or that its estimate is
far off (about 1 in 100,000).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm.components import connected_components
from riskmart.llm.words import WordHashes, shingle_set, split_words
from riskmart.session import checkpoint
from riskmart.sources.tables import read_table

HASHES, BITS, BANDS, ROWS = 256, 4, 24, 4
PLANES = HASHES // 64 * BITS
#: An estimate this far below the true similarity is over four standard deviations off.
MARGIN = 0.1
BLOCK = 1024
WANTED_BITS = 1 << 20
FIRST_PARTNERS = 4

_rng = np.random.default_rng(20270109)
_MULTIPLY = _rng.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_ADD = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingle hashes."""
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    room = np.empty((128, HASHES), np.uint32)  # small enough for the processor's cache
    for start in range(0, len(folded), len(room)):
        part = folded[start : start + len(room), None]
        values = np.multiply(part, _MULTIPLY, out=room[: len(part)])
        values += _ADD
        np.minimum(low, values.min(axis=0), out=low)
    return low


def pack(low: np.ndarray) -> np.ndarray:
    """The low bits of all minima, one plane of 64-bit words per bit."""
    mixed = low ^ (low >> np.uint32(15))
    bits = (mixed >> np.arange(BITS, dtype=np.uint32)[:, None]).astype(np.uint8) & 1
    return np.packbits(bits, axis=1).view(np.int64).ravel()


def band_keys(low: np.ndarray) -> np.ndarray:
    rows = low[: BANDS * ROWS].reshape(BANDS, ROWS)
    return np.array([xxhash.xxh3_64_intdigest(r.tobytes(), seed=i) for i, r in enumerate(rows)], np.uint64).view(np.int64)


def estimated_similarity(equal_share):
    """Similarity from the share of equal low bits, which also agree by chance."""
    chance = 0.5**BITS
    return (equal_share - chance) / (1 - chance)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            ids, sizes, keys, planes, bands = [], [], [], [], []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                found = shingle_set(known.of(split_words(text.as_py())), width)
                ids.append(doc_id.as_py())
                sizes.append(len(found))
                if not len(found):
                    keys.append(None), planes.append(None), bands.append(None)
                    continue
                low = minima(found)
                keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                planes.append(pack(low))
                bands.append(band_keys(low))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(planes, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "planes", "bands"],
            )

    return run


def _sets(width: int, wanted: np.ndarray):
    """The shingle sets of documents whose place in the bitmap ``wanted`` is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            chosen = batch.filter(pa.array(wanted[batch.column(2).to_numpy()]))
            for start in range(0, len(chosen), 256):
                part = chosen.slice(start, 256)
                found = [shingle_set(known.of(split_words(t.as_py())), width).view(np.int64) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    return run


def _closest(percent: int, partners: int | None):
    """Within one block pair of a bucket: the most similar partners in other components.

    Members of the largest component are only partners, since each pair has another side.
    """
    least = percent / 100 - MARGIN

    def run(table: pa.Table) -> pa.Table:
        ids, group = table["id"].to_numpy(), table["component"].to_numpy()
        size, side = table["n_shingles"].to_numpy(), table["side"].to_numpy()
        planes = _matrix(table["planes"]).reshape(len(ids), BITS, -1)
        bands = _matrix(table["bands"])
        here = table["band"][0].as_py()
        values, counts = np.unique(group, return_counts=True)
        opposite = {0: np.arange(len(ids)), 1: np.flatnonzero(side == 2), 2: np.flatnonzero(side == 1)}
        out = []
        for i in np.flatnonzero(group != values[counts.argmax()]):
            others = opposite[side[i]]
            others = others[group[others] != group[i]]
            small, large = np.minimum(size[others], size[i]), np.maximum(size[others], size[i])
            others = others[100 * small >= percent * large]
            differ = np.bitwise_or.reduce(planes[others] ^ planes[i], axis=1)
            likely = estimated_similarity(1 - np.bitwise_count(differ).sum(axis=1) / HASHES)
            others, likely = others[likely >= least], likely[likely >= least]
            shared = bands[others] == bands[i]  # a pair counts in the first bucket that it shares
            first = bands[i][shared.argmax(axis=1)] == here
            best = others[first][np.argsort(-likely[first], kind="stable")[:partners]]
            out += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in best]
        a, b = zip(*out, strict=True) if out else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest doc_id reachable over links) and ``kept`` (whether it is the
    document's own). Other columns of ``docs`` are ignored.

    Null and blank texts have an empty set, link with nothing and are kept. A text shorter
    than a shingle is one shingle. Rows that repeat a ``doc_id`` are judged by the text of
    each. A null ``doc_id`` links with nothing; its ``component_id`` is null and it is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = checkpoint(
        texts.mapInArrow(_signatures(width), "doc_id long, n_shingles long, set_key binary, planes array<long>, bands array<long>")
    )
    linkable = marks.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    first = checkpoint(linkable.groupBy("set_key").agg(F.min("doc_id").alias("id")))
    nodes = checkpoint(
        linkable.join(first, "set_key").where("doc_id = id").dropDuplicates(["set_key"])
        .select("id", "n_shingles", "planes", "bands")
    )
    members = nodes.select("id", F.explode("bands").alias("band"))
    lowest = members.groupBy("band").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    # The smallest id of a bucket is compared with all others here, so later comparisons do without it.
    buckets = checkpoint(members.join(lowest, "band").where("a < id"))
    pairs = buckets.select("a", F.col("id").alias("b")).distinct()
    tried = checkpoint(_promising(pairs, nodes, percent))
    groups = connected_components(_confirmed(tried, texts, width, percent))
    for partners in (FIRST_PARTNERS, None):
        found = checkpoint(_apart(nodes, buckets, groups, percent, partners).distinct().join(tried, ["a", "b"], "left_anti"))
        tried = tried.unionByName(found)
        links = checkpoint(_confirmed(found, texts, width, percent))
        if not links.isEmpty():
            groups = connected_components(links.unionByName(groups.select(F.col("component").alias("a"), F.col("id").alias("b"))))
    return (
        marks.select("doc_id", "n_shingles", "set_key")
        .join(first, "set_key", "left").join(groups, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )


def _promising(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes allow the similarity and whose signatures suggest it."""
    side = nodes.select("id", "n_shingles", "planes")
    both = (
        pairs.join(side.toDF("a", "size_a", "planes_a"), "a").join(side.toDF("b", "size_b", "planes_b"), "b")
        .where(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    )
    words = HASHES // 64
    differ = F.lit(0)
    for w in range(words):
        plane = F.lit(0).cast("long")
        for bit in range(BITS):
            at = bit * words + w
            plane = plane.bitwiseOR(F.col("planes_a")[at].bitwiseXOR(F.col("planes_b")[at]))
        differ = differ + F.bit_count(plane)
    return both.where(estimated_similarity(1 - differ / HASHES) >= percent / 100 - MARGIN).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(WANTED_BITS)).cast("int")
    # Bits of at most WANTED_BITS places keep most other texts out of the shuffle, whatever the input's size.
    ends = pairs.select(F.col("a").alias("doc_id")).distinct().union(pairs.select("b").distinct())
    places = ends.select(place.alias("place")).distinct().toArrow()
    wanted = np.zeros(WANTED_BITS, bool)
    wanted[places["place"].to_numpy()] = True
    sets = texts.where("doc_id IS NOT NULL").withColumn("place", place).mapInArrow(_sets(width, wanted), "id long, shingles array<long>")
    sets = checkpoint(sets)
    both = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def _apart(nodes: DataFrame, buckets: DataFrame, groups: DataFrame, percent: int, partners: int | None) -> DataFrame:
    """Candidate pairs between different components that share a bucket.

    A bucket is cut into blocks of about ``BLOCK`` members, and each pair of blocks is one
    group, so a group has at most about two blocks however large the bucket is.
    """
    members = buckets.select("band", "id").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = (
        members.groupBy("band").agg(F.min("component").alias("c0"), F.max("component").alias("c1"), F.count("*").alias("n"))
        .where("c0 != c1").select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    placed = members.join(split, "band").join(nodes, "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    tile = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda o: F.struct(
            F.least("block", o).alias("i"), F.greatest("block", o).alias("j"),
            F.when(o == F.col("block"), 0).when(o > F.col("block"), 1).otherwise(2).alias("side"),
        ),
    )
    tiles = placed.withColumn("tile", F.explode(tile)).select("band", "tile.*", "id", "component", "n_shingles", "planes", "bands")
    return tiles.groupBy("band", "i", "j").applyInArrow(_closest(percent, partners), "a long, b long")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by three-word shingles at 85 percent."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)
