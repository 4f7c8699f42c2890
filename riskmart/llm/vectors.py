"""Near-duplicate vectors by a forest of random-projection trees.

The trees are fitted on a bounded sample: every node splits at the median of its points
along a random direction. All vectors then run down all trees. One that falls close to a
split goes both ways, so that neighbours on either side still meet. Where a split would send
most points both ways, as within a group of near copies, the node stays a leaf. Vectors of
each length have trees of their own.

Vectors of one leaf are compared in blocks of bounded size, and links found in any tree are
united to components. The links of a vector are then counted within its component, again
block by block, which counts every link once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm.components import connected_components
from riskmart.session import checkpoint
from riskmart.sources.tables import read_table

TREES = 4
SAMPLE = 20_000
LEAF = 1024
#: How far from a split, in standard deviations along its direction, a vector goes both ways.
OVERLAP = 0.3
MOST_OVERLAP = 0.5
BLOCK = 1024

Node = tuple  # (direction, low, high, left, right), or a leaf's number


def fit_tree(points: np.ndarray, rng: np.random.Generator, leaf: int, numbers: list[int]) -> Node | int:
    """Split points until they fit a leaf or cannot be told apart. ``numbers`` counts the leaves."""
    if len(points) > leaf:
        direction = rng.standard_normal(points.shape[1])
        direction /= np.linalg.norm(direction)
        along = points @ direction
        middle, margin = np.median(along), OVERLAP * along.std()
        left, right = along <= middle + margin, along >= middle - margin
        if (left & right).mean() <= MOST_OVERLAP:
            return (direction, middle - margin, middle + margin, fit_tree(points[left], rng, leaf, numbers), fit_tree(points[right], rng, leaf, numbers))
    numbers.append(len(numbers))
    return numbers[-1]


def leaves_of(tree: Node | int, points: np.ndarray, rows: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each leaf with the rows that reach it."""
    if isinstance(tree, int):
        return [(tree, rows)]
    direction, low, high, left, right = tree
    along = points[rows] @ direction
    return leaves_of(left, points, rows[along <= high]) + leaves_of(right, points, rows[along >= low])


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _by_length(column: pa.Array) -> list[tuple[int, np.ndarray]]:
    """Each length of vectors with the rows that have it."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    return [(int(n), np.flatnonzero(lengths == n)) for n in np.unique(lengths)]


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the embedding as doubles of length 1, where there is a direction.

    Null and zero vectors and those with null or non-finite components are left out.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, c: a + c * c))
    usable = table.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")).where(F.col("x").isNotNull() & (F.size("x") > 0)).where(finite)
    return usable.withColumn("norm", norm).where("norm > 0").select("vec_id", F.transform("x", lambda c: c / F.col("norm")).alias("x"))


def _tiled(rows: DataFrame, key: str, ids: str) -> DataFrame:
    """Give each row its places in block pairs (``i``, ``j``) of its key; ``side`` is the block it comes from."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = rows.join(sizes, key).withColumn("side", F.pmod(F.xxhash64(ids), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return placed.withColumn("o", other).withColumn("i", F.least("side", "o")).withColumn("j", F.greatest("side", "o")).drop("o", "blocks")


def _joined(cosine: float):
    """Links that connect what is similar within a block pair: a member and the smallest id it reaches."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, x = table["vec_id"].to_numpy(), _unit(table["x"])
        linked = x @ x.T >= cosine
        np.fill_diagonal(linked, True)
        label, before = np.arange(len(ids)), None
        while before is None or (label != before).any():
            before = label
            label = np.array([label[row].min() for row in linked])
            label = label[label]
        moved = label != np.arange(len(ids))
        return pa.table({"a": ids[label[moved]], "b": ids[moved]})

    return run


def _counted(cosine: float):
    """How many links each member of a block pair has to the other block, or to its own."""

    def run(table: pa.Table) -> pa.Table:
        ids, side, x = table["vec_id"].to_numpy(), table["side"].to_numpy(), _unit(table["x"])
        first, second = side == table["i"][0].as_py(), side == table["j"][0].as_py()
        linked = x[first] @ x[second].T >= cosine
        if table["i"][0] == table["j"][0]:
            np.fill_diagonal(linked, False)
            return pa.table({"vec_id": ids, "n": linked.sum(axis=1).astype(np.int64)})
        return pa.table({"vec_id": np.concatenate([ids[first], ids[second]]), "n": np.concatenate([linked.sum(axis=1), linked.sum(axis=0)]).astype(np.int64)})

    return run


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.95, trees: int = TREES, sample: int = SAMPLE) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Takes ``vec_id`` and ``embedding``, and returns for each row ``vec_id``, ``n_links`` (how
    many others it is linked with), ``component_id`` (smallest vec_id reachable over links)
    and ``kept`` (whether that is its own). Vectors that are null, zero or hold null or
    non-finite components link with nothing and are kept. Vectors of different lengths are not
    comparable and never linked. Rows that repeat a ``vec_id`` count as one vector, the first in
    order of its components.
    """
    usable = usable_vectors(table).groupBy("vec_id").agg(F.min("x").alias("x"))
    usable = checkpoint(usable)
    share = min(1.0, sample / max(1, usable.count()))
    seen = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("x").toArrow()
    rng, forests = np.random.default_rng(0), {}
    for length, rows in _by_length(seen["x"].combine_chunks()):
        points = _unit(seen["x"].take(pa.array(rows)))
        forests[length] = [fit_tree(points, rng, max(2, int(LEAF * share)), []) for _ in range(trees)]

    def place(batches):
        for batch in batches:
            for length, alike in _by_length(batch.column(1)):
                x = _unit(batch.column(1).take(pa.array(alike)))
                # A length too rare for the sample is one leaf.
                for number, tree in enumerate(forests.get(length, [0])):
                    for leaf, rows in leaves_of(tree, x, np.arange(len(x))):
                        part = batch.take(pa.array(alike[rows]))
                        key = (length * trees + number) << 32 | leaf
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), key)), *part.columns], ["leaf", "vec_id", "x"])

    placed = usable.mapInArrow(place, "leaf long, vec_id long, x array<double>")
    links = _tiled(checkpoint(placed), "leaf", "vec_id").groupBy("leaf", "i", "j").applyInArrow(_joined(cosine), "a long, b long")
    components = connected_components(links)
    roots = components.select(F.col("component").alias("id"), "component").distinct()
    members = components.unionByName(roots).withColumnRenamed("id", "vec_id")
    tiles = _tiled(members.join(usable, "vec_id"), "component", "vec_id")
    counts = tiles.groupBy("component", "i", "j").applyInArrow(_counted(cosine), "vec_id long, n long")
    counts = counts.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return (
        table.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(counts, "vec_id", "left").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)))
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
