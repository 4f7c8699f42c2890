"""Exact top-k search by inner product, with MaxScore.

Every signed dimension is a term. Within a shard, a term's posting list holds the vectors
whose component goes beyond the shard's median in the term's direction. What any vector adds
without being in the list is at most the product at the median, so each list has an upper
bound for those in it and one for the rest.

A query sorts its terms by how much being in the list can add. Those at the low end, whose
bounds together cannot lift a vector over the query's current k-th best score, are
non-essential. Vectors found in no essential list are skipped unseen. The others are scored
term by term, heaviest first, and dropped once the bounds of what is left cannot make up for
what they lack. Each shard returns its k best, and the shards' lists are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.session import checkpoint
from riskmart.sources.tables import read_table

SCALE = 1024
SHARD = 8192
QUERY_BLOCK = 1024
_TERMS_AT_ONCE = 8


class Shard:
    """Posting lists and score bounds of one block of integer vectors, ordered by id."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.x = ids[order], np.ascontiguousarray(x[order].T)
        self.low, self.high = self.x.min(axis=1), self.x.max(axis=1)
        self.middle = np.median(self.x, axis=1).astype(np.int64)
        self.above = [np.flatnonzero(d > m) for d, m in zip(self.x, self.middle, strict=True)]
        self.below = [np.flatnonzero(d < m) for d, m in zip(self.x, self.middle, strict=True)]

    def search(self, query: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best, ties to the smaller id."""
        rest = query * self.middle
        gain = np.where(query > 0, query * self.high, query * self.low) - rest
        terms = np.argsort(-gain, kind="stable")
        bounds = np.concatenate([np.cumsum(gain[terms][::-1])[::-1], [0]])
        likely = self.above[terms[0]] if query[terms[0]] > 0 else self.below[terms[0]]
        first = likely[: 4 * k + 1] if len(likely) > k else np.arange(min(len(self.ids), k + 1))
        first = first[self.ids[first] != own_id]
        scores = query @ self.x[:, first]
        found = np.zeros(len(self.ids), bool)
        if len(scores) >= k:
            least = np.partition(scores, -k)[-k]
            # Essential terms come first: a vector in none of them scores at most the bound of the others.
            essential = int(np.searchsorted(-bounds, -(least - rest.sum()), side="right"))
        else:  # no threshold yet, so every vector may be among the best
            least, essential = np.iinfo(np.int64).min, len(terms) + 1
        if essential > len(terms):
            found[:] = True
        for t in terms[:essential]:
            found[self.above[t] if query[t] > 0 else self.below[t]] = True
        rows = np.flatnonzero(found & (self.ids != own_id))
        partial = np.full(len(rows), rest.sum())
        for start in range(0, len(terms), _TERMS_AT_ONCE):
            now = terms[start : start + _TERMS_AT_ONCE]
            partial = partial + query[now] @ (self.x[np.ix_(now, rows)] - self.middle[now, None])
            left = bounds[min(start + _TERMS_AT_ONCE, len(terms))]
            if len(partial) > k:
                if start == 0:  # the leaders so far set a better threshold
                    leaders = rows[np.argpartition(-partial, k)[:k]]
                    least = max(least, (query @ self.x[:, leaders]).min())
                alive = partial + left >= least
                rows, partial = rows[alive], partial[alive]
        best = np.lexsort((self.ids[rows], -partial))[:k]
        return self.ids[rows[best]], partial[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0, np.int64)]}
        if len(vectors) and len(queries):
            shard = Shard(vectors["vec_id"].to_numpy(), _matrix(vectors["x"]))
            for query_id, query in zip(queries["vec_id"].to_numpy(), _matrix(queries["x"]), strict=True):
                ids, scores = shard.search(query, k, query_id)
                out["query_id"].append(np.full(len(ids), query_id))
                out["vec_id"].append(ids)
                out["score"].append(scores)
        return pa.table({name: np.concatenate(parts).astype(np.int64) for name, parts in out.items()})

    return run


def integer_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``x``: every component as floor(scale * value).

    Leaves out vectors that are null or empty or hold null or non-finite components.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = table.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")).where(F.col("vec_id").isNotNull() & F.col("x").isNotNull() & (F.size("x") > 0))
    return usable.where(finite).select("vec_id", F.transform("x", lambda c: F.floor(c * scale).cast("long")).alias("x"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the highest inner product for each query, without the query's own id.

    Both tables have ``vec_id`` and ``x``, integers. A query is compared with the vectors of its
    own length. Every block of queries meets every shard of vectors, each of bounded size. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller vec_id. A query has fewer rows if there
    are fewer vectors. Rows that repeat a ``vec_id`` are vectors of their own; of queries that
    repeat one, the smallest ``x`` counts.
    """
    shards, blocks = -(-vectors.count() // SHARD) or 1, -(-queries.count() // QUERY_BLOCK) or 1
    placed = vectors.select("vec_id", "x", F.size("x").alias("length")).withColumn("shard", F.pmod(F.xxhash64("vec_id", "x"), F.lit(shards)))
    placed = placed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    asked = queries.groupBy("vec_id").agg(F.min("x").alias("x")).withColumn("length", F.size("x")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = placed.groupBy("length", "shard", "block").cogroup(asked.groupBy("length", "shard", "block")).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches for every hundredth embedding among all others."""
    vectors = checkpoint(integer_vectors(read_table(spark, data_dir, "embeddings")))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
