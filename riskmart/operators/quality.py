"""Key audits and deduplication of the raw sources.

Codes are compared exactly. Every missing code (null, '', 'NULL', 'NaN') is one key value
that matches only itself; internally it is carried as '' (see ``missing_key``) so joins
and groupings stay plain equi-operations, and it is reported as null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions import missing_key

KEY = "__rm_key"

# The three raw sources: name, code column and name column.
SOURCE_KEYS = {
    "languoids": ("id", "name"),
    "language_records": ("glottocode", "Name"),
    "geo_points": ("glottocode", "name"),
}


def with_key(df: DataFrame, code_col: str) -> DataFrame:
    """Add the internal key column for ``code_col``."""
    return df.withColumn(KEY, missing_key(F.col(code_col)))


def reported_key(c: Column | str = KEY) -> Column:
    """The key as reported: null for the missing code."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != "", c)


def keep_first(df: DataFrame, keys: list[str], order_col: str = "line_no") -> DataFrame:
    """Keep, per key, the row with the smallest ``order_col``.

    A ranking window limited to the first row: Spark applies the limit on each map
    partition before the shuffle (WindowGroupLimit), so a hot key sends at most one row
    per partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return df.withColumn("__rm_rn", F.row_number().over(w)).where("__rm_rn = 1").drop("__rm_rn")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts (partial aggregation
    keeps a hot key cheap)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("Occurrences")).where("Occurrences > 1")


def assert_unique(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Pass ``df`` through, stopping the query with an error if ``keys`` repeat.

    Used on the lookup side of a many-to-one merge. The count runs over a window on the
    keys, which reuses the partitioning and ordering a preceding dedupe already produced.
    """
    w = Window.partitionBy(*keys)
    guard = F.when(
        F.count(F.lit(1)).over(w) > 1,
        F.raise_error(F.lit(f"merge lookup side repeats a key: {what}")),
    ).otherwise(F.lit(True))
    return df.withColumn("__rm_unique", guard).where("__rm_unique").drop("__rm_unique")


def kept_source(df: DataFrame, code_col: str, order_col: str = "line_no", missing: str = "key") -> DataFrame:
    """Key a raw source by its code and keep the first line per code.

    ``missing="key"`` treats every missing code as one key value (its first line is
    kept); ``missing="drop"`` leaves rows without a code out, for callers that
    quarantine them with ``missing_code_rows`` instead.
    """
    keyed = with_key(df, code_col)
    if missing == "drop":
        keyed = keyed.where(F.col(KEY) != "")
    elif missing != "key":
        raise ValueError(f"missing must be 'key' or 'drop', not {missing!r}")
    return keep_first(keyed, [KEY], order_col)


def missing_code_rows(df: DataFrame, code_col: str) -> DataFrame:
    """The rows of a raw source whose code is missing (null, '', 'NULL' or 'NaN')."""
    return df.where(missing_key(F.col(code_col)) == "")


def orphans(child_kept: DataFrame, parent_kept: DataFrame) -> DataFrame:
    """Kept child rows whose key no kept parent row has (missing matches missing)."""
    return child_kept.join(parent_kept.select(KEY), KEY, "left_anti")


def approx_distinct(code_col: str, lg_config_k: int = 16) -> Column:
    """HyperLogLog sketch estimate of the distinct non-missing codes.

    Uses the mergeable DataSketches HLL aggregate; with 2^16 buckets its relative
    standard error is about 0.4%, so a 2% error bound lies five deviations away. The
    sketch is a fixed 32 KB per partition, whatever the data size.
    """
    c = F.col(code_col)
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(missing_key(c) != "", c), lg_config_k))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
