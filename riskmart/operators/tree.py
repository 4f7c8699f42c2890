"""Resolving catalogue lines to the top of their classification tree.

Parent links (``father_pk`` -> ``pk``) are followed with pointer jumping: every node
keeps a pointer and a distance, and each round replaces the pointer by the pointer's
pointer, doubling the distance covered. A chain of any length resolves in about
log2(depth) rounds, each round one join of the still-open nodes against the node table,
so no chain is walked row by row and no group is gathered in one task. Nodes still open
after the distance exceeds the node count lie on, or lead into, a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions import is_missing
from riskmart.operators.quality import keep_first
from riskmart.session import checkpoint

ROOT, DANGLING, OPEN = "root", "dangling", "open"


def resolve_roots(rows: DataFrame, pk: str = "pk", parent: str = "father_pk", order_col: str = "line_no") -> DataFrame:
    """One row per input row: its order column, pk, Root_pk, Depth and Dangling.

    The parent of a row is the row whose ``pk`` equals its ``parent`` (the smallest
    ``order_col`` when several share that pk). A chain ends at a missing parent, or at a
    parent pk no row has (Dangling). Rows whose chain revisits a row get null Root_pk and
    Depth and Dangling false.
    """
    # Nodes: one canonical row per pk.
    nodes = keep_first(rows.select(order_col, pk, parent).where(F.col(pk).isNotNull()), [pk], order_col).select(
        F.col(pk).alias("node"), F.when(~is_missing(F.col(parent)), F.col(parent)).alias("up")
    )
    node_ids = nodes.select(F.col("node").alias("__n"))
    with_target = nodes.join(node_ids, F.col("up") == F.col("__n"), "left")
    state = checkpoint(
        with_target.select(
            "node",
            F.when(F.col("up").isNull(), F.col("node")).when(F.col("__n").isNull(), F.col("node")).otherwise(F.col("up")).alias("ptr"),
            F.when(F.col("up").isNull() | F.col("__n").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
            F.when(F.col("up").isNull(), F.lit(ROOT)).when(F.col("__n").isNull(), F.lit(DANGLING)).otherwise(F.lit(OPEN)).alias("state"),
        )
    )
    node_count = state.count()
    covered = 1
    while covered <= node_count:
        if state.where(F.col("state") == OPEN).isEmpty():
            break
        hop = state.select(
            F.col("node").alias("__h_node"), F.col("ptr").alias("__h_ptr"), F.col("dist").alias("__h_dist"), F.col("state").alias("__h_state")
        )
        open_rows = state.where(F.col("state") == OPEN).join(hop, F.col("ptr") == F.col("__h_node"), "left")
        advanced = open_rows.select(
            "node",
            F.col("__h_ptr").alias("ptr"),
            (F.col("dist") + F.col("__h_dist")).alias("dist"),
            F.col("__h_state").alias("state"),
        )
        state = checkpoint(state.where(F.col("state") != OPEN).unionByName(advanced))
        covered *= 2
    resolved = state.select(
        F.col("node").alias("__r_node"),
        F.when(F.col("state") != OPEN, F.col("ptr")).alias("__r_root"),
        F.when(F.col("state") != OPEN, F.col("dist")).alias("__r_dist"),
        (F.col("state") == DANGLING).alias("__r_dangling"),
    )
    # Each row takes one step to its parent node, then that node's answer.
    start = rows.select(order_col, pk, F.when(~is_missing(F.col(parent)), F.col(parent)).alias("__up"))
    joined = start.join(resolved, F.col("__up") == F.col("__r_node"), "left")
    no_parent = F.col("__up").isNull()
    missing_parent = F.col("__up").isNotNull() & F.col("__r_node").isNull()
    return joined.select(
        order_col,
        pk,
        F.when(no_parent | missing_parent, F.col(pk)).otherwise(F.col("__r_root")).alias("Root_pk"),
        F.when(no_parent | missing_parent, F.lit(0))
        .otherwise(F.col("__r_dist") + 1)
        .cast("int")
        .alias("Depth"),
        F.when(no_parent, F.lit(False))
        .when(missing_parent, F.lit(True))
        .otherwise(F.coalesce(F.col("__r_dangling"), F.lit(False)))
        .alias("Dangling"),
    )


def totals_below(nodes: DataFrame, measures: list[str]) -> DataFrame:
    """Sums of ``measures`` over everything below each node: columns ``node`` and ``measures``.

    ``nodes`` has one row per ``node`` with its parent ``up`` (null at a top) and its own
    measures. An ``up`` that no node has counts as null. The nodes of a loop are below each
    other and themselves, and each counts once.
    """
    known = nodes.select(F.col("node").alias("__n"))
    tree = checkpoint(nodes.join(known, F.col("up") == F.col("__n"), "left").select("node", F.col("__n").alias("up"), *measures))
    sums, open_nodes = _sums_with_own(tree, measures)
    if open_nodes is None:
        return _without_own(sums, tree, measures)
    # Whatever still has an ancestor after more steps than there are nodes has reached a loop.
    loops = _loop_names(tree.join(open_nodes.select(F.col("up").alias("node")).distinct(), "node", "left_semi"))
    cut = tree.join(loops, "node", "left").withColumn("up", F.when(F.col("loop").isNull(), F.col("up"))).drop("loop")
    sums, _ = _sums_with_own(checkpoint(cut), measures)
    whole = sums.join(loops, "node").groupBy("loop").agg(*[F.sum(m).alias(m) for m in measures])
    outside = _without_own(sums, tree, measures).join(loops, "node", "left_anti")
    return outside.unionByName(loops.join(whole, "loop").select("node", *measures))


def _without_own(sums: DataFrame, tree: DataFrame, measures: list[str]) -> DataFrame:
    own = tree.select("node", *[F.col(m).alias(f"__{m}") for m in measures])
    return sums.join(own, "node").select("node", *[(F.col(m) - F.col(f"__{m}")).alias(m) for m in measures])


def _sums_with_own(tree: DataFrame, measures: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """Sums over each node and all below it, and the nodes left open because of loops.

    Each round doubles the distance that the sums cover: a node adds the sums of the nodes
    that point at it, then points at its pointer's pointer.
    """
    state, covered, count = tree, 1, tree.count()
    while not state.where("up IS NOT NULL").isEmpty():
        if covered > count:
            return state.select("node", *measures), state.where("up IS NOT NULL")
        given = state.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(*[F.sum(m).alias(f"__{m}") for m in measures])
        further = state.where("up IS NOT NULL").select(F.col("node").alias("up"), F.col("up").alias("__up"))
        added = [(F.col(m) + F.coalesce(f"__{m}", F.lit(0))).alias(m) for m in measures]
        state = checkpoint(state.join(given, "node", "left").join(further, "up", "left").select("node", F.col("__up").alias("up"), *added))
        covered *= 2
    return state.select("node", *measures), None


def _loop_names(members: DataFrame) -> DataFrame:
    """The smallest node of the loop that each node of ``members`` lies on, as ``loop``."""
    state, covered, count = members.select("node", "up", F.least("node", "up").alias("loop")), 1, members.count()
    while covered <= count:
        further = state.select(F.col("node").alias("up"), F.col("up").alias("__up"), F.col("loop").alias("__loop"))
        state = checkpoint(state.join(further, "up").select("node", F.col("__up").alias("up"), F.least("loop", "__loop").alias("loop")))
        covered *= 2
    return state.select("node", "loop")
