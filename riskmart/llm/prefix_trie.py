"""What conversations share from their start: a trie of turns.

A conversation's path is the row of its turns' digests. Sorted by path, conversations with a
common start are neighbours. Each task turns blocks of neighbours into a tree of balanced
parentheses and reads sizes, leaves and savings of all subtrees off cumulative arrays.

A block's first and last paths may go on in other blocks. Their nodes, its spines, are not
finished there: the block passes them on as two paths that carry what it counted below them.
Spines are sorted and put into blocks again until a single block is left, which
finishes all of them. A level has two rows for every block of the level before.

Equal conversations are strung together where they lie, so a group of copies of any size
leaves only a few rows per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm.parentheses import ParenthesisTree
from riskmart.session import checkpoint, fresh_dir

#: Turns in a block, which bounds a task's memory. A block has a few paths at least, however long.
BLOCK_TURNS = 250_000
BLOCK_PATHS = 8
#: Equal conversations that are strung together in one row.
RUN = 50_000
_NONE = np.iinfo(np.int64).max
_DIGEST = 16
#: What a path carries for the root and each of its turns. Members, children, leaves and savings
#: are those of finished subtrees; ``first`` is the smallest member, ``ending`` the smallest that ends there.
_CARRIED = {"members": 0, "first": _NONE, "ending": _NONE, "children": 0, "leaves": 0, "saved": 0}
_NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "end_id"]
_LONGS = pa.list_(pa.int64())
_OUT = pa.schema(
    [(name, pa.int64()) for name in _NODE] + [("node", pa.binary()), ("parent", pa.binary()), ("path", pa.binary()), ("sizes", _LONGS)] + [(name, _LONGS) for name in _CARRIED]
)
_OUT_DDL = ", ".join(f"{f.name} " + {pa.int64(): "long", pa.binary(): "binary"}.get(f.type, "array<long>") for f in _OUT)


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` and the turns' ``sizes``, one row per conversation."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    # The role's length keeps ("ab", "c") and ("a", "bc") apart.
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
    grouped = rows.unionByName(ids, allowMissingColumns=True).where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return grouped.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.size").alias("sizes"))


def _strung(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal paths: how many there are, the first id, and all ids as text."""
    names, path, sizes, ids = ["path", "sizes", "n", "first", "ids"], None, None, []

    def rows(found):
        columns = list(zip(*found))
        types = [pa.binary(), _LONGS, pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        done = []
        for conv_id, key, size in zip(*(column.to_pylist() for column in batch.columns)):
            if ids and (key != path or len(ids) >= RUN):
                done.append((path, sizes, len(ids), ids[0], ",".join(map(str, ids))))
                ids = []
            path, sizes = key, size
            ids.append(conv_id)
        if done:
            yield rows(done)
    if ids:
        yield rows([(path, sizes, len(ids), ids[0], ",".join(map(str, ids)))])


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of all ids of equal conversations, from runs in order."""
    path, first, digest = None, None, None
    for batch in batches:
        done = []
        for key, start, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == path:
                digest.update(b"," + ids.encode())
                continue
            if path is not None:
                done.append((first, digest.hexdigest()))
            path, first, digest = key, start, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["end_id", "ends_sha256"])
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([digest.hexdigest()])], ["end_id", "ends_sha256"])


def _rows(**columns) -> pa.RecordBatch:
    """A batch of the given columns, the others null."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _OUT], schema=_OUT)


def _block(table: pa.Table, merging: bool, last: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes of a block of sorted paths, and its spines unless it is the ``last`` one."""
    paths = table["path"].to_pylist()
    turns = np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2)
    lengths = np.array([len(p) // _DIGEST for p in paths])
    starts = np.concatenate([[0], np.cumsum(lengths)])
    row = np.repeat(np.arange(len(paths)), lengths)
    at = np.arange(len(turns)) - starts[row]

    # A turn is a new node from the first one on that differs from the path before.
    above = starts[row - 1] + at
    alike = (row > 0) & (at < lengths[row - 1])
    alike[alike] = (turns[alike] == turns[above[alike]]).all(axis=1)
    differing = np.concatenate([[0], np.cumsum(~alike)])
    new = differing[1:] > differing[starts[row]]
    # Any other turn shares the node that was the latest at its depth.
    order, step = np.lexsort((row, at)), len(turns) + 1
    node = np.empty(len(turns), np.int64)
    node[order] = np.maximum.accumulate((np.where(new, np.cumsum(new), 0) + at * step)[order]) - at[order] * step
    before = np.concatenate([[0], node[:-1]]) if len(node) else node
    parent = np.concatenate([[-1], np.where(at == 0, 0, before)[new]])
    depth = np.concatenate([[0], at[new] + 1])
    size = np.zeros(len(depth), np.int64)
    size[node] = table["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False)

    # Places of the carried arrays: each path's root, then its turns.
    place = np.zeros(len(turns) + len(paths), np.int64)
    place[np.arange(len(turns)) + row + 1] = node
    own = {name: np.full(len(depth), empty, np.int64) for name, empty in _CARRIED.items()}
    if merging:
        given = {name: table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in _CARRIED}
    else:
        place = place[starts[1:] + np.arange(len(paths))]
        first = table["first"].to_numpy()
        given = {"members": table["n"].to_numpy(), "first": first, "ending": first}
    for name, values in given.items():
        (np.minimum if _CARRIED[name] else np.add).at(own[name], place, values)

    tree = ParenthesisTree(depth)
    members, first = tree.subtree_sums(own["members"]), own["first"].copy()
    by_depth = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[by_depth], np.arange(1, depth.max() + 2))
    for d in range(len(bounds) - 2, -1, -1):
        level = by_depth[bounds[d] : bounds[d + 1]]
        np.minimum.at(first, parent[level], first[level])
    children = own["children"] + np.bincount(parent[1:], minlength=len(depth))
    leaves = tree.leaves() - tree.subtree_sums(tree.is_leaf() & (own["children"] > 0)) + tree.subtree_sums(own["leaves"])
    saved = tree.subtree_sums((members - 1) * size + own["saved"])

    open_ = np.zeros(len(depth), bool)
    spines = [] if last else [node[: lengths[0]], node[starts[-2] :]]
    for spine in spines:
        open_[spine] = open_[0] = True
    named: dict[int, bytes] = {}
    digests = turns[new]
    for k in range(len(depth)) if merging else np.flatnonzero(open_):
        named[k] = hashlib.md5(named[parent[k]] + digests[k - 1].tobytes()).digest() if k else b"root"

    done = np.flatnonzero(~open_)
    if len(done):
        waits = (parent[done] >= 0) & open_[parent[done]]
        yield _rows(
            conv_id=first[done], depth=depth[done], n_convs=members[done], n_children=children[done], n_leaves=leaves[done], saved_tokens=saved[done],
            parent_conv_id=pa.array(first[parent[done]], mask=waits | (parent[done] < 0)),
            end_id=pa.array(own["ending"][done], mask=own["ending"][done] == _NONE),
            node=[named.get(k) for k in done],
            parent=[named[parent[k]] if w else None for k, w in zip(done, waits)],
        )
        top = done[waits]
        for name, values in (("members", members), ("first", first), ("children", np.ones_like(depth)), ("leaves", leaves), ("saved", saved)):
            (np.minimum if _CARRIED[name] else np.add).at(own[name], parent[top], values[top])
    for number, spine in enumerate(spines):
        if number and np.isin(spine, spines[0]).all():
            continue  # The last path adds no node to the first.
        nodes = np.concatenate([[0], spine]).astype(np.int64)
        told = np.isin(nodes, [0, *spines[0]]) if number else np.zeros(len(nodes), bool)
        carried = {name: [np.where(told, empty, own[name][nodes])] for name, empty in _CARRIED.items()}
        yield _rows(path=[paths[-number]], sizes=[size[spine]], **carried)


def _blocks(merging: bool, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, turns = [], 0, 0
        for batch in batches:
            held.append(batch)
            rows, turns = rows + len(batch), turns + len(batch["sizes"].flatten())
            if turns >= BLOCK_TURNS and rows >= BLOCK_PATHS and not last:
                yield from _block(pa.Table.from_batches(held), merging, last)
                held, rows, turns = [], 0, 0
        if rows:
            yield from _block(pa.Table.from_batches(held), merging, last)

    return run


def _stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    path = fresh_dir(spark, "prefixes")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct start of the conversations, with what storing it once would save.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further
    ``conv_id`` that have no turns. A node is a distinct sequence of first turns (role and text),
    from the root without turns on. Returns per node ``conv_id`` (smallest conversation that starts
    with it), ``depth`` (its turns), ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes of its subtree, itself included), ``saved_tokens``
    (over its subtree, bytes of each node's last text times the conversations that could reuse it)
    and ``ends_sha256`` (hash of the ids that end there, ascending and joined by commas).

    Turns are ordered by ``turn``, null first, then by role and text digest. Null roles and texts are
    empty. Rows without a ``conv_id`` are left out. Without any conversation there is no node.
    """
    spark = turns.sparkSession
    paths = _paths(turns, turns.select("conv_id").limit(0) if conversations is None else conversations)
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    runs = checkpoint(ordered.mapInArrow(_strung, "path binary, sizes array<long>, n long, first long, ids string"))
    keyed = runs.select(F.md5("path").alias("key"), "first", "ids").repartition("key").sortWithinPartitions("key", "first")
    ends = keyed.mapInArrow(_ends, "end_id long, ends_sha256 string")

    level = _stored(spark, runs.select("path", "sizes", "n", "first").mapInArrow(_blocks(False, False), _OUT_DDL))
    found, merged = level.where("path IS NULL"), None
    while True:
        spines = level.where("path IS NOT NULL").select("path", "sizes", *_CARRIED)
        count, size = spines.agg(F.count("*"), F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()
        if not count:
            break
        tasks = min(-(-size // BLOCK_TURNS), count // BLOCK_PATHS) or 1
        ordered = spines.repartitionByRange(tasks, "path").sortWithinPartitions("path")
        level = _stored(spark, ordered.mapInArrow(_blocks(True, tasks == 1), _OUT_DDL))
        finished = level.where("path IS NULL")
        merged = finished if merged is None else merged.unionByName(finished)
    if merged is not None:
        found = found.unionByName(merged)
        parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        waiting = found.where("parent IS NOT NULL").drop("parent_conv_id").join(parents, "parent")
        found = found.where("parent IS NULL").unionByName(waiting)
    columns = [*_NODE[:-1], "ends_sha256"]
    ended = found.where("end_id IS NOT NULL").join(ends, "end_id").select(columns)
    return ended.unionByName(found.where("end_id IS NULL").withColumn("ends_sha256", F.sha2(F.lit(""), 256)).select(columns))
