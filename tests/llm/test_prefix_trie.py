"""The trie of conversation starts against a plain dictionary of all starts."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from riskmart.llm import prefix_trie as trie
from riskmart.llm.parentheses import ParenthesisTree

SCHEMA = "conv_id long, turn long, role string, text string, path string, first long"


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    out = set()
    for start, ids in members.items():
        below = [s for s in members if s[: len(start)] == start]
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(start))
        out.add((
            min(ids), len(start), min(members[start[:-1]]) if start else None, len(ids),
            sum(len(s) == len(start) + 1 for s in below),
            sum(not any(len(t) == len(s) + 1 and t[: len(s)] == s for t in below) for s in below),
            sum((len(members[s]) - 1) * len(s[-1][1].encode()) for s in below if s),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("block, run", [(250_000, 50_000), (20, 3)])
def test_matches_plain_version(spark, monkeypatch, block, run):
    """Small blocks and runs split starts and groups of copies over many of them."""
    monkeypatch.setattr(trie, "BLOCK_TURNS", block)
    monkeypatch.setattr(trie, "RUN", run)
    monkeypatch.setattr(trie, "BLOCK_PATHS", 4)
    rng = np.random.default_rng(5)
    # Chat turns made up for the test.
    conversations = {i: [(("user", "bot")[d % 2], "aé "[: rng.integers(0, 3)]) for d in range(rng.integers(0, 7))] for i in range(-20, 150)}
    conversations |= {i: [("user", "same"), ("bot", "reply")] for i in range(200, 280)}
    rows = [(i, d, r, t, "p", 3) for i, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16" if block == 20 else "10000")
    try:
        found = [tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(set(found)) and set(found) == _plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "x", "", 1), (1, 0, "a", None, "", 1), (2, 5, "", "x", "", 1), (None, 1, "a", "b", "", 1), (3, 1, "ab", "c", "", 1), (4, 1, "a", "bc", "", 1)]
    found = {tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == _plain({1: [("", "x"), ("a", "")], 2: [("", "x")], 3: [("ab", "c")], 4: [("a", "bc")]})
    assert trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0


def test_parentheses_of_a_deep_and_a_wide_tree():
    depths = np.concatenate([np.arange(3000), np.full(3000, 1)])
    tree = ParenthesisTree(depths)
    assert tree.end[0] == 6000 and tree.end[1] == 3000 and (tree.end[3000:] == np.arange(3001, 6001)).all()
    assert tree.leaves()[0] == 3001 and tree.leaves()[5] == 1
