from riskmart.operators.tree import resolve_roots, totals_below


def test_chains_dangling_cycles_and_repeats(spark):
    rows = [
        (0, "1", None),  # root
        (1, "2", "1"),
        (2, "3", "2"),
        (3, "4", "3"),
        (4, "5", "99"),  # parent missing from the export
        (5, "6", "5"),
        (6, "7", "8"),  # 7 -> 8 -> 7 is a cycle
        (7, "8", "7"),
        (8, "9", "7"),  # leads into the cycle
        (9, "2", "NULL"),  # repeated pk: its own chain ends at once
        (10, "10", "10"),  # its own parent
    ]
    df = spark.createDataFrame(rows, "line_no long, pk string, father_pk string")
    got = {r.line_no: (r.Root_pk, r.Depth, r.Dangling) for r in resolve_roots(df).collect()}
    assert got == {
        0: ("1", 0, False),
        1: ("1", 1, False),
        2: ("1", 2, False),
        3: ("1", 3, False),
        4: ("5", 0, True),
        5: ("5", 1, True),
        6: (None, None, False),
        7: (None, None, False),
        8: (None, None, False),
        9: ("2", 0, False),
        10: (None, None, False),
    }


def test_long_chain(spark):
    n = 300
    rows = [(i, str(i), str(i - 1) if i else None) for i in range(n)]
    df = spark.createDataFrame(rows, "line_no long, pk string, father_pk string")
    got = {r.line_no: (r.Root_pk, r.Depth) for r in resolve_roots(df).collect()}
    assert all(got[i] == ("0", i) for i in range(n))


def test_totals_below_count_each_node_once_in_chains_and_loops(spark):
    parents = {"a": None, "b": "a", "c": "b", "d": "b", "x": "gone", "p": "q", "q": "r", "r": "p", "s": "p", "t": "s", "self": "self"}
    parents |= {f"n{i}": f"n{i - 1}" if i else None for i in range(40)}
    expected = dict.fromkeys(parents, 0)
    for node in parents:
        seen, up = set(), parents[node]
        while up in parents and up not in seen:
            seen.add(up)
            expected[up] += 1
            up = parents[up]
    nodes = spark.createDataFrame([(n, up, 1) for n, up in parents.items()], "node string, up string, n long")
    assert {r.node: r.n for r in totals_below(nodes, ["n"]).collect()} == expected
