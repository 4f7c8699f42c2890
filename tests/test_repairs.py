"""Suggested codes against a comparison of all names."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmart.functions.text import MISSING_TOKENS
from riskmart.operators.repairs import near_names, suggest_codes
from riskmart.plans import cleaning


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_suggestions_equal_a_full_comparison(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    kept = {}
    for r in spark.read.parquet(f"{data_dir}/languoids.parquet").select("line_no", "id", "name", "level").orderBy("line_no").collect():
        if r.id is not None and r.id not in MISSING_TOKENS:
            kept.setdefault(r.id, r)
    lines = [(r.line_no, r.id, r.name.strip()) for r in kept.values() if r.level != "family"]
    expected = set()
    for o in cleaning.orphan_keys(spark, data_dir).where("key_value IS NOT NULL").collect():
        near = [(d, code, name) for line, code, name in lines if abs(len(name) - len(o.Name)) <= 2 and (d := (edits(o.Name.lower(), name.lower()), edits(o.key_value, code), line))[0] <= 2]
        best = min(near, default=((None,), None, None))
        expected.add((o.source, o.key_value, o.Name, best[1], best[2], best[0][0]))
    found = [tuple(r) for r in cleaning.orphan_key_repairs(spark, data_dir).collect()]
    assert set(found) == expected and len(found) == len(expected)


@settings(max_examples=8, deadline=None)
@given(st.sets(st.text("abé", max_size=7), min_size=1, max_size=40), st.sets(st.text("abé", max_size=7), min_size=1, max_size=15))
def test_no_near_name_is_missed(spark, names, wanted):
    found = near_names(spark.createDataFrame([(w,) for w in wanted], "wanted string"), spark.createDataFrame([(n,) for n in names], "name string"))
    least = {w: min(edits(w, n) for n in names) for w in wanted}
    assert {tuple(r) for r in found.collect()} == {(w, n, least[w]) for w in wanted for n in names if least[w] <= 2 and edits(w, n) == least[w]}


def test_only_nearest_names_are_shuffled(spark):
    wanted, names = spark.createDataFrame([("ume",)], "wanted string"), spark.createDataFrame([("umea",)], "name string")
    plan = near_names(wanted, names)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit \[wanted#\d+\], \[distance#\d+ ASC NULLS FIRST\], rank\(distance#\d+\), 1, Partial", plan)
    assert re.search(r"SortMergeJoin \[size#\d+, part#\d+, piece#\d+\]", plan)


def test_exact_and_null_names(spark):
    wanted = spark.createDataFrame([("ume",), ("umo",), ("",), (None,), ("far away",)], "wanted string")
    names = spark.createDataFrame([("ume",), ("uma",), ("umi",), (None,)], "name string")
    found = sorted(tuple(r) for r in near_names(wanted, names).collect())
    assert found == [("ume", "ume", 0), ("umo", "uma", 1), ("umo", "ume", 1), ("umo", "umi", 1)]


def test_empty_and_null_names(spark):
    orphans = spark.createDataFrame([("a", "abcd1234", None), ("a", "abcd1235", " Ume ")], "source string, key_value string, Name string")
    lines = spark.createDataFrame([(2, "abcd1299", "ume"), (1, "zzzz9999", "Ume"), (3, "abcd0000", None)], "line_no long, id string, name string")
    assert {tuple(r) for r in suggest_codes(orphans, lines).collect()} == {("a", "abcd1234", None, None, None, None), ("a", "abcd1235", " Ume ", "abcd1299", "ume", 0)}
    assert {r.Suggested_ID for r in suggest_codes(orphans, lines.limit(0)).collect()} == {None}


def test_repeated_and_null_codes(spark):
    orphans = [("a", "k1", "Ume"), ("a", "k1", "Sami"), ("a", "k1", "Sami"), ("a", None, "Ume"), (None, "k1", "Ume")]
    lines = [(1, "k9", "Ume"), (2, "k1", "Sami"), (2, "k1", "Sami")]
    found = suggest_codes(spark.createDataFrame(orphans, "source string, key_value string, Name string"), spark.createDataFrame(lines, "line_no long, id string, name string"))
    best, none = ("k1", "Sami", 0), (None, None, None)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(o + (none if None in o else best)) for o in orphans)


def test_sources_are_shuffled_once(spark, data_root):
    """The orphans are found once, and one shuffle of the catalogue serves names and lines."""
    plan = cleaning.orphan_key_repairs(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    shuffled = {re.sub(r"#\d+", "", columns) for columns in re.findall(r"Project (\[.*AS __rm_key#\d+\])", plan)}
    assert len(shuffled) == 1 and "language_records" not in plan
