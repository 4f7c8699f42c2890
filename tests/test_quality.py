import pytest
from pyspark.errors import PySparkException

from riskmart.operators.quality import KEY, assert_unique, duplicate_keys, kept_source, orphans, reported_key, with_key


def test_dedupe_and_duplicates_treat_missing_as_one_key(spark):
    df = spark.createDataFrame(
        [(0, "a"), (1, "a"), (2, None), (3, "NULL"), (4, "b"), (5, "A")], "line_no long, code string"
    )
    kept = kept_source(df, "code").select("line_no").collect()
    assert sorted(r.line_no for r in kept) == [0, 2, 4, 5]
    dups = duplicate_keys(with_key(df, "code"), [KEY]).select(reported_key().alias("k"), "Occurrences").collect()
    assert sorted((r.k or "", r.Occurrences) for r in dups) == [("", 2), ("a", 2)]


def test_lookup_side_repeat_stops_query(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int")
    with pytest.raises(PySparkException):
        assert_unique(df, ["k"], "test lookup").collect()
    assert assert_unique(df.where("k = 'b'"), ["k"], "test lookup").count() == 1


def test_orphans_match_missing_with_missing(spark):
    child = kept_source(spark.createDataFrame([(0, "x"), (1, None), (2, "y")], "line_no long, code string"), "code")
    parent = kept_source(spark.createDataFrame([(0, ""), (1, "x")], "line_no long, code string"), "code")
    got = orphans(child, parent).select(reported_key().alias("k")).collect()
    assert [r.k for r in got] == ["y"]


def test_missing_codes_can_be_left_out_and_listed(spark):
    from riskmart.operators.quality import missing_code_rows

    df = spark.createDataFrame([(0, "a"), (1, None), (2, "NaN"), (3, "a")], "line_no long, code string")
    kept = kept_source(df, "code", missing="drop").select("line_no").collect()
    assert [r.line_no for r in kept] == [0]
    assert sorted(r.line_no for r in missing_code_rows(df, "code").collect()) == [1, 2]
