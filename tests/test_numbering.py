from pyspark.sql import functions as F
from riskmart.operators.numbering import number_rows


def test_numbers_follow_order_for_any_partitioning(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    for parts in (1, 3, 16):
        got = number_rows(df.repartition(parts), [F.col("k").desc()], "n", num_partitions=parts)
        rows = got.collect()
        assert sorted(r.n for r in rows) == list(range(1, 5001))
        assert all(r.n == 5000 - r.k for r in rows)


def test_start_offset(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    got = sorted((r.k, r.n) for r in number_rows(df, [F.col("k")], "n", start=8).collect())
    assert got == [(1, 8), (2, 9), (3, 10)]


def test_empty_input_numbers_nothing(spark):
    df = spark.createDataFrame([], "k int")
    assert number_rows(df, [F.col("k")], "n").count() == 0
