from decimal import Decimal

from pyspark.sql import functions as F

from riskmart.operators import marts


def _wide(spark, groups):
    """Wide rows expanding (family, total, at_risk) count pairs."""
    rows = []
    for fam, total, risk in groups:
        rows += [(fam, "g", "extinct" if i < risk else "safe", None) for i in range(total)]
    return spark.createDataFrame(rows, "Family_Name string, Genus_Name string, Status string, Macroarea string")


def test_rates_and_threshold(spark):
    wide = _wide(spark, [("a", 32, 23), ("b", 24, 23), ("c", 18, 12), ("d", 4, 2), ("e", 107, 58), (None, 5, 5)])
    mart = {r.Family_Name: (r.Total_Languages, r.Endangered_Languages, r.Endangerment_Rate_Percentage) for r in marts.family_mart(wide).collect()}
    assert mart["a"] == (32, 23, Decimal("71.88"))
    assert mart["b"][2] == Decimal("95.83")
    assert mart["c"][2] == Decimal("66.67")
    assert mart[None] == (5, 5, Decimal("100.00"))
    high = marts.ranking(marts.family_mart(wide), ["Family_Name"], above_rate=50).collect()
    assert [(r.Position, r.Family_Name) for r in high] == [(1, None), (2, "b"), (3, "a"), (4, "c"), (5, "e")]


def test_ties_break_by_keys_with_nulls_first(spark):
    wide = _wide(spark, [("b", 2, 2), ("a", 1, 1), (None, 1, 1), ("c", 3, 0)])
    ranked = marts.ranking(marts.family_mart(wide), ["Family_Name"]).orderBy("Position").collect()
    assert [r.Family_Name for r in ranked] == [None, "a", "b", "c"]


def test_top_k_equals_ranking_prefix(spark):
    groups = [(f"f{i:02d}", 5 + i % 4, i % 6) for i in range(30)]
    wide = _wide(spark, groups)
    mart = marts.genus_mart(wide.withColumn("Genus_Name", F.col("Family_Name")))
    keys = ["Family_Name", "Genus_Name"]
    full = marts.ranking(mart, keys, min_total=5).where("Position <= 10").orderBy("Position").collect()
    top = marts.top_k_from_mart(mart, keys, k=10, min_total=5).orderBy("Position").collect()
    assert [tuple(r) for r in full] == [tuple(r) for r in top]


def test_marts_agree_on_totals(spark, data_root):
    from riskmart.plans import warehouse

    d = f"{data_root}/sf0.01"
    totals = [
        m.agg(F.sum("Total_Languages"), F.sum("Endangered_Languages")).first()
        for m in (warehouse.family_mart(spark, d), warehouse.genus_mart(spark, d), warehouse.macroarea_mart(spark, d))
    ]
    assert totals[0] == totals[1] == totals[2]
    assert totals[0][0] == spark.read.parquet(f"{d}/wh_languages.parquet").count()
