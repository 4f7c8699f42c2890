"""The family mart as it stood at the end of each day of a change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions import clean_status_sql, rate_percentage, risk_flag


def validity_intervals(base: DataFrame, changes: DataFrame, key: str = "Language_ID") -> DataFrame:
    """Language rows with the days on which they hold: from ``valid_from`` until before ``valid_to``.

    On each UTC day the change with the highest ``seq`` among those made so far decides, so a
    change is skipped if a higher one was made on an earlier day. Rows of ``base`` hold from the start
    (``valid_from`` null) until their key's first change. A deletion leaves no row. Each key
    has one row a day at most before the window, however often it changes.
    """
    day = F.to_date("changed_at")
    row = F.struct("seq", "op", "Family_ID", "Status")
    daily = changes.groupBy(key, day.alias("valid_from")).agg(F.max(row).alias("change"))
    by_day = Window.partitionBy(key).orderBy("valid_from")
    best_before = F.max("change.seq").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    winners = daily.withColumn("best", best_before).where("best IS NULL OR change.seq > best")
    winners = winners.withColumn("valid_to", F.lead("valid_from").over(by_day))
    firsts = changes.groupBy(key).agg(F.min(day).alias("valid_to"))
    stored = base.join(firsts, key, "left").select("Family_ID", "Status", F.lit(None).cast("date").alias("valid_from"), "valid_to")
    return stored.unionByName(winners.where("change.op <> 'D'").select("change.Family_ID", "change.Status", "valid_from", "valid_to"))


def daily_family_mart(base: DataFrame, changes: DataFrame, families: DataFrame) -> DataFrame:
    """One family mart per day with a change, as ``Snapshot_Date`` and the mart's columns.

    Rows entering and leaving are counted per family and day and added up over the days, so no
    day's table is ever built. The days of the log are the only thing read to the driver: one
    value per calendar day.
    """
    days = [r[0] for r in changes.select(F.to_date("changed_at").alias("day")).distinct().orderBy("day").collect()]
    if not days:
        days_known = F.array().cast("array<date>")
    else:
        days_known = F.array(*(F.lit(d) for d in days))
    rows = validity_intervals(base, changes).join(families.select("Family_ID", "Family_Name"), "Family_ID", "left")
    risk = risk_flag(clean_status_sql(F.col("Status"))).cast("long")
    enters = F.struct(F.col("valid_from").alias("day"), F.lit(1).cast("long").alias("n"), risk.alias("risky"))
    leaves = F.struct(F.col("valid_to").alias("day"), F.lit(-1).cast("long").alias("n"), (-risk).alias("risky"))
    moves = rows.select("Family_Name", F.explode(F.when(F.col("valid_to").isNull(), F.array(enters)).otherwise(F.array(enters, leaves))).alias("m"))
    moves = moves.groupBy("Family_Name", "m.day").agg(F.sum("m.n").alias("n"), F.sum("m.risky").alias("risky"))
    so_far = Window.partitionBy("Family_Name").orderBy(F.col("day").asc_nulls_first())
    upto = so_far.rowsBetween(Window.unboundedPreceding, 0)
    levels = moves.select(
        "Family_Name", "day", F.lead("day").over(so_far).alias("until"),
        F.sum("n").over(upto).alias("Total_Languages"), F.sum("risky").over(upto).alias("Endangered_Languages"),
    )
    held = F.filter(days_known, lambda d: (F.col("day").isNull() | (d >= F.col("day"))) & (F.col("until").isNull() | (d < F.col("until"))))
    return levels.where("Total_Languages > 0").select(
        F.explode(held).alias("Snapshot_Date"), "Family_Name", "Total_Languages", "Endangered_Languages",
        rate_percentage(F.col("Endangered_Languages"), F.col("Total_Languages")).alias("Endangerment_Rate_Percentage"),
    )
