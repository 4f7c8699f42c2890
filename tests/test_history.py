"""Dated snapshots against a day-by-day rebuild, and the retirement of old versions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from riskmart.operators import changes as chg
from riskmart.operators import marts
from riskmart.operators.history import daily_family_mart
from riskmart.plans import history
from riskmart.plans.warehouse import warehouse_tables
from riskmart.sources.tables import read_table
from riskmart.sources.versioned import VersionedTable


def _rebuilt(tables, changes, day) -> set[tuple]:
    """The mart from all changes up to a day, applied at once."""
    latest = chg.latest_per_key(changes.where(F.to_date("changed_at") <= F.lit(day)))
    languages = chg.apply_upserts(tables["languages"], latest)
    mart = marts.family_mart(marts.denormalize(languages, tables["families"], tables["genera"]))
    return {tuple(r) for r in mart.collect()}


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return warehouse_tables(spark, folder), read_table(spark, folder, "language_changes")


def test_every_day_equals_its_rebuild(loaded):
    tables, changes = loaded
    found = {}
    for r in daily_family_mart(tables["languages"], changes, tables["families"]).collect():
        found.setdefault(r[0], []).append(tuple(r[1:]))
    days = sorted(r[0] for r in changes.select(F.to_date("changed_at")).distinct().collect())
    assert sorted(found) == days
    for day in (days[0], days[1], days[len(days) // 2], days[-1]):
        assert len(found[day]) == len(set(found[day])) and set(found[day]) == _rebuilt(tables, changes, day)


def test_late_change_corrects_the_days_it_touches(spark, scratch):
    columns = "seq long, op string, changed_at timestamp, Language_ID string, Family_ID int, Status string"
    base = spark.createDataFrame([("a", 1, "safe"), ("b", 1, "extinct"), ("b", 1, "safe")], "Language_ID string, Family_ID int, Status string")
    families = spark.createDataFrame([(1, "one"), (2, None)], "Family_ID int, Family_Name string")
    first = [(1, "U", datetime(2024, 1, 1, 9), "a", 1, "extinct"), (5, "D", datetime(2024, 1, 4), "a", None, None), (5, "D", datetime(2024, 1, 4), "a", None, None)]
    late = [(3, "I", datetime(2024, 1, 3), "c", 2, "moribund"), (4, "U", datetime(2024, 1, 5), "a", 1, "safe")]

    def stored(changes):
        daily = daily_family_mart(base, spark.createDataFrame(changes, columns), families)
        return {(r[0].day, r[1]): (r[2], r[3]) for r in history.store_daily_snapshots(daily, scratch + "/h").collect()}

    before = stored(first)
    assert before == {(1, "one"): (3, 2), (4, "one"): (2, 1)}
    after = stored(first + late)
    assert after == {(1, "one"): (3, 2), (3, "one"): (3, 2), (3, None): (1, 1), (4, "one"): (2, 1), (4, None): (1, 1), (5, "one"): (2, 1), (5, None): (1, 1)}
    kept = history.retire_snapshots(spark, scratch + "/h", date(2024, 1, 4))
    assert {r[0].day for r in kept.collect()} == {4, 5}
    assert {day for day, _ in stored(first + late)} == {4, 5}


def test_no_changes_no_snapshots(loaded):
    tables, changes = loaded
    assert daily_family_mart(tables["languages"], changes.limit(0), tables["families"]).count() == 0


def test_retirement_spares_the_newest_and_foreign_versions(spark, scratch):
    rows = spark.createDataFrame([(1,)], "x int")
    VersionedTable(spark, scratch + "/t").publish(rows)
    table = VersionedTable(spark, scratch + "/t")
    table.publish(rows)
    table.publish(rows)
    reader = table.read()
    assert table.retire() == [2] and table.versions() == [1, 3]
    assert reader.count() == 1 and table.retire() == []


def test_refreshes_leave_one_version_each(spark, data_root, scratch):
    found = history.retire_old_versions(spark, f"{data_root}/sf0.001", scratch + "/r").collect()
    assert [(r.table_name, r.version, r.state) for r in found] == [(t, v, s) for t in ("wide", "family_snapshot") for v, s in ((1, "retired"), (2, "current"))]
    assert all((r.row_count is None) == (r.state == "retired") for r in found)
