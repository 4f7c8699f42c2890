from datetime import datetime

from riskmart.operators import changes as chg
from riskmart.plans import changes as plan
from riskmart.sources.tables import LANGUAGES_SCHEMA

CHANGE_SCHEMA = (
    "seq long, op string, changed_at timestamp, Language_ID string, Language_Name string, ISO_Code string, "
    "Family_ID int, Genus_ID int, Status string, Macroarea string, Latitude decimal(9,6), Longitude decimal(9,6), "
    "Countrycodes string"
)
DIM_SCHEMA = "change_id long, dim string, op string, old_id int, new_id int, changed_at timestamp"
T0 = datetime(2026, 1, 1)


def _lang(i, fam=1, gen=1, name=None):
    return (i, name or f"L{i}", None, fam, gen, "safe", "Asia", None, None, None)


def _change(seq, op, key, name="x"):
    if op == "D":
        return (seq, op, T0, key, None, None, None, None, None, None, None, None, None)
    return (seq, op, T0, key, name, None, 1, 1, "extinct", "Asia", None, None, None)


def test_latest_change_wins_regardless_of_arrival(spark):
    changes = spark.createDataFrame(
        [_change(5, "U", "a", "late-but-newer"), _change(3, "U", "a", "older"), _change(5, "U", "a", "late-but-newer"), _change(4, "D", "b")],
        CHANGE_SCHEMA,
    )
    got = {r.Language_ID: (r.seq, r.op, r.Language_Name) for r in chg.latest_per_key(changes).collect()}
    assert got == {"a": (5, "U", "late-but-newer"), "b": (4, "D", None)}


def test_upsert_replaces_all_rows_of_a_key_and_is_idempotent(spark, scratch):
    base = spark.createDataFrame([_lang("a"), _lang("a", name="dup"), _lang("b"), _lang("c")], LANGUAGES_SCHEMA)
    changes = spark.createDataFrame([_change(1, "U", "a", "new-a"), _change(2, "D", "b"), _change(3, "I", "z", "new-z")], CHANGE_SCHEMA)
    once = plan.upsert_batch(base, changes, scratch + "/t")
    twice = plan.upsert_batch(once, changes, scratch + "/t")
    rows = sorted((r.Language_ID, r.Language_Name) for r in twice.collect())
    assert rows == [("a", "new-a"), ("c", "Lc"), ("z", "new-z")]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_delete_family_cascades_and_sets_null(spark):
    changes = spark.createDataFrame([(1, "family", "delete", 10, None, T0)], DIM_SCHEMA)
    families = spark.createDataFrame([(10, "f10"), (11, "f11")], "Family_ID int, Family_Name string")
    genera = spark.createDataFrame([(100, "g100", 10), (101, "g101", 11)], "Genus_ID int, Genus_Name string, Family_ID int")
    langs = spark.createDataFrame([_lang("a", 10, 100), _lang("b", 11, 101)], LANGUAGES_SCHEMA)
    fams, gens, ls = chg.apply_dimension_changes(changes, families, genera, langs)
    assert sorted(r.Family_ID for r in fams.collect()) == [11]
    assert sorted(r.Genus_ID for r in gens.collect()) == [101]
    assert sorted((r.Language_ID, r.Family_ID, r.Genus_ID) for r in ls.collect()) == [("a", None, None), ("b", 11, 101)]


def test_ordered_rekeys_chain_and_late_delete(spark):
    changes = spark.createDataFrame(
        [
            (1, "family", "rekey", 1, 2, T0),
            (2, "family", "rekey", 2, 3, T0),  # the family first rekeyed to 2 moves on to 3
            (3, "genus", "rekey", 7, 8, T0),
            (4, "family", "delete", 3, None, T0),  # deletes it, with its genera
            (5, "genus", "rekey", 8, 9, T0),  # genus 8 is already gone: nothing happens
            (6, "family", "rekey", 42, 43, T0),  # no family 42: nothing happens
        ],
        DIM_SCHEMA,
    )
    families = spark.createDataFrame([(1, "one"), (5, "five")], "Family_ID int, Family_Name string")
    genera = spark.createDataFrame([(7, "g7", 1), (6, "g6", 5)], "Genus_ID int, Genus_Name string, Family_ID int")
    langs = spark.createDataFrame([_lang("a", 1, 7), _lang("b", 5, 6), _lang("c", 42, 0)], LANGUAGES_SCHEMA)
    fams, gens, ls = chg.apply_dimension_changes(changes, families, genera, langs)
    assert sorted(tuple(r) for r in fams.collect()) == [(5, "five")]
    assert sorted(tuple(r) for r in gens.collect()) == [(6, "g6", 5)]
    assert sorted((r.Language_ID, r.Family_ID, r.Genus_ID) for r in ls.collect()) == [("a", None, None), ("b", 5, 6), ("c", 42, 0)]


def test_rekey_map_applies_in_order(spark):
    changes = spark.createDataFrame(
        [(1, "family", "rekey", 1, 2, T0), (2, "family", "rekey", 2, 1, T0), (3, "family", "rekey", 1, 5, T0)], DIM_SCHEMA
    )
    m = {r.orig: r.final_id for r in chg.rekey_map(chg.dimension_changes(changes, "family", ("rekey",))).collect()}
    # 1 -> 2 -> 1 -> 5, while an id that was 2 at the start becomes 1 at change 2 and 5 at change 3.
    assert m == {1: 5, 2: 5}


def test_long_rekey_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(chg, "checkpoint", lambda df, keep=chg.checkpoint: rounds.append(1) or keep(df))
    log = [(i, "delete" if i % 100 == 0 else "rekey", i, None if i % 100 == 0 else i + 1) for i in range(1, 1001)]
    changes = spark.createDataFrame(log, "change_id long, op string, old_id int, new_id int")
    starts = spark.createDataFrame([(i, s) for i, s in ((1, None), (42, None), (101, 150), (100, 100), (7, 7), (2000, None))], "orig int, stop_at long")
    found = {r.orig: (r.final_id, r.deleted_at) for r in chg.trace_ids(starts, changes).collect()}
    assert found == {1: (None, 100), 42: (None, 100), 101: (150, None), 100: (100, None), 7: (7, None), 2000: (2000, None)}
    assert len(rounds) <= 10


def test_previous_state_crosses_spans(spark, monkeypatch):
    monkeypatch.setattr(chg, "SEQS_PER_SPAN", 3)
    rows = [(key, seq, f"{key}{seq}") for key, seqs in (("a", range(0, 20, 2)), ("b", (5, 17))) for seq in seqs]
    changes = spark.createDataFrame(rows, "Language_ID string, seq long, state string")
    first = spark.createDataFrame([("a", "start")], "Language_ID string, first_state string")
    got = {(r.Language_ID, r.seq): r.before for r in chg.previous_state(changes, first).collect()}
    assert got == {("a", 0): "start", ("b", 5): None, ("b", 17): "b5"} | {("a", s): f"a{s - 2}" for s in range(2, 20, 2)}
