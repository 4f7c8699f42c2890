"""Guarded changes against applying them one by one."""

import pytest

from riskmart.operators import changes as chg
from riskmart.operators.constraints import LANGUAGES
from riskmart.plans import changes
from riskmart.sources.versioned import VersionedTable


def _one_by_one(log, languages, families, genera):
    """Reasons by seq, and the rows of each changed language in the end."""
    exists, rows, reasons = set(languages), {}, {}
    for c in sorted({r.seq: r for r in log}.values(), key=lambda r: r.seq):
        key = c.Language_ID
        reason = None
        if (c.op == "I") == (key in exists):
            reason = "repeated_key" if c.op == "I" else "no_such_language"
        elif c.op != "D":
            if any(len(c[name] or "") > n for name, n in LANGUAGES.max_length.items()):
                reason = "too_long"
            elif c.Family_ID is not None and c.Family_ID not in families:
                reason = "missing_family"
            elif c.Genus_ID is not None and c.Genus_ID not in genera:
                reason = "missing_genus"
        if reason:
            reasons[c.seq] = reason
            continue
        (exists.discard if c.op == "D" else exists.add)(key)
        rows[key] = [] if c.op == "D" else [(key, c.Language_Name)]
    return reasons, rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("span", [3, 1 << 16])
def test_guard_equals_one_by_one(spark, data_root, scratch, monkeypatch, folder, span):
    monkeypatch.setattr(chg, "SEQS_PER_SPAN", span)
    tables = {t: spark.read.parquet(f"{data_root}/{folder}/{t}.parquet").collect() for t in ("language_changes", "wh_languages", "wh_families", "wh_genera")}
    reasons, rows = _one_by_one(
        tables["language_changes"], {r.Language_ID for r in tables["wh_languages"]}, {r.Family_ID for r in tables["wh_families"]}, {r.Genus_ID for r in tables["wh_genera"]}
    )
    out = f"{scratch}/guarded"
    refused = changes.change_guard_job(spark, f"{data_root}/{folder}", out).collect()
    assert {r.seq: r.Reason for r in refused} == reasons and len(refused) == len(reasons)
    expected = [(r.Language_ID, r.Language_Name) for r in tables["wh_languages"] if r.Language_ID not in rows] + [row for kept in rows.values() for row in kept]
    for name in ("languages", "wide"):
        stored = VersionedTable(spark, f"{out}/{name}").read().select("Language_ID", "Language_Name").collect()
        assert sorted(map(tuple, stored), key=repr) == sorted(expected, key=repr)
    assert "Countrycodes" in VersionedTable(spark, f"{out}/refused").read().columns
