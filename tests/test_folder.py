"""The warehouse built from CSV files in a folder. The deliveries are made up for the test."""

import os

from riskmart.plans.folder import build_from_folder, unfit_values
from riskmart.sources.tables import LANGUAGES_SCHEMA
from riskmart.sources.versioned import VersionedSet

LANGUOID = "id,name,level,status,family_pk,father_pk,hid,jsondata,newick,pk\n"
LANGUAGE = "glottocode,Name,iso_code,family,genus,macroarea,latitude,longitude,countrycodes\n"
GEO = "glottocode,name,isocodes,level,macroarea,latitude,longitude\n"


def _deliver(root, path: str, text: str, at: int) -> None:
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(text)
    os.utime(file, (at, at))


def test_earliest_delivery_wins_and_runs_repeat(spark, tmp_path):
    exports, out = tmp_path / "exports", str(tmp_path / "out")
    _deliver(exports, "language/a/new.csv", LANGUAGE + "aaaa1111,Late,aaa,Fam B,Gen B,Africa,1,2,XX\nbbbb1111,Other,bbb,Fam B,Gen B,Africa,3,4,XX\n", 2000)
    _deliver(exports, "language/z/old.csv", LANGUAGE + "aaaa1111,Early,aaa,Fam A,Gen A,Africa,5,6,XX\nx,too,many,fields,in,this,line,1,2,3,4\n", 1000)
    _deliver(exports, "languoid/a.csv", LANGUOID + "aaaa1111,Early,language,Extinct,1,1,aaa,,,7\n", 1000)
    _deliver(exports, "geo/a.csv", GEO + "aaaa1111,Early,aaa,language,Africa,5,6\n", 1000)
    for _ in range(2):
        rows = {r.Language_ID: r for r in build_from_folder(spark, str(exports), out).collect()}
        assert {k: (r.Language_Name, r.Family_ID, r.Status) for k, r in rows.items()} == {"aaaa1111": ("Early", 1, "extinct"), "bbbb1111": ("Other", 2, "unknown")}
    stored = VersionedSet(spark, out + "/warehouse")
    # The tables created at first, then one version per run.
    assert stored.current_version() == 3 and stored.read("languages").count() == 2


def test_values_that_do_not_fit_are_listed(spark):
    rows = spark.createDataFrame([("a", 12.5, "1"), ("b", 1234.5, "x"), ("c", None, None)], "Language_ID string, Latitude double, Family_ID string")
    schema = type(LANGUAGES_SCHEMA)([f for f in LANGUAGES_SCHEMA if f.name in rows.columns])
    found = {tuple(r) for r in unfit_values(rows, schema, "Language_ID").collect()}
    assert found == {("b", "Latitude", "1234.5", "decimal(9,6)"), ("b", "Family_ID", "x", "int")}
