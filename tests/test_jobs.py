"""Jobs without reference SQL, checked against brute-force versions and round trips."""

import re

import pytest
from pyspark.sql import functions as F

from riskmart.plans import build, changes, cleaning, delivered, warehouse
from riskmart.sources.dialect import split_records

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _simulate_dimension_changes(changes_rows, families, genera, languages):
    """Apply the change log one change at a time, as cascading foreign keys would."""
    fams = [dict(r) for r in families]
    gens = [dict(r) for r in genera]
    langs = [dict(r) for r in languages]
    for ch in sorted(changes_rows, key=lambda c: c["change_id"]):
        old, new = ch["old_id"], ch["new_id"]
        if ch["dim"] == "family":
            if not any(f["Family_ID"] == old for f in fams):
                continue
            if ch["op"] == "delete":
                fams = [f for f in fams if f["Family_ID"] != old]
                gone = {g["Genus_ID"] for g in gens if g["Family_ID"] == old}
                gens = [g for g in gens if g["Family_ID"] != old]
                for lg in langs:
                    if lg["Family_ID"] == old:
                        lg["Family_ID"] = None
                    if lg["Genus_ID"] in gone:
                        lg["Genus_ID"] = None
            else:
                for rows, col in ((fams, "Family_ID"), (gens, "Family_ID"), (langs, "Family_ID")):
                    for r in rows:
                        if r[col] == old:
                            r[col] = new
        else:
            if not any(g["Genus_ID"] == old for g in gens):
                continue
            if ch["op"] == "delete":
                gens = [g for g in gens if g["Genus_ID"] != old]
                for lg in langs:
                    if lg["Genus_ID"] == old:
                        lg["Genus_ID"] = None
            else:
                for rows in (gens, langs):
                    for r in rows:
                        if r["Genus_ID"] == old:
                            r["Genus_ID"] = new
    return fams, gens, langs


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_dimension_change_apply_matches_step_by_step(spark, data_root, folder, scratch):
    d = f"{data_root}/{folder}"
    read = lambda t: [r.asDict() for r in spark.read.parquet(f"{d}/{t}.parquet").collect()]
    _, _, want_langs = _simulate_dimension_changes(
        read("dim_changes"), read("wh_families"), read("wh_genera"), read("wh_languages")
    )
    got = changes.dimension_change_apply(spark, d, out_dir=scratch)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        ((r["Language_ID"], r["Family_ID"], r["Genus_ID"]) for r in want_langs), key=str
    )


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_approx_distinct_within_two_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.source: r.Distinct_Codes_Estimate for r in cleaning.approx_distinct_codes(spark, d).collect()}
    for source, col in (("languoids", "id"), ("language_records", "glottocode"), ("geo_points", "glottocode")):
        exact = (
            spark.read.parquet(f"{d}/{source}.parquet")
            .where(F.col(col).isNotNull() & ~F.col(col).isin("", "NULL", "NaN"))
            .select(col)
            .distinct()
            .count()
        )
        assert abs(got[source] - exact) <= 0.02 * exact


def test_widen_column_keeps_rows_and_records_width(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    got = delivered.widen_column(spark, d, out_dir=scratch + "/w")
    src = spark.read.parquet(f"{d}/wh_languages.parquet")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)
    assert got.schema["Countrycodes"].metadata.get("max_length") == 255


def test_widen_column_keeps_values_over_the_new_width_and_lists_them(spark, scratch):
    # Language rows made up for the test.
    rows = [("a", "A", "ZZ " * 80), ("b", "B", "ZZ " * 86), ("c", "C", None), ("d", "D", "")]
    spark.createDataFrame(rows, "Language_ID string, Language_Name string, Countrycodes string").write.parquet(f"{scratch}/wh_languages.parquet")
    got = delivered.widen_column(spark, scratch, out_dir=f"{scratch}/w", findings_dir=f"{scratch}/f")
    assert sorted(map(tuple, got.collect())) == rows
    assert got.schema["Countrycodes"].metadata.get("max_length") == 255
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/f").collect()] == [("languages", "too_long", "Countrycodes", "b")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_map_extract_and_markers(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = {}
    for r in spark.read.parquet(f"{d}/source_files.parquet").where("source = 'map_extract'").collect():
        for no, rec in enumerate(split_records(r.body or "")):
            if len(rec) > 8:
                continue
            rec = rec + [None] * (8 - len(rec))
            text = [None if v in ("", "NULL", "NaN") else v for v in rec[:6]]
            coords = [float(v.strip()) if v is not None and NUMBER.fullmatch(v.strip()) else None for v in rec[6:]]
            want[(r.file_id, no)] = text + coords
    got = {(r.file_id, r.record_no): list(r)[2:] for r in delivered.map_extract_read(spark, d).collect()}
    assert got == want
    markers = {(r.file_id, r.record_no): r.Color for r in delivered.extract_map_markers(spark, d).collect()}
    located = {k for k, v in want.items() if v[6] is not None and v[7] is not None}
    assert set(markers) == located
    assert all(markers[k] == ("red" if want[k][4] and "endangered" in want[k][4] else "blue") for k in located)


def test_full_build_reports_match_report_from_ingested_sources(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    reports = build.full_build_job(spark, d, out_dir=scratch + "/build")
    family = reports.where("Report = 'family'").select("Position", "Group_1", "Total_Languages", "Endangered_Languages", "Endangerment_Rate_Percentage")
    direct = cleaning.raw_to_family_report(spark, scratch + "/build/sources", out_dir=scratch + "/direct")
    assert sorted(map(tuple, family.collect())) == sorted(map(tuple, direct.collect()))
    ingested = spark.read.parquet(scratch + "/build/sources/language_records.parquet").count()
    assert ingested == delivered.csv_read_language_files(spark, d).count()


def test_init_warehouse_creates_once_and_resets(spark, scratch):
    from riskmart.plans.warehouse import init_warehouse
    from riskmart.sources.versioned import VersionedTable

    assert init_warehouse(spark, scratch + "/wh") == {"families": True, "genera": True, "languages": True, "wide": True}
    init_warehouse(spark, scratch + "/wh")
    assert VersionedTable(spark, scratch + "/wh/wide").versions() == [1]
    assert VersionedTable(spark, scratch + "/wh/wide").read().columns[3:5] == ["Family_Name", "Genus_Name"]
    init_warehouse(spark, scratch + "/wh", reset=True)
    assert VersionedTable(spark, scratch + "/wh/families").versions() == [1, 2]


def test_wide_token_set_and_header_trim(spark):
    from riskmart.functions import text
    from riskmart.sources.delivered import trim_column_names

    df = spark.createDataFrame([("NA",), ("nan",), ("x",)], "v string")
    strict = [r[0] for r in df.select(text.null_if_missing("v")).collect()]
    wide = [r[0] for r in df.select(text.null_if_missing("v", text.WIDE_MISSING_TOKENS)).collect()]
    assert strict == ["NA", "nan", "x"] and wide == [None, None, "x"]
    padded = spark.createDataFrame([(1, 2)], "` Family_Name ` int, `Genus_Name ` int")
    assert trim_column_names(padded).columns == ["Family_Name", "Genus_Name"]


def test_jobs_run_again_on_the_same_folder(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    for job in (warehouse.warehouse_load_job, warehouse.analysis_reports_job, warehouse.map_markers):
        first, second = (job(spark, d, f"{scratch}/{job.__name__}").collect() for _ in range(2))
        assert sorted(map(str, first)) == sorted(map(str, second))
