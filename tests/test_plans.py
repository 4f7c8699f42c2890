"""Plan shape: built-in expressions only, limits before shuffles, pruned scans, and
results that do not depend on the partition count."""

import pytest

from riskmart.plans import changes, cleaning, warehouse


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        cleaning.merged_language_view,
        cleaning.dedupe_keep_first,
        cleaning.source_key_audit,
        cleaning.status_label_profile,
        warehouse.family_mart,
        warehouse.genus_mart,
        warehouse.constraint_violations,
        changes.change_log_compaction,
        warehouse.family_ranking,
    ],
)
def test_no_python_and_no_single_partition(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # A single-partition exchange is only allowed above a partial aggregate (a global
    # total moves one row per partition), never above input-sized rows.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "partial_" in lines[i + 1], line


def test_dedupe_limits_before_the_shuffle(spark, data_root):
    plan = _plan(cleaning.dedupe_keep_first(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_mart_scan_reads_only_needed_columns(spark, data_root):
    df = warehouse.family_mart(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    scan = next(line for line in plan.splitlines() if "wh_languages" in line and "FileScan" in line)
    assert "Language_Name" not in scan and "Countrycodes" not in scan


@pytest.mark.parametrize("query", [warehouse.family_ranking, cleaning.build_family_dimension, cleaning.dedupe_keep_first])
def test_results_do_not_depend_on_partition_count(spark, data_root, query):
    d = f"{data_root}/odd"
    results = []
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("1", "5", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, query(spark, d).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]
