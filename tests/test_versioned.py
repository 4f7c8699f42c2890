"""Versioned publishing: readers see only committed versions, retries never reuse or
delete a folder, and jobs refuse to write over existing data."""

import pytest
from pyspark.errors import PySparkException

from riskmart.plans import cleaning
from riskmart.sources.versioned import VersionedSet, VersionedTable


def test_uncommitted_version_is_ignored_and_skipped(spark, scratch):
    table = VersionedTable(spark, scratch + "/t")
    table.publish(spark.createDataFrame([(1,)], "x int"))
    # An attempt that died before its commit: the folder exists without _SUCCESS.
    spark.createDataFrame([(99,)], "x int").write.parquet(scratch + "/t/v=00000002/_temporary/0")
    assert [r.x for r in table.read().collect()] == [1]
    assert table.publish(spark.createDataFrame([(2,)], "x int")) == 3
    assert table.versions() == [1, 3]
    assert [r.x for r in table.read().collect()] == [2]


def test_versioned_set_commits_parts_together(spark, scratch):
    sets = VersionedSet(spark, scratch + "/s")
    assert sets.read("a", schema=spark.createDataFrame([], "x int").schema).count() == 0
    sets.publish({"a": spark.createDataFrame([(1,)], "x int"), "b": spark.createDataFrame([(2,)], "y int")})
    assert sets.current_version() == 1
    assert [r.y for r in sets.read("b").collect()] == [2]


def test_job_refuses_an_existing_output_folder(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    cleaning.build_family_dimension(spark, d, out_dir=scratch + "/families")
    with pytest.raises(PySparkException):
        cleaning.build_family_dimension(spark, d, out_dir=scratch + "/families")
