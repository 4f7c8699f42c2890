"""Build the warehouse from a storage folder of delivered CSV exports."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmart.plans import build, cleaning, delivered, warehouse
from riskmart.sources.delivered import files_from_paths
from riskmart.sources.tables import LANGUAGES_SCHEMA
from riskmart.sources.versioned import VersionedSet


def delivered_files(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The files below ``<exports_dir>/<source>`` of each source, however deep.

    ``file_id`` follows the time of delivery, then the path, so the order in which storage lists
    files has no influence.
    """
    return reduce(DataFrame.unionByName, [files_from_paths(spark, f"{exports_dir}/{source}", source, recursive=True) for source in build.SOURCE_TABLES])


def unfit_values(rows: DataFrame, schema: T.StructType, key: str) -> DataFrame:
    """Values that the declared column types cannot hold and a load would turn into nulls.

    Returns ``key``, ``column_name``, ``value`` and ``declared_type``, one row per value.
    """
    found = []
    for field in schema:
        value = F.col(field.name)
        lost = value.isNotNull() & value.try_cast(field.dataType).isNull()
        found.append(F.when(lost, F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"), F.lit(field.dataType.simpleString()).alias("declared_type"))))
    return rows.select(key, F.explode(F.array_compact(F.array(*found))).alias("lost")).select(key, "lost.*")


def build_from_folder(spark: SparkSession, exports_dir: str, out_dir: str) -> DataFrame:
    """Delivered exports to the loaded warehouse, starting with no tables; returns the language rows.

    In every source the earliest delivered line of a code wins. Each run keeps its typed sources,
    quarantine and catalogue in a new folder below ``<out_dir>/runs``. What the declared columns cannot
    hold is listed in that folder's ``unfit``. The tables in ``<out_dir>/warehouse`` are created empty if absent,
    and replaced together only if the new ones violate no constraint. Findings are kept in
    ``<out_dir>/violations``; a build with findings leaves the warehouse as it was.
    """
    run_dir = f"{out_dir}/runs/{uuid.uuid4().hex}"
    stored = VersionedSet(spark, f"{out_dir}/warehouse")
    if stored.current_version() is None:
        stored.publish({name: spark.createDataFrame([], schema) for name, schema in warehouse.WAREHOUSE_SCHEMAS.items()})
    build.ingest_files(delivered_files(spark, exports_dir), f"{run_dir}/sources", summary=False)
    catalog = cleaning.write_catalog(spark, f"{run_dir}/sources", f"{run_dir}/catalog")
    languages = spark.read.parquet(catalog["languages"])
    unfit_values(languages, LANGUAGES_SCHEMA, "Language_ID").write.parquet(f"{run_dir}/unfit")
    delivered.export_csv(languages, f"{run_dir}/handoff", LANGUAGES_SCHEMA.fieldNames())
    tables = {
        "families": spark.read.parquet(catalog["families"]),
        "genera": spark.read.parquet(catalog["genera"]),
        "languages": delivered.bulk_load_csv(spark, f"{run_dir}/handoff", LANGUAGES_SCHEMA),
    }
    warehouse.load_warehouse(tables, f"{out_dir}/warehouse", f"{out_dir}/violations")
    return languages
