"""The delivered tables and the warehouse table schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FAMILIES_SCHEMA = T.StructType(
    [T.StructField("Family_ID", T.IntegerType()), T.StructField("Family_Name", T.StringType())]
)
GENERA_SCHEMA = T.StructType(
    [
        T.StructField("Genus_ID", T.IntegerType()),
        T.StructField("Genus_Name", T.StringType()),
        T.StructField("Family_ID", T.IntegerType()),
    ]
)
LANGUAGES_SCHEMA = T.StructType(
    [
        T.StructField("Language_ID", T.StringType()),
        T.StructField("Language_Name", T.StringType()),
        T.StructField("ISO_Code", T.StringType()),
        T.StructField("Family_ID", T.IntegerType()),
        T.StructField("Genus_ID", T.IntegerType()),
        T.StructField("Status", T.StringType()),
        T.StructField("Macroarea", T.StringType()),
        T.StructField("Latitude", T.DecimalType(9, 6)),
        T.StructField("Longitude", T.DecimalType(9, 6)),
        T.StructField("Countrycodes", T.StringType()),
    ]
)
LANGUAGE_COLUMNS = [f.name for f in LANGUAGES_SCHEMA.fields]

WIDE_COLUMNS = [
    "Language_ID",
    "Language_Name",
    "ISO_Code",
    "Family_Name",
    "Genus_Name",
    "Status",
    "Macroarea",
    "Latitude",
    "Longitude",
    "Countrycodes",
]


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def stream_path(sf_dir: str, name: str) -> str:
    """A delivered table's path for reading it as a stream.

    The last letter stands in brackets, which makes the path a pattern: Spark then takes a
    table stored as one file as well as a folder of part files.
    """
    path = table_path(sf_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One delivered table of a data folder, as Parquet."""
    return spark.read.parquet(table_path(sf_dir, name))
