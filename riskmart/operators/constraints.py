"""Declared warehouse constraints, checked on DataFrames before any write.

Parquet tables accept primary keys, NOT NULL and lengths without enforcing them, so every
rule is evaluated here: row-level rules (nulls, lengths) in one pass per table, and key
rules (repeated values) with one partially aggregated group-by per key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.quality import union_all


@dataclass(frozen=True)
class TableSpec:
    name: str
    primary_key: str
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str


# The warehouse's declared rules: keys, required columns, uniqueness and text widths.
FAMILIES = TableSpec("families", "Family_ID", not_null=("Family_Name",), unique=("Family_Name",), max_length={"Family_Name": 255})
GENERA = TableSpec("genera", "Genus_ID", not_null=("Genus_Name", "Family_ID"), max_length={"Genus_Name": 255})
LANGUAGES = TableSpec(
    "languages",
    "Language_ID",
    max_length={
        "Language_ID": 50,
        "Language_Name": 255,
        "Status": 255,
        "ISO_Code": 10,
        "Macroarea": 50,
        "Countrycodes": 250,
    },
)
WAREHOUSE_SPECS = (FAMILIES, GENERA, LANGUAGES)
FOREIGN_KEYS = (
    ForeignKey("genera", "Family_ID", "families", "Family_ID"),
    ForeignKey("languages", "Family_ID", "families", "Family_ID"),
    ForeignKey("languages", "Genus_ID", "genera", "Genus_ID"),
)


def widen(spec: TableSpec, column: str, length: int) -> TableSpec:
    """The same spec with ``column`` allowed ``length`` characters."""
    widths = dict(spec.max_length)
    widths[column] = length
    return TableSpec(spec.name, spec.primary_key, spec.not_null, spec.unique, widths)


def _finding(table: str, rule: str, column: str, key):
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        key.cast("string").alias("key_value"),
    )


def row_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Null and length findings, all from one pass over the table."""
    pk = F.col(spec.primary_key)
    checks = [F.when(pk.isNull(), _finding(spec.name, "not_null", spec.primary_key, F.lit(None)))]
    for col in spec.not_null:
        checks.append(F.when(F.col(col).isNull(), _finding(spec.name, "not_null", col, pk)))
    for col, width in spec.max_length.items():
        checks.append(F.when(F.length(F.col(col)) > width, _finding(spec.name, "too_long", col, pk)))
    found = df.select(F.explode(F.array(*checks)).alias("f")).where(F.col("f").isNotNull())
    return found.select("f.*")


def key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Repeated primary keys ('pk_repeated') and repeated unique values ('unique')."""
    frames = []
    for col, rule in [(spec.primary_key, "pk_repeated")] + [(c, "unique") for c in spec.unique]:
        repeated = df.where(F.col(col).isNotNull()).groupBy(col).count().where("count > 1")
        frames.append(repeated.select(_finding(spec.name, rule, col, F.col(col)).alias("f")).select("f.*"))
    return union_all(frames)


def constraint_violations(tables: dict[str, DataFrame], specs=WAREHOUSE_SPECS) -> DataFrame:
    """Every finding of every spec, each identical finding once."""
    frames = []
    for spec in specs:
        df = tables[spec.name]
        frames.append(row_violations(df, spec))
        frames.append(key_violations(df, spec))
    return union_all(frames).distinct()


def foreign_key_violations(tables: dict[str, DataFrame], specs=WAREHOUSE_SPECS, keys=FOREIGN_KEYS) -> DataFrame:
    """Child rows whose non-null reference matches no parent row: table_name,
    column_name, key_value (the child's primary key) and Missing_ID."""
    pks = {spec.name: spec.primary_key for spec in specs}
    frames = []
    for fk in keys:
        child = tables[fk.child]
        parent_ids = tables[fk.parent].select(F.col(fk.parent_column).alias("__rm_pid")).distinct()
        missing = child.where(F.col(fk.column).isNotNull()).join(
            parent_ids, F.col(fk.column) == F.col("__rm_pid"), "left_anti"
        )
        frames.append(
            missing.select(
                F.lit(fk.child).alias("table_name"),
                F.lit(fk.column).alias("column_name"),
                F.col(pks[fk.child]).cast("string").alias("key_value"),
                F.col(fk.column).cast("int").alias("Missing_ID"),
            )
        )
    return union_all(frames).distinct()


def load_violations(tables: dict[str, DataFrame], specs=WAREHOUSE_SPECS, keys=FOREIGN_KEYS) -> DataFrame:
    """Constraint findings plus foreign-key findings as rule 'missing_parent'."""
    fks = foreign_key_violations(tables, specs, keys).select(
        "table_name", F.lit("missing_parent").alias("rule"), "column_name", "key_value"
    )
    return constraint_violations(tables, specs).unionByName(fks).distinct()
