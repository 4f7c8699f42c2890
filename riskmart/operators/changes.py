"""Applying change logs: language upserts and deletes, dimension deletes and rekeys.

Language changes carry a sequence number; the highest per key wins, so replayed or late
deliveries cannot undo newer changes and applying the same log twice changes nothing.

Dimension changes are applied in ``change_id`` order. Because a rekeyed id can be rekeyed
again (or deleted) later, each change is linked to the next one of the id it gave. Doubling
these links resolves a chain of n changes in about log2(n) joins, over the change log alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.constraints import LANGUAGES
from riskmart.session import checkpoint
from riskmart.sources.tables import LANGUAGE_COLUMNS


def latest_per_key(changes: DataFrame, key: str = "Language_ID", order: str = "seq") -> DataFrame:
    """Each key's change with the highest ``order`` (identical repeats count once).

    The first-row window is limited on each map partition before the shuffle, so a hot
    key contributes at most one row per partition.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return changes.withColumn("__rm_rn", F.row_number().over(w)).where("__rm_rn = 1").drop("__rm_rn")


def apply_upserts(base: DataFrame, latest: DataFrame, key: str = "Language_ID", columns=LANGUAGE_COLUMNS) -> DataFrame:
    """Replace every base row of a changed key by the change's row, or drop it for 'D'.

    'I' and 'U' both upsert. Keys without a change keep all their rows.
    """
    untouched = base.join(latest.select(key), key, "left_anti")
    upserts = latest.where(F.col("op") != "D").select(*columns)
    return untouched.select(*columns).unionByName(upserts)


#: How many consecutive ``seq`` values of one key are put in order within one group.
SEQS_PER_SPAN = 1 << 16


def previous_state(changes: DataFrame, first: DataFrame, key: str = "Language_ID") -> DataFrame:
    """``changes`` (key, ``seq``, ``state`` and more) with the ``state`` before each, as ``before``.

    The earliest change of a key follows ``first_state`` of ``first`` (one row per key), or
    null. A key's changes are ordered in spans of ``seq``, and only the last state of each
    span is carried to the next one, so a key with very many changes is spread over tasks.
    """
    spans = changes.withColumn("__span", F.floor(F.col("seq") / SEQS_PER_SPAN))
    ends = spans.groupBy(key, "__span").agg(F.max_by("state", "seq").alias("__last")).join(first, key, "left")
    earlier = F.lag("__last").over(Window.partitionBy(key).orderBy("__span"))
    carried = ends.select(key, "__span", F.coalesce(earlier, "first_state").alias("__carried"))
    within = F.lag("state").over(Window.partitionBy(key, "__span").orderBy("seq"))
    joined = spans.withColumn("before", within).join(carried, [key, "__span"])
    return joined.withColumn("before", F.coalesce("before", "__carried")).drop("__span", "__carried")


def refusals(changes: DataFrame, languages: DataFrame, families: DataFrame, genera: DataFrame) -> DataFrame:
    """Every change, once, with the ``Reason`` why the declared constraints refuse it, or null.

    Changes are judged in ``seq`` order, and refused ones have no effect on later ones. Whether
    a language exists before a change depends only on the last valid insert or delete before
    it, refused or not: after the one it exists, after the other it does not. So no change has
    to wait for the verdict on another, and spans of ``seq`` are judged apart.
    """
    key = "Language_ID"
    known = {"Family_ID": families, "Genus_ID": genera}
    rows = changes.dropDuplicates(["seq"]).withColumn("__span", F.floor(F.col("seq") / SEQS_PER_SPAN))
    for column, parents in known.items():
        ids = parents.select(F.col(column).alias(f"__{column}")).distinct()
        rows = rows.join(ids, F.col(column) == F.col(f"__{column}"), "left")
    too_long = reduce(Column.__or__, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in LANGUAGES.max_length.items()])
    lost = {c: F.col(c).isNotNull() & F.col(f"__{c}").isNull() for c in known}
    fault = F.when(F.col("op") == "D", None).when(too_long, "too_long").when(lost["Family_ID"], "missing_family").when(lost["Genus_ID"], "missing_genus")
    rows = rows.withColumn("__fault", fault).drop(*[f"__{c}" for c in known])
    rows = rows.withColumn("__sets", F.when(F.col("op") == "D", False).when((F.col("op") == "I") & F.col("__fault").isNull(), True))

    def before(value: str, *group: str, order: str) -> Column:
        return F.last(value, ignorenulls=True).over(Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    ends = rows.groupBy(key, "__span").agg(F.max_by("__sets", F.when(F.col("__sets").isNotNull(), F.col("seq"))).alias("__last"))
    first = languages.select(key).distinct().withColumn("__first", F.lit(True))
    carried = ends.join(first, key, "left").select(key, "__span", F.coalesce(before("__last", key, order="__span"), "__first", F.lit(False)).alias("__carried"))
    rows = rows.withColumn("__within", before("__sets", key, "__span", order="seq")).join(carried, [key, "__span"])
    exists = F.coalesce("__within", "__carried")
    reason = F.when((F.col("op") == "I") & exists, "repeated_key").when((F.col("op") != "I") & ~exists, "no_such_language").otherwise(F.col("__fault"))
    return rows.select(*changes.columns, reason.alias("Reason"))


def dimension_changes(changes: DataFrame, dim: str, ops: tuple[str, ...] = ("delete", "rekey")) -> DataFrame:
    """One dimension's changes as (change_id, op, old_id, new_id)."""
    return changes.where((F.col("dim") == dim) & F.col("op").isin(*ops)).select(
        "change_id", "op", F.col("old_id").cast("int"), F.col("new_id").cast("int")
    )


def _following_changes(changes: DataFrame) -> DataFrame:
    """Each rekey (``at``) with the earliest later change (``next``) of the id it gave."""
    leaves = changes.select(F.col("old_id").alias("id"), "change_id", F.col("change_id").alias("leaves"), F.lit(False).alias("arrives"))
    arrives = changes.where("op = 'rekey'").select(F.col("new_id").alias("id"), "change_id", F.lit(None).cast("long").alias("leaves"), F.lit(True).alias("arrives"))
    later = Window.partitionBy("id").orderBy(F.desc("change_id")).rangeBetween(Window.unboundedPreceding, -1)
    steps = leaves.unionByName(arrives).where("id IS NOT NULL").withColumn("next", F.min("leaves").over(later))
    return steps.where("arrives AND next IS NOT NULL").select(F.col("change_id").alias("at"), "next")


def trace_ids(starts: DataFrame, changes: DataFrame) -> DataFrame:
    """Follow ids through ordered changes.

    ``starts`` has ``orig`` (an id) and optionally ``stop_at`` (ignore changes with
    change_id >= stop_at). From each id, the earliest later change naming the current id
    applies: a rekey moves it to new_id, a delete ends it. Returns (orig, final_id,
    deleted_at) with deleted_at the change_id of the delete, null if the id survives.
    """
    if "stop_at" not in starts.columns:
        starts = starts.withColumn("stop_at", F.lit(None).cast("long"))
    # jumps[k] leads 2^k changes ahead; it is empty once no chain is that long.
    jumps, jump = [], checkpoint(_following_changes(changes))
    while not jump.isEmpty():
        jumps.append(jump)
        onward = jump.select(F.col("at").alias("next"), F.col("next").alias("beyond"))
        jump = checkpoint(jump.join(onward, "next").select("at", F.col("beyond").alias("next")))

    def allowed(change: str) -> Column:
        return F.col(change).isNotNull() & (F.col("stop_at").isNull() | (F.col(change) < F.col("stop_at")))

    first = changes.groupBy(F.col("old_id").alias("orig")).agg(F.min("change_id").alias("first"))
    traced = starts.select("orig", "stop_at").join(first, "orig", "left").select("orig", "stop_at", F.when(allowed("first"), F.col("first")).alias("at"))
    for jump in reversed(jumps):
        traced = traced.join(jump, "at", "left").select("orig", "stop_at", F.when(allowed("next"), F.col("next")).otherwise(F.col("at")).alias("at"))
    last = changes.select(F.col("change_id").alias("at"), "op", "new_id")
    return checkpoint(
        traced.join(last, "at", "left").select(
            "orig",
            F.when(F.col("at").isNull(), F.col("orig")).when(F.col("op") == "rekey", F.col("new_id")).alias("final_id"),
            F.when(F.col("op") == "delete", F.col("at")).cast("long").alias("deleted_at"),
        )
    )


def remap(df: DataFrame, col: str, traced: DataFrame, only_known: DataFrame | None = None) -> DataFrame:
    """Replace ``col`` by its traced final id (null when deleted).

    Values that no change touches are kept. With ``only_known`` (a one-column frame of
    ids), values outside it are kept as they are even when a change names them.
    """
    mapping = traced.select(F.col("orig").alias("__m_orig"), F.col("final_id").alias("__m_final"), F.lit(True).alias("__m_hit"))
    if only_known is not None:
        mapping = mapping.join(only_known.select(F.col(only_known.columns[0]).alias("__m_orig")).distinct(), "__m_orig", "left_semi")
    joined = df.join(mapping, F.col(col) == F.col("__m_orig"), "left")
    return joined.withColumn(col, F.when(F.col("__m_hit"), F.col("__m_final")).otherwise(F.col(col))).drop(
        "__m_orig", "__m_final", "__m_hit"
    )


def rekey_map(changes: DataFrame) -> DataFrame:
    """(orig, final_id) for every id some rekey names, rekeys applied in order to the
    ids current at that point; deletes ignored."""
    starts = changes.select(F.col("old_id").alias("orig")).distinct()
    return trace_ids(starts, changes.where(F.col("op") == "rekey"))


def apply_dimension_changes(changes: DataFrame, families: DataFrame, genera: DataFrame, languages: DataFrame):
    """Apply family and genus deletes and rekeys in change order, cascading as the
    declared foreign keys do.

    A family delete removes the family and its genera, and clears the ids on the
    languages that pointed at them; a genus delete removes the genus and clears it on
    languages; a rekey changes the id everywhere it is referenced. A change naming an id
    that no dimension row holds at that point changes nothing, and references that match
    no dimension row are left as they are.

    Returns (families, genera, languages).
    """
    fam_changes = dimension_changes(changes, "family")
    gen_changes = dimension_changes(changes, "genus")

    fam_ids = families.select(F.col("Family_ID").alias("orig")).where(F.col("orig").isNotNull()).distinct()
    fam_trace = trace_ids(fam_ids.join(fam_changes.select(F.col("old_id").alias("orig")), "orig", "left_semi"), fam_changes)

    # A genus stops taking genus changes once its family is deleted (it is removed then).
    family_end = fam_trace.where(F.col("deleted_at").isNotNull()).select(
        F.col("orig").alias("__f_orig"), F.col("deleted_at").alias("stop_at")
    )
    gen_rows = genera.where(F.col("Genus_ID").isNotNull()).join(family_end, F.col("Family_ID") == F.col("__f_orig"), "left")
    gen_starts = gen_rows.select(F.col("Genus_ID").alias("orig"), "stop_at")
    touched = gen_starts.join(gen_changes.select(F.col("old_id").alias("orig")), "orig", "left_semi").unionByName(
        gen_starts.where(F.col("stop_at").isNotNull())
    ).distinct()
    gen_trace = trace_ids(touched, gen_changes)
    gen_gone = gen_trace.join(
        gen_starts.where(F.col("stop_at").isNotNull()).select("orig", F.lit(True).alias("__fam_gone")), "orig", "left"
    ).select(
        "orig",
        F.when(F.col("__fam_gone") | F.col("deleted_at").isNotNull(), F.lit(None).cast("int")).otherwise(F.col("final_id")).alias("final_id"),
    )

    deleted_families = fam_trace.where(F.col("deleted_at").isNotNull()).select(F.col("orig").alias("Family_ID"))
    new_families = remap(families.join(deleted_families, "Family_ID", "left_anti"), "Family_ID", fam_trace)
    kept_genera = genera.join(
        gen_gone.where(F.col("final_id").isNull()).select(F.col("orig").alias("Genus_ID")), "Genus_ID", "left_anti"
    )
    new_genera = remap(remap(kept_genera, "Genus_ID", gen_gone), "Family_ID", fam_trace, only_known=fam_ids)
    new_languages = remap(
        remap(languages, "Family_ID", fam_trace, only_known=fam_ids),
        "Genus_ID",
        gen_gone,
        only_known=genera.select("Genus_ID"),
    )
    return new_families, new_genera, new_languages
