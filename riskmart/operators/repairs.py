"""Suggested repairs for codes that the catalogue lacks.

A misspelt code is found again by its language's name. Two names at most two edits apart
share a piece: cut one of them in three, and at least one part is free of edits, so it stands
in the other name, moved by two places at most. One such part has no more edits before it than
parts, and no more behind it, which leaves few places to look at. Joining on these pieces finds
every such pair without comparing all names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions import strip_ws
from riskmart.session import checkpoint

MOST_EDITS = 2

#: The parts of a name, and where parts of names of about its size could stand in it.
_PIECES = """
explode(transform(sequence(0, {edits}), part -> struct(
  length({name}) AS size, part AS part,
  substring({name}, int(length({name}) * part / {parts}) + 1, int(length({name}) * (part + 1) / {parts}) - int(length({name}) * part / {parts})) AS piece)))
"""
_PLACES = """
explode(array_distinct(transform(
  filter(
    flatten(transform(sequence(greatest(0, length({name}) - {edits}), length({name}) + {edits}), size ->
      flatten(transform(sequence(0, {edits}), part ->
        transform(sequence(greatest(-part, length({name}) - size + part - {edits}), least(part, length({name}) - size - part + {edits})), moved -> struct(
          size AS size, part AS part, int(size * part / {parts}) + moved AS at,
          int(size * (part + 1) / {parts}) - int(size * part / {parts}) AS width)))))),
    p -> p.at >= 0 AND p.at + p.width <= length({name})),
  p -> struct(p.size AS size, p.part AS part, substring({name}, p.at + 1, p.width) AS piece))))
"""


def near_names(wanted: DataFrame, names: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """For each text of ``wanted``, the texts of ``names`` at the smallest distance up to ``edits``.

    Both have one column, ``wanted`` and ``name``, without repeats. A distance counts characters
    inserted, deleted or replaced. Returns ``wanted``, ``name`` and ``distance``; texts without a
    near name have no row.
    """
    same = F.col("wanted") == F.col("name")
    exact = wanted.join(names, same, "left_semi").select("wanted", F.col("wanted").alias("name"), F.lit(0).alias("distance"))
    misspelt = wanted.where("wanted IS NOT NULL").join(names, same, "left_anti")
    sizes = {"edits": edits, "parts": edits + 1}
    pieces = names.where("name IS NOT NULL").select("name", F.expr(_PIECES.format(name="name", **sizes)).alias("p")).select("name", "p.*")
    places = misspelt.select("wanted", F.expr(_PLACES.format(name="wanted", **sizes)).alias("p")).select("wanted", "p.*")
    # Spark takes the pieces to be as few as their texts, and would broadcast a table many times the allowed size.
    pairs = places.join(pieces.hint("merge"), ["size", "part", "piece"]).select("wanted", "name", F.levenshtein("wanted", "name", edits).alias("distance"))
    # A rank, unlike a minimum, lets Spark drop the farther names of each partition before the shuffle.
    rank = F.rank().over(Window.partitionBy("wanted").orderBy("distance"))
    nearest = pairs.where("distance >= 0").withColumn("rank", rank).where("rank = 1").drop("rank").distinct()
    return exact.unionByName(nearest)


def suggest_codes(orphans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The catalogue line that each orphan most likely means, by name and then by code.

    ``orphans`` has ``source``, ``key_value`` and ``Name``, and ``catalogue`` has ``line_no``,
    ``id`` and ``name``. Names are compared trimmed and lower-cased. Ties go to the nearest code
    and then to the earliest line. Every orphan is returned, without a suggestion if no name is
    within ``MOST_EDITS``.
    """
    orphans = checkpoint(orphans)  # read three times, and finding them takes joins of whole sources
    lines = catalogue.select("line_no", "id", strip_ws("name").alias("shown"), F.lower(strip_ws("name")).alias("name"))
    asked = orphans.select("source", "key_value", "Name", F.lower(strip_ws("Name")).alias("wanted"))
    near = near_names(asked.select("wanted").distinct(), lines.select("name").distinct())
    order = F.struct(F.levenshtein("key_value", "id").alias("edits"), "line_no", "id", "shown", "distance")
    best = asked.drop("Name").join(near, "wanted").join(lines, "name").groupBy("source", "key_value").agg(F.min(order).alias("best"))
    return orphans.join(best, ["source", "key_value"], "left").select(
        "source",
        "key_value",
        "Name",
        F.col("best.id").alias("Suggested_ID"),
        F.col("best.shown").alias("Suggested_Name"),
        F.col("best.distance").alias("Name_Distance"),
    )
