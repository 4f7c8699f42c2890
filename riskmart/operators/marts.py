"""The wide language table, endangerment-rate marts and ranked reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.functions import clean_status_sql, marker_color, popup_html, rate_percentage, risk_flag
from riskmart.operators.numbering import number_rows

MEASURES = ["Total_Languages", "Endangered_Languages", "Endangerment_Rate_Percentage"]


def denormalize(languages: DataFrame, families: DataFrame, genera: DataFrame) -> DataFrame:
    """The wide table: one row per language row, family and genus names in place of ids.

    The family comes from the language's own Family_ID, never through its genus. The
    status gets the refresh's cleaning (line feeds and ' removed, spaces trimmed,
    lower-cased). Dimension sides are small; Spark's size statistics pick a broadcast
    hash join for them and a shuffle join beyond the threshold.
    """
    fam = families.select(F.col("Family_ID").alias("__rm_fid"), "Family_Name")
    gen = genera.select(F.col("Genus_ID").alias("__rm_gid"), "Genus_Name")
    joined = languages.join(fam, languages["Family_ID"] == fam["__rm_fid"], "left").join(
        gen, languages["Genus_ID"] == gen["__rm_gid"], "left"
    )
    return joined.select(
        "Language_ID",
        "Language_Name",
        "ISO_Code",
        "Family_Name",
        "Genus_Name",
        clean_status_sql(F.col("Status")).alias("Status"),
        "Macroarea",
        "Latitude",
        "Longitude",
        "Countrycodes",
    )


def rate_mart(rows: DataFrame, keys: list[str], status_col: str = "Status") -> DataFrame:
    """Per group: rows, at-risk rows and the rounded at-risk percentage.

    A null key is a group of its own. The aggregation is partial on each map partition,
    so a family holding a large share of the rows costs one row per partition in the
    shuffle.
    """
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("Total_Languages"),
        F.sum(risk_flag(F.col(status_col))).cast("long").alias("Endangered_Languages"),
    )
    return agg.select(
        *keys,
        "Total_Languages",
        "Endangered_Languages",
        rate_percentage(F.col("Endangered_Languages"), F.col("Total_Languages")).alias("Endangerment_Rate_Percentage"),
    )


def family_mart(wide: DataFrame) -> DataFrame:
    return rate_mart(wide, ["Family_Name"])


def genus_mart(wide: DataFrame) -> DataFrame:
    return rate_mart(wide, ["Family_Name", "Genus_Name"])


def macroarea_mart(wide: DataFrame) -> DataFrame:
    return rate_mart(wide, ["Macroarea"])


#: Reports by group: the columns that each of them groups by.
RATE_REPORTS = {"family": ["Family_Name"], "genus": ["Family_Name", "Genus_Name"], "macroarea": ["Macroarea"]}


def all_rates(wide: DataFrame) -> DataFrame:
    """The family, genus and macroarea marts in one frame (``Report``, ``Group_1``, ``Group_2``, measures).

    The wide table is read once: its rows are counted per family, genus and macroarea
    together, and each report adds up these few counts.
    """
    keys = ["Family_Name", "Genus_Name", "Macroarea"]
    counts = wide.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(risk_flag(F.col("Status"))).alias("e"))
    # Spark numbers a set by the columns it leaves out, the last one as the lowest bit.
    left_out = {name: sum(1 << i for i, k in enumerate(reversed(keys)) if k not in used) for name, used in RATE_REPORTS.items()}
    report = F.create_map(*[F.lit(v) for name, number in left_out.items() for v in (number, name)])
    totals = counts.groupingSets([[F.col(k) for k in used] for used in RATE_REPORTS.values()], *keys).agg(
        F.grouping_id().cast("int").alias("left_out"), F.sum("n").alias("Total_Languages"), F.sum("e").alias("Endangered_Languages")
    )
    return totals.select(
        report[F.col("left_out")].alias("Report"),
        F.when(F.col("left_out") == left_out["macroarea"], F.col("Macroarea")).otherwise(F.col("Family_Name")).alias("Group_1"),
        F.col("Genus_Name").alias("Group_2"),
        "Total_Languages",
        "Endangered_Languages",
        rate_percentage(F.col("Endangered_Languages"), F.col("Total_Languages")).alias("Endangerment_Rate_Percentage"),
    )


def with_interval(rates: DataFrame, z: float = 1.96) -> DataFrame:
    """Add the Wilson score interval of each rate, in percent; 95% for the given ``z``.

    It stays within 0 and 100 and is wide for small groups, so groups of all sizes compare.
    """
    n, e = F.col("Total_Languages").cast("double"), F.col("Endangered_Languages").cast("double")
    p = e / n
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    middle, scale = p + z * z / (2 * n), 100 / (1 + z * z / n)
    return rates.select(
        "*",
        F.when(e == 0, F.lit(0.0)).otherwise(scale * (middle - half)).alias("Lower_Percentage"),
        F.when(e == n, F.lit(100.0)).otherwise(scale * (middle + half)).alias("Upper_Percentage"),
    )


def country_rates(wide: DataFrame) -> DataFrame:
    """Rates per country, and how many at-risk rows list no other country.

    A row counts once for each distinct code in ``Countrycodes``. Rows without any code form
    the null country.
    """
    codes = F.array_distinct(F.filter(F.split("Countrycodes", " "), lambda c: c != ""))
    rows = wide.select(codes.alias("codes"), risk_flag(F.col("Status")).alias("risk"))
    rows = rows.select(F.explode_outer("codes").alias("Country"), "risk", (F.coalesce(F.size("codes"), F.lit(0)) <= 1).alias("alone"))
    counts = rows.groupBy("Country").agg(
        F.count("*").alias("Total_Languages"),
        F.sum("risk").alias("Endangered_Languages"),
        F.count_if(F.col("alone") & (F.col("risk") == 1)).alias("Endangered_Only_Here"),
    )
    return counts.withColumn("Endangerment_Rate_Percentage", rate_percentage("Endangered_Languages", "Total_Languages"))


def rank_order(keys: list[str]) -> list[Column]:
    """Highest rate first, ties by the group keys ascending with nulls first."""
    return [F.col("Endangerment_Rate_Percentage").desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


def ranking(mart: DataFrame, keys: list[str], min_total: int | None = None, above_rate: float | None = None) -> DataFrame:
    """A ranked report: optional size and rate filters, then Position 1..n."""
    rows = mart
    if min_total is not None:
        rows = rows.where(F.col("Total_Languages") >= min_total)
    if above_rate is not None:
        rows = rows.where(F.col("Endangerment_Rate_Percentage") > F.lit(above_rate))
    numbered = number_rows(rows, rank_order(keys), "Position")
    return numbered.select("Position", *keys, *MEASURES)



def top_k_from_mart(mart: DataFrame, keys: list[str], k: int = 10, min_total: int | None = None) -> DataFrame:
    """Top ``k`` rows of a mart by rate without numbering the whole mart: Spark plans the
    ordered limit as TakeOrderedAndProject, keeping k rows per partition."""
    rows = mart if min_total is None else mart.where(F.col("Total_Languages") >= min_total)
    head = rows.orderBy(*rank_order(keys)).limit(k)
    w = Window.orderBy(*rank_order(keys))
    return head.select(F.row_number().over(w).cast("int").alias("Position"), *keys, *MEASURES)


def map_markers(wide: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """One marker per located row: coordinates, an escaped HTML popup and a colour.

    Colour is red when the status contains 'endangered' (so 'not endangered' is red and
    'extinct' blue); a null status is blue.
    """
    keys = key_cols or ["Language_ID"]
    located = wide.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    return located.select(
        *keys,
        "Latitude",
        "Longitude",
        popup_html(F.col("Language_Name"), F.col("Family_Name"), F.col("Genus_Name"), F.col("Status"), F.col("Macroarea")).alias(
            "Popup"
        ),
        marker_color(F.col("Status")).alias("Color"),
    )


def tile_counts(markers: DataFrame, coarsest: int = 2, finest: int = 10) -> DataFrame:
    """Markers and red markers per web-map tile (Mercator) and zoom level.

    Markers are counted once, at the finest level; a coarser tile is the sum of those
    inside it. Coordinates outside the globe are left out; both poles and longitude 180
    fall in the outermost tiles.
    """
    tiles = 2**finest
    lat, lon = F.col("Latitude").cast("double"), F.col("Longitude").cast("double")
    phi = F.radians(F.abs(lat))
    height = F.signum(lat) * F.ln(F.tan(phi) + 1 / F.cos(phi)) / F.pi()

    def tile(share: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.lit(tiles - 1), F.floor(share * tiles))).cast("int")

    finest_counts = (
        markers.where(lat.between(-90, 90) & lon.between(-180, 180))
        .groupBy(tile((lon + 180) / 360).alias("x"), tile((1 - height) / 2).alias("y"))
        .agg(F.count("*").alias("n"), F.count_if(F.col("Color") == "red").alias("red"))
    )
    zoomed = finest_counts.withColumn("Zoom", F.explode(F.sequence(F.lit(coarsest), F.lit(finest))))
    inside = {c: F.expr(f"shiftright({c}, {finest} - Zoom)") for c in ("x", "y")}
    return zoomed.groupBy("Zoom", inside["x"].alias("Tile_X"), inside["y"].alias("Tile_Y")).agg(
        F.sum("n").alias("Markers"), F.sum("red").alias("Red_Markers")
    )
