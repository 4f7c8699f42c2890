r"""Secrets in text: three fixed patterns, and random-looking strings found by a test battery.

The fixed patterns are assignments of a password, token or key, access keys, and long
hexadecimal strings. Besides, every long unbroken string over a known encoding (hexadecimal,
Base32, digits with letters of one case, or Base64) is tested for randomness: a chi-squared
test that its characters use the alphabet evenly, a runs test, and a serial correlation test.
A key passes all three; words, paths and repeated filler fail at least one. A string with
slashes may be a path that holds a key, so if it fails, each part between slashes is tested.

A rejected test dismisses a string, so a false discovery is a secret lost. The smallest
p-value of the three, corrected for three tests, goes through the Benjamini-Hochberg
procedure within each encoding and length class, because long strings fail far more easily
than short ones. Thresholds come from counts per p-value bin, a table that stays small
however many strings there are. What is not dismissed is reported.

Everything is a DataFrame expression. Positions are in code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Each kind with a pattern, the group that must have a least length, and that length.
PATTERNS = (("assign", ASSIGN, 1, 6), ("access", r"AKIA[A-Z0-9]{16,}", 0, 20), ("hex", r"[0-9a-f]{24,}", 0, 24))
KINDS = (*(p[0] for p in PATTERNS), "random")
#: Long strings that some encoding could have produced, and such strings between slashes.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}"
PART = r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{24,}={0,2}"
#: What any hexadecimal or candidate string holds; most texts have no run that long.
LONG_RUN = "[A-Za-z0-9+/_-]{24}"
FALSE_DISCOVERY_RATE = 0.01
REPLACEMENT = "[secret]"
#: Encodings from the smallest alphabet on: what their strings look like, and their digits in order.
ENCODINGS = (
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", "^([a-z2-7]+|[A-Z2-7]+)$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("base36", "^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", "", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
BINS_PER_DECADE = 20


def _may_hold(text: Column, kind: str) -> Column:
    """A cheap test that every text with a match passes."""
    if kind == "access":
        return text.contains("AKIA")
    if kind == "assign":
        lower = F.lower(text)
        found = [lower.contains(w) for w in ("password", "passwd", "secret", "token", "key")]
        return found[0] | found[1] | found[2] | found[3] | found[4]
    return F.col("_long_run")


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost matches that do not overlap, as an array of (start, end, kind, value)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    lengths = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit")), lambda x: F.struct(F.char_length(x["gap"]).alias("gap"), F.char_length(x["hit"]).alias("hit")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<s:int,e:int>>").alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + x["gap"]
        end = begin + F.coalesce(x["hit"], F.lit(0))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(F.struct(begin.alias("s"), end.alias("e")))).alias("spans"))

    placed = F.aggregate(lengths, start, step, lambda acc: acc["spans"])
    spans = F.zip_with(placed, values, lambda p, v: F.struct(p["s"].alias("s"), p["e"].alias("e"), F.lit(kind).alias("kind"), v.alias("value")))
    kept = F.filter(spans, lambda x: F.char_length(x["value"]) >= least)
    return F.when(_may_hold(text, kind) & text.rlike(pattern), kept).otherwise(F.array().cast("array<struct<s:int,e:int,kind:string,value:string>>"))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z, to about one part in ten million."""
    x = F.abs(z) / 2**0.5
    t = 1 / (1 + 0.5 * x)
    terms = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806, 0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277)
    series = F.lit(terms[-1])
    for c in reversed(terms[:-1]):
        series = series * t + c
    half = t * F.exp(-x * x + series) / 2
    return F.when(z >= 0, half).otherwise(1 - half)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def randomness(value: Column) -> Column:
    """The battery's result for a string: (encoding, n, p).

    The encoding is the first of ``ENCODINGS`` that it can be. A character's code is its place
    in the encoding's alphabet. ``p`` is small if the string is unlikely to be random; for
    fewer than two characters it is 1.
    """
    body = F.regexp_replace(value, "=+$", "")
    number = F.when(body.rlike(ENCODINGS[0][1]), 1).when(body.rlike(ENCODINGS[1][1]), 2).when(body.rlike(ENCODINGS[2][1]), 3).otherwise(4)
    read = _let(
        F.struct(
            F.when(number < 4, F.lower(body)).otherwise(F.translate(body, "-_", "+/")).alias("text"),
            F.element_at(F.array(*(F.lit(digits) for *_, digits in ENCODINGS)), number).alias("alphabet"),
            F.element_at(F.array(*(F.lit(name) for name, *_ in ENCODINGS)), number).alias("encoding"),
        ),
        lambda s: F.struct(
            F.transform(F.filter(F.split(s["text"], ""), lambda c: c != ""), lambda c: (F.instr(s["alphabet"], c) - 1).cast("double")).alias("codes"),
            s["encoding"].alias("encoding"),
            F.length(s["alphabet"]).cast("double").alias("k"),
        ),
    )
    return _let(_let(read, _sums), _battery)


def _add(items: Column) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda a, x: a + x.cast("double"))


def _sums(s: Column) -> Column:
    codes, k = s["codes"], s["k"]
    following = F.slice(codes, 2, 1 << 30)
    center = (k - 1) / 2
    same = F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda d: d == c)).cast("double"), F.lit(2.0)))
    turns = F.zip_with(codes, following, lambda a, b: F.coalesce(((a >= k / 2) != (b >= k / 2)).cast("int"), F.lit(0)))
    products = F.zip_with(codes, following, lambda a, b: F.coalesce((a - center) * (b - center), F.lit(0.0)))
    return F.struct(
        s["encoding"].alias("encoding"), k.alias("k"), F.size(codes).cast("double").alias("n"), _add(same).alias("squares"),
        _add(F.transform(codes, lambda c: (c >= k / 2).cast("int"))).alias("high"), (1 + _add(turns)).alias("runs"), _add(products).alias("products"),
    )


def _battery(s: Column) -> Column:
    n, k = s["n"], s["k"]
    # The tail of the chi-squared statistic by Wilson and Hilferty, with the degrees of freedom that match its exact variance.
    chi = k / n * s["squares"] - n
    df, scale = (k - 1) / (1 - 1 / n), 1 - 1 / n
    uniform = (F.cbrt(F.greatest(chi, F.lit(0.0)) / scale / df) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df))
    expected = 1 + 2 * s["high"] * (n - s["high"]) / n
    spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
    order = F.abs((s["runs"] - expected) / spread)
    serial = F.abs(s["products"] / ((k * k - 1) / 12) / F.sqrt(n - 1))
    least = F.least(_upper_tail(uniform), 2 * _upper_tail(order), 2 * _upper_tail(serial))
    return F.struct(s["encoding"].alias("encoding"), n.alias("n"), F.when(n >= 2, F.least(F.lit(1.0), 3 * least)).otherwise(1.0).alias("p"))


def _bin(result: Column) -> Column:
    """The p-value as a number of steps down from 1."""
    return F.least(F.lit(300 * BINS_PER_DECADE), F.floor(-F.log10(F.greatest(result["p"], F.lit(1e-300))) * BINS_PER_DECADE)).cast("int")


def _class(result: Column) -> Column:
    """Encoding and doubling of length, within which strings are compared."""
    return F.concat_ws(":", result["encoding"], F.floor(F.log2(result["n"])))


def _candidates(text: Column) -> Column:
    return _spans(text, "random", CANDIDATE, 0, 24)


def _parts(spans: Column) -> Column:
    """The long strings between slashes of the given ones."""

    def within(x: Column) -> Column:
        return F.transform(_spans(x["value"], "random", PART, 0, 24), lambda p: F.struct((x["s"] + p["s"]).alias("s"), (x["s"] + p["e"]).alias("e"), p["kind"].alias("kind"), p["value"].alias("value")))

    return F.flatten(F.transform(F.filter(spans, lambda x: x["value"].contains("/")), within))


def dismissal_limits(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[str, int]:
    """Per encoding and length class, the p-value bin from which strings are not random.

    Of the strings dismissed, at most a share ``rate`` should be random. Lengths are classed
    by doubling, so there are a few dozen limits at most, whatever the input.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(text.alias("text")).where(text.rlike(LONG_RUN)).withColumn("_long_run", F.lit(True))
    found = texts.select("_long_run", _candidates(F.col("text")).alias("c"))
    values = found.select(F.explode(F.concat("c", _parts(F.col("c")))).alias("c")).select("c.value").distinct()
    tested = values.select(randomness(F.col("value")).alias("r")).select(_class(F.col("r")).alias("class"), _bin(F.col("r")).alias("bin"))
    group = Window.partitionBy("class")
    smaller = group.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    counts = tested.groupBy("class", "bin").agg(F.count("*").alias("m"))
    ranked = counts.withColumn("rank", F.sum("m").over(smaller)).withColumn("all", F.sum("m").over(group))
    largest_p = F.pow(F.lit(10.0), -F.col("bin") / BINS_PER_DECADE)
    limits = ranked.where(largest_p <= rate * F.col("rank") / F.col("all")).groupBy("class").agg(F.min("bin"))
    return {row[0]: row[1] for row in limits.collect()}


def with_secrets(docs: DataFrame, limits: dict[str, int]) -> DataFrame:
    """``docs`` with the secrets of ``text``: ``base_spans`` of the fixed patterns, and all ``spans``.

    Both are arrays of (start, end, kind), by start and then in the order of ``KINDS``. Kinds
    are ``assign``, ``access``, ``hex`` and ``random``; spans of different kinds may overlap.
    ``limits`` comes from ``dismissal_limits``. Null and empty texts have none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = F.create_map(*(F.lit(x) for item in {"": 0, **limits}.items() for x in item))

    def random(value: Column) -> Column:
        return _let(randomness(value), lambda r: _bin(r) < F.coalesce(F.try_element_at(known, _class(r)), F.lit(1 << 30)))

    def ordered(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, KINDS))
        keyed = F.transform(spans, lambda x: F.struct(x["s"].alias("s"), F.array_position(kinds, x["kind"]).alias("k"), x["e"].alias("e"), x["kind"].alias("kind")))
        return F.transform(F.array_sort(keyed), lambda x: F.struct(x["s"].alias("start"), x["e"].alias("end"), x["kind"].alias("kind")))

    found = docs.withColumn("_long_run", text.rlike(LONG_RUN))
    found = found.withColumn("_base", F.concat(*(_spans(text, *p) for p in PATTERNS))).withColumn("_more", _candidates(text))
    found = found.withColumn("_random", F.filter("_more", lambda x: random(x["value"])))
    found = found.withColumn("_parts", _parts(F.array_except("_more", "_random")))
    found = found.withColumn("_more", F.concat("_random", F.filter("_parts", lambda x: random(x["value"])))).drop("_random", "_parts")
    return found.withColumn("base_spans", ordered(F.col("_base"))).withColumn("spans", ordered(F.concat("_base", "_more"))).drop("_base", "_more", "_long_run")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; no row is dropped.

    Overlapping secrets are replaced as one. ``n_chars``, where there is one, follows the
    text. Null texts stay null, and texts without secrets stay as they are.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, x: Column) -> Column:
        gap = F.substring(F.col("text"), acc["at"] + 1, F.greatest(x["start"] - acc["at"], F.lit(0)))
        new = F.when(x["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(REPLACEMENT))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], x["end"]).alias("at"), new.alias("out"))

    redacted = F.aggregate("spans", start, step, lambda acc: F.concat(acc["out"], F.substring(F.col("text"), acc["at"] + 1, F.lit(2**31 - 1))))
    found = with_secrets(docs.select("text", F.struct("*").alias("_row")), dismissal_limits(docs))
    new = F.when(F.size("spans") > 0, redacted).otherwise(F.col("text"))
    out = found.select("_row", new.alias("_text")).select("_row.*", "_text").withColumn("text", F.col("_text")).drop("_text")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts per fixed pattern and digests of the spans."""
    docs = read_table(spark, data_dir, "documents")
    found = with_secrets(docs.select("doc_id", "text"), dismissal_limits(docs))

    def joined(column: str) -> Column:
        return F.array_join(F.transform(column, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))
