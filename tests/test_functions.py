from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from riskmart import functions as fx


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_null_tokens_default_set(spark):
    values = ["", "NULL", "NaN", "NA", "nan", " NULL", "x"]
    got = _one(spark, [(v,) for v in values], "v string", fx.null_if_missing(F.col("v")))
    assert got == [None, None, None, "NA", "nan", " NULL", "x"]


def test_clean_status_rules(spark):
    # Made-up raw status spellings as they arrive in the catalogue export.
    values = ["'Extinct'\n", None, "''", "\textinct", "  Nearly Extinct\r", "NaN", "NULL", "not endangered ", "Safe"]
    got = _one(spark, [(v,) for v in values], "v string", fx.clean_status(F.col("v")))
    assert got == ["extinct", "unknown", "", "extinct", "nearly extinct", "unknown", "unknown", "not endangered", "safe"]


def test_clean_status_sql_keeps_tabs_and_nulls(spark):
    values = ["\textinct", None, " 'Moribund'\n ", "a\rb "]
    got = _one(spark, [(v,) for v in values], "v string", fx.clean_status_sql(F.col("v")))
    assert got == ["\textinct", None, "moribund", "a\rb"]


def test_normalize_label_keeps_accents(spark):
    values = [" Tupi-Guaraní ", "　Ab C\t", None, "NaN", "x\x1c"]
    got = _one(spark, [(v,) for v in values], "v string", fx.normalize_label(F.col("v")))
    assert got == ["tupi-guaraní", "ab c", None, None, "x"]


def test_strip_matches_python(spark):
    samples = [" a b ", "\x85x\xa0", " \t\r\n", "mid dle"]
    got = _one(spark, [(v,) for v in samples], "v string", fx.strip_ws(F.col("v")))
    assert got == [s.strip() for s in samples]


def test_parse_number(spark):
    values = ["\\N", "", "x", "NaN", "1d", " 1.5 ", "-2e3", ".5", "+7.", "inf", "12.5\n", "12.5\r"]
    plain = _one(spark, [(v,) for v in values], "v string", fx.parse_decimal_number(F.col("v")))
    trimmed = _one(spark, [(v,) for v in values], "v string", fx.parse_decimal_number(F.col("v"), trim=True))
    assert plain == [None, None, None, None, None, None, -2000.0, 0.5, 7.0, None, None, None]
    assert trimmed[5] == 1.5


def test_risk_and_color_disagree_on_purpose(spark):
    values = ["extinct", "not endangered", None]
    flags = _one(spark, [(v,) for v in values], "v string", fx.risk_flag(F.col("v")))
    colors = _one(spark, [(v,) for v in values], "v string", fx.marker_color(F.col("v")))
    assert flags == [1, 0, 0]
    assert colors == ["blue", "red", "blue"]


def test_rate_examples(spark):
    rows = [(23, 160), (1, 32), (12501, 25001), (23, 32), (0, 1), (5, 5), (2, 4)]
    got = _one(spark, rows, "e long, n long", fx.rate_percentage(F.col("e"), F.col("n")))
    assert [str(v) for v in got] == ["14.38", "3.13", "50.00", "71.88", "0.00", "100.00", "50.00"]


def test_rate_matches_exact_half_up(spark):
    rows = [(e, n) for n in range(1, 161) for e in range(0, n + 1)]
    got = _one(spark, rows, "e long, n long", fx.rate_percentage(F.col("e"), F.col("n")))
    want = [(Decimal(e) * 100 / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for e, n in rows]
    assert got == want


def test_rate_large_counts(spark):
    # Close to a half-way point: a double-based rounding would land on the wrong side.
    n = 2_000_000_001
    e = 1_000_000_000
    got = _one(spark, [(e, n)], "e long, n long", fx.rate_percentage(F.col("e"), F.col("n")))
    want = (Decimal(e) * 100 / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == [want]


def test_popup_escapes_and_blanks(spark):
    df = spark.createDataFrame([("A&B", "<f>", None, "x>y", "")], "l string, f string, g string, s string, m string")
    got = df.select(fx.popup_html("l", "f", "g", "s", "m")).first()[0]
    assert got == (
        "<strong>Language:</strong> A&amp;B<br><strong>Family:</strong> &lt;f&gt;<br><strong>Genus:</strong> "
        "<br><strong>Status:</strong> x&gt;y<br><strong>Macroarea:</strong> "
    )
