"""Cleaning, typing and rate expressions.

Every function returns a Spark ``Column`` built from built-in functions, so the work stays
inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a raw source uses for a missing value. Only exact matches count: ' NULL', 'null',
# 'NA' and 'nan' are kept as text.
MISSING_TOKENS = ("", "NULL", "NaN")
# The wider set pandas' CSV reader treats as missing by default. It erases valid values
# such as the country code 'NA', so it is only used when asked for.
WIDE_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Every code point Python's str.strip() removes: the Unicode White_Space characters plus
# the four ASCII separators U+001C..U+001F.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The endangerment labels that count a language as at risk.
AT_RISK_LABELS = (
    "endangered",
    "nearly extinct",
    "moribund",
    "critically endangered",
    "extinct",
    "definitely endangered",
    "severely endangered",
    "vulnerable",
    "threatened",
)

# A decimal number: optional sign, digits with an optional point, optional exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c, tokens=MISSING_TOKENS) -> Column:
    """True when a text value is null or one of the missing-value ``tokens``."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def null_if_missing(c, tokens=MISSING_TOKENS) -> Column:
    """The value, or null when it is one of the missing-value ``tokens``."""
    c = _col(c)
    return F.when(~is_missing(c, tokens), c)


def missing_key(c) -> Column:
    """A join- and group-friendly key: missing codes all become '' (which no real code
    can be, since '' is itself a missing token), so a plain equi-join matches missing
    with missing and nothing else, and no null-safe rewrite is needed."""
    c = _col(c)
    return F.when(is_missing(c), F.lit("")).otherwise(c)


def nan_to_null(c) -> Column:
    """A double with NaN turned into null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space, as Python's str.strip() does."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def clean_status(c, default: str = "unknown") -> Column:
    """Cleaning-run status rule: a missing value gives ``default``; otherwise every ' and
    line feed is removed, Unicode white space is trimmed and the text lower-cased."""
    c = _col(c)
    cleaned = F.lower(strip_ws(F.translate(c, "'\n", "")))
    return F.when(is_missing(c), F.lit(default)).otherwise(cleaned)


def clean_status_sql(c) -> Column:
    """Wide-table refresh status rule: remove ' and line feeds, trim spaces (U+0020) only,
    lower-case; a null stays null and no token counts as missing."""
    return F.lower(F.trim(F.translate(_col(c), "'\n", "")))


def normalize_label(c, default: str | None = None) -> Column:
    """Family or genus name: trimmed of Unicode white space and lower-cased; a missing
    value gives ``default`` (null unless given)."""
    c = _col(c)
    cleaned = F.lower(strip_ws(c))
    missing = F.lit(default) if default is not None else F.lit(None).cast("string")
    return F.when(is_missing(c), missing).otherwise(cleaned)


def at_risk(status) -> Column:
    """True when a cleaned status is exactly one of the at-risk labels (null gives false)."""
    return F.coalesce(_col(status).isin(*AT_RISK_LABELS), F.lit(False))


def risk_flag(status) -> Column:
    """1 for an at-risk status, else 0."""
    return F.when(at_risk(status), F.lit(1)).otherwise(F.lit(0))


def rate_percentage(endangered, total) -> Column:
    """100 x endangered / total, rounded half up to two places, as DECIMAL(5,2).

    Computed in integer arithmetic, floor((20000*e + n) / (2n)) hundredths, so no
    intermediate rounding can move a value across a half-way point however large the
    counts are. A zero total gives null.
    """
    e = _col(endangered).cast("long")
    n = _col(total).cast("long")
    num = e * 20000 + n
    den = n * 2
    # (num - num % den) / den is an exact integer, so the decimal division cannot round.
    q = F.when(n > 0, (num - num % den).cast("decimal(38,0)") / den.cast("decimal(38,0)"))
    return (q.cast("decimal(10,0)") * F.lit(Decimal("0.01"))).cast("decimal(5,2)")


def parse_decimal_number(c, trim: bool = False) -> Column:
    """A DOUBLE when the text is a decimal number (optional sign and exponent), else null.

    'NaN', 'inf', '1d' and '\\N' are not numbers here, although a plain cast accepts some
    of them. With ``trim`` surrounding Unicode white space is removed first.
    """
    c = _col(c)
    if trim:
        c = strip_ws(c)
    return F.when(c.rlike(_NUMBER_PATTERN), c.try_cast("double"))


def html_escape(c) -> Column:
    """Escape &, < and > for HTML text; a null becomes empty text."""
    c = F.coalesce(_col(c), F.lit(""))
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def popup_html(language, family, genus, status, macroarea) -> Column:
    """The map popup: five labelled, HTML-escaped values separated by line breaks."""
    parts = [
        ("Language", language),
        ("Family", family),
        ("Genus", genus),
        ("Status", status),
        ("Macroarea", macroarea),
    ]
    pieces = []
    for i, (label, value) in enumerate(parts):
        if i:
            pieces.append(F.lit("<br>"))
        pieces.append(F.lit(f"<strong>{label}:</strong> "))
        pieces.append(html_escape(value))
    return F.concat(*pieces)


def marker_color(status) -> Column:
    """'red' when the status contains 'endangered' (case matters), else 'blue'."""
    return F.when(F.coalesce(_col(status).contains("endangered"), F.lit(False)), F.lit("red")).otherwise(F.lit("blue"))
