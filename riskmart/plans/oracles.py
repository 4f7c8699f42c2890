"""Reference SQL that states what the named queries return, for checking them in DuckDB.

Each ``sql/<query>.sql`` file is written for DuckDB over the delivered tables registered
as views under their own names. Files may use these placeholders:

    {ws}           the Unicode white-space characters Python's str.strip() removes
    {at_risk}      the at-risk status labels
    {rate}         the rounded percentage from Endangered_Languages and Total_Languages
    {esc:COL}      COL escaped for HTML, null as empty text
    {merged}       shared CTEs: kept raw rows merged, families and genera numbered
    {wide}         shared CTE: the wide table over the warehouse tables
    {constraints}  shared CTEs: constraint and foreign-key findings over fam, gen, lang
    {upserted}     shared CTEs: the language table with the change log applied
"""

from __future__ import annotations

import re
from pathlib import Path

from riskmart.functions.text import AT_RISK_LABELS, UNICODE_WHITESPACE

SQL_DIR = Path(__file__).with_name("sql")

_FRAGMENTS = {
    "merged": "_merged_rows.sql",
    "wide": "_wide_rows.sql",
    "constraints": "_constraint_findings.sql",
    "upserted": "_upserted_languages.sql",
}

WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"
AT_RISK_SQL = ", ".join(f"'{label}'" for label in AT_RISK_LABELS)
RATE_SQL = (
    "CAST(CAST((20000 * Endangered_Languages + Total_Languages) // (2 * Total_Languages) AS DECIMAL(18,0))"
    " * 0.01 AS DECIMAL(5,2))"
)


def _escape(col: str) -> str:
    return f"replace(replace(replace(coalesce({col}, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def _expand(text: str) -> str:
    def sub(m: re.Match) -> str:
        name = m.group(1)
        if name == "ws":
            return WS_SQL
        if name == "at_risk":
            return AT_RISK_SQL
        if name == "rate":
            return RATE_SQL
        if name.startswith("esc:"):
            return _escape(name[4:])
        if name in _FRAGMENTS:
            return _expand((SQL_DIR / _FRAGMENTS[name]).read_text())
        raise KeyError(name)

    return re.sub(r"\{([a-z_]+(?::[A-Za-z_]+)?)\}", sub, text)


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query that has a reference file."""
    return {path.stem: _expand(path.read_text()) for path in sorted(SQL_DIR.glob("*.sql")) if not path.stem.startswith("_")}
