"""Column expressions used throughout the library; all are built-in Spark functions."""

from riskmart.functions.text import (
    AT_RISK_LABELS,
    MISSING_TOKENS,
    UNICODE_WHITESPACE,
    at_risk,
    clean_status,
    clean_status_sql,
    html_escape,
    is_missing,
    marker_color,
    missing_key,
    nan_to_null,
    normalize_label,
    null_if_missing,
    parse_decimal_number,
    popup_html,
    rate_percentage,
    risk_flag,
    strip_ws,
)
