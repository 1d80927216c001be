"""Column expressions shared by the operators; all run inside the JVM."""

from tidemark.functions.exprs import (
    arrival_date_from_name,
    event_month,
    keyword_match,
    numeric_or_null,
    parse_yyyymmdd,
    severity_of,
)

__all__ = [
    "arrival_date_from_name",
    "event_month",
    "keyword_match",
    "numeric_or_null",
    "parse_yyyymmdd",
    "severity_of",
]
