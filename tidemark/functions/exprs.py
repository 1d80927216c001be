"""Scalar column expressions: text-to-number and text-to-date rules, lookups and matching.

Every feed field arrives as text. These expressions decide, row by row and inside
whole-stage code generation, what a valid number, a valid date or a watched place is.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, once surrounding spaces are gone.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An event date written as exactly eight digits, year, month and day.
EIGHT_DIGITS = r"^[0-9]{8}\z"

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_or_null(text: Column | str) -> Column:
    """The finite value of a decimal text, else NULL ('NaN', '-inf', '3,5', 'ten' are NULL)."""
    trimmed = F.trim(_col(text))
    value = trimmed.try_cast("double")
    return F.when(
        trimmed.rlike(DECIMAL_TEXT) & value.between(-_MAX_DOUBLE, _MAX_DOUBLE), value
    )


def parse_yyyymmdd(text: Column | str) -> Column:
    """The calendar date written as yyyyMMdd, or NULL for malformed or impossible dates."""
    t = _col(text)
    return F.when(t.rlike(EIGHT_DIGITS), F.try_to_date(t, "yyyyMMdd"))


def arrival_date_from_name(file_name: Column | str, suffix: str = ".export.CSV.zip") -> Column:
    """The arrival date an archive name states: eight date digits followed by the suffix."""
    name = _col(file_name)
    pattern = "^[0-9]{8}" + re.escape(suffix) + r"\z"
    return F.when(
        name.rlike(pattern), F.try_to_date(F.substring(name, 1, 8), "yyyyMMdd")
    )


def event_month(date: Column | str) -> Column:
    """First day of the date's calendar month, the label of a monthly period."""
    return F.trunc(_col(date), "month")


def severity_of(root_code: Column | str, severity: Iterable[tuple[str, float]], default: float) -> Column:
    """Severity weight of a root code; other codes and NULL take the default."""
    code = _col(root_code)
    expr = None
    for key, weight in severity:
        expr = (F.when(code == key, F.lit(float(weight))) if expr is None
                else expr.when(code == key, F.lit(float(weight))))
    if expr is None:
        return F.lit(float(default))
    return expr.otherwise(F.lit(float(default)))


def watched_text(place: Column | str, url: Column | str) -> Column:
    """The lower-cased text "place + space + url" that keywords are looked up in; NULL is empty."""
    return F.lower(F.concat(F.coalesce(_col(place), F.lit("")), F.lit(" "),
                            F.coalesce(_col(url), F.lit(""))))


def keyword_match(place: Column | str, url: Column | str, keywords: Iterable[str]) -> Column:
    """True when lower-cased "place + space + url" (NULL read as empty) contains a keyword.

    Keywords are plain substrings, so no word boundary applies: 'whitsun' matches
    'Whitsunday', while 'south china sea' does not match the slug 'south-china-sea'. All
    keywords go into one alternation of quoted literals, so the lower-cased text is built
    once per row and scanned once.
    """
    words = [k.lower() for k in keywords]
    if not words:
        return F.lit(False)
    return watched_text(place, url).rlike("|".join(f"\\Q{w}\\E" for w in words))
