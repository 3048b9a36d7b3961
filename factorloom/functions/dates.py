"""Date parsing and month arithmetic. A month is always represented by its last day."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    last_day,
    month,
    regexp_replace,
    when,
    year,
)

# Common date formats in factor and return files.
DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")
# Regex for each date format field. Year 0 is invalid.
DATE_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)(?<y>\d{4})",
    "MM": r"(?<M>\d\d)",
    "M": r"(?<M>\d\d?)",
    "dd": r"(?<d>\d\d)",
    "d": r"(?<d>\d\d?)",
}


def date_format_to_regex(date_format: str) -> str:
    """Build the regex for a format with exactly one year, month and day field, plus any punctuation."""
    tokens = re.findall(r"y+|M+|d+|.", date_format, re.DOTALL)
    fields = [token for token in tokens if token.isalnum()]
    if not set(fields) <= set(DATE_FIELD_PATTERNS) or sorted(
        token[0] for token in fields
    ) != sorted("yMd"):
        raise ValueError(
            f"A date format needs yyyy, M or MM, and d or dd, once each: {date_format!r}"
        )
    return (
        "^"
        + "".join(DATE_FIELD_PATTERNS.get(token, "\\" + token) for token in tokens)
        + r"\z"
    )


def _parse_with_format(text: Column, date_format: str) -> Column:
    pattern = date_format_to_regex(date_format)
    normalized = (
        text
        if date_format == "yyyy-MM-dd"
        else regexp_replace(text, pattern, "${y}-${M}-${d}")
    )
    return when(text.rlike(pattern), normalized).try_cast("date")


def parse_day(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse ``text`` with the first format that fully matches and gives a valid date, or return null."""
    return coalesce(*[_parse_with_format(text, date_format) for date_format in formats])


def detect_date_format(text: Column, formats: Sequence[str]) -> Column:
    """Return the format that ``parse_day`` would use for ``text``, or null if none applies."""
    return coalesce(
        *[
            when(_parse_with_format(text, date_format).isNotNull(), date_format)
            for date_format in formats
        ]
    )


def parse_compact_day(text: Column) -> Column:
    """Parse a valid eight-digit ``yyyyMMdd`` date, returning null for anything else."""
    return _parse_with_format(text, "yyyyMMdd")


def shift_months(date_col: Column | str, months: Column | int) -> Column:
    """Shift ``date_col`` by ``months`` calendar months and return the last day of that month."""
    return last_day(add_months(date_col, months))


def advance_month_ends(date_col: Column | str, steps: int) -> Column:
    """Return the ``steps``-th month end after ``date_col``. A mid-month date's own month end counts as the first."""
    return shift_months(date_add(date_col, 1), steps - 1)


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that differences count calendar months."""
    return year(date_col) * 12 + month(date_col) - 1


def month_label(date_col: Column | str) -> Column:
    return F.date_format(date_col, "yyyy-MM")
