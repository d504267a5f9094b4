"""Expressions for parsing and normalizing posting dates from job boards."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported date formats, each with the regex that text must match before parsing. A missing day defaults to the 1st.
DATE_FORMATS = {
    "yyyy-M-d": r"\d{4}-\d\d?-\d\d?",
    "d/M/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d-MMM-yyyy": r"\d\d?-[A-Za-z]{3}-\d{4}",
    "MMM yyyy": r"[A-Za-z]{3} \d{4}",
    "d MMMM, yyyy": r"\d\d? [A-Za-z]+, \d{4}",
}


def parse_date(text: Column, formats: Mapping[str, str] = DATE_FORMATS) -> Column:
    """Parse whitespace-normalized text with the first matching format; null if none matches or the date is invalid.

    The regex pre-check rejects signed or overlong years and avoids a parser exception for each non-matching format.
    """
    candidates = [
        F.when(text.rlike(rf"^(?:{pattern})\z"), F.try_to_date(text, fmt))
        for fmt, pattern in formats.items()
    ]
    return F.when(~text.rlike(r"(?<!\d)0000(?!\d)"), F.coalesce(*candidates))


def truncate_to_month(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def to_wall_clock_timestamp(dt: datetime) -> Column:
    """Return the datetime's wall-clock time as a ``timestamp_ntz`` literal, regardless of the session time zone."""
    return F.lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
