"""Expressions for parsing salary bands from job boards."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.schemas import SALARY

# Removed from salary text in this order: currency markers, trailing zeros of whole-lakh amounts, digit separators.
SALARY_NOISE_TOKENS = ("₹", "INR", "Rs", ",00,000", ",")


def extract_salary_numbers(text: Column) -> Column:
    """Extract the unsigned numbers from the text as strings, left to right. Units are ignored."""
    cleaned = reduce(
        lambda acc, token: F.replace(acc, F.lit(token)), SALARY_NOISE_TOKENS, text
    )
    return F.regexp_extract_all(cleaned, F.lit(r"[0-9]+(?:\.[0-9]+)?"), 0)


def build_salary_band(amounts: Column) -> dict[str, Column]:
    """Return the min and max of the first two amounts. One amount sets both bounds; an empty array gives nulls."""
    first, second = (F.get(amounts, index).cast("double") for index in (0, 1))
    return {
        "salary_min_lpa": F.least(first, second),
        "salary_max_lpa": F.greatest(first, second),
    }


def salary_overflows() -> Column:
    """Check whether a parsed band overflows the warehouse's salary columns, whose maximum is 999.99."""
    upper_bound = F.col("salary_max_lpa")
    return upper_bound.isNotNull() & upper_bound.try_cast(SALARY).isNull()


def to_stored_band() -> dict[str, Column]:
    """Cast a parsed band for storage, rounding half up to two decimal places. Both bounds are null on overflow."""
    return {
        bound: F.when(~salary_overflows(), F.col(bound).try_cast(SALARY))
        for bound in ("salary_min_lpa", "salary_max_lpa")
    }
