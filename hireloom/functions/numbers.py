"""Exact arithmetic for report metrics.

Spark's decimal ``avg`` and ``/`` round to a fixed scale, so rounding their result again can turn 6.2499999 into 6.3.
To avoid double rounding, values are summed as integers and rounded once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER_DECIMAL_TYPE = "decimal(34,0)"
_DOUBLE_PATTERN = r"^(\d+)\.(\d+)(?:E(-?\d+))?$"


def to_hundredths(salary_col: str) -> Column:
    """Convert a two-decimal salary to integer hundredths for fast, exact summation."""
    return (F.col(salary_col) * 100).cast("long")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers and round once, half away from zero; null for a zero denominator."""
    divisor = F.abs(denominator).cast(_INTEGER_DECIMAL_TYPE)
    adjusted_dividend = (
        F.abs(numerator).cast(_INTEGER_DECIMAL_TYPE) * (2 * 10**scale) + divisor
    )
    scaled_quotient = F.try_divide(
        adjusted_dividend - F.try_mod(adjusted_dividend, divisor * 2), divisor * 2
    )
    sign = F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return (scaled_quotient * sign).cast("double") / 10**scale


def percentage(part_col: str, total_col: str) -> Column:
    """Return ``part_col`` as a percentage of ``total_col``, rounded to two decimal places."""
    return rounded_ratio(
        F.col(part_col).cast("decimal(20,0)") * 100, F.col(total_col), 2
    )


def mean_lpa(
    total_hundredths: Column, count: Column, scale: int | None = None
) -> Column:
    """Compute the mean salary from a sum in hundredths and a count; null if the count is zero."""
    if scale is None:
        return F.try_divide(total_hundredths, count * 100)
    return rounded_ratio(total_hundredths, count * 100, scale)


def mean_salary(salary_col: str, scale: int | None = None) -> Column:
    """Return an aggregate expression for the mean of a stored salary column, ignoring nulls."""
    return mean_lpa(F.sum(to_hundredths(salary_col)), F.count(salary_col), scale)


def compute_decimal_means(
    histogram_df: DataFrame, key: str, value_col: str, scale: int
) -> DataFrame:
    """Aggregate a (key, value, ``count``) histogram by key into ``rows``, non-null count ``values`` and ``mean``.

    Values must be non-negative doubles and are interpreted by their decimal string representation. The mean is exact
    at any magnitude before it is rounded half up: significands are summed per power of ten, and those few partial sums
    are added and divided digit by digit. An infinite value makes the mean infinite.
    """
    integer_part, fraction, exponent = (
        F.regexp_extract(F.col(value_col).cast("string"), _DOUBLE_PATTERN, group)
        for group in (1, 2, 3)
    )
    power = F.zeroifnull(exponent.try_cast("int")) - F.zeroifnull(F.length(fraction))
    significand = F.concat(integer_part, fraction).try_cast("decimal(19,0)")
    count = F.col("count")
    by_power_df = histogram_df.groupBy(key, power.alias("power")).agg(
        F.sum(count).alias("rows"),
        F.sum(F.when(F.isnotnull(value_col), count).otherwise(0)).alias("values"),
        F.sum(significand * count).alias("total"),
        F.max(value_col).alias("largest"),
    )
    by_key_df = by_power_df.groupBy(key).agg(
        F.sum("rows").alias("rows"),
        F.sum("values").alias("values"),
        F.map_from_entries(F.collect_list(F.struct("power", "total"))).alias("totals"),
        F.max("largest").alias("largest"),
    )
    # One extra decimal place, truncated rather than rounded, is enough to round half up correctly.
    digits = _long_divide(
        _compute_sum_digits(F.col("totals"), -scale - 1), F.col("values")
    )
    quotient = F.when(
        F.col("values") > 0,
        F.regexp_replace(digits, rf"^0*(\d+)(\d{{{scale + 1}}})$", "$1.$2"),
    )
    quotient_str = F.col("quotient")
    max_value = F.col("largest")
    rounded = F.coalesce(
        quotient_str.try_cast(f"decimal(38,{scale})").cast("string"), quotient_str
    ).cast("double")
    mean = F.when(max_value == float("inf"), max_value).otherwise(rounded)
    return by_key_df.withColumn("quotient", quotient).select(
        key, "rows", "values", mean.alias("mean")
    )


def _compute_sum_digits(totals: Column, min_power: int) -> Column:
    """Sum a map of base-10 exponents to coefficients and return the digits down to the ``10**min_power`` place."""
    powers = F.array_append(F.map_keys(totals), min_power)

    def add_with_carry(acc: Column, power: Column) -> Column:
        subtotal = acc["rest"] + F.zeroifnull(F.try_element_at(totals, power))
        digits = F.when(
            power >= min_power,
            F.array_prepend(acc["digits"], (subtotal % 10).cast("long")),
        )
        return _build_accumulator(
            F.coalesce(digits, acc["digits"]), F.floor(subtotal / 10)
        )

    power_range = F.sequence(F.array_min(powers), F.array_max(powers) + 38)
    return F.aggregate(
        power_range, _build_accumulator(F.array(), F.lit(0)), add_with_carry
    )["digits"]


def _long_divide(digits: Column, divisor: Column) -> Column:
    """Perform long division on a digit array and return the integer quotient as a string."""

    def divide_digit(acc: Column, digit: Column) -> Column:
        dividend = acc["rest"] * 10 + digit
        return _build_accumulator(
            F.array_append(acc["digits"], F.call_function("div", dividend, divisor)),
            dividend % divisor,
        )

    return F.array_join(
        F.aggregate(digits, _build_accumulator(F.array(), F.lit(0)), divide_digit)[
            "digits"
        ],
        "",
    )


def _build_accumulator(digits: Column, carry: Column) -> Column:
    return F.struct(
        digits.cast("array<long>").alias("digits"),
        carry.cast("decimal(38,0)").alias("rest"),
    )
