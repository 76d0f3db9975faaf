"""Sums, means and number formatting that preserve precision on very large tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    format_number,
    lit,
    try_divide,
    try_multiply,
)
from pyspark.sql.types import IntegralType

# Values up to this magnitude can be summed as 64-bit integers over 10^14 rows without overflow.
_SMALL = 2**16


def exact_sum(df: DataFrame, col_name: str) -> Column:
    """Return an aggregate expression that sums a column of `df`, treating nulls as 0.

    Monetary totals in micros can overflow 64-bit integers and lose precision as doubles, so integer columns
    sum to a decimal. Only large values incur the cost of decimal arithmetic. Other columns keep their type.
    """
    if not isinstance(df.schema[col_name].dataType, IntegralType):
        return expr(f"coalesce(sum(`{col_name}`), 0)")
    is_small = f"`{col_name}` BETWEEN -{_SMALL} AND {_SMALL}"
    return expr(
        f"coalesce(sum(`{col_name}`) FILTER (WHERE {is_small}), 0)"
        f" + coalesce(sum(CAST(`{col_name}` AS DECIMAL(28, 0))) FILTER (WHERE NOT {is_small}), 0)"
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or 0 if `denominator` is 0."""
    return coalesce(ratio(numerator, denominator) * 100, lit(0.0))


def mean_exceeds(
    total: Column, count: Column, other_total: Column, other_count: Column
) -> Column:
    """Return whether the first mean is strictly greater than the second, or false if either group is empty.

    Cross-multiplies as decimals so floating-point error can't make equal means compare as different.
    Falls back to doubles if the totals overflow a decimal.
    """
    left = try_multiply(total.try_cast("decimal(38,6)"), other_count)
    right = try_multiply(other_total.try_cast("decimal(38,6)"), count)
    return coalesce(
        left > right, ratio(total, count) > ratio(other_total, other_count), lit(False)
    )


def format_thousands(amount: Column | str) -> Column:
    """Format as an integer with thousands separators, such as `1,234,568`, rounding half to even."""
    return format_number(amount, 0)


def format_percentage(value: Column | str) -> Column:
    """Format with two decimal places and a percent sign, such as `3.12%`, rounding half to even."""
    return concat(format_number(value, 2), lit("%"))
