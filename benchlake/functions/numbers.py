"""Sums, ratios and comparisons that preserve the precision of monetary amounts and integers."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, isnan, lit, try_divide, when

MONEY_TYPE = "decimal(20,2)"


def sum_stored_money(amount: Column | str) -> Column:
    """The sum of a stored decimal(7,2) amount, null counting as 0.

    Eight digits are the most that Spark adds as plain longs; they leave room for totals up to 10^16.
    """
    column = col(amount) if isinstance(amount, str) else amount
    return sum_derived_money(column.cast("decimal(8,2)"))


def sum_derived_money(amount: Column | str) -> Column:
    """Sum a derived or pre-aggregated amount, treating null as 0."""
    return sum_or_zero(amount).cast(MONEY_TYPE)


def sum_stored_money_columns(**amounts: Column | str) -> list[Column]:
    """Apply `sum_stored_money` to each amount, using its keyword as the alias."""
    return [sum_stored_money(amount).alias(name) for name, amount in amounts.items()]


def sum_derived_money_columns(*columns: str) -> list[Column]:
    """Apply `sum_derived_money` to each column, keeping the column name."""
    return [sum_derived_money(column).alias(column) for column in columns]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping the column name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double")) + 0.0


def money_ratio(dividend: Column, divisor: Column) -> Column:
    """Compute `ratio` on whole cents, so that equal fractions produce equal doubles and rank as ties."""
    return ratio(dividend * 100, divisor * 100)


def exceeds(value: Column, factor: float, reference: Column) -> Column:
    """Check whether `value` > `factor` * `reference`. Uses a fraction (1.2 is 6/5) so rounding can't break a tie."""
    fraction = Fraction(factor).limit_denominator()
    return value * fraction.denominator > reference * fraction.numerator


def falls_below(value: Column, factor: float, reference: Column) -> Column:
    """Check whether `value` < `factor` * `reference`, using the same exact arithmetic as `exceeds`."""
    return exceeds(-value, factor, -reference)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than every number."""
    return when(~isnan(value), value)


def sum_non_null(values: Column, data_type: str = "bigint") -> Column:
    """Sum an array's non-null elements, returning null if there are none."""
    typed_null = lit(None).cast(data_type)
    return aggregate(
        values, typed_null, lambda acc, value: coalesce(acc + value, acc, value)
    )
