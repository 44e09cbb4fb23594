"""Arithmetic on amounts.

Spark reduces the product or quotient of two ``decimal(38,18)`` values to six decimal places, which is too coarse for
small differences between large prices. Amounts are therefore summed exactly as decimals and divided as doubles.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillgauge.functions.columns import ColumnOrName, as_column
from fillgauge.schemas import AMOUNT_TYPE


def as_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, fail_on_zero: bool = False
) -> Column:
    """Return the quotient as a double. Division by zero returns null, or fails the job if ``fail_on_zero`` is set."""
    quotient = F.try_divide(as_double(dividend), as_double(divisor))
    if not fail_on_zero:
        return quotient
    is_division_by_zero = as_column(dividend).isNotNull() & (as_column(divisor) == 0)
    return F.when(
        is_division_by_zero, F.raise_error("Division by a zero amount")
    ).otherwise(quotient)


@dataclass(frozen=True)
class WideAmount:
    """An amount split into an integer ``whole`` and a fractional ``part``, for exact arithmetic beyond 38 digits."""

    whole: Column
    part: Column

    @classmethod
    def of(cls, amount: ColumnOrName) -> Self:
        return cls(F.floor(amount), F.pmod(amount, F.lit(1)))

    def __add__(self, other: Self) -> Self:
        return WideAmount(self.whole + other.whole, self.part + other.part)

    def __sub__(self, other: Self) -> Self:
        return WideAmount(self.whole - other.whole, self.part - other.part)

    def __mul__(self, factor: int) -> Self:
        return WideAmount(self.whole * factor, self.part * factor)

    def carried(self) -> Self:
        """Return the amount normalized so that ``part`` is in [0, 1). Normalized amounts sort by ``(whole, part)``."""
        carry = WideAmount.of(self.part)
        return WideAmount(self.whole + carry.whole, carry.part)

    def is_positive(self) -> Column:
        return self.whole + F.ceil(self.part) > 0

    def as_double(self) -> Column:
        """Convert to a double. The result is accurate for non-negative amounts, however small."""
        normalized = self.carried()
        return as_double(normalized.whole) + as_double(normalized.part)


def amount_or_zero(amount: ColumnOrName) -> Column:
    return F.coalesce(amount, F.lit(0).cast(AMOUNT_TYPE))


def middle_values(values: ColumnOrName) -> tuple[Column, Column]:
    """Return the two middle elements of a sorted array. They are equal if its length is odd and null if it is empty."""
    size = F.array_size(values)
    return F.get(values, F.shiftright(size - 1, 1)), F.get(
        values, F.shiftright(size, 1)
    )


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)
