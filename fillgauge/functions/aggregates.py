"""Aggregate expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillgauge.functions.columns import ColumnOrName, as_column
from fillgauge.functions.numeric import as_double, ratio

# Maps column names to functions that can re-aggregate their own partial results, such as ``sum``, ``min`` or ``max``.
Measures = Mapping[str, Callable[[str], Column]]


def build_aggregations(measures: Measures) -> list[Column]:
    """Build one aggregate expression per measure, aliased to its column name."""
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return the weighted mean, ignoring rows where ``value`` is null."""
    value = as_column(value)
    return ratio(
        F.sum(value * as_double(weight)),
        F.sum(F.when(value.isNotNull(), as_column(weight))),
    )


def share(condition: Column) -> Column:
    """Return the fraction of rows where ``condition`` is true, ignoring rows where it is null."""
    return F.avg(condition.cast("double"))


def value_where(condition: Column, value: ColumnOrName) -> Column:
    """Return ``value`` from the single row in a group that matches ``condition``, or null if none matches."""
    return F.max(F.when(condition, as_column(value)))


def runner_up(value: str, spread: int) -> Column:
    """Return the second-largest distinct ``value`` in one pass and constant memory.

    Values must be integers less than ``spread`` apart. The result either has a low bit unset that is set in the
    maximum, or differs from the maximum in the first bit above the spread. It is therefore the maximum of one of a few
    subsets, each selected by testing a single bit.
    """
    num_bits = (spread - 1).bit_length()
    bit_filters = [
        *(F.getbit(value, F.lit(i)) == 0 for i in range(num_bits + 1)),
        F.getbit(value, F.lit(num_bits)) == 1,
    ]
    return F.greatest(
        *(
            F.nullif(value_where(bit_filter, value), F.max(value))
            for bit_filter in bit_filters
        )
    )
