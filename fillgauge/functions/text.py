"""Strict parsing and validation of string columns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillgauge.functions.columns import ColumnOrName, as_column
from fillgauge.functions.time import parse_time
from fillgauge.schemas import AMOUNT_TYPE

# Accepted format for each type. Spark's casts alone would also accept padding, partial dates or "yes".
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "decimal": r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?",
    "boolean": r"(?i)true|false",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

_AMOUNT_SCALE = 18

# Match zero with any exponent, and exponents of magnitude 100,000 or more with a mantissa too short to offset them.
_UNDERFLOW_PATTERN = r"\A(?:[+-]?[0.]++[eE]|[^eE]{1,99900}+[eE]-0*+[0-9]{6})"
_OVERFLOW_PATTERN = r"\A[^eE]{1,99900}+[eE]\+?0*+[0-9]{6}"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def matches_type_format(text: ColumnOrName, data_type: str) -> Column:
    """Check whether ``text`` matches the format of the Spark type ``data_type``, without checking its range."""
    return is_full_match(text, _TYPE_PATTERNS[data_type.partition("(")[0]])


def _guard_extreme_exponent(number: Column) -> Column:
    """Map definite underflows to zero and definite overflows to null, because a cast would expand any exponent."""
    return F.when(number.rlike(_UNDERFLOW_PATTERN), "0").when(
        ~number.rlike(_OVERFLOW_PATTERN), number
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the Spark type ``data_type``, returning null for invalid input."""
    if data_type == "string":
        return text
    if data_type == "timestamp":
        value = parse_time(text)
    else:
        value = (
            _guard_extreme_exponent(text) if data_type.startswith("decimal") else text
        ).try_cast(data_type)
    return F.when(matches_type_format(text, data_type), value)


def is_digits(text: ColumnOrName) -> Column:
    return F.coalesce(is_full_match(text, "[0-9]+"), F.lit(False))


def normalize_symbol(symbol: ColumnOrName) -> Column:
    """Trim and uppercase a token symbol. Only ASCII letters are uppercased, so Unicode homoglyphs remain distinct."""
    return F.translate(F.trim(symbol), string.ascii_lowercase, string.ascii_uppercase)


def atoms_equal_units(
    atoms: ColumnOrName, units: ColumnOrName, decimals: ColumnOrName
) -> Column:
    """Check whether the digit string ``atoms`` exactly equals ``units * 10 ** decimals``.

    Atom amounts can have up to 78 digits, which exceeds the precision of every numeric type, so they are scaled down
    as strings. A scaled value that cannot be cast losslessly to the type of ``units`` cannot equal it.
    """
    significand = F.rtrim(atoms, F.lit("0"))
    exponent = (
        F.length(atoms) - F.length(significand) - as_column(decimals).cast("bigint")
    )
    scaled = F.when(
        exponent >= -_AMOUNT_SCALE,
        F.concat_ws("e", significand, exponent).try_cast(AMOUNT_TYPE),
    )
    return F.when(significand == "", as_column(units) == 0).otherwise(
        scaled.eqNullSafe(as_column(units))
    )
