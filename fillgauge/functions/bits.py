"""Represent integer sets as bitmaps. Consecutive ids need one word per 64 values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillgauge.functions.columns import ColumnOrName
from fillgauge.functions.time import floor_to

WORD_BITS = 64


def word_start(number: ColumnOrName) -> Column:
    """Return the smallest integer in the bitmap word that contains ``number``."""
    return floor_to(number, WORD_BITS)


def bit_mask(number: ColumnOrName) -> Column:
    """Return the single-bit mask for ``number`` within its bitmap word."""
    bit_position = F.pmod(number, F.lit(WORD_BITS)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
